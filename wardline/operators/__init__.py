"""DataFrame-to-DataFrame operators: cleaning, dimensions, checks, reports, synthetic data."""
