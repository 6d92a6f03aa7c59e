"""Column expressions: text cleaning, parsing and business keys."""
