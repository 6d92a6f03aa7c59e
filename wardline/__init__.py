"""Hospital admissions warehouse on Spark: cleaning, incremental loads, checks and reports."""
