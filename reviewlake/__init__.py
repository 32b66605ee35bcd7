"""Product-review analytics on Spark: extraction, cleaning, incremental loads, marts and checks."""
