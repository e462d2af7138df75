"""Ready-made jobs: each takes a SparkSession and the folder holding the
input tables (one Parquet file per table) and returns a DataFrame."""
