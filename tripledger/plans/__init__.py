"""Reports and jobs that take a SparkSession and a data directory, and return a DataFrame."""
