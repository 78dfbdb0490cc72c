"""Read-only reports. Each takes a SparkSession and a store (or its path) and returns a DataFrame."""
