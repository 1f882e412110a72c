"""Job plans: each function takes a SparkSession and the folder holding the
input tables, composes operators and returns the result DataFrame."""
