"""Column expressions: built from pyspark.sql.functions, so they run inside
whole-stage code generation on the executors."""
