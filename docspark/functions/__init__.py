"""Column-level building blocks. Every function takes and returns ``pyspark.sql.Column`` values
built only from Spark's own expressions, so they stay inside whole-stage code generation."""
