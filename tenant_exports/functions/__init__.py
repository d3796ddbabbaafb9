"""Column expressions shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it compiles into whole-stage code and never leaves the JVM.
"""
