"""Spark SQL expression builders.

Each takes and returns SQL strings, for ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
This lets a wide projection reach the JVM in a single call instead of one call per operator.
"""
