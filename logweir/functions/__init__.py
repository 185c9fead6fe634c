"""Scalar expressions composed entirely of Spark built-ins.

Each function takes and returns Spark SQL strings, so it works with ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``, and a streaming job needs only a few JVM calls to rebuild its plan for each batch.
"""
