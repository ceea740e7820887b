"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one, so the same logic works in
``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. None of them depends on the session's
time zone, locale or ANSI mode.
"""
