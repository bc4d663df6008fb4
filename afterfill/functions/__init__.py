"""Scalar functions implemented as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for ``selectExpr``, ``where``,
``expr`` or ``spark.sql``. Everything runs in the JVM, and each expression is sent in a single Py4J call, which
keeps the wide projections of the broker layouts cheap to plan.
"""
