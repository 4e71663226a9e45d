"""Spark SQL expression builders.

Operators work on tables with dozens to hundreds of columns. Building such a projection from
``Column`` objects costs several JVM calls per node, so expressions are composed as SQL strings and
passed to Spark in a single ``selectExpr``.
"""
