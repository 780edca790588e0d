"""Helpers for building Spark SQL expressions.

The checks generate several expressions per column. These are built as SQL strings so that each
expression reaches the JVM in one call; the ``Column`` API makes several calls per operator and
takes seconds on a wide table. Names are interpolated only through the quoting helpers in
``sql``, and data values are never interpolated.
"""
