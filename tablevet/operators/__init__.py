"""Operators that compute metrics for a table, each a DataFrame-to-DataFrame transformation.

Operators share four conventions:

* ``by`` lists the partition columns. Metrics are computed separately for each combination of
  their values, including nulls, and these columns come first in the result.
* A *load* is the set of rows with the same load column value, output as ``load_value``.
* Duplicate rows are counted, equality is null-safe, and strings are compared exactly.
* Input columns may have any name and are never overwritten. Only a pass-through column, such as
  one in ``by``, is rejected if its name collides with an output column.
"""
