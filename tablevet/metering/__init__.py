"""Data quality jobs for a metering warehouse, built on the library.

Every job takes a SparkSession and the directory containing the warehouse's Parquet tables, and
returns a DataFrame. Jobs that write output use a new subdirectory of ``spark.checkpoint.dir``.

``sql/`` contains reference implementations in plain DuckDB SQL, independent of the library, which
the tests compare against.
"""
