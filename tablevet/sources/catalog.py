"""Helpers for reading and registering tables in the session catalog."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.errors import UnreadableTableError, reading
from tablevet.functions.sql import literal, quote_identifier
from tablevet.sources.files import Files
from tablevet.sources.workspace import new_scratch_path


def qualified_table_name(table_schema: str, table_name: str) -> str:
    """Return the quoted table name. The schema may include a catalog, as in ``lake.sales``."""
    for kind, name in (("schema", table_schema), ("table", table_name)):
        if not isinstance(name, str):
            raise ValueError(f"the {kind} name is text, got {name!r}")
    return ".".join(
        quote_identifier(part) for part in [*table_schema.split("."), table_name]
    )


def read_table(spark: SparkSession, table_schema: str, table_name: str) -> DataFrame:
    """Read all columns of a catalog table or view."""
    name = qualified_table_name(table_schema, table_name)
    with reading(f"read {name}"):
        # Spark would treat an unknown name such as parquet.`/some/path` as a direct file query.
        if not spark.catalog.tableExists(name):
            raise UnreadableTableError(
                f"Cannot read {name}: the catalog has no such table or view"
            )
        return spark.table(name)


def register_parquet(
    spark: SparkSession, table_schema: str, table_name: str, path: str
) -> None:
    """Register Parquet files in the catalog as an external table, without copying them.

    If the table already exists, it is only refreshed to pick up new files.
    """
    name = qualified_table_name(table_schema, table_name)
    fs = Files(spark)
    if not spark.catalog.tableExists(name):
        schema_location = literal(fs.absolute(new_scratch_path(spark, "schema")))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(table_schema)} LOCATION {schema_location}"
        )
        table_location = literal(fs.absolute(path))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {table_location}"
        )
    if fs.has_partitions(path):
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)
