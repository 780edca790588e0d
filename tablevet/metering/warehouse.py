"""Table specs, schemas and shared helpers for the metering warehouse."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.functions.sql import literal, to_aliased_columns
from tablevet.operators import row_rules
from tablevet.operators.frames import union_all
from tablevet.sources.catalog import read_table, register_parquet

SCHEMA = "metering"

READINGS_SPEC = CheckSpec(["account_id", "meter_code", "reading_date"], "load_date")
ACCOUNTS_SPEC = CheckSpec(["account_id"], "updated_on")
ACCOUNT_METERS_SPEC = CheckSpec(["account_id", "meter_code"])
SNAPSHOTS_SPEC = CheckSpec(["meter_code", "snapshot_day"], "snapshot_day")
INVOICES_SPEC = CheckSpec(["invoice_no", "line_no"], "load_day")
PROFILES_SPEC = CheckSpec(["meter_code", "profile_date"], "load_date")

# Check specs for the tables in the catalog schema.
TABLE_SPECS = {
    "meter_readings": READINGS_SPEC,
    "supply_accounts": ACCOUNTS_SPEC,
    "account_meters": ACCOUNT_METERS_SPEC,
    "meter_snapshots": SNAPSHOTS_SPEC,
    "invoice_feed": INVOICES_SPEC,
    "interval_profiles": PROFILES_SPEC,
}
_ALL_SPECS = TABLE_SPECS | {"lineitem": CheckSpec(["l_orderkey", "l_linenumber"])}

BY_DISTRICT = ["district"]
READING_MEASURES = ["usage_kwh", "signal_pct", "charge", "retries"]

READING_RULES = {
    "usage_range": row_rules.between("usage_kwh", 0, 1000),
    "signal_range": row_rules.between("signal_pct", 10, 100),
    "read_type_known": row_rules.one_of(
        "read_type", ["actual", "estimated", "self_read", "corrected"]
    ),
    "code_format": row_rules.matches("meter_code", "[A-Z]{2}-[0-9]{8}"),
    "read_before_load": row_rules.not_after("reading_date", "load_date"),
}

READINGS_SCHEMA = """
    reading_id BIGINT, account_id BIGINT, meter_code STRING, reading_date DATE, district STRING,
    channel STRING, firmware STRING, tariff STRING, read_type STRING, usage_kwh DOUBLE,
    signal_pct DOUBLE, charge DECIMAL(12, 2), retries INT, remark STRING, load_date DATE,
    ingested_at TIMESTAMP_NTZ
"""
HEARTBEAT_SCHEMA = "meter_code STRING, sent_on DATE, attempts INT, signal_pct DOUBLE"


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table directly from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meter readings, the input to most jobs, with an explicit schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(
        table_path(data_dir, "meter_readings")
    )


def register_tables(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Register tables in the catalog and return the schema name.

    Each data directory gets its own schema, so copies of the warehouse can be checked side by
    side without modifying an existing ``metering`` schema.
    """
    schema = f"{SCHEMA}_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"
    for name in table_names:
        register_parquet(spark, schema, name, table_path(data_dir, name))
    return schema


def read_catalog_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Register a table and read it from the catalog by schema and name."""
    return read_table(spark, register_tables(spark, data_dir, name), name)


def run_check_on_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    check: Callable[[DataFrame, CheckSpec], DataFrame],
) -> DataFrame:
    """Run a check on each table and union the results, adding a ``table_name`` column."""
    results = {
        name: check(table(spark, data_dir, name), _ALL_SPECS[name])
        for name in table_names
    }
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in results.items()
    )


def rename_to_load_date(df: DataFrame) -> DataFrame:
    """Rename ``load_value`` to ``load_date`` to match the readings schema."""
    return df.withColumnRenamed("load_value", "load_date")


def compute_control_totals(df: DataFrame, *by: str) -> DataFrame:
    """Compute the row count and total charge per group for reconciling outputs."""
    return df.groupBy(*by).agg(
        *to_aliased_columns(row_count="count(1)", charge_total="sum(charge)")
    )
