"""Jobs that select the input to checks: table scans, scope filters and config validation."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    READINGS_SPEC,
    SCHEMA,
    TABLE_SPECS,
    read_catalog_table,
    register_tables,
    table,
)
from tablevet.operators.completeness import non_key_columns
from tablevet.operators.scope import PerKey, apply_scope
from tablevet.plans.configs import guard_configs

NORTH_DISTRICT = {"district": "north"}
WESTERN_DISTRICTS = {"district": ["west", "coast", "miller's vale"]}


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts from the catalog by schema and table name."""
    return read_catalog_table(spark, data_dir, "supply_accounts")


def scope_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to a single district."""
    return apply_scope(
        read_catalog_table(spark, data_dir, "meter_readings"), NORTH_DISTRICT
    )


def scope_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to the three western districts."""
    return apply_scope(
        read_catalog_table(spark, data_dir, "meter_readings"), WESTERN_DISTRICTS
    )


def scope_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the March readings of estate accounts using a subquery on ``supply_accounts``."""
    schema = register_tables(spark, data_dir, "supply_accounts")
    estate_accounts_sql = (
        f"SELECT account_id FROM {schema}.supply_accounts WHERE segment = 'estate'"
    )
    conditions = [
        "reading_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'",
        PerKey(["account_id"], f"account_id IN ({estate_accounts_sql})"),
    ]
    return apply_scope(
        read_catalog_table(spark, data_dir, "meter_readings"), where=conditions
    )


def non_key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-key columns of the readings, used for completeness and range metrics."""
    return non_key_columns(
        read_catalog_table(spark, data_dir, "meter_readings"), READINGS_SPEC.keys
    )


def row_count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored configs are ready to run and how many rows each has in scope."""
    schemas = {SCHEMA: register_tables(spark, data_dir, *TABLE_SPECS)}
    return guard_configs(table(spark, data_dir, "check_configs"), schemas).drop(
        "message"
    )
