"""Jobs that detect data drift and changes across loads."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    BY_DISTRICT,
    READINGS_SPEC,
    rename_to_load_date,
    load_readings,
    table,
)
from tablevet.operators import drift, triage
from tablevet.operators.versions import compare_versions
from tablevet.sources.stored import SnapshotTable
from tablevet.sources.workspace import new_scratch_path


def completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null percentage per load and flag sudden changes."""
    return rename_to_load_date(
        drift.completeness_drift(load_readings(spark, data_dir), "load_date")
    )


def numeric_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new minimums and maximums in each district's loads, often a sign of a wrong unit."""
    readings_df = load_readings(spark, data_dir)
    columns = ["usage_kwh", "signal_pct", "retries"]
    return rename_to_load_date(
        drift.numeric_range_drift(readings_df, columns, "load_date", BY_DISTRICT)
    )


def value_frequency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the distribution of accounts, districts and equipment for each load."""
    readings_df = load_readings(spark, data_dir)
    columns = ["account_id", "district", "channel", "firmware", "tariff"]
    return rename_to_load_date(
        drift.value_frequency_drift(readings_df, columns, "load_date")
    )


def snapshot_key_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report meters added and removed between snapshots, which a stable row count can hide."""
    meters_df = table(spark, data_dir, "meter_snapshots").where(
        "meter_code IS NOT NULL"
    )
    churn_df = drift.key_churn(meters_df, ["meter_code"], "snapshot_day")
    return churn_df.withColumnsRenamed(
        {"load_value": "snapshot_day", "previous_load": "previous_day"}
    )


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cell-level diff between meter snapshots and return change counts per column."""
    snapshots_df = table(spark, data_dir, "meter_snapshots")
    diff_df, counts_df = compare_versions(snapshots_df, ["meter_code"], "snapshot_day")
    column_renames = {"load_value": "snapshot_day", "previous_load": "previous_day"}
    diff_table = SnapshotTable(spark, new_scratch_path(spark, "register-differences"))
    diff_table.replace(diff_df.withColumnsRenamed(column_renames))
    return counts_df.withColumnsRenamed(column_renames)


def bad_load_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last four weeks of deliveries, using past operator rejections as labels."""
    readings_df = load_readings(spark, data_dir)
    labels_df = table(spark, data_dir, "load_reviews")
    deliveries_df = readings_df.where("district IS NOT NULL")
    stable_columns = ["usage_kwh", "signal_pct", "charge"]
    return rename_to_load_date(
        triage.rank_deliveries(
            deliveries_df, READINGS_SPEC, BY_DISTRICT, stable_columns, labels_df
        )
    )
