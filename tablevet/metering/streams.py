"""Streaming monitors for the readings. Each job processes all available data and then stops."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    BY_DISTRICT,
    READINGS_SPEC,
    READINGS_SCHEMA,
    rename_to_load_date,
    compute_control_totals,
    table_path,
)
from tablevet.plans.report import metric_rows
from tablevet.sources.workspace import new_scratch_path
from tablevet.streaming.cleaning import StreamCleaner
from tablevet.streaming.columns import ColumnMetricsMonitor
from tablevet.streaming.keys import DuplicateKeyMonitor, KeyDensityMonitor
from tablevet.streaming.loads import LoadReportMonitor, LoadVolumeMonitor
from tablevet.streaming.monitor import parquet_stream
from tablevet.streaming.reports import BatchReportMonitor


def stream_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a status per district and load, updating it as late rows arrive."""
    monitor = LoadReportMonitor(
        spark, new_scratch_path(spark, "load-reports"), READINGS_SPEC, BY_DISTRICT
    )
    return rename_to_load_date(monitor.catch_up(_stream_readings(spark, data_dir)))


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys seen so far with their first and last ingestion times."""
    scratch_path = new_scratch_path(spark, "duplicate-keys")
    monitor = DuplicateKeyMonitor(
        spark, scratch_path, READINGS_SPEC.keys, "ingested_at"
    )
    return monitor.catch_up(_stream_readings(spark, data_dir))


def stream_key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running null counts and skew metrics for each key column."""
    monitor = KeyDensityMonitor(
        spark, new_scratch_path(spark, "key-density"), READINGS_SPEC.keys
    )
    return monitor.catch_up(_stream_readings(spark, data_dir)).select(
        "column_name",
        "total_records",
        "null_count",
        "distinct_values",
        "most_count",
        "least_count",
        "avg_count",
    )


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the volume of each district's latest load as rows arrive."""
    monitor = LoadVolumeMonitor(
        spark, new_scratch_path(spark, "load-volume"), READINGS_SPEC, BY_DISTRICT
    )
    return monitor.catch_up(_stream_readings(spark, data_dir)).selectExpr(
        "district",
        "distinct_values AS loads_seen",
        "current_load",
        "current_count",
        "trailing_avg",
        "ratio",
        "status",
    )


def stream_hourly_column_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and range metrics per ingestion hour."""
    scratch_path = new_scratch_path(spark, "hourly-metrics")
    columns = ["usage_kwh", "signal_pct", "retries"]
    monitor = ColumnMetricsMonitor(spark, scratch_path, columns, "ingested_at")
    return monitor.catch_up(_stream_readings(spark, data_dir))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop replayed readings, quarantine rows with null keys, and total both outputs by load."""
    cleaner = StreamCleaner(
        spark, new_scratch_path(spark, "cleaned"), READINGS_SPEC.keys, "reading_id"
    )
    return compute_control_totals(
        cleaner.catch_up(_stream_readings(spark, data_dir)), "destination", "load_date"
    )


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks on each micro-batch and return their metrics."""
    monitor = BatchReportMonitor(
        spark, new_scratch_path(spark, "batch-reports"), READINGS_SPEC
    )
    return metric_rows(
        monitor.catch_up(_stream_readings(spark, data_dir)), ["batch_id", "row_count"]
    )


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(
        spark, table_path(data_dir, "meter_readings"), READINGS_SCHEMA
    )
