"""Jobs that profile numeric ranges, distributions and string formats."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    BY_DISTRICT,
    INVOICES_SPEC,
    READING_MEASURES,
    READINGS_SPEC,
    rename_to_load_date,
    load_readings,
    table,
)
from tablevet.operators import outliers, ranges, shapes, sketches
from tablevet.operators.scope import split_newest_load
from tablevet.plans.history import MetricHistory
from tablevet.sources.workspace import new_scratch_path

_RANGE_COLUMNS = ["min_value", "max_value", "avg_value"]
_CONTINUOUS_MEASURES = ["usage_kwh", "signal_pct", "charge"]


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of each numeric non-key column in the readings."""
    profile_df = ranges.numeric_range(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )
    return profile_df.select("column_name", *_RANGE_COLUMNS)


def numeric_text_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of each all-numeric string column in the staged invoices."""
    profile_df = ranges.numeric_text_range(
        table(spark, data_dir, "invoice_feed"), INVOICES_SPEC.keys
    )
    return profile_df.select("column_name", "value_count", *_RANGE_COLUMNS)


def numeric_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-numeric values in the staged invoice columns that should be numeric."""
    columns = ["line_no", "account_ref", "amount", "units", "tax_rate"]
    return ranges.numeric_text_rejects(
        table(spark, data_dir, "invoice_feed"), columns, "load_day"
    )


def text_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string formats in the staged invoices and when they appeared, excluding free text."""
    invoices_df = table(spark, data_dir, "invoice_feed").drop("memo")
    return shapes.text_shapes(invoices_df, invoices_df.columns, "load_day")


def numeric_range_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-precision ranges for the counters and serial numbers in the meter snapshots."""
    columns = ["account_id", "phases", "battery_mv", "pulse_total", "sim_serial"]
    profile_df = ranges.numeric_range(
        table(spark, data_dir, "meter_snapshots").select(*columns)
    )
    return profile_df.select(
        "column_name", "value_count", "min_text", "max_text", "avg_value"
    )


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and range for all 288 five-minute measures in the interval profiles."""
    intervals_df = table(spark, data_dir, "interval_profiles")
    return ranges.column_metrics(
        intervals_df, [c for c in intervals_df.columns if c.startswith("kw_")]
    )


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram for each measure in the readings."""
    return ranges.numeric_histogram(load_readings(spark, data_dir), READING_MEASURES)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-district percentiles, which are more robust to outliers than min/max/mean."""
    return sketches.approx_quantiles(
        load_readings(spark, data_dir), READING_MEASURES, by=BY_DISTRICT
    )


def clipped_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranges excluding extreme outliers, such as values sent in the wrong unit."""
    clipped_df = outliers.clipped_range(
        load_readings(spark, data_dir), _CONTINUOUS_MEASURES
    )
    return clipped_df.withColumnRenamed("clips", "rounds")


def learned_range_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in the last seven loads using limits learned per district."""
    readings_df = load_readings(spark, data_dir)
    return rename_to_load_date(
        outliers.learned_range_limits(
            readings_df, _CONTINUOUS_MEASURES, "load_date", BY_DISTRICT
        )
    )


def incremental_column_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative metrics per load, adding the latest without reprocessing earlier loads."""
    earlier_loads_df, latest_load_df = split_newest_load(
        load_readings(spark, data_dir), "load_date"
    )
    history = MetricHistory(
        spark, new_scratch_path(spark, "metrics"), READING_MEASURES, "load_date"
    )
    history.measure(earlier_loads_df)
    history.measure(latest_load_df)
    return rename_to_load_date(history.as_of_each_load())
