"""Jobs that profile data skew, value frequencies and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    BY_DISTRICT,
    READINGS_SPEC,
    rename_to_load_date,
    load_readings,
    table,
)
from tablevet.operators import density, sketches
from tablevet.plans.history import KeySketchHistory
from tablevet.sources.workspace import new_scratch_path


def key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least frequent values and the exact distinct count per key column."""
    summary_df = density.density(load_readings(spark, data_dir), READINGS_SPEC.keys)
    return summary_df.select("column_name", *density.DENSITY_COLUMNS, "total_records")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for the key columns and the load column."""
    return density.value_frequencies(
        load_readings(spark, data_dir), [*READINGS_SPEC.keys, "load_date"]
    )


def frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most and least frequent values of six columns, breaking ties deterministically."""
    columns = [*READINGS_SPEC.keys, "district", "read_type", "retries"]
    metric_columns = [
        f"{prefix}_{metric}"
        for prefix in ("most", "least")
        for metric in ("value", "count", "ties")
    ]
    return density.density(load_readings(spark, data_dir), columns).select(
        "column_name", *metric_columns
    )


def key_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many values in each key column occur once, twice and so on."""
    return density.frequency_histogram(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )


def hot_keys_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by reading count in each district."""
    hot_keys_df = density.hot_keys(
        load_readings(spark, data_dir), "account_id", BY_DISTRICT
    )
    return hot_keys_df.withColumnRenamed("value", "account_id")


def nested_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, duplicates and skew for struct, nested field, array, binary and float keys."""
    keys = ["site", "site.grid_y", "alarms", "seal", "drift_ppm", "gain"]
    return density.density(table(spark, data_dir, "meter_snapshots"), keys).selectExpr(
        "column_name AS key_name",
        "null_count",
        "distinct_values",
        "duplicate_groups",
        "most_count AS max_count",
    )


def approx_key_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for the key and its columns without shuffling the readings."""
    return sketches.approx_key_density(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and meters with over 1% of the readings without counting every key."""
    return sketches.approx_hot_keys(
        load_readings(spark, data_dir), ["account_id", "meter_code"]
    )


def approx_rolling_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load, rolling seven-load and cumulative distinct meters from stored sketches."""
    history = KeySketchHistory(
        spark, new_scratch_path(spark, "sketches"), ["meter_code"], "load_date"
    )
    history.measure(load_readings(spark, data_dir))
    return rename_to_load_date(history.rolling())
