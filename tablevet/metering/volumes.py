"""Jobs that check load volume and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.metering.warehouse import (
    BY_DISTRICT,
    rename_to_load_date,
    run_check_on_tables,
    load_readings,
)
from tablevet.operators import load_history, loads, timeliness

_MOVING_AVERAGE_COLUMNS = ["current_count", "trailing_avg", "ratio"]


def load_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min and mean number of readings per load."""
    return loads.load_density(load_readings(spark, data_dir), "load_date")


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven latest loads, on which the volume check is based."""
    return rename_to_load_date(
        loads.recent_loads(load_readings(spark, data_dir), "load_date")
    )


def load_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reading count of the latest load with the average of the previous six."""
    summary_df = loads.summarise_loads(
        loads.load_counts(load_readings(spark, data_dir), "load_date")
    )
    return summary_df.selectExpr(
        "distinct_values AS loads_seen", "current_load", *_MOVING_AVERAGE_COLUMNS
    )


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest load meets the volume threshold in each of three tables."""

    def check_volume(df: DataFrame, spec: CheckSpec) -> DataFrame:
        return loads.load_volume_check(df, spec.load_column).selectExpr(
            "string(current_load) AS current_load",
            *_MOVING_AVERAGE_COLUMNS,
            "status",
            "reason"
        )

    table_names = ["meter_readings", "invoice_feed", "meter_snapshots"]
    return run_check_on_tables(spark, data_dir, table_names, check_volume)


def timestamp_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume check on ingestion time at raw, hourly and daily grain."""
    summary_df = loads.load_volume_by_grain(
        load_readings(spark, data_dir), "ingested_at"
    )
    return summary_df.select(
        "grain", "distinct_values", "current_load", *_MOVING_AVERAGE_COLUMNS, "status"
    )


def load_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume check on every historical load in each district."""
    readings_df = load_readings(spark, data_dir)
    return rename_to_load_date(
        load_history.load_volume_history(readings_df, "load_date", BY_DISTRICT)
    )


def load_volume_clean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check historical volumes against accepted loads only, so a sustained drop keeps failing."""
    readings_df = load_readings(spark, data_dir)
    return rename_to_load_date(
        load_history.clean_baseline_history(readings_df, "load_date", BY_DISTRICT)
    )


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last two weeks of loads with each district's weekly seasonality and trend."""
    readings_df = _readings_with_district(spark, data_dir)
    return rename_to_load_date(
        load_history.load_volume_forecast(readings_df, "load_date", BY_DISTRICT)
    )


def partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's volume in the table's latest loads to detect stale partitions."""
    return timeliness.partition_freshness(
        load_readings(spark, data_dir), "load_date", BY_DISTRICT
    )


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a district received no loads."""
    readings_df = _readings_with_district(spark, data_dir)
    return timeliness.missing_load_days(readings_df, "load_date", BY_DISTRICT)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each load into on-time, late and future-dated readings."""
    readings_df = load_readings(spark, data_dir)
    return rename_to_load_date(
        timeliness.late_arrival_profile(readings_df, "load_date", "reading_date")
    )


def _readings_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, data_dir).where("district IS NOT NULL")
