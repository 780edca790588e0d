"""Jobs that report on the six data quality checks for the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.metering import scopes
from tablevet.metering.warehouse import (
    BY_DISTRICT,
    READINGS_SPEC,
    SCHEMA,
    TABLE_SPECS,
    read_catalog_table,
    register_tables,
    load_readings,
    table,
)
from tablevet.operators.scope import Partition, split_newest_load
from tablevet.plans.checks import COUNTING_CHECKS, FIND_DUPLICATES, LUD_DENSITY
from tablevet.plans.configs import run_configs
from tablevet.plans.history import ReportHistory, StoredReport
from tablevet.plans.report import emit_json, metric_rows, format_report_rows
from tablevet.plans.suite import check_table, plan_checks, run_checks
from tablevet.sources.workspace import new_scratch_path


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks on all readings and return one row per metric."""
    return _extract_metrics(_run_table_checks(spark, data_dir, "meter_readings"))


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the northern district, write ``report.json``, and return its entries."""
    report_df = _run_table_checks(
        spark, data_dir, "meter_readings", partition=scopes.NORTH_DISTRICT
    )
    emit_json(report_df, f"{new_scratch_path(spark, 'report')}/report.json")
    return format_report_rows(report_df).drop("message")


def quality_report_scope_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three western districts as a single dataset."""
    return _extract_metrics(
        _run_table_checks(
            spark, data_dir, "meter_readings", partition=scopes.WESTERN_DISTRICTS
        )
    )


def quality_report_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly checks on the latest load alone, which has no baseline for a volume check."""
    _, latest_load_df = split_newest_load(
        read_catalog_table(spark, data_dir, "meter_readings"), "load_date"
    )
    return _extract_metrics(run_checks(latest_load_df, CheckSpec(READINGS_SPEC.keys)))


def quality_report_subquery_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the March readings of estate accounts."""
    return _extract_metrics(
        run_checks(scopes.scope_expression(spark, data_dir), READINGS_SPEC)
    )


def quality_report_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with a missing key column; checks that need it report errors and the rest still run."""
    schema = register_tables(spark, data_dir, "meter_readings")
    keys = ["account_id", "meter_code", "branch_no"]
    return metric_rows(
        check_table(spark, schema, "meter_readings", keys, READINGS_SPEC.load_column)
    )


def quality_report_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a bridge table that has only key columns and no load column."""
    return metric_rows(_run_table_checks(spark, data_dir, "account_meters"))


def quality_report_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a staging table of strings, inferring numeric columns from their values."""
    return _extract_metrics(_run_table_checks(spark, data_dir, "invoice_feed"))


def quality_report_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the meter snapshots, which include nested, binary, boolean and all-null columns."""
    return _extract_metrics(_run_table_checks(spark, data_dir, "meter_snapshots"))


def quality_report_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stored configs and return one status per config and check."""
    schemas = {SCHEMA: register_tables(spark, data_dir, *TABLE_SPECS)}
    reports_df = run_configs(table(spark, data_dir, "check_configs"), schemas)
    return reports_df.select("config_id", "check_name", "status")


def quality_report_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each district separately so table-level metrics cannot mask a failing district."""
    checks = [*COUNTING_CHECKS, LUD_DENSITY]
    report_df = plan_checks(
        load_readings(spark, data_dir), READINGS_SPEC, checks, BY_DISTRICT
    )
    return report_df.selectExpr(
        "district", "check_name", "observed AS metric_value", "status"
    )


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one report per load to show when each check started or stopped failing."""
    history = ReportHistory(
        spark, new_scratch_path(spark, "report-history"), READINGS_SPEC
    )
    history.backfill(load_readings(spark, data_dir))
    return history.read().selectExpr(
        "load_value AS load_date",
        "check_name",
        "bigint(observed) AS violations",
        "status",
        "previous_status",
        "status_since",
    )


def check_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a report, drop exact duplicates, and rerun only the uniqueness check."""
    readings_df = load_readings(spark, data_dir)
    report = StoredReport(
        spark, new_scratch_path(spark, "stored-report"), READINGS_SPEC
    )
    report.run(readings_df, run_no=1, checks=COUNTING_CHECKS)
    # reading_id identifies exact duplicates, so the other columns do not need to be shuffled.
    deduplicated_df = readings_df.dropDuplicates(["reading_id", *READINGS_SPEC.keys])
    report.run(deduplicated_df, run_no=2, checks=[FIND_DUPLICATES])
    violations_expr = "bigint(observed) AS violations"
    return report.read().selectExpr("check_name", "run_no", violations_expr, "status")


def _run_table_checks(
    spark: SparkSession, data_dir: str, name: str, partition: Partition | None = None
) -> DataFrame:
    spec = TABLE_SPECS[name]
    schema = register_tables(spark, data_dir, name)
    return check_table(spark, schema, name, spec.keys, spec.load_column, partition)


def _extract_metrics(report_df: DataFrame) -> DataFrame:
    return metric_rows(report_df).drop("message")
