"""Jobs that write tables through a quality gate. Each returns a view of its written outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablevet.functions.sql import total
from tablevet.gates import audit
from tablevet.gates.landing import LandedFiles
from tablevet.gates.publish import PublishGate
from tablevet.gates.quarantine import KeyQuarantine
from tablevet.gates.repair import RepairedTable
from tablevet.gates.rule_check import RuleCheck
from tablevet.gates.upsert import UpsertTable
from tablevet.metering.warehouse import (
    HEARTBEAT_SCHEMA,
    INVOICES_SPEC,
    READING_RULES,
    READINGS_SPEC,
    compute_control_totals,
    load_readings,
    table,
)
from tablevet.operators.repair import fills_from_earlier_rows, fills_from_lookup
from tablevet.operators.scope import split_newest_load
from tablevet.sources.workspace import new_scratch_path


def landed_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gateway heartbeat files, quarantine malformed lines, and validate each file."""
    landed_files = LandedFiles(
        spark, new_scratch_path(spark, "landed"), StructType.fromDDL(HEARTBEAT_SCHEMA)
    )
    landed_files.load(table(spark, data_dir, "gateway_lines"))
    return landed_files.file_verdicts(["meter_code", "sent_on"])


def quarantine_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into clean and quarantined rows, and return control totals per load."""
    quarantine = KeyQuarantine(
        spark, new_scratch_path(spark, "quarantine"), READINGS_SPEC.keys
    )
    quarantine.split(load_readings(spark, data_dir))
    clean_df = quarantine.clean().withColumn("outcome", lit("clean"))
    return compute_control_totals(
        clean_df.unionByName(quarantine.quarantined()), "load_date", "outcome"
    )


def declared_rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings that violate a declared rule, and return a result per load and rule."""
    scratch_path = new_scratch_path(spark, "reading-rules")
    check = RuleCheck(spark, scratch_path, READING_RULES, "load_date", "reading_id")
    check.run(load_readings(spark, data_dir))
    column_mapping = {"load_value": "load_date", "first_id": "first_reading_id"}
    return check.verdicts.read().withColumnsRenamed(column_mapping)


def null_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null account IDs from the bridge table and forward-fill each meter's attributes.

    Returns the change log. Readings from unknown meters are left unchanged.
    """
    readings_df = load_readings(spark, data_dir)
    account_meters_df = table(spark, data_dir, "account_meters")
    known_readings_df = readings_df.where("meter_code != 'UNKNOWN'")
    meter_keys = ["meter_code"]
    account_fills = fills_from_lookup(
        known_readings_df, "reading_id", "account_id", account_meters_df, meter_keys
    )
    attribute_fills = fills_from_earlier_rows(
        known_readings_df,
        "reading_id",
        ["district", "firmware", "tariff"],
        meter_keys,
        ["ingested_at"],
    )
    repaired_table = RepairedTable(
        spark, new_scratch_path(spark, "repaired"), READINGS_SPEC, "reading_id"
    )
    repaired_table.repair(readings_df, [account_fills, attribute_fills])
    column_mapping = {"row_id": "reading_id", "source_id": "source_reading_id"}
    return repaired_table.log.read().withColumnsRenamed(column_mapping)


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged invoice loads that pass the key checks."""
    gate = PublishGate(spark, new_scratch_path(spark, "invoices"), INVOICES_SPEC)
    gate.publish(table(spark, data_dir, "invoice_feed"))
    return (
        gate.decisions().drop("checked_at").withColumnRenamed("load_value", "load_day")
    )


def deduplicate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with the latest reading per key, then upsert the latest load into it."""
    target_table = UpsertTable(
        spark,
        new_scratch_path(spark, "latest-readings"),
        READINGS_SPEC.keys,
        arrival_order=["ingested_at", "reading_id"],
        cluster_by=col("reading_date"),
    )
    earlier_loads_df, latest_load_df = split_newest_load(
        load_readings(spark, data_dir), "load_date"
    )
    target_table.merge(earlier_loads_df, batch_name="history")
    target_table.merge(latest_load_df, batch_name="newest load")
    return target_table.read().select(
        *READINGS_SPEC.keys, "reading_id", "usage_kwh", "charge", "load_date"
    )


def audited_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by load, and reconcile the output with the source."""
    readings_df = load_readings(spark, data_dir)
    non_key_columns = [
        column for column in readings_df.columns if column not in READINGS_SPEC.keys
    ]
    return audit.audited_write(
        readings_df, new_scratch_path(spark, "readings"), ["load_date"]
    ).selectExpr(
        "side",
        "row_count",
        f"{total(f'{column}_nulls' for column in READINGS_SPEC.keys)} AS key_nulls",
        f"{total(f'{column}_nulls' for column in non_key_columns)} AS other_nulls",
        "usage_kwh_min AS usage_min",
        "usage_kwh_max AS usage_max",
        "usage_kwh_avg AS usage_avg",
        "charge_total",
    )
