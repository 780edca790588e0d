"""Jobs for duplicate key detection, referential integrity and candidate key discovery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tablevet.metering.warehouse import (
    READINGS_SPEC,
    TABLE_SPECS,
    read_catalog_table,
    run_check_on_tables,
    load_readings,
    table,
)
from tablevet.operators import clusters, relations, uniqueness
from tablevet.operators.key_search import candidate_keys
from tablevet.plans.suggest import suggest_configs


def uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the readings, accounts and line item tables."""
    table_names = ["meter_readings", "supply_accounts", "lineitem"]
    return run_check_on_tables(
        spark,
        data_dir,
        table_names,
        lambda df, spec: uniqueness.uniqueness_check(df, spec.keys),
    )


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate key in the readings with its row count."""
    return uniqueness.duplicate_key_groups(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with duplicate keys for inspection."""
    duplicates_df = uniqueness.duplicate_rows(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )
    return duplicates_df.select(
        "reading_id",
        *READINGS_SPEC.keys,
        "district",
        "usage_kwh",
        "load_date",
        "key_rows"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys as exact or conflicting, and report the columns that differ."""
    metadata_columns = ["reading_id", "load_date", "ingested_at"]
    return uniqueness.duplicate_conflicts(
        load_readings(spark, data_dir), READINGS_SPEC.keys, metadata_columns
    )


def long_text_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents, using the full text as the key."""
    duplicates_df = uniqueness.duplicate_texts(
        table(spark, data_dir, "documents"), "text", "doc_id"
    )
    return duplicates_df.withColumnRenamed("first_id", "first_doc_id")


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter codes that differ only in case or padding, which the uniqueness check misses."""
    variants_df = uniqueness.spelling_variants(
        load_readings(spark, data_dir), "meter_code"
    )
    return variants_df.withColumnRenamed("plain_form", "plain_code")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs in the readings that are missing from ``supply_accounts``."""
    accounts_df = table(spark, data_dir, "supply_accounts")
    return relations.orphan_keys(
        load_readings(spark, data_dir), accounts_df, ["account_id"], "load_date"
    )


def key_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that map to more than one account in the meter snapshots."""
    snapshots_df = table(spark, data_dir, "meter_snapshots")
    violations_df = relations.dependency_violations(
        snapshots_df, ["meter_code"], "account_id"
    )
    return violations_df.withColumnRenamed("usual_value", "usual_account_id")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number."""
    accounts_df = table(spark, data_dir, "supply_accounts")
    clusters_df = clusters.duplicate_clusters(
        accounts_df, "account_id", ["email", "phone"]
    )
    return clusters_df.withColumnRenamed("row_id", "account_id")


def candidate_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets with a distinct ratio of at least 95% in the readings."""
    columns = [*READINGS_SPEC.keys, "district", "channel", "usage_kwh", "load_date"]
    return candidate_keys(load_readings(spark, data_dir), columns).selectExpr(
        "array_join(key_columns, ',') AS key_columns",
        "size(key_columns) AS column_count",
        "distinct_keys",
        "row_count",
    )


def suggest_check_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a check config for ``field_visits``, which has none, and review the existing ones."""
    tables = {name: read_catalog_table(spark, data_dir, name) for name in TABLE_SPECS}
    tables["field_visits"] = table(spark, data_dir, "field_visits")
    suggestions_df = suggest_configs(tables, table(spark, data_dir, "check_configs"))
    return suggestions_df.withColumn("key_columns", array_join("key_columns", ","))
