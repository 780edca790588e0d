"""Tests for the partition filters and predicates that select the rows to check."""

from datetime import date

import pytest

from tablevet import (
    EmptyScopeError,
    PerKey,
    UnreadableTableError,
    check_table,
    guard_configs,
    run_configs,
)
from tablevet.operators.scope import apply_scope, split_newest_load
from tablevet.sources.catalog import read_table, register_parquet
from tests.support import assert_rows, executed_plan, rows_moved

CONFIG_SCHEMA = (
    "config_id bigint, table_schema string, table_name string, key_columns array<string>,"
    " lud_column string, partition_column string, partition_values array<string>"
)


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sales") / "table")
    spark.range(6).selectExpr(
        "id",
        """array('EU', 'US', "O'Hare")[id % 3] AS region""",
        "date_add('2025-01-01', int(id % 2)) AS day",
    ).write.partitionBy("region", "day").parquet(path)
    register_parquet(spark, "shop", "sales", path)
    return read_table(spark, "shop", "sales")


@pytest.mark.parametrize(
    ("partition", "row_count"),
    [
        ({}, 6),
        ({"region": "EU"}, 2),
        ({"REGION": "O'Hare"}, 2),
        ({"region": "eu"}, 0),
        ({"region": ["EU", "US", None]}, 4),
        ({"region": []}, 0),
        ({"region": "EU", "day": "2025-01-01"}, 1),
        ({"day": date(2025, 1, 2)}, 3),
        ({"day": ["latest"]}, 0),
        ({"day": ["2025", "2025-01", "2025-01-01 to 2025-01-02", "2025-01-01T"]}, 0),
        ({"id": ["1", 2, 3.5]}, 2),
        ({"region": 1}, 0),
    ],
)
def test_filter_values_are_literals_cast_to_column_type(sales, partition, row_count):
    assert apply_scope(sales, partition).count() == row_count


@pytest.mark.parametrize(
    ("value", "readable", "unreadable"),
    [
        (
            "TIMESTAMP_NTZ '2025-01-01'",
            ["2025-01-01", "2025-01-01T00:00", "2025-01-01 00:00:00.000"],
            [
                "2025",
                "2025-01-01 00",
                "2025-01-01 00:00:00Z",
                "2025-01-01 00:00:00.0000009",
            ],
        ),
        (
            "TIMESTAMP '2025-01-01'",
            ["2025-01-01", "2025-01-01T05:00:00Z", "2025-01-01 06:00:00+01:00"],
            ["2025-01", "2025-01-01 00:00:00 soon"],
        ),
        ("20D", ["20", " 2e1", "+20."], ["20f", "20d", "0x14p0"]),
    ],
)
def test_string_filter_values_are_parsed_strictly(spark, value, readable, unreadable):
    df = spark.sql(f"SELECT {value} AS x")
    assert all(apply_scope(df, {"x": text}).count() == 1 for text in readable)
    assert apply_scope(df, {"x": unreadable}).count() == 0


def test_configs_reject_file_paths_and_malformed_dates(sales, frame, data_root):
    parquet_path = str(data_root / "sf0.001" / "orders.parquet")
    config_rows = [
        (1, "parquet", parquet_path, ["o_orderkey"], None, None, None),
        (2, "shop", "sales", ["id"], None, "day", ["2025-01"]),
        (3, "SHOP", "Sales", ["id"], None, "day", ["2025-01-01 to 2025-01-02"]),
    ]
    configs_df = frame(CONFIG_SCHEMA, config_rows)
    outcomes_df = guard_configs(configs_df).select("config_id", "outcome")
    assert_rows(outcomes_df, [(1, "unreadable"), (2, "empty"), (3, "empty")])
    assert_rows(
        run_configs(configs_df).select("check_name", "status"), [("load", "Error")] * 3
    )


def test_where_predicate_supports_subquery(sales):
    latest_day_predicate = "day IN (SELECT max(day) FROM shop.sales)"
    assert apply_scope(sales, {"region": "EU"}, where=latest_day_predicate).count() == 1


@pytest.mark.parametrize(
    "condition", ["k IN (SELECT id FROM shop.sales)", "k IS NULL OR k > 5"]
)
def test_per_key_filter_matches_row_level_filter(sales, frame, condition):
    df = frame("k int, x int", [(1, 1), (1, 1), (1, 0), (None, 1), (9, 1)])
    scoped_df = apply_scope(df, where=["x = 1", PerKey(["k"], condition)])
    assert_rows(scoped_df, df.where("x = 1").where(condition).collect())


def test_large_subquery_is_joined_once_per_report(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(10_000).selectExpr("id % 50 AS k", "id % 3 AS day").write.parquet(
        f"{tmp_path}/t"
    )
    register_parquet(spark, "shop", "many", f"{tmp_path}/t")
    no_broadcast_filter = PerKey(
        ["k"], "k IN (SELECT id FROM range(10))", max_broadcast_bytes=0
    )
    with rows_moved(spark) as metrics:
        report_df = check_table(
            spark, "shop", "many", ["k", "day"], "day", where=no_broadcast_filter
        )
    assert_rows(report_df.select("row_count"), [(2000,)] * 6)
    assert 10_000 <= metrics.shuffled < 12_000


def test_scopes_prune_partitions(sales):
    _, latest_df = split_newest_load(
        apply_scope(sales, {"region": ["EU", "US"]}), "day"
    )
    filters = (
        executed_plan(latest_df).partition("PartitionFilters: ")[2].partition("]")[0]
    )
    assert "IN (EU,US)" in filters and "= 2025-01-02" in filters
    string_filter_plan = executed_plan(apply_scope(sales, {"day": "2025-01-01"}))
    assert (
        "= 2025-01-01"
        in string_filter_plan.partition("PartitionFilters: ")[2].partition("]")[0]
    )


def test_null_load_is_never_selected_as_latest(frame):
    older_df, latest_df = split_newest_load(frame("day date", [(None,)]), "day")
    assert (older_df.count(), latest_df.count()) == (1, 0)


def test_invalid_or_empty_scope_raises(spark, sales):
    with pytest.raises(UnreadableTableError):
        check_table(spark, "shop", "sales", ["id"], partition={"country": "x"})
    with pytest.raises(UnreadableTableError):
        check_table(spark, "shop", "sales", ["id"], where="id IN (SELECT id FROM gone)")
    with pytest.raises(EmptyScopeError):
        check_table(
            spark, "spark_catalog.shop", "sales", ["id"], partition={"region": "x"}
        )


def test_reregistering_table_discovers_new_partitions(spark, tmp_path):
    for day in (1, 2):
        spark.range(1).write.parquet(str(tmp_path / f"day={day}"))
        register_parquet(spark, "shop", "growing", str(tmp_path))
        assert read_table(spark, "shop", "growing").count() == day


def test_corrupt_partition_does_not_affect_other_configs_on_same_table(
    spark, frame, tmp_path
):
    spark.range(4).selectExpr("id", "id AS x").write.parquet(str(tmp_path / "day=1"))
    spark.range(4).selectExpr("id", "'text' AS x").write.parquet(
        str(tmp_path / "day=2")
    )
    register_parquet(spark, "shop", "torn", str(tmp_path))
    # Simulate a corrupt Parquet file.
    (tmp_path / "day=3").mkdir()
    (tmp_path / "day=3" / "part.parquet").write_text("not a Parquet file")
    register_parquet(spark, "shop", "torn", str(tmp_path))

    config_rows = [
        (day, "shop", "torn", ["id"], None, "day", [str(day)]) for day in (1, 2, 3)
    ]
    configs_df = frame(CONFIG_SCHEMA, config_rows)
    failures_df = (
        run_configs(configs_df)
        .where("status != 'Passed'")
        .select("config_id", "check_name")
    )
    assert_rows(
        failures_df, [(2, "check_completeness"), (2, "values_range"), (3, "load")]
    )
