"""Tests for the results and persisted output of row rules, null repairs and version diffs."""

import math
import random

import pytest

from tablevet import CheckSpec
from tablevet.gates.repair import RepairedTable
from tablevet.gates.rule_check import RuleCheck
from tablevet.operators import row_rules
from tablevet.operators.repair import fills_from_earlier_rows, fills_from_lookup
from tablevet.operators.versions import compare_versions
from tests.support import assert_rows, rows_by_task, rows_moved


def test_invalid_rows_are_stored_with_all_violated_rules(spark, frame, tmp_path):
    rules = {
        "range": row_rules.between("x", 0, 10),
        "format": row_rules.matches("code", "a|b+"),
        "order": row_rules.not_after("id", "day"),
        "known": row_rules.one_of("code", ["a", "bb", "ab", None]),
    }
    valid = [(1, 5, 0.0, "a"), (5, 5, 10.0, "bb"), (9, None, None, None)]
    invalid = [
        (6, 5, math.nan, "a\n"),
        (2, 5, -math.inf, "ab"),
        (2, 5, -math.inf, "ab"),
    ]
    check = RuleCheck(spark, str(tmp_path), rules, "day", "id")
    check.run(frame("id int, day int, x double, code string", valid + invalid))
    assert_rows(
        check.offenders.read(),
        [(*invalid[0], list(rules)), *[(*invalid[1], ["range", "format"])] * 2],
    )
    assert_rows(
        check.verdicts.read(),
        [
            (5, "range", 5, 5, 3, 2, "Failed"),
            (5, "format", 5, 5, 3, 2, "Failed"),
            (5, "order", 5, 5, 1, 6, "Failed"),
            (5, "known", 5, 5, 1, 6, "Failed"),
            *[(None, name, 1, 0, 0, None, "Passed") for name in rules],
        ],
    )


def test_repair_is_logged_validated_and_idempotent(spark, frame, tmp_path):
    rows = [
        (1, 9, "m", None, None),
        (1, 9, "m", None, None),
        (2, 1, "m", 5, None),
        (3, 1, "m", 5, "old"),
        (4, 1, "m", 5, ""),
        (5, 1, "shared", None, None),
        (6, 1, None, None, "x"),
        (7, 2, None, None, None),
    ]
    lookup_df = frame(
        "meter string, owner int",
        [("m", 7), ("m", 7), ("m", None), ("shared", 1), ("shared", 2), (None, 3)],
    )
    table = RepairedTable(spark, str(tmp_path), CheckSpec(["owner"]), "id")

    def repair(df):
        owner_fills_df = fills_from_lookup(df, "id", "owner", lookup_df, ["meter"])
        table.repair(
            df,
            [
                owner_fills_df,
                fills_from_earlier_rows(df, "id", ["new"], ["meter"], ["at"]),
            ],
        )

    repair(frame("id int, at int, meter string, owner int, new string", rows))
    expected = [(1, 9, "m", 7, "")] * 2 + rows[2:]
    assert_rows(table.rows.read(), expected)
    assert_rows(table.log.read(), [(1, "owner", "7", None, 2), (1, "new", "", 4, 2)])
    key_nulls_df = (
        table.checks.read()
        .where("check_name = 'find_nulls'")
        .select("stage", "observed")
    )
    assert_rows(key_nulls_df, [("before", 5.0), ("after", 3.0)])

    repair(table.rows.read())
    assert_rows(table.rows.read(), expected)
    assert_rows(table.log.read(), [])


def test_forward_fill_propagates_across_hot_key_slices(frame, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    last_seen = {}
    expected = []
    rows = [
        (
            i,
            rng.choice("hhhhab"),
            *(i if rng.random() < p else None for p in (0.004, 0.5)),
        )
        for i in range(1500)
    ]
    for i, key, *values in rows:
        for column, value in zip(("rare", "often"), values, strict=True):
            if value is not None:
                last_seen[key, column] = value
            elif (key, column) in last_seen:
                expected.append(
                    (i, column, str(last_seen[key, column]), last_seen[key, column], 1)
                )
    df = frame("id int, key string, rare int, often int", rows)
    fills_df = fills_from_earlier_rows(df, "id", ["rare", "often"], ["key"], [])
    assert_rows(fills_df.drop("new"), expected)


def test_forward_fill_shuffles_non_skewed_keys_once(spark):
    df = spark.range(10_000).selectExpr(
        "id",
        "id div 100 AS key",
        *[f"IF(id % 100 = {i}, NULL, id) AS c{i}" for i in (1, 2, 3)],
    )
    with rows_moved(spark) as metrics:
        fills = fills_from_earlier_rows(
            df, "id", ["c1", "c2", "c3"], ["key"], []
        ).collect()
    assert len(fills) == 300 and all(
        fill.source_id == fill.row_id - 1 for fill in fills
    )
    assert metrics.shuffled < 11_000 and metrics.read < 21_000


@pytest.mark.parametrize(
    ("hot_id", "expected"),
    [
        ("id", [(i, "x", "8", i - 2, 1) for i in range(10, 10_000, 50)]),
        ("10", [(10, "x", "0", 0, 4999)]),
    ],
    ids=["distinct rows", "copies"],
)
def test_forward_fill_avoids_task_skew_on_hot_key(spark, setting, hot_id, expected):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "20")
    ids_df = spark.range(10_000).selectExpr(
        f"IF(id % 2 = 0 AND id > 0, {hot_id}, id) AS id"
    )
    df = ids_df.selectExpr(
        "*", "IF(id % 2 = 0, -1, id div 50) AS key", "nullif(id % 50, 10) AS x"
    )
    with rows_by_task(spark) as task_row_counts:
        fills_df = fills_from_earlier_rows(df, "id", ["x"], ["key"], [])
    assert_rows(fills_df.drop("new"), expected)
    assert max(task_row_counts) < 2500


@pytest.mark.parametrize("other_keys", [0, 200])
def test_forward_fill_edge_cases_match_for_hot_and_non_skewed_keys(
    frame, setting, other_keys
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_time = [(9, None, "m", "", None), (10, None, "m", None, None)]
    duplicates = [(1, 1, "m", None, 4)] * 3
    same_id_and_time = [(2, 2, "m", "b", 5), (2, 2, "m", "a", 6)]
    same_id = [(3, 3, "m", None, None), (3, 4, "m", None, 7), (3, 4, "n", None, None)]
    null_key = [(4, 1, None, "x", 1), (5, 2, None, None, None)]
    other_key_rows = [(100 + i, 1, str(i), None, i) for i in range(other_keys)]
    rows = [
        *null_time,
        *duplicates,
        *same_id_and_time,
        *same_id,
        *null_key,
        *other_key_rows,
    ]
    df = frame("id int, at int, key string, slice string, count int", rows)

    def compute_fills(input_df):
        return fills_from_earlier_rows(
            input_df, "id", ["slice", "count"], ["key"], ["at"]
        )

    assert_rows(
        compute_fills(df),
        [
            (10, "slice", "", 9, 1, ("", None)),
            (1, "slice", "", 9, 3, ("", None)),
            (3, "slice", "b", 2, 1, ("b", None)),
            (3, "slice", "b", 2, 1, ("b", None)),
            (3, "count", "6", 2, 1, (None, 6)),
        ],
    )
    assert_rows(compute_fills(df.limit(0)), [])


def test_compare_versions_reports_cell_diffs_and_counts(frame):
    rows = [
        *[("same", 1, math.nan, [None]), ("same", 2, -math.nan, [None])],
        *[("zero", 1, 0.0, []), ("zero", 1, -0.0, []), ("zero", 2, -0.0, None)],
        *[("moved", 1, None, ["a", "b"]), ("moved", 2, 1.5, ["b", "a"])],
        *[("twice", 1, 1.0, None), ("twice", 2, 1.0, None), ("twice", 2, None, None)],
        *[("away", 1, 1.0, None), ("away", 5, 2.0, None), (None, 9, 1.0, None)],
    ]
    df = frame("code string, day int, x double, tags array<string>", rows)
    cell_diffs_df, counts_df = compare_versions(df, ["code"], "day")
    assert_rows(
        cell_diffs_df,
        [
            (2, 1, "zero", "tags", "[]", None),
            (2, 1, "moved", "x", None, "1.5"),
            (2, 1, "moved", "tags", '["a","b"]', '["b","a"]'),
        ],
    )
    assert_rows(
        counts_df,
        [
            (2, 1, "x", 3, 1, 0, 0, 1),
            (2, 1, "tags", 3, 1, 1, 1, 0),
            (5, 2, "x", 0, 0, 0, 0, 0),
            (5, 2, "tags", 0, 0, 0, 0, 0),
        ],
    )
