"""Tests for quality-gated writes: persisted output and recovery from interrupted runs."""

from contextlib import suppress
from datetime import date

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tablevet import AuditError, CheckSpec
from tablevet.gates.audit import audited_write
from tablevet.gates.landing import LandedFiles
from tablevet.gates.publish import PublishGate
from tablevet.gates.quarantine import KeyQuarantine
from tablevet.gates.upsert import UpsertTable
from tablevet.sources.stored import SnapshotTable
from tests.support import Stopped, assert_rows, rows_by_task, rows_moved, stop_at_commit


def test_landed_lines_are_parsed_or_quarantined_unchanged(spark, frame, tmp_path):
    # Synthetic input lines, most of them deliberately malformed.
    valid = [
        (1, "f", '{"code": "a", "day": "2025-01-31", "extra": [1]}'),
        (2, "f", '{"n": -1}'),
    ]
    malformed_lines = [
        '{"code": 1}',
        '{"day": "2025-02-30"}',
        '{"n": 1.0}',
        '{"n": 1} x',
        '{}],"parts":[{},{}',
        '{},{"_line_hash":1}]}',
    ]
    invalid = [(10 + i, None, body) for i, body in enumerate(malformed_lines)]
    landed = LandedFiles(
        spark, str(tmp_path), StructType.fromDDL("code string, day date, n int")
    )
    landed.load(
        frame(
            "line_id int, file_name string, body string",
            [*valid, *invalid, (3, "f", " ")],
        )
    )
    assert_rows(
        landed.parsed(),
        [(1, "f", "a", date(2025, 1, 31), None), (2, "f", None, None, -1)],
    )
    assert_rows(landed.quarantined(), invalid)


def test_quarantine_split_is_complete_and_idempotent(spark, frame, tmp_path):
    df = frame(
        "note string, id int", [("a", 1), ("b", 2), ("b", 2), ("c", None), ("d", None)]
    )
    quarantine = KeyQuarantine(spark, str(tmp_path), ["id"])
    quarantine.split(df)
    quarantine.split(df)
    assert_rows(quarantine.clean(), [("a", 1)])
    assert_rows(
        quarantine.quarantined(),
        [
            *[("b", 2, "duplicate_key")] * 2,
            ("c", None, "null_key"),
            ("d", None, "null_key"),
        ],
    )


@pytest.mark.parametrize("stop_at", [1, 2, None])
def test_load_is_published_atomically_and_exactly_once(spark, frame, tmp_path, stop_at):
    passing = [(1, "mon"), (2, "mon"), (1, None), (1, "")]
    failing = [(1, "tue"), (1, "tue"), (2, "tue"), (None, "wed")]
    staged_df = frame("id int, day string", passing + failing)
    gate = PublishGate(spark, str(tmp_path), CheckSpec(["id"], "day"))
    with suppress(Stopped), stop_at_commit(stop_at):
        gate.publish(staged_df)
    gate.publish(staged_df)
    assert_rows(gate.published.read(), passing)


def test_failed_load_is_published_after_repair(spark, frame, tmp_path):
    gate = PublishGate(spark, str(tmp_path), CheckSpec(["id"], "day"))
    gate.publish(frame("id int, day int", [(1, 1), (1, 2), (1, 2)]))
    gate.publish(frame("id int, day int", [(None, 1), (1, 2)]))
    decisions_df = gate.decisions().select("load_value", "status", "published_rows")
    assert_rows(decisions_df, [(1, "Passed", 1), (2, "Passed", 1)])


ARRIVALS_SCHEMA = "id int, arrived int, value string"
BATCHES = {
    "first": [(1, 1, "old"), (2, 5, "stays"), (2, 5, "stays"), (None, 1, "no key")],
    "second": [(1, 2, None), (2, 4, "late"), (3, 1, "new"), (None, 1, "no key")],
}


@pytest.mark.parametrize(
    ("order", "stop_at"),
    [(["first", "second"], 3), (["second", "first"], 4), (["first", "second"], None)],
)
def test_merge_is_order_independent_and_safe_to_retry(
    spark, frame, tmp_path, order, stop_at
):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], col("id"), buckets=2)

    def merge_all():
        for batch_id in order:
            table.merge(frame(ARRIVALS_SCHEMA, BATCHES[batch_id]), batch_id)

    with suppress(Stopped), stop_at_commit(stop_at):
        merge_all()
    merge_all()
    assert_rows(table.read(), [(1, 2, None), (2, 5, "stays"), (3, 1, "new")])
    assert_rows(table.quarantine.read(), [(None, 1, "no key")] * 2)


def test_merge_rewrites_only_affected_buckets(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], expr("id div 10"))
    table.merge(frame(ARRIVALS_SCHEMA, [(1, 1, "a"), (11, 1, "b")]), "first")
    files_before = set(table.read().inputFiles())
    table.merge(frame(ARRIVALS_SCHEMA, [(12, 1, "c")]), "second")
    assert (
        len(files_before) == 2
        and len(files_before & set(table.read().inputFiles())) == 1
    )


def test_merge_does_not_shuffle_unmatched_target_rows(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], expr("id % 2"))
    table.merge(frame(ARRIVALS_SCHEMA, [(i, 1, "old") for i in range(5000)]), "first")
    with rows_moved(spark) as metrics:
        table.merge(
            frame(ARRIVALS_SCHEMA, [(7, 2, "newer"), (5001, 1, "new")]), "second"
        )
    assert metrics.shuffled < 50
    assert_rows(
        table.read().groupBy("value").count(), [("old", 4999), ("newer", 1), ("new", 1)]
    )


def test_merge_does_not_rescan_upserted_rows_to_count_them(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], expr("id % 4"))
    with rows_moved(spark) as metrics:
        table.merge(spark.range(5000).selectExpr("id", "1 AS arrived"), "first")
    # One pass each to select the latest row per key, consolidate those rows and audit them.
    assert metrics.read <= 3 * 5000
    assert table.read().count() == 5000


def test_merge_splits_skewed_bucket_and_pre_aggregates_hot_key(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = UpsertTable(spark, str(tmp_path), ["key"], ["id"], expr("key div 100000"))
    for start in (0, 10_000):
        ids_df = spark.range(start, start + 10_000, numPartitions=8)
        with rows_by_task(spark) as task_row_counts:
            table.merge(
                ids_df.selectExpr("id", "IF(id % 2 = 0, 0, id) AS key"), f"from {start}"
            )
        assert max(task_row_counts) < 2500
    assert_rows(table.read(), [(19_998, 0), *[(i, i) for i in range(1, 20_000, 2)]])


def test_merge_handles_empty_batches_duplicates_and_null_arrival_times(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], col("id"))
    null_key_rows = [(None, 1, ""), (None, 1, "")]
    batches = [
        [],
        [(1, None, "untimed"), (2, 1, None), (2, 1, None), (3, None, "")],
        null_key_rows,
        [(1, 0, None), (2, None, "untimed")],
    ]
    for i, batch in enumerate(batches):
        table.merge(frame(ARRIVALS_SCHEMA, batch), f"batch {i}")
    assert_rows(table.read(), [(1, 0, None), (2, 1, None), (3, None, "")])
    assert_rows(table.quarantine.read(), null_key_rows)


def test_merge_is_not_committed_if_duplicates_remain(
    spark, frame, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), ["id"], ["arrived"], col("id"))
    monkeypatch.setattr(table, "_latest", lambda df: df)
    with pytest.raises(AuditError):
        table.merge(frame(ARRIVALS_SCHEMA, BATCHES["first"]), "first")
    assert not table.target.exists()
    table.merge(frame(ARRIVALS_SCHEMA, [(1, 1, "a")]), "second")
    with pytest.raises(AuditError):
        table.merge(frame(ARRIVALS_SCHEMA, [(1, 2, "b")]), "third")
    assert_rows(table.read(), [(1, 1, "a")])


def test_audited_write_round_trips_and_rejects_lossy_writes(spark, frame, tmp_path):
    rows = [("mon", 1.5), ("mon", 1.5), (None, None), ("tue", -3.0)]
    audit_df = audited_write(
        frame("day string, x double", rows), str(tmp_path), ["day"]
    )
    assert_rows(
        audit_df, [(side, 4, 1, 1, -3.0, 1.5, 0.0) for side in ("source", "written")]
    )
    assert list(tmp_path.glob("*/day=mon"))

    # Spark stores an empty partition value as null.
    with pytest.raises(AuditError, match="day_nulls"):
        audited_write(
            frame("day string, x double", [("", 1.0)]), str(tmp_path), ["day"]
        )
    assert_rows(SnapshotTable(spark, str(tmp_path)).read(), rows)
