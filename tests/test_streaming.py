"""Tests that monitors match batch results regardless of micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from tablevet import CheckSpec, metric_rows, plan_checks, run_checks
from tablevet.metering.warehouse import BY_DISTRICT, READINGS_SPEC, READINGS_SCHEMA
from tablevet.operators.density import density
from tablevet.operators.loads import load_counts, summarise_loads
from tablevet.operators.ranges import column_metrics
from tablevet.plans.checks import COUNTING_CHECKS
from tablevet.streaming.cleaning import StreamCleaner
from tablevet.streaming.columns import ColumnMetricsMonitor
from tablevet.streaming.keys import DuplicateKeyMonitor, KeyDensityMonitor
from tablevet.streaming.loads import LoadReportMonitor, LoadVolumeMonitor
from tablevet.streaming.monitor import parquet_stream, streaming_session
from tablevet.streaming.reports import BatchReportMonitor
from tests.support import Stopped, assert_rows, rows_moved, stop_at_commit


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, awkward_folder, tmp_path, inbox):
    """Provide a function that streams randomly ordered readings to a monitor in three batches.

    It injects two failures: one before a batch is stored, and one after a batch is stored but
    before Spark commits it. It returns the final results and a DataFrame of all input rows.
    """
    readings = pq.read_table(awkward_folder / "meter_readings.parquet")
    row_order = random.Random(3).sample(range(len(readings)), len(readings))
    stream = parquet_stream(spark, str(inbox), READINGS_SCHEMA, files_per_batch=1)

    def write_batch(batch_id):
        pq.write_table(
            readings.take(row_order[batch_id::3]), inbox / f"{batch_id}.parquet"
        )

    def run_monitor(monitor_class, *arguments):
        class FailAfterStoreMonitor(monitor_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                if batch_id == 1:
                    raise Stopped

        arguments = (spark, str(tmp_path / "monitor"), *arguments)
        write_batch(0)
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(1):
            monitor_class(*arguments).catch_up(stream)
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            FailAfterStoreMonitor(*arguments).catch_up(stream)
        write_batch(2)
        return monitor_class(*arguments).catch_up(stream), spark.read.parquet(
            str(inbox)
        )

    return run_monitor


def test_duplicate_keys(spark, run):
    result, input_df = run(DuplicateKeyMonitor, READINGS_SPEC.keys, "ingested_at")
    ingestion_bounds = F.min("ingested_at"), F.max("ingested_at")
    counts_df = input_df.groupBy(*READINGS_SPEC.keys).agg(
        count("*").alias("n"), *ingestion_bounds
    )
    assert_rows(result, counts_df.where("n > 1").collect())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_key_density(run):
    result, input_df = run(KeyDensityMonitor, READINGS_SPEC.keys)
    assert_rows(
        result,
        density(input_df, READINGS_SPEC.keys)
        .drop("most_value", "least_value")
        .collect(),
    )


def test_load_volume(run):
    result, input_df = run(LoadVolumeMonitor, READINGS_SPEC, BY_DISTRICT)
    counts_df = load_counts(input_df, "load_date", BY_DISTRICT)
    assert_rows(result, summarise_loads(counts_df, BY_DISTRICT).collect())


def test_load_reports(run):
    result, input_df = run(LoadReportMonitor, READINGS_SPEC, BY_DISTRICT)
    report_df = plan_checks(
        input_df, READINGS_SPEC, COUNTING_CHECKS, ["district", "load_date"]
    )
    by_load = report_df.groupBy("district", "load_date", "row_count")
    expected = by_load.pivot("check_name", list(COUNTING_CHECKS)).agg(
        expr("max(bigint(observed))")
    )
    assert_rows(result.drop("status"), expected.collect())


def test_column_metrics(run):
    columns = ["usage_kwh", "retries"]
    result, input_df = run(ColumnMetricsMonitor, columns, "ingested_at")
    hourly_df = input_df.withColumn("hour", window("ingested_at", "1 hour").start)
    assert_rows(result, column_metrics(hourly_df, columns, ["hour"]).collect())


def test_each_record_is_written_once_and_unchanged(run):
    result, input_df = run(StreamCleaner, READINGS_SPEC.keys, "reading_id")
    expected = [
        (
            *row,
            (
                "quarantine"
                if any(row[key] is None for key in READINGS_SPEC.keys)
                else "accepted"
            ),
        )
        for row in {row.reading_id: row for row in input_df.collect()}.values()
    ]
    assert_rows(result, expected)


def test_cleaner_shuffles_batch_once_without_counting_rows(spark, tmp_path, inbox):
    input_df = spark.range(100).selectExpr(
        "id div 2 AS id", "nullif(id div 10, 0) AS key"
    )
    input_df.write.mode("append").parquet(str(inbox))
    cleaner = StreamCleaner(spark, str(tmp_path / "monitor"), ["key"], "id")
    with rows_moved(spark) as io_metrics:
        result = cleaner.catch_up(parquet_stream(spark, str(inbox), input_df.schema))
    assert io_metrics.shuffled == 100
    assert_rows(
        result.groupBy("destination").count(), [("accepted", 45), ("quarantine", 5)]
    )


@pytest.mark.parametrize(
    "stop_at", [2, None], ids=["between the writes", "after both writes"]
)
def test_ids_from_failed_batch_are_deduplicated_after_restart(
    spark, frame, tmp_path, inbox, stop_at
):
    class FailAfterStoreCleaner(StreamCleaner):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise Stopped

    schema = "id int, key string"
    first_batch = [(1, ""), (1, ""), (2, None), (2, None), (None, "a")]
    arguments = (spark, str(tmp_path / "monitor"), ["key"], "id")
    stream = parquet_stream(spark, str(inbox), schema, files_per_batch=1)

    def write_batch(rows):
        frame(schema, rows).coalesce(1).write.mode("append").parquet(str(inbox))

    write_batch(first_batch)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        stop_at
    ):
        FailAfterStoreCleaner(*arguments).catch_up(stream)
    write_batch([])
    write_batch([*first_batch, (3, "")])
    accepted = [(*row, "accepted") for row in [(1, ""), (None, "a"), (3, "")]]
    assert_rows(
        StreamCleaner(*arguments).catch_up(stream), [*accepted, (2, None, "quarantine")]
    )


def test_batch_report_monitor_writes_one_report_per_batch(spark, run, inbox):
    result, _ = run(BatchReportMonitor, READINGS_SPEC)
    batches = [
        spark.read.parquet(str(inbox / f"{batch_id}.parquet")) for batch_id in range(3)
    ]
    expected = [
        (batch_id, *row)
        for batch_id, batch in enumerate(batches)
        for row in metric_rows(run_checks(batch, READINGS_SPEC)).collect()
    ]
    assert_rows(metric_rows(result, ["batch_id"]), expected)


@pytest.mark.parametrize(
    ("monitor_class", "arguments"),
    [
        (StreamCleaner, (["key"], "id")),
        (KeyDensityMonitor, (["id", "key"],)),
        (LoadReportMonitor, (CheckSpec(["key"], "day"),)),
    ],
)
def test_incremental_batch_io_is_independent_of_history_size(
    spark, tmp_path, monitor_class, arguments
):
    def measure_incremental_io(history_size):
        inbox = str(tmp_path / f"inbox{history_size}")
        batch_metrics = []
        monitor = monitor_class(
            spark, str(tmp_path / f"monitor{history_size}"), *arguments
        )
        new_and_replayed_ids = spark.range(50_000, 50_100).union(spark.range(1))
        for ids in (spark.range(history_size), new_and_replayed_ids):
            input_df = ids.selectExpr("id", "id div 2 AS key", "id div 2 % 3 AS day")
            input_df.coalesce(1).write.mode("append").parquet(inbox)
            with rows_moved(spark) as io_metrics:
                monitor.catch_up(parquet_stream(spark, inbox, input_df.schema))
            batch_metrics.append(io_metrics)
        return batch_metrics[-1]

    short_history_io = measure_incremental_io(2000)
    long_history_io = measure_incremental_io(20_000)
    assert long_history_io == short_history_io and 101 <= long_history_io.read < 300


def test_streaming_session_extends_config_without_modifying_parent(spark, setting):
    setting("spark.sql.shuffle.partitions", "5")
    original_conf = spark.conf.getAll
    session = streaming_session(spark)
    assert (
        spark.conf.getAll == original_conf
        and original_conf.items() < session.conf.getAll.items()
    )
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_streaming_session_supports_reconfigured_parent(spark, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", "5")
    original_dir = spark.conf.get("spark.checkpoint.dir")
    reconfigured = SparkSession.builder.config(
        "spark.checkpoint.dir", str(tmp_path)
    ).getOrCreate()
    try:
        assert (
            streaming_session(reconfigured).conf.get("spark.sql.shuffle.partitions")
            == "5"
        )
    finally:
        SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()


def test_stream_without_files_returns_empty_results(spark, tmp_path, inbox):
    monitor = LoadReportMonitor(
        spark, str(tmp_path / "monitor"), READINGS_SPEC, BY_DISTRICT
    )
    assert monitor.catch_up(
        parquet_stream(spark, str(inbox), READINGS_SCHEMA)
    ).isEmpty()
