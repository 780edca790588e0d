"""Test helpers for comparing results and inspecting query plans."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from tablevet.metering import (
    changes,
    keys,
    measures,
    nulls,
    reports,
    scopes,
    skew,
    streams,
    volumes,
    writes,
)
from tablevet.sources.files import Files

# All warehouse jobs, keyed by name.
JOBS = {
    name: job
    for module in (
        changes,
        keys,
        measures,
        nulls,
        reports,
        scopes,
        skew,
        streams,
        volumes,
        writes,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_selected_jobs(request, spark, folder, jobs=JOBS):
    """Run the jobs for a module's selected tests concurrently and return their futures by name.

    On small tables each job uses little more than one core, so this saves most of the runtime.
    """

    def run_job(name):
        df = jobs[name](spark, folder)
        rows = df.collect()
        return SimpleNamespace(dtypes=df.dtypes, collect=lambda: rows)

    tests = [item for item in request.session.items if item.module is request.module]
    names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def read_table_rows(folder, name):
    """Read a warehouse table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


@cache
def warehouse_views(folder):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df, relation):
    """Assert that the DataFrame has the same schema and rows as a DuckDB relation."""
    types = [str(dtype).lower() for dtype in relation.dtypes]
    expected = zip(relation.columns, types, strict=True)
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in expected
    ]
    assert_rows(df, relation.fetchall())


def assert_rows(df, expected):
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(map(_same, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual) == len(expected)


def executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def _capture_stages(spark):
    """Capture the status store records of the Spark stages run inside the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def run_marker_stage():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield stages
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        try:
            stages.append(context.statusStore().lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    # In a long session, the status store evicts skipped stages first, then the oldest executed
    # ones. If the start marker is still present, no stage executed inside the block was evicted.
    assert context.statusStore().lastStageAttempt(start_stage_id).numCompleteTasks()


@contextmanager
def rows_moved(spark):
    """Count the rows ``read`` from storage and ``shuffled`` by the jobs inside the block."""
    metrics = SimpleNamespace(read=0, shuffled=0)
    with _capture_stages(spark) as stages:
        yield metrics
    for stage in stages:
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()


@contextmanager
def task_memory(spark):
    """Capture the peak execution memory, in bytes, of each task run inside the block."""
    store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = []
    with _capture_stages(spark) as stages:
        yield peak_bytes
    for stage in stages:
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for i in range(tasks.size()):
            peak_bytes.append(tasks.apply(i).taskMetrics().get().peakExecutionMemory())


@contextmanager
def rows_by_task(spark):
    """Capture the number of shuffle records read by each task run inside the block."""
    store = spark.sparkContext._jsc.sc().statusStore()
    records_read = []
    with _capture_stages(spark) as stages:
        yield records_read
    for stage in stages:
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for i in range(tasks.size()):
            records_read.append(
                tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
            )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number):
    """Simulate a crash on the n-th write, after its files are written but before the commit."""
    commit_counter = count(1)
    original_create_text = Files.create_text

    def create_text_or_fail(fs, path, text):
        if next(commit_counter) == number:
            raise Stopped
        original_create_text(fs, path, text)

    with patch.object(Files, "create_text", create_text_or_fail):
        yield


def _order(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)]


def _same(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
