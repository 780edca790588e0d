"""Execution of the check suite for a single table.

A *report* is a DataFrame with one row per check: the fields of ``checks.CheckResult`` and the run
timestamp, ``checked_at``. Together, the six checks take one pass over all columns, two over the
key columns and one over the load column.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from tablevet.config import DEFAULT_LIMITS, CheckSpec, Limits
from tablevet.errors import QueryErrorCapture, EmptyScopeError, format_error
from tablevet.functions.fields import (
    make_unique_column_name,
    check_name_collisions,
    resolve_fields,
)
from tablevet.functions.sql import quote_identifiers
from tablevet.operators.frames import create_small_df, union_all
from tablevet.operators.scope import Partition, Where, apply_scope, require_rows
from tablevet.plans.checks import (
    CHECK_NAMES,
    CHECK_RESULT_SCHEMA,
    CheckResult,
    compute_check_results,
    build_error_result,
    group_checks_by_scan,
)
from tablevet.plans.parallel import run_in_parallel
from tablevet.sources.catalog import read_table

REPORT_SCHEMA = f"{CHECK_RESULT_SCHEMA}, checked_at TIMESTAMP"


def check_table(
    spark: SparkSession,
    table_schema: str,
    table_name: str,
    key_columns: Sequence[str],
    lud_column: str | Column | None = None,
    partition: Partition | None = None,
    *,
    where: Where = None,
    checks: Sequence[str] = CHECK_NAMES,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run checks on a catalog table, optionally filtered by ``partition`` and ``where``.

    See ``CheckSpec`` for the columns and ``apply_scope`` for the scope.

    Raises:
        ValueError: if a name is not a string or the key is not a list of column names.
        TableLoadError: if the table cannot be read or no row is in scope.
    """
    spec = CheckSpec(key_columns, lud_column, limits)
    scoped_df = apply_scope(
        read_table(spark, table_schema, table_name), partition, where
    )
    return run_checks(scoped_df, spec, checks)


def run_checks(
    df: DataFrame, spec: CheckSpec, checks: Sequence[str] = CHECK_NAMES
) -> DataFrame:
    """Run the checks eagerly and return a report that can be reused without recomputation.

    The scans run concurrently as separate queries, so a failure in one does not affect the others.

    Raises:
        TableLoadError: if there are no rows or they cannot be read.
    """
    spark = df.sparkSession
    scans = group_checks_by_scan(spec, checks)
    started_at = datetime.now(UTC)
    scan_results = run_in_parallel(
        spark, partial(run_scan, df, spec), scans, len(scans)
    )
    if not all(scan_results):
        raise EmptyScopeError
    results = sorted(chain(*scan_results), key=lambda result: result.position)
    if all(result.row_count is None for result in results):
        require_rows(df)
    return create_small_df(
        spark, [(*result, started_at) for result in results], REPORT_SCHEMA
    )


def plan_checks(
    df: DataFrame,
    spec: CheckSpec,
    checks: Sequence[str] = CHECK_NAMES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the report as a single lazy query, with separate results for each ``by`` group.

    A check that Spark cannot plan, e.g. because of a missing column, is reported as Error.

    Raises:
        ColumnClashError: if a column in ``by`` has the same name as a report column.
    """
    check_name_collisions(by, [*CheckResult._fields, "checked_at"])
    group_fields = {
        make_unique_column_name(f"_group{i}", df): field
        for i, field in enumerate(resolve_fields(df, by))
    }
    with_groups_df = df.withColumns(
        {alias: expr(field.sql) for alias, field in group_fields.items()}
    )
    spec = replace(spec, ignored=[*spec.ignored, *group_fields])
    scans = [
        _plan_scan(with_groups_df, spec, names, list(group_fields))
        for names in group_checks_by_scan(spec, checks)
    ]
    results_df = union_all(scans).toDF(
        *[field.name for field in group_fields.values()], *CheckResult._fields
    )
    return results_df.withColumn("checked_at", current_timestamp())


def run_scan(df: DataFrame, spec: CheckSpec, names: Sequence[str]) -> list[CheckResult]:
    """Return the results of one scan. On error, retry its checks separately to isolate the cause."""
    with QueryErrorCapture() as attempt:
        return [
            CheckResult(*row)
            for row in compute_check_results(df, spec, names).collect()
        ]
    if len(names) == 1:
        return [build_error_result(names[0], format_error(attempt.error))]
    return run_scan(df, spec, names[:1]) + run_scan(df, spec, names[1:])


def _plan_scan(
    df: DataFrame, spec: CheckSpec, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    with QueryErrorCapture() as attempt:
        return compute_check_results(df, spec, names, by)
    if len(names) == 1:
        return _repeat_result_per_group(
            df, by, build_error_result(names[0], format_error(attempt.error))
        )
    return union_all(
        _plan_scan(df, spec, subset, by) for subset in (names[:1], names[1:])
    )


def _repeat_result_per_group(
    df: DataFrame, by: Sequence[str], result: CheckResult
) -> DataFrame:
    result_df = create_small_df(df.sparkSession, [result], CHECK_RESULT_SCHEMA)
    if not by:
        return result_df
    groups_df = df.select(*quote_identifiers(by)).distinct()
    repeated_df = groups_df.withColumn(
        "_entry", result_df.selectExpr("struct(*)").scalar()
    )
    return repeated_df.select(*quote_identifiers(by), "_entry.*")
