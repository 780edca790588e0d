"""Run checks on multiple tables, driven by a config table.

The config table has one row per check run, with the columns ``config_id``, ``table_schema``,
``table_name``, ``key_columns``, ``lud_column``, ``partition_column`` and ``partition_values``.
It is maintained by hand, so any row may be invalid, and a bad row must not block the others.

The functions here accept ``schemas``, a mapping that overrides the configured schema names, so
that the same configs work for both staging and production.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cache, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, count_if, explode, when

from tablevet.config import DEFAULT_LIMITS, CheckSpec, Limits
from tablevet.errors import (
    QueryErrorCapture,
    EmptyScopeError,
    TableLoadError,
    format_error,
    reading,
)
from tablevet.functions.fields import make_unique_column_name, get_name_normalizer
from tablevet.operators.frames import create_small_df
from tablevet.operators.scope import in_partition
from tablevet.plans.checks import (
    LUD_DENSITY,
    CheckResult,
    compute_check_results,
    build_error_result,
)
from tablevet.plans.parallel import run_in_parallel
from tablevet.plans.suite import REPORT_SCHEMA, run_scan, group_checks_by_scan
from tablevet.sources.catalog import qualified_table_name, read_table

_OUTCOME_SCHEMA = "config_id BIGINT, outcome STRING, row_count BIGINT, message STRING"


@dataclass(frozen=True, eq=False)
class _Scope:
    """A table and a row filter. Configs with the same table and filter share one instance."""

    table: DataFrame
    condition: Column


@dataclass
class _ConfigRun:
    """The validation state of one config row. A rejected config may have no scope."""

    config_id: int
    outcome: str
    message: str | None = None
    spec: CheckSpec | None = None
    scope: _Scope | None = None
    row_count: int | None = None


def guard_configs(
    configs_df: DataFrame,
    schemas: Mapping[str, str] | None = None,
    parallel_scans: int = 8,
) -> DataFrame:
    """Report whether the checks of each config can run, without running them.

    ``outcome`` is ``invalid`` for a malformed config, ``unreadable`` if the table or partition
    column is missing, ``empty`` if no row is in scope, and otherwise ``ready``. All scopes of one
    table are counted in a single scan.
    """
    runs = _validate_configs(configs_df, schemas or {}, DEFAULT_LIMITS, parallel_scans)
    rows = [(run.config_id, run.outcome, run.row_count, run.message) for run in runs]
    return create_small_df(configs_df.sparkSession, rows, _OUTCOME_SCHEMA)


def run_configs(
    configs_df: DataFrame,
    schemas: Mapping[str, str] | None = None,
    limits: Limits = DEFAULT_LIMITS,
    parallel_scans: int = 8,
) -> DataFrame:
    """Run the checks for every config and return the reports, keyed by ``config_id``.

    Configs that ``guard_configs`` rejects get a single result, ``load``, with the status Error.
    Configs that run the same checks on a table share its scans, regardless of scope. Scans run
    concurrently so that small tables do not leave the cluster idle.
    """
    spark = configs_df.sparkSession
    started_at = datetime.now(UTC)
    error_results = []
    shared_scans = defaultdict(list)
    for run in _validate_configs(configs_df, schemas or {}, limits, parallel_scans):
        if run.outcome != "ready":
            error_results.append(
                (run.config_id, build_error_result("load", run.message))
            )
            continue
        for names in group_checks_by_scan(run.spec):
            columns = (
                run.spec.load_column if LUD_DENSITY in names else tuple(run.spec.keys)
            )
            shared_scans[names, run.scope.table, columns].append(run)

    def run_shared_scan(scan_key: tuple) -> list[tuple[int, CheckResult]]:
        runs = shared_scans[scan_key]
        results_by_scope = _scan_scopes(
            _distinct_scopes(runs), runs[0].spec, names=scan_key[0]
        )
        return [
            (run.config_id, result)
            for run in runs
            for result in results_by_scope[run.scope]
        ]

    results = chain(
        error_results,
        *run_in_parallel(spark, run_shared_scan, shared_scans, parallel_scans),
    )
    rows = [(config_id, *result, started_at) for config_id, result in results]
    return create_small_df(spark, rows, f"config_id BIGINT, {REPORT_SCHEMA}")


def _validate_configs(
    configs_df: DataFrame,
    schemas: Mapping[str, str],
    limits: Limits,
    parallel_scans: int,
) -> list[_ConfigRun]:
    spark = configs_df.sparkSession
    normalize_name = get_name_normalizer(configs_df)
    table_cache = {}
    schema_overrides = {name.lower(): target for name, target in schemas.items()}

    def load_table(table_schema: str | None, table_name: str | None) -> DataFrame:
        resolved_schema = table_schema and schema_overrides.get(
            table_schema.lower(), table_schema
        )
        name = normalize_name(qualified_table_name(resolved_schema, table_name))
        if name not in table_cache:
            table_cache[name] = read_table(spark, resolved_schema, table_name)
        return table_cache[name]

    @cache
    def resolve_scope(
        table_schema: str, table_name: str, column: str | None, values: tuple
    ) -> _Scope:
        df = load_table(table_schema, table_name)
        with reading("apply the scope"):
            return _Scope(
                df, in_partition(df, None if column is None else {column: values})
            )

    runs = [
        _resolve_config(config, resolve_scope, limits)
        for config in configs_df.collect()
    ]
    runs_by_table = defaultdict(list)
    for run in runs:
        if run.scope is not None:
            runs_by_table[run.scope.table].append(run)
    run_in_parallel(spark, _count_rows, runs_by_table.values(), parallel_scans)
    return runs


def _resolve_config(
    config: Row, resolve_scope: Callable[..., _Scope], limits: Limits
) -> _ConfigRun:
    try:
        spec = CheckSpec(config.key_columns, config.lud_column, limits)
        scope = resolve_scope(
            config.table_schema,
            config.table_name,
            config.partition_column,
            tuple(config.partition_values or ()),
        )
    except ValueError as error:
        return _ConfigRun(config.config_id, "invalid", format_error(error))
    except TableLoadError as error:
        return _ConfigRun(config.config_id, "unreadable", format_error(error))
    return _ConfigRun(config.config_id, "ready", spec=spec, scope=scope)


def _count_rows(runs: Sequence[_ConfigRun]) -> None:
    """Count rows for all scopes of a table in one scan, retrying each separately on failure."""
    scopes = _distinct_scopes(runs)
    with QueryErrorCapture() as capture:
        counts = (
            _filter_to_scopes(scopes)
            .agg(*[count_if(scope.condition) for scope in scopes])
            .first()
        )
    for run in runs:
        if capture.error is None:
            run.row_count = counts[scopes.index(run.scope)]
            if run.row_count == 0:
                run.outcome, run.message = "empty", format_error(EmptyScopeError())
        elif len(scopes) > 1:
            _count_rows([run])
        else:
            run.outcome, run.message = "unreadable", format_error(capture.error)


def _scan_scopes(
    scopes: Sequence[_Scope], spec: CheckSpec, names: Sequence[str]
) -> dict[_Scope, list[CheckResult]]:
    """Check a table's scopes in one scan, falling back to one scan per scope on failure."""
    if len(scopes) > 1:
        with QueryErrorCapture():
            return _scan_tagged_scopes(scopes, spec, names)
    return {
        scope: run_scan(_filter_to_scopes([scope]), spec, names) for scope in scopes
    }


def _scan_tagged_scopes(
    scopes: Sequence[_Scope], spec: CheckSpec, names: Sequence[str]
) -> dict[_Scope, list[CheckResult]]:
    """Tag each row with the scopes it matches and run the checks grouped by tag."""
    scope_tags = array(*[when(scope.condition, i) for i, scope in enumerate(scopes)])
    tag_column = make_unique_column_name("_scope", scopes[0].table)
    tagged_df = (
        _filter_to_scopes(scopes)
        .withColumn(tag_column, explode(scope_tags))
        .where(f"{tag_column} IS NOT NULL")
    )
    results_df = compute_check_results(
        tagged_df, replace(spec, ignored=[tag_column]), names, [tag_column]
    )
    results_by_scope = {scope: [] for scope in scopes}
    for i, *result in results_df.collect():
        results_by_scope[scopes[i]].append(CheckResult(*result))
    return results_by_scope


def _distinct_scopes(runs: Sequence[_ConfigRun]) -> list[_Scope]:
    return list(dict.fromkeys(run.scope for run in runs))


def _filter_to_scopes(scopes: Sequence[_Scope]) -> DataFrame:
    return scopes[0].table.where(reduce(or_, (scope.condition for scope in scopes)))
