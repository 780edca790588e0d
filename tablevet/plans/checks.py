"""Build lazy result DataFrames for the six checks. Empty input produces no results."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from tablevet.config import CheckSpec, Limits
from tablevet.functions import rules
from tablevet.functions.fields import (
    Field,
    get_fields_except,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import (
    array,
    literal,
    to_aliased_columns,
    quote_identifiers,
    named_struct,
)
from tablevet.operators.density import density
from tablevet.operators.loads import load_counts, summarise_loads
from tablevet.operators.profile import column_profile
from tablevet.operators.uniqueness import key_violations

# The checks in report order. Their names, the keys of their details and the two messages below
# are part of the report format that downstream consumers parse.
FIND_DUPLICATES = "find_duplicates"
FIND_NULLS = "find_nulls"
CHECK_COMPLETENESS = "check_completeness"
VALUES_RANGE = "values_range"
KEY_DENSITY = "key_density"
LUD_DENSITY = "lud_density"
CHECK_NAMES = (
    FIND_DUPLICATES,
    FIND_NULLS,
    CHECK_COMPLETENESS,
    VALUES_RANGE,
    KEY_DENSITY,
    LUD_DENSITY,
)
_ONLY_KEYS_MESSAGE = "Every column is a key column"
_SHORT_HISTORY_MESSAGE = "Insufficient data for moving average calculation"

# Checks that share a single aggregation over all columns.
COLUMN_CHECKS = (FIND_NULLS, CHECK_COMPLETENESS, VALUES_RANGE)

# Checks that share a frequency table when the key is a single column.
KEY_CHECKS = (FIND_DUPLICATES, KEY_DENSITY)

# Checks that fail based on a violation count, which they report as ``observed``.
COUNTING_CHECKS = (FIND_DUPLICATES, FIND_NULLS, CHECK_COMPLETENESS)

_METRICS_TYPE = (
    "ARRAY<STRUCT<column_name: STRING, metric: STRING, metric_value: DOUBLE>>"
)
CHECK_RESULT_SCHEMA = (
    "check_name STRING, position INT, status STRING, row_count BIGINT, observed DOUBLE,"
    f" message STRING, details STRING, metrics {_METRICS_TYPE}"
)

# Map ``summarise_counts`` output to the report fields of both density checks.
_DENSITY_METRICS = {
    "max_count": "most_count",
    "min_count": "least_count",
    "avg_count": "avg_count",
    "distinct_values": "distinct_values",
}
_DENSITY_DETAILS = {
    "max_count": named_struct(value="string(most_value)", count="string(most_count)"),
    "min_count": named_struct(value="string(least_value)", count="string(least_count)"),
    "avg_count": "string(avg_count)",
    "distinct_values": "string(distinct_values)",
}


class CheckResult(NamedTuple):
    """The result of one check.

    Attributes:
        position: the check's 1-based position in the report.
        status: Passed, Failed, Skipped or Error.
        row_count: the number of rows checked.
        observed: the value that determined the status, for checks that can fail.
        message: why the check was skipped or could not run.
        details: the check's findings, as a JSON string.
        metrics: the same findings as ``(column_name, metric, metric_value)`` tuples.
    """

    check_name: str
    position: int
    status: str
    row_count: int | None = None
    observed: float | None = None
    message: str | None = None
    details: str | None = None
    metrics: Sequence[tuple[str, str, float]] = ()


def group_checks_by_scan(
    spec: CheckSpec, checks: Sequence[str] = CHECK_NAMES
) -> list[tuple[str, ...]]:
    """Group the applicable checks by shared table scan, widest scan first."""
    groups = [COLUMN_CHECKS]
    groups += [KEY_CHECKS] if len(spec.keys) == 1 else [(name,) for name in KEY_CHECKS]
    groups += [(LUD_DENSITY,)] if spec.has_load_column else []
    scans = [tuple(name for name in group if name in checks) for group in groups]
    if not any(scans) or not set(checks) <= set(CHECK_NAMES):
        raise ValueError(f"choose checks among {sum(groups, ())}, got {checks!r}")
    return [scan for scan in scans if scan]


def compute_check_results(
    df: DataFrame, spec: CheckSpec, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the results of checks that share a scan, for each ``by`` group."""
    if names[0] in COLUMN_CHECKS:
        return _column_check_results(df, spec, names, by)
    if names[0] in KEY_CHECKS:
        return _key_check_results(df, spec, names, by)
    return _load_check_results(df, spec, by)


def build_error_result(name: str, message: str) -> CheckResult:
    """Build the result for a check that cannot run. Steps before the checks get position 0."""
    position = CHECK_NAMES.index(name) + 1 if name in CHECK_NAMES else 0
    return CheckResult(name, position, rules.ERROR, message=message)


def _result_sql(
    name: str,
    rows: str,
    status: str = literal(rules.PASSED),
    observed: str = "NULL",
    message: str = "NULL",
    details: str = "NULL",
    metrics: str = "array()",
) -> str:
    return named_struct(
        check_name=literal(name),
        position=CHECK_NAMES.index(name) + 1,
        status=status,
        row_count=f"bigint({rows})",
        observed=f"double({observed})",
        message=f"string({message})",
        details=f"string({details})",
        metrics=f"CAST({metrics} AS {_METRICS_TYPE})",
    )


def _column_check_results(
    df: DataFrame, spec: CheckSpec, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    key_fields = resolve_fields(df, spec.keys) if FIND_NULLS in names else []
    non_key_fields = (
        get_fields_except(df, [*spec.keys, *spec.ignored])
        if set(names) != {FIND_NULLS}
        else []
    )
    # If there are no columns to profile, use a constant to still get each group's row count.
    fields = [*key_fields, *non_key_fields] or [Field("", "true", BooleanType())]
    skip_range_fields = key_fields if VALUES_RANGE in names else fields
    profile_df = column_profile(df, fields, by, skip_range_fields)
    is_key = f"column_no < {len(key_fields)}"
    result_exprs = {
        FIND_NULLS: _key_nulls_result_sql(is_key),
        CHECK_COMPLETENESS: (
            _completeness_result_sql(f"NOT {is_key}", spec.limits)
            if non_key_fields
            else _skipped_completeness_result_sql()
        ),
        VALUES_RANGE: _range_result_sql("is_numeric"),
    }
    return _aggregate_results(profile_df, by, *[result_exprs[name] for name in names])


def _key_nulls_result_sql(column_filter: str) -> str:
    total_null_count = f"coalesce(sum(null_count) FILTER (WHERE {column_filter}), 0)"
    return _result_sql(
        FIND_NULLS,
        rows="max(row_count)",
        status=rules.status_from_failure(f"{total_null_count} > 0"),
        observed=total_null_count,
        details=_to_json_sql(
            total_null_count=total_null_count,
            nulls_by_column=_map_by_column("null_count", column_filter),
        ),
        metrics=_column_metrics_sql(column_filter, null_count="null_count"),
    )


def _completeness_result_sql(column_filter: str, limits: Limits) -> str:
    incomplete_count = (
        f"count_if({column_filter} AND {rules.exceeds_null_limit(limits)})"
    )
    return _result_sql(
        CHECK_COMPLETENESS,
        rows="max(row_count)",
        status=rules.status_from_failure(f"{incomplete_count} > 0"),
        observed=incomplete_count,
        details=_to_json_sql(
            nulls_percentage_by_column=_map_by_column(
                rules.format_null_pct(), column_filter
            )
        ),
        metrics=_column_metrics_sql(column_filter, null_pct=rules.floor_null_pct()),
    )


def _skipped_completeness_result_sql() -> str:
    return _result_sql(
        CHECK_COMPLETENESS,
        rows="max(row_count)",
        status=literal(rules.SKIPPED),
        message=literal(_ONLY_KEYS_MESSAGE),
    )


def _range_result_sql(column_filter: str) -> str:
    details_struct = named_struct(
        max="max_text", min="min_text", avg="string(avg_value)"
    )
    return _result_sql(
        VALUES_RANGE,
        rows="max(row_count)",
        details=_to_json_sql(
            values_range_details=_map_by_column(details_struct, column_filter)
        ),
        metrics=_column_metrics_sql(
            column_filter, min="min_value", max="max_value", avg="avg_value"
        ),
    )


def _key_check_results(
    df: DataFrame, spec: CheckSpec, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    if KEY_DENSITY not in names:
        counts_df = key_violations(df, spec.keys, by)
        return _summary_to_results(
            counts_df, by, _duplicates_result_sql("row_count", "duplicate_groups")
        )
    if not spec.keys:
        empty_details = _to_json_sql(
            key_density_details="CAST(map() AS MAP<STRING, STRING>)"
        )
        return _aggregate_results(
            df, by, _result_sql(KEY_DENSITY, rows="count(1)", details=empty_details)
        )
    result_exprs = {
        FIND_DUPLICATES: _duplicates_result_sql(
            "max(total_records)", "max(duplicate_groups)"
        ),
        KEY_DENSITY: _key_density_result_sql(),
    }
    return _aggregate_results(
        density(df, spec.keys, by), by, *[result_exprs[name] for name in names]
    )


def _duplicates_result_sql(rows: str, duplicate_key_count: str) -> str:
    return _result_sql(
        FIND_DUPLICATES,
        rows=rows,
        status=rules.status_from_failure(f"{duplicate_key_count} > 0"),
        observed=duplicate_key_count,
        details=_to_json_sql(duplicated_rows_count=duplicate_key_count),
        metrics=_metrics_sql("'*'", duplicated_rows_count=duplicate_key_count),
    )


def _key_density_result_sql() -> str:
    details_struct = named_struct(
        **_DENSITY_DETAILS, total_records="string(total_records)"
    )
    return _result_sql(
        KEY_DENSITY,
        rows="max(total_records)",
        details=_to_json_sql(key_density_details=_map_by_column(details_struct)),
        metrics=_column_metrics_sql(
            "true", **_DENSITY_METRICS, total_records="total_records"
        ),
    )


def _load_check_results(df: DataFrame, spec: CheckSpec, by: Sequence[str]) -> DataFrame:
    load_column = spec.load_column
    column_name = (
        resolve_field(df, load_column).name
        if isinstance(load_column, str)
        else df.select(load_column).columns[0]
    )
    moving_average = named_struct(
        last_luds_avg="string(trailing_avg)",
        current_count="string(current_count)",
        ratio_to_average="string(ratio)",
        below_acceptable_average=f"status = '{rules.FAILED}'",
        dates_analyzed=named_struct(
            current_date="string(current_load)",
            analyzed_dates="CAST(earlier_loads AS ARRAY<STRING>)",
        ),
    )
    full_details = _to_json_sql(**_DENSITY_DETAILS, moving_average=moving_average)
    short_history_details = _to_json_sql(
        **_DENSITY_DETAILS,
        moving_average=named_struct(error=literal(_SHORT_HISTORY_MESSAGE)),
    )
    result_expr = _result_sql(
        LUD_DENSITY,
        rows="total_records",
        status="status",
        observed="ratio",
        details=f"IF(ratio IS NULL, {short_history_details}, {full_details})",
        metrics=_metrics_sql(
            literal(column_name), **_DENSITY_METRICS, ratio_to_average="ratio"
        ),
    )
    return _summary_to_results(
        summarise_loads(load_counts(df, load_column, by), by, spec.limits),
        by,
        result_expr,
    )


def _summary_to_results(
    summary_df: DataFrame, by: Sequence[str], result_expr: str
) -> DataFrame:
    """Build a check result per group from a summary that has one row per group."""
    return _explode_results(
        summary_df.selectExpr(
            *quote_identifiers(by), f"array({result_expr}) AS _entries"
        ),
        by,
    )


def _aggregate_results(
    rows: DataFrame, by: Sequence[str], *result_exprs: str
) -> DataFrame:
    """Build check results by aggregating the rows of each group."""
    return _explode_results(
        rows.groupBy(*quote_identifiers(by)).agg(
            *to_aliased_columns(_entries=array(result_exprs))
        ),
        by,
    )


def _explode_results(nested_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return nested_df.selectExpr(*quote_identifiers(by), "inline(_entries)").where(
        "row_count > 0"
    )


def _to_json_sql(**fields: str) -> str:
    return f"to_json({named_struct(**fields)}, map('ignoreNullFields', 'false'))"


def _metrics_sql(column_name: str, **values: str) -> str:
    return array(
        named_struct(
            column_name=column_name,
            metric=literal(metric),
            metric_value=f"double({value})",
        )
        for metric, value in values.items()
    )


def _column_metrics_sql(column_filter: str, **values: str) -> str:
    return f"flatten({_collect_in_column_order(_metrics_sql('column_name', **values), column_filter)})"


def _map_by_column(value: str, column_filter: str = "true") -> str:
    return f"map_from_entries({_collect_in_column_order(f'struct(column_name, {value})', column_filter)})"


def _collect_in_column_order(item: str, column_filter: str) -> str:
    indexed_item = named_struct(column_no="column_no", item=item)
    return (
        f"sort_array(collect_list({indexed_item}) FILTER (WHERE {column_filter})).item"
    )
