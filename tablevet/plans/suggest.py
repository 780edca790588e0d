"""Config suggestions based on a table's profile and the configs of other tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    DateType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablevet.config import DEFAULT_LIMITS
from tablevet.functions import numbers, rules
from tablevet.functions.fields import Field, get_fields_except
from tablevet.functions.sql import literal
from tablevet.functions.text import is_blank
from tablevet.operators.frames import create_small_df
from tablevet.operators.profile import measure_columns
from tablevet.operators.sketches import estimate_distinct
from tablevet.plans.parallel import run_in_parallel

_PROPOSAL_SCHEMA = (
    "table_name string, configured boolean, row_count bigint, key_columns array<string>,"
    " key_uniqueness double, lud_column string, partition_column string"
)

# Types suitable for key, load or partition columns, as opposed to measures.
_CANDIDATE_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Dates formatted as YYYY-MM-DD or YYYYMMDD.
_DATE_PATTERN = r"^(19|20)[0-9]{2}-?(0[1-9]|1[0-2])-?(0[1-9]|[12][0-9]|3[01])\z"

# Column name suffixes that suggest an identifier, and words that suggest a load column.
_IDENTIFIER_WORDS = {"code", "id", "key", "no", "number", "ref", "serial", "uuid"}
_LOAD_WORDS = {
    "imported",
    "landed",
    "load",
    "loaded",
    "modified",
    "snapshot",
    "synced",
    "updated",
}

# Distinct count estimates within this factor of each other may differ only by estimation error.
_ESTIMATE_NOISE_FACTOR = 1.05


@dataclass(frozen=True)
class _NamingConventions:
    """Lowercase names of the key, load and partition columns used by other tables."""

    key: set[str]
    load: set[str]
    partition: set[str]


@dataclass(frozen=True)
class _CandidateColumn:
    """A potential key, load or partition column, with its estimated distinct count."""

    field: Field
    values: int
    null_count: int
    is_time: bool
    is_numeric: bool
    mean_length: float

    @property
    def words(self) -> list[str]:
        return self.field.name.lower().split("_")

    @property
    def is_identifier(self) -> bool:
        return self.words[-1] in _IDENTIFIER_WORDS

    @property
    def is_measure(self) -> bool:
        return self.is_numeric and not self.is_identifier and not self.is_time

    def is_among(self, names: set[str]) -> bool:
        return self.field.name.lower() in names


def suggest_configs(
    tables: Mapping[str, DataFrame],
    configs: DataFrame,
    min_uniqueness: float = 0.9,
    parallel_runs: int = 8,
) -> DataFrame:
    """Suggest key, load and partition columns for each of the named tables.

    Only columns within the default null limit are considered, counting blank strings as missing:

    * The key is built greedily, preferring identifier and temporal columns, until its ratio of
      distinct values to distinct rows reaches ``min_uniqueness``. ``key_uniqueness`` estimates
      the final ratio. A unique, non-null column is assumed to be a loader-generated surrogate
      key, on which the key checks could never fail, so it is used only if no other identifier
      yields a key. A table with only identifiers is treated as a junction table, keyed on all
      of its columns.
    * The load column holds dates or timestamps, preferably with low cardinality.
    * The partition column is a non-key string column that is not mostly numeric, preferably with
      both many distinct values and many rows per value.

    Columns with the same role in other tables are preferred. A table's own config is ignored, so
    the suggestion is independent even if the table is already ``configured``. A role with no
    suitable column is null.
    """
    spark = configs.sparkSession
    config_rows = [row for row in configs.collect() if row.table_name is not None]

    def propose_for_table(name: str) -> tuple:
        other_configs = [
            row for row in config_rows if row.table_name.lower() != name.lower()
        ]
        proposal = _propose_config(
            tables[name], _infer_naming_conventions(other_configs), min_uniqueness
        )
        return name, len(other_configs) < len(config_rows), *proposal

    return create_small_df(
        spark,
        run_in_parallel(spark, propose_for_table, tables, parallel_runs),
        _PROPOSAL_SCHEMA,
    )


def _infer_naming_conventions(config_rows: Sequence[Row]) -> _NamingConventions:
    def normalise_names(columns: Iterable[str | None]) -> set[str]:
        return {column.lower() for column in columns if column}

    return _NamingConventions(
        key=normalise_names(
            column for row in config_rows for column in row.key_columns or ()
        ),
        load=normalise_names(row.lud_column for row in config_rows),
        partition=normalise_names(row.partition_column for row in config_rows),
    )


def _propose_config(
    df: DataFrame, conventions: _NamingConventions, min_uniqueness: float
) -> tuple:
    row_count, distinct_rows, candidates = _profile_table(df)
    load_col = max(
        (col for col in candidates if col.is_time),
        key=lambda col: (
            col.is_among(conventions.load),
            not _LOAD_WORDS.isdisjoint(col.words),
            -col.values,
        ),
        default=None,
    )
    key, key_cardinality = _find_key(
        df, candidates, load_col, conventions, distinct_rows, min_uniqueness
    )
    partition_col = max(
        (
            col
            for col in candidates
            if col.field.is_text and not (col.is_time or col.is_measure or col in key)
            if col.is_among(conventions.partition) or 2 * col.values <= distinct_rows
        ),
        key=lambda col: (
            col.is_among(conventions.partition),
            not col.is_identifier,
            min(col.values, distinct_rows / col.values),
            -col.mean_length,
        ),
        default=None,
    )
    return (
        row_count,
        [col.field.name for col in candidates if col in key] or None,
        min(key_cardinality / distinct_rows, 1.0) if key else None,
        load_col and load_col.field.name,
        partition_col and partition_col.field.name,
    )


def _find_key(
    df: DataFrame,
    candidates: Sequence[_CandidateColumn],
    load_col: _CandidateColumn | None,
    conventions: _NamingConventions,
    distinct_rows: int,
    min_uniqueness: float,
) -> tuple[list[_CandidateColumn], int]:
    """Return the key columns and their estimated cardinality, or ``([], 0)`` if no key is found."""
    if len(candidates) == len(df.columns) and all(
        col.is_identifier for col in candidates
    ):
        return list(candidates), distinct_rows

    def is_surrogate_key(col: _CandidateColumn) -> bool:
        is_unique = (
            col.null_count == 0 and col.values * _ESTIMATE_NOISE_FACTOR >= distinct_rows
        )
        return is_unique and not col.is_among(conventions.key)

    min_cardinality = min_uniqueness * distinct_rows
    natural_candidates = [
        col for col in candidates if not (is_surrogate_key(col) or col.is_measure)
    ]
    seed_cols = [
        col
        for col in natural_candidates
        if col.is_identifier or col.is_among(conventions.key)
    ]
    key, key_cardinality = _build_key_greedily(
        df, seed_cols, natural_candidates, load_col, conventions, min_cardinality
    )
    return (
        (key, key_cardinality)
        if key
        else _build_key_greedily(
            df, candidates, candidates, load_col, conventions, min_cardinality
        )
    )


def _build_key_greedily(
    df: DataFrame,
    seed_cols: Sequence[_CandidateColumn],
    candidates: Sequence[_CandidateColumn],
    load_col: _CandidateColumn | None,
    conventions: _NamingConventions,
    min_cardinality: float,
) -> tuple[list[_CandidateColumn], int]:
    """Start from a seed column and add columns, one scan each, until ``min_cardinality`` is met."""
    key, key_cardinality = [], 0
    # A temporal column alone does not identify an entity, so a key never starts with one.
    cardinality_if_added = {col: col.values for col in seed_cols if not col.is_time}

    def score_candidate(col: _CandidateColumn) -> tuple:
        is_known_key = col.is_among(conventions.key)
        completes_key = cardinality_if_added[col] >= min_cardinality
        # Among columns that complete the key, prefer low cardinality: it is least likely to do so
        # by chance. Penalise the load column, since it would mask re-delivered duplicates.
        penalty = 2 if col == load_col else 1
        cardinality_score = (
            -col.values * penalty
            if completes_key
            else cardinality_if_added[col] / penalty
        )
        is_first_temporal = col.is_time and not any(key_col.is_time for key_col in key)
        return (
            is_known_key or is_first_temporal or col.is_identifier,
            completes_key,
            is_known_key,
            cardinality_score,
            -col.mean_length,
        )

    while improving_cols := [
        col
        for col, n in cardinality_if_added.items()
        if n > key_cardinality * _ESTIMATE_NOISE_FACTOR
    ]:
        key.append(max(improving_cols, key=score_candidate))
        key_cardinality, remaining_cols = cardinality_if_added[key[-1]], [
            col for col in candidates if col not in key
        ]
        if key_cardinality >= min_cardinality:
            return _prune_redundant_columns(df, key, key_cardinality, min_cardinality)
        extended_keys = [
            [col.field for col in (*key, extra_col)] for extra_col in remaining_cols
        ]
        estimates = (
            estimate_distinct(df, extended_keys).collect() if remaining_cols else []
        )
        cardinality_if_added = {
            remaining_cols[row.set_no]: row.distinct_estimate
            for row in sorted(estimates)
        }
    return [], 0


def _prune_redundant_columns(
    df: DataFrame,
    key: list[_CandidateColumn],
    key_cardinality: int,
    min_cardinality: float,
) -> tuple[list[_CandidateColumn], int]:
    """Drop key columns made redundant by columns that were added later."""
    while len(key) > 2:
        reduced_keys = [
            [col.field for col in key if col != dropped_col] for dropped_col in key
        ]
        meets_threshold = f"distinct_estimate >= {max(min_cardinality, key_cardinality / _ESTIMATE_NOISE_FACTOR)}"
        last_match = max(
            estimate_distinct(df, reduced_keys).where(meets_threshold).collect(),
            default=None,
        )
        if last_match is None:
            break
        key, key_cardinality = (
            key[: last_match.set_no] + key[last_match.set_no + 1 :],
            last_match.distinct_estimate,
        )
    return key, key_cardinality


def _profile_table(df: DataFrame) -> tuple[int, int, list[_CandidateColumn]]:
    """Return the row count, the estimated distinct row count and the candidate columns."""
    columns = get_fields_except(df)
    fields = [field for field in columns if isinstance(field.dtype, _CANDIDATE_TYPES)]
    row_hash = Field(
        "*", f"xxhash64({', '.join(c.sortable for c in columns)})", LongType()
    )
    estimates = sorted(
        estimate_distinct(df, [[field] for field in (*fields, row_hash)]).collect()
    )
    if not estimates:
        return 0, 0, []
    is_sparse = rules.exceeds_null_limit(DEFAULT_LIMITS, "null_count + blank_count")
    candidates = []
    for row in sorted(
        measure_columns(df, fields, _candidate_measures)
        .where(f"NOT {is_sparse}")
        .collect()
    ):
        cardinality = estimates[row.column_no].distinct_estimate
        if cardinality > 1 + (row.null_count > 0):
            stats = row.null_count, row.is_time, row.is_numeric, row.mean_length
            candidates.append(
                _CandidateColumn(fields[row.column_no], cardinality, *stats)
            )
    return estimates[-1].total_records, estimates[-1].distinct_estimate, candidates


def _candidate_measures(field: Field) -> dict[str, str]:
    """Build profiling aggregates that classify a column by majority, to tolerate dirty values."""
    text = field.as_text
    is_time = isinstance(field.dtype, _TIME_TYPES)

    def majority_matches(condition: str) -> str:
        return f"2 * count_if({condition}) > count({field.sql})"

    is_date_string = (
        f"octet_length({text}) IN (8, 10) AND {text} RLIKE {literal(_DATE_PATTERN)}"
    )
    is_numeric_string = f"{numbers.try_parse_double(text)} IS NOT NULL"
    return {
        "null_count": f"count(1) - count({field.sql})",
        "blank_count": f"count_if({is_blank(text)})" if field.is_text else "0L",
        "is_time": "true" if is_time else majority_matches(is_date_string),
        "is_numeric": (
            majority_matches(is_numeric_string) if field.is_text else str(not is_time)
        ),
        "mean_length": f"avg(octet_length({text}))" if field.is_text else "0D",
    }
