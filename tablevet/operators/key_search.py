"""Candidate key discovery: find the minimal column sets that are unique or nearly unique."""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablevet.functions.fields import Field, get_fields_except, resolve_fields
from tablevet.functions.sql import array, to_aliased_columns
from tablevet.operators.density import frequencies, get_typed_value_fields
from tablevet.operators.frames import create_small_df, union_all
from tablevet.operators.sketches import estimate_distinct

# A set of columns, represented by their indices in the candidate list.
ColumnSet = frozenset[int]

_RESULT_SCHEMA = "key_columns array<string>, distinct_keys bigint, row_count bigint"

_SKETCHES_PER_SCAN = 48

# A task holds one value per row and column set. This many values take about 200 MB.
_VALUES_PER_TASK = 1_000_000

# A value is frequent if it exceeds 1/_PARTS_OF_TABLE of all rows, which bounds the number of such
# values. It causes a straggler if it exceeds 1/_PARTS_OF_TASK of the average rows per task.
_PARTS_OF_TABLE, _PARTS_OF_TASK = 10_000, 4


@dataclass(frozen=True)
class _ColumnStats:
    """A column's exact distinct and row counts, plus (hash, row count) for each frequent value."""

    values: int
    rows: int
    frequent: list[tuple[int, int]]

    def hashes_above(self, threshold: int) -> list[int]:
        return [value_hash for value_hash, count in self.frequent if count > threshold]

    def rows_above(self, threshold: int) -> int:
        return sum(count for _, count in self.frequent if count > threshold)


def candidate_keys(
    df: DataFrame, columns: Sequence[str], min_distinct_ratio: float = 0.95
) -> DataFrame:
    """Find the minimal sets of ``columns`` whose distinct-to-row ratio meets ``min_distinct_ratio``.

    The result is exact for sets of any size. Adding a column never lowers a distinct count, so only
    sets on the boundary between non-keys and keys are enumerated or counted. Sketches estimate that
    boundary, and a wrong estimate only costs another pass of exact counts.
    """
    fields = resolve_fields(df, columns)
    candidates_df = df.selectExpr(
        *[f"{field.sql} AS part{i}" for i, field in enumerate(fields)]
    )
    column_stats = _collect_column_stats(candidates_df) if fields else []
    if not column_stats:
        return create_small_df(df.sparkSession, [], _RESULT_SCHEMA)

    row_count = column_stats[0].rows
    all_cols = frozenset(range(len(fields)))
    min_distinct = Fraction(str(min_distinct_ratio)) * row_count
    counts = {frozenset([i]): stats.values for i, stats in enumerate(column_stats)}
    predicted_keys = _predict(candidates_df, counts, min_distinct)
    boundary = {
        *predicted_keys,
        *_maximal_sets_without_keys(predicted_keys, all_cols),
    } - {frozenset(), *counts}
    pending = list(boundary) or _find_undecided_sets(counts, min_distinct, all_cols)
    while pending:
        # A set's distinct count cannot exceed the product of its columns' distinct counts.
        bounds = {
            cols: math.prod(column_stats[i].values for i in cols) for cols in pending
        }
        counts |= bounds | _count_distinct_per_set(
            candidates_df,
            [s for s in pending if bounds[s] >= min_distinct],
            column_stats,
        )
        pending = _find_undecided_sets(counts, min_distinct, all_cols)

    rows = [
        ([fields[i].name for i in sorted(cols)], counts[cols], row_count)
        for cols in _keys(counts, min_distinct)
    ]
    return create_small_df(df.sparkSession, rows, _RESULT_SCHEMA)


def _keys(counts: Mapping[ColumnSet, int], min_distinct: Fraction) -> list[ColumnSet]:
    return _minimal_sets(
        [cols for cols, count in counts.items() if count >= min_distinct]
    )


def _minimal_sets(sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [cols for cols in sets if not any(other < cols for other in sets)]


def _minimal_hitting_sets(sets: Iterable[ColumnSet]) -> list[ColumnSet]:
    """Return the minimal column sets that intersect every given set."""
    hitting_sets = [frozenset()]
    for cols in sets:
        hitting_sets = _minimal_sets(
            {s if s & cols else s | {i} for s in hitting_sets for i in cols}
        )
    return hitting_sets


def _maximal_sets_without_keys(
    keys: Iterable[ColumnSet], all_cols: ColumnSet
) -> list[ColumnSet]:
    """Return the maximal column sets that contain none of the keys."""
    return [all_cols - excluded for excluded in _minimal_hitting_sets(keys)]


def _find_undecided_sets(
    counts: Mapping[ColumnSet, int], min_distinct: Fraction, all_cols: ColumnSet
) -> list[ColumnSet]:
    """Return the minimal and maximal sets that are neither key supersets nor non-key subsets.

    Evaluating one of them can prune many others. The shorter of the two lists comes first.
    """
    keys = _keys(counts, min_distinct)
    non_key_complements = _minimal_sets(
        [all_cols - cols for cols in counts if counts[cols] < min_distinct]
    )
    minimal = [
        s
        for s in _minimal_hitting_sets(non_key_complements)
        if not any(key <= s for key in keys)
    ]
    maximal = [
        s
        for s in _maximal_sets_without_keys(keys, all_cols)
        if all(s & c for c in non_key_complements)
    ]
    return list(dict.fromkeys(chain(*sorted([minimal, maximal], key=len))))


def _collect_column_stats(df: DataFrame) -> list[_ColumnStats]:
    is_frequent = f"row_count > {df.count() // _PARTS_OF_TABLE}"
    counts_df = frequencies(df, df.columns)
    entry_expr = (
        f"struct({_hash_fields(*get_typed_value_fields(counts_df))}, row_count)"
    )
    stats_df = counts_df.groupBy("column_no").agg(
        *to_aliased_columns(
            values="count(1)",
            rows="sum(row_count)",
            frequent=f"collect_list({entry_expr}) FILTER (WHERE {is_frequent})",
        )
    )
    return [_ColumnStats(*row[1:]) for row in sorted(stats_df.collect())]


def _hash_fields(*fields: Field) -> str:
    return f"xxhash64({', '.join(field.sortable for field in fields)})"


def _predict(
    df: DataFrame, known: Mapping[ColumnSet, int], min_distinct: Fraction
) -> list[ColumnSet]:
    """Predict the minimal keys from approximate distinct counts."""
    fields = get_fields_except(df)
    estimates = dict(known)
    while undecided := _find_undecided_sets(
        estimates, min_distinct, frozenset(range(len(fields)))
    ):
        batch = undecided[:_SKETCHES_PER_SCAN]
        estimates_df = estimate_distinct(
            df, [[fields[i] for i in cols] for cols in batch]
        )
        estimates |= {
            batch[row.set_no]: row.distinct_estimate for row in estimates_df.collect()
        }
    return _keys(estimates, min_distinct)


def _count_distinct_per_set(
    df: DataFrame, sets: Sequence[ColumnSet], column_stats: Sequence[_ColumnStats]
) -> dict[ColumnSet, int]:
    """Compute the exact distinct count of each column set in a single query.

    Rows that match on a set also match on each of its columns, so all sets with a common column
    can share one shuffle with that column as the key. To avoid skew, rows with hot values of the
    shuffle key are instead deduplicated within each task and shuffled on the full column sets.

    Spark would size tasks by shuffle bytes, ignoring that each row then explodes into one value per
    set, and they would spill many times that size. The task count is therefore based on values.
    """
    spark = df.sparkSession
    row_count = column_stats[0].rows
    rows_per_partition = row_count // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    def get_skew_threshold(set_count: int) -> int:
        return min(rows_per_partition // _PARTS_OF_TASK, _VALUES_PER_TASK // set_count)

    def get_num_partitions(value_count: int) -> int:
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(value_count / _VALUES_PER_TASK),
        )

    distinct_dfs, pending = [], dict(enumerate(sets))
    while pending:
        sets_per_col = Counter(sorted(chain(*pending.values())))
        hot_row_counts = {
            i: column_stats[i].rows_above(get_skew_threshold(sets_per_col[i]))
            for i in sets_per_col
        }
        shuffle_key = max(
            sets_per_col,
            key=lambda i: sets_per_col[i] * (row_count - hot_row_counts[i]),
        )
        batch = {
            set_no: pending.pop(set_no)
            for set_no in list(pending)
            if shuffle_key in sets[set_no]
        }
        hot_hashes = column_stats[shuffle_key].hashes_above(
            get_skew_threshold(len(batch))
        )
        is_hot = expr(_hash_fields(get_fields_except(df)[shuffle_key])).isin(hot_hashes)
        hot_df = df.where(is_hot)
        hot_value_count = hot_row_counts[shuffle_key] * len(batch)
        if len(batch) > 1 and hot_value_count > _VALUES_PER_TASK:
            hot_df = hot_df.repartition(get_num_partitions(hot_value_count))
        remaining_df = df.where(~is_hot).repartition(
            get_num_partitions(row_count * len(batch) - hot_value_count),
            f"part{shuffle_key}",
        )
        distinct_dfs += [
            _distinct_values(hot_df, batch),
            _distinct_values(remaining_df, batch),
        ]
    counts = (
        union_all(distinct_dfs).groupBy("set_no").count().collect()
        if distinct_dfs
        else []
    )
    return {sets[set_no]: count for set_no, count in counts}


def _distinct_values(rows: DataFrame, sets: Mapping[int, ColumnSet]) -> DataFrame:
    """Return one ``set_no`` row per distinct value of each column set."""

    def build_column_expr(index: int) -> str:
        set_ids = [str(set_no) for set_no, cols in sets.items() if index in cols]
        if len(set_ids) == len(sets):
            return f"part{index}"
        return f"IF(set_no IN ({', '.join(set_ids)}), part{index}, NULL) AS part{index}"

    exploded_df = rows.selectExpr("*", f"explode({array(map(str, sets))}) AS set_no")
    column_exprs = map(build_column_expr, sorted(frozenset.union(*sets.values())))
    return exploded_df.selectExpr("set_no", *column_exprs).distinct().select("set_no")
