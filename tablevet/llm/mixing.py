"""Sample a corpus to target proportions using iterative proportional fitting (raking).

Token counts are aggregated by *cell*: one value from each margin, such as a source, a language and
a topic. Cell weights are raked one margin at a time until each value's expected token count meets
its target. Each document is then sampled with its cell's weight as the probability.

Only built-in Spark expressions are used, and iteration runs over the aggregated cells alone.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tablevet.functions.fields import (
    get_fields_except,
    make_unique_column_name,
    resolve_field,
)
from tablevet.llm.groups import hash_uniform
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

_CELLS_PER_TASK = 200_000
_SWEEPS_PER_JOB = 4

# Cap the weight, which otherwise grows with every sweep for a cell that cannot meet its target.
_MAX_WEIGHT = 1e30


@dataclass(frozen=True)
class Margin:
    """The target distribution of tokens over the values of one column.

    Attributes:
        shares: relative target shares by value. Unlisted values get a share of zero.
        temperature: if ``shares`` is not set, each value's share is proportional to its token count
            raised to this power: 1 keeps the original distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[object, float] | None = None
    temperature: float = 1.0

    def share(self, value: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.temperature)
        cases = [
            when(value.eqNullSafe(key), float(share))
            for key, share in self.shares.items()
        ]
        return coalesce(*cases, lit(0.0))


def mix_to_targets(
    docs: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 120,
) -> DataFrame:
    """Add or overwrite each row's sampling ``probability`` and ``sampled`` flag.

    Sampling is without replacement. A value with too few tokens for its target is sampled in full,
    and the shortfall is redistributed proportionally within its margin. If targets conflict, the
    last margin takes priority. Null is treated as a regular value, and rows with a null or
    non-positive token count are never sampled. The random draw depends only on the id and the seed,
    so rows with the same id, including null, get the same draw. Empty input yields empty output.

    Args:
        fraction: target sample size as a fraction of all tokens.
        tolerance: raking converges when a sweep changes no probability by more than this.
        max_sweeps: iteration limit. Raking stops with a warning if it has not converged by then.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError("there is at least one margin, and fraction lies in (0, 1]")
    key_cols = {
        make_unique_column_name(f"_value{i}", docs): expr(
            resolve_field(docs, margin.column).sql
        )
        for i, margin in enumerate(margins)
    }
    keyed_df = docs.withColumns(key_cols)
    tokens = expr(resolve_field(docs, tokens_column).sql)
    cells = materialise_parquet(
        keyed_df.groupBy(*key_cols).agg(
            F.sum(greatest(tokens, lit(0))).alias("tokens"), count("*").alias("rows")
        )
    )
    weights_df = _rake_weights(
        cells,
        dict(zip(key_cols, margins, strict=True)),
        fraction,
        tolerance,
        max_sweeps,
    )

    rows_col = make_unique_column_name("_rows", docs)
    rate_col = make_unique_column_name("_rate", docs)
    rates_df = weights_df.select(
        *key_cols, col("rows").alias(rows_col), _sampling_rate().alias(rate_col)
    )
    probability = when(tokens > 0, col(rate_col)).otherwise(0.0)
    return join_lookup(keyed_df, rates_df, list(key_cols), rows_col).select(
        *[
            expr(field.sql)
            for field in get_fields_except(docs, ["probability", "sampled"])
        ],
        probability.alias("probability"),
        (
            hash_uniform(seed, expr(resolve_field(docs, id_column).sql)) < probability
        ).alias("sampled"),
    )


def classify_by_pattern(
    text: Column, patterns: Mapping[str, str], default: str
) -> Column:
    """Return the name of the first matching pattern, as a topic label for corpora without one."""
    cases = [when(text.rlike(pattern), name) for name, pattern in patterns.items()]
    return coalesce(*cases, lit(default))


def _rake_weights(
    cells: DataFrame,
    margins: Mapping[str, Margin],
    fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Return the cells with a fitted ``weight`` column."""
    n_cells, total_tokens = cells.select(count("*"), F.sum("tokens")).first()
    # If the cells fit in one partition, no shuffle is needed between margins.
    n_partitions = max(1, math.ceil(n_cells / _CELLS_PER_TASK))
    weights_df = _with_token_targets(
        cells.coalesce(n_partitions), margins, fraction * float(total_tokens or 0)
    )
    for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_JOB)):
        weights_df = weights_df.coalesce(n_partitions)
        for _ in range(_SWEEPS_PER_JOB):
            weights_df = _run_raking_sweep(
                weights_df.withColumn("before", _sampling_rate()), margins
            )
        weights_df = materialise_parquet(weights_df)
        if weights_df.where(
            F.abs(_sampling_rate() - col("before")) > tolerance
        ).isEmpty():
            return weights_df
    logging.getLogger(__name__).warning(
        "The mix has not settled after %d sweeps", max_sweeps
    )
    return weights_df


def _with_token_targets(
    cells: DataFrame, margins: Mapping[str, Margin], budget: float
) -> DataFrame:
    """Add an initial weight and, for each margin, the target token count of the cell's value."""
    targets = {}
    for key_col, margin in margins.items():
        totals_df = (
            cells.groupBy(key_col).agg(F.sum("tokens").alias("has")).where("has > 0")
        )
        shares_df = totals_df.withColumn(
            "share", margin.share(col(key_col), col("has"))
        )
        tokens_per_share = _solve_tokens_per_share(shares_df.where("share > 0"), budget)
        available = F.sum("tokens").over(Window.partitionBy(key_col))
        targets[f"goal{key_col}"] = least(
            margin.share(col(key_col), available) * tokens_per_share, available
        )
    return cells.withColumns({**targets, "weight": lit(1.0)})


def _solve_tokens_per_share(shares_df: DataFrame, budget: float) -> float:
    """Find the tokens per unit share that fill the budget, capping each value at its own total."""
    tokens_per_share = 0.0
    while True:
        is_capped = col("has") <= col("share") * tokens_per_share
        capped_tokens, uncapped_share = shares_df.select(
            F.sum(when(is_capped, col("has"))), F.sum(when(~is_capped, col("share")))
        ).first()
        estimate = (
            (budget - float(capped_tokens or 0)) / uncapped_share
            if uncapped_share
            else 0.0
        )
        if estimate <= tokens_per_share * (1 + 1e-9):
            return tokens_per_share
        tokens_per_share = estimate


def _run_raking_sweep(cells: DataFrame, margins: Mapping[str, Margin]) -> DataFrame:
    for key_col in margins:
        expected = F.sum(col("tokens") * _sampling_rate()).over(
            Window.partitionBy(key_col)
        )
        factor = coalesce(try_divide(f"goal{key_col}", expected), lit(1.0))
        cells = cells.withColumn(
            "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
        )
    return cells


def _sampling_rate() -> Column:
    return least("weight", lit(1.0))
