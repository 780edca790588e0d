"""Check configuration and failure thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Limits:
    """Check thresholds. A value exactly at a threshold passes.

    Attributes:
        max_null_pct: maximum percentage of nulls allowed in a non-key column.
        lookback: number of previous loads to compare each load with.
        min_ratio: minimum ratio of a load's row count to the mean of those previous loads.
    """

    max_null_pct: float = 5
    lookback: int = 6
    min_ratio: float = 0.4

    def __post_init__(self) -> None:
        if not 0 <= self.max_null_pct <= 100:
            raise ValueError(
                f"max_null_pct lies between 0 and 100, got {self.max_null_pct!r}"
            )
        if not isinstance(self.lookback, int) or self.lookback < 1:
            raise ValueError(
                f"lookback is a positive whole number, got {self.lookback!r}"
            )
        if not self.min_ratio >= 0:
            raise ValueError(f"min_ratio cannot be negative, got {self.min_ratio!r}")


DEFAULT_LIMITS = Limits()


@dataclass(frozen=True)
class CheckSpec:
    """Column roles and thresholds used to check a table.

    Attributes:
        keys: columns that together should uniquely identify a row. If empty, all rows share
            one key. They need not exist: a check that needs a missing column reports an error.
        load_column: last-update column, or an expression such as ``F.to_date("ts")``.
            Each distinct value identifies one load. If omitted, the volume check does not run.
        limits: thresholds to apply.
        ignored: non-key columns to exclude from the completeness and range checks.
    """

    keys: Sequence[str]
    load_column: str | Column | None = None
    limits: Limits = DEFAULT_LIMITS
    ignored: Sequence[str] = ()

    def __post_init__(self) -> None:
        is_sequence = isinstance(self.keys, list | tuple)
        if not is_sequence or any(not isinstance(key, str) for key in self.keys):
            raise ValueError(f"the key is a list of column names, got {self.keys!r}")
        if not isinstance(self.load_column, str | Column | None):
            raise ValueError(
                f"the load column is a name or a Column, got {self.load_column!r}"
            )

    @property
    def has_load_column(self) -> bool:
        """Whether a load column is set. An empty name, common in hand-written configs, is unset."""
        return isinstance(self.load_column, Column) or bool(self.load_column)
