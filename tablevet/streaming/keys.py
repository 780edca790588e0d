"""Streaming monitors for key columns. The state store holds one counter per key or value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.fields import (
    field_name_at,
    check_name_collisions,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import to_aliased_columns, quote_identifiers
from tablevet.operators.density import summarise_count_histogram
from tablevet.sources.stored import UpsertTable, SnapshotTable
from tablevet.streaming.monitor import (
    Monitor,
    count_changes,
    reusable,
    with_running_counts,
)


class DuplicateKeyMonitor(Monitor):
    """Detect duplicate keys across the whole stream, however far apart the rows arrive.

    Each key is reported with its ``row_count``, and with ``first_seen`` and ``last_seen`` taken
    from ``time_column``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], time_column: str
    ) -> None:
        super().__init__(spark, path)
        check_name_collisions(keys, ["row_count", "first_seen", "last_seen"])
        self.keys = keys
        self.time_column = time_column
        self.duplicates = UpsertTable(spark, f"{path}/duplicates", keys)

    def transform(self, df: DataFrame) -> DataFrame:
        time_sql = resolve_field(df, self.time_column).sql
        counts_df = df.groupBy(*quote_identifiers(self.keys)).agg(
            *to_aliased_columns(
                row_count="count(1)",
                first_seen=f"min({time_sql})",
                last_seen=f"max({time_sql})",
            )
        )
        return counts_df.where("row_count > 1")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.duplicates.put(batch)

    def read(self) -> DataFrame:
        return self.duplicates.read()


class KeyDensityMonitor(Monitor):
    """Track null counts and skew for each key column.

    Equivalent to ``operators.density.density`` without the most and least frequent values.

    Stores a histogram of the number of distinct values per row count, which has at most sqrt(2n)
    bins per column. Each micro-batch moves only the values it contains between bins.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.keys = keys
        self.histogram = SnapshotTable(spark, f"{path}/histogram")

    def transform(self, df: DataFrame) -> DataFrame:
        fields = resolve_fields(df, self.keys)
        exploded_df = df.selectExpr(
            *[f"{field.sql} AS value{i}" for i, field in enumerate(fields)],
            f"explode(sequence(0, {len(fields) - 1})) AS column_no",
        ).selectExpr(
            "column_no",
            *[
                f"IF(column_no = {i}, value{i}, NULL) AS value{i}"
                for i in range(len(fields))
            ],
        )
        is_null_sql = " AND ".join(
            f"{name} IS NULL" for name in exploded_df.columns[1:]
        )
        return with_running_counts(exploded_df, exploded_df.columns).selectExpr(
            "*",
            f"{field_name_at(fields, 'column_no')} AS column_name",
            f"{is_null_sql} AS holds_null",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        group_columns = ["column_no", "column_name", "holds_null"]
        value_columns = [name for name in batch.columns if name.startswith("value")]
        with reusable(batch) as cached_df:
            deltas_df = count_changes(
                cached_df, [*group_columns, *value_columns]
            ).selectExpr(
                *group_columns,
                "stack(2, count_before, -1L, count_after, 1L) AS (row_count, ties)",
            )
            if self.histogram.exists():
                deltas_df = deltas_df.unionByName(self.histogram.read())
            histogram_df = deltas_df.groupBy(*group_columns, "row_count").agg(
                *to_aliased_columns(ties="sum(ties)")
            )
            self.histogram.replace(
                histogram_df.where("least(row_count, ties) > 0"), tag=str(batch_id)
            )

    def read(self) -> DataFrame:
        group_columns = ["column_no", "column_name"]
        grouped = self.histogram.read().groupBy(*group_columns, "row_count")
        histogram_df = grouped.agg(
            *to_aliased_columns(
                value="''", ties="sum(ties)", holds_null="bool_or(holds_null)"
            )
        )
        return summarise_count_histogram(histogram_df, group_columns).drop(
            "most_value", "least_value"
        )
