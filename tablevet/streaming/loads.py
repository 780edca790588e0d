"""Streaming monitors that update per-load check results as rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.functions import rules
from tablevet.functions.fields import (
    get_fields_except,
    count_null_fields,
    check_name_collisions,
    resolve_fields,
)
from tablevet.functions.sql import to_aliased_columns, total
from tablevet.operators.loads import load_counts, get_load_column, summarise_loads
from tablevet.sources.stored import UpsertTable, SnapshotTable
from tablevet.sources.workspace import materialise_parquet
from tablevet.streaming.monitor import (
    Monitor,
    count_changes,
    reusable,
    with_running_counts,
)

_REPORT_COLUMNS = [
    "row_count",
    "duplicate_groups",
    "key_nulls",
    "incomplete_columns",
    "status",
]


class LoadVolumeMonitor(Monitor):
    """Compare each partition's latest load with its earlier loads using ``summarise_loads``.

    The state store holds one counter per partition and load.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, path: str, spec: CheckSpec, by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.spec = spec
        self.by = by
        self.verdicts = SnapshotTable(spark, f"{path}/verdicts")

    def transform(self, df: DataFrame) -> DataFrame:
        check_name_collisions(
            self.by, summarise_loads(load_counts(df, self.spec.load_column)).columns
        )
        return load_counts(df, self.spec.load_column, self.by)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reusable(batch) as counts_df:
            self.verdicts.replace(summarise_loads(counts_df, self.by, self.spec.limits))

    def read(self) -> DataFrame:
        return self.verdicts.read()


class LoadReportMonitor(Monitor):
    """Run key and completeness checks independently for each partition and load.

    The state store holds a row count per key and load to detect when a key becomes a duplicate.
    All other metrics are additive, so each micro-batch adds its counts to the stored report rows
    of the affected loads. Each report row records its last batch ID, making replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: CheckSpec, by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        check_name_collisions(by, ["load_value", *_REPORT_COLUMNS])
        self.spec = spec
        self.by = by
        self._load = [*(f"part{i}" for i in range(len(by))), "load_value"]
        self.report = UpsertTable(spark, f"{path}/report", self._load)

    def transform(self, df: DataFrame) -> DataFrame:
        key_fields = resolve_fields(df, self.spec.keys)
        non_key_fields = get_fields_except(df, self.spec.keys)
        partition_exprs = {
            f"part{i}": field.sql for i, field in enumerate(resolve_fields(df, self.by))
        }
        key_exprs = {f"cell{i}": field.sql for i, field in enumerate(key_fields)}
        null_count_exprs = {
            f"nulls{i}": count_null_fields([field])
            for i, field in enumerate(non_key_fields)
        }
        projected_df = df.select(
            get_load_column(df, self.spec.load_column).alias("load_value"),
            *to_aliased_columns(
                **partition_exprs,
                **key_exprs,
                **null_count_exprs,
                key_nulls=count_null_fields(key_fields),
            ),
        )
        return with_running_counts(projected_df, [*self._load, *key_exprs])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        key_columns = [name for name in batch.columns if name.startswith("cell")]
        null_count_columns = [
            name for name in batch.columns if name.startswith("nulls")
        ]
        null_sum_exprs = {
            name: f"sum({name})" for name in ["key_nulls", *null_count_columns]
        }
        metric_exprs = {
            "row_count": "sum(count_after - count_before)",
            "duplicate_groups": "count_if(count_before <= 1 AND count_after > 1)",
            **null_sum_exprs,
        }
        changes_df = count_changes(batch, [*self._load, *key_columns], **null_sum_exprs)
        metrics_df = materialise_parquet(
            changes_df.groupBy(*self._load).agg(
                *to_aliased_columns(**metric_exprs, batch=f"{batch_id}L")
            )
        )
        if self.report.exists():
            combined_df = metrics_df.unionByName(
                self.report.read().select(*metrics_df.columns)
            )
            totals = to_aliased_columns(
                **{name: f"sum({name})" for name in metric_exprs}, batch="max(batch)"
            )
            is_new = to_aliased_columns(is_new=f"count_if(batch = {batch_id}) = 1")
            metrics_df = (
                combined_df.groupBy(*self._load)
                .agg(*totals, *is_new)
                .where("is_new")
                .drop("is_new")
            )
        self.report.put(self._judged(metrics_df, null_count_columns))

    def read(self) -> DataFrame:
        report_df = self.report.read().select(*self._load, *_REPORT_COLUMNS)
        return report_df.toDF(*self.by, "load_value", *_REPORT_COLUMNS)

    def _judged(
        self, metrics_df: DataFrame, null_count_columns: Sequence[str]
    ) -> DataFrame:
        over_limit_exprs = [
            f"int({rules.exceeds_null_limit(self.spec.limits, name)})"
            for name in null_count_columns
        ]
        report_df = metrics_df.selectExpr(
            "*", f"int({total(over_limit_exprs)}) AS incomplete_columns"
        )
        status_sql = rules.status_from_failure(
            "duplicate_groups + key_nulls + incomplete_columns > 0"
        )
        return report_df.selectExpr("*", f"{status_sql} AS status")
