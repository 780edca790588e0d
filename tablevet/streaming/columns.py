"""Streaming completeness and numeric range metrics per time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions.fields import make_unique_column_name, resolve_field
from tablevet.functions.periods import period_start
from tablevet.operators.ranges import column_metrics
from tablevet.sources.stored import UpsertTable
from tablevet.streaming.monitor import Monitor


class ColumnMetricsMonitor(Monitor):
    """Maintains ``column_metrics`` per hour or day of ``time_column``, keyed by ``window_start``.

    The state holds one row per window, and a batch upserts only the windows it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        time_column: str,
        grain: str = "hour",
        limits: Limits = DEFAULT_LIMITS,
    ) -> None:
        super().__init__(spark, path)
        self.columns = columns
        self.time_column = time_column
        self.grain = grain
        self.limits = limits
        self.metrics = UpsertTable(
            spark, f"{path}/metrics", ["window_start", "column_name"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        window_start = period_start(resolve_field(df, self.time_column), self.grain)
        window_col = make_unique_column_name("_period", df)
        windowed_df = df.selectExpr("*", f"{window_start} AS {window_col}")
        metrics_df = column_metrics(
            windowed_df, self.columns, [window_col], self.limits
        )
        return metrics_df.withColumnRenamed(window_col, "window_start")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.metrics.put(batch_df)

    def read(self) -> DataFrame:
        return self.metrics.read()
