"""Data quality reports for each micro-batch of a stream."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.errors import EmptyScopeError
from tablevet.plans.suite import plan_checks, run_checks
from tablevet.sources.stored import UpsertTable
from tablevet.streaming.monitor import Monitor


class BatchReportMonitor(Monitor):
    """Run the six checks on each micro-batch independently and upsert the results by ``batch_id``.

    The query is stateless. A replayed batch overwrites its own report, and an empty batch produces
    no report rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, spec: CheckSpec) -> None:
        super().__init__(spark, path)
        self.spec = spec
        self.reports = UpsertTable(spark, f"{path}/reports", ["batch_id", "check_name"])

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def store(self, batch: DataFrame, batch_id: int) -> None:
        try:
            report_df = run_checks(batch, self.spec)
        except EmptyScopeError:
            report_df = plan_checks(batch, self.spec).limit(0)
        self.reports.put(report_df.selectExpr(f"bigint({batch_id}) AS batch_id", "*"))

    def read(self) -> DataFrame:
        return self.reports.read()
