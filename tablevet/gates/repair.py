"""Write a repaired copy of a table, with a change log and before/after check results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.config import CheckSpec
from tablevet.operators.frames import union_all
from tablevet.operators.repair import apply_fills, union_fills
from tablevet.plans.checks import COUNTING_CHECKS
from tablevet.plans.suite import plan_checks
from tablevet.sources.stored import SnapshotTable


class RepairedTable:
    """Store the repaired ``rows``, a ``log`` of every filled cell, and before/after ``checks``.

    ``checks`` holds the uniqueness, null-key and completeness results by ``stage`` (``before`` or
    ``after``) and is written last. The source is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: CheckSpec, id_column: str
    ) -> None:
        self.spec = spec
        self.id_column = id_column
        self.rows = SnapshotTable(spark, f"{path}/rows")
        self.log = SnapshotTable(spark, f"{path}/log")
        self.checks = SnapshotTable(spark, f"{path}/checks")

    def repair(self, df: DataFrame, fills: Sequence[DataFrame]) -> None:
        """Apply ``fills`` from ``operators.repair`` and overwrite all three outputs."""
        changes = union_fills(fills)
        self.log.replace(changes.drop("new"))
        self.rows.replace(apply_fills(df, self.id_column, changes))
        self.checks.replace(
            union_all(
                plan_checks(stage_df, self.spec, COUNTING_CHECKS).selectExpr(
                    f"'{stage}' AS stage", "*"
                )
                for stage, stage_df in (("before", df), ("after", self.rows.read()))
            )
        )
