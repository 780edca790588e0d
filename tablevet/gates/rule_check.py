"""Validate a table against declared rules and persist the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tablevet.functions.rules import status_from_failure
from tablevet.operators.row_rules import RowRule, find_invalid_rows, rule_violations
from tablevet.sources.stored import SnapshotTable


class RuleCheck:
    """Store rule violations in ``offenders`` and results per load and rule in ``verdicts``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Mapping[str, RowRule],
        load_column: str | Column,
        id_column: str,
    ) -> None:
        self.rules = rules
        self.load_column = load_column
        self.id_column = id_column
        self.offenders = SnapshotTable(spark, f"{path}/offenders")
        self.verdicts = SnapshotTable(spark, f"{path}/verdicts")

    def run(self, df: DataFrame) -> None:
        """Evaluate the rules and overwrite both outputs. Rule failures are recorded, not raised."""
        counts = rule_violations(df, self.rules, self.load_column, self.id_column)
        self.offenders.replace(find_invalid_rows(df, self.rules))
        self.verdicts.replace(
            counts.selectExpr("*", f"{status_from_failure('violations > 0')} AS status")
        )
