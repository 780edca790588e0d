"""Ingest JSON Lines files from a landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tablevet.functions import rules
from tablevet.functions.sql import to_aliased_columns, quote_identifiers
from tablevet.operators.uniqueness import key_violations
from tablevet.sources.json_lines import BLANK, MALFORMED, PARSED, parse_json_lines
from tablevet.sources.stored import SnapshotTable


class LandedFiles:
    """Split ingested lines into a typed table and a quarantine of malformed lines.

    Both are partitions of a single write, so each line is parsed once and they stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.schema = schema
        self.lines = SnapshotTable(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Parse and store ``lines``, which has ``line_id``, ``file_name`` and ``body`` columns."""
        parsed_df = parse_json_lines(lines, "body", self.schema)
        malformed_body = expr(f"IF(line_outcome = '{MALFORMED}', body, NULL)")
        self.lines.replace(
            parsed_df.withColumn("body", malformed_body), ["line_outcome"]
        )

    def parsed(self) -> DataFrame:
        """Return the successfully parsed rows with typed columns."""
        return self._with_outcome(PARSED).drop("body")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their raw text."""
        return self._with_outcome(MALFORMED).drop(
            *map(col, quote_identifiers(self.schema.names))
        )

    def file_verdicts(self, keys: Sequence[str]) -> DataFrame:
        """Return per-file line counts by outcome and key check results for the parsed rows."""

        def sum_for_outcome(outcome: str, count_col: str = "row_count") -> str:
            return f"sum(IF(line_outcome = '{outcome}', {count_col}, 0))"

        status = rules.status_from_failure(
            "malformed_lines + duplicate_groups + key_nulls > 0"
        )
        return (
            key_violations(self.lines.read(), keys, ["file_name", "line_outcome"])
            .groupBy("file_name")
            .agg(
                *to_aliased_columns(
                    blank_lines=sum_for_outcome(BLANK),
                    malformed_lines=sum_for_outcome(MALFORMED),
                    parsed_lines=sum_for_outcome(PARSED),
                    duplicate_groups=sum_for_outcome(PARSED, "duplicate_groups"),
                    key_nulls=sum_for_outcome(PARSED, "key_nulls"),
                )
            )
            .selectExpr("*", f"{status} AS status")
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return (
            self.lines.read().where(f"line_outcome = '{outcome}'").drop("line_outcome")
        )
