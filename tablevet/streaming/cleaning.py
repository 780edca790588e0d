"""Streaming deduplication, with a quarantine for rows with null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.fields import any_null, make_unique_column_name, resolve_fields
from tablevet.sources.stored import AppendTable
from tablevet.streaming.monitor import Monitor, reusable


class StreamCleaner(Monitor):
    """Deduplicates a stream, quarantining records with a null key column and accepting the rest.

    Rows with the same ``id_column``, which must be non-null, are duplicates. The state store holds
    the IDs seen so far, so a batch looks up only its own IDs and never rereads the output tables.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], id_column: str
    ) -> None:
        super().__init__(spark, path)
        self.keys = keys
        self.id_column = id_column
        self.accepted = AppendTable(spark, f"{path}/accepted")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates([self.id_column])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        has_null_key = any_null(resolve_fields(batch_df, self.keys))
        tag = f"batch {batch_id}"
        with reusable(batch_df, eager=False) as records_df:
            self.quarantine.append(records_df.where(has_null_key), tag)
            if not self.accepted.append(records_df.where(f"NOT {has_null_key}"), tag):
                # Already committed before a restart. Force evaluation to add its IDs to the state.
                records_df.count()

    def read(self) -> DataFrame:
        """Union both outputs with a ``destination`` column (``destination_`` on a name collision)."""
        accepted_df = self.accepted.read()
        quarantined_df = self.quarantine.read()
        labelled_df = accepted_df.selectExpr(
            "*", f"'accepted' AS {make_unique_column_name('destination', accepted_df)}"
        )
        return labelled_df.union(quarantined_df.selectExpr("*", "'quarantine'"))
