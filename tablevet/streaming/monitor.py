"""Base class and shared helpers for reading tables as streams and running checkpointed monitors."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablevet.functions.sql import to_aliased_columns, quote_identifiers
from tablevet.operators.frames import create_small_df
from tablevet.sources.files import Files

# RocksDB keeps state on disk instead of the heap, changelog checkpointing uploads only changes,
# and disabling row count tracking avoids a read on every write.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, defaulting to the RocksDB state store.

    A query inherits its config from the session that created its source stream. Use this session
    to read streams for monitors with per-key state. ``spark`` itself is not modified.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (_LARGE_STATE_SETTINGS | spark.conf.getAll).items():
        if inherited_conf.get(name) != value:
            try:
                session.conf.set(name, value)
            except AnalysisException as error:
                # A second getOrCreate also records static configs, which cannot be set at runtime.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using a ``streaming_session``."""
    if Files(spark).is_file(path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        directory, separator, file_name = re.sub(
            r"([*?\[\]{}\\,])", r"\\\1", path
        ).rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = streaming_session(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.schema(schema).parquet(path)


class Monitor(ABC):
    """Base class for a streaming query that stores its checkpoint and results under ``path``.

    On restart, Spark replays the uncommitted micro-batch from the checkpointed state. Writes are
    idempotent, so no row is lost or counted twice.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the query's streaming transformations to the input."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last completed micro-batch."""

    def start(self, df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the query with Spark trigger options, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.transform(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the results."""
        self.start(df, availableNow=True).awaitTermination()
        if not Files(self.spark).names_in(f"{self.path}/checkpoint/commits"):
            # No batch has run yet. Store an empty one so readers get an empty table, not a missing one.
            self.store(create_small_df(self.spark, [], self.transform(df).schema), -1)
        return self.read()


def with_running_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union a stream with its running row counts per key.

    Each micro-batch gains one extra row for each key it contains, holding that key's cumulative
    count. ``count_changes`` uses both kinds of row to derive the counts before and after the batch.
    """
    totals_df = df.groupBy(*quote_identifiers(keys)).agg(
        *to_aliased_columns(_total="count(1)")
    )
    return df.unionByName(totals_df, allowMissingColumns=True)


def count_changes(batch: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Return each key's ``count_before`` and ``count_after``, plus aggregates over its new rows.

    This allows incremental updates without reading the counts of keys outside the micro-batch.
    """
    count_columns = to_aliased_columns(
        count_before="max(_total) - count_if(_total IS NULL)", count_after="max(_total)"
    )
    return batch.groupBy(*quote_identifiers(keys)).agg(
        *count_columns, *to_aliased_columns(**agg_exprs)
    )


@contextmanager
def reusable(batch: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a micro-batch so that it updates streaming state exactly once across multiple actions.

    Args:
        eager: whether to materialise the batch immediately in a separate pass. If false, the
            ``with`` block must read it, and its first action must scan the whole batch exactly once.
    """
    try:
        batch.persist()
        if eager:
            batch.count()
        yield batch
    finally:
        batch.unpersist()
