"""Shared storage for intermediate results.

Everything is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablevet-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage to avoid recomputing it downstream."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet, so that Spark has accurate size statistics for it.

    Use this instead of ``materialise_checkpoint`` in loops with joins. A checkpoint retains
    Spark's size estimate, which every join squares, until query planning stalls on numbers with
    millions of digits.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
