"""Assign documents to shards using vector bin packing.

Identical texts form a group, whose size is a vector of bytes, tokens and rows. Groups are assigned
largest first, each to the shard whose residual capacity has the highest dot product with its size;
see Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).

The few heavy groups are packed first. The rest are hash-partitioned into *lanes* of bounded size,
which are packed in parallel, each into its share of the remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    unhex,
    xxhash64,
)

from tablevet.functions.fields import resolve_field
from tablevet.llm.words import word_count
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

_DIMENSIONS = ["size", "n_tokens", "n_rows"]

# A group is heavy if it exceeds 1/N of a shard in any dimension, so there are at most 3N heavy
# groups per shard.
_PARTS_PER_SHARD = 200

# Row numbering splits each shard into this many stripes, so that no task needs a whole shard.
_STRIPES = 1024

_MAX_BROADCAST_BYTES = 4 << 20


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens: Column | None = None,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Assign each row a shard and a slot within it, jointly balancing bytes, tokens and rows.

    A row's size is the UTF-8 length of its text plus one. Bytes are the primary constraint: a group
    goes to a shard where its bytes fit, falling back to the one with the most free bytes. Identical
    texts always share a shard (null counts as empty), so an oversized group produces an oversized
    shard. Every row gets its own slot, including duplicates and rows with a null id. Ties go to the
    lower shard. Other columns are ignored, and an empty input returns an empty result.

    Args:
        tokens: token count per row; defaults to the word count. Null counts as 0.
        lane_groups: approximate number of groups per task, with a minimum of 200 per shard.

    Returns:
        One row per input row with ``doc_id``, ``size``, ``n_tokens``, ``text_crc32`` (to verify
        written output), ``shard`` and ``slot`` (consecutive from 0 within each shard).
    """
    if shards < 1:
        raise ValueError("there is at least one shard")
    text = expr(f"coalesce(string({resolve_field(docs, text_column).sql}), '')")
    n_tokens = (
        word_count(text) if tokens is None else coalesce(tokens.cast("long"), lit(0))
    )
    doc_stats_df = materialise_parquet(
        docs.select(
            expr(resolve_field(docs, id_column).sql).alias("doc_id"),
            (octet_length(text).cast("long") + 1).alias("size"),
            n_tokens.alias("n_tokens"),
            crc32(text).alias("text_crc32"),
            unhex(md5(text)).alias("digest"),
        )
    )
    groups_df = doc_stats_df.groupBy("digest").agg(
        F.sum("size").alias("size"),
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_rows"),
    )
    assignments_df = _assign_groups_to_shards(
        materialise_parquet(groups_df),
        shards,
        max(lane_groups, _PARTS_PER_SHARD * shards),
    )
    sharded_df = join_lookup(
        doc_stats_df,
        assignments_df,
        ["digest"],
        "n_rows",
        "inner",
        _MAX_BROADCAST_BYTES,
    )
    return _with_slots(materialise_parquet(sharded_df.drop("digest", "n_rows")))


def pack_bins(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each item's bin index, given item sizes and bin capacities as row vectors.

    Only the first dimension is checked for fit. Each dimension is normalised by its remaining
    capacity, so that row counts do not outweigh bytes once only small items are left.
    """
    residual = capacity.astype(float)
    bins = np.empty(len(sizes), np.int32)
    order = np.argsort(-sizes.sum(axis=1), kind="stable")
    slack = np.maximum(capacity.sum(axis=0) - sizes.sum(axis=0), 1e-30)
    free_capacity = slack + sizes[order[::-1]].cumsum(axis=0)[::-1]
    for item, size, scale in zip(order, sizes[order], free_capacity**-2, strict=True):
        fits = residual[:, 0] >= size[0]
        scores = (
            np.where(fits, residual @ (size * scale), -np.inf)
            if fits.any()
            else residual[:, 0]
        )
        bins[item] = scores.argmax()
        residual[bins[item]] -= size
    return bins


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int, lane_groups: int
) -> DataFrame:
    """Return ``digest, n_rows, shard`` per group. Sizes are normalised by the target shard size."""
    n_groups, *totals = groups_df.select(count("*"), *map(F.sum, _DIMENSIONS)).first()
    target_size = np.array([total or 1 for total in totals]) / shards
    fractions = [
        col(name) / target
        for name, target in zip(_DIMENSIONS, target_size.tolist(), strict=True)
    ]
    is_heavy = greatest(*fractions) > 1 / _PARTS_PER_SHARD

    capacity = np.ones((shards, len(_DIMENSIONS)))
    heavy_df = materialise_parquet(
        _pack_lanes(groups_df.where(is_heavy), 1, target_size, capacity, whole=True)
    )
    for shard, *used in heavy_df.groupBy("shard").sum(*_DIMENSIONS).collect():
        capacity[shard] -= used / target_size
    n_lanes = max(1, math.ceil(n_groups / lane_groups))
    light_df = _pack_lanes(
        groups_df.where(~is_heavy),
        n_lanes,
        target_size,
        _rebalance_capacity(capacity),
        whole=False,
    )
    return heavy_df.union(light_df).select("digest", "n_rows", "shard")


def _rebalance_capacity(capacity: np.ndarray) -> np.ndarray:
    """Deduct the overflow of overfull shards evenly from the other shards' capacity."""
    capacity_desc = -np.sort(-capacity, axis=0)
    counts = np.arange(1, len(capacity) + 1)[:, None]
    deduction = ((capacity_desc.cumsum(axis=0) - capacity.sum(axis=0)) / counts).max(
        axis=0
    )
    return np.maximum(capacity - deduction, 0)


def _pack_lanes(
    groups_df: DataFrame,
    n_lanes: int,
    target_size: np.ndarray,
    capacity: np.ndarray,
    whole: bool,
) -> DataFrame:
    """Bin-pack each lane into the full capacity if ``whole``, else into its proportional share."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("digest")
        sizes = (
            np.column_stack([lane[name].to_numpy() for name in _DIMENSIONS])
            / target_size
        )
        fraction = (
            1 if whole else sizes.sum(axis=0) / np.maximum(capacity.sum(axis=0), 1e-12)
        )
        return lane.append_column(
            "shard", pa.array(pack_bins(sizes, capacity * fraction))
        )

    lanes_df = groups_df.withColumn("lane", pmod(xxhash64("digest"), n_lanes))
    schema = "digest BINARY, size BIGINT, n_tokens BIGINT, n_rows BIGINT, shard INT"
    return lanes_df.groupBy("lane").applyInArrow(pack_lane, schema)


def _with_slots(sharded_df: DataFrame) -> DataFrame:
    striped_df = sharded_df.withColumn(
        "stripe", pmod(xxhash64("doc_id", "text_crc32"), _STRIPES)
    )
    shard_window = Window.partitionBy("shard").orderBy("stripe")
    counts_df = striped_df.groupBy("shard", "stripe").count()
    offsets_df = counts_df.withColumn(
        "start", F.sum("count").over(shard_window) - col("count")
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "doc_id", "text_crc32", "size"
    )
    return join_lookup(striped_df, offsets_df, ["shard", "stripe"], "count").select(
        *sharded_df.columns,
        (col("start") + row_number().over(stripe_window) - 1).alias("slot"),
    )
