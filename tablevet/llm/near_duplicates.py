"""Near-duplicate document detection using MinHash LSH and connected components.

1. Compute a signature for every document and deduplicate by shingle set, keeping the smallest id.
2. Hash each signature band to a bucket, whose smallest document id is its *anchor*. Buckets with
   the same anchor form a *candidate group*, so text is shuffled once per anchor, not once per band.
3. Partition candidate groups into *tiles* of bounded size. Within a tile, a task compares
   signatures, verifies matches on the full shingle sets, and emits at most one edge per document
   instead of every matching pair.
4. Run a second pass over groups that span several tiles. The largest component needs no more
   internal edges, so only the *unmatched* documents outside it are compared with all other members,
   tile by tile.
5. For groups with many unmatched documents, first count the shingles each document shares with any
   other component. This upper bound on intersection size prunes comparisons that cannot match.

The cost is therefore linear for exact duplicates, near-duplicates and pages that share a template
but differ in content. It is quadratic only for unconnected documents that share buckets and cannot
be pruned by the bound, and that work is distributed over tasks of bounded size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    struct,
    substring,
    xxhash64,
)

from tablevet.llm.arrays import strings_to_buffers
from tablevet.llm.batches import Columns, select_id_and_text, map_groups, map_slices
from tablevet.llm.components import connected_components
from tablevet.llm.groups import with_group_aggregates
from tablevet.llm.minhash import MinHasher
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

_SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY"
_SHINGLE_SCHEMA = "doc_id BIGINT, component BIGINT, size BIGINT, shingle BIGINT"
_COMPARABLE_FILTER = "n_shingles > 0 AND doc_id IS NOT NULL"

# Text is shuffled once per block of unmatched documents. Above this many blocks, it is cheaper to
# prune candidates by counting shared shingles.
_BLOCK_COUNT_THRESHOLD = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_load: int = 250_000,
) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or transitively.

    A-Z are lower-cased. A text shorter than the shingle size produces one shingle. A null text or
    one without words produces none and never matches. Duplicate rows are treated as one document,
    but each appears in the output. A row with a null id never matches, has no component and is
    kept. Other columns are ignored, and empty input produces an empty result.

    Args:
        hasher: the similarity settings; defaults to five-word shingles and an 80% threshold.
        block_load: the approximate number of shingles and MinHash values per block (one side of a
            tile). It bounds task memory and does not affect which matches are found.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its group) and ``kept`` (whether ``component_id`` equals ``doc_id``).
    """
    hasher = hasher or MinHasher()
    texts = select_id_and_text(docs, id_column, text_column)
    sketches = materialise_parquet(
        map_slices(texts, "text", partial(_compute_sketches, hasher), _SKETCH_SCHEMA)
    )
    unique_sketches = _deduplicate_sketches(sketches.where(_COMPARABLE_FILTER), hasher)
    candidates = _build_candidate_groups(unique_sketches, hasher, block_load)
    contents = _get_candidate_contents(texts, unique_sketches, candidates)

    components = connected_components(
        _links_within(_build_initial_tiles(candidates), contents, hasher)
    )
    multi_block_candidates = candidates.where("blocks > 1")
    if not multi_block_candidates.isEmpty():
        subgroups = _assign_subgroups(
            multi_block_candidates, components, contents, hasher, block_load
        )
        extra_edges = _links_within(
            _build_unmatched_tiles(subgroups, block_load), contents, hasher
        )
        components = connected_components(components.union(extra_edges))
    return _labelled(sketches, components)


def _compute_sketches(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    shingle_sets = hasher.shingle_sets(batch["text"])
    return [
        batch["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        [hasher.signature(shingles).tobytes() for shingles in shingle_sets],
    ]


def _deduplicate_sketches(sketches: DataFrame, hasher: MinHasher) -> DataFrame:
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        (first("n_shingles") + hasher.n_hashes).alias("load"),
        first("signature").alias("signature"),
    )
    return materialise_parquet(unique_sketches.drop("digest"))


def _build_candidate_groups(
    unique_sketches: DataFrame, hasher: MinHasher, block_load: int
) -> DataFrame:
    """Group documents that share an LSH bucket by anchor.

    The result includes ``anchor, doc_id, load`` and the number of ``blocks`` in the group.
    """
    band_bytes = 2 * hasher.band_rows
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(hasher.bands)
    ]
    banded = unique_sketches.select(
        "doc_id", "load", explode(array(bucket_keys)).alias("bucket")
    )
    aggregates = {"anchor": F.min("doc_id"), "size": count("*")}
    buckets = with_group_aggregates(
        banded,
        unique_sketches.count() * len(bucket_keys),
        "bucket",
        "doc_id",
        **aggregates,
    )
    candidates = materialise_parquet(
        buckets.where("size > 1").select("anchor", "doc_id", "load").distinct()
    )
    with_totals = with_group_aggregates(
        candidates, candidates.count(), "anchor", "doc_id", total=F.sum("load")
    )
    return materialise_parquet(
        with_totals.withColumn("blocks", ceil(col("total") / block_load))
    )


def _get_candidate_contents(
    texts: DataFrame, unique_sketches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the text and signature of each candidate document."""
    candidate_ids = candidates.select("doc_id").distinct()
    candidate_texts = join_lookup(texts, candidate_ids, ["doc_id"], None, "left_semi")
    return materialise_parquet(
        candidate_texts.join(
            unique_sketches.select("doc_id", "signature"), "doc_id"
        ).distinct()
    )


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the anchor to connect near-duplicates across tiles."""
    tile_sql = "array(pmod(xxhash64(doc_id), blocks))"
    return candidates.selectExpr(
        "anchor",
        "doc_id",
        f"IF(doc_id = anchor, sequence(0, blocks - 1), {tile_sql}) AS tiles",
    )


def _assign_subgroups(
    candidates: DataFrame,
    components: DataFrame,
    contents: DataFrame,
    hasher: MinHasher,
    block_load: int,
) -> DataFrame:
    """Assign candidates that may still match to subgroups that need no internal comparisons.

    The subgroup key, ``party``, is the component id, or null for all documents flagged ``aloof``
    by ``_find_linkable_documents``.
    """
    with_components = candidates.join(components, col("doc_id") == col("node"), "left")
    base_columns = ["anchor", "doc_id", "load"]
    subgroups = _with_main_subgroup(
        with_components.selectExpr(
            *base_columns, "coalesce(component, doc_id) AS party"
        )
    )
    needs_pruning = col("stray_load") > _BLOCK_COUNT_THRESHOLD * block_load
    groups_to_prune = subgroups.where(needs_pruning)
    if groups_to_prune.isEmpty():
        return subgroups
    documents = groups_to_prune.select(
        "doc_id", col("party").alias("component")
    ).distinct()
    linkable = _find_linkable_documents(
        contents.select("doc_id", "text").join(documents, "doc_id"), hasher
    )
    pruned = groups_to_prune.join(linkable, "doc_id").selectExpr(
        *base_columns, "IF(aloof, NULL, party) AS party"
    )
    return subgroups.where(~needs_pruning).unionByName(
        _with_main_subgroup(materialise_parquet(pruned))
    )


def _with_main_subgroup(candidates: DataFrame) -> DataFrame:
    """Add each group's largest subgroup (``main``) and the total load of the rest (``stray_load``).

    Groups with only one subgroup are dropped.
    """
    group_stats = (
        candidates.groupBy("anchor", "party")
        .agg(F.sum("load").alias("load"), count("*").alias("size"))
        .groupBy("anchor")
        .agg(
            F.max(struct("load", "party")).alias("main"),
            (F.sum("load") - F.max("load")).alias("stray_load"),
            F.sum("size").alias("size"),
        )
    )
    return join_lookup(
        candidates, group_stats.where("stray_load > 0"), ["anchor"], "size"
    )


def _find_linkable_documents(documents: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``doc_id, aloof`` for documents that could match one in another ``component``.

    The number of shingles a document shares with all other components combined is an upper bound on
    any such intersection. ``aloof`` is true if that bound is too low to match a document of equal
    size. Such a document can only match a smaller one, so two of them never match each other.
    """
    shingles = materialise_parquet(
        map_slices(
            documents, "text", partial(_explode_shingles, hasher), _SHINGLE_SCHEMA
        )
    )
    aggregates = {"least": F.min("component"), "greatest": F.max("component")}
    return (
        with_group_aggregates(
            shingles, shingles.count(), "shingle", "doc_id", **aggregates
        )
        .groupBy("doc_id")
        .agg(
            count_if(expr("least < greatest")).alias("shared"),
            F.min("size").alias("size"),
        )
        .where(f"100 * shared >= {hasher.percent} * size")
        .selectExpr(
            "doc_id", f"100 * shared < {hasher.percent} * (2 * size - shared) AS aloof"
        )
    )


def _explode_shingles(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    shingle_sets = hasher.shingle_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_columns = [batch["doc_id"].to_numpy(), batch["component"].to_numpy(), sizes]
    return [
        *(np.repeat(column, sizes) for column in doc_columns),
        np.concatenate(shingle_sets).view(np.int64),
    ]


def _build_unmatched_tiles(subgroups: DataFrame, block_load: int) -> DataFrame:
    """Build a tile for each pair of a group's blocks where at least one has unmatched documents."""
    return subgroups.selectExpr(
        "anchor",
        "doc_id",
        "party IS DISTINCT FROM main.party AS stray",
        f"ceil(stray_load / {block_load}) AS stray_blocks",
        f"ceil(main.load / {block_load}) AS main_blocks",
        # Unmatched documents get non-negative block ids; the main subgroup gets negative ones.
        "IF(stray, pmod(xxhash64(doc_id), stray_blocks),"
        " -1 - pmod(xxhash64(doc_id), main_blocks)) AS block",
    ).selectExpr(
        "anchor",
        "doc_id",
        "transform(sequence(IF(stray, -main_blocks, 0), stray_blocks - 1),"
        " other -> xxhash64(least(block, other), greatest(block, other))) AS tiles",
    )


def _links_within(
    tiles: DataFrame, contents: DataFrame, hasher: MinHasher
) -> DataFrame:
    exploded = tiles.join(contents, "doc_id").withColumn("tile", explode("tiles"))
    tile_rows = exploded.select(
        xxhash64("anchor", "tile").alias("tile"), "doc_id", "signature", "text"
    )
    return map_groups(
        tile_rows,
        "tile",
        partial(_find_tile_links, hasher),
        "node BIGINT, parent BIGINT",
    )


def _find_tile_links(
    hasher: MinHasher, pieces: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tile = pa.concat_batches(list(pieces))
    order = np.argsort(tile["doc_id"].to_numpy())
    shingle_sets = hasher.shingle_sets(tile["text"])
    signatures = (
        strings_to_buffers(tile["signature"])[0].view("<u2").reshape(len(tile), -1)
    )
    if edges := list(
        hasher.spanning_links([shingle_sets[row] for row in order], signatures[order])
    ):
        yield list(tile["doc_id"].to_numpy()[order][np.transpose(edges)])


def _labelled(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Label each document with the component of the lowest-id document with the same shingles."""
    with_components = sketches.join(components, col("doc_id") == col("node"), "left")
    assignments = materialise_parquet(
        with_components.selectExpr(
            "doc_id", "n_shingles", "digest", "coalesce(component, doc_id) AS own"
        )
    )
    return with_group_aggregates(
        assignments, assignments.count(), "digest", "doc_id", least=F.min("own")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"IF({_COMPARABLE_FILTER}, least, doc_id) AS component_id",
        "component_id <=> doc_id AS kept",
    )
