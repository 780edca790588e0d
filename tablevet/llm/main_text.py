"""Main text extraction from web pages with a linear-chain conditional random field (CRF).

A page is a sequence of leaf blocks, each labelled as main text or boilerplate. The CRF is trained
on a bounded sample of labelled pages, and each page is then Viterbi-decoded within a single task.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tablevet.functions.fields import resolve_field
from tablevet.llm.batches import Columns, derive_columns, map_slices, decode_strings
from tablevet.llm.block_features import (
    NUM_TRANSITION_TYPES,
    extract_features,
    flag_boilerplate,
)
from tablevet.llm.chain_crf import Chain, ChainModel, fit_crf
from tablevet.llm.html_blocks import extract_leaf_blocks
from tablevet.llm.page_layouts import SyntheticPageGenerator
from tablevet.operators.lookup import join_lookup

# Longer pages are split into multiple training chains.
_BLOCKS_PER_CHAIN = 48
_CHAIN_SCHEMA = "features ARRAY<ARRAY<STRING>>, steps ARRAY<INT>, labels ARRAY<INT>"


def label_by_landmarks(
    pages: DataFrame, html_column: str = "html", max_pages: int = 200
) -> DataFrame:
    """Return ``html, main_text`` for a sample of pages, weakly labelled from HTML landmarks.

    The main text is the content of ``<article>``, falling back to ``<main>``, excluding elements
    marked as boilerplate. Up to ``max_pages`` distinct pages are sampled, and those with neither
    landmark are dropped. Use this when no manually labelled pages are available.
    """
    html_df = pages.selectExpr(
        f"string({resolve_field(pages, html_column).sql}) AS html"
    ).dropna()
    keyed_df = html_df.withColumn("key", xxhash64("html"))
    keys = keyed_df.groupBy("key").count().orderBy("key").limit(max_pages)
    sample_df = (
        join_lookup(keyed_df, keys, ["key"], "count", "left_semi")
        .select("html")
        .distinct()
    )
    labelled_df = map_slices(
        sample_df,
        "html",
        lambda batch: [
            batch["html"],
            [_extract_landmark_text(html) for html in decode_strings(batch["html"])],
        ],
        "html STRING, main_text STRING",
    )
    return labelled_df.where("main_text <> ''")


def train_extractor(
    labelled_df: DataFrame,
    max_chains: int = 500,
    layout_pages: int = 400,
    seed: int = 0,
) -> ChainModel:
    """Train the CRF on pages with ``html`` and ``main_text`` (one block per line) columns.

    Each page is also featurised without its landmarks and class names, so that the model does not
    depend on them. Rows with a null in either column are ignored.

    Args:
        max_chains: maximum sample size, in chains of at most 48 blocks.
        layout_pages: number of synthetic pages added to cover layouts that the sample may lack.
            If there are no labelled pages, the model is trained on these alone.
    """
    pages = labelled_df.select("html", "main_text").dropna()
    chains_df = map_slices(pages, "html", _build_chain_columns, _CHAIN_SCHEMA)
    sample_df = chains_df.orderBy(xxhash64(lit(seed), "features", "labels")).limit(
        max_chains
    )
    chains = [Chain(*row) for row in sample_df.collect()]
    page_generator = SyntheticPageGenerator(seed)
    for _ in range(layout_pages):
        chains += _iter_training_chains(*page_generator.page(), also_bare=False)
    if not chains:
        raise ValueError("there is no labelled block to learn from")
    return fit_crf(chains, NUM_TRANSITION_TYPES)


def extract_main_text(
    pages: DataFrame, model: ChainModel, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``, containing the main text blocks, one per line.

    Pages are parsed in full, even if long or malformed. The text is empty if the page is null,
    empty or has no main text blocks. Each row is decoded independently, including duplicates. Other
    columns pass through, but an existing ``text`` column is overwritten.
    """

    def extract_batch(html_array: pa.Array) -> Columns:
        return [[main_text(html, model) for html in decode_strings(html_array)]]

    return derive_columns(pages, html_column, extract_batch, "text STRING")


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(extract_features(blocks))
    return "\n".join(
        block.text for block, label in zip(blocks, labels, strict=True) if label
    )


def _extract_landmark_text(html: str) -> str:
    blocks = extract_leaf_blocks(html)
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, flag_boilerplate(blocks), strict=True)
        # Always keep <h1>: headlines often sit in a header, which is a boilerplate cue.
        if block.box.tag == "h1" or not (is_boilerplate or block.link_share > 0.9)
    ]
    for landmark in ("article", "main"):
        if lines := [block.text for block in candidates if landmark in block.box.cues]:
            return "\n".join(lines)
    return ""


def _build_chain_columns(batch: pa.RecordBatch) -> Columns:
    pages = zip(
        decode_strings(batch["html"]), decode_strings(batch["main_text"]), strict=True
    )
    chains = [
        chain
        for page in pages
        for chain in _iter_training_chains(*page, also_bare=True)
    ]
    return [
        [getattr(chain, attr) for chain in chains]
        for attr in ("features", "steps", "labels")
    ]


def _iter_training_chains(
    html: str, main_text: str, also_bare: bool
) -> Iterator[Chain]:
    blocks = extract_leaf_blocks(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(blocks)
    alignment = SequenceMatcher(None, [block.text for block in blocks], lines)
    for match_start, _, size in alignment.get_matching_blocks():
        labels[match_start : match_start + size] = [1] * size
    for use_cues in (True, False) if also_bare else (True,):
        chain = extract_features(blocks, use_cues)
        for start in range(0, len(blocks), _BLOCKS_PER_CHAIN):
            chunk = slice(start, start + _BLOCKS_PER_CHAIN)
            yield Chain(
                list(map(sorted, chain.features[chunk])),
                chain.steps[chunk],
                labels[chunk],
            )
