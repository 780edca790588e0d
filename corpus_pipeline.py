"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tablevet.functions.fields import make_unique_column_name
from tablevet.llm import recipe
from tablevet.llm.byte_pairs import encode_texts
from tablevet.llm.minhash import MinHasher
from tablevet.llm.mixing import mix_to_targets
from tablevet.llm.near_duplicates import find_near_duplicate_groups
from tablevet.llm.quality import calibrate_cutoffs, evaluate_quality
from tablevet.llm.secret_scan import redact_secrets
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated on ``labels``. Null and empty texts are dropped."""
    cutoffs = calibrate_cutoffs(docs, recipe.table(spark, sf_dir, "labels"))
    quality_col = make_unique_column_name("quality", docs)
    return (
        evaluate_quality(docs, cutoffs, into=quality_col)
        .where(col(quality_col)["kept"])
        .drop(quality_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity).

    Rows with the same ID are deduplicated by keeping the text that sorts first. Rows with a null
    ID are dropped because later stages cannot reference them.
    """
    groups = find_near_duplicate_groups(docs, MinHasher(percent=80, shingle_words=5))
    retained_df = docs.join(
        groups.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    row_number_col = make_unique_column_name("copy", docs)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        retained_df.withColumn(row_number_col, row_number)
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mix of sources, languages and topics, dropping texts with no words."""
    mix = mix_to_targets(
        recipe.derive_mix_attributes(docs), recipe.MIX_MARGINS, recipe.MIX_FRACTION
    )
    sampled_ids = mix.where("sampled").select("doc_id").distinct()
    return join_lookup(docs, sampled_ids, ["doc_id"], None, "left_semi")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``n_tokens`` and ``token_ids``. A null text produces no tokens."""
    return encode_texts(docs, recipe.load_default_vocabulary())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = recipe.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_parquet(stage(spark, docs, sf_dir))
    return docs
