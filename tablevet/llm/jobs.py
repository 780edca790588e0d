"""Jobs that run each operator with its production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tablevet.llm import recipe
from tablevet.llm.byte_pairs import decode_tokens, encode_texts
from tablevet.llm.language import identify_languages, train_language_model
from tablevet.llm.main_text import (
    extract_main_text,
    label_by_landmarks,
    train_extractor,
)
from tablevet.llm.minhash import MinHasher
from tablevet.llm.mixing import mix_to_targets
from tablevet.llm.near_duplicates import find_near_duplicate_groups
from tablevet.llm.quality import calibrate_cutoffs, evaluate_quality
from tablevet.llm.recipe import table
from tablevet.llm.repeated_passages import remove_repeated_passages
from tablevet.llm.secret_scan import BASE_RULES, scan_secrets
from tablevet.llm.sharding import assign_shards
from tablevet.llm.top_k import exact_top_k, quantize_vector


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (85% Jaccard on five-word shingles) and flag the documents to keep."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), MinHasher(percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from HTML landmarks."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, train_extractor(label_by_landmarks(pages)))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the base rule matches."""
    scanned_df = scan_secrets(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scanned_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(serialise_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each document's sampling probability and flag for the source, language and topic mix."""
    attributes_df = recipe.derive_mix_attributes(table(spark, data_dir, "documents"))
    return mix_to_targets(attributes_df, recipe.MIX_MARGINS, recipe.MIX_FRACTION)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/64 and find the top 20 matches for each id divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", 64).alias("vector")
    )
    return exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and hash the remaining text."""
    cleaned_df = remove_repeated_passages(
        table(spark, data_dir, "documents"), window_words=13
    )
    return cleaned_df.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    return assign_shards(table(spark, data_dir, "documents"), shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and check them against calibrated per-language cutoffs."""
    docs = table(spark, data_dir, "documents")
    cutoffs = calibrate_cutoffs(docs, table(spark, data_dir, "labels"))
    fields = """n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept
        n_lines n_capitals level""".split()
    return evaluate_quality(docs, cutoffs).select(
        "doc_id", *[f"quality.{name}" for name in fields]
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = recipe.load_default_vocabulary()
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary, packed=True)
    decoded = decode_tokens(
        encoded.withColumn("ids_sha256", sha2("token_ids", 256)), vocabulary
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
