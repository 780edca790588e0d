"""Table, data mix and vocabulary configuration shared by the corpus jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablevet.llm.byte_pairs import Vocabulary
from tablevet.llm.mixing import Margin, classify_by_pattern
from tablevet.llm.words import word_count
from tablevet.sources.workspace import materialise_parquet

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Sample half of all tokens, downweighting large topics, languages and especially sources.
MIX_FRACTION = 0.5
MIX_MARGINS = (
    Margin("topic", temperature=0.9),
    Margin("lang", temperature=0.7),
    Margin("source", temperature=0.5),
)

# Documents have no topic column, so use the first matching pattern and fall back to "general".
TOPIC_PATTERNS = {
    "legal": r"[Ll]icen[cs]e",
    "technical": r"(?:\.\d{1,3}){3}| = ",
    "contact": r"@[\w-]+\.|\d{3}-\d{4}",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | Path | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def derive_mix_attributes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, lang, topic, n_tokens``, counting words as tokens.

    The result is materialised so the text is read only once.
    """
    text = col("text").cast("string")
    topic = classify_by_pattern(text, TOPIC_PATTERNS, "general").alias("topic")
    return materialise_parquet(
        docs.select(
            "doc_id", "source", "lang", topic, word_count(text).alias("n_tokens")
        )
    )
