"""Language identification with averaged hashed subword embeddings and a linear softmax.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). The model is trained
with stochastic gradient descent on a bounded sample drawn and featurised in Spark. Inference uses
the full text of each document.
"""

import itertools
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from tablevet.functions.fields import resolve_field
from tablevet.llm.arrays import lengths_to_offsets, concat_ranges
from tablevet.llm.batches import Columns, derive_columns, decode_strings
from tablevet.llm.groups import hash_uniform
from tablevet.llm.words import Words
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

UNDETERMINED = "und"

_BUCKET_BITS = 16
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4

# Number of spans per training example, and subwords per span. Spans are spread across the text.
_STRETCHES, _STRETCH_LENGTH = 16, 64

# Training excerpt lengths, in subwords. They vary so that the model also handles short texts.
_EXCERPT_LENGTHS = (4, 8, 16, 32, 64, 128, 256)
_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights and calibration parameters.

    The logits of a text with n subwords are scaled by ``sharpness * n / (n + half_length)``, since
    mean pooling discards the amount of evidence. Scores below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    threshold: float = 0.0

    def probabilities(self, means: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return per-language probabilities given mean embeddings and their subword counts."""
        scales = self.sharpness * lengths / (lengths + self.half_length)
        return _softmax(means @ self.weights * scales[:, None])

    def predict(self, texts: pa.Array) -> Columns:
        sums, lengths = self._embedded(texts)
        scorable = (lengths > 0) & bool(self.languages)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if scorable.any():
            probs = self.probabilities(
                sums[scorable] / lengths[scorable, None], lengths[scorable]
            )
            predictions[scorable] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[scorable] = probs.max(axis=1)
        return [predictions, scores, ~scorable | (scores < self.threshold)]

    def _embedded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's embedding sum and subword count, hashing each distinct word once."""
        words = Words.split(texts)
        encoded = words.spaced.dictionary_encode()
        codes, (buckets, offsets) = encoded.indices.to_numpy(), subwords(
            encoded.dictionary
        )
        sums = [
            _sum_segments(
                _sum_segments(dimension.take(buckets), offsets).take(codes),
                words.firsts,
            )
            for dimension in self.embeddings.T.copy()
        ]
        return np.transpose(sums), _sum_segments(
            np.diff(offsets).take(codes), words.firsts
        )


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples: int = 6000,
    max_error_rate: float = 0.01,
    steps: int = 2500,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on labelled texts, ignoring rows with no label or no letters.

    Examples are deduplicated, and a fifth are held out to calibrate the scores and choose the
    rejection threshold. If there are no examples, the model has no languages.

    Args:
        max_examples: maximum sample size, split evenly across languages. Each example takes at
            most 4 kB, sampled from across its text.
        max_error_rate: maximum error rate among accepted holdout excerpts of each length.
        steps: number of gradient descent mini-batches.
    """
    table = _sample_examples(docs, text_column, label_column, max_examples, seed)
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    subword_lists = table["subwords"].combine_chunks()
    offsets = lengths_to_offsets(subword_lists.value_lengths().to_numpy())
    examples = _Examples(subword_lists.flatten().to_numpy(), offsets, labels)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, 0.5, (_DIMENSIONS, len(languages))).astype(np.float32),
    )
    # Examples are sorted by language, so the first four of each are always used for training.
    held_out = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    if len(labels):
        _run_sgd(model, examples, np.flatnonzero(~held_out), steps, rng)
        # The softmax uses at most one dimension per language, so project onto that subspace.
        basis, weights = np.linalg.qr(model.weights)
        model = replace(model, embeddings=model.embeddings @ basis, weights=weights)
    if held_out.any():
        model = _calibrate_model(
            model, examples, np.flatnonzero(held_out), max_error_rate, rng
        )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with ``lang_pred``, its probability ``score``, and ``rejected``.

    A rejected prediction is still the most likely language, but has low confidence. Null texts and
    texts without letters are rejected as ``und`` with score 0, as are all texts if the model has no
    languages. Ties resolve to the first language in sorted order. Each row is scored independently
    from its text alone. Other columns pass through unless they share a name with an output column.
    """
    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return derive_columns(docs, text_column, model.predict, schema)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword hashes of all texts, and the offsets of each text.

    Subwords are the character n-grams of each lowercased run of letters, including both boundaries.
    """
    lowered = [f" {text}".lower() for text in decode_strings(texts)]
    code_points = _to_letter_code_points("".join(lowered) + " " * _MAX_SUBWORD_LENGTH)
    is_letter = code_points != 0
    size = len(code_points) - _MAX_SUBWORD_LENGTH
    hashes = np.empty((size, _MAX_SUBWORD_LENGTH), np.uint32)
    in_word = np.empty(hashes.shape, bool)
    in_word[:, 0], in_word[:, 1] = (
        is_letter[:size],
        is_letter[:size] | is_letter[1 : size + 1],
    )
    rolling = np.ones(size, np.uint32)
    for pos in range(_MAX_SUBWORD_LENGTH):
        rolling = (rolling ^ rolling >> 15 ^ code_points[pos : pos + size]) * np.uint32(
            0x9E3779B1
        )
        hashes[:, pos] = rolling >> (32 - _BUCKET_BITS)
        if pos > 1:
            in_word[:, pos] = in_word[:, pos - 1] & is_letter[pos - 1 : pos - 1 + size]
    counts = _sum_segments(
        sum(in_word.T, np.int32(0)), lengths_to_offsets(list(map(len, lowered)))
    )
    return hashes[in_word].astype(np.intp), lengths_to_offsets(counts)


def _to_letter_code_points(text: str) -> np.ndarray:
    """Return the code points of letters and their combining marks, and 0 for other characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    categories = np.zeros(codes.max() + 1, "S1")
    for code in np.flatnonzero(np.bincount(codes)):
        categories[code] = unicodedata.category(chr(code))[0]
    is_letter = (categories == b"L")[codes]
    is_mark = (categories == b"M")[codes]
    if is_mark.any():
        is_letter = is_letter[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(codes))))
        ]
    return codes * is_letter


@dataclass(frozen=True)
class _Examples:
    subwords: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def excerpts(
        self, rows: np.ndarray, length: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a random subword window from each selected example, wrapping around its end."""
        sizes = self.sizes(rows)[:, None]
        positions = (rng.integers(sizes) + np.arange(length)) % sizes
        return self.subwords[self.offsets[rows, None] + positions]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]


def _sample_examples(
    docs: DataFrame, text_column: str, label_column: str, max_examples: int, seed: int
) -> pa.Table:
    """Return a stratified sample as ``label, key, subwords``, sorted by label and key."""
    labelled_df = docs.selectExpr(
        f"string({resolve_field(docs, label_column).sql}) AS label",
        f"string({resolve_field(docs, text_column).sql}) AS text",
    )
    keyed_df = labelled_df.dropna().withColumn("key", xxhash64("label", "text"))
    keys = materialise_parquet(
        keyed_df.groupBy("label", "key").agg(count("*").alias("copies"))
    )
    keys_with_counts = join_lookup(
        keys, keys.groupBy("label").count(), ["label"], "count"
    )
    # Approximate random rank within each language, so the limit samples languages evenly.
    rank = hash_uniform(seed, "key") * col("count")
    sampled_keys = (
        keys_with_counts.orderBy(rank, "key")
        .limit(max_examples)
        .select("key", "copies")
    )
    sample_df = join_lookup(
        keyed_df, sampled_keys, ["key"], "copies", "left_semi"
    ).distinct()
    examples_df = derive_columns(
        sample_df, "text", _extract_excerpts, "subwords ARRAY<INT>"
    )
    valid_examples = examples_df.where("size(subwords) > 0").toArrow()
    return valid_examples.sort_by([("label", "ascending"), ("key", "ascending")])


def _extract_excerpts(texts: pa.Array) -> Columns:
    examples = []
    all_buckets, offsets = subwords(texts)
    for buckets in np.split(all_buckets.astype(np.int32), offsets[1:-1]):
        if len(buckets) > _STRETCHES * _STRETCH_LENGTH:
            starts = np.linspace(
                0, len(buckets) - _STRETCH_LENGTH, _STRETCHES, dtype=int
            )
            buckets = buckets[
                concat_ranges(starts, np.full(_STRETCHES, _STRETCH_LENGTH))
            ]
        examples.append(buckets)
    return [examples]


def _run_sgd(
    model: LanguageModel,
    examples: _Examples,
    rows: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Update the model in place to minimise cross-entropy, decaying the learning rate to zero."""
    embeddings = model.embeddings
    weights = model.weights
    for learning_rate in np.linspace(0.3, 0, steps, endpoint=False).tolist():
        batch = rng.choice(rows, _BATCH_SIZE)
        length = int(rng.choice(_EXCERPT_LENGTHS))
        buckets = examples.excerpts(batch, length, rng)
        means = embeddings[buckets].mean(axis=1)
        logit_grads = _softmax(means @ weights)
        logit_grads[np.arange(_BATCH_SIZE), examples.labels[batch]] -= 1
        updates = np.repeat(
            logit_grads @ weights.T * (-learning_rate / length), length, axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate / _BATCH_SIZE * means.T @ logit_grads


def _calibrate_model(
    model: LanguageModel,
    examples: _Examples,
    rows: np.ndarray,
    max_error_rate: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Return the model with logit scaling and rejection threshold tuned on holdout excerpts."""
    rows = np.resize(rows, max(len(rows), 500))
    excerpts = [examples.excerpts(rows, length, rng) for length in _EXCERPT_LENGTHS]
    means = np.concatenate(
        [model.embeddings[buckets].mean(axis=1) for buckets in excerpts]
    )
    lengths = np.minimum.outer(_EXCERPT_LENGTHS, examples.sizes(rows)).ravel()
    labels = np.tile(examples.labels[rows], len(_EXCERPT_LENGTHS))

    def log_likelihood(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(means, lengths)[
            np.arange(len(labels)), labels
        ]
        return np.log(label_probs + 1e-9).sum()

    grid = itertools.product(
        np.geomspace(0.25, 16, 13).tolist(), (0, 4, 8, 16, 32, 64, 128)
    )
    model = max(
        (replace(model, sharpness=s, half_length=h) for s, h in grid),
        key=log_likelihood,
    )

    probs = model.probabilities(means, lengths)
    scores = probs.max(axis=1).reshape(-1, len(rows))
    is_error = (probs.argmax(axis=1) != labels).reshape(scores.shape)
    thresholds = [
        _find_rejection_threshold(*pair, max_error_rate)
        for pair in zip(scores, is_error, strict=True)
    ]
    return replace(model, threshold=max(thresholds))


def _find_rejection_threshold(
    scores: np.ndarray, is_error: np.ndarray, max_error_rate: float
) -> float:
    """Return the lowest threshold that keeps accepted predictions within ``max_error_rate``."""
    desc_order = np.argsort(-scores)
    acceptable = np.cumsum(is_error[desc_order]) <= max_error_rate * np.arange(
        1, len(scores) + 1
    )
    return float(scores[desc_order[acceptable]].min(initial=scores.max()))


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
