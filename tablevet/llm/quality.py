"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

The cutoffs form a sequence of increasingly strict levels, fixed before any labels are seen. In each
stratum, a level is *certified* if an exact binomial test on labelled good documents shows that its
false rejection rate is within a given limit. Levels are tested in order until one fails, and the
error rate is split across strata (Bonferroni correction), so all guarantees hold simultaneously;
see Angelopoulos et al., "Learn then Test" (2021). The certified level that best separates good
documents from bad ones is selected.

Only built-in Spark expressions are used, and computing the metrics does not shuffle any text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, xxhash64

from tablevet.functions.fields import (
    get_fields_except,
    make_unique_column_name,
    resolve_field,
)
from tablevet.functions.sql import (
    array,
    double,
    literal,
    to_aliased_columns,
    quote_identifier,
    named_struct,
)
from tablevet.llm.words import WORD_PATTERN
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
STRICTNESS_LEVELS = 20

_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``measure`` is above the cutoff.

    Attributes:
        measure: a SQL expression over ``m``, the struct of counts listed in ``evaluate_quality``.
        loosest: the positive cutoff at level 1. Later cutoffs decrease geometrically.
        strictest: the cutoff at the last level.
    """

    name: str
    measure: str
    loosest: float
    strictest: float

    @property
    def cutoffs(self) -> list[float]:
        ratio = self.strictest / self.loosest
        return [
            self.loosest * ratio ** (step / (STRICTNESS_LEVELS - 1))
            for step in range(STRICTNESS_LEVELS)
        ]


RULES = (
    QualityRule("symbols_per_word", "try_divide(m.n_symbols, m.n_words)", 1.0, 0.02),
    QualityRule(
        "duplicate_line_share", "try_divide(m.n_dup_lines, m.n_lines)", 0.9, 0.3
    ),
    QualityRule("capital_share", "try_divide(m.n_capitals, m.word_chars)", 0.8, 0.2),
    QualityRule("chars_per_word", "try_divide(m.word_chars, m.n_words)", 60.0, 10.0),
    QualityRule("words_per_char", "try_divide(m.n_words, m.word_chars)", 0.8, 0.33),
)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
    stratum_column: str = "lang",
) -> DataFrame:
    """Select a strictness level for each stratum from the labelled documents.

    With probability ``1 - error_rate``, the selected levels reject at most ``max_false_rejection``
    of the good documents that pass the base rules, in all strata simultaneously. A stratum gets
    level 0, which rejects nothing, if it has too few labels to establish that bound or the rules
    detect no bad documents. Ties between levels are broken by taking the median level.

    Null is treated as its own stratum. Duplicate texts count once, since they are not independent
    samples, and are considered good if any copy is labelled good. Null labels and ids are ignored.

    Args:
        docs: ``doc_id``, ``text`` and the stratum column.
        labels: ``doc_id`` and ``quality``, which is 1 for a good document and 0 for a bad one.

    Returns:
        One row per labelled stratum: ``stratum``, ``level``, its ``cutoffs`` by rule, ``n_good``,
        ``n_bad``, ``good_rejected``, ``bad_rejected`` and the test's ``p_value``.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 0.5):
        raise ValueError(
            "max_false_rejection lies in (0, 1) and error_rate in (0, 0.5)"
        )
    label_counts = materialise_parquet(
        _build_holdout(docs, labels, rules, stratum_column)
        .groupBy("stratum", "passes")
        .agg(*to_aliased_columns(good="count_if(good)", bad="count_if(NOT good)"))
        .groupBy("stratum")
        .agg(*to_aliased_columns(tally="collect_list(struct(passes, good, bad))"))
    )
    adjusted_alpha = try_divide(
        lit(error_rate), label_counts.select(count("*")).scalar()
    )
    cutoffs_by_level = array(
        f"map({', '.join(f'{literal(r.name)}, {double(r.cutoffs[step])}' for r in rules)})"
        for step in range(STRICTNESS_LEVELS)
    )
    stratum_window = "OVER (PARTITION BY stratum)"
    return (
        label_counts.selectExpr(
            "*", f"explode(sequence(0, {STRICTNESS_LEVELS})) AS level"
        )
        .selectExpr(
            "stratum",
            "level",
            f"get({cutoffs_by_level}, level - 1) AS cutoffs",
            f"{_count_rejected('good', STRICTNESS_LEVELS + 1)} AS n_good",
            f"{_count_rejected('bad', STRICTNESS_LEVELS + 1)} AS n_bad",
            f"{_count_rejected('good', 'level')} AS good_rejected",
            f"{_count_rejected('bad', 'level')} AS bad_rejected",
        )
        .withColumn(
            "p_value",
            F.expr(f"IF(level = 0, 0D, {_binomial_p_value(max_false_rejection)})"),
        )
        .withColumn(
            "worst", F.expr("max(p_value) OVER (PARTITION BY stratum ORDER BY level)")
        )
        .where(col("worst") <= adjusted_alpha)
        .withColumn("gain", F.expr("bad_rejected - good_rejected"))
        .withColumn("best", F.expr(f"max(gain) {stratum_window}"))
        .where("gain = best AND (best > 0 OR level = 0)")
        .withColumn(
            "middle",
            F.expr(
                f"percentile_disc(0.5) WITHIN GROUP (ORDER BY level) {stratum_window}"
            ),
        )
        .where("level = middle")
        .drop("worst", "gain", "best", "middle")
    )


def evaluate_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stratum_column: str = "lang",
    into: str = "quality",
) -> DataFrame:
    """Evaluate the quality rules and add or replace the struct column ``into``, with these fields:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_symbols`` and ``n_capitals``: the counts of ``#*$%&|<>`` characters and uppercase letters;
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those repeating an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that occur more than once;
    - ``base_failed``: whether the text has under 20 words, or over 30% are in repeated 8-grams;
    - ``level``: the stratum's strictness level in ``cutoffs``, or 0 if it is missing;
    - ``kept``: whether the text passes the base rules and all other rules at that level.

    A value equal to a cutoff passes. A null text is treated as empty and so fails the base rules.
    Each row is evaluated independently, including duplicates. Empty input produces an empty result.
    """
    stratum_key, level_column, n_good_column, metrics_column = (
        make_unique_column_name(name, docs)
        for name in ("_stratum", "_level", "_labelled", "_measures")
    )
    levels = cutoffs.select("stratum", "level", "n_good").toDF(
        stratum_key, level_column, n_good_column
    )
    with_stratum = docs.withColumn(
        stratum_key, F.expr(resolve_field(docs, stratum_column).sql)
    )
    with_levels = join_lookup(
        with_stratum, levels, [stratum_key], n_good_column, "left", rows_per_lane=10
    )
    with_metrics = _with_quality_metrics(with_levels, metrics_column, rules)
    level = coalesce(level_column, lit(0))
    metrics = col(metrics_column)
    passes_rules = ~metrics["base_failed"] & (metrics["passes"] >= level)
    result = (
        metrics.withField("level", level)
        .withField("kept", passes_rules)
        .dropFields("passes")
    )
    other_columns = [F.expr(field.sql) for field in get_fields_except(docs, [into])]
    return with_metrics.select(*other_columns, result.alias(into))


def _build_holdout(
    docs: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    stratum_column: str,
) -> DataFrame:
    """Return ``stratum, passes, good`` for each distinct labelled text passing the base rules."""
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(good="bool_or(int(quality) = 1)"))
    )
    texts = docs.selectExpr(
        "doc_id", "text", f"{resolve_field(docs, stratum_column).sql} AS stratum"
    )
    return (
        _with_quality_metrics(
            join_lookup(texts, doc_labels, ["doc_id"], None), "m", rules
        )
        .where("NOT m.base_failed")
        .groupBy("stratum", xxhash64("text"), "m.passes")
        .agg(*to_aliased_columns(good="bool_or(good)"))
    )


def _count_rejected(label: str, level: int | str) -> str:
    return f"aggregate(tally, 0L, (total, row) -> total + IF(row.passes < {level}, row.{label}, 0))"


def _binomial_p_value(rate: float) -> str:
    """Build SQL for ``P(X <= good_rejected)``, where ``X ~ Binomial(n_good, rate)``.

    Terms are computed in log space before being summed. At or above the mean, the probability is
    about 0.5 or more and is reported as 1.
    """
    first_log_term = f"n_good * {double(math.log1p(-rate))}"
    log_ratio = f"ln((n_good - k) / (k + 1)) + {double(math.log(rate / (1 - rate)))}"
    lower_tail = (
        f"aggregate(sequence(0L, good_rejected), {named_struct(term=first_log_term, total='0D')},"
        f" (at, k) -> {named_struct(term=f'at.term + {log_ratio}', total='at.total + exp(at.term)')}).total"
    )
    return f"IF(good_rejected < n_good * {double(rate)}, {lower_tail}, 1D)"


def _with_quality_metrics(
    df: DataFrame, output_column: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Add a struct with the text counts, ``base_failed`` and ``passes`` (number of levels passed).

    The struct is emitted by ``explode`` to block predicate pushdown, which would compute it twice.
    """
    text = f"coalesce(string({resolve_field(df, 'text').sql}), '')"
    counts = {
        "n_words": "size(_words)",
        "word_chars": "length(array_join(_words, ''))",
        "n_symbols": f"regexp_count(_text, {literal(_SYMBOL)})",
        "n_capitals": f"regexp_count(_text, {literal(r'\p{Lu}')})",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
    }
    levels_passed = [
        f"size(filter({array(map(double, rule.cutoffs))},"
        f" _cutoff -> ({rule.measure} > _cutoff) IS NOT TRUE))"
        for rule in rules
    ]
    metrics = _bind_variables(
        named_struct(
            **{name: f"m.{name}" for name in counts},
            base_failed=f"m.n_words < {MIN_WORDS}"
            f" OR 100 * m.n_repeat_words > {MAX_REPEAT_PERCENT} * m.n_words",
            passes=f"array_min({array([str(STRICTNESS_LEVELS), *levels_passed])})",
        ),
        _text=text,
        _words=f"regexp_extract_all(_text, {literal(WORD_PATTERN)}, 0)",
        _lines=f"filter(split(_text, chr(10)), _line -> _line RLIKE {literal(WORD_PATTERN)})",
        m=named_struct(**{name: f"bigint({expr})" for name, expr in counts.items()}),
    )
    return df.selectExpr(
        "*", f"explode(array({metrics})) AS {quote_identifier(output_column)}"
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by n-grams that occur more than once.

    N-grams are sorted and compared only if a text has duplicate n-gram hashes, which most do not.
    """
    ngram = ", ".join(f"{words}[_at + {offset}]" for offset in range(REPEAT_WINDOW))
    ngram_struct = named_struct(
        hash="_hash", words=f"concat_ws(' ', {ngram})", at="_at"
    )
    covered_count = _bind_variables(
        f"aggregate(transform(_starts, (_at, _no) -> least(get(_starts, _no + 1) - _at,"
        f" {REPEAT_WINDOW})), 0, (_total, _new) -> _total + _new)",
        _sorted=f"sort_array(transform(_hashes, (_hash, _at) -> {ngram_struct}))",
        _starts="sort_array(filter(_sorted, (_one, _no) -> _one.words IN"
        " (get(_sorted, _no - 1).words, get(_sorted, _no + 1).words)).at)",
    )
    # Combine the hashes of each n-gram's two halves, which takes three passes instead of eight.
    hash_exprs = {"_of1": f"transform({words}, _word -> xxhash64(_word))"}
    width = 1
    while width < REPEAT_WINDOW:
        right_hashes = f"slice(_of{width}, {width + 1}, size({words}))"
        combine = f"(_left, _right) -> shiftleft(_left, {width}) ^ _right"
        hash_exprs[f"_of{2 * width}"], width = (
            f"zip_with(_of{width}, {right_hashes}, {combine})",
            2 * width,
        )
    repeat_count = _bind_variables(
        f"IF(size(array_distinct(_hashes)) = size(_hashes), 0, {covered_count})",
        **hash_exprs,
        _hashes=f"slice(_of{REPEAT_WINDOW}, 1, size({words}) - {REPEAT_WINDOW - 1})",
    )
    return f"IF(size({words}) <= {REPEAT_WINDOW}, 0, {repeat_count})"


def _bind_variables(body: str, **values: str) -> str:
    """Wrap ``body`` in SQL variable bindings, each evaluated once and visible to later bindings.

    Spark may inline a column expression into a lambda and re-evaluate it for every element.
    Lambda variables are never inlined.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
