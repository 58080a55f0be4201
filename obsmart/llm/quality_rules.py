"""Quality rules whose cutoffs are certified on labelled documents ("learn then test", Angelopoulos et al., 2021).

All rule cutoffs tighten together in fixed steps that are independent of the labels. Within each stratum, a step is
certified if an exact binomial test shows that its false rejection rate is within the limit. Rejections increase
monotonically with the step, so fixed-sequence testing needs no multiple-testing correction; a Bonferroni correction
is applied across strata. Only built-in Spark expressions are used, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from obsmart.functions.evaluation import chain
from obsmart.llm.documents import WORD_PATTERN, text_or_empty, words
from obsmart.llm.labels import quality_labels
from obsmart.operators.skew import join_aggregated
from obsmart.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CUTOFF_STEPS = 40
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

_SYMBOL = r"[#*$%&|<>]"
# Spark SQL has no incomplete beta function, so use the one in Spark's bundled Commons Math.
_BETA = ("org.apache.commons.math3.special.Beta", "regularizedBeta")


@dataclass(frozen=True)
class Rule:
    """A rejection rule on the ratio of two ``COUNT_COLUMNS``, with a cutoff between ``lenient`` and ``strict``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Interpolate the cutoff for a step from 0 to ``CUTOFF_STEPS``."""
        return self.lenient + (self.strict - self.lenient) * step / CUTOFF_STEPS

    def first_failed_step(self) -> Column:
        """Return the first step at which a row fails this rule, or ``CUTOFF_STEPS`` + 1 if it never fails."""
        scaled_ratio = (try_divide(self.numerator, self.denominator) - self.lenient) / (
            self.strict - self.lenient
        )
        return greatest(
            least(floor(scaled_ratio * CUTOFF_STEPS) + 1, lit(CUTOFF_STEPS + 1)), lit(0)
        ).cast("int")


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=0.6, strict=0.05),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.7, strict=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.2),
    Rule("repeats", "n_repeat_words", "n_words", lenient=0.9, strict=0.2),
    Rule("long_words", "word_chars", "n_words", lenient=20.0, strict=8.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.5),
)


def _trigram_at(pos: Column) -> list[Column]:
    return [col("words")[pos + offset] for offset in range(3)]


def _sorted_trigram_hashes() -> Column:
    """Return a sorted array of word trigrams, each packed as a hash (upper 32 bits) and a position (lower 32)."""
    first_words = F.slice("words", 1, greatest(size("words") - 2, lit(0)))
    return sort_array(
        transform(
            first_words, lambda _, pos: shiftleft(xxhash64(*_trigram_at(pos)), 32) + pos
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(get(sorted_array, i - 1)), key(get(sorted_array, i + 1))
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated trigrams. Only trigrams with matching hashes are compared as strings."""

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *_trigram_at(pos)).alias("gram"), pos.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        repeated = _filter_adjacent_duplicates(trigrams, lambda trigram: trigram.gram)
        positions = transform(
            repeated, lambda trigram: array(trigram.at, trigram.at + 1, trigram.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    candidates = _filter_adjacent_duplicates(
        hashes, lambda packed: shiftright(packed, 32)
    )
    return chain(sort_array(transform(candidates, unpack_trigram)), count_covered_words)


def compute_quality_metrics(documents: DataFrame, stratum: Column | str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, full-text ``COUNT_COLUMNS`` and a ``base_failed`` flag for the fixed rules."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    stratum = col(stratum) if isinstance(stratum, str) else stratum
    texts = documents.select(
        "doc_id", stratum.alias("stratum"), text_or_empty().alias("text")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("hashes")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    tokenized = texts.withColumns({"words": words(col("text")), "lines": lines})
    tokenized = tokenized.withColumn("hashes", _sorted_trigram_hashes())
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS],
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= ``successes``)."""
    beta_args = [
        lit(1 - probability),
        (trials - successes).cast("double"),
        (successes + 1).cast("double"),
    ]
    return when(successes >= trials, 1.0).otherwise(
        reflect(*map(lit, _BETA), *beta_args).cast("double")
    )


def _first_failure(rules: Sequence[Rule]) -> Column:
    failures = [
        struct(rule.first_failed_step().alias("step"), lit(rule.name).alias("rule"))
        for rule in rules
    ]
    return array_min(array(*failures))


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the selected ``step``, per-rule ``cutoffs`` and test statistics for each certified ``stratum``.

    With the given ``confidence``, jointly across all strata, the cutoffs reject at most ``max_false_rejection`` of the
    good documents that pass the base rules. This assumes the labelled ones are a random sample of those documents.
    The certified step with the fewest errors on the labels is selected, with ties going to the most lenient.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    passed = metrics.filter("NOT base_failed").select(
        "doc_id", "stratum", _first_failure(rules).step.alias("first")
    )
    failure_counts = materialize(
        join_aggregated(passed, quality_labels(labels), ["doc_id"])
        .groupBy("stratum", "first")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    alpha = (1 - confidence) / max(
        failure_counts.select("stratum").distinct().count(), 1
    )
    is_rejected = (col("first") <= col("step")).cast("int")
    step_stats = (
        failure_counts.withColumn("step", explode(sequence(lit(0), lit(CUTOFF_STEPS))))
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("good_rejected"),
            F.sum(col("bad") * (1 - is_rejected)).alias("bad_kept"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
        )
    )
    error_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") + col("bad_kept"), "step"
    )
    certified = step_stats.filter(col("p_value") <= alpha).withColumn(
        "place", row_number().over(error_window)
    )
    cutoffs = struct(*[rule.cutoff(col("step")).alias(rule.name) for rule in rules])
    return materialize(
        certified.filter("place = 1").drop("place").withColumn("cutoffs", cutoffs)
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept`` and ``failed_rule`` using each stratum's cutoffs. Strata without cutoffs use only the base rules."""
    steps = cutoffs.select(col("stratum").alias("certified_stratum"), "step")
    failure = _first_failure(rules)
    failed_rule = when(failure.step <= col("step"), failure.rule)
    is_kept = ~col("base_failed") & isnull(failed_rule)
    joined = metrics.join(
        steps, col("stratum").eqNullSafe(col("certified_stratum")), "left"
    )
    return joined.select(
        *metrics.columns, is_kept.alias("kept"), failed_rule.alias("failed_rule")
    )


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality metrics, certify cutoffs on the labelled documents, and apply them to the corpus.

    Returns ``doc_id``, ``stratum``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rule`` for each input
    row. Null and empty texts have all-zero counts and fail the base rules; long texts are not truncated. Null is a
    separate stratum. A stratum with too few labels to certify a step keeps every row that passes the base rules. A
    ratio equal to its cutoff passes. Duplicate rows get the same result, and rows with a null id are unlabelled.
    Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(documents, stratum))
    return apply_cutoffs(
        metrics, certify_cutoffs(metrics, labels, max_false_rejection, confidence)
    )
