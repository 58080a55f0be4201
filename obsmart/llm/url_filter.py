"""Filter URLs by rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is the mean
per-character difference of their log-likelihoods, calibrated to a probability on held-out URLs. Counting, smoothing,
scoring and calibration use only joins and aggregations over built-in expressions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    exp,
    explode,
    isnotnull,
    left,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    translate,
    unhex,
    var_pop,
    when,
    zeroifnull,
)

from obsmart.llm.documents import uniform
from obsmart.operators.skew import join_aggregated
from obsmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords of adult, advertising, gambling and drug sites, used as weak labels when no others exist.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_CLASSES = ("accepted", "rejected")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
# The probability of a character that a model has never seen.
_UNSEEN_PROBABILITY = 1 / 256
# Prevents overconfident calibration when there are only a few held-out URLs with nearly equal scores.
_MIN_VARIANCE = 1e-3


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_and_path(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching a row's host and path, with its verdict. Ties go to the rule listed first."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        if not host or not slash or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"not a rule of the form host/path with a verdict: {rule!r}, {rules[rule]!r}"
            )
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _char_ngrams(url: Column, order: int) -> Column:
    """Return the character n-grams of length ``order`` + 1 of a URL padded with start and end markers. Digits map to 0."""
    normalized = translate(_lower_ascii(url), string.digits, "0" * len(string.digits))
    padded = concat(lit(_START * order), normalized, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_suffixes(ngram: Column, order: int) -> Column:
    return array(*[right(ngram, lit(length)) for length in range(1, order + 2)])


def _ngram_context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)


def _url_key() -> Column:
    return unhex(md5("url")).alias("url_key")


@dataclass(frozen=True)
class UrlModel:
    """Count tables for both language models, with a linear calibration from log ratio to log odds of rejection.

    ``counts`` holds per-class counts of every n-gram suffix (``ending``) of up to ``order`` + 1 characters. ``contexts``
    holds the totals for Witten-Bell smoothing, which are null where a context is too rare in a class to be reliable.
    """

    counts: DataFrame
    contexts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the rejected-to-accepted log-likelihood ratio of the last character of each distinct n-gram."""
        levels = (
            ngrams.select(
                "gram",
                posexplode(_ngram_suffixes(col("gram"), self.order)).alias(
                    "length", "ending"
                ),
            )
            .join(self.counts, "ending", "left")
            .join(
                self.contexts, _ngram_context(col("ending")) == col("context"), "left"
            )
        )
        count_columns = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        sorted_levels = sort_array(
            collect_list(struct("length", *count_columns))
        ).alias("levels")

        def log_probability(label: str) -> Column:
            def interpolate(lower_order_prob: Column, level: Column) -> Column:
                distinct_chars = level[f"{label}_kinds"]
                total = level[f"{label}_total"]
                return coalesce(
                    (zeroifnull(level[label]) + distinct_chars * lower_order_prob)
                    / (total + distinct_chars),
                    lower_order_prob,
                )

            return log(aggregate("levels", lit(_UNSEEN_PROBABILITY), interpolate))

        log_ratio = log_probability("rejected") - log_probability("accepted")
        return (
            levels.groupBy("gram")
            .agg(sorted_levels)
            .select("gram", log_ratio.alias("log_ratio"))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the per-character ``log_ratio`` and ``p_reject`` of each row's ``url``; both are null for a null URL."""
        urls = (
            df.select("url")
            .filter(isnotnull("url"))
            .distinct()
            .select("url", _url_key())
        )
        ngrams = urls.select(
            "url_key", explode(_char_ngrams(col("url"), self.order)).alias("gram")
        )
        log_ratios = materialize(self._gram_ratios(ngrams.select("gram").distinct()))
        # Decimal addition is order-independent, so scores are exactly reproducible across runs.
        mean_log_ratio = (
            avg(col("log_ratio").cast("decimal(8,5)")).cast("double").alias("log_ratio")
        )
        scores = ngrams.join(log_ratios, "gram").groupBy("url_key").agg(mean_log_ratio)
        p_reject = 1 / (1 + exp(-(self.slope * col("log_ratio") + self.intercept)))
        scored = join_aggregated(
            df.select("*", _url_key()), scores, ["url_key"], "left"
        )
        return scored.drop("url_key").withColumn("p_reject", p_reject)


def _fit_ngram_counts(examples: DataFrame, order: int, min_context: int) -> UrlModel:
    max_order_counts = (
        examples.select(
            "is_rejected", explode(_char_ngrams(col("url"), order)).alias("gram")
        )
        .groupBy("gram")
        .agg(
            count_if(~col("is_rejected")).alias("accepted"),
            count_if("is_rejected").alias("rejected"),
        )
    )
    suffixes = max_order_counts.select(
        *_CLASSES, explode(_ngram_suffixes(col("gram"), order)).alias("ending")
    )
    counts = materialize(
        suffixes.groupBy("ending").agg(
            *[F.sum(label).alias(label) for label in _CLASSES]
        )
    )
    agg_exprs = []
    for label in _CLASSES:
        agg_exprs.append(
            when(F.sum(label) >= max(min_context, 1), F.sum(label)).alias(
                f"{label}_total"
            )
        )
        agg_exprs.append(count_if(col(label) > 0).alias(f"{label}_kinds"))
    contexts = counts.groupBy(_ngram_context(col("ending")).alias("context")).agg(
        *agg_exprs
    )
    return UrlModel(counts, materialize(contexts), order)


def train_url_model(
    examples: DataFrame, order: int = 4, min_context: int = 3, held_out: float = 0.2
) -> UrlModel:
    """Train a model on the ``url`` and ``is_rejected`` columns, dropping rows where either is null.

    Each character is predicted from the longest context of at most ``order`` characters seen at least ``min_context``
    times. The ``held_out`` fraction of URLs is used for calibration, modelling their scores as two normal distributions
    with a pooled variance. Unless the held-out set contains both classes and rejected URLs score higher on average,
    every URL gets a probability of 0.5.
    """
    examples = examples.select("url", "is_rejected").dropna()
    is_held_out = uniform("url") < held_out
    model = _fit_ngram_counts(examples.filter(~is_held_out), order, min_context)
    moments = (
        count("*").alias("urls"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio").alias("variance"),
    )
    class_stats = sorted(
        model.score(examples.filter(is_held_out))
        .groupBy("is_rejected")
        .agg(*moments)
        .collect()
    )
    if len(class_stats) < 2 or class_stats[1].mean <= class_stats[0].mean:
        return model
    accepted, rejected = class_stats
    pooled_variance = sum(row.urls * row.variance for row in class_stats) / (
        accepted.urls + rejected.urls
    )
    slope = (rejected.mean - accepted.mean) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(rejected.urls / accepted.urls)
        - slope * (rejected.mean + accepted.mean) / 2
    )
    return replace(model, slope=round(slope, 6), intercept=round(intercept, 6))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_threshold: float = 0.95,
    spam_words: Collection[str] = SPAM_WORDS,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``.

    A rule such as ``example.net/en/`` matches that host and its subdomains by path prefix, and the longest matching rule
    takes precedence. Unmatched URLs are blocked if the model's rejection probability exceeds ``block_threshold``. If no
    ``model`` is given, one is trained on the pages: a URL is labelled rejected if a rule blocks it or its host contains
    one of the ``spam_words``, and accepted otherwise.

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and
    ``p_reject``. A URL that is null or lacks ``://`` has an empty host and path; a null URL has no score and is allowed.
    URLs are scored without truncation. Ids may be null or duplicated, and identical URLs get the same verdict. Other
    columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select("page_id", "url", *_host_and_path(col("url")))
    with_rules = materialize(
        parsed.withColumn("fit", _longest_matching_rule(rules)).select(
            *parsed.columns, "fit.*"
        )
    )
    is_spam = exists(split("host", "[^a-z]+"), lambda word: word.isin(list(spam_words)))
    model = model or train_url_model(
        with_rules.withColumn("is_rejected", col("verdict").eqNullSafe(BLOCK) | is_spam)
    )
    verdict = coalesce(
        "verdict", when(col("p_reject") > block_threshold, BLOCK), lit(ALLOW)
    ).alias("verdict")
    return model.score(with_rules).select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "p_reject"
    )
