"""Queries that run each corpus operator on a data directory's full tables and report comparable counts and digests.

The directory must contain ``documents.parquet``. Some queries use ``labels.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, sha2, size

from obsmart.llm.bpe import BytePairCodec
from obsmart.llm.co_training import score_quality
from obsmart.llm.language_id import identify_languages, train_language_filters
from obsmart.llm.mixing import MixConfig, allocate_copies
from obsmart.llm.quality_rules import judge_quality
from obsmart.llm.run_length_dedup import remove_repeated_bytes
from obsmart.llm.stream_dedup import ingest, read_dedup_results
from obsmart.llm.suffix_tree_dedup import remove_repeated_passages
from obsmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from obsmart.llm.weighted_minhash import cluster_near_duplicates
from obsmart.sources.scratch import Scratch

MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _n_removed() -> Column:
    total = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word contribution to a mix of 150% of the corpus, capped at two epochs per source."""
    return allocate_copies(_read(spark, data_dir), MIX)


def url_model_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching URL rule, falling back to character models trained on all pages."""
    return classify_urls(_read(spark, data_dir, "pages"), URL_RULES)


def run_length_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and report per-document removal statistics."""
    deduped = remove_repeated_bytes(_read(spark, data_dir), min_bytes=200)
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def suffix_tree_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and report per-document removal statistics."""
    deduped = remove_repeated_passages(_read(spark, data_dir), min_words=35)
    return deduped.select(
        "doc_id", "n_words", _n_removed(), sha2("kept", 256).alias("kept_sha256")
    )


def co_trained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of good quality under the content, metadata and blended models."""
    return score_quality(_read(spark, data_dir), _read(spark, data_dir, "labels"))


def streaming_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files and report each document's exact-duplicate group and the row retained for it."""
    location = Scratch(spark).folder()
    ingest(spark, f"{data_dir}/documents.parquet", location)
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return read_dedup_results(spark, location).select(
        "doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def risk_controlled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using cutoffs certified for its language."""
    results = judge_quality(_read(spark, data_dir), _read(spark, data_dir, "labels"))
    return results.drop("stratum", "n_lines", "n_capitals")


def tree_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = BytePairCodec(spark).encode(
        _read(spark, data_dir), columns=("n_tokens", "packed", "decoded")
    )
    digests = sha2("packed", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def weighted_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity of at least 0.8."""
    return cluster_near_duplicates(_read(spark, data_dir))


def bloom_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest to measure accuracy."""
    documents = _read(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents, train_language_filters(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
