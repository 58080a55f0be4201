"""Pipeline from raw documents to training tokens: language filtering, deduplication, source mixing, tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents`` schema. The first
stage drops rows with null text; for other edge cases, see the docstring of the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from obsmart.llm.bpe import BytePairCodec
from obsmart.llm.language_id import keep_known_languages, train_language_filters
from obsmart.llm.mixing import mix_sources
from obsmart.llm.queries import MIX
from obsmart.llm.stream_dedup import drop_exact_duplicates
from obsmart.llm.weighted_minhash import drop_near_duplicates
from obsmart.sources.scratch import Scratch, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    return keep_known_languages(docs, train_language_filters(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target word count."""
    return mix_sources(docs, MIX)


def bpe_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, its token count, and the SHA-256 hash of the decoded text."""
    encoded_df = BytePairCodec(spark).encode(
        docs, columns=("ids", "n_tokens", "decoded")
    )
    return encoded_df.select(
        "doc_id", "ids", "n_tokens", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("bpe_tokens", bpe_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results to Parquet."""
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
