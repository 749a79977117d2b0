"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage reads the previous stage's output and is materialized as Parquet before the next one
starts. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage
accepts empty input and passes extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from fleetglass.llm import byte_pairs, queries
from fleetglass.llm.decontamination import decontaminate
from fleetglass.llm.exact_dedup import drop_exact_copies
from fleetglass.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fleetglass.llm.quality import filter_high_quality
from fleetglass.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty or blank texts and those rejected by a quality model trained on ``labels``.

    If the labels for these documents yield no rules, only null, empty or blank texts are dropped.
    """
    model = queries.quality_model(spark, docs, sf_dir)
    return filter_high_quality(docs, model, queries.DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as empty, and identical rows count as duplicates.
    """
    return drop_exact_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates.

    Texts match at 0.8 Jaccard similarity over five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Texts with no words are kept.
    """
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null or empty text yields no tokens.

    ``round_trip`` is true if decoding the token ids reproduces the original bytes.
    """
    ranks = queries.multilingual_ranks()
    encoded_df = byte_pairs.encode_and_check(docs, ranks)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
