"""Text processing jobs with production settings, each callable as ``job(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Every job returns one compact row per document, with
digests in place of long values, so that two runs are cheap to compare.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from fleetglass.llm import byte_pairs, quality, toxicity
from fleetglass.llm.credentials import scan_secrets
from fleetglass.llm.decontamination import measure_contamination
from fleetglass.llm.exact_dedup import ExactDeduplicator
from fleetglass.llm.near_duplicates import SimilarityConfig, near_duplicate_components
from fleetglass.llm.rule_ensemble import RuleEnsemble
from fleetglass.llm.token_store import TokenStore
from fleetglass.sources import files
from fleetglass.sources.scratch import create_temp_folder

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multilingual_ranks(tokenizer_dir: str | None = None) -> byte_pairs.Ranks:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return byte_pairs.read_ranks(
        vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _joined_sha256(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit the quality model on ``docs``, holding out a quarter of the labels."""
    labels = _training_labels(spark, data_dir, "quality", _in_fold(2, 4))
    return quality.fit_quality_model(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return _predictions(scored, _in_fold(2, 4))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    return _predictions(toxicity.score_toxicity(docs, model), held_out)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, digest and retained id of each document's exact-duplicate group."""
    source = files.join(data_dir, "documents.parquet")
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    deduplicator = ExactDeduplicator(
        spark, source, create_temp_folder(spark, "deduplication"), schema
    )
    deduplicator.catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.groups().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_components(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _joined_sha256(item_ids).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest.

    The digest covers only definite matches. An assignment's span runs from its keyword to the end
    of its value.
    """

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    definite_spans = F.filter("secrets", lambda span: ~span["linked"])
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        _joined_sha256(format_spans(definite_spans)).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def _checksums(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
        pa.int64(),
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed ids, then read back each document's offset, length and checksum."""
    store = TokenStore(spark, create_temp_folder(spark, "tokens"))
    tokenizer_path = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    store.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return store.read().select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_checksums, "long")("token_ids").alias("ids_crc32"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return byte_pairs.encode_and_decode(docs, multilingual_ranks(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _joined_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
