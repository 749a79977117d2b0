"""Tests for streaming deduplication against a group-by reference, with restarts and collisions."""

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetglass.llm import queries, queries_sql
from fleetglass.llm.exact_dedup import ExactDeduplicator, drop_exact_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_columns_preserved,
    documents,
    lowercase_ascii,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


def deliver(input_dir, name, rows):
    input_dir.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, input_dir / f"{name}.parquet")


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def report(job):
    return job.groups().select("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.exact_copies(spark, sample), sample, queries_sql.GROUPS_OF_EQUAL_TEXTS
    )


@pytest.mark.usefixtures("as_if_large_corpus")
def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    rng = random.Random(3)
    input_dir = tmp_path / "in box"
    variants = (rng.choice(["Text", "text", "téxt", "tÉxt"]) for _ in range(900))
    rows = [
        (n * 7 % 900, f"{word} {rng.randrange(150) * (n % 3)}")
        for n, word in enumerate(variants)
    ]
    job = ExactDeduplicator(spark, str(input_dir), f"{tmp_path}/job", digest_bytes=1)
    for name, batch in {"a+b %41": rows[:500], "c": rows[500:]}.items():
        deliver(input_dir, name, batch)
        job.catch_up()
    assert_same_rows(report(job), reference_exact_dedup(rows))
    assert job.decisions().filter("collided").count() > 100


def test_restart_restores_state_without_duplicating_rows(spark, tmp_path, monkeypatch):
    def create_job():
        return ExactDeduplicator(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")

    def decide_then_fail(
        self, batch_df, batch_id, original_decide=ExactDeduplicator._decide
    ):
        original_decide(self, batch_df, batch_id)
        raise OSError("stopped on purpose")

    first_batch = [(1, "old"), (2, "OLD"), (3, "once")]
    second_batch = [(9, "Old"), (0, "new")]
    deliver(tmp_path / "inbox", "early", first_batch)
    assert create_job().groups().isEmpty()
    create_job().catch_up()
    deliver(tmp_path / "inbox", "late", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(ExactDeduplicator, "_decide", decide_then_fail)
        create_job().catch_up()
    query = create_job().start()
    query.awaitTermination()

    first_seen_df = create_job().decisions().select("entry.doc_id", "first.doc_id")
    assert rows_of(first_seen_df.toDF("a", "b")) == [
        (0, 0),
        (1, 2),
        (2, 2),
        (3, 3),
        (9, 2),
    ]
    assert_same_rows(
        report(create_job()), reference_exact_dedup(first_batch + second_batch)
    )
    (state_operator,) = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert "watermark" not in query.lastProgress.eventTime


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "ONE"),
        (None, "no id"),
        (None, "no id"),
    ]
    rows += [
        (20, EDGE_CASE_TEXTS[-1].upper()),
        (21, EDGE_CASE_TEXTS[-1] + "!"),
        (22, EDGE_CASE_TEXTS[4].lower()),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "_metadata", "_entry", "digest", "batch"
    )
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(deduped_df, "_metadata", "_entry", "digest", "batch")
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in reference_exact_dedup(rows) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_copies(documents(spark, [])).isEmpty()
