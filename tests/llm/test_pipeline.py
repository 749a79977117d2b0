"""End-to-end pipeline tests on the sample documents with injected synthetic cases."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fleetglass.llm import queries
from fleetglass.sources.scratch import materialize
from tests.llm.support import (
    assert_columns_preserved,
    read_sample_rows,
    with_clashing_columns,
)


def test_each_stage_drops_expected_rows_and_keeps_clean_text(spark, sample):
    rng = random.Random(2)
    high_quality_ids = {
        r["doc_id"] for r in read_sample_rows(sample, "labels") if r["quality"]
    }
    rows = read_sample_rows(sample, "documents")
    prose = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and len(row["text"]) > 2000
    ]

    def shuffle_words(index):
        words = prose[index].split(" ")
        return " ".join(rng.sample(words, len(words)))

    clean = shuffle_words(0)
    duplicated = shuffle_words(1)
    original = shuffle_words(2)
    retained_cases = {-1: clean, -2: duplicated, -9: original}
    dropped_by_stage = [
        {-10: None, -11: "", -12: "BUY!! NOW!! CHEAP$$$ ### " * 50},
        {
            -3: (
                duplicated[0].swapcase() + duplicated[1:]
                if duplicated[0].isascii()
                else duplicated
            )
        },
        {-4: original + " and one more line."},
        {-5: f"{shuffle_words(3)} {read_sample_rows(sample, 'benchmark')[0]['text']}"},
        {},
    ]
    injected = [
        *retained_cases.items(),
        (-1, clean),
        *(case for cases in dropped_by_stage for case in cases.items()),
    ]
    table = pa.Table.from_pylist(
        [*rows, *({"doc_id": n, "text": text} for n, text in injected)]
    )
    docs = with_clashing_columns(
        spark.createDataFrame(table), "score", "digest", "node", "words"
    )
    input_columns = docs.columns
    expected_ids = dict(injected).keys()

    for (name, stage), cases in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert docs.columns == input_columns
        docs, expected_ids = (
            materialize(stage(spark, docs, sample), name),
            expected_ids - cases.keys(),
        )
        assert {
            row.doc_id for row in docs.filter("doc_id < 0").collect()
        } == expected_ids
    assert_columns_preserved(docs, "score", "digest", "node", "words")
    assert 0.7 * len(rows) < docs.count() == docs.select("doc_id").distinct().count()
    assert docs.filter("NOT round_trip OR n_tokens = 0").isEmpty()


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample}/{name}.parquet", tmp_path)
    empty_df = queries.read_table(spark, sample, "documents").limit(0)
    pq.write_table(empty_df.toArrow(), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
