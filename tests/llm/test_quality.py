"""Test rule ensemble training, compilation to Spark expressions, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from fleetglass.llm import quality, queries
from fleetglass.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from fleetglass.llm.training import fit_lasso_logistic, labelled_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    held_out_accuracy,
    labels,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of

UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    3.0, (((Condition("capital_share", True, 0.5),), -6.0),)
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(1), 0.02
    features = rng.random((2000, 12)) < 0.4
    targets = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, targets.astype(float), penalty)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - targets
    gradient = features.T @ residuals / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx(-penalty * np.sign(weights[:2]), abs=1e-3)
    assert np.abs(gradient[2:]).max() <= penalty
    assert residuals.mean() == pytest.approx(0, abs=1e-3)


def test_learns_conjunction_with_few_rules_and_compiles_to_spark(spark):
    def generate_dataset(seed):
        features = dict(zip("abcd", np.random.default_rng(seed).random((4, 3000))))
        return features, ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(float)

    model, (features, targets) = fit_rule_ensemble(
        *generate_dataset(1)
    ), generate_dataset(2)
    assert len(model.rules) <= 10
    assert [(cond.statistic, cond.above) for cond in model.rules[0][0]] == [
        ("a", True),
        ("b", False),
    ]
    assert RuleEnsemble.from_json(model.to_json()) == model

    df = spark.createDataFrame(pa.table(features))
    scores = df.select(model.score(struct(*"abcd"))).toArrow()[0].to_numpy()
    contributions = (
        w * np.all([cond.holds(features) for cond in rule], axis=0)
        for rule, w in model.rules
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-model.intercept - sum(contributions)))
    )
    assert np.mean((scores > 0.5) == targets) > 0.99


def test_statistics_are_computed_over_full_text(spark):
    docs = documents(spark, [(1, "Go on on $5.\nlonger line\n\nlonger line"), (2, "")])
    stats, empty_stats = (
        row[0].asDict()
        for row in docs.select(quality.text_statistics(docs.text)).collect()
    )
    assert stats == pytest.approx(
        {
            "words": 8,
            "chars_per_word": 37 / 8,
            "words_per_line": 8 / 3,
            "capital_share": 1 / 37,
            "digit_share": 1 / 37,
            "symbol_share": 1 / 37,
            "stops_per_word": 1 / 8,
            "short_word_share": 2 / 8,
            "stutter_share": 1 / 8,
            "word_variety": 5 / 8,
            "distinct_line_share": 2 / 3,
        }
    )
    assert set(empty_stats.values()) == {0}


def test_scores_held_out_documents_accurately_without_shuffle_or_udf(spark, sample):
    scored_df = queries.quality_scores(spark, sample)
    rows = scored_df.collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert min(held_out_accuracy(rows, sample, "quality")) >= 0.9
    assert not any(
        operator in get_physical_plan(scored_df) for operator in ("Exchange", "Python")
    )


def test_keeps_prose_much_longer_than_training_examples(spark, sample):
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(sample, "labels") if row["quality"]
    }
    texts = (
        row["text"]
        for row in read_sample_rows(sample, "documents")
        if row["doc_id"] in high_quality_ids
    )
    model = queries.quality_model(
        spark, queries.read_table(spark, sample, "documents"), sample
    )
    assert (
        quality.filter_high_quality(
            documents(spark, [(1, "\n".join(texts))]), model, 0.7
        ).count()
        == 1
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample, tmp_path
):
    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in read_sample_rows(sample, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (sample, str(tmp_path))
        )
    )


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)]
    )
    assert rows_of(labelled_sample(docs, labels_df, 10)) == [(1, 1, "b"), (2, 0, "")]
    assert labelled_sample(docs, labels_df, 1).count() == 1


def test_scores_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "LOUD"), (None, "LOUD")]
    docs = with_clashing_columns(
        documents(spark, rows), "score", "_statistics", "_score"
    )
    scored_df = quality.score_quality(docs, UPPERCASE_PENALTY_MODEL)
    assert_columns_preserved(scored_df, "_statistics")
    assert [round(row.score, 2) for row in scored_df.collect()] == [0] * 3 + [
        0.95
    ] * 7 + [0.05] * 2
    filtered_df = quality.filter_high_quality(docs, UPPERCASE_PENALTY_MODEL, 0.7)
    assert_columns_preserved(filtered_df, "score", "_score")
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 7)


@pytest.mark.parametrize("given", [[], [(1, 1)], [(1, 0)], [(1, 0), (2, 1)]])
def test_rejects_only_blank_texts_when_labels_are_insufficient(spark, given):
    docs = documents(spark, [(1, "Some words."), (2, "Other words."), (3, " ")])
    model = quality.fit_quality_model(docs, labels(spark, given))
    assert not model.rules
    assert rows_of(quality.filter_high_quality(docs, model, 0.7).select("doc_id")) == [
        (1,),
        (2,),
    ]
    assert quality.score_quality(docs.limit(0), model).isEmpty()
