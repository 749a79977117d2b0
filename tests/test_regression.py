"""Tests for train/test splits and models, using full-batch NumPy fits and MLlib as references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from fleetglass.operators import flag_models, regression, splitting
from fleetglass.plans import training
from fleetglass.queries import models, streams
from fleetglass.queries.example_sql import DEVICE_RISK, MONTHLY_EXTRACT, for_each_flag
from fleetglass.queries.models_sql import PARSED_TRAINING_LINES
from fleetglass.schemas import DEVICE_FLAGS, FEATURES
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.readers import load_table
from tests.support import assert_same_rows, rows_of, run_sql

TOLERANCE = 1e-7


def filter_finite_rows(pdf, columns=(*FEATURES, "target")):
    return pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]


def training_rows(data_dir):
    return run_sql(data_dir, "FROM training_rows").to_pandas()


def training_lines(data_dir):
    return run_sql(data_dir, PARSED_TRAINING_LINES).to_pandas()


def load_device_examples(data_dir, keys):
    sql = f"""
    SELECT {keys}, {for_each_flag("coalesce(bool_or({}), false)::DOUBLE")},
           max(score) AS target, max(is_flagged::DOUBLE) AS label
    FROM {MONTHLY_EXTRACT} LEFT JOIN {DEVICE_RISK} USING (device_id)
    WHERE device_id NOTNULL GROUP BY {keys}"""
    return run_sql(data_dir, sql).to_pandas()


def build_design_matrix(pdf, features):
    return np.column_stack([np.ones(len(pdf)), pdf[list(features)]])


def reference_fit(pdf, features=FEATURES):
    """Return the intercept and coefficients of a NumPy least-squares fit."""
    x = build_design_matrix(pdf, features)
    scale = np.maximum(np.abs(x).max(axis=0), 1e-300)
    return np.linalg.lstsq(x / scale, pdf.target)[0] / scale


def reference_metrics(pdf, terms, features=FEATURES):
    mse = float(np.mean((pdf.target - build_design_matrix(pdf, features) @ terms) ** 2))
    mse = mse if mse >= 1e-12 else 0.0
    if pdf.target.nunique() == 1:
        return mse, float(mse == 0)
    return mse, 1 - mse / float(np.var(pdf.target))


def reference_terms(pdf, features=FEATURES):
    terms = reference_fit(pdf, features).tolist() if len(pdf) else []
    return [
        (name, value, len(pdf)) for name, value in zip(("intercept", *features), terms)
    ]


def reference_predictions(pdf, train_pdf):
    if not len(train_pdf):
        return [None] * len(pdf)
    with np.errstate(invalid="ignore"):
        predictions = build_design_matrix(pdf, FEATURES) @ reference_fit(train_pdf)
    return [value if math.isfinite(value) else None for value in predictions.tolist()]


def test_linear_fit_matches_numpy(spark, data_dir):
    expected = [
        term[:2]
        for term in reference_terms(filter_finite_rows(training_rows(data_dir)))
    ]
    assert_same_rows(models.fit_linear(spark, data_dir), expected, TOLERANCE)


def test_incremental_refit_matches_full_batch_fit(spark, data_dir):
    expected = reference_terms(filter_finite_rows(training_lines(data_dir)))
    assert_same_rows(streams.stream_refit_linear(spark, data_dir), expected, TOLERANCE)


def test_saved_model_scores_every_row(spark, data_dir):
    rows = training_rows(data_dir)
    expected = zip(rows.row_id, reference_predictions(rows, filter_finite_rows(rows)))
    assert_same_rows(
        models.score_with_saved_model(spark, data_dir), expected, TOLERANCE
    )


def test_stream_scores_csv_lines(spark, data_dir):
    lines = filter_finite_rows(training_lines(data_dir), FEATURES)
    predictions = reference_predictions(
        lines, filter_finite_rows(training_rows(data_dir))
    )
    expected = zip(lines.file_name, lines.line_no, predictions)
    assert_same_rows(streams.stream_score_csv(spark, data_dir), expected, TOLERANCE)


def test_metrics_per_file(spark, data_dir):
    rows = filter_finite_rows(training_rows(data_dir))
    expected = []
    for name, lines in filter_finite_rows(training_lines(data_dir)).groupby(
        "file_name"
    ):
        bias = float(np.mean(lines.target - reference_predictions(lines, rows)))
        expected.append(
            (name, len(lines), bias, *reference_metrics(lines, reference_fit(rows)))
        )
    assert_same_rows(models.regression_metrics(spark, data_dir), expected, TOLERANCE)


def test_cross_validation(spark, data_dir):
    rows = filter_finite_rows(training_rows(data_dir))
    expected = []
    for fold, test in rows.groupby(rows.row_id % 5):
        train = rows.drop(test.index)
        expected.append(
            (
                fold,
                len(train),
                len(test),
                *reference_metrics(test, reference_fit(train)),
            )
        )
    assert_same_rows(models.cross_validate_linear(spark, data_dir), expected, TOLERANCE)


def test_holdout_predictions_use_model_fit_on_train_split(spark, data_dir):
    rows = filter_finite_rows(training_rows(data_dir))
    actual = rows_of(models.predict_linear(spark, data_dir))
    is_train = rows.row_id.isin(
        [row_id for row_id, split, *_ in actual if split == "train"]
    )
    train, test = rows[is_train], rows[~is_train]
    assert len(train) == len(rows) * 4 // 5
    expected = [(row.row_id, "train", row.target, None) for row in train.itertuples()]
    expected += zip(
        test.row_id,
        ["test"] * len(test),
        test.target,
        reference_predictions(test, train),
    )
    assert_same_rows(actual, expected, TOLERANCE)


def test_training_report_counts_and_metrics_are_consistent(spark, data_dir):
    lines = filter_finite_rows(training_lines(data_dir))
    reports = models.train_and_evaluate(spark, data_dir).collect()
    assert len(reports) == (len(lines) > 1)
    for report in reports:
        assert (report.n_train, report.n_train + report.n_test) == (
            len(lines) * 3 // 4,
            len(lines),
        )
        mse, _ = reference_metrics(lines, [report.intercept, *report.coefficients])
        total_squared_error = (
            report.n_train * report.train_mse + report.n_test * report.mse
        )
        assert total_squared_error == pytest.approx(len(lines) * mse, rel=TOLERANCE)
        min_mse, _ = reference_metrics(lines, reference_fit(lines))
        assert report.n_train * report.train_mse <= len(lines) * min_mse


def test_device_score_model(spark, data_dir):
    expected = reference_terms(
        load_device_examples(data_dir, "device_id").dropna(subset="target"),
        DEVICE_FLAGS,
    )
    assert_same_rows(
        models.fit_device_score_model(spark, data_dir), expected, TOLERANCE
    )


def test_fits_one_model_per_account(spark, data_dir):
    scored = load_device_examples(data_dir, "account_id, device_id").dropna(
        subset="target"
    )
    accounts = scored.groupby("account_id")
    fits = sorted(models.fit_linear_per_account(spark, data_dir).collect())
    for fit, (account_id, examples) in zip(fits, accounts, strict=True):
        expected = reference_metrics(
            examples, reference_fit(examples, DEVICE_FLAGS), DEVICE_FLAGS
        )
        actual = reference_metrics(
            examples, [fit.intercept, *fit.coefficients], DEVICE_FLAGS
        )
        assert (fit.account_id, fit.n) == (account_id, len(examples))
        assert (fit.mse, fit.r2) == pytest.approx(expected, abs=1e-9)
        assert actual == pytest.approx(expected, abs=1e-9)


def test_per_account_intercepts_match_one_hot_encoding(spark, data_dir):
    examples = load_device_examples(data_dir, "account_id, device_id").dropna(
        subset="target"
    )
    x = np.column_stack(
        [pd.get_dummies(examples.account_id, dtype=float), examples[list(DEVICE_FLAGS)]]
    )
    fitted = x @ np.linalg.lstsq(x, examples.target)[0]
    expected = zip(
        examples.account_id, examples.device_id, examples.target, fitted.tolist()
    )
    assert_same_rows(models.fit_linear_wide(spark, data_dir), expected, TOLERANCE)


def test_flag_probabilities_minimize_regularized_loss(spark, data_dir):
    examples = load_device_examples(data_dir, "device_id")
    predictions = {
        row.device_id: row
        for row in models.classify_flagged_devices(spark, data_dir).collect()
    }
    labels = [None if math.isnan(label) else bool(label) for label in examples.label]
    assert {device: row.label for device, row in predictions.items()} == dict(
        zip(examples.device_id, labels)
    )
    probs = np.array([predictions[device].probability for device in examples.device_id])
    x = build_design_matrix(examples, DEVICE_FLAGS)
    log_odds = np.log(probs / (1 - probs))
    weights = np.linalg.lstsq(x, log_odds)[0]
    assert x @ weights == pytest.approx(log_odds, abs=1e-9)
    gradient = x.T @ np.nan_to_num(probs - examples.label) + [0, *weights[1:]]
    assert gradient == pytest.approx(0, abs=1e-8)


def test_fitted_models_match_mllib(spark, data_dirs):
    def to_mllib(df, label):
        return regression.features_and_label(df, label).withColumn(
            "features", array_to_vector("features")
        )

    df = load_table(spark, data_dirs["sample"], "training_rows").drop("row_id")
    snapshots_df = load_table(spark, data_dirs["sample"], "monthly_snapshots")
    flags_df = snapshots_df.select(*DEVICE_FLAGS).dropna()
    numeric_df = flags_df.select(*(col(flag).cast("int") for flag in DEVICE_FLAGS))
    logistic = LogisticRegression(
        regParam=1 / flags_df.count(), standardization=False, tol=1e-12
    )
    model_pairs = [
        (
            regression.fit_linear(df, FEATURES),
            LinearRegression().fit(to_mllib(df, "target")),
        ),
        (
            flag_models.fit_logistic(flags_df, DEVICE_FLAGS[1:], "is_active"),
            logistic.fit(to_mllib(numeric_df, "is_active")),
        ),
    ]
    for model, reference in model_pairs:
        expected = pytest.approx(
            [reference.intercept, *reference.coefficients], rel=1e-6, abs=1e-5
        )
        assert [model.intercept, *model.coefficients] == expected


def test_linear_fit_handles_collinear_and_constant_features(spark):
    df = spark.range(0, 500, 1, 4).selectExpr(
        "1e9 + id AS a",
        "id / 3 AS b",
        "0.1D AS c",
        "CAST(2 * id + 5 AS DOUBLE) AS target",
    )
    scored_df = regression.predict_linear(
        regression.fit_linear(df, ["a", "b", "c"]), df
    )
    assert regression.regression_metrics(scored_df).first().mse < 1e-12


def test_constant_labels_give_r2_of_one_or_zero(spark):
    df = spark.range(0, 70, 1, 3).selectExpr("id", "id / 7 AS x", "0.1D AS target")
    folds_df = regression.cross_validate_linear(df, ["x"], "target", "id")
    assert {(row.mse, row.r2) for row in folds_df.collect()} == {(0, 1)}
    assert regression.regression_metrics(df, prediction="x").first().r2 == 0


def test_logistic_fit_requires_both_classes_and_handles_perfect_separation(spark):
    df = spark.range(200000).selectExpr("id < 100000 AS flag", "id < 100000 AS label")
    assert flag_models.fit_logistic(df.where("label"), ["flag"], "label") is None
    model = flag_models.fit_logistic(df, ["flag"], "label")
    assert 100000 / (1 + math.exp(-model.intercept)) == pytest.approx(
        model.coefficients[0]
    )


def test_split_is_exact_and_uncorrelated_with_ids(spark, data_dir):
    rows = rows_of(models.split_train_test(spark, data_dir))
    assert [row_id for row_id, _ in rows] == sorted(training_rows(data_dir).row_id)
    assert sum(split == "train" for _, split in rows) == len(rows) * 4 // 5
    for subset in (rows[: len(rows) // 2], rows[::5]):
        train_count = sum(split == "train" for _, split in subset)
        assert abs(train_count - 0.8 * len(subset)) <= 1 + 3 * len(subset) ** 0.5


@pytest.mark.parametrize(
    ("n", "fraction", "train"), [(1, 0.8, 0), (10, 0.75, 7), (100, 0.29, 29)]
)
def test_split_sizes(spark, n, fraction, train):
    split_df = splitting.split_train_test(spark.range(n), "id", fraction)
    assert split_df.where("split = 'train'").count() == train


def test_seeded_split_is_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(30000).selectExpr("CAST(id AS STRING) AS id")
    baseline = rows_of(splitting.split_train_test(df, "id", seed=1))
    assert baseline != rows_of(splitting.split_train_test(df, "id", seed=2))
    monkeypatch.setattr(splitting, "_MAX_SORTED_ROWS", 1)
    assert baseline == rows_of(
        splitting.split_train_test(df.repartition(5), "id", seed=1)
    )
    approx_df = splitting.split_train_test(df, "id", seed=1, exact=False)
    assert approx_df.where("split = 'train'").count() == pytest.approx(24000, abs=400)


@pytest.mark.parametrize("fraction", [0, 1, -0.5, 75, math.nan])
def test_split_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        splitting.split_train_test(spark.range(10), "id", fraction)


@pytest.fixture
def csv_file(tmp_path):
    # Synthetic data following target = 1 + 2a - b, plus one malformed and one incomplete line.
    lines = [
        f"{a},{1 + 2 * a - a % 7 + (a % 3 - 1) / 10},{a % 7}" for a in range(50)
    ] * 2
    (tmp_path / "examples.csv").write_text(
        "\n".join(["a,target,b (cm)", *lines, "junk", "1,,2"])
    )
    return str(tmp_path / "examples.csv")


def test_training_from_csv_registers_model_for_scoring(
    spark, csv_file, tmp_path, caplog
):
    caplog.set_level("INFO", "fleetglass")
    first, second = (
        training.train_and_evaluate(spark, csv_file, f"{tmp_path}/out", seed=3).first()
        for _ in "12"
    )
    assert first == second
    assert (first.n_train, first.n_test) == (80, 20)
    terms_and_r2 = [first.intercept, *first.coefficients, first.r2]
    assert terms_and_r2 == pytest.approx([1, 2, -1, 1], abs=0.05)
    assert "1 malformed, 1 incomplete" in caplog.text

    registered = RegisteredModel(spark, f"{tmp_path}/out/models", "linear")
    assert (registered.latest_version, registered.load(1).features) == (
        2,
        ["a", "b__cm_"],
    )
    df = spark.createDataFrame(
        [(1.0, 10.0), (math.nan, 1.0)], "b__cm_ double, a double"
    )
    scored_df = training.score_with_saved_model(
        df, registered, f"{tmp_path}/scored", keep=[]
    )
    assert rows_of(scored_df) == [(None,), (pytest.approx(20, abs=0.1),)]
    with pytest.raises(ValueError, match="lacks the columns"):
        training.score_with_saved_model(df.drop("a"), registered, f"{tmp_path}/scored")
    with pytest.raises(FileNotFoundError, match="no version 3"):
        registered.load(3)


@pytest.mark.parametrize(
    "wrong", [{"train_fraction": 1.5}, {"label": "price"}, {"name": "../x"}]
)
def test_training_validates_arguments_before_writing(spark, csv_file, tmp_path, wrong):
    with pytest.raises(ValueError):
        training.train_and_evaluate(spark, csv_file, f"{tmp_path}/out", **wrong)
    assert not (tmp_path / "out").exists()
