"""Training job: load CSV files, split the data, then fit, evaluate and save a linear model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, StructType

from fleetglass.functions.numbers import all_finite
from fleetglass.operators import regression
from fleetglass.operators.regression import LinearModel
from fleetglass.operators.splitting import (
    TEST,
    TRAIN,
    require_fraction,
    split_train_test,
)
from fleetglass.schemas import BIGINT, DOUBLE, LABEL, columns
from fleetglass.session import create_small_dataframe
from fleetglass.sources import csv_files, files
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.writers import write_parquet

log = logging.getLogger(__name__)

DEFAULT_MODEL_NAME = "linear"

_REPORT_SCHEMA = columns(
    n_train=BIGINT,
    n_test=BIGINT,
    intercept=DOUBLE,
    coefficients=ArrayType(DOUBLE),
    train_mse=DOUBLE,
    mse=DOUBLE,
    r2=DOUBLE,
)


def _double_schema_from_header(source: csv_files.CsvDelivery) -> StructType:
    return columns(**dict.fromkeys(source.column_names(), DOUBLE))


def preprocess_csv(
    spark: SparkSession, csv_path: str, output: str, schema: StructType | None = None
) -> csv_files.Ingested:
    """Ingest CSV files into a typed table. By default, every header column is read as a double."""
    source = csv_files.CsvDelivery(spark, csv_path)
    return source.ingest(schema or _double_schema_from_header(source), output)


def train_and_evaluate(
    spark: SparkSession,
    csv_path: str,
    output: str,
    train_fraction: float = 0.8,
    label: str = LABEL,
    name: str = DEFAULT_MODEL_NAME,
    schema: StructType | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Regress ``label`` on all other CSV columns and evaluate the model on the test set.

    Writes the parsed data to ``<output>/examples`` and saves the model to ``<output>/models`` as a
    new version of ``name``. Returns a one-row report, or an empty one if the training set is empty.
    """
    require_fraction(train_fraction)
    source = csv_files.CsvDelivery(spark, csv_path)
    schema = schema or _double_schema_from_header(source)
    features = regression.feature_columns(
        create_small_dataframe(spark, [], schema), label
    )
    registered_model = RegisteredModel(spark, files.join(output, "models"), name)

    ingested = source.ingest(schema, files.join(output, "examples"))
    # Duplicate rows are separate examples, so identify each row by its position in storage. File
    # names vary between runs, so use them only as a tiebreaker to keep seeded splits reproducible.
    row_id_cols = {
        "_row": col("_metadata.row_index"),
        "_file": col("_metadata.file_name"),
    }
    valid_df = ingested.table.withColumns(row_id_cols).filter(all_finite(schema.names))
    split_df = split_train_test(
        valid_df, ["_row", *schema.names], train_fraction, seed, tiebreak=["_file"]
    )
    summaries = regression.summarize_finite_rows(
        split_df, features, label, col("split") == TEST
    )
    n_incomplete = ingested.rows - sum(int(summary.n) for summary in summaries.values())
    log.info(
        "Unusable lines: %d malformed, %d incomplete",
        ingested.malformed_lines,
        n_incomplete,
    )
    if len(summaries) < 2:
        return create_small_dataframe(spark, [], _REPORT_SCHEMA)

    train_stats = summaries[False]
    test_stats = summaries[True]
    model = LinearModel.from_summary(features, train_stats)
    (train_mse, _), (mse, r2) = model.evaluate(train_stats), model.evaluate(test_stats)
    log.info("Coefficients: %s", dict(zip(features, model.coefficients)))
    log.info(
        "Intercept: %s; mean squared error: %.2f; R2: %.2f", model.intercept, mse, r2
    )
    version = registered_model.save(
        model, mse=mse, r2=r2, unusable_lines=ingested.malformed_lines + n_incomplete
    )
    log.info("Registered version %d of the model %s", version, name)
    report = (
        model.n,
        int(test_stats.n),
        model.intercept,
        model.coefficients,
        train_mse,
        mse,
        r2,
    )
    return create_small_dataframe(spark, [report], _REPORT_SCHEMA)


def predict_held_out(
    df: DataFrame,
    id_col: str,
    label: str = LABEL,
    train_fraction: float = 0.8,
    seed: int | None = None,
) -> DataFrame:
    """Split the valid rows, fit on the training set, and add a ``prediction`` for test rows."""
    features = regression.feature_columns(df, label, [id_col])
    split_df = split_train_test(
        df.filter(all_finite([*features, label])), id_col, train_fraction, seed
    )
    model = regression.fit_linear(
        split_df.filter(col("split") == TRAIN), features, label
    )
    scored_df = regression.predict_linear(model, split_df)
    return scored_df.withColumn(
        "prediction", when(col("split") == TEST, col("prediction"))
    )


def score_with_saved_model(
    df: DataFrame,
    registered_model: RegisteredModel,
    output: str,
    keep: Sequence[str] | None = None,
    version: int | None = None,
) -> DataFrame:
    """Write a saved model's predictions along with the ``keep`` columns (default: all columns)."""
    scored_df = regression.predict_linear(registered_model.load(version), df)
    return write_parquet(
        scored_df if keep is None else scored_df.select(*keep, "prediction"), output
    )
