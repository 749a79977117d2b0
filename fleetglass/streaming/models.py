"""Streaming inference and incremental model training on CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetglass.operators import regression
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.least_squares import Summary
from fleetglass.operators.regression import LinearModel
from fleetglass.schemas import LABEL
from fleetglass.sources import csv_files, files
from fleetglass.sources.csv_files import FIELDS_COLUMN, WELL_FORMED_COLUMN
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.readers import scan_table
from fleetglass.streaming.micro_batches import for_each_batch, start_writer


class CsvLineScorer:
    """Scores CSV lines that match ``schema`` and quarantines those that cannot be scored.

    The latest model version is loaded each time the job starts.
    """

    def __init__(
        self, spark: SparkSession, path: str, model: RegisteredModel, schema: StructType
    ):
        self._spark = spark
        self._path = path
        self._model = model
        self._schema = schema

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the scoring and quarantine queries."""
        model = self._model.load()
        predictions_df = filter_not_null(self._score(lines, model), "prediction")
        if "line_no" in lines.columns:
            predictions_df = predictions_df.drop("line")
        suspect_df = self._score(
            csv_files.filter_suspect_lines(lines, self._schema), model
        )
        unscored_df = suspect_df.filter(col("prediction").isNull()).drop("prediction")
        return [
            self._append(predictions_df, "predictions", interval),
            self._append(unscored_df, "unscored", interval),
        ]

    def read(self) -> DataFrame:
        """Return the predictions, each with its line number if available, or else the raw line."""
        return scan_table(self._spark, files.join(self._path, "predictions"))

    def read_unscored(self) -> DataFrame:
        """Return the lines that are malformed or missing a feature."""
        return scan_table(self._spark, files.join(self._path, "unscored"))

    def _score(self, lines: DataFrame, model: LinearModel) -> DataFrame:
        parsed_df = csv_files.parse_lines(lines, self._schema)
        features_df = parsed_df.select(
            struct(*lines.columns).alias("_line"),
            WELL_FORMED_COLUMN,
            f"{FIELDS_COLUMN}.*",
        )
        prediction = when(col(WELL_FORMED_COLUMN), col("_prediction")).alias(
            "prediction"
        )
        return regression.predict_linear(model, features_df, "_prediction").select(
            "_line.*", prediction
        )

    def _append(self, df: DataFrame, name: str, interval: str | None) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", files.join(self._path, name)
        )
        return start_writer(
            writer, files.join(self._path, "_checkpoint", name), interval
        )


def start_refit(
    lines: DataFrame,
    schema: StructType,
    model: RegisteredModel,
    checkpoint: str,
    label: str = LABEL,
    interval: str | None = None,
) -> StreamingQuery:
    """After each batch, refit and save a least-squares model on all valid rows seen so far.

    Each version is saved with its summary statistics and batch ID. The next batch is merged into
    those statistics, so earlier files are never reread and no batch is counted twice.
    """
    if model.latest_version and model.notes().get("checkpoint") != checkpoint:
        raise ValueError(
            f"the model's newest version was not saved by the job at {checkpoint}"
        )
    training_df = csv_files.well_formed_rows(lines, schema)
    features = regression.feature_columns(training_df, label)

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        metadata = model.notes() if model.latest_version else None
        if metadata and metadata["batch_id"] >= batch_id:
            return
        if summaries := list(
            regression.summarize_finite_rows(batch_df, features, label).values()
        ):
            summary = Summary.merge(
                [Summary.from_record(metadata["summary"]), *summaries]
                if metadata
                else summaries
            )
            fitted_model = LinearModel.from_summary(features, summary)
            model.save(
                fitted_model,
                checkpoint=checkpoint,
                batch_id=batch_id,
                summary=summary.to_record(),
            )

    return for_each_batch(training_df, refit, checkpoint, interval)
