"""Queries for training, evaluating and applying regression models."""

from pyspark.sql import DataFrame, SparkSession

from fleetglass.operators import regression, splitting
from fleetglass.plans import device_models, telemetry, training
from fleetglass.queries.example import monthly_extract, trailing_activity
from fleetglass.schemas import FEATURES, LABEL, TRAINING_EXAMPLES
from fleetglass.sources import files
from fleetglass.sources.csv_files import well_formed_rows
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.scratch import create_temp_folder

# Fixed seed so the example's train/test split is reproducible.
SPLIT_SEED = 2020


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "training_rows")


def _load_extract_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return monthly_extract(spark, data_dir), load_table(
        spark, data_dir, "device_scores"
    )


def create_registered_model(spark: SparkSession, name: str) -> RegisteredModel:
    """Create a registered model with no versions in an empty temporary directory."""
    return RegisteredModel(spark, create_temp_folder(spark, "models"), name)


def preprocess_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw training files to a typed table, quarantining malformed lines."""
    input_path = table_path(data_dir, "training_lines")
    output_path = files.join(create_temp_folder(spark, "training"), "examples")
    return training.preprocess_csv(
        spark, input_path, output_path, TRAINING_EXAMPLES
    ).table


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a model using a 75/25 train/test split of the input lines."""
    input_path = table_path(data_dir, "training_lines")
    output_path = create_temp_folder(spark, "training")
    return training.train_and_evaluate(
        spark, input_path, output_path, 0.75, schema=TRAINING_EXAMPLES, seed=SPLIT_SEED
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature array and label for each valid training row."""
    return regression.features_and_label(_rows(spark, data_dir), exclude=["row_id"])


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign exactly 80% of the rows to the training set and the rest to the test set."""
    ids_df = _rows(spark, data_dir).select("row_id")
    return splitting.split_train_test(ids_df, "row_id", 0.8, SPLIT_SEED)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all valid training rows and return its terms."""
    model = regression.fit_linear(_rows(spark, data_dir), FEATURES)
    return regression.model_terms(spark, model).drop("n")


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on 80% of the valid rows and predict the held-out 20%."""
    predictions_df = training.predict_held_out(
        _rows(spark, data_dir), "row_id", LABEL, 0.8, SPLIT_SEED
    )
    return predictions_df.select("row_id", "split", LABEL, "prediction")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then write its prediction for every row."""
    training_df = _rows(spark, data_dir)
    model = regression.fit_linear(training_df, FEATURES)
    if model is None:
        return regression.predict_linear(None, training_df.select("row_id"))
    registered_model = create_registered_model(spark, training.DEFAULT_MODEL_NAME)
    registered_model.save(model)
    return training.score_with_saved_model(
        training_df, registered_model, create_temp_folder(spark, "scored"), ["row_id"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training rows and compute its metrics for each input file."""
    model = regression.fit_linear(_rows(spark, data_dir), FEATURES)
    lines_df = load_table(spark, data_dir, "training_lines")
    predictions_df = regression.predict_linear(
        model, well_formed_rows(lines_df, TRAINING_EXAMPLES, "file_name")
    )
    return regression.regression_metrics(predictions_df, by=["file_name"])


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model and return per-fold metrics."""
    return regression.cross_validate_linear(
        _rows(spark, data_dir), FEATURES, LABEL, "row_id", folds=5
    )


def device_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one numeric feature row per device, built from its snapshots, activity and score."""
    extract_df, scores_df = _load_extract_and_scores(spark, data_dir)
    activity_df = telemetry.extract_activity(
        trailing_activity(spark, data_dir), "event_date"
    )
    output_path = create_temp_folder(spark, "device-features")
    return device_models.store_device_features(
        extract_df, activity_df, scores_df, output_path
    )


def fit_device_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a regression of risk score on the device flags, and return its terms."""
    registered_model = create_registered_model(spark, "device-score")
    model = device_models.fit_device_score_model(
        *_load_extract_and_scores(spark, data_dir), registered_model
    )
    return regression.model_terms(spark, model)


def fit_linear_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate score model for every account."""
    return device_models.fit_score_model_per_account(
        *_load_extract_and_scores(spark, data_dir)
    )


def fit_linear_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one score model with a term per account and return each example's fitted value."""
    return device_models.fit_score_model_with_account_terms(
        *_load_extract_and_scores(spark, data_dir)
    )


def classify_flagged_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the seven flags and return each device's risk flag probability."""
    registered_model = create_registered_model(spark, "device-flag")
    return device_models.classify_flagged_devices(
        *_load_extract_and_scores(spark, data_dir), registered_model
    )
