"""Build training examples from telemetry extracts and model device risk from the seven flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fleetglass.operators import flag_models
from fleetglass.operators.columns import filter_not_null
from fleetglass.operators.regression import LinearModel, fit_linear, predict_linear
from fleetglass.operators.skew import HotKeys, lookup_join
from fleetglass.plans.scores import device_risk
from fleetglass.schemas import DEVICE_FLAGS, LABEL
from fleetglass.sources.models import RegisteredModel
from fleetglass.sources.scratch import materialize
from fleetglass.sources.tags import DEVICE_DATA, with_tag
from fleetglass.sources.writers import write_parquet


def _max_flag_aggregates() -> list[Column]:
    return [
        F.max(col(flag).eqNullSafe(True).cast("int")).alias(flag)
        for flag in DEVICE_FLAGS
    ]


def _aggregate_flag_features(monthly_extract: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_not_null(monthly_extract, "device_id")
        .groupBy(*keys)
        .agg(*_max_flag_aggregates())
    )


def _get_score_labels(scores: DataFrame) -> DataFrame:
    labels = device_risk(scores).select("device_id", col("score").alias(LABEL))
    return filter_not_null(labels, LABEL)


def device_features(
    monthly_extract: DataFrame, activity: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build numeric flag and activity features and a score label for each device in the extract."""
    devices = (
        filter_not_null(monthly_extract, "device_id")
        .groupBy("device_id")
        .agg(
            count_distinct("month").cast("int").alias("months_seen"),
            *_max_flag_aggregates(),
        )
    )
    usage = activity.groupBy("device_id").agg(
        count("*").alias("event_count"),
        count_distinct("event_date").cast("int").alias("active_days"),
        count_distinct("client_ip").alias("address_count"),
    )
    features = devices.join(usage, "device_id", "left").fillna(0, usage.columns[1:])
    return features.join(_get_score_labels(scores), "device_id", "left")


def store_device_features(
    monthly_extract: DataFrame, activity: DataFrame, scores: DataFrame, output: str
) -> DataFrame:
    """Write :func:`device_features` to Parquet for training jobs, tagged as device data."""
    features = device_features(monthly_extract, activity, scores)
    return write_parquet(with_tag(features, DEVICE_DATA), output)


def fit_device_score_model(
    monthly_extract: DataFrame, scores: DataFrame, registered_model: RegisteredModel
) -> LinearModel | None:
    """Fit and save a regression of device score on flags. Return ``None`` if no device is scored."""
    examples = _aggregate_flag_features(monthly_extract, "device_id").join(
        _get_score_labels(scores), "device_id"
    )
    if model := fit_linear(examples, DEVICE_FLAGS):
        registered_model.save(model)
    return model


def _build_account_examples(monthly_extract: DataFrame, scores: DataFrame) -> DataFrame:
    features = _aggregate_flag_features(monthly_extract, "account_id", "device_id")
    hot_keys = HotKeys(monthly_extract, ["device_id"])
    return lookup_join(features, _get_score_labels(scores), ["device_id"], hot=hot_keys)


def fit_score_model_per_account(
    monthly_extract: DataFrame, scores: DataFrame
) -> DataFrame:
    """Fit a separate score model for each account and report its training error."""
    examples = _build_account_examples(monthly_extract, scores)
    return flag_models.fit_linear_per_group(examples, "account_id", DEVICE_FLAGS, LABEL)


def fit_score_model_with_account_terms(
    monthly_extract: DataFrame, scores: DataFrame
) -> DataFrame:
    """Fit one model with account fixed effects and return each scored device's fitted value."""
    examples = _build_account_examples(monthly_extract, scores)
    fitted = flag_models.fit_with_group_constants(
        examples, "account_id", DEVICE_FLAGS, LABEL
    )
    return fitted.select("account_id", "device_id", LABEL, "prediction")


def classify_flagged_devices(
    monthly_extract: DataFrame, scores: DataFrame, registered_model: RegisteredModel
) -> DataFrame:
    """Fit and save a logistic model of ``is_flagged``, then score all devices, labeled or not."""
    labels = device_risk(scores).select("device_id", col("is_flagged").alias("label"))
    devices = _aggregate_flag_features(monthly_extract, "device_id").join(
        labels, "device_id", "left"
    )
    devices = materialize(devices, "device-flags")
    if model := flag_models.fit_logistic(devices, DEVICE_FLAGS, "label"):
        registered_model.save(model)
    return predict_linear(model, devices, "probability").select(
        "device_id", "label", "probability"
    )
