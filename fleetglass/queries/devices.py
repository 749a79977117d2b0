"""Risk score, subnet, identity resolution and account queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetglass.operators import user_functions
from fleetglass.plans import accounts, identity, networks, scores
from fleetglass.queries.example import LAST_RUN_DATE, monthly_extract
from fleetglass.sources.readers import load_table
from fleetglass.sources.scratch import create_temp_folder


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each installation to its device's risk score, percentile and flag."""
    return scores.attach_scores(
        *_load_tables(spark, data_dir, "device_map", "device_scores")
    )


def attach_scores_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each installation to its device's scores, using null-safe equality on device ID."""
    inputs = _load_tables(spark, data_dir, "device_map", "device_scores")
    return scores.attach_scores(*inputs, null_safe=True)


def apply_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per installation using a table function with declared schemas."""
    inputs = _load_tables(spark, data_dir, "device_map", "device_scores")
    return user_functions.apply_table_function(
        scores.roll_up_to_installations,
        inputs,
        scores.ROLL_UP_INPUT_SCHEMAS,
        scores.ROLL_UP_OUTPUT_SCHEMA,
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles over the scored installations."""
    return scores.score_percentiles(
        *_load_tables(spark, data_dir, "device_map", "device_scores")
    )


def subnet_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent device counts and risk metrics per subnet."""
    return networks.subnet_risk_profile(
        *_load_tables(spark, data_dir, "device_activity", "device_scores")
    )


def new_device_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates when a device appears in a subnet it has not used in the previous 31 days."""
    return networks.new_device_subnets(load_table(spark, data_dir, "device_activity"))


def devices_sharing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device pairs that share recent IP addresses, excluding gateways."""
    return networks.devices_sharing_addresses(
        load_table(spark, data_dir, "device_activity")
    )


def propagate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scores for unscored devices from the devices that use the same subnets."""
    return networks.propagate_scores(
        *_load_tables(spark, data_dir, "device_activity", "device_scores")
    )


def approx_devices_per_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices in each subnet."""
    return networks.devices_per_subnet(load_table(spark, data_dir, "device_activity"))


def approx_trailing_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct devices and addresses per run."""
    summary_path = create_temp_folder(spark, "daily-summaries")
    networks.store_daily_summaries(
        load_table(spark, data_dir, "device_activity"), summary_path
    )
    return networks.trailing_active_devices(
        spark, summary_path, date(2020, 2, 1), LAST_RUN_DATE
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of devices linked by shared installations."""
    return identity.device_identity_groups(load_table(spark, data_dir, "device_map"))


def flagged_device_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's nearest flagged device in the graph of shared installations."""
    return identity.flagged_device_distance(
        *_load_tables(spark, data_dir, "device_map", "device_scores")
    )


def account_monthly_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per account and month, in total and per flag."""
    return accounts.account_monthly_adoption(monthly_extract(spark, data_dir))


def account_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's devices, installations and risk as of the end of February."""
    snapshots_df, *device_dfs = _load_tables(
        spark, data_dir, "monthly_snapshots", "device_map", "device_scores"
    )
    month_end_df = snapshots_df.filter(col("snapshot_date") == date(2020, 2, 29))
    return accounts.account_score_summary(month_end_df, *device_dfs)


def device_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices with each flag turned on or off per month, relative to the last known state."""
    return accounts.device_flag_changes(
        load_table(spark, data_dir, "monthly_snapshots")
    )
