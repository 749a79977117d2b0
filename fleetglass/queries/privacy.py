"""Differentially private counts. Every call draws fresh noise."""

from pyspark.sql import DataFrame, SparkSession

from fleetglass.operators import privacy
from fleetglass.operators.columns import filter_equals
from fleetglass.plans import census, releases
from fleetglass.plans.census import PERSON_ID_COL
from fleetglass.queries.census import KNOWN_ATTRIBUTES, cell_counts, drop_incomplete
from fleetglass.queries.example import RUN_DATE, monthly_extract
from fleetglass.schemas import CELL_KEYS
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.scratch import create_temp_folder

EPSILON = 1.0
DELTA = 0.00001


def _noisy_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.dp_count(
        load_table(spark, data_dir, "census_people"), CELL_KEYS, PERSON_ID_COL, EPSILON
    )


def dp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a noisy count of people per census cell, with no other privacy protection."""
    return privacy.round_counts(_noisy_cell_counts(spark, data_dir))


def dp_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the noisy counts by one person's known attributes to show what an attacker learns."""
    return filter_equals(dp_count(spark, data_dir), KNOWN_ATTRIBUTES)


def dp_censor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute noisy counts and suppress rare cells whose presence would reveal an individual."""
    return privacy.round_counts(
        privacy.dp_censor_groups(_noisy_cell_counts(spark, data_dir), EPSILON, DELTA)
    )


def dp_clamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute noisy counts and clamp negative values to zero."""
    return privacy.round_counts(
        privacy.dp_clamp_counts(_noisy_cell_counts(spark, data_dir))
    )


def dp_bound_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample at most three distinct apps per device."""
    activity_df = load_table(spark, data_dir, "device_activity")
    return privacy.dp_bound_contributions(
        activity_df, ["app_name"], "device_id", max_groups=3
    )


def join_exact_private(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the exact cell counts to separately computed noisy counts."""
    noisy_df = privacy.dp_count(
        drop_incomplete(spark, data_dir), CELL_KEYS, PERSON_ID_COL, EPSILON
    )
    exact_df = cell_counts(spark, data_dir)
    return privacy.join_exact_private(
        exact_df, privacy.round_counts(noisy_df), CELL_KEYS
    )


def private_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw census files and write an audit table of exact and noisy counts per cell."""
    input_path = table_path(data_dir, "census_lines")
    return census.run_private_count_report(
        spark, input_path, create_temp_folder(spark, "report"), EPSILON
    )


def dp_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and noisy counts overall, in two breakdowns, and for one-person cells."""
    people_df = load_table(spark, data_dir, "census_people")
    return census.compare_private_counts(
        census.private_count_report(people_df, epsilon=EPSILON)
    )


def dp_epsilon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the noisy cell counts at five epsilon values."""
    epsilons = (0.1, 0.5, 1.0, 2.0, 5.0)
    return privacy.dp_epsilon_sweep(cell_counts(spark, data_dir), CELL_KEYS, epsilons)


def dp_census_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish population counts by area, sex and marital status, with all privacy protections."""
    people_df = load_table(spark, data_dir, "census_people")
    return releases.release_census(people_df, create_temp_folder(spark, "release"))


def dp_income_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total and mean income by education, sex and marital status (incomes capped at 200,000)."""
    people_df = load_table(spark, data_dir, "census_people")
    group_domains = {"educ": range(1, 17), "sex": (0, 1), "married": (0, 1)}
    return releases.release_income(
        people_df, create_temp_folder(spark, "release"), group_domains, (0, 200_000)
    )


def dp_subnet_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish device counts per subnet, limiting each device to its three latest subnets."""
    activity_df = load_table(spark, data_dir, "device_activity")
    return releases.release_subnets(activity_df, create_temp_folder(spark, "release"))


def dp_monthly_usage_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly device counts per flag for six months, with a privacy budget ledger."""
    extract_df = monthly_extract(spark, data_dir)
    return releases.release_monthly_usage(
        extract_df, create_temp_folder(spark, "release"), RUN_DATE
    )
