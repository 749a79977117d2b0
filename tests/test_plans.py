"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from fleetglass.plans import telemetry
from fleetglass.queries import census, columns, devices, example, privacy, quality
from fleetglass.schemas import CENSUS_PEOPLE
from fleetglass.session import temporarily
from fleetglass.sources.csv_files import well_formed_rows
from fleetglass.sources.readers import load_table
from tests.support import get_physical_plan


@pytest.fixture
def tables(spark, data_dirs):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield data_dirs["sample"]


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_activity_extract_pushes_down_filters_and_prunes_columns(spark, tables):
    plan = get_physical_plan(
        telemetry.extract_activity(example.trailing_activity(spark, tables))
    )
    assert "GreaterThanOrEqual(event_date,2020-01-30)" in plan
    assert "LessThanOrEqual(event_date,2020-02-29)" in plan
    assert "EqualTo(view_version,6)" in plan
    assert "app_name" not in plan


def test_monthly_extract_pushes_down_filters_through_conversion(spark, tables):
    plan = get_physical_plan(example.monthly_extract(spark, tables))
    assert "GreaterThanOrEqual(snapshot_date,2019-09-30)" in plan
    assert "IsNotNull(account_id)" in plan
    assert "industry" not in plan


def test_recent_device_networks_applies_group_limit_before_second_shuffle(
    spark, tables
):
    operators = get_plan_operators(
        telemetry.recent_device_networks(load_table(spark, tables, "device_activity"))
    )
    shuffles_and_limits = [
        op for op in operators if op in ("Exchange", "WindowGroupLimit")
    ]
    assert shuffles_and_limits == [
        "Exchange",
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


def test_csv_lines_are_validated_and_parsed_once(spark, tables):
    plan = get_physical_plan(
        well_formed_rows(
            load_table(spark, tables, "census_lines"), CENSUS_PEOPLE
        ).dropna()
    )
    fast_path_pattern, fallback_pattern = re.findall(r"RLIKE\(line#\d+, (\S+)", plan)
    assert fast_path_pattern != fallback_pattern
    assert plan.count("from_csv(") == 1


EXPECTED_SHUFFLE_COUNTS = {
    columns.add_ip_parts: 0,
    columns.clean_numeric_columns: 0,
    census.singleton_cells: 1,
    census.reidentification_risk: 3,
    privacy.dp_censor_groups: 1,
    privacy.dp_bound_contributions: 2,
    privacy.dp_compare: 2,
    devices.attach_scores: 2,
    devices.approx_devices_per_subnet: 1,
    devices.new_device_subnets: 2,
    devices.subnet_risk_profile: 4,
    devices.devices_sharing_addresses: 4,
    devices.device_flag_changes: 3,
    quality.activity_quality_report: 2,
    quality.reconcile_monthly_active: 3,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffles_and_only_scalable_jvm_operators(
    spark, tables, query
):
    result_df = query(spark, tables)
    assert (
        get_plan_operators(result_df).count("Exchange")
        == EXPECTED_SHUFFLE_COUNTS[query]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|SinglePartition", get_physical_plan(result_df)
    )
