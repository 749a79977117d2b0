"""Compare every job that has an exact result with DuckDB reference SQL on all three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetglass.queries import (
    census,
    census_sql,
    columns,
    columns_sql,
    devices,
    devices_sql,
    governance,
    governance_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    telemetry,
    telemetry_sql,
)
from fleetglass.session import temporarily
from tests.support import LARGE_DATA_CONF, assert_matches_sql

REFERENCE_SQL = {
    telemetry.extract_activity: telemetry_sql.DAILY_EXTRACT,
    telemetry.device_sessions: telemetry_sql.USAGE_SESSIONS,
    telemetry.enrich_activity_as_of: telemetry_sql.ACTIVITY_WITH_ENRICHMENT_AS_OF,
    telemetry.extract_activity_trailing: telemetry_sql.TRAILING_EXTRACT,
    telemetry.extract_monthly: telemetry_sql.SIX_MONTH_EXTRACT,
    telemetry.recent_device_networks: telemetry_sql.TRAILING_NETWORKS,
    telemetry.telemetry_workflow: telemetry_sql.DAILY_NETWORKS,
    telemetry.backfill_periods: telemetry_sql.BACKFILL_EXTRACTS,
    telemetry.rerun_late_days: telemetry_sql.DAYS_BEFORE_AND_AFTER_REFRESH,
    telemetry.upsert_latest_enrichment: telemetry_sql.LATEST_ENRICHMENT,
    telemetry.count_and_last_seen: telemetry_sql.ADDRESS_COUNTS,
    telemetry.rank_by_recency: telemetry_sql.RANKED_ADDRESSES,
    telemetry.latest_n_per_key: telemetry_sql.LATEST_ADDRESSES,
    storage.scan_table: storage_sql.ALL_SCORES,
    storage.scan_previous_day: storage_sql.PREVIOUS_DAY_ACTIVITY,
    storage.scan_trailing_days: storage_sql.TRAILING_ACTIVITY,
    storage.scan_sparse_range: storage_sql.FEBRUARY_ENRICHMENT,
    storage.scan_month_lookback: storage_sql.SIX_MONTH_SNAPSHOTS,
    storage.scan_versioned_view: storage_sql.FEBRUARY_ENRICHMENT_VIEW,
    storage.write_parquet: storage_sql.ALL_TRAINING_ROWS,
    storage.write_clustered: storage_sql.ALL_ACTIVITY,
    storage.write_hash_clustered: storage_sql.ALL_SNAPSHOTS,
    storage.write_dated_partition: storage_sql.ALL_SCORES,
    columns.project: columns_sql.DAYS_LATE,
    columns.filter_not_null: columns_sql.SNAPSHOTS_WITH_ACCOUNT,
    columns.add_ip_anchor: columns_sql.IP_ANCHORS,
    columns.add_ip_host: columns_sql.IP_HOSTS,
    columns.add_ip_parts: columns_sql.IP_PARTS,
    columns.clean_numeric_columns: columns_sql.CLEANED_NUMBERS,
    columns.flags_to_int: columns_sql.INTEGER_FLAGS,
    columns.add_month_label: columns_sql.MONTH_LABELS,
    columns.apply_scalar_udf: columns_sql.EVENTS_PER_HOST,
    governance.apply_retention: governance_sql.UNEXPIRED_ENRICHMENT,
    governance.erase_subjects: governance_sql.ACTIVITY_AFTER_ERASURE,
    governance.erase_subjects_everywhere: governance_sql.ERASURE_AUDIT,
    governance.expire_workflow_outputs: governance_sql.WORKFLOW_EXPIRY_AUDIT,
    governance.expired_outputs: governance_sql.ROWS_PER_WORKFLOW_OUTPUT,
    devices.attach_scores: devices_sql.SCORED_INSTALLATIONS,
    devices.attach_scores_null_safe: devices_sql.SCORED_INSTALLATIONS_NULL_SAFE,
    devices.apply_table_function: devices_sql.INSTALLATION_SCORES,
    devices.subnet_risk_profile: devices_sql.SUBNET_RISK,
    devices.new_device_subnets: devices_sql.NEW_SUBNET_DAYS,
    devices.devices_sharing_addresses: devices_sql.DEVICE_PAIRS,
    devices.propagate_scores: devices_sql.PROPAGATED_SCORES,
    devices.device_identity_groups: devices_sql.IDENTITY_GROUPS,
    devices.flagged_device_distance: devices_sql.DISTANCES_TO_FLAGGED,
    devices.account_monthly_adoption: devices_sql.ACCOUNT_ADOPTION,
    devices.account_score_summary: devices_sql.ACCOUNT_SCORES,
    devices.device_flag_changes: devices_sql.FLAG_CHANGES,
    quality.activity_quality_report: quality_sql.DAILY_ACTIVITY_QUALITY,
    quality.view_gap_report: quality_sql.VIEW_GAPS,
    quality.reconcile_monthly_active: quality_sql.MONTHLY_ACTIVE_RECONCILIATION,
    quality.compare_run_modes: quality_sql.RUN_MODE_DIFFERENCES,
    census.ingest_census_csv: census_sql.WELL_FORMED_CENSUS_LINES,
    census.filter_equals: census_sql.ROWS_WITH_KNOWN_ATTRIBUTES,
    census.drop_incomplete: census_sql.COMPLETE_ROWS,
    census.count_subjects: census_sql.PERSON_IDS_PER_CELL,
    census.cell_counts: census_sql.CELL_COUNTS,
    census.singleton_cells: census_sql.SINGLETON_CELLS,
    census.rarest_cells: census_sql.RAREST_CELLS,
    census.cells_by_size: census_sql.CELLS_BY_SIZE,
    census.reidentification_risk: census_sql.RISK_PER_ATTRIBUTE_SET,
    models.preprocess_training_csv: models_sql.WELL_FORMED_TRAINING_LINES,
    models.features_and_label: models_sql.FEATURE_ARRAYS,
    models.device_feature_table: models_sql.DEVICE_FEATURES,
    streams.stream_extract_activity: streams_sql.ALL_DAILY_EXTRACTS,
    streams.stream_recent_device_networks: streams_sql.CURRENT_NETWORKS,
    streams.stream_subnet_hourly_counts: streams_sql.ON_TIME_EVENTS_PER_SUBNET_AND_HOUR,
    streams.stream_flagged_activity: streams_sql.FLAGGED_DEVICE_ACTIVITY,
    streams.stream_erase_subjects: streams_sql.DEVICES_AFTER_ERASURE,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, data_dirs):
    """Yield futures for the selected comparisons, run concurrently as small jobs underuse cores."""
    data_dir = data_dirs[request.param]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])

    conf_overrides = LARGE_DATA_CONF if request.param == "awkward" else {}
    with temporarily(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(comparisons, query):
    comparisons[query].result()
