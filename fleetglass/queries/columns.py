"""Projections, filters and conversions of whole tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from fleetglass.functions.addresses import INVALID_OCTET, MISSING, INVALID_FORMAT
from fleetglass.operators import columns, user_functions
from fleetglass.operators.counting import count_and_last_seen
from fleetglass.plans.telemetry import EXTRACT_SCHEMA
from fleetglass.schemas import DEVICE_FLAGS
from fleetglass.sources.readers import load_table


def _load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "device_activity").select(*EXTRACT_SCHEMA.names)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename activity columns, and compute each row's arrival delay in days."""
    days_late = datediff(col("received_at").cast("date"), "event_date")
    projection = {
        "device_id": "device_id",
        "address": "client_ip",
        "days_late": days_late,
    }
    return columns.project(load_table(spark, data_dir, "device_activity"), projection)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows with a non-null ``account_id``."""
    return columns.filter_not_null(
        load_table(spark, data_dir, "monthly_snapshots"), "account_id"
    )


def add_ip_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the /24 subnet number, or an error code, to each activity row."""
    return columns.add_ip_anchor(_load_addresses(spark, data_dir))


def add_ip_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the last octet of the IP address, or an error code, to each activity row."""
    return columns.add_ip_host(_load_addresses(spark, data_dir))


def add_ip_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both the subnet number and the host octet to each activity row."""
    return columns.add_ip_parts(_load_addresses(spark, data_dir))


def clean_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enrichment score and usage minutes as numbers, using 0.0 for invalid values."""
    renames = {"score_text": "score", "usage_text": "usage_minutes"}
    enrichment_df = load_table(spark, data_dir, "device_enrichment")
    raw_df = enrichment_df.select(
        "device_id", "version", "run_mode", "snapshot_date", *renames
    )
    return columns.clean_numeric_columns(raw_df, list(renames)).withColumnsRenamed(
        renames
    )


def flags_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the snapshot flags to 0/1 integers."""
    snapshots_df = load_table(spark, data_dir, "monthly_snapshots")
    flags_df = snapshots_df.select(
        "device_id", "account_id", "snapshot_date", *DEVICE_FLAGS
    )
    return columns.flags_to_int(flags_df)


def add_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every snapshot row with its month."""
    df = load_table(spark, data_dir, "monthly_snapshots")
    return columns.add_month_label(
        df.select("device_id", "snapshot_date"), "snapshot_date"
    )


def apply_scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host octet with a scalar Python UDF and aggregate the activity by it."""
    octet_pattern = re.compile(r"\s*([+-]?)0*([0-9]{1,5})\s*", re.ASCII)

    def parse_host_octet(address: str | None) -> int:
        if not address:
            return MISSING
        if address.count(".") != 3:
            return INVALID_FORMAT
        match = octet_pattern.fullmatch(address.rpartition(".")[2])
        if match and -(2**15) <= (host := int(match[1] + match[2])) < 2**15:
            return host
        return INVALID_OCTET

    addresses_df = _load_addresses(spark, data_dir)
    hosts_df = user_functions.apply_scalar_udf(
        addresses_df, ["client_ip"], parse_host_octet, "smallint", "ip_host"
    )
    return count_and_last_seen(hosts_df, ["ip_host"], "client_time")
