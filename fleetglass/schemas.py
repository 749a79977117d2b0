"""Schemas for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


DEVICE_FLAGS = (
    "is_active",
    "has_subscription",
    "used_product",
    "is_virtual",
    "is_domain_joined",
    "is_cloud_joined",
    "is_managed",
)
# Quasi-identifiers an attacker may know about a person. Each combination of values is a "cell".
CELL_KEYS = ("sex", "age", "educ", "flag_a", "flag_b", "flag_c", "married")
FEATURES = ("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8")
LABEL = "target"

DEVICE_ACTIVITY = columns(
    device_id=STRING,
    client_ip=STRING,
    client_time=UTC_TIME,
    app_name=STRING,
    received_at=UTC_TIME,
    view_version=INT,
    event_date=DATE,
)
MONTHLY_SNAPSHOTS = columns(
    device_id=STRING,
    account_id=BIGINT,
    segment_group=STRING,
    segment_name=STRING,
    sub_segment_name=STRING,
    industry=STRING,
    region=STRING,
    **dict.fromkeys(DEVICE_FLAGS, BOOLEAN),
    snapshot_date=DATE,
)
DEVICE_MAP = columns(device_id=STRING, instance_id=STRING)
DEVICE_SCORES = columns(
    device_id=STRING, score=DOUBLE, score_percentile=INT, is_flagged=BOOLEAN
)
DEVICE_ENRICHMENT = columns(
    device_id=STRING,
    os_build=STRING,
    score_text=STRING,
    usage_text=STRING,
    version=STRING,
    run_mode=STRING,
    snapshot_date=DATE,
    written_at=UTC_TIME,
)
ERASURE_REQUESTS = columns(request_id=BIGINT, device_id=STRING, requested_at=UTC_TIME)
RUN_TRACKER = columns(
    run_date=DATE,
    grain=STRING,
    job_name=STRING,
    version=STRING,
    run_mode=STRING,
    attempt=INT,
    status=STRING,
    finished_at=UTC_TIME,
)
CENSUS_PEOPLE = columns(
    person_id=BIGINT, **dict.fromkeys(CELL_KEYS, INT), area=INT, income=INT
)
TRAINING_EXAMPLES = columns(**dict.fromkeys((*FEATURES, LABEL), DOUBLE))
TRAINING_ROWS = columns(row_id=BIGINT, **dict.fromkeys((*FEATURES, LABEL), DOUBLE))
FILE_LINES = columns(file_name=STRING, line_no=BIGINT, line=STRING)

TABLES = {
    "device_activity": DEVICE_ACTIVITY,
    "monthly_snapshots": MONTHLY_SNAPSHOTS,
    "device_map": DEVICE_MAP,
    "device_scores": DEVICE_SCORES,
    "device_enrichment": DEVICE_ENRICHMENT,
    "erasure_requests": ERASURE_REQUESTS,
    "run_tracker": RUN_TRACKER,
    "census_people": CENSUS_PEOPLE,
    "census_lines": FILE_LINES,
    "training_rows": TRAINING_ROWS,
    "training_lines": FILE_LINES,
}
