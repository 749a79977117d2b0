"""DuckDB reference SQL for the tables prepared by the model jobs."""

from fleetglass.queries.example_sql import (
    DEVICE_RISK,
    FLAGS,
    MONTHLY_EXTRACT,
    TRAILING_DAYS,
    for_each_flag,
    parsed_lines,
)
from fleetglass.schemas import FEATURES, TRAINING_EXAMPLES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TYPES = dict.fromkeys(TRAINING_EXAMPLES.names, "DOUBLE")

PARSED_TRAINING_LINES = (
    f"SELECT * FROM {parsed_lines('training_lines', _TYPES, _DECIMAL)}"
)

WELL_FORMED_TRAINING_LINES = (
    f"SELECT * EXCLUDE (file_name, line_no) FROM ({PARSED_TRAINING_LINES})"
)

FEATURE_ARRAYS = f"""
SELECT row_id, [{", ".join(FEATURES)}] AS features, target AS label
FROM training_rows WHERE isfinite(COLUMNS(* EXCLUDE (row_id)))
"""

DEVICE_FEATURES = f"""
WITH devices AS (
    SELECT device_id, count(DISTINCT month)::INT AS months_seen,
           {for_each_flag("coalesce(bool_or({}), false)::INT")}
    FROM {MONTHLY_EXTRACT} WHERE device_id IS NOT NULL GROUP BY device_id
), seen AS (
    SELECT device_id, count(*) AS events, count(DISTINCT event_date) AS dates,
           count(DISTINCT client_ip) AS addresses
    FROM device_activity WHERE view_version = 6 AND {TRAILING_DAYS} GROUP BY ALL
)
SELECT device_id, months_seen, {FLAGS}, coalesce(events, 0) AS event_count,
       coalesce(dates, 0)::INT AS active_days, coalesce(addresses, 0) AS address_count,
       score AS target
FROM devices LEFT JOIN seen USING (device_id) LEFT JOIN {DEVICE_RISK} USING (device_id)
"""
