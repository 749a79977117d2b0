"""DuckDB reference queries for the projections, filters and conversions."""

from fleetglass.queries.example_sql import for_each_flag, with_ip_parts

_PARSED = with_ip_parts("device_activity")


def _number_or_zero(column: str) -> str:
    pattern = r"^[\t-\r ]*([+-]?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$"
    cast_expr = f"try_cast(replace(regexp_extract({column}, '{pattern}', 1), ',', '') AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} ELSE 0 END"


DAYS_LATE = """
SELECT device_id, client_ip AS address, (received_at::DATE - event_date)::INT AS days_late
FROM device_activity
"""

SNAPSHOTS_WITH_ACCOUNT = "SELECT * FROM monthly_snapshots WHERE account_id IS NOT NULL"

IP_ANCHORS = f"SELECT device_id, client_ip, client_time, ip_anchor FROM {_PARSED}"

IP_HOSTS = f"SELECT device_id, client_ip, client_time, ip_host FROM {_PARSED}"

IP_PARTS = (
    f"SELECT device_id, client_ip, client_time, ip_anchor, ip_host FROM {_PARSED}"
)

CLEANED_NUMBERS = f"""
SELECT device_id, version, run_mode, snapshot_date,
       {_number_or_zero("score_text")} AS score, {_number_or_zero("usage_text")} AS usage_minutes
FROM device_enrichment
"""

INTEGER_FLAGS = f"""
SELECT device_id, account_id, snapshot_date, {for_each_flag("{}::INT")} FROM monthly_snapshots
"""

MONTH_LABELS = """
SELECT device_id, snapshot_date, strftime(snapshot_date, '%Y-%m') AS month FROM monthly_snapshots
"""

EVENTS_PER_HOST = f"""
SELECT ip_host, count(*) AS cnt, max(client_time) AS client_time FROM {_PARSED} GROUP BY ALL
"""
