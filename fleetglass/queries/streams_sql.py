"""DuckDB reference SQL for the streaming jobs' output after all input is processed."""

from fleetglass.queries.example_sql import DEVICE_RISK, SUBNET_EVENTS, recent_networks

ALL_DAILY_EXTRACTS = """
SELECT device_id, client_ip, client_time, event_date FROM device_activity WHERE view_version = 6
"""

CURRENT_NETWORKS = recent_networks()

ON_TIME_EVENTS_PER_SUBNET_AND_HOUR = f"""
SELECT date_trunc('hour', client_time) AS hour_start, ip_anchor, count(*) AS cnt
FROM {SUBNET_EVENTS}
WHERE abs(epoch_us(client_time) - epoch_us(received_at)) <= 86400000000
GROUP BY ALL
"""

FLAGGED_DEVICE_ACTIVITY = f"""
SELECT device_id, event_date, count(*) AS cnt, max(client_time) AS client_time, max(score) AS score
FROM device_activity JOIN {DEVICE_RISK} USING (device_id) WHERE is_flagged GROUP BY ALL
"""

DEVICES_AFTER_ERASURE = """
SELECT device_id, count(*) AS cnt, max(client_time) AS client_time
FROM device_activity ANTI JOIN erasure_requests USING (device_id) GROUP BY ALL
"""
