"""DuckDB reference SQL for the telemetry jobs."""

from fleetglass.queries.example_sql import (
    MONTHLY_EXTRACT,
    PREVIOUS_DAY,
    TRAILING_DAYS,
    ranked_addresses,
    recent_networks,
)

_EXTRACT = "SELECT device_id, client_ip, client_time FROM device_activity WHERE view_version = 6"

DAILY_EXTRACT = f"{_EXTRACT} AND {PREVIOUS_DAY}"

TRAILING_EXTRACT = f"{_EXTRACT} AND {TRAILING_DAYS}"

SIX_MONTH_EXTRACT = f"SELECT * FROM {MONTHLY_EXTRACT}"

TRAILING_NETWORKS = recent_networks(f"view_version = 6 AND {TRAILING_DAYS}")

DAILY_NETWORKS = f"""
SELECT DATE '2020-03-01' AS run_date, *
FROM ({recent_networks(f"view_version = 6 AND {PREVIOUS_DAY}")})
"""

BACKFILL_EXTRACTS = """
SELECT event_date + 1 AS run_date, device_id, client_ip, client_time
FROM device_activity
WHERE view_version = 6
  AND event_date + 1 BETWEEN DATE '2020-03-01' AND DATE '2020-05-03'
  AND event_date + 1 NOT IN (
      SELECT t.run_date FROM run_tracker t
      WHERE grain = 'day' AND job_name = 'extract' AND version = 'V1' AND run_mode = 'Prod'
        AND status = 'succeeded')
"""

DAYS_BEFORE_AND_AFTER_REFRESH = """
SELECT event_date,
       count(*) FILTER (received_at IS NULL OR received_at < TIMESTAMP '2020-03-01') AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (received_at >= TIMESTAMP '2020-03-01') > 0 AS rewritten
FROM device_activity
WHERE view_version = 6 AND (received_at IS NULL OR received_at < TIMESTAMP '2020-03-08')
GROUP BY ALL
"""

LATEST_ENRICHMENT = """
SELECT device_id, os_build, score_text, usage_text, snapshot_date, written_at
FROM device_enrichment
WHERE version = 'V1' AND run_mode = 'Prod' AND device_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id
    ORDER BY snapshot_date DESC, written_at DESC,
             os_build DESC NULLS LAST, score_text DESC NULLS LAST, usage_text DESC NULLS LAST)
"""

ADDRESS_COUNTS = """
SELECT device_id, client_ip, count(*) AS cnt, max(client_time) AS client_time
FROM device_activity GROUP BY ALL
"""

RANKED_ADDRESSES = f"SELECT * REPLACE (rn::BIGINT AS rn) FROM {ranked_addresses()}"

LATEST_ADDRESSES = f"SELECT * FROM {ranked_addresses()} WHERE rn <= 10"

ACTIVITY_WITH_ENRICHMENT_AS_OF = """
SELECT a.device_id, client_ip, client_time, event_date, e.snapshot_date, os_build, score_text,
       usage_text
FROM device_activity a
ASOF LEFT JOIN (
    SELECT DISTINCT ON (device_id, snapshot_date) * FROM device_enrichment
    WHERE version = 'V1' AND run_mode = 'Prod'
    ORDER BY written_at DESC, os_build DESC NULLS LAST, score_text DESC NULLS LAST,
             usage_text DESC NULLS LAST
) e ON a.device_id = e.device_id AND event_date >= e.snapshot_date
"""

USAGE_SESSIONS = """
WITH marked AS (
    SELECT device_id, client_ip, client_time,
           coalesce(epoch_us(client_time) - epoch_us(lag(client_time) OVER device) > 1800e6, true)
               AS opens
    FROM device_activity WHERE device_id NOTNULL AND client_time NOTNULL
    WINDOW device AS (PARTITION BY device_id ORDER BY client_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY device_id ORDER BY client_time) AS n FROM marked
)
SELECT device_id, n::BIGINT AS session_no, min(client_time) AS session_start,
       max(client_time) AS session_end, count(*) AS cnt, count(DISTINCT client_ip) AS address_count
FROM numbered GROUP BY device_id, n
"""
