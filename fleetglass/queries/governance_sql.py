"""DuckDB reference queries for the erasure and retention results and audit reports."""

from fleetglass.queries.governance import DEVICE_TABLES
from fleetglass.queries.telemetry_sql import (
    DAILY_EXTRACT,
    DAILY_NETWORKS,
    SIX_MONTH_EXTRACT,
)

UNEXPIRED_ENRICHMENT = (
    "SELECT * FROM device_enrichment WHERE written_at > TIMESTAMP '2020-04-27'"
)

ACTIVITY_AFTER_ERASURE = """
SELECT * FROM device_activity ANTI JOIN erasure_requests USING (device_id)
"""

ERASURE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(r.device_id) AS rows_erased,
           count(*) - count(r.device_id) AS rows_after,
           count(DISTINCT r.device_id) AS devices_erased
    FROM {table} t
    LEFT JOIN (SELECT DISTINCT device_id FROM erasure_requests) r ON t.device_id = r.device_id
    """ for table in DEVICE_TABLES)

ROWS_PER_WORKFLOW_OUTPUT = f"""
SELECT table_name, 'version=V1/run_mode=Prod/' || period AS folder, count(*) AS row_count
FROM (
    SELECT 'activity' AS table_name, 'event_date=2020-02-29' AS period FROM ({DAILY_EXTRACT})
    UNION ALL SELECT 'monthly', 'first_month=2019-09/last_month=2020-02' FROM ({SIX_MONTH_EXTRACT})
    UNION ALL SELECT 'networks', 'run_date=2020-03-01' FROM ({DAILY_NETWORKS})
)
GROUP BY ALL
"""

WORKFLOW_EXPIRY_AUDIT = """
WITH runs (run_date, first_written) AS (
    VALUES (DATE '2020-03-01', TIMESTAMP '2020-04-20'), ('2020-04-01', '2020-04-27'),
           ('2020-05-01', '2020-05-01')
), activity AS (
    SELECT run_date, device_id, client_ip
    FROM runs JOIN device_activity ON event_date = run_date - 1 AND view_version = 6
), stored AS (
    SELECT run_date, 'activity' AS output_name, count(*) AS n FROM activity GROUP BY ALL
    UNION ALL
    SELECT run_date, 'monthly', count(account_id)
    FROM runs JOIN monthly_snapshots
      ON snapshot_date BETWEEN last_day(run_date - INTERVAL 6 MONTH) AND run_date - 1
    GROUP BY ALL
    UNION ALL
    SELECT run_date, 'networks', least(count(*), 10)
    FROM (SELECT DISTINCT * FROM activity) GROUP BY run_date, device_id
), outputs AS (
    SELECT *, unnest(['activity', 'monthly', 'networks']) AS output_name FROM runs
)
SELECT run_date, output_name,
       if(run_date = '2020-03-01' AND output_name <> 'networks', '2020-05-02', first_written)
           AS written_at,
       written_at <= '2020-04-27' AS expired, coalesce(sum(n), 0)::BIGINT AS rows_before,
       if(expired, 0, rows_before) AS rows_after
FROM outputs LEFT JOIN stored USING (run_date, output_name)
GROUP BY run_date, output_name, first_written
"""
