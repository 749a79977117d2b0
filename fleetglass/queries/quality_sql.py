"""DuckDB reference SQL for the exact data quality reports."""

from fleetglass.queries.example_sql import with_ip_parts

DAILY_ACTIVITY_QUALITY = f"""
SELECT event_date, count(*) AS row_count,
       count(*) - count(DISTINCT (
           device_id, client_ip, client_time, app_name, received_at, view_version
       )) AS repeated_rows,
       count(*) FILTER (coalesce(device_id, '') = '') AS missing_device,
       count(*) FILTER (client_time IS NULL) AS missing_time,
       count(*) FILTER (received_at::DATE > event_date) AS late_rows,
       count(*) FILTER (coalesce(client_ip, '') = '') AS ip_missing,
       count(*) FILTER (client_ip <> '' AND len(ip_numbers) <> 4) AS ip_wrong_shape,
       count(*) FILTER (len(ip_numbers) = 4 AND list_count(ip_numbers) < 4) AS ip_bad_number
FROM {with_ip_parts("device_activity")} GROUP BY event_date
"""

VIEW_GAPS = """
WITH days AS (
    SELECT version, run_mode, DATE '2020-02-01' + unnest(range(90))::INT AS snapshot_date
    FROM (SELECT DISTINCT version, run_mode FROM device_enrichment)
), present AS (
    SELECT version, run_mode, snapshot_date, count(*) AS n, count(DISTINCT device_id) AS devices
    FROM device_enrichment GROUP BY ALL
)
SELECT version, run_mode, snapshot_date, coalesce(n, 0) AS row_count,
       coalesce(devices, 0) AS device_count,
       (SELECT max(e.snapshot_date) FROM present e
        WHERE e.version = d.version AND e.run_mode = d.run_mode
          AND e.snapshot_date <= d.snapshot_date) AS latest_date
FROM days d LEFT JOIN present USING (version, run_mode, snapshot_date)
"""

MONTHLY_ACTIVE_RECONCILIATION = """
WITH mentions AS (
    SELECT snapshot_date AS day, device_id, coalesce(is_active::INT + 2, 1) AS claim, 0 AS events
    FROM monthly_snapshots
    UNION ALL
    SELECT event_date, device_id, 0, 1 FROM device_activity
), devices AS (
    SELECT strftime(day, '%Y-%m') AS month, device_id, max(claim) AS claim, sum(events) AS events
    FROM mentions WHERE device_id IS NOT NULL GROUP BY 1, 2
)
SELECT month, ['absent', 'unknown', 'inactive', 'active'][claim + 1] AS snapshot_state,
       events > 0 AS has_activity, count(*) AS devices, sum(events)::BIGINT AS event_count
FROM devices WHERE month BETWEEN '2020-02' AND '2020-04' GROUP BY 1, 2, 3
"""

RUN_MODE_DIFFERENCES = """
WITH compared AS (
    SELECT run_mode, snapshot_date, device_id, os_build, score_text, usage_text
    FROM device_enrichment WHERE version = 'V1'
), prod AS (
    SELECT * EXCLUDE (run_mode) FROM compared WHERE run_mode = 'Prod'
), ppe AS (
    SELECT * EXCLUDE (run_mode) FROM compared WHERE run_mode = 'PPE'
), sides AS (
    SELECT 'prod' AS side, * FROM prod
    UNION ALL SELECT 'ppe', * FROM ppe
    UNION ALL SELECT 'both', * FROM (FROM prod INTERSECT ALL FROM ppe)
    UNION ALL SELECT 'only prod', * FROM (FROM prod EXCEPT ALL FROM ppe)
    UNION ALL SELECT 'only ppe', * FROM (FROM ppe EXCEPT ALL FROM prod)
)
SELECT snapshot_date, count(*) FILTER (side = 'prod') AS prod_rows,
       count(*) FILTER (side = 'ppe') AS ppe_rows, count(*) FILTER (side = 'both') AS matching_rows,
       count(*) FILTER (side = 'only prod') AS only_prod,
       count(*) FILTER (side = 'only ppe') AS only_ppe,
       count(DISTINCT device_id) FILTER (side LIKE 'only%') AS changed_devices
FROM sides GROUP BY snapshot_date HAVING ppe_rows > 0
"""
