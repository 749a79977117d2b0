"""DuckDB reference queries for the score, subnet, identity and account jobs."""

from fleetglass.queries.example_sql import (
    DEVICE_RISK,
    FLAGS,
    MONTHLY_EXTRACT,
    SUBNET_EVENTS,
    for_each_flag,
    ranked_addresses,
    with_ip_parts,
)

_SCORE_JOIN = """
SELECT m.device_id, instance_id, score, score_percentile, is_flagged
FROM device_map m LEFT JOIN device_scores s"""

_RECENT_ADDRESSES = f"""(
    SELECT device_id, client_ip, ip_anchor
    FROM {with_ip_parts(ranked_addresses("device_id IS NOT NULL"))}
    WHERE rn <= 10 AND ip_anchor >= 0)"""

_LINKS = """
devices AS (SELECT DISTINCT device_id FROM device_map WHERE device_id <> ''),
links AS (
    SELECT DISTINCT a.device_id AS here, b.device_id AS there
    FROM device_map a JOIN device_map b USING (instance_id)
    WHERE instance_id <> '' AND a.device_id <> '' AND b.device_id <> ''
)"""

SCORED_INSTALLATIONS = f"{_SCORE_JOIN} ON m.device_id = s.device_id"

SCORED_INSTALLATIONS_NULL_SAFE = (
    f"{_SCORE_JOIN} ON m.device_id IS NOT DISTINCT FROM s.device_id"
)

INSTALLATION_SCORES = f"""
SELECT instance_id, count(DISTINCT device_id) AS device_count, max(score) AS max_score
FROM device_map LEFT JOIN {DEVICE_RISK} USING (device_id)
WHERE instance_id IS NOT NULL GROUP BY ALL
"""

SUBNET_RISK = f"""
SELECT ip_anchor, count(*) AS devices, count(score) AS scored_devices,
       count(*) FILTER (is_flagged) AS flagged_devices, avg(score) AS mean_score
FROM (SELECT DISTINCT device_id, ip_anchor FROM {_RECENT_ADDRESSES})
LEFT JOIN {DEVICE_RISK} USING (device_id)
GROUP BY ALL
"""

NEW_SUBNET_DAYS = f"""
SELECT device_id, ip_anchor, event_date,
       lag(event_date) OVER (PARTITION BY device_id, ip_anchor ORDER BY event_date) AS previous_date
FROM (SELECT DISTINCT device_id, ip_anchor, event_date FROM {SUBNET_EVENTS})
WHERE device_id IS NOT NULL
QUALIFY previous_date IS NULL OR event_date - previous_date > 31
"""

DEVICE_PAIRS = f"""
WITH homes AS (
    SELECT * FROM {_RECENT_ADDRESSES} QUALIFY count(*) OVER (PARTITION BY client_ip) <= 20
)
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*)::INT AS shared_addresses,
       count(DISTINCT a.ip_anchor)::INT AS shared_subnets
FROM homes a JOIN homes b ON a.client_ip = b.client_ip AND a.device_id < b.device_id
GROUP BY ALL
"""

_PROPAGATION_STEPS = "".join(f""", subnets_{step} AS MATERIALIZED (
        SELECT ip_anchor, avg(score) AS mean FROM pairs JOIN devices_{step - 1} USING (device_id)
        GROUP BY ALL
    ), devices_{step} AS MATERIALIZED (
        SELECT device_id, coalesce(max(given), avg(mean)) AS score, count(given) > 0 AS is_known
        FROM pairs JOIN subnets_{step} USING (ip_anchor) GROUP BY ALL
    )""" for step in range(1, 6))

PROPAGATED_SCORES = f"""
WITH pairs AS MATERIALIZED (
    SELECT DISTINCT device_id, ip_anchor, score AS given
    FROM {SUBNET_EVENTS} LEFT JOIN {DEVICE_RISK} USING (device_id) WHERE device_id IS NOT NULL
), devices_0 AS (
    SELECT DISTINCT device_id, given AS score FROM pairs
){_PROPAGATION_STEPS}
SELECT * FROM devices_5
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reach(device_id, other) AS (
    SELECT device_id, device_id FROM devices
    UNION
    SELECT device_id, there FROM reach JOIN links ON other = here
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

# Carry each BFS level forward for one extra iteration so the next step does not revisit it.
DISTANCES_TO_FLAGGED = f"""
WITH RECURSIVE {_LINKS},
search(device_id, hops, nearest_flagged, level) AS (
    SELECT DISTINCT device_id, 0, device_id, 0 FROM device_scores WHERE is_flagged
    UNION ALL
    SELECT there, min(hops + (here <> there)::INT), min(nearest_flagged), min(level) + 1
    FROM search JOIN links ON device_id = here AND (hops = level OR here = there)
    GROUP BY there
    HAVING min(hops + (here <> there)::INT) >= min(level)
)
SELECT device_id, hops, nearest_flagged
FROM devices LEFT JOIN (SELECT * FROM search WHERE hops = level) USING (device_id)
"""

ACCOUNT_ADOPTION = f"""
SELECT month, account_id, count(DISTINCT device_id) AS devices,
       {for_each_flag("count(DISTINCT device_id) FILTER ({})")}
FROM {MONTHLY_EXTRACT} WHERE device_id IS NOT NULL GROUP BY month, account_id
"""

ACCOUNT_SCORES = f"""
WITH members AS (
    SELECT DISTINCT account_id, device_id, score, is_flagged
    FROM monthly_snapshots LEFT JOIN {DEVICE_RISK} USING (device_id)
    WHERE snapshot_date = DATE '2020-02-29' AND account_id IS NOT NULL AND device_id IS NOT NULL
), means AS (
    SELECT account_id, avg(score) AS mean_score FROM members GROUP BY ALL
)
SELECT account_id, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) FILTER (is_flagged) AS flagged_devices,
       count(DISTINCT instance_id) AS instances,
       count(DISTINCT instance_id) FILTER (is_flagged) AS flagged_instances,
       max(mean_score) AS mean_score
FROM members LEFT JOIN device_map USING (device_id) JOIN means USING (account_id)
GROUP BY account_id
"""

FLAG_CHANGES = f"""
WITH states AS (
    SELECT device_id, flag_name, strftime(snapshot_date, '%Y-%m') AS month, bool_or(flag) AS state
    FROM (UNPIVOT monthly_snapshots ON {FLAGS} INTO NAME flag_name VALUE flag)
    WHERE device_id IS NOT NULL AND flag IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY device_id, flag_name ORDER BY month) AS earlier
    FROM states
)
SELECT month, flag_name, count(*) AS compared,
       count(*) FILTER (state AND NOT earlier) AS turned_on,
       count(*) FILTER (earlier AND NOT state) AS turned_off
FROM steps WHERE earlier IS NOT NULL GROUP BY ALL
"""
