"""SQL fragments shared by the DuckDB reference queries."""

from fleetglass.schemas import CELL_KEYS, DEVICE_FLAGS

FLAGS = ", ".join(DEVICE_FLAGS)
CELL = ", ".join(CELL_KEYS)

PREVIOUS_DAY = "event_date = DATE '2020-02-29'"
TRAILING_DAYS = "event_date BETWEEN DATE '2020-01-30' AND DATE '2020-02-29'"
SIX_MONTH_ENDS = "snapshot_date BETWEEN DATE '2019-09-30' AND DATE '2020-02-29'"


def for_each_flag(template: str) -> str:
    """Build a select list applying ``template`` to each device flag, aliased to the flag name."""
    return ", ".join(f"{template.format(flag)} AS {flag}" for flag in DEVICE_FLAGS)


def with_ip_parts(relation: str) -> str:
    """Build a subquery adding ``ip_numbers``, ``ip_anchor`` and ``ip_host`` from ``client_ip``."""
    return rf"""(
    SELECT *,
        CASE WHEN coalesce(client_ip, '') = '' THEN -1 WHEN len(ip_numbers) <> 4 THEN -2
             ELSE coalesce(ip_numbers[1] * 65536 + ip_numbers[2] * 256 + ip_numbers[3], -3)
        END::BIGINT AS ip_anchor,
        CASE WHEN coalesce(client_ip, '') = '' THEN -1 WHEN len(ip_numbers) <> 4 THEN -2
             ELSE coalesce(ip_numbers[4], -3)
        END::SMALLINT AS ip_host
    FROM (
        SELECT *, [
            try_cast(
                regexp_extract(part, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS SMALLINT
            )::BIGINT
            FOR part IN string_split(client_ip, '.')
        ] AS ip_numbers
        FROM {relation}
    ))"""


def ranked_addresses(condition: str = "true") -> str:
    """Build a subquery ranking each device's IP addresses in the filtered activity by recency."""
    return f"""(
    SELECT *, row_number() OVER (
        PARTITION BY device_id ORDER BY client_time DESC NULLS LAST, client_ip NULLS LAST
    )::INT AS rn
    FROM (
        SELECT device_id, client_ip, count(*) AS cnt, max(client_time) AS client_time
        FROM device_activity WHERE {condition} GROUP BY ALL
    ))"""


def recent_networks(condition: str = "true") -> str:
    """Build the consolidation query for the activity rows matching ``condition``."""
    return f"""
    SELECT device_id, client_ip, ip_anchor, ip_host, cnt, client_time, rn
    FROM {with_ip_parts(ranked_addresses(condition))} WHERE rn <= 10"""


def parsed_lines(table: str, types: dict[str, str], pattern: str) -> str:
    """Build a subquery that parses CSV lines into typed columns, dropping malformed lines.

    Each field must be empty, or match ``pattern`` and cast to a finite value of its type.
    """
    columns = list(enumerate(types.items(), start=1))
    casts = ", ".join(
        f"try_cast(fields[{i}] AS {dtype}) AS {name}" for i, (name, dtype) in columns
    )
    is_valid = " AND ".join(
        f"(fields[{i}] = '' OR fields[{i}] SIMILAR TO '{pattern}' AND isfinite({name}::DOUBLE))"
        for i, (name, _) in columns
    )
    return rf"""(
    SELECT file_name, line_no, {", ".join(types)}
    FROM (
        SELECT *, {casts}
        FROM (
            SELECT *, [
                regexp_replace(part, '^"(.*)"$', '\1') FOR part IN string_split(line, ',')
            ] AS fields
            FROM {table}
        )
    )
    WHERE len(fields) = {len(types)} AND {is_valid})"""


MONTHLY_EXTRACT = f"""(
    SELECT strftime(snapshot_date, '%Y-%m') AS month, device_id, account_id, {FLAGS}
    FROM monthly_snapshots WHERE {SIX_MONTH_ENDS} AND account_id IS NOT NULL)"""

DEVICE_RISK = """(
    SELECT device_id, max(score) FILTER (isfinite(score)) AS score,
           bool_or(is_flagged) AS is_flagged
    FROM device_scores WHERE device_id IS NOT NULL GROUP BY ALL)"""

SUBNET_EVENTS = (
    f"(SELECT * FROM {with_ip_parts('device_activity')} WHERE ip_anchor >= 0)"
)
