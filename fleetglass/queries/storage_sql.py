"""DuckDB reference SQL for the reader and writer queries."""

from fleetglass.queries.example_sql import PREVIOUS_DAY, SIX_MONTH_ENDS, TRAILING_DAYS

_FEBRUARY = "snapshot_date BETWEEN DATE '2020-02-01' AND DATE '2020-02-29'"

ALL_ACTIVITY = "SELECT * FROM device_activity"

ALL_SCORES = "SELECT * FROM device_scores"

ALL_SNAPSHOTS = "SELECT * FROM monthly_snapshots"

ALL_TRAINING_ROWS = "SELECT * FROM training_rows"

PREVIOUS_DAY_ACTIVITY = f"{ALL_ACTIVITY} WHERE {PREVIOUS_DAY}"

TRAILING_ACTIVITY = f"{ALL_ACTIVITY} WHERE {TRAILING_DAYS}"

SIX_MONTH_SNAPSHOTS = f"{ALL_SNAPSHOTS} WHERE {SIX_MONTH_ENDS}"

FEBRUARY_ENRICHMENT = f"SELECT * FROM device_enrichment WHERE {_FEBRUARY}"

FEBRUARY_ENRICHMENT_VIEW = f"""
SELECT device_id, os_build, score_text, NULL::VARCHAR AS form_factor, snapshot_date
FROM device_enrichment WHERE version = 'V1' AND run_mode = 'Prod' AND {_FEBRUARY}
"""
