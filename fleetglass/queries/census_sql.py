"""DuckDB reference queries for the exact census jobs."""

from fleetglass.queries.example_sql import CELL, parsed_lines
from fleetglass.schemas import CELL_KEYS, CENSUS_PEOPLE

_TYPES = {field.name: field.dataType.simpleString() for field in CENSUS_PEOPLE}
_GROUPED_NAMES = ", ".join(
    f"CASE WHEN grouping({key}) = 0 THEN '{key}' END" for key in CELL_KEYS
)

WELL_FORMED_CENSUS_LINES = f"""
SELECT * EXCLUDE (file_name, line_no) FROM {parsed_lines("census_lines", _TYPES, "[+-]?[0-9]+")}
"""

ROWS_WITH_KNOWN_ATTRIBUTES = """
SELECT * FROM census_people
WHERE sex = 1 AND age = 84 AND educ = 5 AND flag_a = 1 AND flag_b = 0 AND flag_c = 0 AND married = 1
"""

COMPLETE_ROWS = "SELECT * FROM census_people WHERE COLUMNS(*) IS NOT NULL"

PERSON_IDS_PER_CELL = (
    f"SELECT {CELL}, count(person_id) AS cnt FROM census_people GROUP BY ALL"
)

CELL_COUNTS = f"SELECT {CELL}, count(*) AS cnt FROM ({COMPLETE_ROWS}) GROUP BY ALL"

SINGLETON_CELLS = f"""
SELECT {CELL}, count(*) OVER (PARTITION BY {CELL}) AS cnt, person_id
FROM ({COMPLETE_ROWS}) QUALIFY cnt = 1
"""

RAREST_CELLS = f"""
SELECT *, row_number() OVER (ORDER BY cnt, {CELL})::INT AS rn FROM ({CELL_COUNTS}) QUALIFY rn <= 20
"""

CELLS_BY_SIZE = f"""
SELECT *, row_number() OVER (ORDER BY cnt DESC, {CELL}) AS rn FROM ({CELL_COUNTS})
"""

RISK_PER_ATTRIBUTE_SET = f"""
SELECT attributes, count(*) AS cells, count(*) FILTER (n = 1) AS singleton_cells,
       min(n) AS smallest_cell
FROM (
    SELECT concat_ws(',', {_GROUPED_NAMES}) AS attributes, count(*) AS n
    FROM ({COMPLETE_ROWS}) GROUP BY CUBE ({CELL})
)
WHERE attributes <> '' GROUP BY ALL
"""
