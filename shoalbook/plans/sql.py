"""DuckDB reference queries for the workflows. Tests compare job output with their results."""

from shoalbook.loads.sql import (
    AREAS_AFTER_IMPORT,
    IMPORTED_CAPTURES,
    IMPORTED_CURRENT_STATUS,
    IMPORTED_PUBLISHED_RESULTS,
    IMPORTED_TIER1_HISTORY,
    IMPORTED_TIER1_STATUS,
    RESOLVED_CAPTURES,
    SPECIES_AFTER_IMPORT,
    appended_series_sql,
)
from shoalbook.reports.sql import (
    CURRENT_SUMMARY_FILTER,
    HISTORY_SUMMARY_FILTER,
    MATRIX_CELLS,
    share_columns_sql,
)
from shoalbook.sources.schemas import STORED_TABLES
from shoalbook.species.sql import REGIONAL_VIEW
from shoalbook.upkeep.sql import BRIDGE_FROM_ALIASES

# Each CTE shadows the table it updates, so later steps read the updated data.
CATCH_CYCLE_BALANCE = f"""
    WITH fishing_area AS MATERIALIZED ({AREAS_AFTER_IMPORT}),
    species AS MATERIALIZED ({SPECIES_AFTER_IMPORT}),
    capture_fact AS MATERIALIZED (FROM capture_fact UNION ALL BY NAME ({IMPORTED_CAPTURES})),
    area_species AS MATERIALIZED ({BRIDGE_FROM_ALIASES}),
    matrix AS MATERIALIZED ({MATRIX_CELLS})
    SELECT area_code,
        (SELECT count(*) FROM capture_fact WHERE area_id = a.area_id) AS catch_rows,
        (SELECT count(*) FROM capture_fact WHERE area_id = a.area_id AND species_id IS NULL)
            AS unresolved_rows,
        (SELECT count(*) FROM area_species WHERE area_id = a.area_id) AS bridge_rows,
        (SELECT count(*) FROM area_species WHERE area_id = a.area_id AND monitoring = 1)
            AS monitored_rows,
        (SELECT coalesce(sum(quantity), 0) FROM matrix WHERE area_code = a.area_code)
            AS matrix_total
    FROM fishing_area a"""

_SUMMARY_QUERIES = " UNION ALL ".join(
    f"""SELECT area_code, '{report}' AS report, {share_columns_sql()}
    FROM fishing_area LEFT JOIN (FROM loaded WHERE {condition}) USING (area_id) GROUP BY ALL"""
    for report, condition in (
        ("history", HISTORY_SUMMARY_FILTER),
        ("current", CURRENT_SUMMARY_FILTER),
    )
)

STATUS_CYCLE_SUMMARIES = f"""
    WITH loaded AS MATERIALIZED (
        FROM assessment WHERE kind = 'history'
        UNION ALL BY NAME SELECT *, 'history' AS kind FROM ({IMPORTED_PUBLISHED_RESULTS})
        UNION ALL BY NAME SELECT *, 'history' AS kind FROM ({IMPORTED_TIER1_HISTORY})
        UNION ALL BY NAME SELECT *, 'current' AS kind FROM ({IMPORTED_CURRENT_STATUS})
        UNION ALL BY NAME SELECT *, 'current' AS kind FROM ({IMPORTED_TIER1_STATUS}))
    {_SUMMARY_QUERIES}"""

ROWS_PER_CAPTURE_FILE = f"""
    SELECT file_name, count(*) AS stored_rows, count(*) - count(species_id) AS no_species_rows,
        count(*) - count(area_id) AS no_area_rows, coalesce(sum(quantity), 0) AS quantity
    FROM ({RESOLVED_CAPTURES}) GROUP BY ALL"""

APPENDED_SERIES_PER_YEAR = f"""
    SELECT layout, year, count(*) AS appended_rows, count(*) - count(species_id) AS no_species_rows,
        count(*) FILTER (location_id NOT IN (SELECT location_id FROM stock_location))
            AS new_location_rows,
        coalesce(sum(quantity), 0) AS quantity
    FROM {appended_series_sql("'effort', 'index', 'effort_index'", "IS NOT DISTINCT FROM")}
    GROUP BY layout, year"""

_OBJECT_ROW_COUNTS = " UNION ALL ".join(
    [
        *(
            f"SELECT '{table}', 'table', count(*) FROM {table}"
            for table in STORED_TABLES
        ),
        f"SELECT 'species_view', 'view', count(*) FROM ({REGIONAL_VIEW})",
    ]
)

PUBLISHED_ROW_COUNTS = f"""
    FROM ({_OBJECT_ROW_COUNTS}) earlier(object_name, object_type, rows_before)
    NATURAL JOIN (
        WITH species AS MATERIALIZED ({SPECIES_AFTER_IMPORT}),
        capture_fact AS (FROM capture_fact UNION ALL BY NAME ({IMPORTED_CAPTURES}))
        {_OBJECT_ROW_COUNTS}) later(object_name, object_type, rows_after)"""
