"""DuckDB reference queries that tests use to verify the final output of the streaming jobs."""

from shoalbook.functions.sql import key
from shoalbook.loads.sql import LATEST_SOURCE_FILES, RESOLVED_CAPTURES
from shoalbook.sources.sql import CAPTURE_ROWS, SERIES_ROWS, STATUS_RECORDS
from shoalbook.species.sql import LOOKUP_BY_CODE
from shoalbook.upkeep.sql import CATCH_KEY, KEYED_CATCHES, IS_LATEST_VERSION

STREAMED_CAPTURES = f"SELECT * EXCLUDE (sent_at) FROM ({RESOLVED_CAPTURES})"

CATCH_TOTALS = f"""
    SELECT area_id, species_id, unit, year, count(*) AS row_count,
        coalesce(sum(quantity), 0) AS quantity, max(sent_at) AS last_sent_at
    FROM ({RESOLVED_CAPTURES}) GROUP BY ALL"""

UNMATCHED_PER_WEEK = f"""
    SELECT date_trunc('week', sent_at)::date AS week_start, count(*) AS feed_rows,
        count(*) FILTER (NOT EXISTS (FROM ({LOOKUP_BY_CODE}) e
            WHERE {key("e.code")} = {key("r.species_code")})) AS no_species_rows,
        count(*) FILTER (NOT EXISTS (FROM fishing_area a
            WHERE {key("a.area_code")} = {key("r.area_code")})) AS no_area_rows
    FROM {CAPTURE_ROWS} r GROUP BY week_start"""

LATEST_CATCHES = f"""
    SELECT {CATCH_KEY}, quantity, qualifier, sent_at FROM {KEYED_CATCHES} QUALIFY {IS_LATEST_VERSION}"""

NEW_OBSERVATIONS = f"""
    SELECT {key("location_code")} AS location_key, year, quantity FROM {SERIES_ROWS}
    WHERE location_code IS NOT NULL AND year IS NOT NULL AND quantity IS NOT NULL
    EXCEPT
    SELECT {key("p.location_code")}, year, quantity
    FROM capture_fact JOIN stock_location p USING (location_id) WHERE citation_id = 454"""

SOURCE_COUNTS = f"""
    SELECT source, file_name, count(row_id) AS records,
        count(*) FILTER ({key("status")} IN ('u', 'underfished')) AS underfished,
        count(*) FILTER ({key("status")} IN ('f', 'fully fished')) AS fullyfished,
        count(*) FILTER ({key("status")} IN ('o', 'overfished')) AS overfished
    FROM ({LATEST_SOURCE_FILES}) LEFT JOIN {STATUS_RECORDS} USING (file_name) GROUP BY ALL"""
