"""DuckDB SQL reference queries for the audits. Tests compare job output against them."""

from shoalbook.functions.sql import key, normalized_key_sql, number, pad_area_code_sql
from shoalbook.loads.sql import (
    FLAT_SHEETS,
    RESOLVED_RESULTS,
    RESOLVED_STATUS,
    SOURCE_CATALOGUE,
)
from shoalbook.reports.sql import MATRIX_CELLS
from shoalbook.sources.sql import (
    CAPTURE_ROWS,
    IS_MALFORMED,
    FIELDS_EXPR,
    SERIES_ROWS,
    SOURCE_EXPR,
    records,
)
from shoalbook.species.sql import (
    SPECIES_DICTIONARY,
    LOOKUP_BY_CODE,
    LOOKUP_BY_GROUP,
    LOOKUP_BY_NAME,
)


def _build_unmatched_query(
    relation: str, columns: list[str], lookup_cols: list[str], count_col: str
) -> str:
    lookup_sql = " UNION ALL ".join(
        f"SELECT species_id, {key(lookup_col)} AS k FROM ({SPECIES_DICTIONARY})"
        for lookup_col in lookup_cols
    )
    return f"""
        WITH known AS ({lookup_sql})
        SELECT {", ".join(columns)},
            CASE WHEN NOT EXISTS (FROM known WHERE k = {key(columns[0])}) THEN 'unknown'
                WHEN EXISTS (FROM known WHERE k = {key(columns[0])} AND species_id IS NULL)
                THEN 'orphan_alias' END AS reason,
            n AS {count_col}
        FROM (SELECT {", ".join(columns)}, count(*) AS n FROM {relation} GROUP BY ALL)"""


def _build_filtered_unmatched_query(*args) -> str:
    return f"FROM ({_build_unmatched_query(*args)}) WHERE reason IS NOT NULL"


UNMATCHED_CAPTURE_CODES = _build_filtered_unmatched_query(
    CAPTURE_ROWS, ["species_code"], ["code"], "feed_rows"
)

UNMATCHED_SERIES_NAMES = _build_filtered_unmatched_query(
    SERIES_ROWS, ["scientific_name"], ["scientific_name"], "feed_rows"
)

UNMATCHED_SHEET_LABELS = _build_filtered_unmatched_query(
    f"({FLAT_SHEETS})",
    ["scientific_name"],
    ["scientific_name", "common_name"],
    "sheet_rows",
)

UNMATCHED_SHEET_NAMES = _build_filtered_unmatched_query(
    f"({FLAT_SHEETS})",
    ["scientific_name", "common_name"],
    ["scientific_name"],
    "sheet_rows",
)

MISFILED_RECORDS = f"""
    SELECT row_id, layout, scientific_name, group_label,
        EXISTS (FROM ({LOOKUP_BY_GROUP}) e
                WHERE {normalized_key_sql("e.scientific_name")} = {normalized_key_sql("r.scientific_name")})
            AS name_known
    FROM (FROM {RESOLVED_RESULTS} UNION ALL BY NAME FROM {RESOLVED_STATUS}) r
    WHERE species_id IS NULL"""

HIDDEN_NAMES = f"""
    SELECT s.species_id, s.scientific_name, count(*) AS feed_rows,
        count(DISTINCT file_name) AS files
    FROM {SERIES_ROWS} r JOIN species s ON {key("s.scientific_name")} = {key("r.scientific_name")}
    ANTI JOIN ({LOOKUP_BY_NAME}) e ON {key("e.scientific_name")} = {key("r.scientific_name")}
    GROUP BY ALL"""

AMBIGUOUS_CODES = f"""
    SELECT species_code, count(*) AS entries, count(DISTINCT species_id) AS species_count,
        feed_rows, feed_rows * (count(*) - 1) AS extra_rows
    FROM (SELECT species_code, count(*) AS feed_rows FROM {CAPTURE_ROWS} GROUP BY ALL)
    JOIN ({LOOKUP_BY_CODE}) ON {key("code")} = {key("species_code")}
    GROUP BY species_code, feed_rows HAVING count(*) > 1"""

_AREA_JOIN_CONDITION = f"{key('a.area_code')} = {key('w.area_code')}"
_NAME_JOIN_CONDITION = f"{key('s.scientific_name')} = {key('w.scientific_name')}"

IDLE_WATCHLIST_ENTRIES = f"""
    SELECT area_code, scientific_name,
        CASE WHEN NOT EXISTS (FROM fishing_area a WHERE {_AREA_JOIN_CONDITION}) THEN if(
                EXISTS (FROM fishing_area a
                        WHERE {key("a.area_code")} = {key(pad_area_code_sql("w.area_code"))}),
                'unpadded_area', 'unknown_area')
            WHEN NOT EXISTS (FROM species s WHERE {_NAME_JOIN_CONDITION}) THEN if(
                EXISTS (FROM species_alias s WHERE {_NAME_JOIN_CONDITION}), 'alias_name', 'unknown_name')
            ELSE 'not_in_bridge' END AS reason,
        records
    FROM (SELECT area_code, scientific_name, count(*) AS records
          FROM {records("watchlist", area_code=1, scientific_name=2)} GROUP BY ALL) w
    WHERE NOT EXISTS (
        FROM area_species JOIN fishing_area a USING (area_id) JOIN species s USING (species_id)
        WHERE {_AREA_JOIN_CONDITION} AND {_NAME_JOIN_CONDITION})"""

SOURCE_STANDING = f"""
    WITH sources AS (
        SELECT source, coalesce(files, 0) AS files, registrations IS NOT NULL AS registered,
            {pad_area_code_sql("regexp_split_to_array(source, '[^0-9]+')[2]")} AS area_code,
            nullif(regexp_split_to_array(source, '[0-9]+')[3], '') AS group_label
        FROM (SELECT {SOURCE_EXPR} AS source, count(DISTINCT file_name) AS files
              FROM file_lines WHERE layout = 'status' GROUP BY ALL)
        FULL JOIN ({SOURCE_CATALOGUE}) USING (source))
    SELECT *, EXISTS (FROM fishing_area a WHERE {_AREA_JOIN_CONDITION}) AS area_known,
        EXISTS (FROM species_group WHERE {key("short_name")} = {key("group_label")}) AS group_known
    FROM sources w"""

DUPLICATE_LOCATIONS = f"""
    SELECT *, (SELECT count(*) FROM capture_fact WHERE location_id = p.location_id) AS capture_rows,
        (SELECT count(*) FROM assessment WHERE location_id = p.location_id) AS assessment_rows
    FROM (SELECT location_id, {key("location_code")} AS location_key,
              min(location_id) OVER (PARTITION BY location_key) AS first_id
          FROM stock_location WHERE location_code IS NOT NULL QUALIFY location_id > first_id) p"""

CAPTURE_FILE_PROFILES = f"""
    SELECT file_name, count(*) AS row_count,
        string_agg(DISTINCT code, ',' ORDER BY code) AS area_codes,
        count(*) FILTER (NOT known) AS no_area_rows,
        count(*) FILTER (year <> '' AND y IS NULL) AS bad_years,
        count(*) FILTER (quantity <> '' AND q IS NULL) AS bad_quantities,
        min(y) AS first_year, max(y) AS last_year,
        count(*) - count(DISTINCT [coalesce(field, '') FOR field IN
            [reporter, species_code, area_code, unit, year, quantity, qualifier]]) AS repeated_rows
    FROM (SELECT *, {pad_area_code_sql("area_code")} AS code, {number("year", "int")} AS y,
              {number("quantity", "double")} AS q,
              EXISTS (FROM fishing_area a
                      WHERE {key("a.area_code")} = {key(pad_area_code_sql("r.area_code"))}) AS known
          FROM capture_feed r)
    GROUP BY file_name"""


def _any_unparseable_sql(**positions_by_type: list[int]) -> str:
    return " OR ".join(
        f"(f[{position}] <> '' AND {number(f'f[{position}]', data_type)} IS NULL)"
        for data_type, positions in positions_by_type.items()
        for position in positions
    )


FAULTY_LINES = f"""
    WITH expected(layout, size) AS (VALUES ('areas', 25), ('species', 14), ('watchlist', 2),
        ('results', 10), ('status', 9), ('sources', 8), ('sheet', 7)),
    checked AS (
        SELECT *, CASE WHEN NOT {IS_MALFORMED} THEN {FIELDS_EXPR} END AS f
        FROM file_lines JOIN expected USING (layout)
        WHERE line_no > 1 AND line <> '' AND NOT (layout = 'sheet' AND line LIKE 'ISSCAAP%'))
    SELECT file_name, line_no, layout,
        CASE WHEN f IS NULL THEN 'damaged' WHEN len(f) < size THEN 'too_few_fields'
            WHEN len(f) > size THEN 'too_many_fields'
            WHEN CASE layout
                WHEN 'species' THEN {_any_unparseable_sql(bigint=[1])}
                WHEN 'results' THEN {_any_unparseable_sql(int=[2, 9], double=[6, 7, 8], bigint=[10])}
                WHEN 'status' THEN {_any_unparseable_sql(int=[4], double=[5, 6])}
                WHEN 'sources' THEN {_any_unparseable_sql(int=[5, 6], bigint=[7])}
                WHEN 'sheet' THEN {_any_unparseable_sql(int=[5, 7], bigint=[3, 6])}
            END THEN 'bad_number' END AS problem,
        len(f)::int AS field_count
    FROM checked WHERE problem IS NOT NULL"""

BROKEN_IDS = " UNION ALL ".join(
    f"""SELECT '{fact_table}' AS table_name, '{column}' AS column_name,
        count(*) - count(f.{column}) AS null_rows,
        count(f.{column}) FILTER (d.{column} IS NULL) AS dangling_rows,
        count(DISTINCT f.{column}) FILTER (d.{column} IS NULL) AS dangling_ids
    FROM {fact_table} f LEFT JOIN {dim_table} d ON d.{column} = f.{column}"""
    for fact_table in ("capture_fact", "assessment")
    for dim_table, column in (
        ("fishing_area", "area_id"),
        ("stock_location", "location_id"),
        ("species", "species_id"),
        ("species_alias", "alias_id"),
        ("citation", "citation_id"),
    )
)

BRIDGE_COVERAGE = """
    SELECT area_id, count(*) AS stored_rows, count(*) FILTER (n = 0) AS dropped_rows,
        count(*) FILTER (n > 1) AS multiplied_rows, coalesce(sum(quantity), 0) AS stored_quantity,
        coalesce(sum(quantity) FILTER (n = 0), 0) AS dropped_quantity,
        coalesce(sum(quantity * n), 0) AS reported_quantity
    FROM (SELECT *, (SELECT count(*) FROM area_species b
                     WHERE b.area_id = c.area_id AND b.species_id = c.species_id) AS n
          FROM capture_fact c)
    GROUP BY area_id"""

CITATION_USE = """
    SELECT c.citation_id, c.status, count(capture_id) AS capture_rows,
        count(assessment_id) AS assessment_rows, min(year) AS first_year, max(year) AS last_year
    FROM citation c LEFT JOIN (FROM capture_fact UNION ALL BY NAME FROM assessment) f
        ON f.citation_id = c.citation_id OR f.citation_group_id = c.citation_group_id
    GROUP BY ALL"""

PUBLISHED_AGAINST_STORED = f"""
    WITH lines AS (
        SELECT *, {FIELDS_EXPR} AS f FROM file_lines WHERE layout = 'matrix' AND NOT {IS_MALFORMED}),
    fields AS (
        SELECT file_name, line_no, generate_subscripts(f, 1)::int AS field_no, unnest(f) AS text,
            {pad_area_code_sql("f[1]")} AS area_code, nullif(f[5], '') AS scientific_name
        FROM lines),
    cells AS (
        SELECT file_name, r.line_no, field_no, r.area_code, r.scientific_name,
            {number("h.text", "int")} AS year, {number("r.text", "double")} AS published
        FROM fields r JOIN fields h USING (file_name, field_no)
        WHERE h.line_no = 1 AND r.line_no > 1 AND field_no > 5),
    own AS (
        SELECT {key("area_code")} AS a, {key("scientific_name")} AS n, year, sum(quantity) AS stored
        FROM ({MATRIX_CELLS}) GROUP BY ALL)
    SELECT c.*, stored, published / nullif(stored, 0) AS ratio
    FROM cells c LEFT JOIN own
        ON a = {key("area_code")} AND n = {key("scientific_name")} AND own.year = c.year
    WHERE c.year IS NOT NULL AND published IS NOT NULL"""
