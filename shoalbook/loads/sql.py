"""Reference DuckDB SQL for the load jobs. Tests compare job output against these queries."""

from shoalbook.functions.sql import key, normalized_key_sql, pad_area_code_sql
from shoalbook.sources.sql import (
    CAPTURE_ROWS,
    SERIES_ROWS,
    SOURCE_EXPR,
    STATUS_RECORDS,
    records,
)
from shoalbook.species.sql import (
    SPECIES_DICTIONARY,
    LOOKUP_BY_CODE,
    LOOKUP_BY_GROUP,
    LOOKUP_BY_NAME,
    LOOKUP_WITH_OVERRIDES,
)

_LOCAL_AREA_ID = "(SELECT area_id FROM fishing_area WHERE area_code = '31')"


def _next_id_sql(column: str, order_by: str, *tables: str) -> str:
    existing_ids_sql = " UNION ALL ".join(
        f"SELECT {column} FROM {table}"
        for table in (*tables, "capture_fact", "assessment")
    )
    return f"""(SELECT coalesce(max({column}), 0) FROM ({existing_ids_sql}))
        + row_number() OVER (ORDER BY {order_by}) AS {column}"""


def _not_exists_sql(value: str, table: str, column: str) -> str:
    return f"NOT EXISTS (FROM {table} old WHERE {key(f'old.{column}')} = {key(value)})"


INITIAL_DIMENSIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        min({column}) AS lowest_id, max({column}) AS highest_id FROM {table}"""
    for table, column in (
        ("species_group", "group_id"),
        ("species_alias", "alias_id"),
        ("citation", "citation_id"),
    )
)

YEAR_DIMENSION = """
    SELECT y::int AS year,
        (SELECT count(*) FROM capture_fact c WHERE c.year = y) AS capture_rows,
        (SELECT count(*) FROM assessment a WHERE a.year = y) AS assessment_rows
    FROM range(1945, 2041) years(y)"""

AREAS_AFTER_IMPORT = f"""
    FROM fishing_area UNION ALL
    SELECT {_next_id_sql("area_id", "row_id", "fishing_area", "area_species")},
        area_code, area_name, water_type, region, 445
    FROM (FROM {records("areas", area_code=1, area_name=2, water_type=14, region=20)} r
          WHERE area_code IS NOT NULL AND {_not_exists_sql("r.area_code", "fishing_area", "area_code")}
          QUALIFY row_id = min(row_id) OVER (PARTITION BY {key("area_code")}))"""

SPECIES_RECORDS = records(
    "species",
    group_id=(1, "bigint"),
    code=3,
    scientific_name=4,
    common_name=5,
    family=12,
)

SPECIES_AFTER_IMPORT = f"""
    FROM species UNION ALL
    SELECT {_next_id_sql("species_id", "row_id", "species", "species_alias", "area_species")},
        code, scientific_name, common_name, group_id, family, 556
    FROM (FROM {SPECIES_RECORDS} r WHERE code IS NOT NULL AND {_not_exists_sql("r.code", "species", "code")}
          QUALIFY row_id = min(row_id) OVER (PARTITION BY {key("code")}))"""

RESOLVED_CAPTURES = f"""
    SELECT r.file_name, r.sent_at, a.area_id, e.species_id, e.alias_id, r.year, r.quantity, r.unit,
        r.qualifier, 738::bigint AS citation_group_id
    FROM {CAPTURE_ROWS} r
    LEFT JOIN fishing_area a ON {key("a.area_code")} = {key("r.area_code")}
    LEFT JOIN ({LOOKUP_BY_CODE}) e ON {key("e.code")} = {key("r.species_code")}"""

IMPORTED_CAPTURES = f"SELECT * EXCLUDE (file_name, sent_at) FROM ({RESOLVED_CAPTURES})"

STAGED_CATCH_SERIES = f"""
    SELECT row_id, scientific_name, common_name, year, quantity, NULL::double AS effort,
        NULL::double AS index_value, location_code
    FROM {SERIES_ROWS} WHERE layout = 'catch'"""

_PLACE_NAME_EXPR = (
    "replace(replace(replace(location_code, 'Area31', ''), '_', ' '), common_name, '')"
)


def new_locations(source_sql: str) -> str:
    """Return SQL for the new locations inserted when the given series rows are loaded."""
    return f"""
        SELECT {_next_id_sql("location_id", "location_code", "stock_location")}, *
        FROM (SELECT location_code, min(trim(replace({_PLACE_NAME_EXPR}, 'total landings', ''), ' '))
                  AS location_name
              FROM {source_sql} r WHERE location_code IS NOT NULL
                  AND {_not_exists_sql("r.location_code", "stock_location", "location_code")}
              GROUP BY location_code
              QUALIFY location_code
                  = min(location_code) OVER (PARTITION BY {key("location_code")}))"""


NEW_SERIES_LOCATIONS = new_locations(SERIES_ROWS)

NEW_LOCATIONS_BY_NAME = f"""
    SELECT {_next_id_sql("location_id", "location_code, location_name", "stock_location")}, *,
        NOT {_not_exists_sql("r.location_code", "stock_location", "location_code")} AS code_known
    FROM (SELECT DISTINCT location_code, {_PLACE_NAME_EXPR} AS location_name
          FROM {SERIES_ROWS} WHERE layout = 'effort_index') r
    WHERE location_name IS NOT NULL
        AND {_not_exists_sql("r.location_name", "stock_location", "location_name")}"""


def appended_series_sql(layouts: str, equality_op: str = "=") -> str:
    """Return SQL for the rows appended by loading ``layouts``, anti-joined with ``equality_op``."""
    return f"""(
        WITH delivered AS (FROM {SERIES_ROWS} WHERE layout IN ({layouts})),
        places AS (SELECT location_id, location_code FROM stock_location UNION ALL
                   SELECT location_id, location_code FROM ({new_locations("delivered")})),
        resolved AS (
            SELECT layout, {_LOCAL_AREA_ID} AS area_id, location_id, r.location_code, species_id,
                alias_id, year, quantity, effort, index_value, 'total landings' AS unit,
                CASE WHEN layout <> 'effort_index' THEN 2 END AS tier, 454::bigint AS citation_id
            FROM delivered r JOIN places p ON {key("p.location_code")} = {key("r.location_code")}
            LEFT JOIN ({LOOKUP_BY_NAME}) e
                ON {key("e.scientific_name")} = {key("r.scientific_name")})
        FROM resolved r ANTI JOIN (FROM capture_fact WHERE citation_id = 454) c
            ON c.location_id = r.location_id AND c.area_id {equality_op} r.area_id
            AND c.species_id {equality_op} r.species_id AND c.year {equality_op} r.year
            AND c.quantity {equality_op} r.quantity)"""


IMPORTED_CATCH_SERIES = f"""
    SELECT * EXCLUDE (layout, effort, index_value) FROM {appended_series_sql("'catch'")}"""

IMPORTED_EFFORT_SERIES = f"""
    SELECT * EXCLUDE (layout, index_value) FROM {appended_series_sql("'effort'")}"""

IMPORTED_INDEX_SERIES = (
    f"""SELECT * EXCLUDE (layout, effort) FROM {appended_series_sql("'index'")}"""
)

IMPORTED_EFFORT_INDEX_SERIES = f"""
    SELECT * EXCLUDE (layout) FROM {appended_series_sql("'effort_index'")}"""


def _resolve_by_group_sql(
    source_sql: str, lookup_sql: str, group_name_column: str
) -> str:
    return f"""(
        SELECT r.*, a.area_id, e.species_id, e.alias_id, e.group_id
        FROM {source_sql} r
        LEFT JOIN fishing_area a ON {key("a.area_code")} = {key(pad_area_code_sql("r.area_code"))}
        LEFT JOIN (SELECT l.*, g.{group_name_column} AS label
                   FROM ({lookup_sql}) l JOIN species_group g USING (group_id)) e
            ON {normalized_key_sql("e.scientific_name")} = {normalized_key_sql("r.scientific_name")}
            AND {key("e.label")} = {key("r.group_label")})"""


RESOLVED_RESULTS = _resolve_by_group_sql(
    records(
        "results",
        area_code=1,
        tier=(2, "int"),
        group_label=3,
        scientific_name=4,
        status=5,
        ffmsy=(6, "double"),
        bbmsy=(7, "double"),
        uncertainty=(8, "double"),
        year=(9, "int"),
        citation_id=(10, "bigint"),
    ),
    LOOKUP_BY_GROUP,
    "group_name",
)

RESOLVED_STATUS = _resolve_by_group_sql(
    f"""(SELECT *, regexp_split_to_array({SOURCE_EXPR}, '[^0-9]+')[2] AS area_code,
             regexp_split_to_array({SOURCE_EXPR}, '[0-9]+')[3] AS group_label
         FROM {STATUS_RECORDS} WHERE group_label <> '')""",
    LOOKUP_WITH_OVERRIDES,
    "short_name",
)

IMPORTED_PUBLISHED_RESULTS = f"""
    SELECT area_id, species_id, alias_id, group_id, year, tier, status, bbmsy, ffmsy, uncertainty,
        'current' AS result_flag, citation_id
    FROM {RESOLVED_RESULTS}"""

IMPORTED_CURRENT_STATUS = f"""
    SELECT area_id, species_id, alias_id, group_id, year, 2 AS tier,
        CASE {key("status")} WHEN 'underfished' THEN 'U' WHEN 'fully fished' THEN 'F'
            WHEN 'overfished' THEN 'O' ELSE status END AS status,
        CASE WHEN contains({key("variable")}, 'bmsy') THEN mean END AS bbmsy,
        CASE WHEN contains({key("variable")}, 'fmsy') THEN mean END AS ffmsy,
        sd AS uncertainty, 'current' AS result_flag, 453::bigint AS citation_id
    FROM {RESOLVED_STATUS}"""

_SHEET_RECORDS = records(
    "sheet",
    label=1,
    place=2,
    location_id=(3, "bigint"),
    status=4,
    assessed=(5, "int"),
    citation_group_id=(6, "bigint"),
    year=(7, "int"),
)

FLAT_SHEETS = f"""
    WITH carried AS (
        SELECT *, coalesce(starts_with(label, 'ISSCAAP'), false) AS is_heading,
            last_value(CASE WHEN is_heading THEN label END IGNORE NULLS) OVER above AS heading,
            last_value(CASE WHEN NOT is_heading THEN label END IGNORE NULLS) OVER above AS name
        FROM {_SHEET_RECORDS} WINDOW above AS (PARTITION BY file_name ORDER BY line_no)),
    opened AS (SELECT *, name[instr(name, '(') + 1:] AS inside FROM carried WHERE NOT is_heading)
    SELECT file_name, line_no, TRY_CAST(regexp_extract(heading, '[0-9]+') AS bigint) AS group_id,
        nullif(left(name, length(name) - instr(reverse(name), '(')), '') AS common_name,
        nullif(left(inside, length(inside) - instr(reverse(inside), ')')), '') AS scientific_name,
        place, location_id, status, assessed, citation_group_id, year
    FROM opened"""

IMPORTED_TIER1_STATUS = f"""
    WITH entries AS (
        SELECT *, {key("scientific_name")} AS k FROM ({SPECIES_DICTIONARY})
        UNION SELECT *, {key("common_name")} FROM ({SPECIES_DICTIONARY}))
    SELECT DISTINCT 305::bigint AS area_id, r.location_id, e.species_id, e.alias_id, e.group_id,
        r.year, 1 AS tier, r.status, r.citation_group_id
    FROM ({FLAT_SHEETS}) r LEFT JOIN entries e ON e.k = {key("r.scientific_name")}
    WHERE r.location_id IN (SELECT location_id FROM stock_location)
        AND r.citation_group_id IN (SELECT citation_group_id FROM citation)"""

_PLACE_JOIN_CONDITION = f"""{key("p.common_name")} = {key("r.common_name")}
    AND {key("p.location_name")} = {key("r.place")}"""

IMPORTED_TIER1_HISTORY = f"""
    WITH placed AS (FROM ({FLAT_SHEETS}) WHERE common_name IS NOT NULL AND place IS NOT NULL),
    unseen AS (
        SELECT common_name, place FROM placed r ANTI JOIN stock_location p ON {_PLACE_JOIN_CONDITION}
        QUALIFY row_number() OVER (
            PARTITION BY {key("common_name")}, {key("place")} ORDER BY common_name, place) = 1),
    places AS (
        SELECT location_id, location_name, location_code, common_name FROM stock_location
        UNION ALL
        SELECT {_next_id_sql("location_id", "common_name, place", "stock_location")}, place,
            replace('Area31_' || common_name || '_' || place, ' ', '_'), common_name FROM unseen)
    SELECT {_LOCAL_AREA_ID} AS area_id, p.location_id, p.location_code, e.species_id, e.alias_id,
        r.year, NULL::int AS tier, r.status, 454::bigint AS citation_id
    FROM placed r JOIN places p ON {_PLACE_JOIN_CONDITION}
    LEFT JOIN ({SPECIES_DICTIONARY}) e ON {key("e.scientific_name")} = {key("r.scientific_name")}"""

_SOURCE_RECORDS = records(
    "sources",
    source=1,
    area_code=2,
    method=3,
    grade=4,
    run_year=(5, "int"),
    tier=(6, "int"),
    citation_id=(7, "bigint"),
    result_flag=8,
)

SOURCE_CATALOGUE = f"""
    SELECT source, {pad_area_code_sql("area_code")} AS area_code, method, grade, run_year, tier, citation_id,
        result_flag, count(*) OVER (PARTITION BY source) AS registrations
    FROM {_SOURCE_RECORDS} WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY sent_at DESC, row_id DESC) = 1"""

LATEST_SOURCE_FILES = f"""
    SELECT {SOURCE_EXPR} AS source, file_name FROM file_lines
    WHERE layout = 'status' AND source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY sent_at DESC, row_id DESC) = 1"""

SOURCE_RESULTS = f"""
    SELECT source, line_no, stock, scientific_name, variable, year, mean, sd, status, area_code,
        method, grade, run_year, tier, citation_id, result_flag
    FROM {STATUS_RECORDS} JOIN ({LATEST_SOURCE_FILES}) USING (file_name)
    JOIN ({SOURCE_CATALOGUE}) USING (source)"""
