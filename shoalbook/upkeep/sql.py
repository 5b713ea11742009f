"""DuckDB reference SQL for the maintenance jobs. Tests compare job output against these queries."""

from shoalbook.functions.sql import key
from shoalbook.loads.sql import SPECIES_RECORDS, appended_series_sql
from shoalbook.sources.sql import CAPTURE_ROWS, SERIES_ROWS, STATUS_RECORDS, records
from shoalbook.species.sql import LOOKUP_BY_NAME

_IS_ON_WATCHLIST = f"""EXISTS (
    FROM {records("watchlist", area_code=1, scientific_name=2)} w
    WHERE {key("w.area_code")} = {key("ar.area_code")}
        AND {key("w.scientific_name")} = {key("s.scientific_name")})"""

_CAUGHT_STOCKS = """(SELECT DISTINCT area_id, species_id FROM capture_fact) c
    JOIN fishing_area ar USING (area_id) JOIN species s USING (species_id)"""

_ALIAS_JOIN_CONDITION = (
    f"a.species_id = s.species_id AND {key('a.area_code')} = {key('ar.area_code')}"
)

BRIDGE_FROM_ALIASES = f"""
    SELECT area_id, s.species_id, alias_id, s.group_id, 2 AS tier, ({_IS_ON_WATCHLIST})::int AS monitoring
    FROM {_CAUGHT_STOCKS} JOIN species_alias a ON {_ALIAS_JOIN_CONDITION}"""

BRIDGE_FROM_ALL_CATCHES = f"""
    SELECT area_id, species_id,
        (SELECT min(a.alias_id) FROM species_alias a WHERE {_ALIAS_JOIN_CONDITION}) AS alias_id,
        group_id, 2 AS tier, ({_IS_ON_WATCHLIST})::int AS monitoring
    FROM {_CAUGHT_STOCKS}"""

FLAGGED_BRIDGE = f"""
    SELECT b.* REPLACE (CASE WHEN {_IS_ON_WATCHLIST} THEN 1 ELSE b.monitoring END AS monitoring)
    FROM area_species b LEFT JOIN fishing_area ar USING (area_id)
    LEFT JOIN species s USING (species_id)"""

CITATIONS_WITH_NEW_EDITION = """
    SELECT * REPLACE (CASE WHEN citation_id = 446 THEN 'superseded' ELSE status END AS status)
    FROM citation
    UNION ALL
    SELECT (SELECT max(citation_id) + 1 FROM citation), NULL, 'Species register, revised edition',
        doi, contact, 'https://register.invalid/species', status
    FROM citation WHERE citation_id = 446"""

CORRECTED_CAPTURES = f"""
    SELECT capture_id, species_id, CASE WHEN species_id = 155 THEN 1 ELSE tier END AS tier,
        CASE WHEN species_id IN (159, 170, 172, 174) THEN 'E' ELSE qualifier END AS qualifier,
        CASE WHEN {key("unit")} = 'tonnes' THEN 't' ELSE unit END AS unit
    FROM capture_fact
    EXCEPT SELECT capture_id, species_id, tier, qualifier, unit FROM capture_fact"""

DUPLICATE_SERIES_ROWS = """
    SELECT capture_id,
        min(capture_id) OVER (PARTITION BY area_id, location_id, species_id, alias_id, year,
            quantity, unit, qualifier, index_value, effort, tier, citation_id, citation_group_id
        ) AS kept_id, location_id, year
    FROM capture_fact WHERE location_id IS NOT NULL QUALIFY capture_id <> kept_id"""

ALL_CAPTURES = """
    SELECT capture_id, area_id, location_id, species_id, alias_id, year, quantity, unit, qualifier,
        index_value, effort, tier, citation_id, citation_group_id
    FROM capture_fact"""

SUPERSEDED_ASSESSMENTS = """
    SELECT assessment_id, year,
        max(year) OVER (PARTITION BY area_id, location_id, species_id, tier) AS latest_year
    FROM assessment
    WHERE kind = 'history' AND result_flag = 'current'
        AND area_id IS NOT NULL AND species_id IS NOT NULL
    QUALIFY year < latest_year"""

MERGED_SERIES = f"""
    WITH old AS (
        FROM capture_fact WHERE citation_id = 454
        QUALIFY capture_id = max(capture_id) OVER (PARTITION BY location_id, species_id, year)),
    keyed AS (
        SELECT *,
            (SELECT min(p.location_id) FROM stock_location p
             WHERE {key("p.location_code")} = {key("r.location_code")}) AS location_id,
            (SELECT min(e.species_id) FROM ({LOOKUP_BY_NAME}) e
             WHERE {key("e.scientific_name")} = {key("r.scientific_name")}) AS species_id
        FROM {SERIES_ROWS} r),
    new AS (
        FROM keyed QUALIFY row_number() OVER (
            PARTITION BY location_id, species_id, year ORDER BY sent_at DESC, row_id DESC) = 1),
    merged AS (
        SELECT location_id, species_id, year, coalesce(new.quantity, old.quantity) AS quantity,
            coalesce(new.effort, old.effort) AS effort,
            coalesce(new.index_value, old.index_value) AS index_value,
            old.capture_id, [old.quantity, old.effort, old.index_value] AS before
        FROM old FULL JOIN new USING (location_id, species_id, year))
    SELECT * EXCLUDE (capture_id, before),
        CASE WHEN capture_id IS NULL THEN 'inserted'
            WHEN [quantity, effort, index_value] IS DISTINCT FROM before THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM merged WHERE location_id IS NOT NULL AND species_id IS NOT NULL AND year IS NOT NULL"""

CATCH_KEY = "reporter, species_code, area_code, unit, year"

KEYED_CATCHES = f"""(
    FROM {CAPTURE_ROWS} WHERE reporter IS NOT NULL AND species_code IS NOT NULL
        AND area_code IS NOT NULL AND unit IS NOT NULL AND year IS NOT NULL)"""

CATCH_VERSIONS = f"""
    SELECT {CATCH_KEY}, (row_number() OVER sent)::int AS version, quantity, qualifier,
        sent_at AS valid_from, lead(sent_at) OVER sent AS valid_to
    FROM (FROM {KEYED_CATCHES}
          WINDOW w AS (PARTITION BY {CATCH_KEY} ORDER BY sent_at, row_id)
          QUALIFY row_number() OVER w = 1 OR quantity IS DISTINCT FROM lag(quantity) OVER w
              OR qualifier IS DISTINCT FROM lag(qualifier) OVER w)
    WINDOW sent AS (PARTITION BY {CATCH_KEY} ORDER BY sent_at, row_id)"""

IS_LATEST_VERSION = f"row_number() OVER (PARTITION BY {CATCH_KEY} ORDER BY sent_at DESC, row_id DESC) = 1"

RELEASE_CHANGES = f"""
    WITH today AS (
        SELECT {CATCH_KEY}, coalesce(quantity, 0) AS latest FROM {KEYED_CATCHES}
        QUALIFY {IS_LATEST_VERSION}),
    past AS (
        SELECT {CATCH_KEY}, coalesce(quantity, 0) AS released FROM {KEYED_CATCHES}
        WHERE sent_at <= TIMESTAMP '2024-07-01' QUALIFY {IS_LATEST_VERSION})
    SELECT area_code, unit, year, coalesce(sum(released), 0) AS released_quantity,
        count(*) FILTER (latest <> released) AS revised_catches,
        coalesce(sum(latest - released), 0) AS revised_quantity,
        count(*) FILTER (released IS NULL) AS added_catches,
        coalesce(sum(latest) FILTER (released IS NULL), 0) AS added_quantity,
        sum(latest) AS latest_quantity
    FROM today LEFT JOIN past USING ({CATCH_KEY}) GROUP BY ALL"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in ("scientific_name", "common_name", "group_id", "family")
)

SPECIES_CHANGES = f"""
    SELECT r.code, s.species_id,
        CASE WHEN s.species_id IS NULL THEN 'new' ELSE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS change,
        r.scientific_name, r.common_name, r.group_id, r.family
    FROM (FROM {SPECIES_RECORDS} WHERE code IS NOT NULL QUALIFY row_number() OVER (
              PARTITION BY {key("code")} ORDER BY sent_at DESC, row_id DESC) = 1) r
    LEFT JOIN species s ON {key("s.code")} = {key("r.code")}
    WHERE change <> ''"""

ADOPTED_SPECIES = f"""
    WITH changes AS MATERIALIZED ({SPECIES_CHANGES}),
    applied AS (
        SELECT s.species_id, coalesce(s.code, c.code) AS code, s AS old,
            coalesce(c.scientific_name, s.scientific_name) AS scientific_name,
            coalesce(c.common_name, s.common_name) AS common_name,
            coalesce(c.group_id, s.group_id) AS group_id, coalesce(c.family, s.family) AS family
        FROM species s FULL JOIN changes c ON c.species_id = s.species_id),
    judged AS (
        SELECT *, CASE WHEN species_id IS NULL THEN 'added'
            WHEN (scientific_name, common_name, group_id, family) IS NOT DISTINCT FROM
                (old.scientific_name, old.common_name, old.group_id, old.family) THEN 'unchanged'
            ELSE 'updated' END AS action
        FROM applied)
    SELECT code, scientific_name, common_name, group_id, family,
        CASE WHEN action = 'unchanged' THEN old.citation_id ELSE (
            SELECT max(citation_id) + 1 FROM citation HAVING bool_or(citation_id = 446)
        ) END AS citation_id, action,
        CASE WHEN {key("old.scientific_name")} <> {key("scientific_name")} AND NOT EXISTS (
            FROM species_alias a WHERE a.species_id = j.species_id
                AND {key("a.scientific_name")} = {key("j.old.scientific_name")}
        ) THEN old.scientific_name END AS former_name
    FROM judged j"""

CORRECTED_VALUES = f"""
    SELECT 'capture_fact' AS table_name, capture_id AS row_id, 'species_id' AS column_name,
        species_id::varchar AS old_value, '8140' AS new_value
    FROM capture_fact WHERE species_id IN (20001, 20002, 20003)
    UNION ALL SELECT 'assessment', assessment_id, 'status', status, NULL
    FROM assessment WHERE {key("status")} IN ('unrated', '?')
    UNION ALL SELECT 'assessment', assessment_id, 'citation_id', citation_id::varchar, '450'
    FROM assessment WHERE citation_id BETWEEN 436 AND 439
    UNION ALL SELECT 'assessment', assessment_id, 'result_flag', result_flag, 'superseded'
    FROM assessment
    WHERE citation_id IN (436, 437, 438, 439, 450) AND result_flag IS DISTINCT FROM 'superseded'
    UNION ALL SELECT 'species_alias', alias_id, 'scientific_name', scientific_name, NULL
    FROM species_alias WHERE {key("scientific_name")} = 'na'
    UNION ALL SELECT 'species', species_id, 'citation_id', citation_id::varchar, '447'
    FROM species
    WHERE species_id IN (155, 159, 170, 172, 174) AND citation_id IS DISTINCT FROM 447"""

MAPPED_LABELS = f"""
    SELECT origin, label, coalesce(code, label) AS status, code IS NOT NULL AS mapped,
        count(*) AS row_count
    FROM (SELECT 'stored' AS origin, status AS label FROM assessment
          UNION ALL SELECT 'delivered', status FROM {STATUS_RECORDS})
    LEFT JOIN (VALUES ('underfished', 'U'), ('u', 'U'), ('fully fished', 'F'), ('f', 'F'),
        ('overfished', 'O'), ('o', 'O'), ('f-o', 'F-O'), ('f/o', 'F-O'), ('fo', 'F-O')
    ) known(k, code) ON k = {key("label")}
    GROUP BY ALL"""

_RESULTS = records("results", group_name=3, citation_id=(10, "bigint"))

MISSING_GROUPS_AND_CITATIONS = f"""
    SELECT 'citation' AS table_name, citation_id AS id, 'Placeholder' AS name, 'current' AS status,
        count(*) AS referring_rows
    FROM (SELECT citation_id FROM capture_fact UNION ALL SELECT citation_id FROM assessment
          UNION ALL SELECT citation_id FROM {_RESULTS}
          UNION ALL SELECT citation_id FROM {records("sources", citation_id=(7, "bigint"))})
    ANTI JOIN citation USING (citation_id) WHERE citation_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'species_group', (SELECT coalesce(max(group_id), 0) FROM species_group)
            + row_number() OVER (ORDER BY min(r.group_name)), min(r.group_name), 'current', count(*)
    FROM {_RESULTS} r ANTI JOIN species_group g ON {key("g.group_name")} = {key("r.group_name")}
    WHERE r.group_name IS NOT NULL GROUP BY {key("r.group_name")}"""

MERGED_LOCATIONS = f"""
    WITH sets AS (
        SELECT location_id, min(location_id) OVER same AS kept_id FROM stock_location
        WHERE location_code <> '' WINDOW same AS (PARTITION BY {key("location_code")})
        QUALIFY count(*) OVER same > 1),
    catches AS MATERIALIZED (
        SELECT location_id, location_id > min(location_id) OVER (
            PARTITION BY kept_id, area_id, species_id, year, quantity, citation_id) AS is_double
        FROM (FROM capture_fact UNION ALL BY NAME
              FROM {appended_series_sql("'effort', 'index', 'effort_index'", "IS NOT DISTINCT FROM")})
        JOIN sets USING (location_id))
    SELECT *, (SELECT count(*) FROM catches WHERE location_id = s.location_id) AS catch_rows,
        (SELECT count(*) FROM catches WHERE location_id = s.location_id AND is_double)
            AS dropped_rows,
        (SELECT count(*) FROM assessment WHERE location_id = s.location_id) AS assessment_rows
    FROM sets s"""
