"""DuckDB reference queries for the species jobs. Tests compare job output against them."""

from shoalbook.functions.sql import key
from shoalbook.sources.sql import SERIES_ROWS


def _lookup_entries_sql(restored_by: str) -> str:
    return f"""(
        SELECT s.species_id, a.alias_id, s.group_id, coalesce(a.code, s.code) AS code,
            coalesce(a.scientific_name, s.scientific_name) AS scientific_name
        FROM species_alias a JOIN species s USING (species_id)
        UNION ALL
        SELECT species_id, NULL, group_id, code, scientific_name FROM species s
        WHERE NOT EXISTS (FROM species_alias a WHERE a.species_id = s.species_id)
            OR EXISTS (FROM species_alias a WHERE a.species_id = s.species_id
                AND {key(f"a.{restored_by}")} <> {key(f"s.{restored_by}")}))"""


def _connected_components_sql(node_keys_sql: str) -> str:
    """Build the CTEs ``holders (node, k)`` and ``roots (node, root)`` by transitive closure."""
    return f"""
        WITH RECURSIVE holders AS ({node_keys_sql}),
        spokes AS (SELECT node, min(node) OVER (PARTITION BY k) AS hub
                   FROM holders WHERE k IS NOT NULL),
        links AS (SELECT node AS a, hub AS b FROM spokes UNION SELECT hub, node FROM spokes),
        reach(node, other) AS (
            SELECT DISTINCT node, node FROM holders
            UNION SELECT b, other FROM reach JOIN links ON a = node WHERE other < b),
        roots AS (SELECT node, min(other) AS root FROM reach GROUP BY node)"""


LOOKUP_BY_CODE = f"SELECT species_id, alias_id, code FROM {_lookup_entries_sql('code')}"

LOOKUP_BY_NAME = (
    f"SELECT species_id, alias_id, scientific_name FROM {_lookup_entries_sql('code')}"
)

LOOKUP_BY_GROUP = f"""
    SELECT species_id, alias_id, group_id, scientific_name FROM {_lookup_entries_sql("scientific_name")}"""

LOOKUP_WITH_OVERRIDES = f"""
    SELECT e.species_id, e.alias_id, coalesce(g.group_id, e.group_id) AS group_id, e.scientific_name
    FROM ({LOOKUP_BY_GROUP}) e JOIN species s USING (species_id)
    LEFT JOIN species_group g ON list_contains(g.override_codes, s.code)"""

SPECIES_DICTIONARY = """
    SELECT species_id, alias_id, group_id, code, scientific_name, common_name FROM species_alias
    UNION ALL SELECT species_id, NULL, group_id, code, scientific_name, common_name FROM species"""

REGIONAL_VIEW = f"""
    SELECT species_id, a.alias_id, coalesce(a.scientific_name, s.scientific_name) AS species_name,
        coalesce(a.common_name, s.common_name) AS common_name, coalesce(a.code, s.code) AS code
    FROM species s LEFT JOIN species_alias a USING (species_id)
    UNION ALL
    SELECT DISTINCT species_id, NULL, s.scientific_name, a.common_name, a.code
    FROM species s JOIN species_alias a USING (species_id)
    WHERE {key("a.code")} <> {key("s.code")}"""

SUGGESTED_MATCHES = f"""
    WITH misspelt AS (
        SELECT DISTINCT scientific_name FROM {SERIES_ROWS} r
        WHERE scientific_name IS NOT NULL AND NOT EXISTS (
            FROM ({SPECIES_DICTIONARY}) d WHERE {key("d.scientific_name")} = {key("r.scientific_name")})),
    wanted AS MATERIALIZED (SELECT *, {key("scientific_name")} AS k FROM misspelt),
    known AS MATERIALIZED (SELECT *, {key("scientific_name")} AS k FROM ({LOOKUP_BY_GROUP})),
    near AS (
        SELECT w.scientific_name, e.species_id, e.scientific_name AS suggested_name,
            levenshtein(w.k, e.k)::int AS distance
        FROM wanted w JOIN known e ON length(e.k) BETWEEN length(w.k) - 2 AND length(w.k) + 2
        WHERE distance <= 2
        QUALIFY row_number() OVER (
            PARTITION BY w.scientific_name ORDER BY distance, species_id, suggested_name) = 1)
    SELECT * FROM misspelt LEFT JOIN near USING (scientific_name)"""

_SPECIES_MATCH_KEYS = f"""
    WITH listed AS (FROM ({SPECIES_DICTIONARY}) SEMI JOIN species USING (species_id))
    SELECT species_id AS node, 'c' || {key("nullif(code, '')")} AS k FROM listed
    UNION
    SELECT species_id, 'n' || nullif({key("nullif(scientific_name, '')")}, 'na') FROM listed"""

SYNONYM_CLUSTERS = f"""
    {_connected_components_sql(_SPECIES_MATCH_KEYS)}
    SELECT node AS species_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
    FROM roots"""

_LOCATION_USAGE_COUNTS = f"""
    SELECT stock_ref AS node, {key("location_code")} AS k, count(*) AS n
    FROM {SERIES_ROWS} WHERE stock_ref IS NOT NULL GROUP BY ALL"""

STOCK_IDENTITIES = f"""
    {_connected_components_sql(_LOCATION_USAGE_COUNTS)}
    SELECT node AS stock_ref, root AS stock_key, count(*) OVER (PARTITION BY root) AS ref_count,
        (sum(sum(n)) OVER (PARTITION BY root))::bigint AS feed_rows
    FROM roots JOIN holders USING (node) GROUP BY node, root"""

ACCEPTED_ALIASES = f"""
    WITH known AS MATERIALIZED (SELECT *, {key("scientific_name")} AS k FROM ({LOOKUP_BY_GROUP})),
    winners AS MATERIALIZED (
        SELECT *, {key("scientific_name")} AS k FROM ({SUGGESTED_MATCHES}) WHERE distance <= 2),
    accepted AS (
        SELECT k, species_id, min(scientific_name) AS scientific_name
        FROM winners w ANTI JOIN known e ON length(e.k) BETWEEN length(w.k) - 2 AND length(w.k) + 2
            AND e.species_id <> w.species_id AND levenshtein(w.k, e.k) = w.distance
        GROUP BY ALL)
    SELECT species_id, a.scientific_name, common_name, NULL::varchar AS area_code, group_id,
        446::bigint AS citation_id,
        (SELECT count(*) FROM {SERIES_ROWS} r WHERE {key("r.scientific_name")} = a.k) AS feed_rows
    FROM accepted a JOIN species USING (species_id)"""
