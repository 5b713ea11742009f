"""Reference DuckDB SQL for the reports. Tests compare job output against these queries."""

from shoalbook.functions.sql import status_credit_sql

_COUNTED_CATCHES = """(
    SELECT ar.area_code, s.group_id, b.monitoring,
        coalesce(a.common_name, s.common_name) AS common_name,
        coalesce(a.scientific_name, s.scientific_name) AS scientific_name, c.year, c.quantity
    FROM capture_fact c JOIN area_species b USING (area_id, species_id)
    LEFT JOIN fishing_area ar USING (area_id) LEFT JOIN species s USING (species_id)
    LEFT JOIN species_alias a ON a.alias_id = c.alias_id)"""

_MATRIX_ROW_KEY = "area_code, group_id, monitoring, common_name, scientific_name"

MATRIX_CELLS = f"""
    WITH counted AS {_COUNTED_CATCHES},
    blank AS (
        SELECT *, unnest((SELECT list(DISTINCT year) FROM counted)) AS year, 0 AS quantity
        FROM (SELECT DISTINCT {_MATRIX_ROW_KEY} FROM counted))
    SELECT {_MATRIX_ROW_KEY}, year, sum(quantity) AS quantity
    FROM (FROM counted UNION ALL FROM blank) WHERE year IS NOT NULL GROUP BY ALL"""

_YEAR_COLUMNS = ", ".join(
    f"coalesce(sum(quantity) FILTER (year = {year}), 0) AS y{year}"
    for year in range(2014, 2024)
)

MONITORED_MATRIX = f"""
    SELECT {_MATRIX_ROW_KEY}, {_YEAR_COLUMNS} FROM {_COUNTED_CATCHES}
    WHERE area_code = '31' AND monitoring = 1 GROUP BY ALL"""

CAPTURE_EXTRACT = """
    SELECT area_code AS area, year, scientific_name AS stock, quantity AS capture
    FROM capture_fact JOIN area_species USING (area_id, species_id)
    JOIN fishing_area USING (area_id) LEFT JOIN species USING (species_id)
    WHERE area_code = '37' AND monitoring = 1"""

HISTORY_SUMMARY_FILTER = "(species_id <> 8140 AND kind = 'history')"

CURRENT_SUMMARY_FILTER = (
    "(species_id <> 8140 AND (kind = 'current' OR kind = 'history' AND tier = 1))"
)


def share_columns_sql(tier1_adjustment: float = 1, tier2_adjustment: float = 1) -> str:
    """Return the SQL aggregate expressions for a status summary."""
    weight = f"CASE tier WHEN 1 THEN {tier1_adjustment} WHEN 2 THEN {tier2_adjustment} ELSE 0 END"
    share_exprs = (
        f"100 * sum({status_credit_sql(status_code)} * {weight})::double / nullif(count(status), 0) AS {name}"
        for status_code, name in (
            ("U", "underfished"),
            ("F", "fullyfished"),
            ("O", "overfished"),
        )
    )
    return f"{', '.join(share_exprs)}, count(status) AS totals"


STATUS_SUMMARY = f"""
    SELECT '37' AS area_code, {share_columns_sql()} FROM assessment JOIN fishing_area a USING (area_id)
    WHERE a.area_code = '37' AND {HISTORY_SUMMARY_FILTER}"""

CURRENT_STATUS_SUMMARY = f"""
    SELECT '31' AS area_code, {share_columns_sql(1.25, 0.75)}
    FROM assessment JOIN fishing_area a USING (area_id)
    WHERE a.area_code = '31' AND {CURRENT_SUMMARY_FILTER}"""
