"""DuckDB subqueries that parse the delivery tables, for the reference SQL used in tests."""

from shoalbook.functions.sql import number, pad_area_code_sql

IS_MALFORMED = """(layout <> 'sheet'
    AND NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*'))"""

FIELDS_EXPR = """(CASE WHEN layout = 'sheet' THEN string_split(line, ',') ELSE [
    CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
    FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END)"""

SOURCE_EXPR = "string_split(file_name, '/')[-2]"

CAPTURE_ROWS = f"""(
    SELECT row_id, file_name, sent_at, nullif(reporter, '') AS reporter,
        nullif(species_code, '') AS species_code, {pad_area_code_sql("area_code")} AS area_code,
        nullif(unit, '') AS unit, {number("year", "int")} AS year,
        {number("quantity", "double")} AS quantity, nullif(qualifier, '') AS qualifier
    FROM capture_feed)"""

SERIES_ROWS = f"""(
    SELECT row_id, file_name, sent_at, layout, nullif(stock_ref, '') AS stock_ref,
        nullif(scientific_name, '') AS scientific_name, nullif(common_name, '') AS common_name,
        {number("year", "int")} AS year, {number("quantity", "double")} AS quantity,
        {number("effort", "double")} AS effort, {number("index_value", "double")} AS index_value,
        nullif(location_code, '') AS location_code
    FROM series_feed)"""


def records(layout: str, **field_specs: int | tuple[int, str]) -> str:
    """Build a layout's records subquery. Each spec is a 1-based index or (index, numeric type)."""
    select_list = ", ".join(
        (
            f"nullif(f[{spec}], '') AS {name}"
            if isinstance(spec, int)
            else f"{number(f'f[{spec[0]}]', spec[1])} AS {name}"
        )
        for name, spec in field_specs.items()
    )
    return f"""(
        SELECT row_id, file_name, sent_at, layout, line_no, {select_list}
        FROM (SELECT *, {FIELDS_EXPR} AS f FROM file_lines
              WHERE layout = '{layout}' AND line_no > 1 AND line <> '' AND NOT {IS_MALFORMED}))"""


STATUS_RECORDS = records(
    "status",
    stock=1,
    scientific_name=2,
    variable=3,
    year=(4, "int"),
    mean=(5, "double"),
    sd=(6, "double"),
    status=9,
)
