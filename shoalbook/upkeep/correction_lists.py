"""Manual corrections configured through the optional ``corrections`` input table.

Corrections are applied in ``position`` order. Each sets ``set_column`` to ``new_value`` in the rows
of ``table_name`` whose ``match_column`` is in ``match_values``. All values are given as strings.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from shoalbook.operators.rows import collect_config_rows
from shoalbook.sources.schemas import SCHEMAS, STORED_TABLES, id_column
from shoalbook.upkeep.corrections import Correction

# Default corrections, used when the store has no corrections table.
APPROVED_CORRECTIONS = {
    "capture_fact": [
        Correction("species_id", [20001, 20002, 20003], {"species_id": 8140})
    ],
    "assessment": [
        Correction("status", ["Unrated", "?"], {"status": None}),
        Correction("citation_id", [436, 437, 438, 439], {"citation_id": 450}),
        Correction("citation_id", [450], {"result_flag": "superseded"}),
    ],
    "species_alias": [Correction("scientific_name", ["NA"], {"scientific_name": None})],
    "species": [
        Correction("species_id", [155, 159, 170, 172, 174], {"citation_id": 447})
    ],
}

_NUMERIC_TYPES = {
    "int": (int, 2**31),
    "bigint": (int, 2**63),
    "double": (float, math.inf),
}


def read_corrections(corrections_df: DataFrame) -> dict[str, list[Correction]]:
    """Parse corrections into an ordered list per table. Raise ``ValueError`` on the first invalid one."""
    corrections_by_table = defaultdict(list)
    for row in collect_config_rows(
        corrections_df.orderBy(*corrections_df.columns), "corrections"
    ):
        table = row.table_name
        try:
            if table not in STORED_TABLES:
                raise ValueError(f"there is no stored table {table!r}")
            if not row.match_values:
                raise ValueError("it selects no rows")
            if (table, row.set_column) == ("assessment", "kind"):
                raise ValueError("an assessment cannot change its kind")
            match_values = [
                _parse_value(table, row.match_column, text) for text in row.match_values
            ]
            new_value = _parse_value(table, row.set_column, row.new_value)
        except ValueError as error:
            raise ValueError(
                f"Correction {row.position} is refused: {error}."
            ) from error
        corrections_by_table[table].append(
            Correction(row.match_column, match_values, {row.set_column: new_value})
        )
    return corrections_by_table


def diff_corrected_values(table: str, corrected_df: DataFrame) -> DataFrame:
    """Return one row per changed value, with the old and new values cast to strings."""
    diff_exprs = (
        f"""named_struct('column_name', '{name}', 'old_value', string(before.{name}),
            'new_value', string({name}))"""
        for name in corrected_df.select("before.*").columns
    )
    return (
        corrected_df.filter("changed")
        .select(
            lit(table).alias("table_name"),
            col(id_column(table)).alias("row_id"),
            inline(array(*map(expr, diff_exprs))),
        )
        .filter("NOT old_value <=> new_value")
    )


def _parse_value(table: str, column: str, text: str | None) -> str | int | float | None:
    data_type = SCHEMAS[table].get(column)
    if data_type != "string" and data_type not in _NUMERIC_TYPES:
        raise ValueError(f"{table} has no text or number column {column!r}")
    if text is None or data_type == "string":
        return text
    parse, bound = _NUMERIC_TYPES[data_type]
    if not abs(parse(text)) < bound:
        raise ValueError(f"{text!r} is no {data_type}")
    return parse(text)
