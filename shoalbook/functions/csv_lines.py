"""Column expressions for parsing CSV lines into fields.

A valid field either contains no quotes or is fully quoted with inner quotes doubled. A line with
any other field is malformed (*damaged*). ``from_csv`` is not used because it parses such lines on
a best-effort basis and cannot report a line's field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from shoalbook.functions.numbers import parse_number
from shoalbook.functions.text import blank_to_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT = '[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'


def is_damaged(line: Column) -> Column:
    """Return whether the line has malformed quoting."""
    return line.contains('"') & ~line.rlike(_VALID_LINE)


def split_fields(line: Column, quoted: bool = True) -> Column:
    """Split a well-formed line into fields for :func:`parse_field`.

    If ``quoted`` is false, every comma is treated as a delimiter.
    """
    plain_fields = split(line, ",")
    if not quoted:
        return plain_fields
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(plain_fields)


def parse_field(
    fields: Column, position: int, data_type: str, quoted: bool = True
) -> Column:
    """Parse the field at a zero-based position; return null if missing, empty or unparseable."""
    text = get(fields, position)
    if data_type != "string":
        return parse_number(text, data_type)
    text = blank_to_null(text)
    return replace(text, lit('""'), lit('"')) if quoted else text
