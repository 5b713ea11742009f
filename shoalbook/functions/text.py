"""Column functions for normalizing and comparing input text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    replace,
    translate,
    when,
)

_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    unaccent_map = {"ς": "σ"}
    for letter in map(chr, range(0x80, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if (
            letter.islower()
            and marks
            and all(mark in _COMBINING_MARKS for mark in marks)
        ):
            unaccent_map[letter] = base
    return unaccent_map


_UNACCENT_MAP = _build_unaccent_map()


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def match_key(text: Column | str) -> Column:
    """Lowercase the text and strip accents. Two strings *match* if their keys are equal.

    Spaces and punctuation are significant. Unlike a collation, a plain key still allows hash joins
    and hash aggregation. ASCII text, which is nearly all input, skips the translation table.
    """
    unaccented = translate(
        lower(text),
        "".join(_UNACCENT_MAP) + _COMBINING_MARKS,
        "".join(_UNACCENT_MAP.values()),
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(unaccented)


def match_key_spark_sql(column: str) -> str:
    """Return :func:`match_key` as a Spark SQL expression, for use in persisted definitions."""
    accented = "".join(_UNACCENT_MAP) + _COMBINING_MARKS
    plain = "".join(_UNACCENT_MAP.values())
    return f"translate(lower({column}), '{accented}', '{plain}')"


def matches(text: Column | str, value: str | None) -> Column:
    """Return whether the text equals a literal, ignoring case and accents."""
    return match_key(text) == match_key(lit(value).cast("string"))


def loose_name_key(name: Column | str) -> Column:
    """Return the match key without commas or periods, so ``Delta spp.`` matches ``Delta spp``."""
    return replace(replace(match_key(name), lit(",")), lit("."))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace and ``NA`` are left unchanged."""
    text = as_column(text)
    return when(text != "", text)


def pad_area_code(code: Column | str) -> Column:
    """Restore the leading zero that spreadsheets drop from one-digit codes. Never truncates."""
    code = as_column(code)
    return when(octet_length(code) == 1, concat(lit("0"), code)).otherwise(code)
