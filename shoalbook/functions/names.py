"""Column functions for building and parsing location codes, sheet labels and source names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    trim,
    try_element_at,
    when,
)

from shoalbook.defaults import SERIES_UNIT
from shoalbook.functions.text import as_column, blank_to_null

# Prefix of the species group headings in a status sheet.
HEADING_PREFIX = "ISSCAAP"


def location_code(
    area_code: str, common_name: Column | str, location: Column | str
) -> Column:
    """Build a code such as ``Area31_Red_hake_East_Bank``, or null if any component is null."""
    code = concat(lit(f"Area{area_code}_"), common_name, lit("_"), location)
    return replace(code, lit(" "), lit("_"))


def location_name(
    area_code: str,
    code: Column | str,
    common_name: Column | str,
    tidy: Column | bool = True,
) -> Column:
    """Extract the location name from a location code by removing its area and species.

    If ``tidy`` is true, also remove the ``total landings`` suffix and trim surrounding spaces.
    """
    words = replace(replace(code, lit(f"Area{area_code}")), lit("_"), lit(" "))
    location = replace(words, common_name)
    return when(lit(tidy), trim(replace(location, lit(SERIES_UNIT)))).otherwise(
        location
    )


def is_heading(text: Column | str) -> Column:
    """Return whether a sheet line, or its first field, is a species group heading."""
    return coalesce(as_column(text).startswith(HEADING_PREFIX), lit(False))


def heading_group_id(heading: Column | str) -> Column:
    """Extract the group ID, which is the first number in the heading."""
    return regexp_substr(heading, lit("[0-9]+")).try_cast("bigint")


def extract_common_name(label: Column | str) -> Column:
    """Extract the untrimmed text before the last ``(``, or the whole label if it has none."""
    return blank_to_null(regexp_replace(label, r"\([^(]*+\z", ""))


def extract_scientific_name(label: Column | str) -> Column:
    """Extract the text inside the outermost parentheses. A side without one is not truncated."""
    return blank_to_null(regexp_replace(label, r"\A[^(]*+\(|\)[^)]*+\z", ""))


def extract_source_name(file_name: Column | str) -> Column:
    """Extract a result file's analysis source, which is the name of its parent directory."""
    return try_element_at(split(file_name, "/"), lit(-2))


def extract_source_area_code(source: Column | str) -> Column:
    """Extract the number after a source name's first word: ``37`` in ``2021Area37Deep5``."""
    return regexp_substr(source, lit(r"(?<=\D)\d+"))


def extract_source_group(source: Column | str) -> Column:
    """Extract the word after a source name's second number: ``Deep`` in ``2021Area37Deep5``."""
    return nullif(regexp_extract(source, r"\A\D*+\d++\D++\d++(\D*+)", 1), lit(""))
