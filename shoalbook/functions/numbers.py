"""Numeric parsing and arithmetic helpers shared by several reports."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    pmod,
    try_divide,
    try_subtract,
    when,
)

from shoalbook.functions.text import as_column

NUMBER_TYPES = ("int", "bigint", "double")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DOUBLE_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse text as an ``int``, ``bigint`` or finite ``double``, returning null if it is invalid.

    A cast alone is too lenient: it accepts ``NaN``, ``Inf``, ``1d`` and hexadecimal floats.
    """
    text = as_column(text)
    if data_type != "double":
        return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    value = when(text.rlike(_DOUBLE_PATTERN), text).try_cast(data_type)
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN. Unlike
    # a comparison, it references the value only once, so the text is parsed only once.
    return nanvl(value % math.inf, lit(None))


def decade(year: Column | str) -> Column:
    """Round the year down to a multiple of ten."""
    return try_subtract(year, pmod(year, lit(10)))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def share_of_group_total(value: Column | str, *group_cols: str) -> Column:
    """Return each row's share of its group's sum, or null if the sum is 0. For aggregated rows."""
    return try_divide(value, F.sum(value).over(Window.partitionBy(*group_cols)))


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value between ``-limit`` and ``limit``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
