"""Column functions for stock statuses and the ratios they are derived from.

``bbmsy`` and ``ffmsy`` are biomass and fishing pressure relative to their levels at maximum
sustainable yield.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    map_from_arrays,
    octet_length,
    replace,
    try_element_at,
    upper,
    when,
)

from shoalbook.functions.text import as_column, match_key

# Mappings from analysis source labels to status codes, and from status codes to report columns.
STATUS_MAP = {"Underfished": "U", "Fully fished": "F", "Overfished": "O"}
STATUS_ALIASES = {"U": "U", "F": "F", "O": "O", "F-O": "F-O", "F/O": "F-O", "FO": "F-O"}
STATUS_COLUMNS = {"U": "underfished", "F": "fullyfished", "O": "overfished"}

# Credit per letter in a status of one, two or three characters (1, 0.5, 0.3333), scaled by 10,000.
FULL_CREDIT = 10_000
HALF_CREDIT = 5_000
THIRD_CREDIT = 3_333


def status_credit(status: Column | str, letter: str) -> Column:
    """Return the credit assigned to a letter in a status such as ``O``, ``F-O`` or ``U-F-O``.

    Only hyphens are ignored, so ``F/O`` counts as three characters. Credits are integers,
    which makes their sums independent of partitioning.
    """
    upper_status = upper(status)
    length = octet_length(replace(status, lit("-")))
    return (
        when(upper_status == letter, FULL_CREDIT)
        .when(upper_status.contains(letter) & (length == 2), HALF_CREDIT)
        .when(upper_status.contains(letter) & (length == 3), THIRD_CREDIT)
        .otherwise(0)
    )


def status_code(
    label: Column | str, status_map: Mapping[str, str] = STATUS_MAP
) -> Column:
    """Map a label such as ``Fully fished`` to its status code. Unmapped labels are unchanged."""
    if not status_map:
        return as_column(label)
    keys = array(*(match_key(lit(known_label)) for known_label in status_map))
    code_lookup = map_from_arrays(keys, lit(list(status_map.values())))
    return coalesce(try_element_at(code_lookup, match_key(label)), label)


def classify_biomass_status(bbmsy: Column) -> Column:
    """Classify a stock by biomass ratio. It is fully fished within 20% of the target."""
    return when(bbmsy < 0.8, "O").when(bbmsy <= 1.2, "F").when(bbmsy > 1.2, "U")


def quadrant(bbmsy: Column | str, ffmsy: Column | str) -> Column:
    """Return the stock's Kobe plot (biomass vs. pressure) quadrant; null if a ratio is null."""
    meets_biomass_target = as_column(bbmsy) >= 1
    is_overfishing = as_column(ffmsy) > 1
    return (
        when(meets_biomass_target & ~is_overfishing, "healthy")
        .when(meets_biomass_target & is_overfishing, "overfishing")
        .when(~meets_biomass_target & ~is_overfishing, "rebuilding")
        .when(~meets_biomass_target & is_overfishing, "critical")
    )
