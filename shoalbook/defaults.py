"""Well-known IDs and codes in the store, used as default job arguments."""

# Citations that loads assign to their rows, and the source register of the species master list.
AREA_LIST_CITATION = 445
SPECIES_REGISTER_CITATION = 446
CURRENT_STATUS_CITATION = 453
SERIES_CITATION = 454
SPECIES_LIST_CITATION = 556
CAPTURE_CITATION_GROUP = 738

# The next edition of the species register.
EDITION_TEXT = "Species register, revised edition"
EDITION_URL = "https://register.invalid/species"

# The area that supplies local series and status sheets.
LOCAL_AREA_CODE = "31"
LOCAL_AREA_ID = 305

# The master list entry that is excluded from status reports.
EXCLUDED_SPECIES_ID = 8140

# The year range covered by the store (inclusive).
FIRST_YEAR = 1945
LAST_YEAR = 2040

# Units for official catches by weight and for local series.
TONNES = "t"
SERIES_UNIT = "total landings"
