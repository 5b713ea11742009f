"""DuckDB equivalents of the column functions, for the reference queries used to test the jobs."""


def key(text: str) -> str:
    """Return SQL that lowercases the text and strips accents."""
    return f"strip_accents(lower({text}))"


def normalized_key_sql(text: str) -> str:
    """Return SQL that lowercases the text and strips accents, commas and periods."""
    return key(f"translate({text}, ',.', '')")


def pad_area_code_sql(code: str) -> str:
    """Return SQL that zero-pads a one-digit area code and converts an empty one to null."""
    return (
        f"(CASE WHEN strlen({code}) = 1 THEN '0' || {code} ELSE nullif({code}, '') END)"
    )


def number(text: str, data_type: str) -> str:
    """Return SQL that parses the text as a number, yielding null if it is invalid."""
    pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == "double"
        else "[0-9]+"
    )
    value = f"TRY_CAST(trim({text}) AS {data_type})"
    is_valid = (
        f"regexp_full_match({text}, ' *[+-]?{pattern} *') AND isfinite({value}::double)"
    )
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def status_credit_sql(letter: str) -> str:
    """Return SQL for the credit (0 to 1) assigned to a letter in the ``status`` column."""
    return f"""(CASE WHEN upper(status) = '{letter}' THEN 1.0
        WHEN contains(upper(status), '{letter}') THEN
            CASE strlen(replace(status, '-', '')) WHEN 2 THEN 0.5 WHEN 3 THEN 0.3333 ELSE 0 END
        ELSE 0 END)"""
