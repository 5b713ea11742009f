"""Schema definitions for the stored tables and delivery tables."""

Schema = dict[str, str]


def schema(column_spec: str) -> Schema:
    """Parse a spec like ``"year int, unit"`` into a name-to-type dict, defaulting to ``string``."""
    entries = (entry.strip().partition(" ") for entry in column_spec.split(","))
    return {name: data_type or "string" for name, _, data_type in entries}


def to_ddl(table_schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in table_schema.items()
    )


_DELIVERY_COLUMNS_DDL = "row_id bigint, file_name, sent_at timestamp_ntz"
_ASSESSMENT_SCHEMA = schema(
    """assessment_id bigint, kind, area_id bigint, location_id bigint, species_id bigint,
    alias_id bigint, group_id bigint, year int, tier int, status, bbmsy double, ffmsy double,
    uncertainty double, result_flag, citation_id bigint, citation_group_id bigint"""
)

SCHEMAS: dict[str, Schema] = {
    "fishing_area": schema(
        "area_id bigint, area_code, area_name, water_type, region, citation_id bigint"
    ),
    "species": schema(
        """species_id bigint, code, scientific_name, common_name, group_id bigint, family,
        citation_id bigint"""
    ),
    "species_alias": schema(
        """alias_id bigint, species_id bigint, code, scientific_name, common_name, area_code,
        group_id bigint, citation_id bigint, updated_at timestamp_ntz"""
    ),
    "species_group": schema(
        "group_id bigint, group_name, short_name, status, override_codes array<string>"
    ),
    "citation": schema(
        "citation_id bigint, citation_group_id bigint, text, doi, contact, url, status"
    ),
    "area_species": schema(
        """area_id bigint, species_id bigint, alias_id bigint, group_id bigint, tier int,
        monitoring int"""
    ),
    "stock_location": schema(
        "location_id bigint, location_name, location_code, common_name, area_id bigint"
    ),
    # The last three columns are delivery metadata. They read as null from files that lack them.
    "capture_fact": schema(
        """capture_id bigint, area_id bigint, location_id bigint, species_id bigint,
        alias_id bigint, year int, quantity double, unit, qualifier, index_value double,
        effort double, tier int, citation_id bigint, citation_group_id bigint,
        file_name, layout, location_code"""
    ),
    "assessment": _ASSESSMENT_SCHEMA,
    "assessment_history": _ASSESSMENT_SCHEMA,
    "assessment_current": _ASSESSMENT_SCHEMA,
    "loaded_files": schema(
        "table_name, layout, file_name, sent_at timestamp_ntz, run_id, streamed boolean"
    ),
    "delivery_log": schema(
        """layout, file_name, sent_at timestamp_ntz, call_no int, delivered_rows bigint,
        stored_rows bigint, no_species_rows bigint, new_locations bigint"""
    ),
    "corrections": schema(
        "position int, table_name, match_column, match_values array<string>, set_column, new_value"
    ),
    "correction_log": schema(
        "table_name, row_id bigint, column_name, old_value, new_value"
    ),
    "status_map": schema("label, status"),
    "species_editions": schema("text, url, citation_id bigint"),
    "merged_locations": schema("location_id bigint, kept_id bigint"),
    "sql_catalog": schema("object_name, object_type, definition, input_dir"),
    "merged_series": schema(
        """location_id bigint, species_id bigint, year int, quantity double, effort double,
        index_value double, action"""
    ),
    "source_catalogue": schema(
        """source, area_code, method, grade, run_year int, tier int, citation_id bigint,
        result_flag, registrations bigint"""
    ),
    "source_results": schema(
        """source, line_no int, stock, scientific_name, variable, year int, mean double, sd double,
        status, area_code, method, grade, run_year int, tier int, citation_id bigint, result_flag,
        source_key bigint"""
    ),
    "passed_observations": schema("location_key, year int, quantity double"),
    "catch_totals": schema(
        """area_id bigint, species_id bigint, unit, year int, row_count bigint, quantity double,
        last_sent_at timestamp_ntz"""
    ),
    "weekly_unmatched": schema(
        "week_start date, feed_rows bigint, no_species_rows bigint, no_area_rows bigint"
    ),
    "source_counts": schema(
        """source, file_name, records bigint, underfished bigint, fullyfished bigint,
        overfished bigint, sent_at timestamp_ntz, row_id bigint"""
    ),
    "latest_catches": schema(
        """reporter, species_code, area_code, unit, year int, quantity double, qualifier,
        sent_at timestamp_ntz, row_id bigint, bucket int"""
    ),
    "capture_feed": schema(
        f"{_DELIVERY_COLUMNS_DDL}, reporter, species_code, area_code, unit, year, quantity, qualifier"
    ),
    "series_feed": schema(
        f"""{_DELIVERY_COLUMNS_DDL}, layout, stock_ref, scientific_name, common_name, year, quantity, effort,
        index_value, location_code"""
    ),
    "file_lines": schema(f"{_DELIVERY_COLUMNS_DDL}, layout, line_no int, line"),
    "damaged_lines": schema(f"{_DELIVERY_COLUMNS_DDL}, layout, line_no int, line"),
}
SCHEMAS |= {f"new_{table}": SCHEMAS[table] for table in ("species_group", "citation")}

STORED_TABLES = (
    "fishing_area",
    "species",
    "species_alias",
    "species_group",
    "citation",
    "area_species",
    "stock_location",
    "capture_fact",
    "assessment",
)
DELIVERY_TABLES = ("capture_feed", "series_feed", "file_lines")

# The integer column used to partition each large table on write.
PARTITION_COLUMNS = {
    "capture_fact": "area_id",
    "assessment_history": "area_id",
    "assessment_current": "area_id",
    "source_results": "source_key",
    "latest_catches": "bucket",
}

DELIVERY_METADATA_COLUMNS = ("file_name", "layout", "location_code")

# The two assessment kinds are updated independently, so each is written to a separate table.
ASSESSMENT_KINDS = {"assessment_history": "history", "assessment_current": "current"}

# Tables with a foreign key to each dimension. The key has the same column name on both sides.
REFERENCING_TABLES = {
    "fishing_area": ("capture_fact", "assessment", "area_species"),
    "species": ("capture_fact", "assessment", "area_species", "species_alias"),
    "stock_location": ("capture_fact", "assessment"),
    "species_alias": ("capture_fact", "assessment", "area_species"),
    "citation": ("capture_fact", "assessment"),
}


def id_column(table: str) -> str:
    """Return the name of a table's surrogate key, which is its first column."""
    return next(iter(SCHEMAS[table]))
