"""Schemas of the delivered file layouts. Fields are mapped by position; headers are skipped."""

from shoalbook.sources.schemas import Schema, schema

_LANGUAGE_CODES = ("fr", "es", "ar", "cn", "ru")


def _with_translated_fields(*field_names: str) -> str:
    return ", ".join(
        field
        for name in field_names
        for field in (name, *(f"{name}_{lang}" for lang in _LANGUAGE_CODES))
    )


def _series_schema(*measures: str) -> Schema:
    measures_ddl = "".join(f"{measure} double, " for measure in ("quantity", *measures))
    return schema(
        f"stock_ref, scientific_name, common_name, year int, {measures_ddl}location_code"
    )


CAPTURE = "capture"
CAPTURE_LAYOUT = schema(
    "reporter, species_code, area_code, unit, year int, quantity double, qualifier"
)

SERIES_LAYOUTS = {
    "catch": _series_schema(),
    "effort": _series_schema("effort"),
    "index": _series_schema("index_value"),
    "effort_index": _series_schema("effort", "index_value"),
}

LINE_LAYOUTS = {
    "areas": schema(
        f"area_code, {_with_translated_fields('area_name', 'ocean', 'water_type', 'region')}"
    ),
    "species": schema(
        f"""group_id bigint, taxon_code, code, scientific_name, {_with_translated_fields("common_name")},
        author, family, taxon_order, flag"""
    ),
    "watchlist": schema("area_code, scientific_name"),
    "results": schema(
        """area_code, tier int, group_name, scientific_name, status, ffmsy double, bbmsy double,
        uncertainty double, year int, citation_id bigint"""
    ),
    "status": schema(
        "stock, scientific_name, variable, year int, mean double, sd double, lower, upper, status"
    ),
    "sources": schema(
        "source, area_code, method, grade, run_year int, tier int, citation_id bigint, result_flag"
    ),
    "sheet": schema(
        "label, place, location_id bigint, status, assessed int, citation_group_id bigint, year int"
    ),
    # These fields are followed by one catch column per year in the file's header.
    "matrix": schema("area_code, group_id, monitoring, common_name, scientific_name"),
}

UNQUOTED_LAYOUTS = ("sheet",)
OPEN_ENDED_LAYOUTS = ("matrix",)
