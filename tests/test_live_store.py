"""Tests for jobs that append to and correct an existing store, using hand-computed cases."""

from pathlib import Path

import pytest

from shoalbook.catalog import open_catalog
from shoalbook.loads import jobs as loads
from shoalbook.plans import jobs as plans
from shoalbook.sources.schemas import STORED_TABLES
from shoalbook.sources.store import Store
from shoalbook.species import jobs as species
from shoalbook.upkeep import jobs as upkeep
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from tests.stopping import stopped_after_writing
from tests.tables import (
    append_parquet_file,
    january_day,
    delivered,
    lines,
    named,
    assign_ids,
    write_tables,
)

SPECIES = named(
    "species_id, code, scientific_name, common_name",
    (1, "AAA", "Alpha prima", "Cod"),
    (2, "BBB", "Beta nova", "Hake"),
    (3, "CCC", "Beta nota", "Sole"),
)
SERIES_SCHEMA = "file_name, layout, scientific_name, year, quantity, location_code"
CORRECTION_SCHEMA = (
    "position, table_name, match_column, match_values, set_column, new_value"
)


@pytest.fixture
def given(spark, tmp_path):
    def write_inputs(**tables):
        dimensions = {
            "species": SPECIES,
            "fishing_area": named("area_id, area_code", (2, "31")),
        }
        return (
            spark,
            write_tables(tmp_path / "in", **dimensions | tables),
            str(tmp_path / "out"),
        )

    return write_inputs


def count_store_writes(job_args) -> int:
    return sum(
        len(Store(*job_args).writes(table))
        for table in (*STORED_TABLES, "assessment_history")
    )


def test_accepted_alias_resolves_on_next_load(given):
    names = ["alpha primo", "Alpha prímo", "Alpha primooo", "Beta noxa", "Alpha prima"]
    feed = [
        ("f", "catch", name, str(year), "1", "x") for year, name in enumerate(names)
    ]
    job_args = given(
        series_feed=delivered(named(SERIES_SCHEMA, *feed)),
        species_alias=named("alias_id, code", (4, "ALIAS-5")),
    )
    accepted = collect_sorted_rows(species.accept_species_aliases(*job_args))
    assert accepted == [(6, 1, "alias-6", "Alpha prímo", "Cod", None, None, 446, 2)]
    review_names = collect_sorted_rows(
        Store(*job_args).read("names_for_review"), "scientific_name"
    )
    assert review_names == [("Alpha primooo",), ("Beta noxa",)]
    assert species.accept_species_aliases(*job_args).isEmpty()
    resolved = collect_sorted_rows(
        loads.import_catch_series(*job_args), "year", "species_id"
    )
    assert resolved == [(0, 1), (1, 1), (2, None), (3, None), (4, 1)]


def test_species_edition_upsert_is_atomic_and_idempotent(given):
    edition = lines(
        "species", ",,aaa,Alpha ultima\n,,BBB,BETA nova\n,,CCC\n7,,DDD,Delta"
    )
    job_args = given(
        file_lines=delivered(edition),
        citation=[{"citation_id": 446, "status": "current"}],
    )
    with stopped_after_writing("species"):
        upkeep.adopt_species_edition(*job_args)
    assert count_store_writes(job_args) == 0

    assert collect_sorted_rows(
        upkeep.adopt_species_edition(*job_args).drop("family")
    ) == [
        (1, "AAA", "Alpha ultima", "Cod", None, 447, "updated", "Alpha prima"),
        (2, "BBB", "BETA nova", "Hake", None, 447, "updated", None),
        (3, "CCC", "Beta nota", "Sole", None, None, "unchanged", None),
        (4, "DDD", "Delta", None, 7, 447, "added", None),
    ]
    names_df = species.species_lookup_by_name(*job_args).filter("species_id = 1")
    assert collect_sorted_rows(names_df, "scientific_name") == [
        ("Alpha prima",),
        ("Alpha ultima",),
    ]
    assert set(
        collect_sorted_rows(upkeep.adopt_species_edition(*job_args), "action")
    ) == {("unchanged",)}
    assert count_store_writes(job_args) == 3


def test_corrections_apply_in_order_and_can_move_rows_between_partitions(given):
    catches = named(
        "capture_id, area_id, unit", (1, 4, "Tonnés"), (2, 5, "t"), (3, 6, None)
    )
    corrections = [(2, "capture_fact", "unit", ["kg"], "area_id", "5")]
    corrections += [(1, "capture_fact", "unit", ["tonnes", None], "unit", "kg")]
    job_args = given(
        capture_fact=catches, corrections=named(CORRECTION_SCHEMA, *corrections)
    )
    assert collect_sorted_rows(upkeep.apply_correction_list(*job_args)) == [
        ("capture_fact", 1, "area_id", "4", "5"),
        ("capture_fact", 1, "unit", "Tonnés", "kg"),
    ]
    assert collect_sorted_rows(Store(*job_args).read("capture_fact"), "area_id") == [
        (5,),
        (5,),
        (6,),
    ]
    assert list(Store(*job_args).partitions("capture_fact")) == [5]


@pytest.mark.parametrize(
    "unfit",
    [
        ("fish", "year", ["1"], "year", "2"),
        ("capture_fact", "yaer", ["1"], "year", "2"),
        ("capture_fact", "year", ["1"], "year", "1998/99"),
        ("capture_fact", "year", ["9999999999"], "year", "2"),
    ],
)
def test_invalid_correction_is_rejected_before_any_write(given, unfit):
    corrections = [(1, "species", "code", ["AAA"], "family", "Cods"), (2, *unfit)]
    job_args = given(corrections=named(CORRECTION_SCHEMA, *corrections))
    with pytest.raises(ValueError, match="Correction 2"):
        upkeep.apply_correction_list(*job_args)
    assert not Path(job_args[2]).exists()


def test_status_map_applies_to_stored_rows_and_later_loads(given):
    job_args = given(
        assessment=named(
            "assessment_id, kind, status", (1, "history", "f/o"), (2, "current", "?")
        ),
        file_lines=delivered(lines("status", ",,,,,,,,FO", "2021Area31Deep/s.csv")),
    )
    assert collect_sorted_rows(upkeep.apply_status_map(*job_args)) == [
        ("delivered", "FO", "F-O", True, 1),
        ("stored", "?", "?", False, 1),
        ("stored", "f/o", "F-O", True, 1),
    ]
    loads.import_current_status(*job_args)
    assert collect_sorted_rows(Store(*job_args).read("assessment"), "status") == [
        ("F-O",),
        ("F-O",),
    ]
    append_parquet_file(
        job_args[1],
        "status_map",
        "new",
        named("label, status", ("épuisé", "O"), ("EPUISE", "F")),
    )
    with pytest.raises(ValueError, match="exactly one code"):
        upkeep.apply_status_map(*job_args)


def test_supplied_rows_take_precedence_over_placeholders(given):
    job_args = given(
        file_lines=delivered(
            lines("results", ",,eels,,,,,,,8\n,,Eels,,,,,,,9\n,,Crabs")
        ),
        new_citation=named("citation_id, text", (9, "Yearbook")),
        new_species_group=named("group_id, group_name", (40, "CRABS")),
    )
    assert collect_sorted_rows(upkeep.add_missing_groups_and_citations(*job_args)) == [
        ("citation", 8, "Placeholder", "current", 1),
        ("citation", 9, "Yearbook", None, 1),
        ("species_group", 40, "CRABS", None, 1),
        ("species_group", 41, "Eels", "current", 2),
    ]
    assert upkeep.add_missing_groups_and_citations(*job_args).isEmpty()
    append_parquet_file(
        job_args[1], "new_citation", "more", named("citation_id, text", (8, "Another"))
    )
    with pytest.raises(ValueError, match="repeats the id 8"):
        upkeep.add_missing_groups_and_citations(*job_args)


def test_location_merge_drops_only_rows_duplicated_under_lower_id(given):
    catches = [
        (1, 2000),
        (1, 2000),
        (2, 2000),
        (2, 2001),
        (2, 2001),
        (3, 2000),
        (None, 2000),
    ]
    job_args = given(
        stock_location=named(
            "location_id, location_code", *enumerate(["Bay", "BÄY", "", ""], 1)
        ),
        capture_fact=assign_ids("capture_id", named("location_id, year", *catches)),
        assessment=named(
            "assessment_id, kind, location_id", (1, "history", 2), (2, "current", 2)
        ),
    )
    summary_df = upkeep.merge_duplicate_locations(*job_args, load_series=False)
    assert collect_sorted_rows(summary_df) == [(1, 1, 2, 0, 0), (2, 1, 3, 1, 2)]
    store = Store(*job_args)
    expected_catches = [(1, 2000), (1, 2000), (1, 2001), (1, 2001), *catches[5:]]
    assert (
        collect_sorted_rows(store.read("capture_fact"), "location_id", "year")
        == expected_catches
    )
    assert collect_sorted_rows(store.read("assessment"), "location_id") == [(1,), (1,)]
    assert upkeep.merge_duplicate_locations(*job_args, load_series=False).isEmpty()
    assert collect_sorted_rows(store.read("merged_locations")) == [(2, 1)]


def test_batch_load_of_named_files_matches_sequential_loads(given):
    series = named(
        SERIES_SCHEMA,
        *[("z", "catch", "Alpha prima", "2000", "1", "bay")] * 2,
        ("y", "effort", "Alpha prima", "2000", "1", "BAY"),
        ("y", "effort", "Unknown", "2000", "1", "cape"),
        ("x", "index", "Unknown", "2000", "1", "Cape"),
    )
    job_args = given(
        series_feed=delivered(series),
        capture_feed=delivered(
            [{"species_code": "AAA"}, {"sent_at": january_day(2)}], "c"
        ),
        file_lines=delivered(lines("results", '31\n"damaged', "r")),
    )
    with pytest.raises(FileNotFoundError, match="missing"):
        plans.load_named_deliveries(*job_args, file_names=["x", "missing"])
    assert plans.load_named_deliveries(*job_args, file_names=["x"]).count() == 1
    assert collect_sorted_rows(
        plans.load_named_deliveries(*job_args, file_names=[*"crxyz"])
    ) == [
        ("capture", "c", january_day(1), 2, 1, 1, 0, 0),
        ("capture", "c", january_day(2), 2, 1, 1, 1, 0),
        ("catch", "z", january_day(1), 2, 2, 2, 0, 1),
        ("effort", "y", january_day(1), 2, 2, 1, 1, 0),
        ("index", "x", january_day(1), 1, 1, 1, 1, 1),
        ("results", "r", january_day(1), 2, 1, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        Store(*job_args).read("stock_location"), "location_code"
    ) == [("Cape",), ("bay",)]
    assert loads.import_captures(*job_args, new_files_only=True).isEmpty()
    assert Store(*job_args).read("capture_fact").count() == 6


def test_series_refresh_recovers_from_failure_on_rerun(given):
    feed = [
        ("f", "catch", "Alpha prima", str(2000 + offset), "5", "bay")
        for offset in range(3)
    ]
    existing_record = {"location_id": 7, "species_id": 2, "year": 1999}
    job_args = given(
        series_feed=delivered(named(SERIES_SCHEMA, *feed)),
        capture_fact=assign_ids(
            "capture_id", [existing_record], quantity=1.0, effort=2.0
        ),
        assessment=assign_ids(
            "assessment_id", [existing_record], kind="history", bbmsy=0.5
        ),
    )
    with stopped_after_writing("assessment_history"):
        plans.refresh_series_assessments(*job_args)
    existing_row, *new_rows = collect_sorted_rows(
        plans.refresh_series_assessments(*job_args)
    )
    assert existing_row == (7, None, 2, 1999, 1.0, 1, 1, None, None, 0.5, None)
    assert [row[:7] for row in new_rows] == [
        (None, "bay", 1, 2000 + n, 5.0, 3, 0) for n in range(3)
    ]
    assessment_df = Store(*job_args).read("assessment").select("location_id", "bbmsy")
    assert_same_rows(assessment_df, [(7, 0.5), *((8, row[7]) for row in new_rows)])
