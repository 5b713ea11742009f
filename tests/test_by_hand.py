"""Tests every analysis and audit job on a small store against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoalbook.analysis import jobs as analysis
from shoalbook.audits import jobs as audits
from shoalbook.cli import discover_jobs
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import delivered, lines, named, assign_ids, write_tables

OFFICIAL_CATCHES = named(
    "area_id, species_id, year, quantity, unit, qualifier, citation_group_id",
    (1, 1, 2019, 10.0, "t", None, 70),
    (1, 1, 2020, 15.0, "t", "E", 70),
    (1, 1, 2020, 15.0, "t", None, None),
    (1, 2, 2020, 10.0, "t", None, None),
    (1, 9, 2020, 500.0, "no", None, None),
)
# A single series: 2016 was revised, 2017 is missing, and 2020 is an outlier (off by 1000x).
# The abundance index doubles every year.
LOCAL_SERIES = named(
    "year, quantity, effort, index_value",
    (2016, 99.0, 1.0, 99.0),
    (2016, 2.0, 1.0, 1.0),
    (2018, 4.0, 1.0, 4.0),
    (2019, 3.0, None, 8.0),
    (2020, 3000.0, 0.0, None),
)
STATUS_FILE = "status/2021Area04Deep/s.csv"
STORE_TABLES = {
    "fishing_area": named("area_id, area_code, region", (1, "04", "North")),
    "species": named(
        "species_id, code, scientific_name, common_name, group_id",
        (1, "AAA", "Alpha", "Cod", 32),
        (2, "BBB", "Beta", "Hake", 35),
    ),
    "species_alias": named(
        "alias_id, species_id, code, scientific_name",
        (10, 2, "BBB", "Beta vetus"),
        (11, 2, "bbb", "Beta nova"),
        (12, None, "ZZZ", "Orphanus"),
    ),
    "species_group": named(
        "group_id, group_name, short_name", (32, "Deep fishes", "Deep")
    ),
    "citation": named(
        "citation_id, citation_group_id, status", (5, 70, "current"), (6, None, None)
    ),
    "area_species": named("area_id, species_id, monitoring", (1, 1, 1), (1, 1, 0)),
    "stock_location": named("location_id, location_code", (1, "Bay"), (2, "BAY")),
    "capture_fact": assign_ids(
        "capture_id",
        OFFICIAL_CATCHES
        + [
            row | {"area_id": 1, "species_id": 1, "location_id": 2}
            for row in LOCAL_SERIES
        ],
    ),
    "assessment": assign_ids(
        "assessment_id",
        named(
            "location_id, year, tier, status, citation_id",
            (2, 2018, 1, "U", 5),
            (2, 2018, 2, "f", 99),
            (2, 2020, 2, "O", 99),
            (None, 2020, 1, "F-O", None),
        ),
        kind="history",
        area_id=1,
        species_id=1,
    ),
    "capture_feed": delivered(
        named(
            "reporter, species_code, area_code, unit, year, quantity",
            *[("x", "BBB", "4", "t", "2019", "2")] * 2,
            ("y", "ZZZ", "04", "t", "2020", "2"),
            ("y", "AAA ", "99", "t", "2020/21", "n/a"),
        )
    ),
    "series_feed": delivered(
        named(
            "layout, scientific_name",
            *[("catch", "beta")] * 2,
            ("index", "Alfa"),
            ("index", ""),
        )
    ),
    "file_lines": delivered(
        [
            *lines(
                "results",
                '4,1,Deep fishes,Beta,U,,,,,5\n4,one,Deep fishes,Alpha.,,,,,,\n"4',
            ),
            *lines(
                "status",
                "s,Alpha,bbmsy,2020,1.5,,,,U\ns,Alpha,ffmsy,2020,2,,,,U",
                STATUS_FILE,
            ),
            *lines("sources", "2021Area04Deep,4,m,high,2021,2,5,current\nSilent,4"),
            *lines(
                "sheet", "ISSCAAP 32\nCod,Bay,,,,,\nEel (Anguilla),Bay,,,,,\n,Cape,,,,,"
            ),
            *lines("watchlist", "04,Alpha\n4,Alpha\n04,Beta\n04,Beta nova"),
            {
                "layout": "matrix",
                "file_name": "m",
                "line_no": 1,
                "line": ",,,,,2019,1999",
            },
            {
                "layout": "matrix",
                "file_name": "m",
                "line_no": 2,
                "line": "4,,,,alpha,13,7",
            },
        ]
    ),
}
JOB_OPTIONS = {
    "fit_abundance_trends": {"min_points": 3},
    "flag_catch_outliers": {"min_points": 4},
}
EXPECTED = {
    "catch_rollup": [
        ("area_group", 2019, 1, 32, 10.0, 1, 1),
        ("area", 2019, 1, None, 10.0, 1, 1),
        ("group", 2019, None, 32, 10.0, 1, 1),
        ("all", 2019, None, None, 10.0, 1, 1),
        ("area_group", 2020, 1, 32, 30.0, 2, 1),
        ("area_group", 2020, 1, 35, 10.0, 1, 1),
        ("area", 2020, 1, None, 40.0, 3, 2),
        ("group", 2020, None, 32, 30.0, 2, 1),
        ("group", 2020, None, 35, 10.0, 1, 1),
        ("all", 2020, None, None, 40.0, 3, 2),
    ],
    "top_species_by_area": [
        (1, 2010, 1, 1, "Alpha", 10.0, 1.0),
        (1, 2020, 1, 1, "Alpha", 30.0, 0.75),
        (1, 2020, 2, 2, "Beta", 10.0, 0.25),
    ],
    "largest_unassessed_stocks": [(1, 1, 2, "Beta", 10.0)],
    "monitoring_coverage": [
        (1, 2019, 10.0, 1.0, 0.0, 1),
        (1, 2020, 40.0, 0.75, 0.375, 1),
    ],
    "catch_trends": [
        (1, 1, 2019, 10.0, None, 10.0, 10.0, 1.0),
        (1, 1, 2020, 30.0, 3.0, 20.0, 30.0, 1.0),
        (1, 2, 2020, 10.0, None, 10.0, 10.0, 1.0),
    ],
    "compare_catch_sources": [
        (1, 1, 2016, None, 2.0, 1, None),
        (1, 1, 2018, None, 4.0, 1, None),
        (1, 1, 2019, 10.0, 3.0, 1, 0.3),
        (1, 1, 2020, 30.0, 3000.0, 1, 100.0),
        (1, 2, 2020, 10.0, None, 0, None),
    ],
    "catch_per_effort": [(2, 1, 2016, 2.0, 2 / 3, 0.4), (2, 1, 2018, 4.0, 4 / 3, 1.6)],
    "fill_series_gaps": [
        (2, 1, 2016, 2.0, False),
        (2, 1, 2017, 3.0, True),
        (2, 1, 2018, 4.0, False),
        (2, 1, 2019, 3.0, False),
        (2, 1, 2020, 3000.0, False),
    ],
    "fit_abundance_trends": [(2, 1, 3, 2016, 2019, 2.0, 8.0)],
    "flag_catch_outliers": [(10, 2, 1, 2020, 3000.0, 3.0, 1000.0)],
    "status_shares_by_area_year": [
        (1, 2018, 50.0, 50.0, 0.0, 2),
        (1, 2020, 0.0, 25.0, 75.0, 2),
    ],
    "latest_status_rollup": [
        ("area", "North", "04", 1, 0, 0, 1, 0.0),
        ("region", "North", None, 1, 0, 0, 1, 0.0),
        ("all", None, None, 1, 0, 0, 1, 0.0),
    ],
    "status_transitions": [(1, "F", "O", 1, 2.0, 1.0)],
    "tier_agreement": [(1, "U", "F", 1, 0.0)],
    "catch_by_known_status": [
        (2016, "unrated", 1, 2.0, 1.0),
        (2018, "F", 1, 4.0, 1.0),
        (2019, "F", 1, 3.0, 1.0),
        (2020, "O", 1, 3000.0, 1.0),
    ],
    "pair_status_ratios": [(STATUS_FILE, "s", 2020, 1.5, 2.0, "overfishing")],
    "best_graded_status": [
        ("04", "Alpha", "2021Area04Deep", "high", 2020, "U", 1.5, 1, 1.5, 1.5)
    ],
    "approx_catch_quantiles": [("04", "t", 3, 2.0, 2.0, 2.0)],
    "approx_distinct_reporters": [
        ("04", 2010, 2, 1),
        ("04", 2020, 1, 1),
        ("04", None, 3, 2),
    ],
    "approx_frequent_codes": [("BBB", "04", 2), ("ZZZ", "04", 1), ("AAA ", "99", 1)],
    "audit_capture_codes": [("AAA ", "unknown", 1), ("ZZZ", "orphan_alias", 1)],
    "audit_ambiguous_codes": [("BBB", 2, 1, 2, 2)],
    "audit_series_names": [("Alfa", "unknown", 1), (None, "unknown", 1)],
    "audit_hidden_names": [(2, "Beta", 2, 1)],
    "audit_sheet_labels": [("Anguilla", "unknown", 2)],
    "audit_sheet_names": [
        ("Anguilla", "Eel ", "unknown", 2),
        ("Cod", "Cod", "unknown", 1),
    ],
    "audit_assessment_names": [(2, "results", "Beta", "Deep fishes", True)],
    "audit_watchlists": [
        ("4", "Alpha", "unpadded_area", 1),
        ("04", "Beta", "not_in_bridge", 1),
        ("04", "Beta nova", "alias_name", 1),
    ],
    "audit_sources": [
        ("2021Area04Deep", 1, True, "04", "Deep", True, True),
        ("Silent", 0, True, None, None, False, False),
    ],
    "audit_duplicate_locations": [(2, "bay", 1, 5, 3)],
    "profile_capture_files": [("first.csv", 4, "04,99", 1, 1, 1, 2019, 2020, 1)],
    "validate_delivered_files": [
        ("results", 3, "results", "bad_number", 10),
        ("results", 4, "results", "damaged", None),
        ("sources", 3, "sources", "too_few_fields", 2),
    ],
    "audit_stored_references": [
        ("capture_fact", "area_id", 0, 0, 0),
        ("capture_fact", "location_id", 5, 0, 0),
        ("capture_fact", "species_id", 0, 1, 1),
        ("capture_fact", "alias_id", 10, 0, 0),
        ("capture_fact", "citation_id", 10, 0, 0),
        ("assessment", "area_id", 0, 0, 0),
        ("assessment", "location_id", 1, 0, 0),
        ("assessment", "species_id", 0, 0, 0),
        ("assessment", "alias_id", 4, 0, 0),
        ("assessment", "citation_id", 1, 2, 1),
    ],
    "audit_bridge_coverage": [(1, 10, 2, 8, 3658.0, 510.0, 6296.0)],
    "provenance_report": [
        (5, "current", 2, 1, 2018, 2020),
        (6, None, 0, 0, None, None),
    ],
    "compare_published_matrix": [
        ("m", 2, 6, "04", "alpha", 2019, 13.0, 26.0, 0.5),
        ("m", 2, 7, "04", "alpha", 1999, 7.0, None, None),
    ],
}
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ in (analysis.__name__, audits.__name__)
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **STORE_TABLES)

    def run_job(name):
        return collect_sorted_rows(
            JOBS[name](spark, input_dir, **JOB_OPTIONS.get(name, {}))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
