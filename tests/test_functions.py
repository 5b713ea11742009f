"""Tests for column expressions against hand-computed values."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from shoalbook.functions import csv_lines, names, numbers, status, text
from tests.tables import make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", *((value,) for value in values))
        return dict(df.select("value", column_fn(col("value"))).collect())

    return apply


def test_match_key_ignores_case_and_accents_but_not_spaces(evaluate):
    cases = {
        "Gadus MORHUA": "gadus morhua",
        "ÑANDÚ Ö": "nandu o",
        "e\u0301te\u0301": "ete",
        "Tiếng Việt": "tieng viet",
        "ΛΌΓΟΣ": "λογοσ",
        " cod, sp. ": " cod, sp. ",
        "鳕鱼": "鳕鱼",
        "": "",
        None: None,
    }
    assert evaluate(text.match_key, cases) == cases


def test_loose_name_key_drops_only_commas_and_periods(evaluate):
    cases = {"Delta spp.": "delta spp", "A, b (c)-d": "a b (c)-d", ".,": "", None: None}
    assert evaluate(text.loose_name_key, cases) == cases


def test_only_single_byte_area_codes_are_padded(evaluate):
    cases = {
        "4": "04",
        "37": "37",
        "315": "315",
        " ": "0 ",
        "é": "é",
        "": "",
        None: None,
    }
    assert evaluate(text.pad_area_code, cases) == cases


def test_parse_number_as_int(evaluate):
    cases = {"7": 7, " -7 ": -7, "+007": 7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        ["2147483648", "7.0", "1e3", "\t7", "7\n", "٧", "1998/99", "", None]
    )
    assert evaluate(lambda value: numbers.parse_number(value, "int"), cases) == cases


def test_parse_number_as_double(evaluate):
    cases = {
        "7": 7.0,
        " .5 ": 0.5,
        "5.": 5.0,
        "-1.5E+2": -150.0,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    cases |= dict.fromkeys(
        ["1e999", "-1e999", "NaN", "Inf", "1,250", "1d", "0x1p3", ".", "", None]
    )
    assert evaluate(lambda value: numbers.parse_number(value, "double"), cases) == cases


def test_decade_rounds_down(evaluate):
    cases = {2019: 2010, 2020: 2020, -7: -10, None: None}
    assert evaluate(numbers.decade, cases, "int") == cases


def test_is_damaged_detects_malformed_quoting(evaluate):
    # These malformed quoting cases are synthetic.
    cases = dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"a""'], True)
    cases |= dict.fromkeys(["", "a,b", '"a,b",c', '"a""b"', '"",'], False)
    cases['"' + '"",' * 50_000 + '"'] = False
    assert evaluate(csv_lines.is_damaged, cases) == cases


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a é,"\\', max_size=5), min_size=3, max_size=3), min_size=40
    )
)
def test_fields_round_trip_through_csv_writer(evaluate, rows):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def parse_line(line):
        fields = csv_lines.split_fields(line)
        return array(
            *(csv_lines.parse_field(fields, index, "string") for index in range(4))
        )

    cases = {
        to_csv_line(fields): [*(field or None for field in fields), None]
        for fields in rows
    }
    assert evaluate(parse_line, cases) == cases


def test_location_code_is_null_when_location_is_null(evaluate):
    cases = {"East Bank": "Area31_Red_hake__East_Bank", None: None}
    assert (
        evaluate(
            lambda location: names.location_code("31", lit("Red hake "), location),
            cases,
        )
        == cases
    )


@pytest.mark.parametrize(
    "tidy, expected",
    [
        (True, ["East Bank", "area31 red hake"]),
        (False, ["  East Bank total landings", "area31 red hake"]),
    ],
)
def test_location_name_is_derived_from_code(evaluate, tidy, expected):
    codes = ["Area31_Red_hake_East_Bank_total_landings", "area31_red_hake"]
    actual = evaluate(
        lambda code: names.location_name("31", code, lit("Red hake"), tidy), codes
    )
    assert actual == dict(zip(codes, expected))


def test_extracts_common_and_scientific_names_from_sheet_label(evaluate):
    def extract_names(label):
        return array(
            names.extract_common_name(label), names.extract_scientific_name(label)
        )

    cases = {
        "Cod (Gadus morhua)": ["Cod ", "Gadus morhua"],
        "Ray (Raja (Sub) alba) x": ["Ray (Raja ", "Raja (Sub) alba"],
        "Cod": ["Cod", "Cod"],
        "Cod (Gadus": ["Cod ", "Gadus"],
        "Cod) x": ["Cod) x", "Cod"],
        "a) b (c": ["a) b ", "c"],
        "()": [None, None],
    }
    assert evaluate(extract_names, cases) == cases


def test_heading_group_id_extracts_first_number(evaluate):
    cases = {
        "ISSCAAP 32": 32,
        "ISSCAAP: 7 of 9": 7,
        "ISSCAAP": None,
        "ISSCAAP " + "9" * 30: None,
    }
    assert evaluate(names.heading_group_id, cases) == cases


def test_extracts_area_code_and_group_from_source_name(evaluate):
    def extract_area_and_group(file_name):
        source = names.extract_source_name(file_name)
        return array(
            names.extract_source_area_code(source), names.extract_source_group(source)
        )

    cases = {
        "status/2021Area37Deep5/out.csv": ["37", "Deep"],
        "2022Area4IndexMethodv2b/out.csv": ["4", "IndexMethodv"],
        "Area37Deep/out.csv": ["37", None],
        "tools/out.csv": [None, None],
        "out.csv": [None, None],
    }
    assert evaluate(extract_area_and_group, cases) == cases


def test_status_credit(evaluate):
    cases = {
        "F": 10_000,
        "f": 10_000,
        "F-O": 5000,
        "F?": 5000,
        "F ": 5000,
        "U-F-O": 3333,
    }
    cases |= {"F/O": 3333, "Fé": 3333, "-F": 0, "O": 0, "Fully": 0, "": 0, None: 0}
    assert evaluate(lambda value: status.status_credit(value, "F"), cases) == cases


def test_status_labels_map_to_codes(evaluate):
    cases = {
        "FULLY fished": "F",
        "Óverfished": "O",
        "Underfished ": "Underfished ",
        None: None,
    }
    assert evaluate(status.status_code, cases) == cases
    custom_codes = evaluate(
        lambda label: status.status_code(label, {"Épuisé": "O"}), ["epuise", "F"]
    )
    assert custom_codes == {"epuise": "O", "F": "F"}
