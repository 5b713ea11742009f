"""Tests for reading delivered CSV files and writing exports."""

import os
import shutil
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoalbook.audits.jobs import validate_delivered_files
from shoalbook.loads import jobs as loads
from shoalbook.plans.jobs import refresh_catch_reports
from shoalbook.plans.sql import CATCH_CYCLE_BALANCE
from shoalbook.sources import csv_files, landing
from shoalbook.sources.csv_files import read_delivered_files
from shoalbook.sources.deliveries import capture_rows, parse_series_rows
from shoalbook.sources.exports import build_export_name, read_csv, write_csv
from shoalbook.sources.landing import land_files
from shoalbook.sources.layouts import CAPTURE_LAYOUT
from shoalbook.sources.schemas import DELIVERY_TABLES
from shoalbook.sources.store import Store
from shoalbook.streaming import jobs as streaming
from tests.comparing import collect_sorted_rows
from tests.tables import INPUT_TABLES, append_parquet_file, make_df


def drop(
    directory: Path, file_name: str, text: str, modified: int = 1_704_067_200
) -> None:
    path = directory / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified, modified))


def test_capture_columns_are_read_by_position(spark, tmp_path):
    body = [
        '1,AAA,4,t,2000, 1.5 ,"a ""note"", long"',
        "",
        "2,BBB ,37,,,",
        "3,CCC,37,t,n/a,,E,more",
    ]
    drop(tmp_path, "captures/a b+c%.csv", "\r\n".join(["any,header,at,all", *body]))
    df = capture_rows(read_delivered_files(spark, str(tmp_path), "capture_feed"))
    assert [row[1:] for row in collect_sorted_rows(df, "row_id", *CAPTURE_LAYOUT)] == [
        ("1", "AAA", "04", "t", 2000, 1.5, 'a "note", long'),
        ("2", "BBB ", "37", None, None, None, None),
        ("3", "CCC", "37", "t", None, None, "E"),
    ]
    file_metadata = set(collect_sorted_rows(df, "file_name", "sent_at"))
    assert file_metadata == {("captures/a b+c%.csv", datetime(2024, 1, 1))}


def test_series_layouts_map_measures_to_correct_columns(spark, tmp_path):
    measures = {"catch": "", "effort": "2,", "index": "3,", "effort_index": "2,3,"}
    for layout, fields in measures.items():
        drop(
            tmp_path,
            f"series/{layout}_01.csv",
            f"header\ns,name,cod,2000,1,{fields}Area31_x\n",
        )
    df = parse_series_rows(read_delivered_files(spark, str(tmp_path), "series_feed"))
    assert collect_sorted_rows(
        df, "layout", "quantity", "effort", "index_value", "location_code"
    ) == [
        ("catch", 1.0, None, None, "Area31_x"),
        ("effort", 1.0, 2.0, None, "Area31_x"),
        ("effort_index", 1.0, 2.0, 3.0, "Area31_x"),
        ("index", 1.0, None, 3.0, "Area31_x"),
    ]


def test_series_file_name_must_identify_layout(spark, tmp_path):
    drop(tmp_path, "series/catch_gulf.csv", "header\ns,name,cod,2000,1,Area31_x\n")
    assert collect_sorted_rows(
        Store(spark, tmp_path).read("series_feed"), "layout"
    ) == [("catch",)]
    drop(tmp_path, "series/gulf.csv", "header\n")
    with pytest.raises(ValueError, match="series/gulf.csv"):
        Store(spark, tmp_path).read("series_feed")


def test_malformed_lines_are_quarantined_and_produce_no_rows(spark, tmp_path):
    body = [
        "1,A,4,t,2000,1,",
        '2,B,4,t,2001,2,"note',
        "of three",
        'lines"',
        '3,"C"C,4,t,2002,3,',
    ]
    drop(tmp_path, "in/captures/a.csv", "\n".join(["header", *body]))
    for table_name in ("fishing_area", "species", "species_alias"):
        append_parquet_file(tmp_path / "in", table_name, "first", [])
    job_args = (spark, tmp_path / "in", tmp_path / "out")
    assert collect_sorted_rows(
        loads.import_captures(*job_args), "year", "quantity"
    ) == [(2000, 1.0)]
    expected = [(3, "damaged"), (4, "too_few_fields"), (5, "damaged"), (6, "damaged")]
    for errors_df in (
        Store(*job_args).read("quarantined_records"),
        validate_delivered_files(*job_args),
    ):
        assert collect_sorted_rows(errors_df, "line_no", "problem") == expected


def test_layout_filter_prunes_to_single_file_scan(spark, tmp_path):
    for layout in ("areas", "sheet", "status"):
        drop(tmp_path, f"{layout}/a.csv", "header\nline")
    lines_df = Store(spark, tmp_path).read("file_lines").filter("layout = 'sheet'")
    assert (
        lines_df._jdf.queryExecution().executedPlan().toString().count("FileScan text")
        == 1
    )


def test_missing_delivery_fails_load_before_any_write(spark, tmp_path):
    for table_name in set(INPUT_TABLES) - set(DELIVERY_TABLES):
        append_parquet_file(tmp_path, table_name, "first", [])
    job_args = (spark, tmp_path, tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="file_lines"):
        loads.import_published_results(*job_args)
    drop(tmp_path, "areas/a.csv", "header")
    with pytest.raises(FileNotFoundError, match="status files"):
        loads.import_current_status(*job_args)
    assert not (tmp_path / "out").exists()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 700)
    lines = [
        "" if line_no % 50 == 0 else f"línea {line_no}" for line_no in range(1, 600)
    ]
    drop(tmp_path, "sheet/a.csv", "\n".join(lines), modified=2000)
    drop(
        tmp_path,
        "status/2021Area37Deep/b.csv",
        "\r\n".join(lines) + "\r\n",
        modified=1000,
    )

    lines_df = read_delivered_files(session, str(tmp_path), "file_lines")
    assert lines_df.rdd.getNumPartitions() > 10
    # Change the split size, as Spark also does when executors are added or removed.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1100")
    assert [
        row[1:]
        for row in collect_sorted_rows(lines_df, "row_id", "layout", "line_no", "line")
    ] == [
        (layout, line_no, line)
        for layout in ("status", "sheet")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_landing_ingests_each_file_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "drop box"
    landing_dir = str(tmp_path / "landed")
    drop(source_dir, "captures/b [1]+%.csv", "header\n1,AAA,,,,\ncut off\n")
    drop(source_dir, "series/effort_index_7.csv", "header\ns,,,,\n")
    drop(source_dir, "status/2021Area37Deep/s.csv", "header\ns1\n")
    drop(source_dir, "notes.txt", "belongs to no layout")

    def land_then_fail(*args):
        land_files(*args)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(landing, "land_files", land_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            streaming.land_deliveries(
                spark, source_dir, landing_dir, interval="1 second"
            )

    drop(source_dir, "captures/a.csv", "header\n2,BBB,,,,\n", modified=1)
    assert collect_sorted_rows(
        streaming.land_deliveries(spark, source_dir, landing_dir)
    ) == [
        ("capture_feed", "captures/a.csv", 1),
        ("capture_feed", "captures/b [1]+%.csv", 1),
        ("damaged_lines", "captures/b [1]+%.csv", 1),
        ("file_lines", "status/2021Area37Deep/s.csv", 2),
        ("series_feed", "series/effort_index_7.csv", 1),
    ]
    feed_rows = collect_sorted_rows(
        Store(spark, landing_dir).read("capture_feed"), "row_id", "species_code"
    )
    assert [code for _, code in feed_rows] == ["AAA", "BBB"]
    for table_name in ("fishing_area", "species", "species_alias"):
        append_parquet_file(landing_dir, table_name, "first", [])
    assert streaming.stream_capture_import(spark, landing_dir).count() == 2


def test_landing_reingests_modified_file_with_same_name(spark, tmp_path):
    for mtime, content in ((1000, "old"), (2000, "new"), (2000, "new")):
        drop(tmp_path, "drop/status/source/current.csv", f"header\n{content}", mtime)
        streaming.land_deliveries(spark, tmp_path / "drop", tmp_path / "landed")
    rows = collect_sorted_rows(
        Store(spark, tmp_path / "landed").read("file_lines"), "row_id", "line"
    )
    assert [line for _, line in rows] == ["header", "old", "header", "new"]


def test_export_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", " a ", "NA", r"\N", r"\\N", "\\", '"', '""', '","', "#é"]
    texts += ["a\nb", "a\r\nb"]
    numbers = [None, 0.1 + 0.2, 1e-300, 1e21, -0.0]
    df = make_df(
        spark, "text, number double", *((t, n) for t in texts for n in numbers)
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


def test_export_quotes_every_field(spark, tmp_path):
    write_csv(
        make_df(spark, "a, b int, c, d", ('x"y', 1, "", None)), str(tmp_path / "out")
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes() == b'"a","b","c","d"\n"x""y","1","","\\N"\n'


@pytest.mark.parametrize("hour, ending", [(9, "_90507"), (14, "_140507")])
def test_export_name_ends_with_run_timestamp(hour, ending):
    run_time = datetime(2024, 5, 1, hour, 5, 7)
    assert build_export_name("capall37", run_time) == f"capall372024-05-01{ending}"
