"""Test that streaming results are independent of batching, arrival order and restarts."""

import os

import pytest

from shoalbook.loads.jobs import import_captures
from shoalbook.plans.jobs import resume_capture_import
from shoalbook.sources.store import Store
from shoalbook.streaming import jobs, sql
from tests.comparing import collect_sorted_rows
from tests.tables import (
    append_parquet_file,
    january_day,
    delivered,
    named,
    write_tables,
)

STREAMS = {
    jobs.stream_capture_import: ("capture_feed", "capture_fact", sql.STREAMED_CAPTURES),
    jobs.stream_catch_totals: ("capture_feed", "catch_totals", sql.CATCH_TOTALS),
    jobs.stream_unmatched_by_week: (
        "capture_feed",
        "weekly_unmatched",
        sql.UNMATCHED_PER_WEEK,
    ),
    jobs.stream_capture_upsert: ("capture_feed", "latest_catches", sql.LATEST_CATCHES),
    jobs.stream_new_series_rows: (
        "series_feed",
        "passed_observations",
        sql.NEW_OBSERVATIONS,
    ),
    jobs.stream_source_refresh: ("file_lines", "source_counts", sql.SOURCE_COUNTS),
}


def test_catches_with_invalid_keys_are_quarantined_unchanged(spark, tmp_path):
    feed = named(
        "reporter, species_code, area_code, unit, year",
        ("1", "AAA", "4", "t", "2000"),
        ("1", "AAA", "4", "t", "1998/99"),
    )
    job_args = (
        spark,
        write_tables(tmp_path / "in", capture_feed=delivered(feed)),
        tmp_path / "out",
    )
    assert collect_sorted_rows(
        jobs.stream_capture_upsert(*job_args), "area_code", "year"
    ) == [("04", 2000)]
    assert collect_sorted_rows(
        Store(*job_args).read("unkeyed_catches"), "area_code", "year"
    ) == [("4", "1998/99")]


def test_mixed_streaming_and_batch_loads_ingest_each_delivery_once(spark, tmp_path):
    job_args = (spark, write_tables(tmp_path / "in"), str(tmp_path / "out"))
    incremental_jobs = [
        jobs.stream_capture_import,
        resume_capture_import,
        jobs.stream_capture_import,
    ]
    for i, job in enumerate([import_captures, *incremental_jobs], start=1):
        redelivered_row = {
            "row_id": i,
            "file_name": "same.csv",
            "sent_at": january_day(i),
        }
        append_parquet_file(
            job_args[1], "capture_feed", str(i), [redelivered_row | {"year": str(i)}]
        )
        job(*job_args)
    assert collect_sorted_rows(Store(*job_args).read("capture_fact"), "year") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
