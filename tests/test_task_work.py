"""Test the jobs' I/O and memory usage using task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from shoalbook.audits import jobs as audits
from shoalbook.audits.sql import CAPTURE_FILE_PROFILES
from shoalbook.operators import skew
from shoalbook.plans import jobs as plans
from shoalbook.plans.sql import STATUS_CYCLE_SUMMARIES
from shoalbook.sources.store import Store
from shoalbook.upkeep import jobs as upkeep
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.tables import delivered, make_df, named, assign_ids, write_tables

CATCHES = assign_ids("capture_id", [{"area_id": n % 27 or None} for n in range(2000)])
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    folder.mkdir()
    jvm, sc, metrics = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "tasks").open() as event_log:
        task_end_events = (
            line
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        metrics += [json.loads(line)["Task Metrics"] for line in task_end_events]


def get_writer_memory_metrics(tasks: list[dict]) -> set[int]:
    writer_tasks = (task for task in tasks if task["Output Metrics"]["Records Written"])
    # Only the on-heap metric captures the fallback sort when a task hits the open writer limit.
    metric_names = "Peak Execution Memory", "Peak On Heap Execution Memory"
    return {task[name] for task in writer_tasks for name in metric_names}


def create_small_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session that partitions a few thousand shuffled rows like a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    return session


def test_apply_correction_list_writes_without_buffering(spark, tmp_path):
    catches = [row | {"species_id": 20001} for row in CATCHES]
    job_args = (
        spark.newSession(),
        write_tables(tmp_path / "in", capture_fact=catches),
        tmp_path / "out",
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        upkeep.apply_correction_list(*job_args)
    assert get_writer_memory_metrics(tasks) == {0}
    stored = collect_sorted_rows(
        Store(*job_args).read("capture_fact"), "capture_id", "area_id", "species_id"
    )
    assert stored == [(row["capture_id"], row["area_id"], 8140) for row in catches]


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path / "in"), tmp_path / "out")
    df = spark.range(210, numPartitions=1).selectExpr(
        "id AS capture_id", "id % 70 AS area_id"
    )
    stored = collect_sorted_rows(
        store.append("capture_fact", df), "capture_id", "area_id"
    )
    assert stored == [(n, n % 70) for n in range(210)]


def test_correct_stored_captures_writes_without_buffering(spark, tmp_path):
    catches = [row | {"unit": "tonnes"} for row in CATCHES]
    job_args = (
        spark.newSession(),
        write_tables(tmp_path / "in", capture_fact=catches),
        tmp_path / "out",
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        upkeep.correct_stored_captures(*job_args)
    assert get_writer_memory_metrics(tasks) == {0}
    stored = collect_sorted_rows(
        Store(*job_args).read("capture_fact"), "capture_id", "area_id", "unit"
    )
    assert stored == [(row["capture_id"], row["area_id"], "t") for row in catches]


@pytest.mark.parametrize(
    "areas, open_files", [(27, 0), (27, 16), (64, None), (200, None)]
)
def test_corrections_avoid_buffering_for_any_area_count_and_writer_limit(
    spark, tmp_path, areas, open_files
):
    session = create_small_partition_session(spark)
    if open_files is not None:
        session.conf.set(MAX_CONCURRENT_WRITERS_KEY, open_files)
    catches = [row | {"area_id": n % areas or None} for n, row in enumerate(CATCHES)]
    input_dir = write_tables(
        tmp_path / "in", capture_fact=[r | {"unit": "tonnes"} for r in catches]
    )
    job_args = session, input_dir, tmp_path / "out"
    with task_metrics(spark, tmp_path / "events") as tasks:
        updated_df = upkeep.correct_stored_captures(*job_args)
    assert get_writer_memory_metrics(tasks) == {0}
    assert int(session.conf.get(MAX_CONCURRENT_WRITERS_KEY)) == (open_files or 64)
    assert collect_sorted_rows(updated_df, "capture_id", "unit") == [
        (row["capture_id"], "t") for row in catches
    ]
    stored = collect_sorted_rows(
        Store(*job_args).read("capture_fact"), "capture_id", "area_id", "unit"
    )
    assert stored == [(row["capture_id"], row["area_id"], "t") for row in catches]


def test_rewrite_of_many_areas_splits_skewed_partition_across_tasks(spark, tmp_path):
    store = Store(
        create_small_partition_session(spark),
        write_tables(tmp_path / "in"),
        tmp_path / "out",
    )
    store.spark.conf.set("spark.sql.shuffle.partitions", 300)
    df = store.spark.range(8000, numPartitions=8)
    df = df.selectExpr("id AS capture_id", "if(id % 2 = 0, 0, id % 71) AS area_id")
    with task_metrics(spark, tmp_path / "events") as tasks:
        store.rewrite("capture_fact", df, df)
    assert get_writer_memory_metrics(tasks) == {0}
    map_tasks = [
        t
        for t in tasks
        if t["Shuffle Write Metrics"]["Shuffle Records Written"] == 1000
    ]
    assert [task["Peak Execution Memory"] for task in map_tasks] == [0] * 8
    assert max(task["Output Metrics"]["Records Written"] for task in tasks) < 2000
    assert collect_sorted_rows(
        store.read("capture_fact"), "capture_id", "area_id"
    ) == collect_sorted_rows(df)


def test_load_named_deliveries_does_not_rescan_feeds_for_row_counts(spark, tmp_path):
    rows = [
        {"year": str(n), "layout": "catch", "location_code": "bay"} for n in range(1000)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        capture_feed=delivered(rows, "c"),
        series_feed=delivered(rows, "s"),
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        log_df = plans.load_named_deliveries(spark, input_dir, file_names=["c", "s"])
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 4.1 * 2000
    counts = collect_sorted_rows(
        log_df, "file_name", "delivered_rows", "stored_rows", "new_locations"
    )
    assert counts == [("c", 1000, 1000, 0), ("s", 1000, 1000, 1)]


def test_file_profile_shuffles_rows_without_map_side_buffering(spark, tmp_path):
    rows = [{"reporter": str(n // 10), "year": str(2000 + n % 10)} for n in range(5000)]
    input_dir = write_tables(tmp_path / "in", capture_feed=delivered(rows))
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert_matches_sql(
            audits.profile_capture_files(spark, input_dir),
            CAPTURE_FILE_PROFILES,
            input_dir,
        )
    map_tasks = [
        t
        for t in tasks
        if t["Shuffle Write Metrics"]["Shuffle Records Written"] == 5000
    ]
    assert [task["Peak Execution Memory"] for task in map_tasks] == [0]


def test_file_profile_avoids_skew_from_large_file_and_hot_key(spark, tmp_path):
    rows = [
        {"reporter": str(n // 10), "year": str(2000 + n % 9)} for n in range(40_000)
    ]
    blank_rows = [
        {"unit": "" if n % 2 else None} for n in range(skew.HOT_KEY_MIN_ROWS + 1)
    ]
    input_dir = write_tables(
        tmp_path / "in", capture_feed=delivered([*rows, *blank_rows, {"year": "x"}])
    )
    with mock.patch.object(skew, "TASK_ROWS", 1000):
        profiles_df = audits.profile_capture_files(spark, input_dir)
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert_matches_sql(profiles_df, CAPTURE_FILE_PROFILES, input_dir)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 2000
    )


def test_file_profile_compares_malformed_rows_exactly(spark, tmp_path):
    # Synthetic malformed catch rows. Each is written twice with the same row ID.
    rows = delivered(
        [
            {},
            {"reporter": "", "qualifier": ""},
            {"reporter": "a"},
            {"reporter": "A"},
            {"species_code": "a"},
            {"area_code": "4", "year": "2001", "quantity": "1"},
            {"area_code": "04", "year": "2001", "quantity": "1"},
            {"area_code": "04", "year": "2001", "quantity": "1.0"},
            {"file_name": None},
            {"file_name": None, "year": "1998/99", "quantity": "NA"},
        ]
    )
    input_dir = write_tables(tmp_path, capture_feed=rows * 2)
    assert collect_sorted_rows(audits.profile_capture_files(spark, input_dir)) == [
        ("first.csv", 16, "04", 16, 0, 0, 2001, 2001, 9),
        (None, 4, None, 4, 2, 2, None, None, 2),
    ]


@pytest.mark.parametrize(
    "setting, row_count, partitions",
    [(8, 10**8, 200), (400, 10**8, 401), (8, 10**10, 40_001)],
)
def test_partition_count_scales_with_row_count(spark, setting, row_count, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", setting)
    assert skew.estimate_num_partitions(session, row_count) == partitions


def count_records_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def test_id_generation_scans_assessments_once_and_skips_catches(spark, tmp_path):
    facts = [{"kind": "history", "location_id": 1}] * 1000
    input_dir = write_tables(
        tmp_path / "in",
        assessment=assign_ids("assessment_id", facts),
        capture_fact=assign_ids("capture_id", facts),
        stock_location=facts[:1],
    )
    store = Store(spark, input_dir, tmp_path / "out")
    df = make_df(spark, "area_id bigint", (7,))
    tables = (
        "assessment_history",
        "stock_location",
        "assessment_history",
        "assessment_current",
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        inserted_dfs = [
            store.step(i).insert(table, df) for i, table in enumerate(tables)
        ]
    assert count_records_read(tasks) < 1100
    assert [inserted_df.first()[0] for inserted_df in inserted_dfs] == [
        1001,
        2,
        1002,
        1003,
    ]


def test_both_status_summaries_share_one_scan_of_edge_case_assessments(spark, tmp_path):
    kinds = ["history", "current", "other", None]
    statuses = ["U", "F-O", "", None]
    assessments = named(
        "kind, area_id, species_id, tier, status",
        *product(kinds, [1, 9, None], [5, 8140, None], [1, 2, None], statuses),
    )
    input_rows = assign_ids("assessment_id", assessments) * 5
    areas = named("area_id, area_code", (1, "04"), (2, "05"))
    input_dir = write_tables(tmp_path / "in", assessment=input_rows, fishing_area=areas)
    with task_metrics(spark, tmp_path / "events") as tasks:
        summaries_df = plans.refresh_status_reports(spark, input_dir)
    assert_matches_sql(summaries_df, STATUS_CYCLE_SUMMARIES, input_dir)
    # Exclude max-ID lookups: they shuffle one row, while the assessment counts shuffle several.
    aggregation_tasks = [
        t for t in tasks if t["Shuffle Write Metrics"]["Shuffle Records Written"] > 1
    ]
    assert (
        len(input_rows) <= count_records_read(aggregation_tasks) < 1.5 * len(input_rows)
    )
