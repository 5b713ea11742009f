"""Test that writes are atomic, are idempotent per run ID and never modify the input."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from shoalbook.operators.lineage import get_checkpoint_dir
from shoalbook.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.tables import make_df, named, write_tables


@pytest.fixture
def store(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        fishing_area=named("area_id, area_code", (1, "04")),
        capture_fact=named("capture_id, area_id", (10, 7)),
        assessment=named(
            "assessment_id, kind, status", (1, "history", "U"), (2, "current", "F")
        ),
    )
    return Store(spark, input_dir, tmp_path / "out")


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    area_code = when(col("id") < 3, "99").otherwise(raise_error(lit("stopped")))
    return spark.range(4, numPartitions=4).select(area_code.alias("area_code"))


def test_read_returns_last_replace_plus_later_appends(spark, store):
    def read_area_codes(source_store=store):
        return [
            code
            for (code,) in collect_sorted_rows(
                source_store.read("fishing_area"), "area_code"
            )
        ]

    store.step(1).append("fishing_area", make_df(spark, "area_code", ("05",)))
    assert read_area_codes() == ["04", "05"]
    store.step(2).replace(
        "fishing_area", store.read("fishing_area").filter("area_code = '05'")
    )
    store.step(3).append("fishing_area", make_df(spark, "area_code", ("06",)))
    assert read_area_codes() == ["05", "06"]
    assert read_area_codes(Store(spark, store.input_dir)) == ["04"]


def test_rewrite_overwrites_only_changed_partitions(spark, store):
    def make_catches_df(*rows):
        return make_df(spark, "capture_id bigint, area_id bigint", *rows)

    store.step(1).append(
        "capture_fact", make_catches_df((11, 7), (12, -8), (13, None), (14, 9))
    )
    store.step(2).rewrite(
        "capture_fact",
        make_catches_df((15, 7), (16, 9)),
        make_catches_df((0, 7), (0, None)),
    )
    store.step(3).rewrite("capture_fact", make_catches_df(), make_catches_df())
    store.step(4).append("capture_fact", make_catches_df((17, 7), (18, None)))
    stored_df = store.read("capture_fact").select("capture_id", "area_id")
    assert collect_sorted_rows(stored_df) == [
        (12, -8),
        (14, 9),
        (15, 7),
        (17, 7),
        (18, None),
    ]
    assert len(store.writes("capture_fact")) == 3
    plan = (
        stored_df.filter("area_id = 9")._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [isnotnull(area_id" in plan


def test_grouped_writes_commit_atomically(spark, store):
    with pytest.raises(RuntimeError), store.together():
        store.append("fishing_area", make_df(spark, "area_code", ("lost",)))
        raise RuntimeError("stopped on purpose")
    with store.together():
        store.append("fishing_area", make_df(spark, "area_code", ("05",)))
        assert store.read("fishing_area").count() == 1
    assert collect_sorted_rows(store.read("fishing_area"), "area_code") == [
        ("04",),
        ("05",),
    ]


def test_failed_write_is_not_committed_and_can_be_retried(spark, store):
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        store.replace("fishing_area", make_failing_df(spark))
    assert collect_sorted_rows(store.read("fishing_area"), "area_code") == [("04",)]
    store.replace("fishing_area", make_df(spark, "area_code", ("05",)))
    assert collect_sorted_rows(store.read("fishing_area"), "area_code") == [("05",)]


def test_retried_tasks_write_rows_exactly_once_with_unique_ids(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() in (1, 2):
            raise ConnectionError("executor lost")

    years_df = spark.range(400, numPartitions=4).selectExpr("int(id) AS year")
    inserted_df = store.insert(
        "capture_fact", years_df.mapInArrow(fail_first_attempt, years_df.schema)
    )
    stored = collect_sorted_rows(inserted_df, "year", "capture_id")
    assert [year for year, _ in stored] == list(range(400))
    assert len({capture_id for _, capture_id in stored}) == 400


def test_failed_report_write_fails_the_job(spark, store):
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        with store.alongside(report=make_failing_df(spark)):
            store.read("fishing_area")


def test_insert_is_idempotent_per_run_id(spark, store):
    df = make_df(spark, "year int", (2000,))
    for run_id in ("monday", "monday", "tuesday"):
        Store(spark, store.input_dir, store.output_dir, run_id).insert(
            "capture_fact", df
        )
    assert collect_sorted_rows(store.read("capture_fact"), "capture_id") == [
        (10,),
        (11,),
        (12,),
    ]


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, store):
    first_df = store.insert(
        "fishing_area", make_df(spark, "area_code", ("b",), ("a",)), ["area_code"]
    )
    assert collect_sorted_rows(first_df, "area_id", "area_code") == [(8, "a"), (9, "b")]
    second_df = store.step(2).insert(
        "fishing_area", make_df(spark, "area_code", ("c",)), ["area_code"]
    )
    assert collect_sorted_rows(second_df, "area_id") == [(10,)]


def test_replacing_current_assessments_preserves_history(spark, store):
    store.insert("assessment_current", make_df(spark, "status", ("O",)), mode="replace")
    stored = collect_sorted_rows(
        store.read("assessment"), "assessment_id", "kind", "status"
    )
    assert stored == [(1, "history", "U"), (3, "current", "O")]
    assert not store.writes("assessment_history")


@pytest.mark.parametrize(
    "own, used, highest",
    [
        ([], [], 0),
        ([], [4], 4),
        ([None], [None], 0),
        ([3, 3], [None, 2], 3),
        ([-2], [0, -5], 0),
    ],
)
def test_highest_id_handles_null_duplicate_and_missing_ids(
    spark, tmp_path, own, used, highest
):
    ids_by_table = {"stock_location": own, "assessment": used}
    tables = {
        name: [{"location_id": location_id} for location_id in ids]
        for name, ids in ids_by_table.items()
    }
    assert (
        Store(spark, write_tables(tmp_path, **tables)).highest_id("stock_location")
        == highest
    )


def test_history_and_current_assessments_share_id_sequence_after_any_write(
    spark, store
):
    df = make_df(spark, "assessment_id bigint, area_id bigint", (2**40, None))
    history = "assessment_history"
    current = "assessment_current"
    writes = [
        lambda step: step.insert(history, df.limit(0)),
        lambda step: step.insert(history, df),
        lambda step: step.insert(current, df, mode="replace"),
        lambda step: step.insert(current, df),
        lambda step: step.insert(history, df),
        lambda step: step.insert(history, df.limit(0)),
        lambda step: step.rewrite(history, df, df),
        lambda step: step.insert(current, df),
        lambda step: step.replace(current, df.limit(0)),
    ]
    for step_number, write in enumerate(writes):
        write(store.step(step_number))
        ids = [
            row_id
            for (row_id,) in collect_sorted_rows(
                store.read("assessment"), "assessment_id"
            )
        ]
        assert len(ids) == len(set(ids))
        assert store.highest_id(history) == max(ids)


def test_sql_views_include_input_and_appended_rows(spark, store):
    store.append("fishing_area", make_df(spark, "area_code", ("05",)))
    store.create_views("fishing_area")
    assert collect_sorted_rows(spark.sql("SELECT area_code FROM fishing_area")) == [
        ("04",),
        ("05",),
    ]


def test_invalid_arguments_raise_descriptive_errors(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "missing")
    with pytest.raises(ValueError, match="run id"):
        Store(spark, store.input_dir, run_id="../up")
    with pytest.raises(LookupError, match="specis"):
        store.read("specis")
    with pytest.raises(ValueError, match="assessment_history"):
        store.append("assessment", store.read("assessment"))


def test_output_defaults_to_checkpoint_subdirectory(spark, store):
    output_dir = Path(Store(spark, store.input_dir).output_dir)
    assert output_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
