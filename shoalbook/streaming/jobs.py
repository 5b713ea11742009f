"""Streaming jobs that process new files incrementally.

Each job processes the files that have arrived since its last run, at most ``files_per_batch`` per
micro-batch, and returns its table. With a trigger ``interval`` such as ``"10 minutes"`` it keeps
running instead. Results are independent of batch boundaries, arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shoalbook.defaults import SERIES_CITATION
from shoalbook.loads.captures import (
    CAPTURE_DIMENSIONS,
    read_loaded_captures,
    resolve_captures,
)
from shoalbook.loads.ledger import claim_streamed_rows
from shoalbook.operators.lineage import cached
from shoalbook.operators.rows import filled, latest_per_key
from shoalbook.sources.deliveries import DELIVERY_ORDER, capture_rows, parse_series_rows
from shoalbook.sources.landing import land_new_files, count_rows_per_landed_file
from shoalbook.sources.store import Store
from shoalbook.streaming import summaries
from shoalbook.streaming.runner import (
    UpsertTable,
    read_delivery_stream,
    run,
    create_heartbeat_stream,
)
from shoalbook.upkeep.revisions import CATCH_KEY

# Backlogs are processed in batches of this size, so a restart reprocesses at most one batch.
FILES_PER_BATCH = 2000

# Running counts increase monotonically, so they serve as the version column for each group's row.
CATCH_TOTALS = UpsertTable(
    "catch_totals", ("area_id", "species_id", "unit", "year"), ["row_count"]
)
WEEKLY_UNMATCHED = UpsertTable("weekly_unmatched", ["week_start"], ["feed_rows"])
SOURCE_COUNTS = UpsertTable("source_counts", ["source"], [*DELIVERY_ORDER, "records"])
LATEST_CATCHES = UpsertTable("latest_catches", CATCH_KEY, DELIVERY_ORDER, buckets=16)


def land_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append new CSV files to the Parquet delivery tables and return the row count per file.

    Here ``output_dir`` is the input directory of the other jobs. Streaming jobs require landed
    files. Batch jobs can read the CSV files directly, but landing is more efficient when several
    jobs read the same files.
    """
    store = Store(spark, input_dir, output_dir)

    def land_files(*_) -> None:
        land_new_files(spark, store.input_dir, store.output_dir, files_per_batch)

    # Spark's file source tracks files by path only, so it would miss a redelivered file.
    if interval:
        run(store, "landing", create_heartbeat_stream(store), land_files, interval)
    else:
        land_files()
    return count_rows_per_landed_file(spark, store.output_dir)


def stream_capture_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append new catch rows to the catch table exactly once, even when mixed with batch loads."""
    store = Store(spark, input_dir, output_dir)

    def append_batch(batch_store: Store, batch_df: DataFrame) -> None:
        captures = capture_rows(
            claim_streamed_rows(batch_store, "capture_fact", batch_df)
        )
        batch_store.insert(
            "capture_fact",
            resolve_captures(captures, *batch_store.read_all(*CAPTURE_DIMENSIONS)),
        )

    run(
        store,
        "capture_import",
        read_delivery_stream(store, "capture_feed", files_per_batch),
        append_batch,
        interval,
    )
    return read_loaded_captures(store)


def stream_catch_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running totals per area, species, unit and year in ``catch_totals``."""
    store = Store(spark, input_dir, output_dir)
    captures = capture_rows(
        read_delivery_stream(store, "capture_feed", files_per_batch)
    )
    resolved = resolve_captures(captures, *store.read_all(*CAPTURE_DIMENSIONS))
    run(
        store,
        CATCH_TOTALS.name,
        summaries.catch_totals(resolved),
        CATCH_TOTALS.upsert,
        interval,
    )
    return CATCH_TOTALS.read(store)


def stream_unmatched_by_week(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain counts of catches with unknown species or area codes in ``weekly_unmatched``."""
    store = Store(spark, input_dir, output_dir)
    captures = capture_rows(
        read_delivery_stream(store, "capture_feed", files_per_batch)
    )
    weekly_counts = summaries.count_unmatched_per_week(
        captures, *store.read_all(*CAPTURE_DIMENSIONS)
    )
    run(store, WEEKLY_UNMATCHED.name, weekly_counts, WEEKLY_UNMATCHED.upsert, interval)
    return WEEKLY_UNMATCHED.read(store)


def stream_capture_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest record per catch key into ``latest_catches``, replacing older revisions.

    The key space is unbounded, so keys are tracked in the table rather than in streaming state.
    Rows with an incomplete key are appended unmodified to ``unkeyed_catches``.
    """
    store = Store(spark, input_dir, output_dir)

    def upsert_batch(batch_store: Store, batch_df: DataFrame) -> None:
        captures = capture_rows(batch_df.withColumn("delivered", struct("*")))
        has_complete_key = filled(*CATCH_KEY)
        batch_store.append(
            "unkeyed_catches", captures.filter(~has_complete_key).select("delivered.*")
        )
        updates = captures.filter(has_complete_key).drop("delivered", "file_name")
        LATEST_CATCHES.upsert(
            batch_store, latest_per_key(updates, CATCH_KEY, DELIVERY_ORDER)
        )

    feed = read_delivery_stream(store, "capture_feed", files_per_batch)
    run(store, LATEST_CATCHES.name, feed, upsert_batch, interval)
    return LATEST_CATCHES.read(store).drop("row_id")


def stream_new_series_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    citation_id: int = SERIES_CITATION,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate observations and append those not yet in the store to ``passed_observations``.

    Duplicates may arrive years later, so deduplication uses that table, not streaming state.
    """
    store = Store(spark, input_dir, output_dir)

    def append_new_observations(batch_store: Store, batch_df: DataFrame) -> None:
        seen_observations, captures, locations = batch_store.read_all(
            "passed_observations", "capture_fact", "stock_location"
        )
        series = captures.filter(col("citation_id") == citation_id)
        with cached(batch_df):
            new_observations = summaries.find_new_observations(
                batch_df, seen_observations, series, locations
            )
            batch_store.append("passed_observations", new_observations)

    observations = summaries.extract_observations(
        parse_series_rows(read_delivery_stream(store, "series_feed", files_per_batch))
    )
    run(store, "passed_observations", observations, append_new_observations, interval)
    return store.read("passed_observations")


def stream_source_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the status counts of each analysis source's latest file into ``source_counts``."""
    store = Store(spark, input_dir, output_dir)

    def upsert_batch(batch_store: Store, batch_df: DataFrame) -> None:
        SOURCE_COUNTS.upsert(
            batch_store,
            latest_per_key(batch_df, SOURCE_COUNTS.key, SOURCE_COUNTS.order),
        )

    status_counts = summaries.count_statuses_per_file(
        read_delivery_stream(store, "file_lines", files_per_batch)
    )
    run(store, SOURCE_COUNTS.name, status_counts, upsert_batch, interval)
    return SOURCE_COUNTS.read(store).drop(*DELIVERY_ORDER)
