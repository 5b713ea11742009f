"""Ledger of the deliveries appended to each table by batch jobs and streams.

A delivery is identified by layout, file name and timestamp, so a resent file is a new delivery.
Entries are written ahead of the data and take effect only once their run has committed its write
to the target table. The rows and their ledger entries therefore become visible atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoalbook.operators.joins import broadcast_if_small_input
from shoalbook.sources.layouts import CAPTURE
from shoalbook.sources.store import Store

LEDGER_TABLE = "loaded_files"
DELIVERY_KEY = ["layout", "file_name", "sent_at"]


def with_layout(df: DataFrame) -> DataFrame:
    """Add the ``layout`` column if it is missing, as it is in the capture feed."""
    has_layout = "layout" in df.columns
    return df if has_layout else df.withColumn("layout", lit(CAPTURE))


def loaded_files(store: Store, table: str) -> DataFrame:
    """Return the ledger entries of deliveries committed to the table."""
    committed_run_ids = [write.run_id for write in store.writes(table)]
    return store.read(LEDGER_TABLE).filter(
        (col("table_name") == table) & col("run_id").isin(committed_run_ids)
    )


def record_deliveries(
    store: Store, table: str, incoming_df: DataFrame, streamed: bool = False
) -> DataFrame:
    """Record each input delivery in the ledger. The same run must then append to the table."""
    entries_df = with_layout(incoming_df).select(*DELIVERY_KEY).distinct()
    metadata = {"table_name": table, "run_id": store.run_id, "streamed": streamed}
    return store.append(
        LEDGER_TABLE, entries_df.withColumns({k: lit(v) for k, v in metadata.items()})
    )


def claim_files(
    store: Store,
    table: str,
    incoming_df: DataFrame,
    new_files_only: bool,
    max_files: int | None = None,
) -> DataFrame:
    """Record deliveries in the ledger and return their rows.

    With ``new_files_only``, skip deliveries already loaded into the table and claim at most
    ``max_files`` of the rest, oldest first.
    """
    if not new_files_only:
        record_deliveries(store, table, incoming_df)
        return incoming_df
    df = with_layout(incoming_df)
    files_df = df.groupBy(*DELIVERY_KEY).agg(F.min("row_id").alias("first_row"))
    pending_df = files_df.join(loaded_files(store, table), DELIVERY_KEY, "left_anti")
    if max_files is not None:
        pending_df = pending_df.orderBy("first_row").limit(max_files)
    claimed_df = record_deliveries(store, table, pending_df)

    min_sent_at, max_sent_at = claimed_df.agg(
        F.min("sent_at"), F.max("sent_at")
    ).first()
    if min_sent_at is None:
        return incoming_df.limit(0)
    # Filter on the claimed timestamp range so the scan can skip previously loaded files.
    in_range_df = df.filter(
        f"sent_at BETWEEN TIMESTAMP_NTZ '{min_sent_at}' AND TIMESTAMP_NTZ '{max_sent_at}'"
    )
    return in_range_df.join(
        broadcast_if_small_input(claimed_df), DELIVERY_KEY, "left_semi"
    )


def claim_streamed_rows(store: Store, table: str, batch_df: DataFrame) -> DataFrame:
    """Record a micro-batch's deliveries and return their rows, skipping any loaded by batch jobs.

    Streamed ledger entries do not exclude rows, because a delivery may span several micro-batches.
    """
    batch_loaded_df = broadcast_if_small_input(
        loaded_files(store, table).filter("NOT streamed")
    )
    new_df = with_layout(batch_df).join(batch_loaded_df, DELIVERY_KEY, "left_anti")
    record_deliveries(store, table, new_df, streamed=True)
    return new_df
