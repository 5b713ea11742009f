"""Run streaming queries that read delivery tables and write to the store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shoalbook.operators.rows import latest_per_key
from shoalbook.sources.folders import size
from shoalbook.sources.schemas import SCHEMAS, to_ddl
from shoalbook.sources.store import Store, in_partitions


def read_delivery_stream(store: Store, table: str, files_per_batch: int) -> DataFrame:
    """Read a delivery table's Parquet files as a streaming DataFrame."""
    # By default, the file source ignores files more than a week older than the newest one.
    reader = store.spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.schema(to_ddl(SCHEMAS[table])).parquet(
        f"{store.input_dir}/{{{table}.parquet}}"
    )


def create_heartbeat_stream(store: Store) -> DataFrame:
    """Create a stream with one row per micro-batch, to trigger jobs that poll their own input."""
    return store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def run(
    store: Store,
    query_name: str,
    stream_df: DataFrame,
    write_fn: Callable[[Store, DataFrame], object],
    trigger_interval: str | None,
) -> None:
    """Run a streaming query that calls ``write_fn`` on each micro-batch.

    With ``trigger_interval`` the query runs until stopped. Otherwise it processes all available
    data and exits. The checkpoint is kept in the output directory, so the next call resumes where
    this one ended. Each batch has its own run id, so the store skips writes that a replayed batch
    has already committed. In update mode, an aggregation emits only the groups that changed.
    """
    output_dir = store.output_dir

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(
            Store(
                batch_df.sparkSession,
                store.input_dir,
                output_dir,
                f"{query_name}-{batch_id}",
            ),
            batch_df,
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{output_dir}/stream_progress/{query_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that exposes the latest row per ``key``, ranked by ``order``.

    Upserts are append-only, so their cost scales with the batch size rather than the table size.
    Keys are deduplicated on read. A table whose key count grows with the data is hash-partitioned
    into ``buckets``, and a bucket is compacted once its appends are as large as its base, so write
    amplification is about 2x. A small, unbucketed table is compacted every ``compact_after`` writes.
    """

    name: str
    key: Sequence[str]
    order: Sequence[str]
    buckets: int | None = None
    compact_after: int = 32

    def upsert(self, store: Store, df: DataFrame) -> None:
        """Upsert rows, which must have unique keys. The operation is idempotent."""
        # Omit the run id so a replayed batch is written again: Spark commits streaming state only
        # if the batch is consumed.
        attempt_store = Store(store.spark, store.input_dir, store.output_dir)
        if self.buckets:
            bucketed_df = df.withColumn(
                "bucket", pmod(F.hash(*self.key), lit(self.buckets))
            )
            attempt_store.append(self.name, bucketed_df)
            self._compact_buckets(attempt_store)
        else:
            attempt_store.append(self.name, df)
            if len(attempt_store.live_writes(self.name)) > self.compact_after:
                attempt_store.replace(self.name, self.read(attempt_store))

    def read(self, store: Store) -> DataFrame:
        """Return the latest row for each key."""
        df = store.read_written(self.name).drop("bucket")
        is_deduplicated = len(store.live_writes(self.name)) <= 1
        return df if is_deduplicated else latest_per_key(df, self.key, self.order)

    def _compact_buckets(self, store: Store) -> None:
        buckets_to_compact = []
        for bucket, folders in store.partitions(self.name).items():
            base_size, *append_sizes = (size(store.spark, folder) for folder in folders)
            if sum(append_sizes) >= base_size:
                buckets_to_compact.append(bucket)
        if buckets_to_compact:
            df = store.read_written(self.name).filter(
                in_partitions(self.name, buckets_to_compact)
            )
            store.rewrite(self.name, latest_per_key(df, self.key, self.order), df)
