"""Storage layer for the tables that jobs read and write.

The input directory holds ``<table>.parquet`` and is read-only. Every write is a plain Parquet
write to a new subdirectory of ``<output_dir>/<table>/``, and is committed once Spark creates its
``_SUCCESS`` marker there. A table's current state is its latest replacement (or its input, if
there is none) plus all later appends and partition rewrites. Writes are therefore incremental,
an interrupted job leaves the table unchanged, and no data is ever deleted. Concurrent jobs must
not write to the same table.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import takewhile
from typing import Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoalbook.operators.lineage import new_checkpoint_path
from shoalbook.operators.numbering import consecutive_ids, increasing_ids
from shoalbook.operators.rows import union_all
from shoalbook.sources.csv_files import has_delivered_files, read_delivered_files
from shoalbook.sources.folders import exists, glob, create_marker
from shoalbook.sources.schemas import (
    ASSESSMENT_KINDS,
    DELIVERY_TABLES,
    REFERENCING_TABLES,
    PARTITION_COLUMNS,
    SCHEMAS,
    STORED_TABLES,
    to_ddl,
    id_column,
)
from shoalbook.sources.shapes import conform_to_schema, empty_table

WriteMode = Literal["append", "replace", "rewrite"]
Partition = int | None

_GROUP_PREFIX = "group-"
# Appends to these tables get ids above all existing ones, so finding the max id skips older rows.
_MONOTONIC_ID_TABLES = ("capture_fact", "stock_location", *ASSESSMENT_KINDS)

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Exceeds the number of fishing areas. Each open file buffers one row group in memory.
_MAX_OPEN_FILES = 64
_ROW_GROUP_BYTES = 8 * 2**20
# The most partitions Spark shuffles to without buffering a task's rows. Rebalance splits by size.
_SHUFFLE_PARTITIONS = 200


class Write(NamedTuple):
    """A committed write, parsed from its directory ``write=<number>.<mode>.<run id>.<attempt>``."""

    number: int
    mode: WriteMode
    run_id: str
    path: str


class Store:
    """A read-only input directory overlaid with the changes written to an output directory.

    A run writes to a table at most once per mode. Writes already committed under the same
    ``run_id`` are skipped, so an interrupted run can be retried idempotently with its id.
    Without ``run_id`` every run gets a new id, and without ``output_dir`` writes go to a new
    directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_id: str | None = None,
    ):
        if not exists(spark, str(input_dir)):
            raise FileNotFoundError(f"The input folder {input_dir} does not exist.")
        if run_id is not None and not re.fullmatch(r"[\w-]+", run_id):
            raise ValueError(
                f"A run id takes letters, digits, '_' and '-' only, not {run_id!r}."
            )
        self.spark = spark
        self.input_dir = str(input_dir)
        self.run_id = run_id or uuid.uuid4().hex
        self._output_dir = None if output_dir is None else str(output_dir)
        self._inputs: dict[str, DataFrame] = {}
        self._group: str | None = None

    @cached_property
    def output_dir(self) -> str:
        """The directory that tables are written to."""
        self._output_dir = self._output_dir or new_checkpoint_path(self.spark)
        return self._output_dir

    def step(self, name: str | int) -> "Store":
        """Return a store scoped to one step of this run, which may write the same tables again."""
        step_store = Store(
            self.spark, self.input_dir, self.output_dir, f"{self.run_id}-{name}"
        )
        step_store._inputs = self._inputs
        return step_store

    def has(self, table: str, layout: str | None = None) -> bool:
        """Return whether the table exists as input or output. ``layout`` filters CSV inputs."""
        is_assessment = table == "assessment" or table in ASSESSMENT_KINDS
        output_tables = ASSESSMENT_KINDS if is_assessment else [table]
        return self._has_input(table, layout) or any(map(self.writes, output_tables))

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame.

        A missing stored or delivery table raises an error. Other missing tables are read as empty.
        """
        if table == "assessment" and any(map(self.writes, ASSESSMENT_KINDS)):
            return union_all(map(self.read, ASSESSMENT_KINDS))
        live_writes = self.live_writes(table)
        if not live_writes:
            is_required = table in (*STORED_TABLES, *ASSESSMENT_KINDS, *DELIVERY_TABLES)
            if is_required and not self.has(table):
                raise FileNotFoundError(
                    f"The input folder {self.input_dir} has no {table}."
                )
            return self._input(table)
        output_df = self.read_written(table)
        if live_writes[0].mode == "replace" or table not in SCHEMAS:
            return output_df
        input_df = self._input(table)
        if rewritten_partitions := set().union(*map(self._rewritten, live_writes)):
            input_df = input_df.filter(~in_partitions(table, rewritten_partitions))
        return input_df.union(output_df)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read several tables and return them in the given order."""
        return [self.read(table) for table in tables]

    def create_views(self, *tables: str) -> None:
        """Register a snapshot of each table as a temporary view with the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def read_written(self, table: str) -> DataFrame:
        """Read only the rows of the table that are stored in the output directory."""
        live_writes = self.live_writes(table)
        paths = [write.path for write in live_writes]
        if any(write.mode == "rewrite" for write in live_writes[1:]):
            paths = [path for dirs in self.partitions(table).values() for path in dirs]
        return (
            self._parquet(table, *paths)
            if paths
            else empty_table(self.spark, SCHEMAS[table])
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.finished(table, "replace") or self._write(table, df, "replace")

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the stored rows. Missing columns are null."""
        return self.finished(table, "append") or self._write(table, df, "append")

    def rewrite(self, table: str, df: DataFrame, changes: DataFrame) -> None:
        """Overwrite the table with ``df``, writing only the partitions present in ``changes``.

        ``df`` need not cover the other partitions. Nothing is written if ``changes`` is empty.
        """
        if table == "assessment":
            with self.together():
                for subtable, kind in ASSESSMENT_KINDS.items():
                    self.rewrite(
                        subtable,
                        *(t.filter(col("kind") == kind) for t in (df, changes)),
                    )
        elif table not in PARTITION_COLUMNS:
            if not changes.isEmpty():
                self.replace(table, df)
        elif not self.finished(table, "rewrite"):
            partitions = [
                row[0]
                for row in changes.select(PARTITION_COLUMNS[table]).distinct().collect()
            ]
            if partitions:
                self._write(
                    table,
                    _prepare_partition_rewrite(df, table, partitions),
                    "rewrite",
                    partitions,
                )

    def insert(
        self,
        table: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        mode: WriteMode = "append",
    ) -> DataFrame:
        """Append or replace rows, assigning new surrogate ids in ``order_by`` order.

        Dimensions get consecutive ids. Facts get ids with gaps, which saves a pass over the data.
        """
        assign_ids = consecutive_ids if table in REFERENCING_TABLES else increasing_ids
        return self.finished(table, mode) or self._write(
            table,
            assign_ids(df, id_column(table), self.highest_id(table) + 1, order_by),
            mode,
        )

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit the block's writes atomically on exit. Until then, reads do not see them."""
        if self._group:
            yield
            return
        self._group = f"{_GROUP_PREFIX}{uuid.uuid4().hex}"
        try:
            yield
            create_marker(self.spark, f"{self.output_dir}/_groups/{self._group}")
        finally:
            self._group = None

    @contextmanager
    def alongside(self, **reports: DataFrame) -> Iterator[None]:
        """Replace the named tables concurrently with the block, so reports do not delay a load."""
        report_store = Store(self.spark, self.input_dir, self.output_dir, self.run_id)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(report_store.replace),
                    table,
                    df,
                )
                for table, df in reports.items()
            ]
            yield
            for future in futures:
                future.result()

    def writes(self, table: str) -> list[Write]:
        """List all committed writes to the table, oldest first."""
        if self._output_dir is None:
            return []
        committed = []
        for marker in glob(self.spark, f"{self._output_dir}/{table}/write=*/_SUCCESS"):
            path = marker.rpartition("/")[0]
            number, mode, run_id, attempt = path.rpartition("=")[2].split(".")
            is_ungrouped = not attempt.startswith(_GROUP_PREFIX)
            if is_ungrouped or exists(
                self.spark, f"{self._output_dir}/_groups/{attempt}"
            ):
                committed.append(Write(int(number), mode, run_id, path))
        return sorted(committed)

    def live_writes(self, table: str) -> list[Write]:
        """List the writes in the current snapshot: the latest replacement and all later writes."""
        writes = self.writes(table)
        replace_indices = [
            index for index, write in enumerate(writes) if write.mode == "replace"
        ]
        return writes[max(replace_indices, default=0) :]

    def partitions(self, table: str) -> dict[Partition, list[str]]:
        """Map each written partition of the table to its current directories, oldest first."""
        partition_dirs: dict[Partition, list[str]] = {}
        for write in self.live_writes(table):
            for partition in self._rewritten(write):
                partition_dirs.pop(partition, None)
            for path in glob(self.spark, f"{write.path}/{PARTITION_COLUMNS[table]}=*"):
                partition_dirs.setdefault(_parse_partition(path), []).append(path)
        return partition_dirs

    def finished(self, table: str, mode: WriteMode) -> DataFrame | None:
        """Return the rows this run has already committed to the table in ``mode``, or None."""
        for write in self.writes(table):
            if (write.run_id, write.mode) == (self.run_id, mode):
                return self._parquet(table, write.path)
        return None

    def highest_id(self, table: str) -> int:
        """Return the maximum id in use, scanning as little data as possible."""
        id_col = id_column(table)
        is_assessment = table in ASSESSMENT_KINDS
        subtables = ASSESSMENT_KINDS if is_assessment else [table]
        appended_max_ids = {
            t: self._highest_appended(t) for t in subtables if t in _MONOTONIC_ID_TABLES
        }
        max_id = max(
            (value for value in appended_max_ids.values() if value is not None),
            default=None,
        )
        if max_id is not None:
            # Both assessment kinds share an id sequence, and the other may have been written since.
            other_dfs = [
                self.read_written(t)
                for t in subtables
                if appended_max_ids[t] is None and self.writes(t)
            ]
        else:
            base_table = "assessment" if is_assessment else table
            max_id = (
                _get_max_id([self.read(base_table)], id_col)
                if self.has(base_table)
                else None
            )
            # Skip dangling foreign keys, or orphaned facts would join to the new dimension rows.
            other_dfs = [
                self.read(t) for t in REFERENCING_TABLES.get(table, ()) if self.has(t)
            ]
        return _get_max_id(other_dfs, id_col, known=max_id) or 0

    def _highest_appended(self, table: str) -> int | None:
        """Return the max id of the latest non-empty append, or None if an overwrite followed it."""
        for write in takewhile(
            lambda write: write.mode == "append", self.writes(table)[::-1]
        ):
            max_id = _get_max_id([self._parquet(table, write.path)], id_column(table))
            if max_id is not None:
                return max_id
        return None

    def _has_input(self, table: str, layout: str | None = None) -> bool:
        name = "assessment" if table in ASSESSMENT_KINDS else table
        return exists(
            self.spark, f"{self.input_dir}/{name}.parquet"
        ) or has_delivered_files(self.spark, self.input_dir, table, layout)

    def _input(self, table: str) -> DataFrame:
        """Return the input table, listed once so all steps see the same files while more arrive."""
        if table not in self._inputs:
            self._inputs[table] = self._open_input(table)
        return self._inputs[table]

    def _open_input(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise LookupError(f"No job has written the table {table!r}.")
        if table in ASSESSMENT_KINDS:
            return self._input("assessment").filter(
                col("kind") == ASSESSMENT_KINDS[table]
            )
        path = f"{self.input_dir}/{table}.parquet"
        if exists(self.spark, path):
            return self.spark.read.schema(to_ddl(SCHEMAS[table])).parquet(path)
        if self._has_input(table):
            return read_delivered_files(self.spark, self.input_dir, table)
        return empty_table(self.spark, SCHEMAS[table])

    def _parquet(self, table: str, *paths: str) -> DataFrame:
        if table not in SCHEMAS:
            return self.spark.read.parquet(*paths)
        reader = self.spark.read.schema(to_ddl(SCHEMAS[table]))
        if table not in PARTITION_COLUMNS:
            return reader.parquet(*paths)
        reader = reader.option("basePath", f"{self.output_dir}/{table}")
        return reader.parquet(*paths).selectExpr(*SCHEMAS[table])

    def _rewritten(self, write: Write) -> set[Partition]:
        markers = (
            glob(self.spark, f"{write.path}/_rewrites.*")
            if write.mode == "rewrite"
            else ()
        )
        return set(map(_parse_partition, markers))

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: WriteMode,
        rewritten_partitions: Collection[Partition] = (),
    ) -> DataFrame:
        if table == "assessment":
            raise ValueError(f"Write assessments to {' or '.join(ASSESSMENT_KINDS)}.")
        if table in ASSESSMENT_KINDS:
            df = df.withColumn("kind", lit(ASSESSMENT_KINDS[table]))
        if table in SCHEMAS:
            df = conform_to_schema(df, SCHEMAS[table])
        write_number = (
            max((write.number for write in self.writes(table)), default=0) + 1
        )
        attempt = self._group or uuid.uuid4().hex[:8]
        path = f"{self.output_dir}/{table}/write={write_number:06}.{mode}.{self.run_id}.{attempt}"
        # Record every rewritten partition with a marker, since empty ones get no directory.
        for partition in rewritten_partitions:
            create_marker(self.spark, f"{path}/_rewrites.{partition}")
        writer = (
            _partitioned_writer(df, table) if table in PARTITION_COLUMNS else df.write
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(path, mode="append")
        if table in SCHEMAS:
            return self._parquet(table, path)
        return self.spark.read.schema(df.schema).parquet(path)


def in_partitions(table: str, partitions: Collection[Partition]) -> Column:
    """Return a predicate for the table's rows in the given partitions. It is never null."""
    column = PARTITION_COLUMNS[table]
    in_list = ", ".join(
        str(partition) for partition in partitions if partition is not None
    )
    predicate = expr(
        f"{column} IS NOT NULL AND {column} IN ({in_list})" if in_list else "false"
    )
    return predicate | col(column).isNull() if None in partitions else predicate


def _get_max_id(
    dfs: Sequence[DataFrame], id_col: str, known: int | None = None
) -> int | None:
    """Return the max of the ids in ``dfs`` and ``known``, which lets scans skip row groups."""
    if not dfs:
        return known
    ids = union_all(df.select(id_col) for df in dfs)
    higher_ids = ids if known is None else ids.filter(col(id_col) > known)
    max_id = higher_ids.agg(F.max(id_col)).first()[0]
    return known if max_id is None else max_id


def _prepare_partition_rewrite(
    df: DataFrame, table: str, partitions: Collection[Partition]
) -> DataFrame:
    """Filter to the given partitions, rebalancing only if a task could hit the open file limit.

    Such a task would buffer and sort all of its input. The rebalance splits skewed partitions, so
    each task gets either a few partitions or at most the advisory partition size.
    """
    df = df.filter(in_partitions(table, partitions))
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    if len(partitions) < _enable_concurrent_writers(df.sparkSession):
        return df
    return df.hint("rebalance", _SHUFFLE_PARTITIONS, PARTITION_COLUMNS[table])


def _partitioned_writer(df: DataFrame, table: str) -> DataFrameWriter:
    """Return a writer whose tasks each stream rows directly to one open file per partition.

    Skewed partitions then need no shuffle, and tasks do not buffer all their rows to sort them by
    partition, as they would by default. Only a task that hits the open file limit sorts its
    remaining rows.
    """
    _enable_concurrent_writers(df.sparkSession)
    writer = df.write.partitionBy(PARTITION_COLUMNS[table])
    return writer.option("parquet.block.size", _ROW_GROUP_BYTES)


def _enable_concurrent_writers(spark: SparkSession) -> int:
    """Enable concurrent output file writers for the session and return the open file limit.

    An existing positive limit is preserved. Spark's default of 0 is overridden even when set
    explicitly, as happens after the configuration has been saved and restored.
    """
    # Never reset this: a write in another thread may already have been planned without a sort.
    if int(spark.conf.get(_MAX_OPEN_FILES_KEY)) <= 0:
        spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    return int(spark.conf.get(_MAX_OPEN_FILES_KEY))


def _parse_partition(path: str) -> Partition:
    match = re.search(r"-?\d+$", path)
    return int(match[0]) if match else None
