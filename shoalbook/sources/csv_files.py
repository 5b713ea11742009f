"""Read a folder of delivered CSV files into the delivery tables.

The directory structure determines each file's layout::

    captures/**          official catches          -> capture_feed
    series/<layout>*     local series              -> series_feed
    <layout>/**          everything else, by line  -> file_lines

Each record occupies one line. Catch or series lines that have malformed quoting or end before the
quantity field are routed to ``damaged_lines``, as are fragments of multiline quoted fields.

``file_name`` is the path relative to the folder and ``sent_at`` is the file's modification time.
``row_id`` is ordered by modification time, file name and position within the file. Files are only
listed up front. A job scans just the layouts it uses, and assigning row IDs does not copy or
shuffle any rows.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    parse_url,
    raise_error,
    replace,
    sequence,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from shoalbook.functions.csv_lines import parse_field, is_damaged, split_fields
from shoalbook.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small_result
from shoalbook.operators.numbering import consecutive_ids, row_index_in_partition
from shoalbook.operators.rows import union_all
from shoalbook.sources.deliveries import with_fields
from shoalbook.sources.folders import exists, glob, escape_glob
from shoalbook.sources.layouts import (
    CAPTURE,
    CAPTURE_LAYOUT,
    LINE_LAYOUTS,
    SERIES_LAYOUTS,
)
from shoalbook.sources.schemas import SCHEMAS
from shoalbook.sources.shapes import conform_to_schema, empty_table

SPLIT_BYTES = 128 * 2**20

_FIELDS_BY_LAYOUT = {CAPTURE: CAPTURE_LAYOUT, **SERIES_LAYOUTS}
# Maps table -> layout -> subfolder.
_FOLDERS_BY_TABLE = {
    "capture_feed": {CAPTURE: "captures"},
    "series_feed": dict.fromkeys(SERIES_LAYOUTS, "series"),
    "file_lines": {layout: layout for layout in LINE_LAYOUTS},
}
_FOLDERS_BY_TABLE["damaged_lines"] = (
    _FOLDERS_BY_TABLE["capture_feed"] | _FOLDERS_BY_TABLE["series_feed"]
)

_ROWS_PER_SPLIT = 2**31
_SPLIT_KEY = ["_path", "_split"]


def has_delivered_files(
    spark: SparkSession, folder: str, table: str, layout: str | None = None
) -> bool:
    """Return whether a subfolder, even an empty one, exists for the table or the given layout."""
    subfolders = {
        name
        for key, name in _FOLDERS_BY_TABLE.get(table, {}).items()
        if layout in (None, key)
    }
    return any(exists(spark, f"{folder}/{name}") for name in subfolders)


def list_delivered_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the ``file_name`` and ``sent_at`` of a table's files without opening them."""
    paths = [
        path
        for patterns in _get_path_patterns(spark, folder, table, None).values()
        for path in patterns
    ]
    files = (
        _list_file_metadata(spark, folder, paths)
        if paths
        else empty_table(spark, SCHEMAS[table])
    )
    return files.select("file_name", "sent_at")


def read_delivered_files(
    spark: SparkSession,
    folder: str,
    table: str,
    file_names: Sequence[str] | None = None,
    after_row_id: int = 0,
) -> DataFrame:
    """Read a delivery table's files as raw text, optionally restricted to ``file_names``."""
    dfs = [empty_table(spark, SCHEMAS[table])]
    if not (paths_by_layout := _get_path_patterns(spark, folder, table, file_names)):
        return dfs[0]
    files = _list_file_metadata(
        spark,
        folder,
        [path for patterns in paths_by_layout.values() for path in patterns],
    )
    split_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(SPLIT_BYTES)
    )
    splits = files.withColumn("_split", explode(split_offsets))
    splits = consecutive_ids(splits, "_rank", 0, ["sent_at", "file_name", "_split"])
    num_extra_splits = splits.filter("_split > 0").count()
    splits = broadcast_if_small_result(splits)

    split_rank = coalesce(
        "_rank", raise_error(lit("A file changed while it was being listed."))
    )
    row_id = split_rank * _ROWS_PER_SPLIT + col("_place") + after_row_id
    for layout, patterns in paths_by_layout.items():
        lines = _scan_lines(spark, patterns)
        if "line_no" in SCHEMAS[table]:
            lines = _with_line_numbers(lines, num_extra_splits)
        lines = lines.join(splits, [*_SPLIT_KEY, "_modified"], "left").withColumn(
            "row_id", row_id
        )
        rows = (
            lines
            if table == "file_lines"
            else _parse_lines(lines, layout, table == "damaged_lines")
        )
        dfs.append(
            conform_to_schema(rows.withColumn("layout", lit(layout)), SCHEMAS[table])
        )
    return union_all(dfs)


def _get_path_patterns(
    spark: SparkSession, folder: str, table: str, names: Sequence[str] | None
) -> dict[str, list[str]]:
    """Return the path patterns to read for each layout.

    Whole directories are used where possible because Spark lists their contents in parallel.
    """
    layout_by_subfolder = {
        name: layout for layout, name in _FOLDERS_BY_TABLE[table].items()
    }
    if names is None:
        names = [
            name
            for name in layout_by_subfolder
            if name != "series" and exists(spark, f"{folder}/{name}")
        ]
        series_paths = (
            glob(spark, f"{folder}/series/[^_.]*")
            if "series" in layout_by_subfolder
            else ()
        )
        names += [f"series/{path.rpartition('/')[2]}" for path in series_paths]
    paths_by_layout = defaultdict(list)
    for name in names:
        subfolder = name.partition("/")[0]
        if subfolder in layout_by_subfolder:
            layout = (
                _infer_series_layout(name)
                if subfolder == "series"
                else layout_by_subfolder[subfolder]
            )
            paths_by_layout[layout].append(escape_glob(f"{folder}/{name}"))
    return paths_by_layout


def _infer_series_layout(name: str) -> str:
    layout_pattern = "|".join(sorted(SERIES_LAYOUTS, key=len, reverse=True))
    if match := re.match(f"series/({layout_pattern})(?![a-z])", name):
        return match[1]
    raise ValueError(
        f"The name of {name} must begin with its layout: {', '.join(SERIES_LAYOUTS)}."
    )


def _list_file_metadata(
    spark: SparkSession, folder: str, paths: list[str]
) -> DataFrame:
    root = urlsplit(glob(spark, folder)[0]).path.rstrip("/")
    encoded_path = parse_url("_metadata.file_path", lit("PATH"))
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        substr(decoded_path, lit(len(root) + 2)).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("sent_at"),
        col("modificationTime").alias("_modified"),
        col("_metadata.file_path").alias("_path"),
        "length",
    )


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their 1-based position (``_place``) in fixed :data:`SPLIT_BYTES` splits.

    By default, Spark sizes splits by the cores currently available and packs small ones into one
    partition. A scan keeps the configuration of the session that created it, so a dedicated
    session is used to fix the split size.
    """
    session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", SPLIT_BYTES)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session.read.text(paths, recursiveFileLookup=True).select(
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("_modified"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        (row_index_in_partition() + 1).alias("_place"),
    )


def _with_line_numbers(lines: DataFrame, num_extra_splits: int) -> DataFrame:
    """Add ``line_no``, counting lines per split first only if some file spans multiple splits."""
    if not num_extra_splits:
        return lines.withColumn("line_no", col("_place"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    line_offsets = (
        lines.groupBy(*_SPLIT_KEY)
        .count()
        .withColumn("_above", cumulative_count - col("count"))
    )
    line_offsets = line_offsets.filter("_split > 0")
    line_offsets = (
        broadcast(line_offsets)
        if num_extra_splits <= BROADCAST_MAX_ROWS
        else line_offsets
    )
    line_no = zeroifnull("_above") + col("_place")
    return lines.join(line_offsets, _SPLIT_KEY, "left").withColumn("line_no", line_no)


def _parse_lines(lines: DataFrame, layout: str, return_damaged: bool) -> DataFrame:
    """Parse valid lines into the layout's columns, or return malformed ones if ``return_damaged``."""
    line = col("line")
    field_names = list(_FIELDS_BY_LAYOUT[layout])
    data_lines = lines.filter("(_split > 0 OR _place > 1) AND line != ''")
    tokenized = with_fields(data_lines, when(~is_damaged(line), split_fields(line)))
    is_valid = zeroifnull(array_size("fields")) > field_names.index("quantity")
    columns = {
        name: parse_field(col("fields"), index, "string")
        for index, name in enumerate(field_names)
    }
    return (
        tokenized.filter(~is_valid)
        if return_damaged
        else tokenized.filter(is_valid).withColumns(columns)
    )
