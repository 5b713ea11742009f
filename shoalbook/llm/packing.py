"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a bounded number of windows (bins) open. A chunk goes to the window with the
tightest fit. If none has room, a new window is opened, and the fullest is emitted if the limit has
been reached. Windows still open at the end of a partition are merged with the leftovers of adjacent
partitions. Only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoalbook.llm.batches import split_batches
from shoalbook.llm.encoding import (
    TOKEN_ID_DTYPE,
    Encoder,
    broadcast_tokenizer,
    get_worker_encoder,
)
from shoalbook.llm.frames import prepare_arrow_input
from shoalbook.operators.lineage import checkpoint

# Sequence id layout, high to low bits: partition id, merged-leftover flag, serial number.
_SERIAL_BITS = 32
_SEQUENCES_PER_BATCH = 256
_PACKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


class DocumentChunk(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 256,
    merged_partitions: int = 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per :class:`DocumentChunk`, with its ``sequence_id`` and its ``offset`` in that
    sequence. Only documents longer than ``capacity`` are split, into full sequences and a
    remainder. Each task buffers up to ``open_windows`` sequences, or the leftovers of
    ``merged_partitions`` partitions.

    A null or empty text yields a chunk containing only ``end_id``. Duplicate rows are each packed,
    null ``doc_id`` values are preserved, other columns are ignored, and empty input returns no
    rows. Ties between windows go to the oldest.
    """
    if min(capacity, open_windows, merged_partitions) < 1:
        raise ValueError(
            "The capacity and the numbers of windows and partitions must be positive."
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_document_chunks(
            batches, get_worker_encoder(tokenizer), end_id, capacity
        )
        first_id = TaskContext.get().partitionId() << (_SERIAL_BITS + 1)
        return _to_packed_batches(
            pack_best_fit(chunks, capacity, open_windows), first_id
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        longest_first = [("length", "descending"), ("sequence_id", "ascending")]
        rows = leftovers.sort_by([*longest_first, ("offset", "ascending")])
        chunks = [
            DocumentChunk(**row)
            for row in rows.select(DocumentChunk._fields).to_pylist()
        ]
        first_id = (
            min(rows["sequence_id"].to_pylist()) >> _SERIAL_BITS | 1
        ) << _SERIAL_BITS
        windows = pack_best_fit(chunks, capacity, len(chunks))
        return pa.Table.from_batches(
            _to_packed_batches(windows, first_id), _PACKED_SCHEMA
        )

    # Packing depends on row order, so checkpoint the result before any downstream use.
    schema = from_arrow_schema(_PACKED_SCHEMA)
    packed = checkpoint(prepare_arrow_input(docs).mapInArrow(pack_partition, schema))
    partition_group = floor(
        shiftright("sequence_id", _SERIAL_BITS + 1) / merged_partitions
    )
    merged = (
        packed.where("is_leftover")
        .groupBy(partition_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT is_leftover").union(merged).drop("is_leftover")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` and ``token_ids``. A sequence is padded to ``capacity``
    unless its length is a power of two.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "token_ids")))["token_ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "token_ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded = rpad(
        "token_ids", (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    )
    return sequences.withColumn("token_ids", padded)


def pack_best_fit(
    chunks: Iterable[DocumentChunk], capacity: int, open_windows: int
) -> Iterator[tuple[list[DocumentChunk], bool]]:
    """Yield each packed window's chunks and whether it was still open at the end of the input."""
    windows_by_space: list[tuple[int, int, list[DocumentChunk]]] = []
    window_ids = count()
    for chunk in chunks:
        best_fit_index = bisect_left(windows_by_space, (chunk.length,))
        if best_fit_index < len(windows_by_space):
            free_space, window_id, window = windows_by_space.pop(best_fit_index)
        else:
            free_space = capacity
            window_id = next(window_ids)
            window = []
        window.append(chunk)
        if free_space == chunk.length:
            yield window, False
            continue
        if len(windows_by_space) == open_windows:
            yield windows_by_space.pop(0)[2], False
        insort(windows_by_space, (free_space - chunk.length, window_id, window))
    for _, _, window in windows_by_space:
        yield window, True


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[DocumentChunk]:
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches):
        encoded = encoder.encode(batch["text"]).to_pylist()
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids += end_bytes
            n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
            for start in range(0, n_tokens, capacity):
                chunk_ids = ids[
                    start
                    * TOKEN_ID_DTYPE.itemsize : (start + capacity)
                    * TOKEN_ID_DTYPE.itemsize
                ]
                yield DocumentChunk(
                    doc_id,
                    start,
                    len(chunk_ids) // TOKEN_ID_DTYPE.itemsize,
                    n_tokens,
                    chunk_ids,
                )


def _to_packed_batches(
    windows: Iterable[tuple[list[DocumentChunk], bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(enumerate(windows, first_id), _SEQUENCES_PER_BATCH):
        rows = []
        for sequence_id, (window, is_leftover) in window_batch:
            offset = 0
            for chunk in window:
                rows.append((*chunk, sequence_id, offset, is_leftover))
                offset += chunk.length
        yield pa.record_batch([list(column) for column in zip(*rows)], _PACKED_SCHEMA)
