"""Read and write token ids as Arrow stream files of fixed-length sequences.

The token ids of all documents are concatenated in ``doc_id`` order and packed into sequences and
shards. A shard is an uncompressed Arrow IPC stream with one row per sequence:

``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of bool, false only where a shard's last sequence is padded
``doc_ids``         ids of the documents that start in the sequence
``doc_offsets``     start offset of each of those documents within the sequence

An IPC stream has no footer, so the manifest records the byte offset of each batch in its file.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shoalbook.llm import files
from shoalbook.llm.batches import to_byte_buffers, split_batches
from shoalbook.llm.encoding import (
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
    get_worker_encoder,
)
from shoalbook.llm.frames import prepare_arrow_input
from shoalbook.operators.lineage import checkpoint

_SHARDS_PER_BLOCK = 4096
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_sequences": pa.int32(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and write one shard per id range to a new directory.

    Returns the manifest: one row per shard with its ``file``, its counts, and its global
    ``first_token`` and ``first_sequence`` offsets.

    A null or empty text is encoded as just ``eos_id``. Null ids sort first, rows that share an id
    are all written, ordered by text hash, and other columns are ignored. Empty input yields an
    empty manifest.
    """
    if min(sequence_length, batch_sequences) < 1:
        raise ValueError("Sequences and batches must have a positive length.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = get_worker_encoder(tokenizer)
        id_dtype = (
            np.uint16 if max(encoder.vocabulary_size - 1, eos_id) < 2**16 else np.uint32
        )
        file_name = files.make_attempt_file_name(".arrows")
        with files.create(f"{output_dir}/{file_name}") as sink:
            writer = _ShardWriter(sink, id_dtype, sequence_length, batch_sequences)
            for batch in chain([first_batch], batches):
                data, offsets = to_byte_buffers(encoder.encode(batch["text"]))
                bounds = offsets // TOKEN_ID_DTYPE.itemsize
                token_ids = np.insert(
                    data.view(TOKEN_ID_DTYPE).astype(id_dtype), bounds[1:], eos_id
                )
                writer.add(
                    token_ids, batch["doc_id"], bounds[:-1] + np.arange(len(batch))
                )
            stats = writer.close()
        shard = {"shard": TaskContext.get().partitionId(), "file": file_name, **stats}
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        prepare_arrow_input(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = checkpoint(
        sorted_docs.mapInArrow(write_shard, from_arrow_schema(_SHARD_SCHEMA))
    )
    return files.commit_manifest(_add_shard_offsets(shards), output_dir)


def read_token_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``token_ids`` and ``n_tokens``.

    ``start`` is the document's global token offset, excluding padding.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_random_access(f"{input_dir}/{shard['file']}") as source:
                yield from _iter_document_batches(
                    pa.ipc.open_stream(source), shard["first_token"]
                )

    shards = files.repartition_by_file(
        files.read_manifest(spark, input_dir).select("file", "first_token")
    )
    documents = shards.mapInArrow(read_shards, from_arrow_schema(_DOCUMENT_SCHEMA))
    return documents.withColumn(
        "n_tokens", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


class TokenShard:
    """Random access to the sequences of one shard (a manifest row), for use in a training loop."""

    def __init__(self, input_dir: str, shard: Row):
        self._shard = shard
        self._source = files.open_random_access(f"{input_dir}/{shard['file']}")
        self._schema = pa.ipc.open_stream(self._source).schema

    def __len__(self) -> int:
        return self._shard["n_sequences"]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and mask, both zero-copy if the file is memory-mapped."""
        batch_index, row_index = divmod(
            range(len(self))[index], self._shard["batch_sequences"]
        )
        self._source.seek(self._shard["batch_offsets"][batch_index])
        batch = pa.ipc.read_record_batch(
            pa.ipc.read_message(self._source), self._schema
        )
        token_ids = batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True)
        return token_ids, batch["attention_mask"][row_index].values


class _ShardWriter:
    """Packs a stream of token ids into batches of sequences, buffering less than one batch."""

    def __init__(
        self, sink: pa.NativeFile, id_dtype: type, length: int, batch_sequences: int
    ):
        self._sink = sink
        self._length = length
        self._batch_sequences = batch_sequences
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        # Arrow writes the schema with the first batch, so write an empty batch to make the
        # recorded offsets point at record batches rather than at the schema.
        self._stream.write_batch(pa.RecordBatch.from_pylist([], self._schema))
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.empty(0, np.int64)
        self._batch_offsets: list[int] = []
        self._n_documents = self._n_tokens = 0

    def add(
        self, token_ids: np.ndarray, doc_ids: pa.Array, doc_starts: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.concatenate(
            [self._doc_starts, doc_starts + len(self._ids)]
        )
        self._ids = np.concatenate([self._ids, token_ids])
        self._n_documents += len(doc_ids)
        self._n_tokens += len(token_ids)
        while len(self._ids) >= self._length * self._batch_sequences:
            self._write(self._batch_sequences)

    def close(self) -> dict:
        if len(self._ids):
            self._write(-(-len(self._ids) // self._length))
        self._stream.close()
        return {
            "n_documents": self._n_documents,
            "n_tokens": self._n_tokens,
            "n_sequences": -(-self._n_tokens // self._length),
            "batch_sequences": self._batch_sequences,
            "batch_offsets": self._batch_offsets,
        }

    def _write(self, n_sequences: int) -> None:
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        mask = np.arange(size) < len(token_ids)
        bounds = np.searchsorted(
            self._doc_starts, np.arange(n_sequences + 1) * self._length
        )
        n_docs = bounds[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(
                np.pad(token_ids, (0, size - len(token_ids))), self._length
            ),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            pa.ListArray.from_arrays(bounds, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(bounds, self._doc_starts[:n_docs] % self._length),
        ]
        self._batch_offsets.append(self._sink.tell())
        self._stream.write_batch(pa.record_batch(columns, self._schema))
        self._ids = self._ids[size:]
        self._doc_ids, self._doc_starts = (
            self._doc_ids[n_docs:],
            self._doc_starts[n_docs:] - size,
        )


def _add_shard_offsets(shards: DataFrame) -> DataFrame:
    """Add global offsets with a two-level prefix sum, so no single task processes all shards."""
    size_cols = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    shards = shards.withColumn("block", floor(col("shard") / _SHARDS_PER_BLOCK))
    block_totals = shards.groupBy("block").agg(
        *(F.sum(size).alias(size) for size in size_cols.values())
    )
    block_window = Window.orderBy("block")
    shard_window = Window.partitionBy("block").orderBy("shard")
    block_offsets = [
        (F.sum(size).over(block_window) - col(size)).alias(name)
        for name, size in size_cols.items()
    ]
    return (
        shards.join(block_totals.select("block", *block_offsets), "block")
        .withColumns(
            {
                name: col(name) + F.sum(size).over(shard_window) - col(size)
                for name, size in size_cols.items()
            }
        )
        .drop("block")
    )


def _iter_document_batches(
    stream: pa.RecordBatchReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Split a shard at document boundaries. A batch's last document may continue in the next."""
    pending_docs: list[tuple[int | None, int, list[np.ndarray]]] = []
    for batch in stream:
        token_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        sequence_indices = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
        offsets = batch["doc_offsets"].flatten().to_numpy()
        starts = sequence_indices * batch["input_ids"].type.list_size + offsets
        continuation, *chunks = np.split(
            token_ids.to_numpy().astype(TOKEN_ID_DTYPE), starts
        )
        if pending_docs:
            pending_docs[-1][2].append(continuation)
        for doc_id, start, chunk in zip(
            batch["doc_ids"].flatten().to_pylist(), starts, chunks
        ):
            pending_docs.append((doc_id, token_offset + start, [chunk]))
        token_offset += len(token_ids)
        yield _build_document_batch(pending_docs[:-1])
        del pending_docs[:-1]
    yield _build_document_batch(pending_docs)


def _build_document_batch(
    docs: list[tuple[int | None, int, list[np.ndarray]]],
) -> pa.RecordBatch:
    rows = [
        {"doc_id": doc_id, "start": start, "token_ids": b"".join(chunks)}
        for doc_id, start, chunks in docs
    ]
    return pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
