"""Exact token counts using a two-tier map-side lookup.

The first pass finds the most frequent pre-tokens in the corpus and broadcasts their token counts
as a compact hash table. The second pass looks up every pre-token in that table and falls back to
the worker's cached encoder on a miss. Neither the texts nor their pre-tokens are shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from shoalbook.llm.batches import to_byte_buffers, split_batches, segment_sums
from shoalbook.llm.encoding import Encoder, broadcast_tokenizer, get_worker_encoder
from shoalbook.llm.frames import prepare_arrow_input
from shoalbook.llm.key_table import MAX_KEY_BYTES, KeyTable

_SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<long>"
_COUNTS_SCHEMA = pa.schema({"pre_token": pa.binary(), "count": pa.int64()})


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_entries: int = 2**16, fan_in: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, without truncation or special tokens.

    The counts match the tokenizer's regardless of the lookup table's contents; ``n_pre_tokens`` and
    ``n_table_hits`` give the table's hit rate. The broadcast uses at most 42 bytes per entry, and
    no process merges more than ``fan_in`` summaries of up to ``table_entries`` entries each.

    A null or empty text has 0 tokens. Every row is counted, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and empty input yields no rows.
    """
    if table_entries < 1 or fan_in < 2:
        raise ValueError("The table needs an entry, and a merge at least two lists.")
    spark = docs.sparkSession
    docs = prepare_arrow_input(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _summarize_top_k(
            _count_pre_tokens(batches, get_worker_encoder(tokenizer)), table_entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summarize_top_k(_unpack_summaries(batches), table_entries)

    summaries = docs.select("text").mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    n_partitions = summaries.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    top_pre_tokens = next(merge_summaries(summaries.toArrow().to_batches()))[
        "pre_tokens"
    ].flatten()
    length_table = spark.sparkContext.broadcast(
        _build_length_table(top_pre_tokens, get_worker_encoder(tokenizer))
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, (keys, slots, lengths) = (
            get_worker_encoder(tokenizer),
            length_table.value,
        )
        for batch in split_batches(batches):
            pre_tokens = encoder.pre_tokens(batch["text"])
            entry_ids = KeyTable(keys, slots).find(pre_tokens.distinct)
            token_counts = lengths[entry_ids].astype(np.int64)
            is_hit = entry_ids > 0
            token_counts[~is_hit] = encoder.lengths_of(
                pre_tokens.distinct.filter(~is_hit)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": segment_sums(
                        token_counts[pre_tokens.codes], pre_tokens.bounds
                    ),
                    "n_pre_tokens": np.diff(pre_tokens.bounds),
                    "n_table_hits": segment_sums(
                        is_hit[pre_tokens.codes], pre_tokens.bounds
                    ),
                }
            )

    return docs.withColumn("n_bytes", octet_length("text").cast("long")).mapInArrow(
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_pre_tokens long, n_table_hits long",
    )


def _build_length_table(
    pre_tokens: pa.Array, encoder: Encoder
) -> tuple[np.ndarray, ...]:
    """Return the arrays of a pre-token hash table, plus the token counts indexed by entry id."""
    table = KeyTable.with_room(len(pre_tokens))
    table.add(pre_tokens, np.arange(len(pre_tokens)) + 1)
    return *table, np.append(0, encoder.lengths_of(pre_tokens)).astype(np.int16)


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.Table]:
    for batch in split_batches(batches):
        pre_tokens = encoder.pre_tokens(batch["text"])
        fits_key = np.diff(to_byte_buffers(pre_tokens.distinct)[1]) <= MAX_KEY_BYTES
        yield pa.table(
            [
                pre_tokens.distinct.filter(fits_key),
                np.bincount(pre_tokens.codes)[fits_key],
            ],
            _COUNTS_SCHEMA,
        )


def _unpack_summaries(summaries: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in summaries:
        yield pa.table([column.flatten() for column in batch.columns], _COUNTS_SCHEMA)


def _summarize_top_k(count_tables: Iterable[pa.Table], k: int) -> pa.RecordBatch:
    """Return one row with the approximate top ``k`` pre-tokens, pruning after each input table."""
    top_k = _COUNTS_SCHEMA.empty_table()
    for counts in count_tables:
        groups = pa.concat_tables([top_k, counts]).group_by(
            "pre_token", use_threads=False
        )
        top_k = groups.aggregate([("count", "sum")]).rename_columns(
            _COUNTS_SCHEMA.names
        )
        if len(top_k) > k:
            top_k = top_k.take(np.argpartition(-top_k["count"].to_numpy(), k)[:k])
    list_columns = [
        pa.ListArray.from_arrays([0, len(top_k)], column.combine_chunks())
        for column in top_k
    ]
    return pa.record_batch(list_columns, ["pre_tokens", "counts"])
