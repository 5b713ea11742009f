"""Executor-side steps of :mod:`shoalbook.llm.jaccard_join` that operate on Arrow batches."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shoalbook.llm.batches import from_byte_buffers, prefix_sums, split_batches
from shoalbook.llm.segments import SizeBands, SegmentIndex
from shoalbook.llm.shingles import are_similar, hash_shingle_sets, build_shingle_set

# A *member* is a shingle set in one size band. Its id is the set id with the band in the low bits.
BAND_BITS = 8
BLOCK_KEY = ["band", "cell", "is_tied", "slot"]
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "set_id": pa.int64(),
        "home": pa.int32(),
        "equal_segments": pa.list_(pa.int32()),
        "spare_segments": pa.int32(),
    }
)
EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

_POSTINGS_PER_BATCH = 500_000
_EDGES_PER_BATCH = 10_000
# The lowest bit of a signature flags that the map task already saw it in two members.
_IS_SHARED = 1


class _BlockMember(NamedTuple):
    block: tuple
    is_visitor: bool
    doc_id: int
    text: bytes
    elements: np.ndarray


class JaccardTasks:
    """Arrow batch functions for the join, configured with a shingle size and threshold."""

    def __init__(self, shingle_words: int, threshold: Fraction):
        if shingle_words < 1:
            raise ValueError("A shingle has at least one word.")
        self._words = shingle_words
        self._threshold = threshold
        self._bands = SizeBands(threshold)

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, key and pigeonhole filter bounds of each text's shingle set."""
        for batch in split_batches(batches):
            rows = batch.drop_columns("text").to_pylist()
            for row, shingle_hashes in zip(
                rows, hash_shingle_sets(batch["text"], self._words)
            ):
                size = row["n_shingles"] = len(shingle_hashes)
                if size:
                    bands = self._bands.listed_in(size)
                    row["set_key"], row["set_id"] = _hash_set(shingle_hashes)
                    row["home"], row["spare_segments"] = bands[
                        0
                    ], self._bands.spare_segments(size)
                    row["equal_segments"] = [
                        self._bands.equal_segments(size, b) for b in bands
                    ]
            yield pa.RecordBatch.from_pylist(rows, PROFILE_SCHEMA)

    def scatter(
        self, batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit (signature, member) postings, packed into one binary value per bucket and batch.

        When several members share a signature, only one posting goes to the signature's bucket.
        The rest are already flagged as shared, so they are spread across buckets to avoid skew.
        """
        for signatures, members in self._postings(batches):
            signatures, members, is_first, is_shared = _group_by_signature(
                signatures, members
            )
            bucket_ids = (
                np.where(is_first, signatures, signatures ^ members) >> BAND_BITS
            ) % buckets
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            postings = np.column_stack([signatures | is_shared, members])[order]
            unique_bucket_ids, counts = np.unique(bucket_ids[order], return_counts=True)
            packed = from_byte_buffers(
                postings, prefix_sums(counts) * postings[0].nbytes
            ).cast(pa.binary())
            yield pa.record_batch({"bucket": unique_bucket_ids, "postings": packed})

    def gather(self, bucket: pa.Table) -> pa.Table:
        """Return the postings in a bucket whose signature is shared by multiple members."""
        postings = np.frombuffer(
            b"".join(bucket["postings"].to_pylist()), np.int64
        ).reshape(-1, 2)
        signatures, members, _, is_shared = _group_by_signature(*postings.T)
        return pa.table(
            {"signature": signatures[is_shared], "member": members[is_shared]}
        )

    def tie(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the rows whose ``text`` is similar to ``leader_text``, and drop both columns."""
        for batch in split_batches(batches):
            text_columns = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("text", "leader_text")
            )
            shingle_sets = (
                (build_shingle_set(text, self._words) for text in column)
                for column in text_columns
            )
            is_similar = [
                are_similar(member, leader, self._threshold)
                for member, leader in zip(*shingle_sets)
            ]
            yield batch.drop_columns(["text", "leader_text"]).filter(is_similar)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit edges connecting all similar pairs. Input must be sorted by block, probe rows last."""
        edges = []
        for (band, _, is_tied, *_), members in groupby(
            self._seats(batches), lambda member: member.block
        ):
            edges += (
                {"a": a, "b": b}
                for a, b in self._link_block(band, is_tied, members)
                if a != b
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges, EDGE_SCHEMA)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, EDGE_SCHEMA)

    def _postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        def flatten_buffer() -> tuple[np.ndarray, np.ndarray]:
            members = np.repeat(
                list(buffer), [len(signatures) for signatures in buffer.values()]
            )
            return (
                np.concatenate(list(buffer.values())).view(np.int64) & ~_IS_SHARED,
                members,
            )

        buffer: dict[int, np.ndarray] = {}
        for batch in split_batches(batches):
            for shingle_hashes in filter(
                len, hash_shingle_sets(batch["text"], self._words)
            ):
                _, set_id = _hash_set(shingle_hashes)
                for band in self._bands.listed_in(len(shingle_hashes)):
                    buffer[set_id << BAND_BITS | band] = self._bands.subsets(
                        shingle_hashes, band
                    )[0]
            if sum(map(len, buffer.values())) >= _POSTINGS_PER_BATCH:
                yield flatten_buffer()
                buffer.clear()
        if buffer:
            yield flatten_buffer()

    def _seats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockMember]:
        for batch in split_batches(batches):
            yield from map(
                _BlockMember,
                zip(*(batch[name].to_pylist() for name in [*BLOCK_KEY, "shift"])),
                batch["is_visitor"].to_pylist(),
                batch["doc_id"].to_pylist(),
                batch["text"].cast(pa.binary()).to_pylist(),
                hash_shingle_sets(batch["text"], self._words),
            )

    def _link_block(
        self, band: int, is_tied: bool, members: Iterable[_BlockMember]
    ) -> Iterator[tuple[int, int]]:
        """Index a block's build rows, self-join them, then stream the probe rows against the index."""
        sides = groupby(members, lambda member: member.is_visitor)
        is_probe_only, build_rows = next(sides)
        if is_probe_only:
            return
        build_rows = list(build_rows)
        index = SegmentIndex(
            self._bands, band, [member.elements for member in build_rows]
        )
        doc_ids = [member.doc_id for member in build_rows]
        labels = np.array([min(doc_ids)] * len(doc_ids) if is_tied else doc_ids)

        def probe(member: _BlockMember, matched_labels: set[int]) -> set[int]:
            is_candidate = index.candidates(member.elements) & ~np.isin(
                labels, list(matched_labels)
            )
            probe_shingles = None
            for i in index.similar(
                member.elements, np.flatnonzero(is_candidate)
            ).tolist():
                if (label := int(labels[i])) not in matched_labels:
                    probe_shingles = probe_shingles or build_shingle_set(
                        member.text, self._words
                    )
                    candidate_shingles = build_shingle_set(
                        build_rows[i].text, self._words
                    )
                    if are_similar(probe_shingles, candidate_shingles, self._threshold):
                        matched_labels.add(label)
            if len(matched_labels) > 1:
                labels[np.isin(labels, list(matched_labels))] = min(matched_labels)
            return matched_labels

        for i, member in enumerate(build_rows):
            if (
                self._bands.home(len(member.elements)) == band
                and (labels != labels[i]).any()
            ):
                probe(member, {int(labels[i])})
        for _, probe_rows in sides:
            for member in probe_rows:
                if matched_labels := probe(member, set()):
                    yield member.doc_id, min(matched_labels)
        yield from zip(doc_ids, labels.tolist())


def _hash_set(shingle_hashes: np.ndarray) -> tuple[bytes, int]:
    """Return a set's 128-bit key and a shorter id. Id collisions only produce extra candidates."""
    key = xxh3_128_digest(shingle_hashes.tobytes())
    return key, int.from_bytes(key[:8], signed=True) >> BAND_BITS


def _group_by_signature(
    signatures: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort postings by signature, flagging the first of each group and the shared signatures."""
    order = np.argsort(signatures)
    flagged_signatures = signatures[order]
    members = members[order]
    signatures = flagged_signatures & ~_IS_SHARED
    is_first = np.append(True, signatures[1:] != signatures[:-1])
    implies_shared = (flagged_signatures != signatures) | (
        ~is_first & (members != np.roll(members, 1))
    )
    is_shared = np.logical_or.reduceat(implies_shared, np.flatnonzero(is_first))[
        is_first.cumsum() - 1
    ]
    return signatures, members, is_first, is_shared
