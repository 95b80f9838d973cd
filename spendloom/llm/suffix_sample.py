"""Minimizer-based suffix sampling, and duplicate substring detection on the sorted suffixes.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the position with
the smallest hash among those at least ``key_length`` bytes before the window's end. Equal windows
select the same relative position, so their anchors' suffixes start with the same key and land in
the same bucket. Adjacent windows usually share an anchor and are represented by a single record:

- ``id``, ``mark``: the document key;
- ``start``, ``end``: the byte range covered by the windows;
- ``suffix``: the bytes from the anchor onwards;
- ``before``: the bytes before the anchor, reversed;
- ``slot``: a hash of the anchor's key. A bucket is a range of slots.

A record with an empty suffix is a marker for a span that is already known to be a duplicate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm import suffix_runs
from spendloom.llm.arrays import (
    byte_lengths,
    sliding_uint64_view,
    concat_text_bytes,
    merge_spans,
    split_batches,
    run_offsets,
)
from spendloom.llm.hashing import BYTE_MASKS, GOLDEN_RATIO_64, hash_spans, mix

SPAN_COLUMNS = ("id", "mark", "start", "end")

# Anchors are selected in chunks of 2**16 positions, packing a 16-bit hash above a 16-bit position.
_PLACES = 1 << 16
_BLOCK_RECORDS = 60_000
_MAX_BATCH_BYTES = 5 << 20


@dataclass(frozen=True)
class SuffixSample:
    """Anchor sampling parameters and the per-task operations on the sampled records."""

    min_length: int
    key_length: int
    n_slots: int

    def count_slots(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``slot, n_records`` counts, deduplicating records within each block."""
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            data, offsets = concat_text_bytes(batch["text"])
            for _, start, _, end, slot in self._places(data, offsets):
                unique_indices = np.unique(
                    hash_spans(data, start, end), return_index=True
                )[1]
                slots, counts = np.unique(slot[unique_indices], return_counts=True)
                yield pa.record_batch({"slot": slots, "n_records": counts})

    def sort_texts(
        self,
        batches: Iterable[pa.RecordBatch],
        hot_slots: np.ndarray,
        slots_per_bucket: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the texts' records as sorted ``bucket, run`` rows, skipping ``hot_slots``."""
        for records in self._records(batches, hot_slots, inside=False):
            yield self._sorted_runs(records, slots_per_bucket)

    def put_off(
        self, batches: Iterable[pa.RecordBatch], hot_slots: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Defer records in ``hot_slots`` as spans with ``text``, empty for known duplicates."""
        for records in self._records(batches, hot_slots, inside=True):
            records = self._without_twins(records, self.n_slots)
            separator = pa.scalar(b"")
            before = pc.binary_reverse(records["before"])
            text = pc.binary_join_element_wise(before, records["suffix"], separator)
            yield records.select(SPAN_COLUMNS).append_column("text", text)

    def sort_again(
        self, batches: Iterable[pa.RecordBatch], slots_per_bucket: int
    ) -> Iterator[pa.RecordBatch]:
        """Repartition runs, which arrive ordered by bucket, into finer buckets."""
        for batch in split_batches(batches, _MAX_BATCH_BYTES, "run"):
            front_coded, _ = suffix_runs.decode_runs(batch["run"])
            yield self._sorted_runs(
                suffix_runs.restore_suffixes(front_coded), slots_per_bucket
            )

    def repeats(self, bucket: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return the spans of its duplicate windows."""
        records, offsets = suffix_runs.decode_runs(bucket["run"])
        merged = suffix_runs.merge_runs(
            *suffix_runs.get_lcps_and_tails(records), offsets.tolist()
        )
        order, lcps = map(np.array, merged)
        same_key = lcps >= self.key_length
        is_candidate = same_key | np.roll(same_key, -1)
        matches = self._match_windows(
            records.take(order[is_candidate]), lcps[is_candidate]
        )
        is_marker = np.asarray(records["lcp"]) + byte_lengths(records["tail"]) == 0
        return pa.Table.from_batches(
            [matches, records.select(SPAN_COLUMNS).filter(is_marker)]
        )

    def _places(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of (row, start, anchor, end, slot), with positions relative to ``data``."""
        is_long_enough = np.diff(offsets) >= self.min_length
        if not is_long_enough.any():
            return
        change_points, anchors = self._anchors(data)
        ends = offsets[1:][is_long_enough] - self.min_length + 1
        bounds = np.unique(
            np.concatenate([change_points, offsets[:-1][is_long_enough], ends])
        )
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        valid_indices = np.flatnonzero(
            bounds[:-1] + self.min_length <= offsets[rows + 1]
        )
        for block in np.array_split(
            valid_indices, -(-len(valid_indices) // _BLOCK_RECORDS)
        ):
            anchor = anchors[np.searchsorted(change_points, bounds[block], "right") - 1]
            slot = self._slots(hash_spans(data, anchor, anchor + self.key_length))
            yield rows[block], bounds[block], anchor, bounds[
                block + 1
            ] + self.min_length - 1, slot

    def _anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts where the anchor changes, and those anchors (leftmost on ties)."""
        view = sliding_uint64_view(data)
        mask = BYTE_MASKS[min(self.key_length, 8)]
        view = view[: len(data) - self.key_length + 1]
        width = self.min_length - self.key_length + 1
        positions = np.arange(_PLACES, dtype=np.uint32)
        change_points, anchors = [], []
        for chunk_start in range(0, len(view) - width + 1, _PLACES - width + 1):
            hashes = (
                view[chunk_start : chunk_start + _PLACES] & mask
            ) * GOLDEN_RATIO_64 >> np.uint64(48)
            minima = (
                hashes.astype(np.uint32) << np.uint32(16) | positions[: len(hashes)]
            )
            covered = 1
            while step := min(covered, width - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            starts = run_offsets(minima)[:-1]
            change_points.append(chunk_start + starts)
            anchors.append(chunk_start + minima[starts].astype(np.int64) % _PLACES)
        change_points = np.concatenate(change_points)
        anchors = np.concatenate(anchors)
        starts = run_offsets(anchors)[:-1]
        return change_points[starts], anchors[starts]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_slots)).view(np.int64)

    def _records(
        self, batches: Iterable[pa.RecordBatch], slots: np.ndarray, inside: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of records whose slot is in the sorted ``slots`` if ``inside``, else the rest."""

        def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            parts = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            return pa.array(parts, pa.binary())

        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            data, offsets = concat_text_bytes(batch["text"])
            shift = np.asarray(batch["start"]) - offsets[:-1]
            for block in self._places(data, offsets):
                in_slots = slots.searchsorted(block[-1], "right") > slots.searchsorted(
                    block[-1]
                )
                row, start, anchor, end, slot = (
                    column[in_slots == inside] for column in block
                )
                if len(row):
                    yield pa.record_batch(
                        {
                            "id": batch["id"].take(row),
                            "mark": batch["mark"].take(row),
                            "start": start + shift[row],
                            "end": end + shift[row],
                            "slot": slot,
                            "before": pc.binary_reverse(
                                slice_bytes(data, start, anchor)
                            ),
                            "suffix": slice_bytes(data, anchor, end),
                        }
                    )

    def _sorted_runs(
        self, records: pa.RecordBatch, slots_per_bucket: int
    ) -> pa.RecordBatch:
        records = self._without_twins(records, slots_per_bucket)
        buckets = np.asarray(records["slot"]) // slots_per_bucket
        order = np.argsort(buckets, kind="stable")
        return suffix_runs.encode_runs(records.take(order), buckets[order])

    def _without_twins(
        self, records: pa.RecordBatch, slots_per_bucket: int
    ) -> pa.RecordBatch:
        """Return markers for duplicates, then the distinct records sorted by bucket and suffix.

        Each block therefore shuffles a text's suffixes only once, however many copies it has.
        """
        sort_keys = records.append_column(
            "bucket", np.asarray(records["slot"]) // slots_per_bucket
        )
        order = [(name, "ascending") for name in ("bucket", "suffix", "before")]
        records = records.take(pc.sort_indices(sort_keys, order))
        equal = (
            pc.equal(records[name][1:], records[name][:-1])
            for name in ("suffix", "before")
        )
        equals_previous = np.append(False, pc.and_(*equal))

        duplicates = records.select(SPAN_COLUMNS).filter(
            equals_previous | np.roll(equals_previous, -1)
        )
        spans = _merge_overlapping_spans(duplicates)
        span_hashes = mix(
            (np.asarray(spans["mark"]) + np.asarray(spans["start"])).view(np.uint64)
        )
        empty_bytes = pa.repeat(b"", len(spans))
        columns = [*spans.columns, self._slots(span_hashes), empty_bytes, empty_bytes]
        markers = pa.record_batch(columns, records.schema)
        return pa.concat_batches([markers, records.filter(~equals_previous)])

    def _match_windows(
        self, records: pa.RecordBatch, lcps: np.ndarray
    ) -> pa.RecordBatch:
        """Return the spans of duplicate windows, given suffix-sorted records and their LCP array.

        Windows that start ``lead`` bytes before their anchors are equal if their records share
        a ``suffix`` prefix up to the window's end and a ``before`` prefix back to its start.
        Every window of a record contains its anchor, so its duplicates form a single span.
        """
        before_order = np.asarray(pc.sort_indices(records["before"]), np.int64)
        before_lcps = suffix_runs.neighbour_lcps(records["before"].take(before_order))
        min_lead = np.full(len(records), -1)
        max_lead = np.full(len(records), -1)
        for lead in range(self.min_length - self.key_length + 1):
            group_ids = np.cumsum(lcps < self.min_length - lead) << 32
            group_ids[before_order] += np.cumsum(before_lcps < lead)
            order = np.argsort(group_ids, kind="stable")
            pairs = np.flatnonzero(np.diff(group_ids[order]) == 0)
            duplicates = np.concatenate([order[pairs], order[pairs + 1]])
            min_lead[duplicates[min_lead[duplicates] < 0]] = max_lead[duplicates] = lead
        anchors = np.asarray(records["start"]) + byte_lengths(records["before"])
        start = anchors - max_lead
        end = anchors - min_lead + self.min_length
        return pa.record_batch(
            [records["id"], records["mark"], start, end], SPAN_COLUMNS
        ).filter(max_lead >= 0)


def _merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping spans within each document."""
    spans = spans.sort_by([(name, "ascending") for name in SPAN_COLUMNS])
    ids, marks, starts, ends = (np.asarray(spans[name]) for name in SPAN_COLUMNS)
    doc_bounds = np.union1d(run_offsets(ids), run_offsets(marks))
    # Texts are under 2**32 bytes, so the high bits separate documents and encode each one's first row.
    doc_bases = np.repeat(doc_bounds[:-1], np.diff(doc_bounds)) << 32
    starts, ends = merge_spans(doc_bases + starts, doc_bases + ends)
    rows = starts >> 32
    return pa.record_batch(
        [ids[rows], marks[rows], starts % 2**32, ends % 2**32], SPAN_COLUMNS
    )
