"""Front coding of sorted suffix runs, and their k-way merge with an LCP loser tree.

A front-coded run stores each suffix as its ``lcp``, the length of its longest common prefix with
the previous suffix, and its remaining ``tail``. The merge (Bingmann, Sanders and Schimek, 2020)
works directly on this encoding and never compares bytes already covered by an ``lcp``.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    concat_text_bytes,
    lengths_to_offsets,
    run_offsets,
)
from spendloom.llm.hashing import BYTE_MASKS


def neighbour_lcps(strings: pa.Array) -> np.ndarray:
    """Return each string's common prefix length with the previous string, or 0 for the first."""
    data, offsets = concat_text_bytes(strings)
    view = sliding_uint64_view(data)
    lengths = np.diff(offsets)
    max_lcps = np.minimum(lengths, np.roll(lengths, 1))
    lcps = np.zeros(len(strings), np.int64)
    rows = np.arange(1, len(strings))
    while len(rows := rows[lcps[rows] < max_lcps[rows]]):
        diff_bits = (
            view[offsets[rows] + lcps[rows]] ^ view[offsets[rows - 1] + lcps[rows]]
        )
        prefix_mask = ~diff_bits & (diff_bits - np.uint64(1))
        lcps[rows] += np.searchsorted(BYTE_MASKS, prefix_mask, "right") - 1
        rows = rows[diff_bits == 0]
    return np.minimum(lcps, max_lcps)


def encode_runs(records: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """Front-code and compress records sorted by bucket and ``suffix`` into ``bucket, run`` rows."""
    boundaries = run_offsets(buckets)
    lcps = neighbour_lcps(records["suffix"])
    lcps[boundaries[:-1]] = 0
    data, offsets = concat_text_bytes(records["suffix"])
    split_offsets = np.append(
        np.column_stack([offsets[:-1], offsets[:-1] + lcps]), len(data)
    )
    encoded = (
        records.drop_columns("suffix")
        .append_column("lcp", pa.array(lcps, pa.uint16()))
        .append_column(
            "tail",
            to_binary_array(data, split_offsets).take(np.arange(1, 2 * len(lcps), 2)),
        )
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)

    def serialise_run(start: int, end: int) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
            writer.write_batch(encoded.slice(start, end - start))
        return sink.getvalue().to_pybytes()

    runs = pa.array(
        list(map(serialise_run, boundaries[:-1], boundaries[1:])), pa.binary()
    )
    return pa.record_batch({"bucket": buckets[boundaries[:-1]], "run": runs})


def decode_runs(runs: Iterable[pa.BinaryScalar]) -> tuple[pa.RecordBatch, np.ndarray]:
    """Deserialise runs into one batch of front-coded records, plus each run's offset into it."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = [
        pa.ipc.open_stream(run.as_py(), options=options).read_next_batch()
        for run in runs
    ]
    return pa.concat_batches(batches), lengths_to_offsets(
        [len(batch) for batch in batches]
    )


def restore_suffixes(encoded: pa.RecordBatch) -> pa.RecordBatch:
    """Rebuild the ``suffix`` column from front-coded records."""
    suffixes = [b""]
    for lcp, tail in zip(*get_lcps_and_tails(encoded)):
        suffixes.append(suffixes[-1][:lcp] + tail)
    restored = pa.array(suffixes[1:], pa.binary())
    return encoded.drop_columns(["lcp", "tail"]).append_column("suffix", restored)


def get_lcps_and_tails(encoded: pa.RecordBatch) -> tuple[list[int], list[bytes]]:
    """Return the ``lcp`` and ``tail`` columns as lists."""
    return np.asarray(encoded["lcp"]).tolist(), np.asarray(encoded["tail"]).tolist()


def merge_runs(
    lcps: Sequence[int], tails: Sequence[bytes], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge non-empty sorted runs, returning the sorted record indices and their LCP array.

    Each internal node stores the loser of its last comparison and that record's LCP with the
    winner. A new candidate carries its LCP with the last emitted record. The record with the larger
    LCP sorts first; bytes are compared only on a tie, starting after the common prefix.
    """
    n_runs = len(offsets) - 1
    leaves = np.repeat(np.arange(n_runs, 2 * n_runs), np.diff(offsets)).tolist() + [0]
    losers, loser_lcps = [None] * n_runs, [0] * n_runs
    pending_heads = list(offsets[:-1])
    order = []
    merged_lcps = []
    from_bytes = int.from_bytes

    while len(order) < len(tails):
        if pending_heads:
            record, record_lcp = pending_heads.pop(), 0
            node = leaves[record] >> 1
        else:
            node = leaves[record] >> 1
            record += 1
            # An exhausted run supplies a sentinel that loses every comparison.
            record_lcp = lcps[record] if leaves[record] == leaves[record - 1] else -1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > record_lcp:
                losers[node], record = record, losers[node]
                loser_lcps[node], record_lcp = record_lcp, loser_lcp
            elif loser_lcp == record_lcp >= 0:
                loser = losers[node]
                if loser is None:
                    losers[node] = record
                    break
                record_tail = tails[record][record_lcp - lcps[record] :]
                loser_tail = tails[loser][record_lcp - lcps[loser] :]
                tail_lcp = 0
                if record_tail[:1] == loser_tail[:1]:
                    n = min(len(record_tail), len(loser_tail))
                    diff_bits = from_bytes(record_tail[:n], "big") ^ from_bytes(
                        loser_tail[:n], "big"
                    )
                    tail_lcp = n - (diff_bits.bit_length() + 7) // 8
                    loser_lcps[node] = record_lcp + tail_lcp
                if (
                    loser_tail[tail_lcp : tail_lcp + 1]
                    < record_tail[tail_lcp : tail_lcp + 1]
                ):
                    losers[node], record = record, loser
            node >>= 1
        else:
            order.append(record)
            merged_lcps.append(record_lcp)
    return order, merged_lcps
