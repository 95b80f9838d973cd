"""Pack tokenized documents into training sequences by best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a sequence, and no tokens are dropped. The resulting
segments are hash-partitioned into shards of bounded size. Each shard processes its segments longest
first and assigns each to the fullest sequence that can still hold it.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_binary_array,
    byte_lengths,
    concat_text_bytes,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    run_offsets,
)
from spendloom.llm.corpus import (
    document_id,
    document_text,
    sort_for_determinism,
    configure_arrow_batch_size,
    count_text_bytes,
)
from spendloom.llm.tokenizer import ColumnEncoder, Vocabulary

POSITION_DTYPE = np.dtype("<u2")

_SEGMENT_SCHEMA = "doc_id long, salt long, offset long, ids binary"
_SEQUENCE_SCHEMA = (
    "shard long, row long, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)
_MAX_BATCH_BYTES = 5 << 20
_SEGMENT_OVERHEAD = 32


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed training sequence, identified by ``shard`` and ``row``.

    - ``input_ids``: ``sequence_length`` ids of ``vocabulary.dtype``. The first ``n_tokens`` are
      document tokens, and the rest are padded with the end-of-text id.
    - ``position_ids``: one 16-bit position per token, restarting at 0 for each segment; 0 in padding.
    - ``cu_seqlens``: the cumulative segment lengths, from 0 to ``n_tokens``.
    - ``doc_ids`` and ``doc_offsets``: each segment's document and its token offset in that document.

    Every document ends with the end-of-text id, so a null or empty text encodes to just that id.
    Duplicate rows are all packed and are spread across shards; a null id stays null in ``doc_ids``.
    Segments of equal length are ordered by id and offset, so with unique ids the result does not
    depend on the input partitioning. A shard holds the tokens of about ``shard_bytes`` of text.
    """
    if not 0 < sequence_length <= 2**16:
        raise ValueError("sequence_length must be between 1 and 65536")
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        document_id(), F.make_valid_utf8(document_text()).alias("text")
    )
    n_shards = 1 + count_text_bytes(texts, per_row=_SEGMENT_OVERHEAD) // shard_bytes
    texts = sort_for_determinism(texts).withColumn(
        "place", F.monotonically_increasing_id()
    )
    padding = np.full(sequence_length, vocabulary.end_of_text, vocabulary.dtype)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = 0
        for segments in _coalesce_batches(batches, 4 * shard_bytes):
            sequences = _pack_segments(segments, padding, first_row)
            first_row += len(sequences)
            yield sequences

    return (
        texts.mapInArrow(
            partial(_split_into_segments, vocabulary, sequence_length), _SEGMENT_SCHEMA
        )
        .withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "salt", "offset"), F.lit(n_shards))
        )
        .drop("salt")
        .groupBy("shard")
        .applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode a batch of stored ``input_ids`` or ``position_ids`` to a matrix for a data loader."""
    return np.frombuffer(concat_text_bytes(column)[0], dtype).reshape(len(column), -1)


class CapacityTree:
    """A segment tree over the remaining capacities of open sequences.

    A leaf stores its capacity if some sequence has exactly that much left, and 0 otherwise. An
    internal node stores the maximum of its children. Finding the best fit therefore takes one
    root-to-leaf traversal, regardless of the number of sequences.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._sequences[remaining].append(sequence)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and its remaining capacity, or return None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        sequence = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return sequence, remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sequence index of each segment, assigned by best fit in the given order."""
    tree = CapacityTree(capacity)
    assignments = []
    n_sequences = 0
    for length in lengths:
        sequence, remaining = tree.take(length) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence + 1)
        tree.add(sequence, remaining - length)
        assignments.append(sequence)
    return assignments


def _split_into_segments(
    vocabulary: Vocabulary, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = ColumnEncoder(vocabulary)
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        token_ids, offsets = encode(batch["text"])
        segment_counts = -(-np.diff(offsets) // sequence_length)
        row_indices = np.repeat(np.arange(len(batch)), segment_counts)
        doc_offsets = concat_ranges(0, segment_counts) * sequence_length
        segment_offsets = np.append(offsets[row_indices] + doc_offsets, len(token_ids))

        # Salt only rows with duplicate ids, which would otherwise skew a single shard.
        doc_ids = np.asarray(batch["doc_id"].fill_null(-(2**63)))
        _, id_indices, id_counts = np.unique(
            doc_ids, return_inverse=True, return_counts=True
        )
        salt = np.where(id_counts[id_indices] > 1, np.asarray(batch["place"]), 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "salt": salt[row_indices],
                "offset": doc_offsets,
                "ids": to_binary_array(token_ids, segment_offsets * token_ids.itemsize),
            }
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a shard into one batch, or several if it is much larger than planned."""
    buffer = []
    for batch in batches:
        if sum(part.nbytes for part in buffer) >= flush_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.concat_batches(buffer)


def _pack_segments(
    segments: pa.RecordBatch, padding: np.ndarray, first_row: int
) -> pa.RecordBatch:
    """Pack the segments into sequences, each initialized as a copy of ``padding``."""
    segments = segments.append_column(
        "length", byte_lengths(segments["ids"]) // padding.itemsize
    )
    tie_breakers = [(name, "ascending") for name in ("doc_id", "offset", "ids")]
    segments = segments.sort_by([("length", "descending"), *tie_breakers])
    assignments = np.array(
        pack_best_fit(np.asarray(segments["length"]).tolist(), len(padding))
    )
    segments = segments.take(np.argsort(assignments, kind="stable"))

    row_offsets = run_offsets(assignments := np.sort(assignments))
    lengths = np.asarray(segments["length"])
    token_offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[row_offsets])
    token_mask = np.arange(len(padding)) < n_tokens[:, None]

    input_ids = np.tile(padding, (len(n_tokens), 1))
    input_ids[token_mask] = np.frombuffer(
        concat_text_bytes(segments["ids"])[0], padding.dtype
    )
    position_ids = np.zeros(token_mask.shape, POSITION_DTYPE)
    positions = np.arange(len(padding), dtype=POSITION_DTYPE)
    position_ids[token_mask] = np.concatenate(
        [positions[:length] for length in lengths.tolist()]
    )
    cu_seqlens = np.insert(
        token_offsets[1:] - token_offsets[row_offsets[assignments]], row_offsets[:-1], 0
    ).astype(np.int32)

    row_numbers = np.arange(len(row_offsets))
    return pa.record_batch(
        {
            "shard": segments["shard"].take(row_offsets[:-1]),
            "row": first_row + row_numbers[:-1],
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": to_binary_array(input_ids, row_numbers * input_ids[0].nbytes),
            "position_ids": to_binary_array(
                position_ids, row_numbers * position_ids[0].nbytes
            ),
            "cu_seqlens": to_list_array(cu_seqlens, row_offsets + row_numbers),
            "doc_ids": to_list_array(segments["doc_id"], row_offsets),
            "doc_offsets": to_list_array(segments["offset"], row_offsets),
        }
    )
