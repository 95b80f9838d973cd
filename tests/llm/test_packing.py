"""Tests for sequence packing against the reference tokenizer and a linear best-fit search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.packing import (
    POSITION_DTYPE,
    as_matrix,
    pack_best_fit,
    pack_documents,
)
from spendloom.llm.tokenizer import ColumnEncoder, Vocabulary
from tests.llm.support import corpus, edge_case_rows, random_text
from tests.support import collect_sorted_rows, read_stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def unpack_sequences(sequences, vocabulary, seq_length):
    """Validate each sequence's layout and return all segments as (doc_id, offset, token_ids)."""
    table = sequences.toArrow()
    ids = as_matrix(table["input_ids"].combine_chunks(), vocabulary.dtype)
    positions = as_matrix(table["position_ids"].combine_chunks(), POSITION_DTYPE)
    rows = table.drop_columns(["input_ids", "position_ids"]).to_pylist()
    assert (
        ids.shape
        == positions.shape
        == (len({(r["shard"], r["row"]) for r in rows}), seq_length)
    )
    segments = []
    for n, row in enumerate(rows):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (ids[n, bounds[-1] :] == vocabulary.end_of_text).all()
        assert not positions[n, bounds[-1] :].any()
        segment_metadata = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(bounds), strict=True
        )
        for doc_id, offset, (start, end) in segment_metadata:
            assert np.array_equal(positions[n, start:end], np.arange(end - start))
            segments.append((doc_id, offset, tuple(ids[n, start:end].tolist())))
    return segments


def reference_segments(rows, vocabulary, seq_length):
    encode = vocabulary.encoding().encode_ordinary
    eot_id = vocabulary.end_of_text
    documents = [(doc_id, (*encode(text or ""), eot_id)) for doc_id, text, *_ in rows]
    return [
        (doc_id, offset, ids[offset : offset + seq_length])
        for doc_id, ids in documents
        for offset in range(0, len(ids), seq_length)
    ]


def test_best_fit_assigns_segment_to_fullest_sequence_that_fits():
    rng = random.Random(5)
    for capacity in (1, 7, 8, 100):
        lengths = sorted((rng.randint(1, capacity) for _ in range(300)), reverse=True)
        remaining = []
        for length, seq_index in zip(lengths, pack_best_fit(lengths, capacity)):
            best_fit = min(
                (free for free in remaining if free >= length), default=capacity
            )
            remaining += [capacity] * (seq_index == len(remaining))
            assert remaining[seq_index] == best_fit
            remaining[seq_index] -= length


def test_column_encoder_matches_reference_tokenizer(vocabulary):
    rng = random.Random(6)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "word",
        "é",
        "12",
        "!",
        "\u00a0",
        "\u3000",
        "\x85",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, offsets = ColumnEncoder(vocabulary)(pa.array(texts))
    encode = vocabulary.encoding().encode_ordinary
    eot_id = vocabulary.end_of_text
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*encode(t), eot_id] for t in texts
    ]


def test_long_whitespace_run_round_trips(vocabulary):
    text = " " * 2_000_000 + "x"
    ids, _ = ColumnEncoder(vocabulary)(pa.array([text]))
    assert vocabulary.encoding().decode(ids[:-1].tolist()) == text


def test_edge_case_rows_round_trip(spark, vocabulary):
    sequences = pack_documents(
        corpus(spark, edge_case_rows()), vocabulary, 100, shard_bytes=50_000
    )
    segments = unpack_sequences(sequences, vocabulary, 100)
    assert Counter(segments) == Counter(
        reference_segments(edge_case_rows(), vocabulary, 100)
    )


def test_result_is_independent_of_partitioning(spark, vocabulary):
    documents = corpus(spark, [random_text(n % 17, n) for n in range(200)])
    single_partition_df, multi_partition_df = (
        pack_documents(documents.repartition(n), vocabulary, 64, 5_000) for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_duplicate_rows_are_distributed_across_shards(spark, vocabulary):
    sequences = pack_documents(
        corpus(spark, [(1, random_text(10, 0))] * 900), vocabulary, 64, 10_000
    )
    docs_per_shard = defaultdict(int)
    for shard, doc_ids in collect_sorted_rows(sequences, "shard", "doc_ids"):
        docs_per_shard[shard] += len(doc_ids)
    assert sum(docs_per_shard.values()) == 900 and max(docs_per_shard.values()) < 150


def test_handles_empty_texts_and_empty_input(spark, vocabulary):
    eot_only_df = pack_documents(corpus(spark, ["", None]), vocabulary, 4)
    assert collect_sorted_rows(eot_only_df, "cu_seqlens", "doc_ids") == [
        ([0, 1, 2], [0, 1])
    ]
    assert collect_sorted_rows(pack_documents(corpus(spark, []), vocabulary)) == []


def test_query_packs_sample_losslessly_with_minimal_padding(
    spark, sample_dir, vocabulary
):
    sequences = queries.packed_sequences(spark, sample_dir)
    segments = unpack_sequences(sequences, vocabulary, 2048)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert sorted(segments) == sorted(reference_segments(rows, vocabulary, 2048))
    assert sum(len(ids) for *_, ids in segments) > 0.99 * 2048 * sequences.count()
