"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts and front-codes the suffixes of its texts, then sends one run to each bucket. Each
bucket merges its runs with a loser tree, which also yields the common prefix lengths that identify
duplicates. Only about one suffix in ninety has to be sorted (see ``suffix_sample``). The result is
still exact: hashes only sample and partition the suffixes, and matches are confirmed on the bytes.

A skewed key that is too frequent for one bucket, such as part of a common footer, is deferred to a
later pass. Its windows are resampled with longer keys to spread them across buckets; in the final
pass the key is the whole window.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import byte_lengths, split_batches
from spendloom.llm.corpus import (
    sort_for_determinism,
    select_keyed_texts,
    configure_arrow_batch_size,
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    count_text_bytes,
)
from spendloom.llm.suffix_sample import SPAN_COLUMNS, SuffixSample
from spendloom.plans.lookup import attach

_SPAN_SCHEMA = "id long, mark long, start long, end long"
_OUTPUT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_RUN_SCHEMA = "bucket long, run binary"
_SLOTS_PER_BUCKET = 16
_MAX_BATCH_BYTES = 1 << 20


def remove_repeats(
    documents: DataFrame,
    min_length: int = 200,
    bucket_records: int = 60_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id, n_bytes``, its ``removed`` spans, and its ``kept`` UTF-8 bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
    position, in the same row or any other. No occurrence is kept, so duplicate rows become empty.
    Spans are maximal ``start, end`` byte ranges with an exclusive end, and may split a character.
    A null text is treated as empty. ``bucket_records`` is the number of suffixes a task merges at a
    time, and ``fan_out`` is the maximum number of runs it emits per block; neither affects the
    result.
    """
    if not 1 <= min_length <= 10_000 or fan_out < 2:
        raise ValueError(
            "min_length must lie between 1 and 10,000, and fan_out be at least 2"
        )
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_keyed_texts(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    pending = texts.select("key.*", F.lit(0).cast("long").alias("start"), "text")
    span_dfs = []
    for key_length in sorted(
        {ceil(min_length * fraction) for fraction in (1 / 8, 2 / 3, 11 / 12, 1)}
    ):
        spans, pending = _find_repeated_spans(
            pending, min_length, key_length, bucket_records, fan_out
        )
        span_dfs.append(spans)
        if pending is None:
            break

    with_spans = attach(
        texts, _merge_document_spans(reduce(DataFrame.union, span_dfs)), ["key"]
    )
    return with_spans.withColumn(
        "removed", F.coalesce("removed", F.array())
    ).mapInArrow(_remove_spans, _OUTPUT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    key_length: int,
    bucket_records: int,
    fan_out: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the duplicate spans found at this key length, and any deferred text fragments."""
    texts = texts.filter(F.length("text") >= min_length)
    stride = ceil((min_length - key_length + 1) / 2)
    n_records = count_text_bytes(texts, per_row=stride - min_length) / stride
    n_tasks = min(
        get_shuffle_partitions(texts.sparkSession),
        ceil(20 * n_records / bucket_records),
    )
    n_buckets = max(1, n_tasks, ceil(n_records / bucket_records))
    sample = SuffixSample(min_length, key_length, n_buckets * _SLOTS_PER_BUCKET)

    skewed_slots = _find_skewed_slots(texts, sample, bucket_records // 2)
    skewed_slots_bc = texts.sparkSession.sparkContext.broadcast(skewed_slots)
    texts = sort_for_determinism(texts)
    runs = _shuffle_runs(texts, sample, skewed_slots_bc, fan_out)
    spans = checkpoint_and_free_shuffles(
        runs.groupBy("bucket").applyInArrow(
            lambda runs: sample.repeats(runs), _SPAN_SCHEMA
        )
    )
    if not len(skewed_slots):
        return spans, None

    def defer_skewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sample.put_off(batches, skewed_slots_bc.value)

    deferred = checkpoint_and_free_shuffles(
        texts.mapInArrow(defer_skewed, f"{_SPAN_SCHEMA}, text binary").hint("rebalance")
    )
    return (
        spans.union(deferred.filter("length(text) = 0").select(*SPAN_COLUMNS)),
        deferred,
    )


def _find_skewed_slots(
    texts: DataFrame, sample: SuffixSample, max_records: int
) -> np.ndarray:
    """Collect the slots with over half a bucket of records, so at most two slot ids per bucket."""
    if sample.key_length == sample.min_length:
        return np.zeros(0, np.int64)
    skewed_slots = (
        texts.select("text")
        .mapInArrow(sample.count_slots, "slot long, n_records long")
        .groupBy("slot")
        .agg(F.sum("n_records").alias("n_records"))
        .filter(F.col("n_records") > max_records)
    )
    return np.sort(checkpoint_and_free_shuffles(skewed_slots).toArrow()["slot"])


def _shuffle_runs(
    texts: DataFrame, sample: SuffixSample, skewed_slots_bc: Broadcast, fan_out: int
) -> DataFrame:
    """Build each bucket's sorted runs. With many buckets, shuffle in stages to keep runs long."""
    widths = [_SLOTS_PER_BUCKET]
    while sample.n_slots > widths[0] * fan_out:
        widths.insert(0, widths[0] * fan_out)
    runs = texts.mapInArrow(
        lambda batches: sample.sort_texts(batches, skewed_slots_bc.value, widths[0]),
        _RUN_SCHEMA,
    )
    for width in widths[1:]:
        shuffled = runs.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "run"
        )
        runs = shuffled.mapInArrow(
            lambda batches, width=width: sample.sort_again(batches, width), _RUN_SCHEMA
        )
    return runs


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and return ``key, removed``."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("key", F.struct("id", "mark"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("opens").over(doc_window))
        .groupBy("key", "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        deduped_texts = map(
            strip_spans, batch["text"].to_pylist(), batch["removed"].to_pylist()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths(batch["text"]),
                "removed": batch["removed"],
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
