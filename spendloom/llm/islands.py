"""Blocking for the Jaccard join: split shingle sets into regions with no links between them.

Unrelated documents are all at a distance of almost 1 from each other and from any pivot, so the
triangle inequality cannot prune them. They are separated first by prefix filtering, using the
pigeonhole bounds of ``LinkRule``. The filters never separate a linked pair and only produce
candidates, which are verified later.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_binary_array,
    concat_text_bytes,
    split_batches,
    offsets_to_row_indices,
    run_offsets,
    take_rows,
)
from spendloom.llm.components import connected_components
from spendloom.llm.corpus import (
    KEY_TYPE,
    sort_for_determinism,
    checkpoint_and_free_shuffles,
    count_text_bytes,
)
from spendloom.llm.hashing import mix
from spendloom.llm.shingles import LinkRule, decode_shingle_sets
from spendloom.plans.lookup import attach

_MAX_BATCH_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20


def build_shingle_sets(texts: DataFrame, rule: LinkRule) -> DataFrame:
    """Return ``key, doc_id, n_shingles`` per row, plus ``shingles`` and ``digest`` for candidates.

    A document that shares too few of its prefix runs with the rest of the corpus cannot link to
    any other. This filters out most documents, whose sets are never stored or shuffled.
    """
    n_buckets = 1 + count_text_bytes(texts) // _TEXT_BYTES_PER_BUCKET
    # Rows with the same id share one count, which can only make the filter more permissive.
    texts = texts.withColumn("owner", F.coalesce("doc_id", F.lit(0)))
    shared_run_counts = checkpoint_and_free_shuffles(
        sort_for_determinism(texts.select("owner", "text"))
        .mapInArrow(
            partial(_bucket_prefix_runs, rule, n_buckets),
            "bucket long, runs binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_run_owners, "owner long")
        .groupBy("owner")
        .agg(F.count("*").alias("n_shared"))
    )
    schema = f"key {KEY_TYPE}, doc_id long, n_shingles long, shingles binary"
    shingle_sets = attach(texts, shared_run_counts, ["owner"]).mapInArrow(
        partial(_apply_prefix_filter, rule), schema
    )
    return checkpoint_and_free_shuffles(
        shingle_sets.withColumn("digest", F.unhex(F.md5("shingles")))
    )


def find_candidate_regions(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    """Return ``node, region`` for each distinct set that shares a region with another set.

    Two linked sets have a run in common among the rarest ``spoilable_runs + 1`` of each. Passages
    that many documents quote are never that rare, so they do not merge unrelated regions.
    """
    runs = nodes.select("node", "shingles").mapInArrow(
        partial(_explode_runs, rule), "node long, sure int, run long"
    )
    # Checkpoint because Spark only splits a skewed join if it shuffles both sides for that join.
    shared_runs = checkpoint_and_free_shuffles(
        runs.groupBy("run")
        .agg(F.count("*").alias("holders"), F.min("node").alias("root"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "root")
    edges = (
        runs.join(shared_runs, "run")
        .groupBy("node", "sure", "holders", "root")
        .count()
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter("so_far >= sure AND node != root")
    )
    components = connected_components(edges.select("node", "root").distinct())
    return components.withColumnRenamed("root", "region")


def _bucket_prefix_runs(
    rule: LinkRule, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        values, offsets = rule.sets(batch["text"])
        prefix_lengths = rule.leading_runs(np.diff(offsets))
        runs = rule.runs(values, offsets, prefix_lengths)
        order = np.argsort(runs)
        runs = runs[order]
        owners = np.repeat(np.asarray(batch["owner"]), prefix_lengths)[order]

        # Salt runs that repeat within this batch so that a frequent run cannot skew a bucket.
        # One owner is also emitted under the original hash, to match runs from other batches.
        group_offsets = run_offsets(runs)
        group_starts = group_offsets[:-1]
        group_sizes = np.diff(group_offsets)
        is_repeated = np.repeat(group_sizes > 1, group_sizes)
        salted_runs = mix(
            runs[is_repeated]
            + np.repeat(owners[group_starts], group_sizes)[is_repeated].view(np.uint64)
        )
        runs = np.append(runs[group_starts], salted_runs)
        owners = np.append(owners[group_starts], owners[is_repeated])

        buckets = (
            (runs >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        ).view(np.int64)
        order = np.argsort(buckets, kind="stable")
        bucket_offsets = run_offsets(buckets[order])
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_offsets[:-1]]],
                "runs": to_binary_array(runs[order], 8 * bucket_offsets),
                "owners": to_binary_array(owners[order], 8 * bucket_offsets),
            }
        )


def _find_shared_run_owners(bucket: pa.Table) -> pa.Table:
    runs, owners = (
        np.frombuffer(concat_text_bytes(bucket[name].combine_chunks())[0], np.int64)
        for name in ("runs", "owners")
    )
    order = np.argsort(runs)
    group_sizes = np.diff(run_offsets(runs[order]))
    return pa.table({"owner": owners[order[np.repeat(group_sizes > 1, group_sizes)]]})


def _apply_prefix_filter(
    rule: LinkRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        values, offsets = rule.sets(batch["text"])
        sizes = np.diff(offsets)
        n_shared = np.asarray(batch["n_shared"].fill_null(0))
        is_candidate = (n_shared >= rule.shared_runs(sizes)) & (sizes > 0)
        values, offsets = take_rows(values, offsets, np.flatnonzero(is_candidate))
        candidate_indices = pa.array(is_candidate.cumsum() - 1, mask=~is_candidate)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "shingles": to_binary_array(values, 8 * offsets).take(
                    candidate_indices
                ),
            }
        )


def _explode_runs(
    rule: LinkRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of each set; ``sure`` is the minimum number a linked set must share."""
    for batch in split_batches(batches, _MAX_BATCH_BYTES, "shingles"):
        values, offsets = decode_shingle_sets(batch["shingles"])
        sizes = np.diff(offsets)
        row_indices = offsets_to_row_indices(offsets)
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "sure": (sizes - rule.spoilable_runs(sizes)).astype(np.int32)[
                    row_indices
                ],
                "run": rule.runs(values, offsets, sizes).view(np.int64),
            }
        )
