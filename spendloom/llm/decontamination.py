"""Detect documents that contain benchmark items, even when passages are reordered.

A seed is an n-gram of ``min_match`` words. Documents and items are joined on seeds, and each pair
that could reach the threshold is scored by greedy string tiling. An item's coverage is the fraction
of its words in tiles. A size-capped Bloom filter drops most non-matching seeds before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
)
from spendloom.llm.corpus import (
    KEY_TYPE,
    document_text,
    select_keyed_texts,
    configure_arrow_batch_size,
    checkpoint_and_free_shuffles,
    exclude_documents,
)
from spendloom.llm.hashing import hash_alphanumeric_tokens, rolling_hashes
from spendloom.llm.tiling import Tile, greedy_string_tiling
from spendloom.plans.lookup import attach

MIN_MATCH, MIN_COVERAGE = 4, 0.5

_ITEM_SCHEMA = "item_id long, tokens array<long>, seeds array<long>"
_MAX_BATCH_BYTES = 1 << 20

# The Bloom filter probes three slices of each seed hash and is capped at 2**27 bits (16 MiB).
_PROBE_SHIFTS = (0, 18, 37)
_BITS_PER_SEED = 128
_MAX_ADDRESS_BITS = 27


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matching item count, ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the match with the highest coverage (lowest id
    breaks ties); for a clean document they are null, 0 and empty. Tiles use 0-based word positions.

    Words are lowercased runs of letters and digits. ``benchmark`` has ``item_id`` and ``text``;
    items are deduplicated by text, keeping the lowest id. A document or item with fewer than
    ``min_match`` words cannot contain a tile and never matches.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id", "tiles")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    matches = (
        _find_contaminated_pairs(documents, benchmark, min_match, min_coverage)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return attach(select_keyed_texts(documents).drop("text"), matches, ["key"]).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.tiles", F.array()).alias("tiles"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, preserving all columns."""
    contaminated_pairs = _find_contaminated_pairs(
        documents, benchmark, min_match, min_coverage
    )
    return exclude_documents(documents, contaminated_pairs.select("key").distinct())


def _find_contaminated_pairs(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``key, item, item_id, coverage, tiles`` for the pairs that meet ``min_coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("a tile needs a word, and min_coverage must lie in (0, 1]")
    configure_arrow_batch_size(documents.sparkSession)
    items = checkpoint_and_free_shuffles(
        benchmark.groupBy(document_text())
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .mapInArrow(partial(_tokenize_items, min_match), _ITEM_SCHEMA)
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("needed", F.ceil(F.size("tokens") * min_coverage - 1e-9))
    )
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    hits = checkpoint_and_free_shuffles(
        select_keyed_texts(documents)
        .mapInArrow(
            partial(_probe_bloom_filter, bloom_filter, min_match),
            f"key {KEY_TYPE}, seed long, place long",
        )
        .groupBy("key", "seed")
        .agg(F.collect_set("place").alias("places"))
    )
    candidate_pairs = (
        hits.join(_select_join_seeds(seeds, min_match), "seed")
        .groupBy("key", "item", "lacking")
        .count()
        .filter(F.col("count") * min_match >= F.col("lacking"))
    )
    # Mark the UDF as non-deterministic so that filtering on its result does not evaluate it twice.
    tiling_udf = F.arrow_udf(
        lambda tokens, shared_seeds: _tile_pairs(tokens, shared_seeds, min_match),
        "array<struct<item_start: long, doc_start: long, length: long>>",
    ).asNondeterministic()
    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        candidate_pairs.join(items, "item")
        .select("key", "item", F.posexplode("seeds").alias("start", "seed"))
        .groupBy("key", "item", "seed")
        .agg(F.min("start").alias("start"))
        .join(hits, ["key", "seed"])
        .groupBy("key", "item")
        .agg(F.collect_list(F.struct("start", "places")).alias("shared"))
        .join(items, "item")
        .withColumn("tiles", tiling_udf("tokens", "shared"))
        .filter(covered_words >= F.col("needed"))
        .select(
            "key",
            "item",
            "item_id",
            (covered_words / F.size("tokens")).alias("coverage"),
            "tiles",
        )
    )


def _select_join_seeds(seeds: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds to join on, with ``lacking``, the number of words they must still cover.

    Boilerplate shared across items, such as a question template, would pair each of them with every
    document containing it. These seeds are pruned as long as they cannot reach the threshold alone,
    and every pair is assumed to match them. They are still used for tiling.
    """
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "start")
    start_gap = F.abs(F.col("start") - F.lag("start").over(frequency_window))
    is_pruned = (F.col("count") > 1) & (F.col("reach") < F.col("needed"))
    pruned_words = F.max(F.when(is_pruned, F.col("reach")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    return (
        seeds.join(seeds.groupBy("seed").count(), "seed")
        .withColumn("new_words", F.least(start_gap, F.lit(min_match)))
        .withColumn("reach", F.sum("new_words").over(frequency_window))
        .withColumn("lacking", F.col("needed") - pruned_words)
        .filter(~is_pruned)
        .select("seed", "item", "lacking")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build the Bloom filter as 64-bit words. Overfilling it only adds false positives."""
    n_bits = 2 ** min(
        _MAX_ADDRESS_BITS, ((seeds.count() + 1) * _BITS_PER_SEED).bit_length()
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[np.asarray(nonzero_words["word"])] = nonzero_words["bits"]
    return bitset


def _tokenize_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        tokens, offsets = hash_alphanumeric_tokens(batch["text"])
        seed_counts = np.maximum(np.diff(offsets) - min_match + 1, 0)
        seeds = rolling_hashes(tokens, min_match)[
            concat_ranges(offsets[:-1], seed_counts)
        ]
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "tokens": to_list_array(tokens.view(np.int64), offsets),
                "seeds": to_list_array(
                    seeds.view(np.int64), lengths_to_offsets(seed_counts)
                ),
            }
        )


def _probe_bloom_filter(
    bloom_filter: Broadcast, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document seeds that pass the Bloom filter, with their starting word positions."""
    filter_bytes = bloom_filter.value.view(np.uint8)
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        tokens, offsets = hash_alphanumeric_tokens(batch["text"])
        seeds = rolling_hashes(tokens, min_match).view(np.int64)
        positions = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit_indices = (seeds >> shift) & (8 * len(filter_bytes) - 1)
            hit_indices = np.flatnonzero(
                (filter_bytes[bit_indices >> 3] >> (bit_indices & 7)) & 1
            )
            seeds = seeds[hit_indices]
            positions = positions[hit_indices]
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        hits = {
            "key": batch["key"].take(row_indices),
            "seed": seeds,
            "place": positions - offsets[row_indices],
        }
        yield pa.record_batch(hits).filter(
            positions + min_match <= offsets[row_indices + 1]
        )


def _tile_pairs(tokens: pa.Array, shared_seeds: pa.Array, min_match: int) -> pa.Array:
    """Tile each item against the document words in shared seeds; no others can be in a tile."""
    tilings = []
    for item_tokens, seeds in zip(tokens.to_pylist(), shared_seeds.to_pylist()):
        doc_tokens = {}
        for seed in seeds:
            for position in seed["places"]:
                doc_tokens.update(
                    enumerate(
                        item_tokens[seed["start"] : seed["start"] + min_match], position
                    )
                )
                doc_tokens.setdefault(position + min_match, None)
        positions = sorted(doc_tokens)
        tiles = greedy_string_tiling(
            item_tokens, [doc_tokens[position] for position in positions], min_match
        )
        tilings.append(
            sorted(tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles)
        )
    return pa.array(
        tilings, pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
    )
