"""Exact Jaccard similarity self-join of documents, in the metric space of their shingle sets.

Identical sets are deduplicated into one node, and ``islands`` builds the initial regions. Each
region is partitioned into the Voronoi cells of a few pivots; a set near a boundary is replicated
to neighboring cells as required by the triangle inequality. Cells are partitioned recursively, by
Spark while they are too large for one task and inside the task after that. Sets in the leaf cells
are compared exactly.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm import pivots
from spendloom.llm.components import connected_components
from spendloom.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    configure_arrow_batch_size,
    checkpoint_and_free_shuffles,
)
from spendloom.llm.islands import find_candidate_regions, build_shingle_sets
from spendloom.llm.shingles import LinkRule
from spendloom.plans.groups import top_k
from spendloom.plans.lookup import attach

MAX_REGION_SHINGLES = 2 << 20

# Fixed cost per set, in shingles, so that the capacity also limits the number of sets per task.
_SET_OVERHEAD = 1024

_MEMBER_COLUMNS = ("region", "node", "n_rows", "resident", "shingles")
_CELL_ASSIGNMENT_SCHEMA = (
    "region long, node long, n_rows long, resident boolean, shingles binary,"
    " home long, cells array<long>, distance double"
)


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    region_shingles: int = MAX_REGION_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` and ``n_links`` (linked row count) for each row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's set is its
    distinct shingles, identified by 64-bit hashes; a text shorter than ``shingle_words`` yields one
    shingle. Two rows are linked if the Jaccard similarity of their sets is at least ``similarity``.
    Duplicate rows are therefore linked, but a text without words never is. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null.
    ``region_shingles`` limits how much one task compares at a time and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. Near-duplicates can then be connected
    through a pivot, whereas counting their links may take a quadratic number of comparisons.
    """
    rule = _build_link_rule(shingle_words, similarity)
    rows = _assign_components(documents, rule, region_shingles, count_links)
    groups = rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    region_shingles: int = MAX_REGION_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of ``jaccard_groups``.

    The row with the smallest id is kept; null ids sort last, and a hash of the text breaks ties.
    Texts without words are always kept.
    """
    rule = _build_link_rule(shingle_words, similarity)
    duplicate_keys = (
        _assign_components(documents, rule, region_shingles, count_links=False)
        .filter("first IS NOT NULL")
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    rows = attach(select_keyed_rows(documents), duplicate_keys, ["key"], weight="count")
    representative_row = F.min_by("row", F.to_json("row")).alias("row")
    deduplicated = rows.filter("stays").groupBy("key").agg(representative_row)
    return (
        rows.filter("stays IS NULL").select("row.*").union(deduplicated.select("row.*"))
    )


def _build_link_rule(shingle_words: int, similarity: float) -> LinkRule:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must lie in (0, 1]"
        )
    return LinkRule(shingle_words, Fraction(similarity).limit_denominator(10**6))


def _assign_components(
    documents: DataFrame, rule: LinkRule, capacity: int, count_links: bool
) -> DataFrame:
    """Return the ``build_shingle_sets`` rows, with each candidate's component's ``first`` row."""
    configure_arrow_batch_size(documents.sparkSession)
    # Sets within half a radius of a pivot are pairwise linked; within a full radius, connected.
    core_radius = rule.radius / 2 if count_links else rule.radius
    shingle_sets = build_shingle_sets(select_keyed_texts(documents), rule)
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    nodes = checkpoint_and_free_shuffles(
        shingle_sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("shingles").alias("shingles"),
            F.count("*").alias("n_rows"),
            F.min(sort_key).alias("first"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = nodes.join(find_candidate_regions(nodes, rule), "node").withColumn(
        "resident", F.lit(True)
    )
    links = checkpoint_and_free_shuffles(
        _join_regions(
            checkpoint_and_free_shuffles(members.select(*_MEMBER_COLUMNS)),
            rule,
            capacity,
            core_radius,
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = checkpoint_and_free_shuffles(
        nodes.drop("shingles")
        .join(link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1)
    )
    representatives = nodes.groupBy("root").agg(F.min("first").alias("first"))
    assignments = attach(nodes.drop("first"), representatives, ["root"]).select(
        "digest", "first", "n_links"
    )
    return attach(shingle_sets.drop("shingles"), assignments, ["digest"])


def _join_regions(
    members: DataFrame, rule: LinkRule, capacity: int, core_radius: float
) -> DataFrame:
    """Return ``node, root, n_links``: star edges between connected nodes, and partial link counts."""
    task_inputs, known_links = [], []
    while True:
        large_regions = checkpoint_and_free_shuffles(
            members.groupBy("region").agg(_n_blocks(capacity)).filter("n_blocks > 1")
        )
        if large_regions.isEmpty():
            task_inputs.append(members.withColumn("side", F.col("node")))
            break
        members = attach(members, large_regions, ["region"])
        task_inputs.append(
            members.filter("n_blocks IS NULL").selectExpr(
                *_MEMBER_COLUMNS, "node AS side"
            )
        )

        assignments = _partition_by_pivots(members.filter("n_blocks > 1"), rule)
        is_core = F.col("distance") < core_radius - pivots.FLOAT_TOLERANCE
        tiles, core_links = _split_dense_regions(
            assignments.filter("NOT divides").withColumn("core", is_core), capacity
        )
        task_inputs.append(tiles)
        known_links.append(core_links)
        members = (
            assignments.filter("divides")
            .withColumn("cell", F.explode("cells"))
            .withColumn("resident", F.expr("resident AND cell = home"))
            .withColumn("region", F.xxhash64("region", "cell"))
            .select(*_MEMBER_COLUMNS)
        )
    regions = reduce(DataFrame.unionByName, task_inputs).groupBy("region")
    computed_links = regions.applyInArrow(
        lambda region: pivots.join_region(rule, region),
        "node long, root long, n_links long",
    )
    return reduce(DataFrame.unionByName, known_links, computed_links)


def _n_blocks(capacity: float, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks of ``capacity`` needed to hold the sets."""
    load = F.length("shingles") / 8 + _SET_OVERHEAD
    load = load if condition is None else load * condition.cast("int")
    return F.ceil(F.sum(load) / capacity).alias("n_blocks")


def _partition_by_pivots(members: DataFrame, rule: LinkRule) -> DataFrame:
    """Assign cells in large regions block by block; ``divides`` flags the worthwhile splits."""
    member_hash = F.xxhash64("region", "node")
    candidates = top_k(
        members, ["region"], [member_hash], pivots.N_PIVOTS, "rank"
    ).selectExpr(
        *_MEMBER_COLUMNS,
        "true AS candidate",
        "explode(sequence(0, n_blocks - 1)) AS block"
    )
    block_members = members.select(
        *_MEMBER_COLUMNS, F.lit(False), F.pmod(member_hash, F.col("n_blocks"))
    )
    blocks = candidates.union(block_members)
    assignments = checkpoint_and_free_shuffles(
        blocks.groupBy("region", "block").applyInArrow(
            lambda block: pivots.assign_pivot_cells(rule, block),
            _CELL_ASSIGNMENT_SCHEMA,
        )
    )
    max_cell_fraction = F.max("held") / F.sum("at_home")
    replication_factor = F.sum("held") / F.sum("at_home")
    should_split = (max_cell_fraction <= pivots.LARGEST_CELL) & (
        replication_factor <= pivots.MOST_COPIES
    )
    split_decisions = (
        assignments.select("region", "home", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .agg(
            F.count("*").alias("held"),
            F.count_if(F.expr("cell = home")).alias("at_home"),
        )
        .groupBy("region")
        .agg(should_split.alias("divides"))
    )
    return attach(assignments, split_decisions, ["region"])


def _split_dense_regions(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Tile large regions that pivots cannot split; return task-sized tiles and the known links.

    The ``core`` sets are so close to one pivot that they need not be compared with each other. All
    other comparisons are distributed as one pair of blocks per task.
    """
    is_core = F.col("core")
    layout = members.groupBy("region").agg(
        _n_blocks(capacity / 2, ~is_core).alias("n_outer"),
        _n_blocks(capacity / 2, is_core).alias("n_core"),
        F.min(F.when(is_core, F.col("node"))).alias("root"),
        F.sum(F.when(is_core, F.col("n_rows"))).alias("core_rows"),
    )
    members = attach(members, layout, ["region"])
    n_links = F.expr("IF(resident, core_rows - n_rows, 0)").alias("n_links")
    block_expr = "IF(core, n_outer + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_outer))"
    tiles = (
        members.withColumn("block", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, n_outer + IF(core, 0, n_core) - 1))")
        )
        .withColumn(
            "region", F.xxhash64("region", F.sort_array(F.array("block", "other")))
        )
        .select(
            *_MEMBER_COLUMNS, F.expr("IF(block = other, node, block)").alias("side")
        )
    )
    return tiles, members.filter(is_core).select("node", "root", n_links)
