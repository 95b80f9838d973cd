"""Voronoi partitioning and exact comparison of the shingle sets within one task.

A region contains *residents*, whose links are computed there, and replicas of sets from other
regions. It always includes every set that is linked to one of its residents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    take_rows,
)
from spendloom.llm.components import find_component_roots
from spendloom.llm.shingles import LinkRule, decode_shingle_sets

N_PIVOTS = 32

# A region is split only if no cell holds more than LARGEST_CELL of its members and the
# replication factor across all cells is at most MOST_COPIES.
LARGEST_CELL, MOST_COPIES = 0.9, 2

# Cell 0 has no pivot. It holds the sets that are farther than this from every pivot.
_MIN_PIVOT_DISTANCE = 0.5

# Tolerance for rounding errors in distances, always applied in favor of more comparisons.
FLOAT_TOLERANCE = 1e-9

_LEAF_MEMBERS, _LEAF_RESIDENTS = 16, 256
_MAX_MATRIX_CELLS = 2_000_000


class _SharedShingleSets:
    """Shingle sets that store only the shingles occurring in at least two sets."""

    def __init__(self, column: pa.ChunkedArray):
        values, offsets = decode_shingle_sets(column.combine_chunks())
        _, shingle_ids, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[shingle_ids] > 1
        self.sizes = np.diff(offsets)
        self._n_shingles = len(frequencies)
        self._values = shingle_ids[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[offsets]

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matrices of the pairwise intersection and union sizes for two lists of sets."""
        sides = [take_rows(self._values, self._offsets, rows) for rows in (left, right)]
        presence_masks = [
            np.bincount(values, minlength=self._n_shingles) > 0 for values, _ in sides
        ]
        in_both = presence_masks[0] & presence_masks[1]
        columns = np.where(in_both, in_both.cumsum() - 1, -1)
        entries = [
            (len(offsets) - 1, offsets_to_row_indices(offsets), columns[values])
            for values, offsets in sides
        ]

        intersection = np.zeros((len(left), len(right)), np.int64)
        n_columns = int(in_both.sum())
        step = max(1, _MAX_MATRIX_CELLS // max(intersection.shape))
        for start in range(0, n_columns, step):
            blocks = []
            for n_rows, row, column in entries:
                in_block = (column >= start) & (column < start + step)
                blocks.append(
                    np.zeros((n_rows, min(step, n_columns - start)), np.float32)
                )
                blocks[-1][row[in_block], column[in_block] - start] = 1
            intersection += (blocks[0] @ blocks[1].T).astype(np.int32)
        # A set's intersection with itself also includes its unshared shingles, which are not stored.
        np.copyto(intersection, self.sizes[right], where=left[:, None] == right)
        return intersection, self.sizes[left, None] + self.sizes[right] - intersection

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of pairwise Jaccard distances."""
        intersection, union = self.compare(left, right)
        return 1 - intersection / union


def assign_pivot_cells(rule: LinkRule, block: pa.Table) -> pa.Table:
    """Assign one block of a large region to cells, using the region's ``candidate`` pivots.

    Adds each member's ``home`` (nearest) cell, all ``cells`` whose window contains it, and its
    ``distance`` to the first pivot. All blocks of a region select the same pivots.
    """
    block = block.sort_by("node")
    is_candidate = np.asarray(block["candidate"])
    members = np.flatnonzero(~is_candidate)
    sets = _SharedShingleSets(block["shingles"])
    distances = sets.distances(
        members, _select_pivots(sets, np.flatnonzero(is_candidate), rule)
    )
    nearest_cell, cell_mask = _cells(distances, rule)
    return (
        block.take(members)
        .drop_columns(["candidate", "block"])
        .append_column("home", pa.array(nearest_cell))
        .append_column(
            "cells",
            to_list_array(
                np.nonzero(cell_mask)[1], lengths_to_offsets(cell_mask.sum(axis=1))
            ),
        )
        .append_column("distance", pa.array(distances[:, 0]))
    )


def join_region(rule: LinkRule, region: pa.Table) -> pa.Table:
    """Return ``node, root, n_links`` for the linked members of a region that fits in one task.

    Links are counted only between different ``side`` values, weighted by the other node's
    ``n_rows``. The output is a star graph around each component's smallest node, not all pairs.
    """
    region = region.sort_by("node")
    node, side, n_rows = (
        np.asarray(region[name]) for name in ("node", "side", "n_rows")
    )
    sets = _SharedShingleSets(region["shingles"])
    all_indices = np.arange(len(node))
    roots = all_indices
    n_links = np.zeros(len(node), np.int64)
    for residents, members in _leaves(
        sets, all_indices, np.asarray(region["resident"]), rule
    ):
        is_linked = rule.links(*sets.compare(residents, members))
        is_linked &= side[residents, None] != side[members]
        n_links[residents] = is_linked @ n_rows[members]
        left, right = np.nonzero(is_linked)
        roots = find_component_roots(
            roots[residents][left], roots[members][right], len(node)
        )[roots]
    links = pa.table({"node": node, "root": node[roots], "n_links": n_links})
    return links.filter((n_links > 0) | (roots != all_indices))


def _leaves(
    sets: _SharedShingleSets,
    members: np.ndarray,
    is_resident: np.ndarray,
    rule: LinkRule,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a region recursively while worthwhile, yielding ``(residents, members)`` to compare."""
    if len(members) > _LEAF_MEMBERS:
        shuffled = np.random.default_rng(len(members)).permutation(members)
        candidates = shuffled[: min(N_PIVOTS, len(members) // 4)]
        nearest_cell, cell_mask = _cells(
            sets.distances(members, _select_pivots(sets, candidates, rule)), rule
        )
        cell_fractions = cell_mask.mean(axis=0)
        if cell_fractions.max() <= LARGEST_CELL and cell_fractions.sum() <= MOST_COPIES:
            for cell in np.unique(nearest_cell[is_resident]):
                in_cell = cell_mask[:, cell]
                yield from _leaves(
                    sets,
                    members[in_cell],
                    (is_resident & (nearest_cell == cell))[in_cell],
                    rule,
                )
            return
    residents = members[is_resident]
    for start in range(0, len(residents), _LEAF_RESIDENTS):
        yield residents[start : start + _LEAF_RESIDENTS], members


def _select_pivots(
    sets: _SharedShingleSets, candidates: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Greedily select pivots, most central first, far enough apart for their windows to differ."""
    distances = sets.distances(candidates, candidates)
    selected = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[candidate, selected] > 2 * rule.radius).all():
            selected.append(candidate)
    return candidates[selected]


def _cells(distances: np.ndarray, rule: LinkRule) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest cell and a mask of the cells that a linked set could be nearest to.

    By the triangle inequality, a linked set's distance to each pivot differs by at most one radius,
    so a cell's window extends two radii beyond its boundary.
    """
    distances = np.column_stack(
        [np.full(len(distances), _MIN_PIVOT_DISTANCE), distances]
    )
    margin = np.where(
        np.arange(distances.shape[1]) > 0, rule.radius + FLOAT_TOLERANCE, 0
    )
    cell_mask = distances - margin <= (distances + margin).min(axis=1, keepdims=True)
    return distances.argmin(axis=1), cell_mask
