"""A hierarchical index for Hamming search over the fingerprints within a single task.

Codes that are adjacent in Gray order share most of their bits. They are grouped level by level,
and bits common to a group are stored once, in the highest node they apply to. A search accumulates
Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the radius
(Tang et al., 2015).
"""

from __future__ import annotations

import numpy as np

from gazeloom.session import register_module_by_value

register_module_by_value(__name__)

_FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 17


def build_index_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's ``mask`` and ``pattern`` arrays, leaves first, omitting inherited bits."""
    levels, ones, zeros = [], codes, ~codes
    while len(ones) > 1:
        group_starts = np.arange(0, len(ones), _FAN_OUT)
        parent_ones, parent_zeros = (
            np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
        )
        mask = (ones | zeros) & ~np.repeat(parent_ones | parent_zeros, _FAN_OUT)[
            : len(ones)
        ]
        levels.append((mask, ones & mask))
        ones, zeros = parent_ones, parent_zeros
    return [*levels, (ones | zeros, ones)]


def cluster_codes(
    codes: np.ndarray, search_starts: np.ndarray, radius: int
) -> np.ndarray:
    """Link codes within Hamming ``radius`` and label each with the lowest index in its component.

    Each code is searched against the codes from its ``search_starts`` index up to its own. Subtrees
    already in the same component are also pruned, avoiding pairwise comparisons in dense clusters.
    """
    levels = build_index_levels(codes)
    adjacent_matches = np.flatnonzero(
        np.bitwise_count(codes[1:] ^ codes[:-1]) <= radius
    )
    roots = _shared_roots(
        _union_pairs(np.arange(len(codes)), adjacent_matches, adjacent_matches + 1)
    )
    zeros = np.zeros(len(codes), np.int64)
    stack = [(len(levels) - 1, np.stack([np.arange(len(codes)), zeros, zeros]))]
    while stack:
        level, visits = stack.pop()
        if visits.shape[1] > _VISITS_PER_BATCH:
            stack += [(level, batch) for batch in np.array_split(visits, 2, axis=1)]
            continue
        query, node, _ = visits
        leaves_per_node = _FAN_OUT**level
        visits = visits[
            :,
            (node * leaves_per_node < query)
            & ((node + 1) * leaves_per_node > search_starts[query]),
        ]
        query, node, distance = visits
        mask, pattern = levels[level]
        distance += np.bitwise_count((codes[query] ^ pattern[node]) & mask[node])
        visits = visits[
            :, (distance <= radius) & (roots[level][node] != roots[0][query])
        ]
        if visits.size and level:
            children = np.repeat(visits, _FAN_OUT, axis=1)
            children[1] = (visits[1, :, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            stack.append((level - 1, children))
        elif visits.size:
            roots = _shared_roots(_union_pairs(roots[0], visits[0], visits[1]))
    return roots[0]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find and path compression, keeping the smaller root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _shared_roots(roots: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the union-find root shared by each node's codes, or -1 if they differ."""
    levels = [roots]
    while len(roots) > 1:
        group_starts = np.arange(0, len(roots), _FAN_OUT)
        min_roots = np.minimum.reduceat(roots, group_starts)
        roots = np.where(
            min_roots == np.maximum.reduceat(roots, group_starts), min_roots, -1
        )
        levels.append(roots)
    return levels
