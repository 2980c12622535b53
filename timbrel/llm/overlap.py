"""Size-aware set overlap join (Deng, Tao and Li 2018) for one bounded tile of sets within a task.

Finds sets that share at least ``min_overlap`` elements (1 or 2). A light set has few subsets of
that size, and two light sets match if and only if they share one. A heavy set has too many subsets
to enumerate, so its overlaps are counted by scanning the posting lists of its elements instead.
"""

import numpy as np

from timbrel.llm.ragged import (
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)

# Memory limit: above this many subsets, a tile's boundary is lowered so more sets count as heavy.
_MAX_SUBSETS = 1 << 22


def choose_size_boundary(
    sizes: np.ndarray, posting_lengths: np.ndarray, num_indexed: int, min_overlap: int
) -> int:
    """Return the minimum size of a heavy set, chosen to minimize the estimated cost.

    ``posting_lengths`` gives, for each element of each set, the number of indexed sets containing
    it. A heavy set's cost includes every entry in its posting lists. A light set's cost is its
    number of subsets plus their expected matches, assuming independent elements.
    """
    posting_counts = segment_sums(posting_lengths, sizes)
    if min_overlap == 1:
        subset_counts = sizes
        expected_hits = posting_counts
    else:
        subset_counts = sizes * (sizes - 1) // 2
        expected_hits = (
            posting_counts**2 - segment_sums(posting_lengths**2, sizes)
        ) // (2 * num_indexed)
    order = np.argsort(sizes)
    splits = np.append(find_runs(sizes[order])[0], len(sizes))
    splits = splits[lengths_to_offsets(subset_counts[order])[splits] <= _MAX_SUBSETS]
    extra_cost_if_light = lengths_to_offsets(
        (subset_counts + expected_hits - sizes - posting_counts)[order]
    )
    best_split = splits[np.argmin(extra_cost_if_light[splits])]
    return int(sizes[order[best_split - 1]]) + 1 if best_split else 0


class _InvertedIndex:
    """Mapping from each key to the ids of the sets that contain it."""

    def __init__(self, keys: np.ndarray, set_ids: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = set_ids[order]

    def scan(self, keys: np.ndarray) -> np.ndarray:
        starts = self._keys.searchsorted(keys)
        return self._holders[
            concat_ranges(starts, self._keys.searchsorted(keys, "right") - starts)
        ]


class SizeAwareIndex:
    """Overlap index over the first ``num_indexed`` sets in a ragged array of small integers."""

    def __init__(
        self,
        elements: np.ndarray,
        sizes: np.ndarray,
        num_indexed: int,
        min_overlap: int,
    ):
        self._elements = elements
        self._offsets = lengths_to_offsets(sizes)
        self._overlap = min_overlap
        indexed_elements = elements[: self._offsets[num_indexed]]
        set_ids = segment_ids(sizes[:num_indexed])
        posting_lengths = np.bincount(indexed_elements, minlength=elements.max() + 1)[
            elements
        ]
        self.boundary = choose_size_boundary(
            sizes, posting_lengths, num_indexed, min_overlap
        )

        is_heavy = sizes[set_ids] >= self.boundary
        self._all_lists = _InvertedIndex(indexed_elements, set_ids)
        self._heavy_lists = _InvertedIndex(
            indexed_elements[is_heavy], set_ids[is_heavy]
        )
        light_ids = np.flatnonzero(sizes[:num_indexed] < self.boundary)
        subsets = [self._subsets(self._members(set_id)) for set_id in light_ids]
        self._subset_lists = _InvertedIndex(
            np.concatenate([indexed_elements[:0], *subsets]),
            np.repeat(light_ids, [len(s) for s in subsets]),
        )

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the indexed sets sharing at least ``min_overlap`` elements with set ``set_id``."""
        members = self._members(set_id)
        if len(members) >= self.boundary:
            return self._frequent(self._all_lists.scan(members))
        light_matches = distinct(self._subset_lists.scan(self._subsets(members)))
        return np.concatenate(
            [light_matches, self._frequent(self._heavy_lists.scan(members))]
        )

    def _members(self, set_id: int) -> np.ndarray:
        return np.sort(
            self._elements[self._offsets[set_id] : self._offsets[set_id + 1]]
        )

    def _subsets(self, members: np.ndarray) -> np.ndarray:
        if self._overlap == 1:
            return members
        return (members[:, None] << 32 | members)[members[:, None] < members]

    def _frequent(self, set_ids: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.bincount(set_ids) >= self._overlap)
