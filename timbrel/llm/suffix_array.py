"""Suffix sorting for one bounded shard, inside a task."""

import numpy as np

from timbrel.llm.ragged import is_run_start


def build_suffix_array(keys: np.ndarray, depth: int = 1) -> np.ndarray:
    """The starts of all suffixes in sorted order; ``keys[i]`` ranks ``depth`` symbols from ``i``.

    This is prefix doubling that sorts only the suffixes still tied (Larsson and Sadakane 2007).
    """
    size = len(keys)
    order = np.argsort(keys)
    rank = np.zeros(size + 1, np.int64)
    rows, keys = np.arange(size), keys[order]
    while len(rows):
        opens = is_run_start(keys)
        rank[order[rows]] = np.maximum.accumulate(np.where(opens, rows + 1, 0))
        rows = rows[~(opens & np.append(opens[1:], True))]
        tied = order[rows]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + depth, size)]
        by_key = np.argsort(keys)
        order[rows], keys = tied[by_key], keys[by_key]
        depth *= 2
    return order
