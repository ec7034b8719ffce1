"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders the suffixes by their first few bytes. Groups that remain tied have long common prefixes
and are sorted with blind tries. All groups are processed together using vectorized array operations.
"""

import numpy as np

from tidystar.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    runs,
)

SHALLOW_BYTES = 16


class _Suffixes:
    """Suffixes of ``data``, truncated to ``length`` bytes and read as eight-byte words."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, length: int):
        self._data = data
        self._words = sliding_uint64(data, ">")
        self._starts = starts
        self.length = length

    def word(self, suffixes: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        excess_bytes = np.maximum(depth + 8 - self.length, 0).astype(np.uint64)
        return self._words[self._starts[suffixes] + depth] >> (excess_bytes << 3)

    def bit(self, suffixes: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bit_index >> 3)]
            >> (7 - (bit_index & 7))
            & 1
        )

    def first_difference(
        self, a: np.ndarray, b: np.ndarray, common_prefix_bytes: int
    ) -> np.ndarray:
        """Return the index of the first differing bit for each pair of suffixes, or -1 if they are equal."""
        diff_bits = np.full(len(a), -1)
        tied = np.arange(len(a))
        for depth in range(common_prefix_bytes, self.length, 8):
            xor = self.word(a[tied], depth) ^ self.word(b[tied], depth)
            differs = xor != 0
            mask = xor[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                mask |= mask >> shift
            diff_bits[tied[differs]] = 8 * min(
                depth + 8, self.length
            ) - np.bitwise_count(mask).astype(np.int64)
            tied = tied[~differs]
        return diff_bits


def _multikey_quicksort(
    suffixes: _Suffixes, order: np.ndarray, is_run_start: np.ndarray, max_depth: int
) -> None:
    """Partition the groups marked by ``is_run_start`` until each has a common prefix of ``max_depth`` bytes.

    Updates ``order`` and ``is_run_start`` in place.
    """
    rng = np.random.default_rng(0)
    starts, sizes = runs(is_run_start)
    depths = np.zeros(len(starts), np.int64)
    while (is_unsorted := (sizes > 1) & (depths < max_depth)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        group = parent_indices(sizes)
        members = order[positions]
        words = suffixes.word(members, depths[group])
        pivots = suffixes.word(order[starts + rng.integers(sizes)], depths)[group]
        partition_ids = 3 * group + (words >= pivots) + (words > pivots)
        order[positions] = members[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 8, 0]).ravel()
        is_run_start[starts[sizes > 0]] = True


class _BlindTries:
    """One blind trie per group of suffixes. Nodes store no text, only the index of the bit they test.

    A link is a node index or the bitwise complement of a leaf index. The link array holds the roots, followed by two
    child links per node. A lookup descends to a leaf, skipping untested bits, and compares only against that leaf.
    """

    def __init__(
        self,
        suffixes: _Suffixes,
        members: np.ndarray,
        group: np.ndarray,
        common_prefix_bytes: int,
    ):
        self._suffixes = suffixes
        self._members = members
        self._group = group
        is_run_start = run_start_mask(group)
        self._roots = int(is_run_start.sum())
        self._nodes = 0
        self._links = np.concatenate(
            [~np.flatnonzero(is_run_start), np.zeros(2 * len(members), np.int64)]
        )
        self._tests = np.zeros(len(members), np.int64)
        self._leaf = np.arange(len(members))

        pending = np.flatnonzero(~is_run_start)
        while len(pending):
            leaves = ~self._links[self._walk(pending)]
            diff_bits = suffixes.first_difference(
                members[pending], members[leaves], common_prefix_bytes
            )
            self._leaf[pending[diff_bits < 0]] = leaves[diff_bits < 0]
            pending = self._insert(pending[diff_bits >= 0], diff_bits[diff_bits >= 0])

    def _steps(self, items: np.ndarray, bit_limits: np.ndarray | None = None):
        """For each trie level, yield the indices of the items that traverse a node and the child links they follow."""
        active = np.arange(len(items))
        links = self._group[items]
        while len(active):
            nodes = self._links[links]
            can_descend = nodes >= 0
            if bit_limits is not None:
                can_descend &= self._tests[np.maximum(nodes, 0)] < bit_limits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = (
                self._roots
                + 2 * nodes
                + self._suffixes.bit(self._members[items[active]], self._tests[nodes])
            )
            yield active, links

    def _walk(
        self, items: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the link where each item reaches a leaf, or a node that tests a bit at or beyond the item's limit."""
        last_links = self._group[items]
        for active, links in self._steps(items, bit_limits):
            last_links[active] = links
        return last_links

    def _insert(self, items: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Insert one item per link, branching at its first differing bit, and return the remaining items."""
        permutation = np.random.default_rng(self._nodes).permutation(len(items))
        links, selected = np.unique(
            self._walk(items, diff_bits)[permutation], return_index=True
        )
        selected = permutation[selected]
        nodes = self._nodes + np.arange(len(links))
        branches = self._suffixes.bit(
            self._members[items[selected]], diff_bits[selected]
        )
        self._links[self._roots + 2 * nodes + branches] = ~items[selected]
        self._links[self._roots + 2 * nodes + 1 - branches] = self._links[links]
        self._links[links], self._tests[nodes] = nodes, diff_bits[selected]
        self._nodes += len(nodes)
        return np.delete(items, selected)

    def ranks(self) -> np.ndarray:
        """Return each suffix's dense rank within its trie: the number of leaves to the left of its leaf."""
        leaves = np.flatnonzero(self._leaf == np.arange(len(self._leaf)))
        leaf_counts = np.zeros(len(self._links), np.int64)
        ranks = np.zeros(len(self._leaf), np.int64)
        for _, links in self._steps(leaves):
            np.add.at(leaf_counts, links, 1)
        for active, links in self._steps(leaves):
            ranks[leaves[active]] += leaf_counts[links - 1] * (
                (links - self._roots) & 1
            )
        return ranks[self._leaf]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, length: int, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket and then by their first ``length`` bytes.

    Returns the suffix array, as indices into ``starts``, and a boolean mask of the positions where a suffix differs
    from the previous one. Every suffix must be at least ``length`` bytes long.
    """
    suffixes = _Suffixes(data, starts, length)
    order = np.argsort(buckets)
    is_run_start = run_start_mask(buckets[order])
    _multikey_quicksort(suffixes, order, is_run_start, min(SHALLOW_BYTES, length))

    run_starts, sizes = runs(is_run_start)
    run_starts = run_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    positions = concat_ranges(run_starts, sizes)
    group = parent_indices(sizes)
    ranks = (
        run_starts[group]
        + _BlindTries(suffixes, order[positions], group, SHALLOW_BYTES).ranks()
    )
    rank_order = np.argsort(ranks, kind="stable")
    order[positions], is_run_start[positions] = order[
        positions[rank_order]
    ], run_start_mask(ranks[rank_order])
    return order, is_run_start
