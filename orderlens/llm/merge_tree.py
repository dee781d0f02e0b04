"""BPE merging using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node stores the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge changes three leaves,
each of which updates one path to the root. A word of n symbols therefore takes O(n log n) steps.
"""

from collections.abc import Sequence

import numpy as np

from orderlens.llm.arrays import concat_ranges

ABSENT = -1

# With fewer words of the same width than this, vectorization overhead outweighs the speedup.
_MIN_VECTORIZED_WORDS = 16


class MergeTable:
    """BPE merge rules for a vocabulary, given as ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._no_rank = len(rules)
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = np.array([merged for _, _, merged in rules], np.int64)
        pairs = np.array(
            [
                *((left << 32) | right for left, right in self._rank_of),
                np.iinfo(np.int64).max,
            ]
        )
        order = np.argsort(pairs)
        self._pairs, self._pair_ranks = (
            pairs[order],
            np.array([*self._rank_of.values(), self._no_rank])[order],
        )

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each concatenated word. A token replaces its first symbol; the others become ABSENT."""
        merged = symbols.copy()
        starts = lengths.cumsum() - lengths
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            word_idx = np.flatnonzero(depths == depth)
            width = 1 << depth
            symbol_idx = concat_ranges(starts[word_idx], lengths[word_idx])
            mask = np.arange(width) < lengths[word_idx, None]
            padded = np.full(mask.shape, ABSENT)
            padded[mask] = symbols[symbol_idx]
            if len(word_idx) >= _MIN_VECTORIZED_WORDS:
                merged[symbol_idx] = self._merge_in_lockstep(padded)[mask]
            else:
                merged[symbol_idx] = np.array(
                    [self._merge_word(word) for word in padded.tolist()]
                )[mask]
        return merged

    def _merge_word(self, padded: list[int]) -> list[int]:
        width = len(padded)
        get_rank = self._rank_of.get
        no_rank = self._no_rank
        symbols = [*padded, ABSENT]
        next_idx = list(range(1, width + 2))
        prev_idx = [0, *range(width)]
        tree = [0] * width + [
            get_rank((symbols[i], symbols[i + 1]), no_rank) * width + i
            for i in range(width)
        ]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), ABSENT
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            for leaf in (prev_idx[left], right, left):
                node = width + leaf
                min_key = (
                    get_rank((symbols[leaf], symbols[next_idx[leaf]]), no_rank) * width
                    + leaf
                )
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return symbols[:width]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._pair_ranks[positions], self._no_rank
        )

    def _merge_in_lockstep(self, padded: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_word`` for words of the same width. Each step applies the merge at every tree's root."""
        num_words, width = padded.shape
        symbols = np.pad(padded, ((0, 0), (0, width)), constant_values=ABSENT)
        trees = np.zeros((num_words, 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            padded, symbols[:, 1 : width + 1]
        ) * width + np.arange(width)
        level_sizes = [width >> level for level in range(1, width.bit_length())]
        for size in level_sizes:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])

        # All arrays are flat from here on; ``base`` holds the row offset of each unfinished word.
        positions = np.tile(np.arange(2 * width), num_words)
        next_idx = positions + 1
        prev_idx = np.maximum(positions - 1, 0)
        symbols = symbols.ravel()
        trees = trees.ravel()
        base = np.arange(num_words) * 2 * width
        while len(base := base[trees[base + 1] < self._no_rank * width]):
            rank, left = np.divmod(trees[base + 1], width)
            right = next_idx[base + left]
            symbols[base + left], symbols[base + right] = self._merged[rank], ABSENT
            next_idx[base + left] = successor = next_idx[base + right]
            prev_idx[base + successor] = left
            leaves = np.stack([prev_idx[base + left], right, left])
            nodes = width + leaves
            ranks = self._ranks(
                symbols[base + leaves], symbols[base + next_idx[base + leaves]]
            )
            trees[base + nodes] = min_keys = ranks * width + leaves
            for _ in level_sizes:
                min_keys = np.minimum(min_keys, trees[base + (nodes ^ 1)])
                nodes >>= 1
                trees[base + nodes] = min_keys
        return symbols.reshape(num_words, -1)[:, :width]
