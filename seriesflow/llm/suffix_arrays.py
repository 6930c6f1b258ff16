"""Build a suffix array over one shard of training text and search it for exact matches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from seriesflow.llm.batches import concat_ranges, run_start_mask, slabs

MATCHES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """Suffix array over non-negative `symbols`. `order` holds each sorted suffix's start offset."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

        Each pass sorts only the suffixes that are still tied, and ties are rare in natural text.
        """
        n = len(symbols)
        symbol_bits = max(int(symbols.max()).bit_length(), 1)
        prefix_len = 63 // symbol_bits
        keys = np.zeros(n, np.int64)
        padded = np.pad(symbols, (0, prefix_len))
        for offset in range(prefix_len):
            keys = keys << symbol_bits | padded[offset : offset + n]

        order = np.arange(n)
        rank = np.empty(n, np.int64)
        tied = np.arange(n)
        while len(tied):
            sort_indices = np.argsort(keys)
            order[tied] = suffixes = order[tied[sort_indices]]
            is_run_start = run_start_mask(keys[sort_indices])
            rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            keys = rank[order[tied]] * n + rank[order[tied] + prefix_len]
            prefix_len *= 2
        return cls(symbols, order)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose symbol at `depth` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low

    def matches(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        item_ids: np.ndarray,
        min_lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Run a vectorized binary search for the suffixes of `query` at `starts`, symbol by symbol.

        `item_ids` and `min_lengths` give each suffix's item and minimum match length. Each item is
        terminated by -1. Yields `(suffixes, positions, length)` in order of increasing length, with
        the longest-matching suffix for each item and position. When both sides contain repeated
        text, the match count therefore scales with the shard's positions rather than the product
        of the repeat counts. Matches that are only a suffix of a longer match may be omitted.
        """
        n = len(self.order)
        active = np.arange(len(starts))
        low = np.zeros_like(starts)
        high = np.full_like(starts, n)
        length = 0
        while len(active):
            targets = query[starts[active] + length]
            next_low = self._bisect(low, high, length, targets)
            next_high = self._bisect(next_low, high, length, targets + 1)
            can_extend = next_low < next_high

            # Matches of exactly this length are an item's current ranges minus its narrowed ranges.
            is_eligible = min_lengths[active] <= length
            item_offsets = item_ids[active] * (n + 1)
            lows, first_indices = np.unique(
                (item_offsets + low)[is_eligible], return_index=True
            )
            highs = np.unique((item_offsets + high)[is_eligible])
            has_subrange = is_eligible & can_extend
            range_starts = np.sort(
                np.append(lows, np.unique((item_offsets + next_high)[has_subrange]))
            )
            sizes = (
                np.sort(
                    np.append(highs, np.unique((item_offsets + next_low)[has_subrange]))
                )
                - range_starts
            )
            suffixes = active[is_eligible][first_indices][
                np.searchsorted(lows, range_starts, "right") - 1
            ]
            for chunk in slabs(sizes, MATCHES_PER_BATCH):
                positions = self.order[
                    concat_ranges(range_starts[chunk] % (n + 1), sizes[chunk])
                ]
                yield np.repeat(suffixes[chunk], sizes[chunk]), positions, length

            # Prune a suffix if all its occurrences are covered by the previous suffix in the item.
            is_consecutive = np.diff(starts[active]) == 1
            can_extend[1:] &= ~(
                is_consecutive & ((high - low)[1:] == (next_high - next_low)[:-1])
            )
            active = active[can_extend]
            low = next_low[can_extend]
            high = next_high[can_extend]
            length += 1
