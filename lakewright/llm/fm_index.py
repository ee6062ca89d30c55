"""A compressed full-text index (FM-index) over integer symbols, with vectorized search.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010): extend a match by backward search and, on a
mismatch, fall back to the parent longest common prefix (LCP) interval.
"""

import numpy as np

from lakewright.llm.words import changes, counts_to_offsets

# Queries are split into chunks (lanes) of this many symbols and searched as one vectorized batch.
LANE_LENGTH = 128


class WaveletTree:
    """A wavelet tree with one bit vector per level and cumulative popcounts per 64-bit block."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        height = max(int(symbols.max()).bit_length(), 1)
        for shift in reversed(range(height)):
            nodes = symbols >> shift
            bits = (nodes & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            block_ranks = counts_to_offsets(np.bitwise_count(blocks)).astype(np.uint32)
            # Ranks count equal bits across the level, so offset each child by the opposite bits before it.
            sizes = np.bincount(nodes, minlength=1 << (height - shift))
            offsets = np.stack(
                [
                    counts_to_offsets(sizes[1::2])[:-1],
                    counts_to_offsets(sizes[::2])[1:],
                ],
                1,
            ).ravel()
            self.levels.append((shift, blocks, block_ranks, offsets.astype(np.uint32)))
            ranks = counts_to_offsets(bits)[:-1]
            child_positions = (
                np.where(bits, ranks, np.arange(len(bits)) - ranks) + offsets[nodes]
            )
            symbols, unsorted = np.empty_like(symbols), symbols
            symbols[child_positions] = unsorted

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols plus equal ones before each position."""
        for shift, blocks, block_ranks, offsets in self.levels:
            nodes = symbols >> shift
            block_idx = positions >> 6
            low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
            ranks = block_ranks[block_idx] + np.bitwise_count(
                blocks[block_idx] & low_mask
            )
            positions = np.where(nodes & 1, ranks, positions - ranks) + offsets[nodes]
        return positions


class FMIndex:
    """An index that stores a text's Burrows-Wheeler transform in a wavelet tree.

    The text and suffix array are not retained. Negative symbols separate documents and never
    match. The LCP array is capped at ``depth`` and stored in a range-minimum tree.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        # Reserve 0 for the end-of-text sentinel and 1 for the document separator.
        text = np.append(np.maximum(symbols, -1) + 2, 0)
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.depth = depth
        self.largest = text.max()
        self.tree = WaveletTree(text[suffix_array - 1])
        lcp = np.zeros(1 << self.size.bit_length(), np.min_scalar_type(depth))
        matches = np.arange(1, self.size)
        for offset in range(depth):
            matches = matches[
                text[suffix_array[matches - 1] + offset]
                == text[suffix_array[matches] + offset]
            ]
            lcp[matches] += 1
        self.minima = [lcp]
        while len(self.minima[-1]) > 2:
            self.minima.append(np.minimum(self.minima[-1][::2], self.minima[-1][1::2]))

    def matching_statistics(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each position, capped at ``depth``.

        Also returns each match's first suffix array row, which is the same for identical matches.
        """
        query = np.where((symbols >= 0) & (symbols + 2 <= self.largest), symbols + 2, 0)
        lengths, rows = np.zeros((2, len(query)), np.int64)
        lane_start = np.arange(0, len(query), LANE_LENGTH)
        pos = np.minimum(lane_start + LANE_LENGTH + self.depth - 1, len(query)) - 1
        root_interval = np.array([[0], [self.size]])
        bounds = np.tile(root_interval, len(lane_start))
        length = np.zeros(len(lane_start), np.int64)
        while len(pos):
            symbol = query[pos]
            next_bounds = self.tree.descend(symbol, bounds)
            matched = (next_bounds[0] < next_bounds[1]) & (symbol > 0)
            absent = ~matched & ((symbol == 0) | (length == 0))
            bounds = np.where(
                matched, next_bounds, np.where(absent, root_interval, bounds)
            )
            length = np.where(absent, 0, length + matched)
            needs_fallback = ~(matched | absent)
            if needs_fallback.any():
                length[needs_fallback] = parent_depth = self.minima[0][
                    bounds[:, needs_fallback]
                ].max(0)
                bounds[0, needs_fallback] = self._interval_edge(
                    bounds[0, needs_fallback], parent_depth, -1
                )
                bounds[1, needs_fallback] = self._interval_edge(
                    bounds[1, needs_fallback], parent_depth, 1
                )
            should_emit = ~needs_fallback & (pos < lane_start + LANE_LENGTH)
            lengths[pos[should_emit]], rows[pos[should_emit]] = (
                length[should_emit],
                bounds[0, should_emit],
            )
            pos = pos - ~needs_fallback
            active = pos >= lane_start
            if not active.all():
                pos = pos[active]
                lane_start = lane_start[active]
                length = length[active]
                bounds = bounds[:, active]
        exceeds_depth = lengths > self.depth
        lengths[exceeds_depth] = self.depth
        rows[exceeds_depth] = self._interval_edge(
            rows[exceeds_depth], lengths[exceeds_depth], -1
        )
        return lengths, rows

    def _interval_edge(
        self, rows: np.ndarray, depths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Search in ``direction`` from each row (inclusive) for the first row with LCP below its depth."""
        edges = np.where(depths > 0, rows, 0 if direction < 0 else self.size)
        pending = np.flatnonzero((depths > 0) & (self.minima[0][edges] >= depths))
        offset = int(direction < 0)
        boundary, depths = edges[pending] + offset, depths[pending]

        def skip_blocks(level: int, aligned: np.ndarray) -> None:
            in_interval = self.minima[level][(boundary >> level) - offset] >= depths
            boundary[aligned & in_interval] += direction << level

        # Skip blocks of increasing size until one contains a smaller LCP, then descend into it.
        height = 0
        while height < len(self.minima) and (boundary & ((1 << height) - 1) == 0).any():
            skip_blocks(height, boundary & ((2 << height) - 1) == 1 << height)
            height += 1
        for level in reversed(range(height)):
            skip_blocks(level, boundary & ((1 << level) - 1) == 0)
        edges[pending] = boundary - offset
        return edges


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    suffix_array = np.arange(len(text))
    tied_rows = np.arange(len(text))
    ranks = np.empty_like(suffix_array)
    keys = text
    prefix_len = 1
    while len(tied_rows):
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffix_array[tied_rows[sort_order]]
        is_group_start = changes(keys[sort_order])
        ranks[suffix_array[tied_rows]] = np.maximum.accumulate(
            np.where(is_group_start, tied_rows, 0)
        )
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffix_array[tied_rows]] * len(text)
            + ranks[suffix_array[tied_rows] + prefix_len]
        )
        prefix_len *= 2
    return suffix_array
