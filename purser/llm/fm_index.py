"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with vectorized phrase search."""

import numpy as np

from purser.llm.words import expand_ranges, counts_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 8)
    prefix_len = 63 // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    # Each pass sorts only the suffixes that are still tied, within the slots they already occupy.
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(
            packed, np.zeros(8 - len(packed) % 8 + 8, np.uint8)
        ).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words).astype(np.int64))
        self.n_zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix) with one bit vector per symbol bit.

    Each level stably partitions zeros before ones, least significant bit first, so the symbols end up sorted.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_position(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of smaller symbols plus the symbol's rank at each position (the LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.get(positions) if symbols is None else symbols >> level & 1 == 1
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive integers, stored in a wavelet tree with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(symbols)
        self._top = symbols.max()
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for phrases given as ranges of ``symbols``; return each one's first row and row count."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for suffix_len in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (lengths >= suffix_len))
            symbol = symbols[starts[active] + lengths[active] - suffix_len]
            in_alphabet = (symbol > 0) & (symbol <= self._top)
            high[active[~in_alphabet]] = low[active[~in_alphabet]]
            active = active[in_alphabet]
            symbol = symbol[in_alphabet]
            low[active] = self._transform.sorted_position(low[active], symbol)
            high[active] = self._transform.sorted_position(high[active], symbol)
        return low, high - low

    def locate(
        self, first_rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and text position of each occurrence, following the LF mapping to a sampled row."""
        range_ids, rows = expand_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_position(rows[~is_sampled])
            n_steps = n_steps + 1
        return range_ids, positions
