"""Vectorized word tokenization and word and phrase hashing for Arrow batches of text."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Word characters, defined as a regular expression and as lookup tables that map each matching UTF-8 byte to 1.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

SHARD_BYTES = 2**20
_PHRASE_HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(_PHRASE_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(
        [np.zeros(1, counts.dtype), np.cumsum(counts, dtype=counts.dtype)]
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[start, start + count)`` and return each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def is_duplicate_in_group(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash duplicates an earlier one in the same group."""
    return pd.Series(hashes ^ splitmix64(groups), copy=False).duplicated().to_numpy()


def to_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - n_remaining, 0)).astype(np.uint64)
        return splitmix64(
            (uint64_view[offsets] << excess_bits)
            + n_remaining.astype(np.uint64) * np.uint64(_PHRASE_HASH_BASE)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) // 8
    range_indices, chunk_indices = expand_ranges(
        np.ones_like(long_ranges), n_tail_chunks
    )
    tail_hashes = hash_chunks(
        starts[long_ranges][range_indices] + 8 * chunk_indices,
        lengths[long_ranges][range_indices] - 8 * chunk_indices,
    )
    hashes[long_ranges] += np.diff(
        counts_to_offsets(tail_hashes)[counts_to_offsets(n_tail_chunks)]
    )
    return hashes


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    ``data`` holds the UTF-8 texts, each followed by a space, and ``text_starts`` holds their offsets.
    ``starts`` and ``ends`` are the byte offsets of the words. The words of text ``i`` have indices
    from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, word_mask: bytes = NON_SPACE_MASK, lower: bool = False
    ):
        texts = texts.cast(pa.binary()).fill_null(b"")
        padded = pc.binary_join_element_wise(texts, b"", b" ")
        self.text_starts = counts_to_offsets(
            pc.binary_length(padded).to_numpy().astype(np.int64)
        )
        data = padded.buffers()[2][: self.text_starts[-1]].to_pybytes()
        self.data = data.lower() if lower else data
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_mask), bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.n_texts = len(texts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary of distinct words."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        ).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        dict_array = words_and_separators.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, first word index and length of each sliding window of ``width`` words.

        A non-empty text with fewer words forms a single window.
        """
        n_windows = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        rows, start_indices = expand_ranges(self.bounds[:-1], n_windows)
        return rows, start_indices, np.minimum(self.counts, width)[rows]

    def phrase_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent rolling hash of each span of words."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def characters(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of each text."""
        row_starts = self.text_starts[rows]
        continuations = self._continuation_bytes
        return (
            byte_offsets
            - row_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, row_starts)
            )
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self), base, np.uint64))

        return counts_to_offsets(self.hashes * powers(_PHRASE_HASH_BASE)), powers(
            pow(_PHRASE_HASH_BASE, -1, 2**64)
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 2)


def iter_shards(*texts: pa.Array, max_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    return iter_bounded_slices(
        sum(pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in texts),
        max_bytes,
    )


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int = SHARD_BYTES
) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        limit = max_size + (cumulative_sizes[start - 1] if start else 0)
        stop = max(int(np.searchsorted(cumulative_sizes, limit, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_udf(
    func: Callable[..., pa.Array], result_type: str, max_bytes: int = SHARD_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per shard, so its memory use does not grow with the batch size."""

    def process_shards(*columns: pa.Array) -> pa.Array:
        texts = [
            column
            for column in columns
            if column.type in (pa.string(), pa.large_string())
        ]
        shards = iter_shards(*texts, max_bytes=max_bytes)
        results = pa.concat_arrays(
            [func(*[column[shard] for column in columns]) for shard in shards]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(process_shards, result_type).asNondeterministic()


def map_shards(
    func: Callable[[pa.RecordBatch], pa.RecordBatch], text_col: str = "text"
) -> Callable:
    """Wrap ``func`` for ``mapInArrow`` so that it receives one shard of rows at a time."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in iter_shards(batch[text_col]):
                yield func(batch[shard])
            release_memory()

    return process_shards
