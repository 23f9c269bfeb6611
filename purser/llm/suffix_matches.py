"""Find matches within one shard of a sorted sparse suffix array and extend them left and right.

Each suffix has two contexts, both starting at its first word: ``forward``, which is the sort key, and ``backward``.
Suffixes that share their first ``n`` words are adjacent, so the longest common prefix (LCP) array identifies all
matches to the right. Sorting the backward contexts does the same for matches to the left.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from purser.llm.words import TokenizedTexts, to_list_array, expand_ranges, splitmix64


def extract_suffix_contexts(
    words: TokenizedTexts,
    starts: np.ndarray,
    n_forward: np.ndarray,
    n_backward: np.ndarray,
) -> dict[str, pa.Array]:
    """Extract the contexts of ``n_forward`` and ``n_backward`` words from each start position.

    Each word is terminated by a space so that byte-wise sorting orders the contexts word by word.
    """
    codes, vocabulary = words.encoded()
    terminated_vocabulary = pc.binary_join_element_wise(
        vocabulary.cast(pa.binary()), b"", b" "
    )

    def extract_context(counts: np.ndarray, direction: int) -> pa.Array:
        suffix_indices, offsets = expand_ranges(np.zeros_like(counts), counts)
        context_words = terminated_vocabulary.take(
            codes[starts[suffix_indices] + direction * offsets]
        )
        return pc.binary_join(
            to_list_array(suffix_indices, len(starts), context_words), b""
        )

    return {
        "forward": extract_context(n_forward, 1),
        "backward": extract_context(n_backward, -1),
    }


def compute_lcp_array(words: TokenizedTexts, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in words, between each text and its predecessor in ``order``."""
    previous, current = order[:-1], order[1:]
    lcp = np.minimum(words.counts[previous], words.counts[current])
    pair_indices, offsets = expand_ranges(np.zeros_like(lcp), lcp)
    is_mismatch = (
        words.hashes[words.bounds[previous][pair_indices] + offsets]
        != words.hashes[words.bounds[current][pair_indices] + offsets]
    )
    np.minimum.at(lcp, pair_indices[is_mismatch], offsets[is_mismatch])
    return np.append(0, lcp)


class WindowMatches(NamedTuple):
    """Match results for the windows that start ``n_before`` words before their suffixes, as row indices in the shard.

    ``repeated`` windows duplicate an earlier window. ``unsettled`` windows are the first occurrence in this shard,
    but their run of matching suffixes reaches the shard boundary and may continue in another shard. ``names``
    holds the content hashes of the ``unsettled`` windows.
    """

    n_before: int
    repeated: np.ndarray
    unsettled: np.ndarray
    names: np.ndarray


def find_window_matches(
    forward: pa.Array, backward: pa.Array, ranks: np.ndarray, min_words: int
) -> Iterator[WindowMatches]:
    """Yield the matches among sorted suffixes for each split of a ``min_words`` window into left and right context.

    Requires at least one suffix. ``ranks`` orders the suffixes by corpus position; suffixes with equal rank are
    the same occurrence and do not count as duplicates of each other.
    """
    right_contexts = TokenizedTexts(forward)
    left_contexts = TokenizedTexts(backward)
    n_suffixes = len(ranks)
    left_order = pc.sort_indices(backward).to_numpy().astype(np.int64)
    rank_order = np.argsort(ranks)
    right_lcp = compute_lcp_array(right_contexts, np.arange(n_suffixes))
    left_lcp = compute_lcp_array(left_contexts, left_order)
    left_positions = np.argsort(left_order)

    for n_before in range(left_contexts.counts.max()):
        n_forward = min_words - n_before
        n_backward = n_before + 1
        candidates = rank_order[
            (
                (right_contexts.counts >= n_forward)
                & (left_contexts.counts >= n_backward)
            )[rank_order]
        ]
        right_run_ids = np.cumsum(right_lcp < n_forward)
        left_run_ids = np.cumsum(left_lcp < n_backward)
        group_keys = (
            right_run_ids[candidates] * (n_suffixes + 1)
            + left_run_ids[left_positions[candidates]]
        )
        _, first_indices, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        is_duplicate = ranks[candidates] > ranks[candidates[first_indices]][group_ids]
        unresolved = candidates[
            ~is_duplicate & np.isin(right_run_ids[candidates], right_run_ids[[0, -1]])
        ]
        window_hashes = splitmix64(
            right_contexts.phrase_hashes(right_contexts.bounds[unresolved], n_forward)
        )
        window_hashes ^= left_contexts.phrase_hashes(
            left_contexts.bounds[unresolved], n_backward
        )
        yield WindowMatches(
            n_before, candidates[is_duplicate], unresolved, window_hashes
        )
