"""Backtracking byte-pair encoding (BPE) of a single word (van Antwerpen and Neubeck, 2024).

Two tokens are compatible if applying merges to their concatenation, lowest rank first, yields the same two tokens.
The BPE tokenization of a word is the only segmentation in which all adjacent tokens are compatible.
The encoder greedily takes the longest compatible token and backtracks to a shorter one at a dead end. Every prefix
has exactly one such segmentation, so no position is reached twice and the runtime is linear in the word length.
"""

from collections.abc import Mapping, Sequence
from math import inf

import ahocorasick

_NONE = -1
# If the vocabulary marks word ends, a word's last character is shifted by this offset into a private-use plane.
_FINAL_LETTERS = 0xF0000
_MAX_CACHED_PAIRS = 2**19


class BacktrackingEncoder:
    """BPE encoder. ``merges`` are sorted by rank; each combines two earlier tokens into a new ``vocabulary`` token."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        self._marks_ends = bool(end_of_word_suffix)
        self._n_ids = max(vocabulary.values()) + 1
        self._ranks, self._parts = [_NONE] * self._n_ids, [(_NONE, _NONE)] * self._n_ids
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        id_to_text = {}
        for char in (token for token in vocabulary if len(token) == 1):
            id_to_text[vocabulary[char]] = char
            id_to_text[vocabulary[char + end_of_word_suffix]] = self._spell(char)
        for rank, (first, second) in enumerate(merges):
            left, right, token_id = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable tokens: BPE never produces a token if an earlier merge would join its halves differently.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[token_id] = id_to_text[left] + id_to_text[right]
                self._ranks[token_id], self._parts[token_id] = rank, (left, right)
                self._merge_ranks[left * self._n_ids + right] = rank

        # On a reversed word, the automaton reports the tokens that start at each position, longest first.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths, self._next_shorter = [0] * self._n_ids, [_NONE] * self._n_ids
        text_to_id = {text: token_id for token_id, text in id_to_text.items()}
        for text, token_id in text_to_id.items():
            self._automaton.add_word(text[::-1], token_id)
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._lengths[token_id] = len(text)
            self._next_shorter[token_id] = next(
                (text_to_id[prefix] for prefix in prefixes if prefix in text_to_id),
                _NONE,
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token IDs of a word, which must be non-empty and contain only in-vocabulary characters."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        n_ids = self._n_ids
        # Positions are counted from the end of the word, to match the automaton.
        longest_match = [_NONE] * len(word)
        for position, token_id in self._automaton.iter(self._spell(word)[::-1]):
            if longest_match[position] == _NONE:
                longest_match[position] = token_id
        position, token_ids = len(word) - 1, []
        token_id = longest_match[position]
        while True:
            if token_id == _NONE:
                token_id = token_ids.pop()
                position += lengths[token_id]
            else:
                is_compatible = not token_ids or compatible.get(
                    token_ids[-1] * n_ids + token_id
                )
                if is_compatible or (
                    is_compatible is None and self._enter_pair(token_ids[-1], token_id)
                ):
                    token_ids.append(token_id)
                    position -= lengths[token_id]
                    if position < 0:
                        return token_ids
                    token_id = longest_match[position]
                    continue
            token_id = next_shorter[token_id]

    def _spell(self, word: str) -> str:
        return (
            word[:-1] + chr(_FINAL_LETTERS + ord(word[-1]))
            if self._marks_ends
            else word
        )

    def _enter_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. There are billions of pairs, so the cache is cleared when full."""
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._n_ids + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no cross-boundary merge takes priority."""
        ranks = self._ranks
        parts = self._parts
        rank_limit = inf
        while self._merge_ranks.get(left * self._n_ids + right, inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], parts[left][1]
            elif ranks[right] != _NONE:
                # Merges of equal rank apply left to right, and the boundary is to the left of this merge.
                rank_limit = ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False
