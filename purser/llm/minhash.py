"""Executor-side steps of a chosen-path join: MinHash sketching, tree branching and pairwise comparison in small nodes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from purser.llm.words import (
    TokenizedTexts,
    to_list_array,
    expand_ranges,
    splitmix64,
    counts_to_offsets,
    is_duplicate_in_group,
    iter_shards,
)

SIGNATURE_LENGTH = 128
DOCUMENT_WEIGHT = 250
SKETCH_SCHEMA = "struct<n_shingles: bigint, digest: binary, signature: binary>"
_MAX_TREES = 200
_SMALL_SET_COUNT = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``recall`` is the probability of finding a pair exactly at the threshold in a dense region of the trees; it is
    higher for more similar pairs and sparser regions. A node is small if its total weight is at most ``leaf_weight``,
    where a document's weight is its shingle count plus ``DOCUMENT_WEIGHT``. This bounds each task's memory and runtime.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_weight: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching signature tokens: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return SIGNATURE_LENGTH * threshold - 5 * math.sqrt(
            SIGNATURE_LENGTH * threshold * (1 - threshold)
        )

    def n_trees(self, depth: int) -> int:
        """Return the number of trees needed for a pair at the threshold to share a node at ``depth`` with the target recall.

        All trees use the same signature, so they are independent only conditional on the pair's number of matching
        tokens, and the miss probability is averaged over that number. Returns 0 if ``_MAX_TREES`` is not enough.
        """
        threshold = self.percent / 100
        n_matches = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_LENGTH, n) for n in range(SIGNATURE_LENGTH + 1)], float
        )
        match_pmf = (
            binomial_coeffs
            * threshold**n_matches
            * (1 - threshold) ** (SIGNATURE_LENGTH - n_matches)
        )
        n_children, extra_child_prob = divmod(1 / threshold, 1)
        miss_prob = np.zeros(len(n_matches))
        for _ in range(depth):
            child_miss_prob = 1 - n_matches / SIGNATURE_LENGTH * (1 - miss_prob)
            miss_prob = child_miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[n_matches < self.min_agreement] = 1
        return next(
            (
                n
                for n in range(1, _MAX_TREES + 1)
                if match_pmf @ miss_prob**n <= 1 - self.recall
            ),
            0,
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each text's distinct shingles. A short text is a single shingle."""
        tokenized = TokenizedTexts(texts, lower=True)
        rows, starts, lengths = tokenized.windows(self.shingle_words)
        hashes = tokenized.phrase_hashes(starts, lengths)
        is_distinct = ~is_duplicate_in_group(rows, hashes)
        return rows[is_distinct], hashes[is_distinct]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the shingle hashes as one list per text."""
        rows, hashes = self.shingles(texts)
        return to_list_array(rows, len(texts), pa.array(hashes.view(np.int64)))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, 128-bit set digest and 16-bit MinHash tokens."""
        rows, hashes = self.shingles(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        digests = np.zeros((len(texts), 2), np.uint64)
        tokens = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint16)
        if len(hashes):
            digests[sizes > 0] = np.add.reduceat(
                np.column_stack([hashes, splitmix64(hashes)]), starts
            )
            factors, shifts = np.random.default_rng(self.seed).integers(
                2**32, size=(2, SIGNATURE_LENGTH), dtype=np.uint32
            )
            hashes32 = hashes.astype(np.uint32)
            min_hashes = [
                np.minimum.reduceat(hashes32 * factor + shift, starts)
                for factor, shift in zip(factors | 1, shifts)
            ]
            tokens[sizes > 0] = splitmix64(np.column_stack(min_hashes)).astype(
                np.uint16
            )
        fields = [pa.array(sizes), _pack_rows(digests), _pack_rows(tokens)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    def compare_all(self, docs: pa.Table, exactly: bool = False) -> pa.Table:
        """Compare all pairs in a bounded group and map each ``member`` to the smallest id in its ``component``.

        Unless ``exactly`` is set, pairs whose signatures fall below ``min_agreement`` are pruned. The remaining
        candidates are verified on their full shingle sets, unless they are already connected.
        """
        docs = docs.sort_by("doc_id")
        min_matches = 0 if exactly else self.min_agreement
        tokens = _unpack_signatures(docs["signature"])
        sets = None
        component = np.arange(len(docs))
        for i in range(1, len(docs)):
            agreement = (tokens[:i] == tokens[i]).sum(axis=1, dtype=np.uint8)
            candidates = np.flatnonzero(agreement >= min_matches)
            # Check the closest candidate first: among near duplicates it usually matches, so its component can be skipped.
            for to_verify in (
                (agreement.argmax(keepdims=True), candidates) if len(candidates) else ()
            ):
                to_verify = to_verify[component[to_verify] != component[i]]
                if len(to_verify):
                    sets = sets or _ShingleSets(self, docs["text"].combine_chunks())
                    to_merge = np.append(
                        component[sets.linked(i, to_verify)], component[i]
                    )
                    component[np.isin(component, to_merge)] = to_merge.min()
        ids = docs["doc_id"].to_numpy()
        is_non_root = component != np.arange(len(docs))
        return pa.table(
            {"member": ids[is_non_root], "component": ids[component[is_non_root]]}
        )

    def descend(
        self, levels: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each document ``levels`` levels down from its ``nodes`` and yield one row per ``node`` reached.

        A node samples 100 / ``percent`` signature positions on average and has one child per token value at each.
        A pair at the threshold therefore shares one child on average, while less similar pairs eventually separate.
        """
        for input_batch in batches:
            for batch in (
                input_batch.slice(start, 1024)
                for start in range(0, len(input_batch), 1024)
            ):
                tokens = _unpack_signatures(batch["signature"])
                nodes = batch["nodes"].flatten().to_numpy().astype(np.uint64)
                rows = np.repeat(
                    np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
                )
                for _ in range(levels):
                    n_selected = (
                        100 / self.percent + splitmix64(nodes) / 2.0**64
                    ).astype(np.int64)
                    parents, branch_ids = expand_ranges(
                        np.ones_like(n_selected), n_selected
                    )
                    rows = rows[parents]
                    branch_hashes = splitmix64(
                        nodes[parents] + branch_ids.astype(np.uint64)
                    )
                    nodes = splitmix64(
                        branch_hashes ^ tokens[rows, branch_hashes % SIGNATURE_LENGTH]
                    )
                members = batch.select(["doc_id", "n_shingles"]).take(rows)
                yield members.append_column("node", pa.array(nodes.view(np.int64)))


class _ShingleSets:
    """The full shingle sets of a group of texts, dictionary-encoded for one-to-many comparison."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array):
        shards = [
            (len(texts[shard]), *similarity.shingles(texts[shard]))
            for shard in iter_shards(texts)
        ]
        self._percent = similarity.percent
        self._sizes = np.concatenate(
            [np.bincount(rows, minlength=n_texts) for n_texts, rows, _ in shards]
        )
        self._starts = counts_to_offsets(self._sizes)
        self._shingles, unique_hashes = pd.factorize(
            np.concatenate([hashes for *_, hashes in shards])
        )
        self._marked_by = np.full(len(unique_hashes), -1, np.int32)

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the ``query`` set meets the threshold."""
        overlap = (
            self._shared_by_index(query, candidates)
            if len(candidates) > _SMALL_SET_COUNT
            else self._shared_by_scan(query, candidates)
        )
        return candidates[
            100 * overlap
            >= self._percent * (self._sizes[query] + self._sizes[candidates] - overlap)
        ]

    def _shared_by_scan(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self._marked_by[
            self._shingles[self._starts[query] : self._starts[query + 1]]
        ] = query
        candidate_indices, positions = expand_ranges(
            self._starts[candidates], self._sizes[candidates]
        )
        return np.bincount(
            candidate_indices[self._marked_by[self._shingles[positions]] == query],
            minlength=len(candidates),
        )

    def _shared_by_index(self, query: int, candidates: np.ndarray) -> np.ndarray:
        bitmaps, starts, postings = self._index
        query_shingles = self._shingles[self._starts[query] : self._starts[query + 1]]
        _, positions = expand_ranges(
            starts[query_shingles], starts[query_shingles + 1] - starts[query_shingles]
        )
        rare_overlap = np.bincount(postings[positions], minlength=len(self._sizes))[
            candidates
        ]
        return rare_overlap + np.bitwise_count(
            bitmaps[candidates] & bitmaps[query]
        ).sum(axis=1, dtype=np.int64)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A bitmap of common shingles per set, plus an inverted index (offsets and postings) of the rare shingles."""
        set_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        counts = np.bincount(self._shingles)
        is_common = counts > _SMALL_SET_COUNT
        is_common_entry = is_common[self._shingles]
        bit_indices = (np.cumsum(is_common) - 1)[self._shingles[is_common_entry]]
        bitmaps = np.zeros((len(self._sizes), is_common.sum() // 64 + 1), np.uint64)
        word_indices = set_ids[is_common_entry] * bitmaps.shape[1] + bit_indices // 64
        np.add.at(
            bitmaps.reshape(-1), word_indices, 1 << (bit_indices % 64).astype(np.uint64)
        )
        postings = set_ids[~is_common_entry][
            np.argsort(self._shingles[~is_common_entry])
        ]
        return bitmaps, counts_to_offsets(np.where(is_common, 0, counts)), postings


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )
