"""Passage-level deduplication using a sparse suffix array.

Each window of ``min_words`` words selects a minimizer: the start of its n-gram (``phrase``) with the smallest
hash. Identical windows select the same offset, so only suffixes that start at a minimizer are kept, about one
in sixteen. Each carries its ``stretch``, the word range covered by the consecutive windows that selected it.

The suffixes are sorted across the cluster in two stages. The first buckets them by hash without shuffling any
text: a suffix with a unique n-gram cannot match, and exact copies of a stretch are deduplicated to the earliest.
The second sorts the remaining suffixes by their words, computes the longest common prefix (LCP) of adjacent
suffixes, and extends each match left and right to find its exact boundaries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from purser.llm.frames import join_lookup, filter_by_ids, with_derived_columns
from purser.llm.spans import (
    WORD_SPANS_SCHEMA,
    merge_word_spans,
    replace_spans,
    spans_to_word_ranges,
    count_covered_words,
)
from purser.llm.suffix_matches import find_window_matches, extract_suffix_contexts
from purser.llm.words import TokenizedTexts, expand_ranges, map_shards, text_udf
from purser.sources.scratch import materialize, materialize_steps

_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_high", "text_low")
_RANGE_SCHEMA = (
    "doc_id bigint, text_high bigint, text_low bigint, first_word int, n_words int"
)
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, text: str = "text"
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurred earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id`` or at a smaller offset in the same document, so the
    first occurrence is kept. Words are split on ASCII whitespace and compared case-sensitively by 64-bit hash.
    Adds ``n_removed`` and the removed ``spans``, with offsets into the original text.

    Null, empty and short texts are unchanged. Null IDs sort last, different texts with the same ID are ordered
    by a 128-bit hash, and rows with the same ID and text are treated as one document. Texts are never
    truncated. Empty input returns an empty DataFrame.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    key_cols = [
        doc_id.alias("doc_id"),
        *[
            xxhash64(lit(hash_col), text).alias(hash_col)
            for hash_col in _DOCUMENT_KEY_COLUMNS[1:]
        ],
    ]
    texts = docs.select(*key_cols, col(text).alias("text"))
    repeated_ranges_df = materialize_steps(
        docs.sparkSession, partial(_find_repeated_ranges, texts, min_words)
    )
    annotated_df = join_lookup(
        docs,
        struct(*key_cols),
        repeated_ranges_df,
        lambda lookup_row: {"spans": lookup_row["ranges"]},
    )

    def build_columns(spans: Column) -> dict[str, Column]:
        return {
            "spans": spans,
            "n_removed": count_covered_words(spans),
            text: replace_spans(col(text), spans),
        }

    spans = text_udf(_merge_ranges, WORD_SPANS_SCHEMA)(
        when(isnotnull("spans"), col(text)), col("spans")
    )
    return with_derived_columns(annotated_df, spans, build_columns)


def _find_repeated_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the word ``ranges`` in each document (``key``) that duplicate earlier text."""

    def find_candidates() -> DataFrame:
        extract_suffixes = map_shards(partial(_extract_sparse_suffixes, min_words))
        suffixes_df = materialize(
            texts.mapInArrow(
                extract_suffixes,
                f"phrase bigint, stretch bigint, n_before int, {_RANGE_SCHEMA}",
            )
        )
        bucketed_df = _range_partition_suffixes(suffixes_df, "phrase", "stretch")
        return bucketed_df.mapInArrow(
            _prune_buckets, f"n_before int, {_RANGE_SCHEMA}, repeated boolean"
        )

    candidates_df = materialize_steps(texts.sparkSession, find_candidates)
    extended_df = materialize_steps(
        texts.sparkSession,
        partial(
            _extend_matches, texts, candidates_df.filter("NOT repeated"), min_words
        ),
    )
    ranges_df = (
        candidates_df.filter("repeated").select(*extended_df.columns).union(extended_df)
    )
    ranges_agg = collect_list(struct("first_word", "n_words")).alias("ranges")
    return ranges_df.groupBy(struct(*_DOCUMENT_KEY_COLUMNS).alias("key")).agg(
        ranges_agg
    )


def _range_partition_suffixes(suffixes_df: DataFrame, *content_cols: str) -> DataFrame:
    """Range-partition and sort by content and position. Including position avoids skew from very frequent passages."""
    sort_cols = [*content_cols, *_DOCUMENT_KEY_COLUMNS, "first_word"]
    return suffixes_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _extract_sparse_suffixes(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per minimizer, with hashes of its ``phrase`` and the ``stretch`` starting ``n_before`` words earlier."""
    words = TokenizedTexts(batch["text"])
    ngram_size = max(2 * min_words // 5, 1)
    rows, window_starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    ngram_starts = np.arange(max(len(words) - ngram_size + 1, 0))
    ngram_hashes = words.phrase_hashes(ngram_starts, ngram_size)

    # Pack the position into the low 32 bits so that a sliding minimum selects each window's leftmost smallest n-gram.
    sliding_min = ngram_hashes >> 32 << 32 | ngram_starts.astype(np.uint64)
    width = 1
    ngrams_per_window = min_words - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    minimizers = (sliding_min[window_starts] & 0xFFFFFFFF).astype(np.int64)

    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    rows = rows[run_starts]
    range_starts = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + min_words - 1
    columns = {
        "phrase": ngram_hashes[minimizers[run_starts]].view(np.int64),
        "stretch": words.phrase_hashes(range_starts, lengths).view(np.int64),
        "n_before": (minimizers[run_starts] - range_starts).astype(np.int32),
    }
    return _build_range_batch(
        batch, columns, rows, range_starts - words.bounds[rows], lengths
    )


def _build_range_batch(
    batch: pa.RecordBatch,
    columns: dict,
    rows: np.ndarray,
    range_starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    range_columns = {
        "first_word": range_starts.astype(np.int32),
        "n_words": lengths.astype(np.int32),
    }
    return pa.record_batch(
        columns
        | {name: batch[name].take(rows) for name in _DOCUMENT_KEY_COLUMNS}
        | range_columns
    )


def _prune_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep suffixes whose entire stretch is a duplicate (``repeated``) and candidates that share only their phrase.

    The first and last phrase of a batch may continue in another task. They are always kept, which gives
    the correct result without reading across batch or partition boundaries.
    """
    for batch in batches:
        phrase_hashes = batch["phrase"].to_numpy()

        def mark_group_starts(*column_names: str) -> np.ndarray:
            columns = [batch[name].to_numpy() for name in column_names]
            return np.append(
                True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )

        is_new_phrase = mark_group_starts("phrase")
        is_new_stretch = mark_group_starts("phrase", "stretch")
        is_distinct = mark_group_starts(
            "phrase", "stretch", *_DOCUMENT_KEY_COLUMNS, "first_word"
        )
        group_ids = np.cumsum(is_new_phrase) - 1
        has_multiple_stretches = np.bincount(group_ids, is_new_stretch)[group_ids] > 1
        needs_extension = is_new_stretch & (
            has_multiple_stretches
            | (phrase_hashes == phrase_hashes[0])
            | (phrase_hashes == phrase_hashes[-1])
        )
        is_repeated = is_distinct & ~is_new_stretch
        flagged_batch = batch.drop_columns(["phrase", "stretch"]).append_column(
            "repeated", pa.array(is_repeated)
        )
        yield flagged_batch.filter(is_repeated | needs_extension)


def _extend_matches(
    texts: DataFrame, stretches: DataFrame, min_words: int
) -> DataFrame:
    """Return the word ranges within ``stretches`` that match at least ``min_words`` words of earlier text."""
    stretches_agg = collect_set(struct("n_before", "first_word", "n_words")).alias(
        "stretches"
    )
    doc_stretches_df = materialize(
        stretches.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(stretches_agg)
    )
    candidate_texts_df = filter_by_ids(texts, doc_stretches_df).join(
        doc_stretches_df, list(_DOCUMENT_KEY_COLUMNS)
    )
    contexts_df = candidate_texts_df.mapInArrow(
        map_shards(_spell),
        f"forward binary, backward binary, n_before int, {_RANGE_SCHEMA}",
    )
    suffix_array_df = _range_partition_suffixes(
        materialize(contexts_df), "forward", "backward"
    )
    compare_suffixes = map_shards(partial(_compare_neighbours, min_words), "forward")
    matches_df = materialize(
        suffix_array_df.mapInArrow(compare_suffixes, f"window bigint, {_RANGE_SCHEMA}")
    )
    cross_shard_matches_df = _find_repeated_windows(
        matches_df.filter("window IS NOT NULL")
    )
    return (
        matches_df.filter("window IS NULL")
        .select(*cross_shard_matches_df.columns)
        .union(cross_shard_matches_df)
    )


def _spell(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per stretch, with the ``forward`` and ``backward`` word contexts of its minimizer."""
    words = TokenizedTexts(batch["text"])
    stretches = batch["stretches"]
    range_starts, lengths = spans_to_word_ranges(words, stretches)
    n_before = stretches.flatten().field("n_before").to_numpy()
    rows = words.rows[range_starts]
    columns = extract_suffix_contexts(
        words, range_starts + n_before, lengths - n_before, n_before + 1
    ) | {"n_before": n_before}
    return _build_range_batch(
        batch, columns, rows, range_starts - words.bounds[rows], lengths
    )


def _compare_neighbours(min_words: int, piece: pa.RecordBatch) -> pa.RecordBatch:
    """Return the range over which each suffix matches earlier text, and each ``window`` that may also occur in other shards."""
    suffix_starts = piece["first_word"].to_numpy() + piece["n_before"].to_numpy()
    corpus_positions = np.column_stack(
        [*[piece[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS], suffix_starts]
    )
    ranks = np.unique(corpus_positions, axis=0, return_inverse=True)[1].ravel()
    left_extent = np.zeros_like(suffix_starts)
    right_extent = np.zeros_like(suffix_starts)
    output_batches = []
    for n_before, repeated, unresolved, window_hashes in find_window_matches(
        piece["forward"], piece["backward"], ranks, min_words
    ):
        left_extent[repeated] = n_before
        right_extent[repeated] = np.maximum(
            right_extent[repeated], min_words - n_before
        )
        window_starts = suffix_starts[unresolved] - n_before
        lengths = np.full(len(window_hashes), min_words)
        output_batches.append(
            _build_range_batch(
                piece,
                {"window": window_hashes.view(np.int64)},
                unresolved,
                window_starts,
                lengths,
            )
        )
    matched_rows = np.flatnonzero(right_extent)
    resolved_columns = {"window": pa.nulls(len(matched_rows), pa.int64())}
    output_batches.append(
        _build_range_batch(
            piece,
            resolved_columns,
            matched_rows,
            (suffix_starts - left_extent)[matched_rows],
            (left_extent + right_extent)[matched_rows],
        )
    )
    return pa.concat_batches(output_batches)


def _find_repeated_windows(windows_df: DataFrame) -> DataFrame:
    position = struct(*_DOCUMENT_KEY_COLUMNS, "first_word")
    occurrences_df = windows_df.groupBy("window").agg(
        F.min(position).alias("earliest"), count("*").alias("n")
    )
    duplicates_df = windows_df.join(
        materialize(occurrences_df.filter("n > 1")), "window"
    ).filter(position > col("earliest"))
    return duplicates_df.select(*_DOCUMENT_KEY_COLUMNS, "first_word", "n_words")


def _merge_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    return merge_word_spans(words, *spans_to_word_ranges(words, ranges))
