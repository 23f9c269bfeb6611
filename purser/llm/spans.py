"""Utilities for merging word ranges and replacing text spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    transform,
    when,
)

from purser.llm.words import TokenizedTexts, to_list_array, text_udf

WORD_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)


def spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text lists of ``first_word`` and ``n_words`` into batch-wide start indices and lengths."""
    flat_spans = spans.flatten()
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return (
        words.bounds[rows] + flat_spans.field("first_word").to_numpy(),
        flat_spans.field("n_words").to_numpy(),
    )


def merge_word_spans(
    words: TokenizedTexts, range_starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Merge each text's overlapping or adjacent word ranges into ``WORD_SPANS_SCHEMA`` spans with code point offsets."""
    size = len(words) + 1
    coverage = np.cumsum(
        np.bincount(range_starts, minlength=size)
        - np.bincount(range_starts + lengths, minlength=size)
    )
    covered_indices = np.flatnonzero(coverage)
    # Offset each word index by its row index so that ranges never merge across text boundaries.
    shifted_indices = covered_indices + words.rows[covered_indices]
    first_words = covered_indices[np.diff(shifted_indices, prepend=-2) > 1]
    last_words = covered_indices[
        np.diff(shifted_indices, append=size + words.n_texts + 1) > 1
    ]
    rows = words.rows[first_words]
    fields = {
        "first_word": first_words - words.bounds[rows],
        "n_words": last_words - first_words + 1,
        "start": words.characters(rows, words.starts[first_words]),
        "end": words.characters(rows, words.ends[last_words]),
    }
    return to_list_array(
        rows,
        words.n_texts,
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def count_covered_words(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span["n_words"]
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (``start`` and ``end`` in code points) with its ``replacement``, or remove it if it has none.

    Overlapping spans are merged and use the replacement of the span that starts first.
    """
    text_to_edit = when(F.size(spans) > 0, make_valid_utf8(text))
    return coalesce(text_udf(_replace_spans_batch, "string")(text_to_edit, spans), text)


def _replace_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            None if text is None else replace_spans_in_text(text, text_spans)
            for text, text_spans in rows
        ],
        pa.string(),
    )


def replace_spans_in_text(text: str, spans: list[dict]) -> str:
    """Apply the ``replace_spans`` logic to a single Python string, for use on executors."""
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], span.get("replacement", "")]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")
