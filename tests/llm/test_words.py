"""Test the operators' vectorized array routines against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm.fm_index import FMIndex, build_suffix_array
from purser.llm.spans import merge_word_spans
from purser.llm.words import TokenizedTexts, iter_shards
from tests.llm.texts import lowercase_ascii, tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aAb é😀\n\x00\x0b\x1c", max_size=40), min_size=1, max_size=6
)
SYMBOLS = st.lists(st.integers(1, 3) | st.just(70_000), max_size=200)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_phrases_have_same_hash_iff_equal(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [
        word for text in texts for word in tokenize_words(lowercase_ascii(text))
    ]
    codes, vocabulary = words.encoded()
    assert [vocabulary[code].as_py().decode() for code in codes] == expected
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    _, starts, lengths = words.windows(2)
    phrases = [
        tuple(expected[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    hashes = words.phrase_hashes(starts, lengths).tolist()
    assert len(set(zip(phrases, hashes))) == len(set(phrases)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_merged_spans_respect_text_boundaries_and_use_code_point_offsets(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    spans = merge_word_spans(
        words, np.arange(len(words)), np.ones(len(words), np.int64)
    ).to_pylist()
    for text, merged_spans in zip(texts, spans):
        word_spans = [
            match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
        ]
        assert [(span["start"], span["end"]) for span in merged_spans] == [
            (word_spans[0][0], word_spans[-1][1]) for _ in word_spans[:1]
        ]


def test_shards_are_bounded_and_cover_all_rows():
    texts = pa.array(["a" * size for size in (3, 3, 50, 0, 4, 4)] + [None])
    assert [
        (shard.start, shard.stop) for shard in iter_shards(texts, max_bytes=10)
    ] == [(0, 2), (2, 3), (3, 5), (5, 7)]


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@given(
    SYMBOLS,
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=4), min_size=1, max_size=8
    ),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(symbols, phrases):
    index = FMIndex(np.array(symbols, np.int32), sample_every=5)
    lengths = np.array([len(phrase) for phrase in phrases])
    actual = index.locate(
        *index.search(np.concatenate(phrases), np.cumsum(lengths) - lengths, lengths)
    )
    expected = [
        (phrase_idx, pos)
        for phrase_idx, phrase in enumerate(phrases)
        for pos in range(len(symbols))
        if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(zip(*(values.tolist() for values in actual))) == expected
