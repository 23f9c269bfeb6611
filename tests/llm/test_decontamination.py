"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest

from purser.llm import queries
from purser.llm.decontamination import remove_contaminated_spans, find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    lowercase_ascii,
    generate_words,
    read_stored_rows,
)
from tests.support import create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlap(texts, items):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(tokenize, texts):
        ngrams = (
            (start, words[start : start + length])
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        yield len(words), len(matched_positions), sorted(
            {
                matched_id
                for _, ngram in matches
                for matched_id in item_ids_by_ngram[ngram]
            }
        )


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 200, "block_bytes": 250}], ids=["whole", "in pieces"]
)
def test_contamination_matches_reference_on_edge_cases(spark, limits):
    long_words = generate_words("long", 30)
    other_words = generate_words("other", 12)
    items = [
        (9, " ".join(long_words)),
        (10, " ".join(long_words[:12])),
        (2, " ".join(other_words)),
        (2, " ".join(other_words)),
    ]
    items += [(None, "Short, item"), (3, None), (4, "..."), (5, "ha " * 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 "
        + ", ".join(long_words[:14]).replace("g", "G")
        + " end "
        + " ".join(long_words[18:]),
        " ".join(long_words[:9]),
        " ".join(long_words[9:15] + other_words),
        "short",
        "item SHORT item",
        "ha " * 5000,
    ]
    rows = [*enumerate(texts), (None, texts[6]), (None, texts[6])]
    docs_df = create_documents_df(spark, rows, items="clashes", _hits="stays")
    result_df = find_contamination(
        docs_df, create_df(spark, ITEMS_SCHEMA, items), **limits
    )
    assert result_df.count() == len(rows)
    cleaned_by_id = collect_by_key(remove_contaminated_spans(result_df))
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["items"])
        for doc_id, row in cleaned_by_id.items()
    }
    assert actual == dict(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_overlap([text for _, text in rows], items),
        )
    )
    assert [cleaned_by_id[doc_id]["text"] for doc_id in (0, 6, 7, 10)] == [
        None,
        "😀  end ",
        texts[7],
        "item ",
    ]
    assert cleaned_by_id[0]["_hits"] == "stays"


def test_empty_tables(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["two words", None]),
        create_df(spark, ITEMS_SCHEMA, []),
    )
    assert sorted(result_df.select("n_words", "n_hit").collect()) == [(0, 0), (2, 0)]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_overlap_report_matches_reference_on_sample_corpus(spark, dirty_tables):
    docs = read_stored_rows(dirty_tables, "documents")
    items = [
        tuple(item.values()) for item in read_stored_rows(dirty_tables, "benchmark")
    ]
    report = collect_by_key(queries.benchmark_overlap(spark, dirty_tables))
    assert any(row["contaminated"] for row in report.values())
    for doc, (n_words, n_hit, matched_item_ids) in zip(
        docs, reference_overlap([doc["text"] for doc in docs], items)
    ):
        digest = sha256(",".join(matched_item_ids).encode()).hexdigest()
        assert tuple(report[doc["doc_id"]].values())[1:] == (
            n_words,
            n_hit,
            len(matched_item_ids),
            digest,
            n_hit > 0,
        )
