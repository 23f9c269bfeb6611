"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import queries
from purser.llm.identifiers import BASE_DETECTORS, mentions
from purser.llm.personal_data import DisclosureConfig, find_personal_data, sanitize
from purser.llm.words import TokenizedTexts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_words,
    read_stored_rows,
)

CARD_NUMBER = "4111111111111111"


def count_digits(match):
    return sum(character.isdigit() for character in match)


def passes_luhn(match):
    digits = [int(character) for character in match if character.isdigit()][::-1]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= count_digits(match) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= count_digits(match) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"aZ_@.-+( ",
                "1",
                "0",
                "256",
                "1.2",
                "b.c",
                "a@b.c",
                "5550100",
                CARD_NUMBER,
            ]
        ),
        max_size=16,
    )
)
@settings(max_examples=2000, deadline=None)
def test_linear_time_patterns_match_reference_regexes(fragments):
    texts = pa.array(["".join(fragments)])
    actual = [
        (mention.detector.kind, mention.start, mention.end)
        for mention in mentions(texts, TokenizedTexts(texts), BASE_DETECTORS)
    ]
    assert actual == reference_spans("".join(fragments))


def test_redacts_identifiers_and_preserves_other_text(spark):
    expected = {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            "7" * 100_000 + " @",
            "not a card 4111111111111112, nor 1.2.3.256",
        ]
    }
    expected |= {
        "😀é write to jo.doe@mail.example.com or 10.0.0.1.": "😀é write to [EMAIL] or [IP].",
        f"+1 (555) 555-0100 {CARD_NUMBER} 10.0.0.2": "[PHONE] [CARD] [IP]",
        f"{CARD_NUMBER}@mail.example.com": "[EMAIL]",
    }
    rows = [(None, text, text) for text in [*expected, *expected]]
    docs_df = create_documents_df(spark, [row[:2] for row in rows], spans="clashes")
    result = (
        sanitize(docs_df.withColumn("original", docs_df.text))
        .select("original", "text")
        .collect()
    )
    assert len(result) == len(rows) and dict(result) == expected
    assert sanitize(create_documents_df(spark, [])).count() == 0


def test_generalizes_or_redacts_quasi_identifiers(spark, as_if_large):
    def make_text(seed, phrase):
        words = generate_words(seed, 60)
        return " ".join([*words[:30], phrase, *words[30:]])

    texts = [
        make_text(seed, "the Zorblatt of 94107 is z@mail.example.com")
        for seed in range(12)
    ]
    texts += [make_text("alone", "ask the zorblatt of 94107")]
    texts += [
        make_text(f"other {seed}", f"the shop of 9{seed:04} is open")
        for seed in range(450)
    ]
    # Duplicates count as a single observation, so the words around this address are not quasi-identifiers.
    texts += [make_text("copied", "c@mail.example.com")] * 20
    sanitized = collect_by_key(sanitize(create_documents_df(spark, [*texts, None])))
    assert sanitized[0]["text"] == make_text(0, "the [REDACTED] of 9#### is [EMAIL]")
    assert [span["kind"] for span in sanitized[0]["spans"]] == ["email", "term", "term"]
    assert sanitized[12]["text"] == make_text("alone", "ask the [REDACTED] of 9####")
    assert all(sanitized[doc_id]["text"] == texts[doc_id] for doc_id in range(13, 463))
    assert sanitized[470]["text"] == make_text("copied", "[EMAIL]")
    assert (sanitized[len(texts)]["text"], sanitized[len(texts)]["spans"]) == (None, [])


def reference_unsafe_terms(tokenized_docs, config):
    """Yield unsafe terms from co-occurrence counts, assuming independent documents with at most one email each."""
    doc_freq = Counter(word for words in tokenized_docs for word in set(words))
    cooccurrences = Counter()
    for words in tokenized_docs:
        for pos in (i for i, word in enumerate(words) if "@" in word):
            context_terms = set(
                words[max(pos - config.window, 0) : pos + config.window + 1]
            ) - {words[pos]}
            cooccurrences.update((words[pos], term) for term in context_terms)
    for (entity, term), pair_count in cooccurrences.items():
        information_content = -math.log(doc_freq[entity] / len(tokenized_docs))
        disclosure_ratio = (
            1 + math.log(pair_count / (doc_freq[term] + 1)) / information_content
        )
        if pair_count >= config.min_documents and disclosure_ratio >= config.max_share:
            yield term


def test_unsafe_terms_match_reference(spark):
    rng = random.Random(3)
    config = DisclosureConfig(max_share=0.8, window=3)
    candidate_terms = generate_words("hints", 24)
    tokenized_docs = []
    for doc_id in range(240):
        person_id, filler = doc_id % 8, generate_words(f"filler {doc_id}", 20)
        phrase = [
            rng.choice(
                candidate_terms
                if rng.random() < 0.15
                else candidate_terms[person_id::8]
            )
            for _ in range(5)
        ]
        phrase.insert(
            rng.randrange(6),
            f"p{person_id}@mail.example.com" if rng.random() < 0.9 else "nobody",
        )
        tokenized_docs.append([*filler[:10], *phrase, *filler[10:]])
    unsafe_terms = set(reference_unsafe_terms(tokenized_docs, config))
    assert 3 < len(unsafe_terms) < len(candidate_terms) - 3
    rows_by_id = collect_by_key(
        find_personal_data(
            create_documents_df(spark, [" ".join(words) for words in tokenized_docs]),
            config,
        )
    )
    for words, (_, row) in zip(tokenized_docs, sorted(rows_by_id.items()), strict=True):
        flagged_terms = [
            row["text"][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "term"
        ]
        assert flagged_terms == [word for word in words if word in unsafe_terms]


def test_report_matches_reference_on_sample_corpus(spark, dirty_tables):
    report = collect_by_key(queries.personal_data_spans(spark, dirty_tables))
    assert all(
        sum(row[f"n_{kind}"] for row in report.values())
        for kind in ("email", "ip", "phone")
    )
    for doc in read_stored_rows(dirty_tables, "documents"):
        row, expected_spans = report[doc["doc_id"]], ",".join(
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        )
        assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
        assert row["spans"].startswith(expected_spans)
