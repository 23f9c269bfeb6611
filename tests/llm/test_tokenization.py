"""Test encoding and decoding against naive BPE and the tokenizers library. The edge-case texts are synthetic."""

import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from purser.llm.bpe import BacktrackingEncoder
from purser.llm.queries import TOKENIZER_FILE, token_digests
from purser.llm.tokenization import Vocabulary, decode_ids, encode_texts
from tests.llm.conversations import digest
from tests.support import assert_same_rows, create_df, to_sorted_rows, run_sql

TEXT_FRAGMENTS = [
    *(
        "a",
        "aa",
        "The",
        "n't",
        "'S",
        "'ll",
        "12",
        "½",
        "...",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\u00a0",
        "\u2028",
        "\u200b",
        "\ufeff",
    ),
    *(
        "é",
        "e\u0301",
        "\u0338",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ǅ",
        "ﬁ",
        "\u1100\u1161",
        "漢字",
        "🙂",
        "\U000e0041",
    ),
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def apply_bpe_merges(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """Repeatedly merge the lowest-rank pair, breaking ties by leftmost position, until no merge applies."""
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("word_end", ["", "</w>"])
def test_backtracking_encoder_matches_naive_bpe_on_random_vocabularies(word_end):
    rng = random.Random(1)
    for _ in range(150):
        tokens, merges = (
            list(
                dict.fromkeys(
                    letter + suffix for letter in "abc" for suffix in ("", word_end)
                )
            ),
            [],
        )
        for _ in range(40):
            left = rng.choice([token for token in tokens if "<" not in token])
            right = rng.choice(tokens)
            if (
                left + right not in tokens
                and len((left + right).removesuffix(word_end)) < 6
            ):
                tokens.append(left + right)
                merges.append((left, right))
        rng.shuffle(tokens)
        encoder = BacktrackingEncoder(
            {token: token_id for token_id, token in enumerate(tokens)}, merges, word_end
        )
        for _ in range(40):
            word = "".join(rng.choices("aaabbc", k=rng.randint(1, 14)))
            assert [
                tokens[token_id] for token_id in encoder.encode(word)
            ] == apply_bpe_merges([*word[:-1], word[-1] + word_end], merges)


@pytest.mark.parametrize(
    "name, match_special", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, name, match_special
):
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = not match_special
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    texts += [
        "".join(map(chr, rng.sample([*range(0xD800), *range(0x1D000, 0x1F000)], 2000)))
    ]
    texts += [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "a" * 50_001,
        "many words here. " * 70_000,
    ]
    vocabulary = Vocabulary.from_file(get_tokenizer_path(name))
    docs_df = create_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "token_ids", lit("replaced")
    )
    rows = (
        decode_ids(
            encode_texts(docs_df, vocabulary, match_special=match_special), vocabulary
        )
        .toArrow()
        .to_pylist()
    )
    assert [row["text"] for row in rows] == texts
    for row in rows:
        assert (
            row["token_ids"]
            == reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids
        )
        assert row["decoded"] == reference_tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert name == TOKENIZER_FILE or row["decoded"] == (row["text"] or "")


def test_decode_handles_unknown_ids_and_invalid_utf8(spark):
    vocabulary = Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    lead_byte_id = vocabulary.description["model"]["vocab"]["Ã"]
    id_lists = [None, [], [64, None, -1, 99_999, 50_256], [lead_byte_id, 64]]
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(ids,) for ids in id_lists]
    )
    assert [row.decoded for row in decode_ids(token_ids_df, vocabulary).collect()] == [
        "",
        "",
        "a<|endoftext|>",
        "\ufffda",
    ]


def test_handles_empty_input_and_blank_texts(spark):
    vocabulary = Vocabulary.from_file(get_tokenizer_path(TOKENIZER_FILE))
    for rows in ([], [(None,), (" ",)]):
        result_df = decode_ids(
            encode_texts(create_df(spark, "text string", rows).coalesce(1), vocabulary),
            vocabulary,
        )
        assert_same_rows(result_df, [(*row, [], "") for row in rows])


def test_rejects_unsupported_tokenizer_config():
    config = Vocabulary.from_file(get_tokenizer_path(TOKENIZER_FILE)).description
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(config | {"model": config["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="earlier ones"):
        Vocabulary(
            config
            | {"model": config["model"] | {"merges": config["model"]["merges"][::-1]}}
        )


def test_token_digests_match_reference_tokenizer_on_sample_corpus(spark, dirty_tables):
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))
    expected = []
    for doc_id, text in to_sorted_rows(
        run_sql("SELECT doc_id, coalesce(text, '') FROM documents", dirty_tables)
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(reference_tokenizer.decode(ids, False)),
            )
        )
    assert_same_rows(token_digests(spark, dirty_tables), expected)
