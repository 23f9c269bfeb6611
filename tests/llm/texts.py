"""Synthetic texts and pure-Python reference implementations for testing the operators."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

# Null, empty, whitespace-only, non-ASCII, a single very long word, and a long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "É ü\u00a0😀 \x00\u2028",
    "x" * 200_000,
    " ".join(f"w{n}" for n in range(40_000)),
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int | str, n_words: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(5, 11)))
        for _ in range(n_words)
    ]


def create_documents_df(spark, texts, **extra_columns):
    """Create a DataFrame from texts (IDs 0, 1, ...) or ``(doc_id, text)`` pairs, with constant string ``extra_columns``."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *[f"`{name}` string" for name in extra_columns],
        ]
    )
    return create_df(
        spark, schema, [(*pair, *extra_columns.values()) for pair in pairs]
    ).repartition(3)


def collect_by_key(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def get_shingles(text: str | None) -> frozenset:
    words = tokenize_words(lowercase_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_components(texts: dict, percent: int) -> dict:
    """Map each document ID to its near-duplicate connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in texts.items()
        if (shingles := get_shingles(text))
    ]
    edges = [
        (left_id, right_id)
        for i, (left_id, left) in enumerate(shingle_sets)
        for right_id, right in shingle_sets[:i]
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= percent * len(left | right)
    ]
    return find_connected_components(texts, edges)
