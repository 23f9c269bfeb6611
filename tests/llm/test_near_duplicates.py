"""Tests for near-duplicate detection. The exact and near duplicates are synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from purser.llm import frames, near_duplicates, queries
from purser.llm.components import connected_components
from purser.llm.minhash import SIGNATURE_LENGTH, SimilarityConfig
from purser.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    near_duplicate_components,
    generate_words,
    get_shingles,
    find_connected_components,
    read_stored_rows,
)
from tests.support import create_df


def apply_random_edits(words, seed, n_edits):
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def test_groups_match_brute_force_on_dense_corpus(spark, as_if_large):
    base_words = generate_words("base", 140)
    chain_words = generate_words("chain", 300)
    shared_words = generate_words("shared", 90)
    boundary_words = generate_words("edge", 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["One Two", "one\ttwo", "two one", "É", "é"],
        *[" ".join(base_words)] * 30,
        *[apply_random_edits(base_words, seed, 1 + seed % 4) for seed in range(150)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)],
        *[
            " ".join(shared_words + generate_words(seed, 14 + seed % 9))
            for seed in range(80)
        ],
        # Boundary cases: 85 of 100 shingles shared (at the threshold) and 84 of 100 (just below it).
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:89]),
            " ".join(boundary_words[16:]),
        ],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (None, " ".join(base_words))]
    result_df = group_near_duplicates(
        create_documents_df(spark, rows, kept="clashes"),
        SimilarityConfig(percent=85, leaf_weight=15_000),
    )
    assert result_df.count() == len(rows)
    rows_by_id = collect_by_key(result_df)
    assert rows_by_id.pop(None)["kept"]
    assert {
        doc_id: row["component_id"] for doc_id, row in rows_by_id.items()
    } == near_duplicate_components(dict(enumerate(texts)), 85)
    assert all(
        row["kept"] == (doc_id == row["component_id"])
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        row["n_shingles"] == len(get_shingles(texts[doc_id]))
        for doc_id, row in rows_by_id.items()
    )


def test_variants_similar_only_to_original_form_one_component(spark):
    # Each variant replaces three words and drops the last, so the original is never the shortest text in a tree node.
    words = generate_words("original", 201)
    rng = random.Random(0)
    edit_positions = [set(rng.sample(range(4, 196, 5), 3)) for _ in range(300)]
    variants = [
        " ".join(
            f"edit{seed}" if i in positions else word
            for i, word in enumerate(words[:-1])
        )
        for seed, positions in enumerate(edit_positions)
    ]
    texts = [*variants, " ".join(words)]
    assert set(near_duplicate_components(dict(enumerate(texts)), 85).values()) == {0}
    rows_by_id = collect_by_key(
        group_near_duplicates(
            create_documents_df(spark, texts),
            SimilarityConfig(percent=85, leaf_weight=1_500),
        )
    )
    assert [doc_id for doc_id, row in rows_by_id.items() if row["component_id"]] == []


@pytest.fixture
def n_seats(monkeypatch) -> list[int]:
    """Record the number of texts shuffled in each comparison step."""
    counts = []
    original_connect = near_duplicates._connect

    def counting_connect(*args):
        counts.append(args[-2].distinct().count())
        return original_connect(*args)

    monkeypatch.setattr(near_duplicates, "_connect", counting_connect)
    return counts


def test_star_graph_centered_on_longest_text_shuffles_each_text_about_once(
    spark, n_seats
):
    words = generate_words("original", 501)
    docs_df = create_documents_df(
        spark,
        [
            *[apply_random_edits(words[:-1], seed, 7) for seed in range(4_000)],
            " ".join(words),
        ],
    )
    assert group_near_duplicates(docs_df, SimilarityConfig(percent=85)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(n_seats) < 1.1 * 4_000


def test_large_near_duplicate_group_shuffles_each_text_about_once(spark, n_seats):
    words = generate_words("original", 300)
    docs_df = create_documents_df(
        spark, [apply_random_edits(words, seed, 1) for seed in range(16_000)]
    )
    assert group_near_duplicates(docs_df).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(n_seats) < 1.1 * 16_000


@pytest.mark.parametrize("leaf_weight", [1_500, 1_000_000])
def test_groups_match_brute_force_when_recall_is_too_high_for_lsh_trees(
    spark, leaf_weight
):
    # Variable-length texts built from a few interchangeable parts: many pairs on either side of the threshold, and no hub.
    rng = random.Random(0)
    boundary_words = generate_words("edge", 104)
    parts = [
        [generate_words(f"{slot}/{variant}", 6 + slot) for variant in range(2)]
        for slot in range(9)
    ]
    texts = [
        " ".join(
            word
            for variants in parts[rng.randrange(2) :]
            for word in rng.choice(variants)
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
    ]
    config = SimilarityConfig(percent=85, recall=1 - 1e-12, leaf_weight=leaf_weight)
    assert config.n_trees(12) == 0
    rows_by_id = collect_by_key(
        group_near_duplicates(create_documents_df(spark, texts), config)
    )
    expected = near_duplicate_components(dict(enumerate(texts)), 85)
    assert {
        doc_id: row["component_id"] for doc_id, row in rows_by_id.items()
    } == expected


def test_duplicate_rows_are_kept_once(spark, monkeypatch):
    # Join the candidate document IDs without a broadcast hint, as on a large corpus.
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    texts = [" ".join(generate_words(seed, 30)) for seed in range(4)]
    unique_docs = [
        (1, texts[0]),
        (3, texts[1]),
        (3, texts[2]),
        (4, None),
        (None, texts[3]),
        (5, ""),
    ]
    rows = [
        (*doc, extra_value)
        for doc in [*unique_docs, (2, texts[0])]
        for extra_value in ("a", "b", None)
    ] + [(6, "alone", "a")]
    docs_df = create_df(spark, "doc_id bigint, text string, kept string", rows)
    deduplicated_rows = drop_near_duplicates(docs_df.repartition(3)).collect()
    assert len(deduplicated_rows) == 7 and {row[:2] for row in deduplicated_rows} == {
        *unique_docs,
        (6, "alone"),
    }
    assert set(deduplicated_rows) <= set(rows)
    exact_deduplicated_df = frames.deduplicate_documents(
        docs_df.toDF("doc_id", "text", "_column_2").orderBy("_column_2"),
        docs_df.select("doc_id"),
    )
    assert set(deduplicated_rows) < set(exact_deduplicated_df.collect())


def test_lsh_trees_reach_target_recall_at_threshold():
    config = SimilarityConfig(percent=80, recall=0.9)
    depth = 12
    n_pairs = 400
    texts = [
        " ".join(generate_words(seed, 104)[:length])
        for seed in range(n_pairs)
        for length in (104, 84)
    ]
    sketches = config.sketches(pa.array(texts))
    columns = {name: sketches.field(name) for name in ("n_shingles", "signature")}
    roots = pa.array([list(range(0, 1000 * config.n_trees(depth), 1000))] * len(texts))
    batch = pa.record_batch(
        {"doc_id": np.arange(len(texts)), **columns, "nodes": roots}
    )
    assignments = pa.Table.from_batches(config.descend(depth, [batch])).to_pandas()
    colliding_pair_ids = assignments[assignments.duplicated("node")]["doc_id"] // 2
    assert colliding_pair_ids.nunique() / n_pairs > 0.85


def test_lsh_trees_reach_target_recall_with_shared_signature():
    config = SimilarityConfig(percent=80, recall=0.999)
    depth = 12
    n_pairs = 10_000
    rng = np.random.default_rng(0)
    minhashes = rng.integers(
        2**16, size=(n_pairs, 1, SIGNATURE_LENGTH), dtype=np.uint16
    ).repeat(2, axis=1)
    minhashes[:, 1] += rng.random((n_pairs, SIGNATURE_LENGTH)) >= 0.8
    ids = np.arange(2 * n_pairs)
    roots = list(range(0, 1000 * config.n_trees(depth), 1000))
    signatures = [row.tobytes() for row in minhashes.reshape(-1, SIGNATURE_LENGTH)]
    batch = pa.record_batch(
        {
            "doc_id": ids,
            "n_shingles": ids,
            "signature": signatures,
            "nodes": [roots] * len(ids),
        }
    )
    assignment_batches = (
        output_batch.to_pandas() for output_batch in config.descend(depth, [batch])
    )
    n_colliding_pairs = sum(
        (assignments[assignments.duplicated("node")]["doc_id"] // 2).nunique()
        for assignments in assignment_batches
    )
    assert n_pairs - n_colliding_pairs <= 20


def test_connected_components_on_chain_and_star_graphs(spark):
    ids = random.Random(0).sample(range(1000), 40)
    edges = [
        *zip(ids[:20], ids[1:20]),
        *[(ids[20], vertex) for vertex in ids[20:]],
        (ids[1], ids[0]),
    ]
    actual = dict(
        connected_components(create_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert actual == {
        vertex: root
        for vertex, root in find_connected_components(ids, edges).items()
        if vertex != root
    }


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
    pytest.raises(ValueError, partial(SimilarityConfig, percent=0))


def test_groups_match_brute_force_on_sample_corpus(spark, dirty_tables):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_stored_rows(dirty_tables, "documents")
    }
    rows_by_id = collect_by_key(queries.near_duplicate_groups(spark, dirty_tables))
    assert {
        doc_id: row["component_id"] for doc_id, row in rows_by_id.items()
    } == near_duplicate_components(texts, 85)
