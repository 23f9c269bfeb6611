"""Tests for the conversation prefix trie. All turns are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from purser.llm.parentheses import BalancedParentheses
from purser.llm.prefix_trie import build_trie
from purser.llm.queries import shared_prefix_report
from purser.session import session_settings
from tests.llm.conversations import (
    TURNS_SCHEMA,
    expected_prefixes,
    group_ordered_turns,
    generate_random_turns,
)
from tests.support import assert_same_rows, create_df

COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


@pytest.mark.parametrize("n_nodes", [1, 7, 8, 127, 128, 5000])
def test_balanced_parentheses_match_stack_based_reference(n_nodes):
    rng = random.Random(n_nodes)
    bits = []
    stack = []
    close_positions = {}
    parents = []
    while len(parents) < n_nodes or stack:
        bits.append(len(parents) < n_nodes and (not stack or rng.random() < 0.52))
        if bits[-1]:
            parents.append(stack[-1] if stack else len(parents))
            stack.append(len(parents) - 1)
        else:
            close_positions[stack.pop()] = len(bits) - 1
    forest = BalancedParentheses(np.array(bits))
    positions = np.arange(len(bits))
    paren_string = "".join("(" if bit else ")" for bit in bits)
    assert forest.find_close(forest.opens).tolist() == [
        close_positions[node] for node in range(n_nodes)
    ]
    assert forest.parents().tolist() == parents
    assert forest.rank(positions).tolist() == np.cumsum(bits).tolist()
    assert forest.leaf_rank(positions).tolist() == [
        paren_string[: pos + 1].count("()") for pos in positions
    ]


def generate_branching_turns(seed: int) -> list[tuple]:
    """Generate conversations that share a prefix with an earlier one, so they branch, end and repeat at every depth."""
    rng, paths = random.Random(seed), [["a b c"] * 14]
    for _ in range(120):
        base_path = rng.choice(paths)
        paths.append(
            base_path[: rng.randint(1, 16)]
            + rng.choices(["a", "b b", ""], k=rng.choice([0, 0, 1, 2, 5]))
        )
    conv_ids = rng.sample([None, *range(-5, 115)], len(paths))
    return [
        (conv_id, turn_idx, "user", text)
        for conv_id, path in zip(conv_ids, paths)
        for turn_idx, text in enumerate(path)
    ]


def test_report_matches_reference_trie_on_edge_cases(spark):
    lengths = {None: 3, **{conv_id: conv_id % 5 for conv_id in range(-20, 300)}}
    rows = generate_random_turns(
        3,
        lengths,
        ["user", "user", "", None],
        ["one", "one", " two\twords\n", "", None],
    )
    long_text = "word " * 100_000
    rows += rows[:30] + [
        (400 + i, 0, "user", long_text + suffix) for i, suffix in enumerate("aab")
    ]
    rows += [(500, 0, "use", "rone"), (501, 0, "user", "one")]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["depth", "band", "position"], lit("extra"))
    )
    conversations_df = create_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in [*lengths, 0]]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        assert_same_rows(
            shared_prefix_report(turns_df, conversations_df),
            expected_prefixes(rows, lengths),
        )


@pytest.mark.parametrize(
    "band_turns, shard_turns", [(512, 1), (512, 60), (3, 20), (1, 7)]
)
def test_trie_is_independent_of_band_and_shard_size(
    spark, as_if_large, band_turns, shard_turns
):
    rows = generate_branching_turns(band_turns + shard_turns)
    trie = build_trie(
        create_df(spark, TURNS_SCHEMA, rows), None, band_turns, shard_turns
    )
    nodes = {bytes(node.node_id): node for node in trie.nodes.collect()}
    assert_same_rows(
        trie.nodes.select(*COUNT_COLUMNS), [row[:-1] for row in expected_prefixes(rows)]
    )
    assert all(
        nodes[bytes(node.parent_id)].conv_id == node.parent_conv_id
        for node in nodes.values()
        if node.depth
    )
    depths = [
        (end.conv_id, nodes[bytes(end.node_id)].depth) for end in trie.ends.collect()
    ]
    assert_same_rows(
        depths,
        [(conv_id, len(turns)) for conv_id, turns in group_ordered_turns(rows).items()],
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = create_df(
        spark, TURNS_SCHEMA.replace("conv_id bigint", "conv_id string"), []
    )
    assert build_trie(empty_df).nodes.isEmpty()
    root_only_trie = build_trie(
        empty_df, create_df(spark, "conv_id string", [("b",), ("a",)])
    )
    assert_same_rows(
        root_only_trie.nodes.select(*COUNT_COLUMNS), [("a", 0, None, 2, 0, 1, 0)]
    )
