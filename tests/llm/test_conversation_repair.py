"""Tests for conversation repair. All turns are synthetic."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from purser.llm.conversation_repair import EditCosts, plan_repairs, apply_repairs
from purser.llm.digests import EMPTY_DIGEST
from purser.llm.hirschberg import compose, crossings
from purser.llm.queries import repair_report
from purser.session import session_settings
from tests.llm.conversations import (
    ROLES,
    TURNS_SCHEMA,
    find_min_cost_repair,
    expected_repairs,
    group_ordered_turns,
    generate_random_turns,
)
from tests.support import assert_same_rows, create_df

TEXTS = [
    None,
    "",
    " \t\n",
    "\u00a0",
    "Same.",
    *[f"Turn {i}{suffix}" for i in range(9) for suffix in (".", "?\r\n", "")],
]


def test_crossings_match_first_min_cost_path():
    rng = random.Random(1)
    for _ in range(200):
        state_pairs = list(product(range(3), repeat=2))
        steps = [
            [(*pair, rng.randrange(2)) for pair in rng.sample(state_pairs, 9)]
            for _ in range(rng.randint(2, 5))
        ]

        def path_sort_key(states):
            transitions = [
                next(transition for transition in step if transition[:2] == pair)
                for step, pair in zip(steps, pairwise(states))
            ]
            return sum(cost for _, _, cost in transitions), [
                step.index(transition) for step, transition in zip(steps, transitions)
            ]

        best_path = min(
            (
                [0, *inner_states, 1]
                for inner_states in product(range(3), repeat=len(steps) - 1)
            ),
            key=path_sort_key,
        )
        assert crossings(steps, 0, 1) == best_path
        assert crossings([compose(steps[:1]), compose(steps[1:])], 0, 1) == [
            0,
            best_path[1],
            1,
        ]


def test_repair_plan_uses_min_cost_edits(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Hi!"),
        ("user", "Bye"),
    ]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 2 * i, *turn) for i, turn in enumerate(messages)]
    )
    edits_df = plan_repairs(turns_df)
    assert edits_df.orderBy("edit_no").select(
        "edit", "cost", "fault", "illegal", "gap"
    ).collect() == [
        ("K", 0, None, False, 0),
        ("K", 0, None, False, 1),
        ("I", 2, None, False, 0),
        ("K", 0, None, True, 1),
        ("D", 3, "duplicate", True, 1),
        ("R", 3, "truncated", True, 1),
    ]
    expected_turns = [
        *messages[:2],
        ("assistant", ""),
        messages[2],
        ("assistant", "Bye"),
    ]
    assert_same_rows(
        apply_repairs(edits_df),
        [(1, i, *turn) for i, turn in enumerate(expected_turns)],
    )
    custom_cost_edits_df = plan_repairs(
        turns_df, EditCosts(rerole=9, delete=1)
    ).orderBy("edit_no")
    assert "".join(row.edit for row in custom_cost_edits_df.collect()) == "DDDDD"
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_report_matches_reference_on_edge_cases(spark):
    rows = generate_random_turns(
        1,
        {None: 5, -3: 40, **{conv_id: conv_id % 9 for conv_id in range(400)}},
        ROLES,
        TEXTS,
    )
    long_text = "word " * 200_000
    rows += rows[:50] + [
        (500, 0, "user", long_text + "a"),
        (500, 1, "user", long_text + "b"),
        (500, 2, "user", long_text + "a"),
    ]
    conv_ids = [None, -3, 500, *range(400)]
    turns_df = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["position", "letter", "edit", "key"], lit("extra"))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        report_df = repair_report(
            turns_df,
            create_df(
                spark, "conv_id bigint", [(conv_id,) for conv_id in conv_ids * 2]
            ),
        )
        assert_same_rows(report_df, expected_repairs(rows, conv_ids))


def test_splitting_long_conversations_into_blocks_gives_same_repair(spark, as_if_large):
    texts = [*TEXTS[:8], *[f"Line {i}." for i in range(60)]]
    rows = (
        generate_random_turns(
            2, {None: 30, 1: 100, 2: 25, 3: 6, 4: 5, 5: 1}, ROLES, texts
        )
        + [(1, 7, "user", "Same.")] * 20
    )
    edits = (
        plan_repairs(create_df(spark, TURNS_SCHEMA, rows), block_rows=5)
        .orderBy("edit_no")
        .collect()
    )
    assert_same_rows(edits, plan_repairs(create_df(spark, TURNS_SCHEMA, rows)))
    for conv_id, turns in group_ordered_turns(rows).items():
        conv_edits = [row for row in edits if row.conv_id == conv_id]
        repaired_turns = tuple(
            (row.role, row.text) for row in conv_edits if row.edit != "D"
        )
        assert (
            sum(row.cost for row in conv_edits),
            "".join(row.edit for row in conv_edits),
            repaired_turns,
        ) == find_min_cost_repair(turns)


def test_empty_input_produces_no_edits(spark):
    empty_df = create_df(spark, TURNS_SCHEMA, [])
    assert (
        plan_repairs(empty_df).isEmpty() and repair_report(empty_df, empty_df).isEmpty()
    )
    assert_same_rows(
        repair_report(empty_df, create_df(spark, "conv_id bigint", [(7,)])),
        [(7, *[0] * 6, "", EMPTY_DIGEST)],
    )


def test_short_conversations_are_shuffled_once(spark, small_tables):
    edits_df = plan_repairs(spark.read.parquet(f"{small_tables}/conversations.parquet"))
    assert (
        edits_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
