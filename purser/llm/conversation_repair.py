"""Repair the turn structure of conversations with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
This is modelled as a four-state automaton in which each row is a transition, and Hirschberg's algorithm
finds the minimum-cost edits. The algorithm works on a one-letter code per row and never reads the text.

Long conversations are split into blocks. Each block's transitions are composed into a single step, the same
algorithm runs over those steps to find the block boundary states, and each block is then repaired independently.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    try_subtract,
    unhex,
    upper,
    when,
)

from purser.llm.frames import join_lookup
from purser.llm.hirschberg import compose, crossings
from purser.operators.ordered import (
    max_aggregate,
    over_earlier_rows,
    over_earlier_rows_of_small_groups,
    sum_aggregate,
)
from purser.sources.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_STATE_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Each row is encoded as its role's initial (s, u, a, otherwise _OTHER_ROLE), uppercased if the text is truncated.
_OTHER_ROLE, _UNUSABLE, _END = "o", "x", "$"
_STEP_SCHEMA = "array<array<bigint>>"
_PLAN_SCHEMA = "struct<edits: string, initials: string>"


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit type. Keeping a row is free, but retaining a truncated row adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"Edits must cost at least 1, and a truncated row at least 0; got {self}"
            )

    @property
    def by_initial(self) -> dict[str, int]:
        return {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}


def plan_repairs(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = 256
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation (``conv_id``, ``turn``, ``role``, ``text``) valid.

    Each output row is one ``edit``: K (keep), R (reassign role), D (delete) or I (insert an empty turn). ``edit_no``
    increases within a conversation, and cost ties are broken by the lexicographically smallest edit sequence.
    ``role`` is the role after the edit and ``cost`` is the edit's cost. Input rows also report their first ``fault``:
    'blank' or 'duplicate' (same role and text as an earlier row), which are always deleted, or 'truncated' (no
    sentence-ending punctuation). ``illegal`` flags a role that cannot follow the previous row's role, and ``gap``
    counts the turn numbers missing between the two rows.

    Roles are identified by their first letter. Rows are ordered by ``turn`` (nulls first), then by role and text, so
    a repeated row is a duplicate. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Texts are compared in full. Other columns are dropped, and empty input produces empty output.
    Conversations of up to ``block_rows`` rows are shuffled once; longer ones are distributed across the cluster,
    with identical results.
    """
    if block_rows < 2:
        raise ValueError(f"A block has at least two rows; got {block_rows}")
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    df = turns_df.select("conv_id", "turn", *filled_cols)
    join_key = struct("conv_id")
    long_convs_df = materialize(
        df.groupBy("conv_id")
        .count()
        .filter(col("count") > block_rows)
        .withColumn("key", join_key)
    )
    if long_convs_df.isEmpty():
        return _plan_unblocked_repairs(df, costs)
    df = join_lookup(
        df, join_key, long_convs_df, lambda matched: {"n_rows": matched["count"]}
    )
    blocked_edits_df = _plan_blocked_repairs(
        df.dropna(subset="n_rows"), costs, block_rows
    )
    return _plan_unblocked_repairs(df.filter(isnull("n_rows")), costs).unionByName(
        blocked_edits_df
    )


def apply_repairs(edits_df: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and renumber ``turn`` from 0 within each conversation."""
    retained_df = edits_df.filter(col("edit") != "D").select(
        "conv_id", "edit_no", "role", "text"
    )
    numbered_df = over_earlier_rows(
        retained_df, ["conv_id"], ["edit_no"], turn=sum_aggregate(lit(1))
    )
    return numbered_df.select(
        "conv_id", coalesce("turn", lit(0)).alias("turn"), "role", "text"
    )


def _plan_unblocked_repairs(df: DataFrame, costs: EditCosts) -> DataFrame:
    diagnosed_df = _diagnose_turns(
        df.repartition("conv_id"), over_earlier_rows_of_small_groups
    )
    window = Window.partitionBy("conv_id").orderBy("position")
    letters = collect_list("letter").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    block_cols = {
        "letters": concat_ws("", letters, lit(_END)),
        "entry": lit(_START),
        "exit": lit(_START),
    }
    return _compute_edits(diagnosed_df.withColumns(block_cols), col("position"), costs)


def _plan_blocked_repairs(
    df: DataFrame, costs: EditCosts, block_rows: int
) -> DataFrame:
    diagnosed_df = _diagnose_turns(df, over_earlier_rows).withColumn(
        "block", expr(f"position DIV {block_rows}")
    )
    diagnosed_df = materialize(diagnosed_df)
    end_marker = when(F.max("position") + 1 == F.max("n_rows"), _END)
    blocks_df = diagnosed_df.groupBy("conv_id", "block").agg(
        concat_ws("", _collect_ordered("letter"), end_marker).alias("letters")
    )
    step = arrow_udf(
        lambda letters: _compose_block_transitions(costs, letters), _STEP_SCHEMA
    )("letters")
    boundaries_df = _add_boundary_states(
        materialize(blocks_df.withColumn("step", step)), block_rows
    )
    joined_df = _join_block_columns(
        diagnosed_df, boundaries_df, "letters", "entry", "exit"
    )
    return _compute_edits(joined_df, col("position") % block_rows, costs)


def _add_boundary_states(blocks_df: DataFrame, fan_in: int) -> DataFrame:
    """Add ``entry`` and ``exit`` states to a materialized DataFrame with one ``step`` per numbered ``block``."""
    children_df = blocks_df.withColumnRenamed("block", "position").withColumn(
        "block", expr(f"position DIV {fan_in}")
    )
    parents_df = children_df.groupBy("conv_id", "block").agg(
        _collect_ordered("step").alias("steps")
    )
    if children_df.filter("block > 0").isEmpty():
        parents_df = parents_df.withColumns({"entry": lit(_START), "exit": lit(_START)})
    else:
        step = _make_row_udf(compose, _STEP_SCHEMA)("steps")
        parents_df = _add_boundary_states(
            materialize(parents_df.withColumn("step", step)), fan_in
        )
    parents_df = parents_df.withColumn(
        "states", _make_row_udf(crossings, "array<bigint>")("steps", "entry", "exit")
    )
    states = col("states")
    offset = col("position") % fan_in
    boundary_cols = {
        "block": col("position"),
        "entry": states[offset],
        "exit": states[offset + 1],
    }
    return (
        _join_block_columns(children_df, parents_df, "states")
        .withColumns(boundary_cols)
        .drop("position", "states")
    )


def _collect_ordered(column: str) -> Column:
    return sort_array(collect_list(struct("position", column)))[column]


def _join_block_columns(
    df: DataFrame, blocks_df: DataFrame, *columns: str
) -> DataFrame:
    join_key = struct("conv_id", "block")
    lookup_df = materialize(blocks_df.select(join_key.alias("key"), *columns))
    return join_lookup(
        df,
        join_key,
        lookup_df,
        lambda matched: {name: matched[name] for name in columns},
    )


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(map(func, *[column.to_pylist() for column in columns]))

    return arrow_udf(apply, return_type)


def _diagnose_turns(
    df: DataFrame, aggregate_preceding: Callable[..., DataFrame]
) -> DataFrame:
    """Add each row's zero-based ``position``, diagnostics (``fault``, ``illegal``, ``gap``) and ``letter`` code."""
    # Use the input partition ID as a tiebreaker between otherwise identical rows.
    df = df.withColumns(
        {"split": spark_partition_id(), "digest": unhex(sha2("text", 256))}
    )
    aggregates = {
        "previous": max_aggregate(struct("turn", "role")),
        "position": sum_aggregate(lit(1)),
    }
    df = aggregate_preceding(
        df, ["conv_id"], ["turn", "role", "text", "split"], **aggregates
    ).fillna({"position": 0})
    df = aggregate_preceding(
        df, ["conv_id", "role", "digest"], ["position"], n_copies=sum_aggregate(lit(1))
    )

    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    initial = left("role", lit(1))
    checks = (last_char == "", isnotnull("n_copies"), ~last_char.isin(*SENTENCE_ENDS))
    df = df.withColumn(
        "fault",
        coalesce(*[when(check, fault) for check, fault in zip(checks, FAULT_TYPES)]),
    )
    role_code = when(initial.isin("s", "u", "a"), initial).otherwise(_OTHER_ROLE)
    letter = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise(_UNUSABLE)
    )
    is_illegal = ~concat(left("previous.role", lit(1)), initial).isin("su", "ua", "au")
    return df.drop("split", "digest", "n_copies").withColumns(
        {
            "letter": letter,
            "illegal": coalesce(is_illegal, lit(False)),
            "gap": greatest(
                try_subtract(col("turn").cast("bigint"), "previous.turn") - 1, lit(0)
            ),
        }
    )


def _compute_edits(df: DataFrame, offset: Column, costs: EditCosts) -> DataFrame:
    """Compute each row's edits from its block's ``letters``, ``entry`` and ``exit`` and its offset in the block."""

    @arrow_udf(_PLAN_SCHEMA)
    def plan_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        plan_block = lru_cache(4096)(
            partial(_plan_block, cache(partial(_compute_best_transitions, costs)))
        )
        for columns in batches:
            rows = zip(*[column.to_pylist() for column in columns])
            plans = [
                plan_block(letters, entry, exit)[index]
                for letters, entry, exit, index in rows
            ]
            yield pa.array(
                plans, pa.struct({"edits": pa.string(), "initials": pa.string()})
            )

    df = df.withColumn("plan", plan_udf("letters", "entry", "exit", offset))
    df = df.select("*", posexplode(split("plan.edits", "")).alias("at", "edit"))
    edit = col("edit")
    is_input_row = col("edit") != "I"
    new_role = when(
        substring("plan.initials", col("at") + 1, 1) == "u", "user"
    ).otherwise("assistant")
    base_cost = coalesce(
        *[when(edit == initial, cost) for initial, cost in costs.by_initial.items()]
    )
    penalty = when(
        edit.isin("K", "R") & (col("fault") == "truncated"), costs.truncated
    ).otherwise(0)
    return df.select(
        "conv_id",
        # At most two turns are inserted on either side of a row.
        (5 * col("position") + col("at")).alias("edit_no"),
        "edit",
        (base_cost + penalty).cast("bigint").alias("cost"),
        when(is_input_row, col("turn")).alias("turn"),
        when(edit.isin("I", "R"), new_role).otherwise(col("role")).alias("role"),
        when(is_input_row, col("text")).otherwise("").alias("text"),
        when(is_input_row, col("fault")).alias("fault"),
        (is_input_row & col("illegal")).alias("illegal"),
        when(is_input_row, col("gap")).otherwise(0).alias("gap"),
    )


def _simulate_edits(
    state: int | None, edits: str, letter: str
) -> tuple[int | None, str]:
    """Return the state after one row's edits (None if a transition is invalid) and each edit's role initial."""
    initials = ""
    for edit in edits:
        initials += (
            letter.lower() if edit in "KD" else "a" if state == _AFTER_USER else "u"
        )
        if edit != "D":
            state = _STATE_TRANSITIONS.get((state, initials[-1]))
    return state, initials


def _compute_best_transitions(
    costs: EditCosts, letter: str
) -> dict[tuple[int, int, int], tuple[str, str]]:
    """Map a letter's cheapest transitions (source, target, cost) to their (edits, initials), sorted by edits."""
    row_edits = {_END: [""], _UNUSABLE: "D"}.get(letter, "DKR")
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for source, inserts, edit in product(_STATES, ("", "I", "II"), row_edits):
        target, initials = _simulate_edits(source, inserts + edit, letter)
        if letter == _END:
            target = _START if target in (_START, _AFTER_ASSISTANT) else None
        if target is not None:
            cost = sum(map(costs.by_initial.get, inserts + edit)) + costs.truncated * (
                letter.isupper() and edit != "D"
            )
            candidate = cost, inserts + edit, initials
            best[source, target] = min(candidate, best.get((source, target), candidate))
    sorted_by_edits = sorted(best.items(), key=lambda entry: entry[1][1])
    return {
        (*states, cost): (edits, initials)
        for states, (cost, edits, initials) in sorted_by_edits
    }


def _compose_block_transitions(costs: EditCosts, blocks: pa.Array) -> pa.Array:
    get_transitions = cache(partial(_compute_best_transitions, costs))
    return pa.array(
        [
            compose([get_transitions(letter) for letter in letters])
            for letters in blocks.to_pylist()
        ]
    )


def _plan_block(
    moves_of: Callable[[str], dict], letters: str, entry: int, exit: int
) -> list[tuple[str, str]]:
    """Return the edits and role initials for each row of a block. Trailing inserts are attached to the last row."""
    steps = [moves_of(letter) for letter in letters]
    plans = [
        next(plan for transition, plan in step.items() if transition[:2] == states)
        for step, states in zip(steps, pairwise(crossings(steps, entry, exit)))
    ]
    if letters.endswith(_END):
        plans[-2:] = [tuple(map("".join, zip(*plans[-2:])))]
    return plans
