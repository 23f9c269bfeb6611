"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

A source with a sampling rate of 1.4 includes each document once, plus an extra copy with probability 0.4.
Sampling the extra copies independently would miss the target. Instead, pairs of undecided documents randomly
transfer probability, preserving their expected word count, until one reaches 0 or 1 (Deville and Tillé, 1998).
Each bounded group leaves at most one undecided document, which is rounded with those of other groups at the next
level of a tree. The last one is decided by a Bernoulli trial, so all inclusion probabilities are exact.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from purser.llm.frames import join_lookup
from purser.llm.words import WORD_PATTERN, splitmix64
from purser.operators.ordered import add_row_numbers
from purser.sources.scratch import materialize, materialize_steps

# A document above this multiple of the median size would stay undecided through all its pairwise pivotal steps.
_OVERSIZED_FACTOR = 4


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def rotating_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each distinct source a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked_df = add_row_numbers(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        "rank",
    )
    weight = array(*[lit(float(value)) for value in cycle])[
        (col("rank") - 1) % len(cycle)
    ]
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, total_share: float = 1.0, max_copies: float = 3.0
) -> DataFrame:
    """Add a ``target`` column to a materialized table with ``source_size`` and ``weight``.

    ``total_share`` of the combined size is allocated to the sources by weight. Each is capped at ``max_copies``
    times its size, and the excess is redistributed by weight for as long as uncapped sources remain.
    """
    size = col("source_size")
    weight = col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_copies * size <= scale * weight)
        aggs = [
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_copies * size, scale * weight)
            )
        scale = max(
            scale,
            (total_share * total_size - max_copies * capped_size) / uncapped_weight,
        )
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    add_weights: Callable[[DataFrame], DataFrame],
    size: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    group_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``add_weights`` adds a ``weight`` to a table of ``source`` and ``source_size``; null or negative weights count as 0.
    ``size`` defaults to the word count of ``text``. Each source's sampled size is within one document of its target.
    Results depend on ``seed`` and the data, not on row order or partitioning. Very long texts are never split;
    shorter ones compensate for them as far as possible. A null source or id is treated like any other value.
    Null and empty texts have size 0 and are never sampled. Rows with the same ``doc_id``, ``source`` and size
    are rounded together as one large document. Empty input produces empty output.
    """
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    key = struct("doc_id", "source", size.alias("size"))

    def build_plan() -> DataFrame:
        units = docs.groupBy(key.alias("key")).count()
        units = materialize(
            units.select(
                "key", "key.source", (col("key.size") * col("count")).alias("words")
            )
        )
        totals = units.groupBy("source").agg(
            F.sum("words").alias("source_size"), count("*").alias("n_units")
        )
        sources = materialize(
            add_weights(materialize(totals)).withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        sources = compute_source_targets(sources, total_share, max_copies).withColumn(
            "key", struct("source")
        )
        sources = materialize(sources)
        source_cols = ("source_size", "target", "n_units")
        units = join_lookup(
            units,
            struct("source"),
            sources,
            lambda match: {name: match[name] for name in source_cols},
        )
        return _round_copies(units, group_size, seed)

    def extract_fields(match: Column) -> dict[str, Column]:
        return {
            name: match[name] for name in ("size", "source_size", "target", "copies")
        }

    return join_lookup(
        docs, key, materialize_steps(docs.sparkSession, build_plan), extract_fields
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, adding a 1-based ``copy_no``."""
    return plan_df.filter("copies > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    )


def _round_copies(units: DataFrame, group_size: int, seed: int) -> DataFrame:
    """Round each unit's sampling rate to an integer number of ``copies``, one tree level at a time."""
    rate = when(col("words") > 0, col("target") / col("source_size")).otherwise(0.0)
    draw = xxhash64("key", lit(seed))
    pending_df = units.withColumns(
        {
            "copies": floor(rate),
            "chance": rate - floor(rate),
            "draw": draw,
            "n_groups": col("n_units"),
        }
    )
    pending_df = pending_df.withColumn("group", pmod("draw", "n_groups"))
    decided_dfs, level = [], 0
    while not decided_dfs or not pending_df.isEmpty():
        n_groups = ceil(col("n_groups") / group_size)
        pending_df = pending_df.withColumns(
            {"n_groups": n_groups, "group": col("group") % n_groups}
        )
        rounded_df = materialize(
            pending_df.groupBy("source", "group").applyInArrow(
                _make_group_rounder(level), pending_df.schema
            )
        )
        decided_dfs.append(rounded_df.filter("chance = 0"))
        pending_df = rounded_df.filter("chance > 0")
        level = level + 1
    combined_df = reduce(lambda acc, df: acc.unionByName(df), decided_dfs)
    return combined_df.select("key", "key.size", "source_size", "target", "copies")


def _make_group_rounder(level: int) -> Callable[[pa.Table], pa.Table]:
    def round_group(group: pa.Table) -> pa.Table:
        # Round large documents first, while small ones are still undecided and can compensate for them.
        group = group.sort_by([("words", "descending"), ("draw", "ascending")])
        sizes = group["words"].to_numpy()
        draws = splitmix64(group["draw"].to_numpy() ^ level)
        uniforms = draws / 2.0**64
        probs = round_oversized_units(group["chance"].to_numpy(), sizes, uniforms)
        probs = np.array(
            pivotal_rounding(probs.tolist(), sizes.tolist(), uniforms.tolist())
        )
        if group["n_groups"][0].as_py() == 1:
            probs = (splitmix64(draws) / 2.0**64 < probs).astype(float)
        updated_cols = {
            "copies": group["copies"].to_numpy() + (probs == 1),
            "chance": probs % 1,
        }
        return pa.table(
            {name: updated_cols.get(name, group[name]) for name in group.column_names},
            group.schema,
        )

    return round_group


def pivotal_step(
    probs: tuple[float, float], sizes: tuple[float, float], uniform: float
) -> tuple[float, float]:
    """Transfer probability between two units until one is 0 or 1, preserving their marginals and expected total size."""
    first_mass = probs[0] * sizes[0]
    total_mass = first_mass + probs[1] * sizes[1]
    max_mass = min(total_mass, sizes[0])
    min_mass = max(total_mass - sizes[1], 0)
    first_wins = uniform * (max_mass - min_mass) < first_mass - min_mass
    winner_size, loser_size = sizes if first_wins else sizes[::-1]
    new_probs = min(total_mass / winner_size, 1.0), min(
        max(total_mass - winner_size, 0) / loser_size, 1.0
    )
    return new_probs if first_wins else new_probs[::-1]


def pivotal_rounding(
    probs: Sequence[float], sizes: Sequence[int], uniforms: Sequence[float]
) -> list[float]:
    """Round the probabilities to 0 or 1, except at most one, preserving the marginals and the size-weighted sum."""
    probs, pivot = list(probs), None
    for i, uniform in enumerate(uniforms):
        if not 0 < probs[i] < 1:
            continue
        if pivot is not None:
            probs[pivot], probs[i] = pivotal_step(
                (probs[pivot], probs[i]), (sizes[pivot], sizes[i]), uniform
            )
        pivot = next(
            (unit for unit in (pivot, i) if unit is not None and 0 < probs[unit] < 1),
            None,
        )
    return probs


def round_oversized_units(
    probs: np.ndarray, sizes: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Run ``pivotal_step`` between each oversized unit and all later undecided units, pooled as one.

    ``sizes`` must be in descending order. Without this step, an oversized unit would be left to the final
    Bernoulli trial, and its source would miss the target by most of that unit's size.
    """
    probs = probs.copy()
    for unit in np.flatnonzero(sizes > _OVERSIZED_FACTOR * np.median(sizes)):
        is_undecided = (probs > 0) & (probs < 1)
        pool = unit + 1 + np.flatnonzero(is_undecided[unit + 1 :])
        if is_undecided[unit] and len(pool):
            pool_prob = np.average(probs[pool], weights=sizes[pool])
            pool_size = sizes[pool].sum()
            probs[unit], new_pool_prob = pivotal_step(
                (probs[unit], pool_prob), (sizes[unit], pool_size), uniforms[unit]
            )
            # Distribute a decrease across the pool in proportion to p, and an increase in proportion to 1 - p.
            if new_pool_prob <= pool_prob:
                probs[pool] *= new_pool_prob / pool_prob
            else:
                probs[pool] = 1 - (1 - probs[pool]) * (1 - new_pool_prob) / (
                    1 - pool_prob
                )
    return probs
