"""Build a prefix trie over conversation turns to find shared prefixes and the tokens saved by computing them once.

Conversations are sorted as sequences of turn hashes and partitioned into shards. Each shard encodes its part of
the trie as balanced parentheses: a subtree ends at its matching closing parenthesis, its leaves are the '()'
pairs in between, and any subtree total is the difference of two prefix sums. Only nodes on the paths of a shard's
first and last conversation can also appear in other shards; these boundary nodes are merged afterwards. A prefix
shared by most conversations is therefore spread over as many shards as it needs, which avoids skew.

Long conversations are also split by depth into bands. Each band is rooted at the last node of the previous band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    regexp_count,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from purser.llm.frames import join_lookup
from purser.llm.parentheses import BalancedParentheses
from purser.llm.words import (
    WORD_PATTERN,
    to_list_array,
    iter_bounded_slices,
    expand_ranges,
    counts_to_offsets,
)
from purser.operators.ordered import (
    MergeableAggregate,
    over_earlier_rows,
    over_earlier_stored_rows,
    sum_aggregate,
)
from purser.operators.skew import skew_aware_join
from purser.sources.scratch import materialize, materialize_steps

NODE_COLUMNS = (
    *("node_id", "parent_id", "conv_id", "depth", "parent_conv_id"),
    *("n_tokens", "n_convs", "n_children", "n_leaves", "saved_tokens"),
)
_HASH_COLUMNS = ("high", "low")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Columns linking a band to the rest of its conversation: the hash of its root node and totals for deeper bands.
_LINK_COLUMNS = ("top_high", "top_low", "bands_below", "leaves_below", "saved_below")


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix, and ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    A node's members are the ``n_convs`` conversations that start with its prefix, and ``conv_id`` is the smallest
    of their ids. The node's own text, ``n_tokens`` words long, is turn ``depth`` (1-based) of that conversation.
    ``n_leaves`` and ``saved_tokens`` cover the node's whole subtree; each node saves ``n_tokens * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = 512,
    shard_turns: int = 2**18,
) -> PrefixTrie:
    """Build the trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). The root has depth 0 and no text.

    ``conversations`` may list additional ids; those without turns end at the root. Turns are ordered by ``turn``,
    nulls first, with ties broken by role and text. A duplicate row counts as another turn. Two turns are equal if
    their role and full text match, compared by 128-bit hash. A null role or text is treated as empty. Rows with a
    null ``conv_id`` form one conversation, whose id sorts last. Other columns are ignored. With no conversations,
    the trie is empty and has no root.

    Each row holds at most ``band_turns`` turns, and a task processes about ``shard_turns`` turns at a time.
    Neither setting affects the result.
    """
    build_nodes = partial(
        _build_sharded_nodes, band_turns=band_turns, shard_turns=shard_turns
    )
    bands = materialize_steps(
        turns.sparkSession, partial(_split_into_bands, turns, conversations, band_turns)
    )
    bands = bands.withColumns(dict.fromkeys(_LINK_COLUMNS, lit(0).cast("bigint")))
    if not bands.filter("band > 0").isEmpty():
        is_long_conv = (col("band") > 0) | (size("path") == band_turns)
        linked_bands = materialize(_with_prefix_hashes(bands.filter(is_long_conv)))
        band_roots = _merge_shard_boundary_nodes(
            build_nodes(linked_bands.filter("band > 0"))
        ).filter("is_top")
        bands = materialize(
            bands.filter(~is_long_conv).unionByName(
                _with_subtree_totals(linked_bands, band_roots)
            )
        )

    shard_nodes = build_nodes(bands)
    boundary_nodes = materialize(
        _merge_band_boundary_nodes(_merge_shard_boundary_nodes(shard_nodes))
    )
    nodes = (
        shard_nodes.filter("NOT shared")
        .select(*boundary_nodes.columns)
        .union(boundary_nodes)
    )
    parents = boundary_nodes.select(
        col("node_id").alias("parent_id"), col("conv_id").alias("parent_conv_id")
    )
    boundary_children = skew_aware_join(
        nodes.filter("parent_shared").drop("parent_conv_id"), parents, ["parent_id"]
    )
    nodes = (
        nodes.filter("NOT parent_shared")
        .unionByName(boundary_children)
        .select(*NODE_COLUMNS)
    )
    return PrefixTrie(
        nodes, shard_nodes.select(explode("ends").alias("conv_id"), "node_id")
    )


def _split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row per conversation and ``band``: its ``path`` of turn hashes, and their XOR in ``high`` and ``low``.

    Each turn is hashed together with its depth, so the XOR of the hashes from the root to a node can serve as its id.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    # Use the input partition id as a tiebreaker so that even fully identical rows can be split up.
    rows = rows.withColumn("split", spark_partition_id())
    sort_keys = ["turn", "role", "text", "split"]
    rows = over_earlier_stored_rows(
        rows, ["conv_id"], sort_keys, position=sum_aggregate(lit(1))
    ).fillna({"position": 0})
    hashed_turns = rows.select(
        "conv_id",
        "position",
        expr(f"position DIV {band_turns}").alias("band"),
        *[
            xxhash64(lit(half), "position", "role", "text").alias(half)
            for half in _HASH_COLUMNS
        ],
        regexp_count("text", lit(WORD_PATTERN)).alias("n_tokens"),
    )
    path = sort_array(
        collect_list(
            struct("position", struct(*_HASH_COLUMNS, "n_tokens").alias("turn"))
        )
    )["turn"]
    band_hashes = [bit_xor(half).alias(half) for half in _HASH_COLUMNS]
    bands = hashed_turns.groupBy("conv_id", "band").agg(
        path.alias("path"), *band_hashes
    )
    if conversations is None:
        return bands
    bands = materialize(bands)
    conv_ids = conversations.select(col("conv_id").alias("listed")).distinct()
    empty_convs = conv_ids.join(
        bands.filter("band = 0"), col("listed").eqNullSafe(col("conv_id")), "anti"
    )
    empty_path = array().cast(bands.schema["path"].dataType)
    return bands.union(empty_convs.select("listed", lit(0), empty_path, lit(0), lit(0)))


def _with_prefix_hashes(bands: DataFrame) -> DataFrame:
    def xor(left: Column, right: Column) -> Column:
        return coalesce(left.bitwiseXOR(right), left, right)

    root_hashes = {
        f"top_{half}": MergeableAggregate(col(half), bit_xor, xor)
        for half in _HASH_COLUMNS
    }
    return over_earlier_rows(
        bands.drop(*root_hashes), ["conv_id"], ["band"], **root_hashes
    ).fillna(0, list(root_hashes))


def _with_subtree_totals(bands: DataFrame, band_roots: DataFrame) -> DataFrame:
    """Assign each band root's subtree totals to its smallest ``conv_id`` and propagate them to that id's earlier bands."""
    join_key = struct("conv_id", "band")
    root_totals = materialize(
        band_roots.select(
            join_key.alias("key"), (col("n_leaves") - 1).alias("leaves"), "saved_tokens"
        )
    )
    with_totals = join_lookup(
        bands,
        join_key,
        root_totals,
        lambda match: {"credit": match, "height": -col("band")},
    )
    aggregates = {
        "bands_below": sum_aggregate(lit(1)),
        "leaves_below": sum_aggregate(col("credit.leaves")),
        "saved_below": sum_aggregate(col("credit.saved_tokens")),
    }
    running_totals = over_earlier_rows(
        with_totals.drop(*aggregates), ["conv_id"], ["height"], **aggregates
    )
    return running_totals.fillna(0, list(aggregates)).select(*bands.columns)


def _build_sharded_nodes(
    bands: DataFrame, band_turns: int, shard_turns: int
) -> DataFrame:
    """Build and materialize each shard's nodes, with shard-local counts. Shard ids follow the sort order of the paths."""

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for shard_slice in iter_bounded_slices(
                pc.list_value_length(batch["path"]).to_numpy() + 1, shard_turns
            ):
                shard_id += 1
                yield _build_shard_nodes(batch[shard_slice], shard_id, band_turns)

    id_type = bands.schema["conv_id"].dataType.simpleString()
    id_fields = f"conv_id {id_type}, parent_conv_id {id_type}, ends array<{id_type}>"
    numeric_fields = ", ".join(
        f"{name} bigint"
        for name in ("shard", "band", "depth", "n_tokens", *_COUNT_COLUMNS)
    )
    flag_fields = "is_top boolean, shared boolean, parent_shared boolean"
    schema = f"node_id binary, parent_id binary, {id_fields}, {numeric_fields}, {flag_fields}"
    sort_keys = ["band", "top_high", "top_low", "path", "conv_id"]
    return materialize(
        bands.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_partition_nodes, schema)
    )


def _build_shard_nodes(
    bands: pa.RecordBatch, shard_id: int, band_turns: int
) -> pa.RecordBatch:
    # Flatten the paths into one array, each preceded by its band root.
    lengths = pc.list_value_length(bands["path"]).to_numpy().astype(np.int64) + 1
    starts = counts_to_offsets(lengths)[:-1]
    turns = bands["path"].flatten()
    path_ids, levels = expand_ranges(np.zeros_like(lengths), lengths)

    def flatten_with_roots(field: str, root_values: np.ndarray | int) -> np.ndarray:
        return np.insert(
            turns.field(field).to_numpy().astype(np.int64),
            starts - np.arange(len(starts)),
            root_values,
        )

    running_xor = np.bitwise_xor.accumulate(
        [
            flatten_with_roots(half, bands[f"top_{half}"].to_numpy())
            for half in _HASH_COLUMNS
        ],
        axis=1,
    )
    prefix_hashes = (
        running_xor ^ np.insert(running_xor, 0, 0, axis=1)[:, starts][:, path_ids]
    ).T
    prev_lengths = np.append(0, lengths[:-1])[path_ids]
    is_new = (levels >= prev_lengths) | (
        prefix_hashes != prefix_hashes[np.arange(len(path_ids)) - prev_lengths]
    ).any(axis=1)

    # Each path opens the nodes it doesn't share with the previous path and closes those it doesn't share with the next.
    n_opened = np.bincount(path_ids[is_new], minlength=len(bands))
    n_closed = lengths - np.append((lengths - n_opened)[1:], 0)
    forest = BalancedParentheses(
        np.repeat(
            np.tile([True, False], len(bands)),
            np.stack([n_opened, n_closed], 1).ravel(),
        )
    )
    closes = forest.find_close(forest.opens)
    subtree_ends = forest.rank(closes)
    parents = forest.parents()
    last_nodes = np.cumsum(n_opened) - 1
    member_starts = path_ids[is_new]
    levels = levels[is_new]
    n_tokens = flatten_with_roots("n_tokens", 0)[is_new]
    member_ends = np.searchsorted(last_nodes, subtree_ends)
    n_convs = member_ends - member_starts
    is_band_root = levels == 0

    def sum_over_members(column: str) -> np.ndarray:
        cumulative = counts_to_offsets(bands[column].to_numpy())
        return cumulative[member_ends] - cumulative[member_starts]

    cumulative_savings = counts_to_offsets((n_convs - 1) * n_tokens)
    id_order = pc.sort_indices(bands["conv_id"]).to_numpy()
    member_ranges = np.stack([member_starts, member_ends], 1).ravel()
    min_conv_ids = bands["conv_id"].take(
        id_order[
            np.minimum.reduceat(np.append(np.argsort(id_order), 0), member_ranges)[::2]
        ]
    )
    id_bytes = pa.py_buffer(prefix_hashes[is_new].astype(">i8").tobytes())
    node_ids = pa.Array.from_buffers(pa.binary(16), len(levels), [None, id_bytes]).cast(
        pa.binary()
    )
    parent_indices = pa.array(parents, mask=is_band_root)
    is_last_band = bands["bands_below"].to_numpy() == 0
    is_boundary = (
        (member_starts == 0) | (member_ends == len(bands)) | (levels % band_turns == 0)
    )
    band = bands["band"].to_numpy()[member_starts]
    return pa.record_batch(
        {
            "node_id": node_ids,
            "parent_id": node_ids.take(parent_indices),
            "conv_id": min_conv_ids,
            "parent_conv_id": min_conv_ids.take(parent_indices),
            "ends": to_list_array(
                last_nodes[is_last_band],
                len(levels),
                bands["conv_id"].filter(is_last_band),
            ),
            "shard": np.full(len(levels), shard_id),
            "band": band,
            "depth": band * band_turns + levels,
            "n_tokens": n_tokens,
            "n_convs": n_convs,
            "n_children": np.bincount(parents[~is_band_root], minlength=len(levels)),
            "n_leaves": forest.leaf_rank(closes)
            - forest.leaf_rank(forest.opens)
            + sum_over_members("leaves_below"),
            "saved_tokens": cumulative_savings[subtree_ends]
            - cumulative_savings[:-1]
            + sum_over_members("saved_below"),
            "is_top": is_band_root,
            "shared": is_boundary,
            "parent_shared": is_boundary[parents] & ~is_band_root,
        }
    )


def _merge_shard_boundary_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard rows of each boundary node into one row per band and node.

    The nodes of a shard that continue in a later shard form a path, which both shards have counted. To correct
    this, the earlier shard subtracts that path's edges and leaf, and adds the saved tokens for the one member it
    had excluded as the first occurrence.
    """
    boundary_nodes = shard_nodes.filter("shared").drop("ends")
    last_shards = boundary_nodes.groupBy("band", "node_id").agg(
        F.max("shard").alias("last_shard")
    )
    in_later_shard = col("shard") < col("last_shard")
    bottom_up_window = (
        Window.partitionBy("shard", in_later_shard)
        .orderBy(desc("depth"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    corrections = {
        "n_children": -(count("*").over(bottom_up_window) > 1).cast("int"),
        "n_leaves": -count_if(col("n_children") == 0).over(bottom_up_window),
        "saved_tokens": F.sum("n_tokens").over(bottom_up_window),
    }
    return (
        boundary_nodes.join(last_shards, ["band", "node_id"])
        .withColumns(
            {
                name: col(name) + when(in_later_shard, delta).otherwise(0)
                for name, delta in corrections.items()
            }
        )
        .groupBy("band", "node_id", "parent_id", "depth", "n_tokens", "is_top")
        .agg(
            *[F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")],
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("parent_shared").alias("parent_shared"),
        )
    )


def _merge_band_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the two rows of a node on a band boundary, keeping the earlier band's row and summing ``n_children``."""
    merged_node = min_by(struct(*NODE_COLUMNS, "parent_shared"), "band").withField(
        "n_children", F.sum("n_children")
    )
    return (
        boundary_nodes.groupBy("node_id")
        .agg(merged_node.alias("node"))
        .select("node.*")
    )
