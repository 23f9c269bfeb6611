"""Cluster near-duplicate documents with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are merged first. The distinct sets are routed down random trees that branch
on MinHash tokens. A small node is compared pairwise in one task, which verifies links on the full shingle sets
and returns only component membership; an oversized node branches again. Near duplicates collide in most trees,
so to avoid redundant comparisons each member of a large node is first compared with a single pivot, the most central
document it shares a node with. Only nodes that still span multiple components are processed further. The trees stop
at the depth used to compute the tree count. Documents in nodes still unresolved at that depth go through an exact
prefix-filter join.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from purser.llm.components import connected_components
from purser.llm.frames import (
    join_lookup,
    filter_by_ids,
    apply_preserving_columns,
    deduplicate_documents,
)
from purser.llm.minhash import DOCUMENT_WEIGHT, SKETCH_SCHEMA, SimilarityConfig
from purser.llm.prefix_filter import (
    across_components,
    around_pivots,
    open_groups,
    prefixes,
)
from purser.llm.words import text_udf
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize, materialize_steps

_LEVELS_BY_PASS = (4, 8)
_SMALL_NODE_SIZE = 64
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_LINKS_SCHEMA = "member bigint, component bigint"


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. Texts are used in full, split on ASCII whitespace
    with A-Z lowercased. A null or blank text has an empty shingle set and is never linked. Rows that share an id
    are treated as one document, represented by one deterministically chosen text. Rows with a null id are kept,
    with nulls in the other two columns. Empty input produces empty output.
    """

    def extract_fields(match: Column) -> dict[str, Column]:
        is_kept = match["component_id"].eqNullSafe(col("doc_id"))
        return {
            "n_shingles": match["n_shingles"],
            "component_id": match["component_id"],
            "kept": is_kept,
        }

    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    groups = materialize_steps(
        docs.sparkSession, partial(_compute_duplicate_groups, texts, similarity)
    )
    return join_lookup(docs, col("doc_id"), groups, extract_fields)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, preserving the input columns regardless of their names.

    Rows with the same id and text, including nulls, are deduplicated deterministically.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        kept_df = (
            group_near_duplicates(df, similarity).filter("kept").select(*df.columns)
        )
        return deduplicate_documents(kept_df, df.select("doc_id"))

    return apply_preserving_columns(docs, deduplicate)


def _compute_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch = text_udf(similarity.sketches, SKETCH_SCHEMA)("text")
    sketched_df = texts.withColumns({"text_hash": xxhash64("text"), "sketch": sketch})
    min_sketch = F.min(struct("text_hash", "sketch.*")).alias("chosen")
    sketches = materialize(
        sketched_df.groupBy("doc_id").agg(min_sketch).select("doc_id", "chosen.*")
    )
    representative = F.min(
        struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("first")
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )

    components = _cluster_distinct_sets(distinct_sets, texts, similarity)
    digest_components = materialize(
        _with_component(distinct_sets.select("digest", "doc_id"), components).drop(
            "doc_id"
        )
    )
    component_id = coalesce("component", "doc_id").alias("component_id")
    return sketches.join(digest_components, "digest", "left").select(
        col("doc_id").alias("key"), "n_shingles", component_id
    )


def _cluster_distinct_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the documents that represent the distinct shingle sets."""
    spark = distinct_sets.sparkSession
    n_trees = similarity.n_trees(sum(_LEVELS_BY_PASS))
    docs = distinct_sets.drop("digest")
    components = create_small_df(spark, [], _LINKS_SCHEMA)
    if not n_trees:
        return _add_exact_links(docs, texts, components, similarity)

    roots = array(
        *[xxhash64(lit(similarity.seed), lit(tree)) for tree in range(n_trees)]
    )
    docs = docs.withColumn("nodes", roots)
    for levels in _LEVELS_BY_PASS:
        members = materialize_steps(
            spark, partial(_find_shared_nodes, docs, levels, similarity)
        )
        connect = partial(_connect, docs.drop("nodes"), texts, similarity, False)
        large_node_members = members.filter(f"crowded OR size > {_SMALL_NODE_SIZE}")
        if not large_node_members.isEmpty():
            components = connect(
                _assign_to_best_pivots(large_node_members, similarity), components
            )
            members = materialize(_filter_unresolved_nodes(members, components))
        leaf_assignments = members.filter("NOT crowded").select(
            "doc_id", xxhash64("pivot", "part").alias("bundle")
        )
        components = connect(leaf_assignments, components)

        if members.filter("crowded").isEmpty():
            return components
        unresolved_by_doc = _filter_unresolved_nodes(
            members.filter("crowded"), components
        ).groupBy("doc_id")
        docs = materialize(
            docs.drop("nodes").join(
                unresolved_by_doc.agg(collect_list("node").alias("nodes")), "doc_id"
            )
        )
        if docs.isEmpty():
            return components
        texts = materialize(_get_texts_for_ids(docs, texts))
    return _add_exact_links(docs.drop("nodes"), texts, components, similarity)


def _add_exact_links(
    docs: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the components updated with every link between ``docs``, found by an exact prefix-filter join."""
    spark = docs.sparkSession
    texts = materialize(
        docs.join(_get_texts_for_ids(docs, texts), _DOCUMENT_KEY_COLUMNS)
    )
    prefix_entries = materialize_steps(spark, partial(prefixes, texts, similarity))
    for assign_bundles in (around_pivots, across_components):
        members = materialize_steps(
            spark,
            partial(
                open_groups, _with_component(prefix_entries, components), similarity
            ),
        )
        if members.isEmpty():
            break
        components = _connect(
            docs,
            texts,
            similarity,
            True,
            assign_bundles(members, similarity),
            components,
        )
    return components


def _connect(
    docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    exactly: bool,
    seats: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Compare the documents that ``seats`` assigns to the same ``bundle`` and return the updated components."""

    def compare_bundle(bundle: pa.Table) -> pa.Table:
        return similarity.compare_all(bundle, exactly)

    seats = materialize(seats.distinct())
    if seats.isEmpty():
        return components
    assigned_docs = docs.join(seats, "doc_id").join(
        _get_texts_for_ids(seats, texts), _DOCUMENT_KEY_COLUMNS
    )
    links = (
        assigned_docs.select("bundle", "doc_id", "signature", "text")
        .groupBy("bundle")
        .applyInArrow(compare_bundle, _LINKS_SCHEMA)
    )
    return connected_components(links.union(components))


def _find_shared_nodes(
    docs: DataFrame, levels: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of every node with at least two documents, ``levels`` levels below the current ``nodes``.

    Each node has a ``size``, a ``pivot`` (its shortest member) and a ``crowded`` flag (too large for one task). Other
    nodes with the same pivot are packed into the same ``part`` while they fit, so their texts are shuffled only once.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return similarity.descend(levels, batches)

    input_df = docs.select("doc_id", "n_shingles", "signature", "nodes")
    members = input_df.mapInArrow(
        descend, "doc_id bigint, n_shingles bigint, node bigint"
    )
    nodes = members.groupBy("node").agg(
        count("*").alias("size"),
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        min_by("doc_id", col("n_shingles") * 2**32 + F.hash("doc_id")).alias("pivot"),
    )
    is_oversized = ((col("weight") > similarity.leaf_weight) & (col("size") > 2)).alias(
        "crowded"
    )
    part = floor(
        F.sum("weight").over(Window.partitionBy("pivot").orderBy("node"))
        / similarity.leaf_weight
    )
    nodes = nodes.filter("size > 1").select(
        "node", "size", "pivot", is_oversized, part.alias("part")
    )
    return members.join(materialize(nodes), "node")


def _assign_to_best_pivots(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document to one block of its pivot, the most central document it shares a node with.

    The pivot is replicated to all of its blocks. Centrality is the total size of a document's nodes: each edit
    removes a near duplicate from some of its cluster's nodes, so the original tends to score highest.
    """
    centrality = struct(F.sum("size").alias("company"), "doc_id").alias("centre")
    docs = members.groupBy("doc_id").agg(
        centrality, collect_list("node").alias("nodes")
    )
    node_centers = (
        docs.select(explode("nodes").alias("node"), "centre")
        .groupBy("node")
        .agg(F.max("centre").alias("best"))
    )
    candidates_by_doc = members.join(materialize(node_centers), "node").groupBy(
        "doc_id", "n_shingles"
    )
    doc_pivots = materialize(
        candidates_by_doc.agg(F.max("best")["doc_id"].alias("pivot")).filter(
            "doc_id != pivot"
        )
    )
    n_blocks = ceil(
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT) / similarity.leaf_weight
    ).alias("n_blocks")
    bundle = xxhash64("pivot", pmod(xxhash64("doc_id"), "n_blocks")).alias("bundle")
    assignments = doc_pivots.join(
        materialize(doc_pivots.groupBy("pivot").agg(n_blocks)), "pivot"
    )
    return assignments.select(explode(array("doc_id", "pivot")).alias("doc_id"), bundle)


def _get_texts_for_ids(ids_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct texts for the ids in a materialized table."""
    matched_texts = filter_by_ids(
        texts.select("doc_id", "text"), ids_df.select("doc_id").distinct()
    )
    return matched_texts.withColumn("text_hash", xxhash64("text")).dropDuplicates(
        _DOCUMENT_KEY_COLUMNS
    )


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = docs.join(
        components.withColumnRenamed("member", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "doc_id"))


def _filter_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of nodes that still span multiple components."""
    is_unresolved = F.min("component") != F.max("component")
    nodes = (
        _with_component(members, components)
        .groupBy("node")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    return members.join(materialize(nodes), "node", "semi")
