"""Candidate generation for an exact similarity join, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. The documents
with a shingle in their prefix form its posting list, and posting lists with the same pivot form a group. Comparing
the different connected components within each group finds every remaining match. Both strategies for partitioning
groups return bundle assignments: a ``doc_id`` and the ``bundle`` in which to compare it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from purser.llm.minhash import DOCUMENT_WEIGHT, SimilarityConfig
from purser.llm.words import text_udf
from purser.sources.scratch import materialize


def prefixes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's prefix: every ``shingle`` that could be the first it shares with a similar document.

    ``rest`` counts the shingles from that one onwards, an upper bound on the pair's overlap. ``leads`` is true if
    that bound is high enough for the document to be the smaller of a matching pair.
    """
    shingle = explode(text_udf(similarity.shingle_sets, "array<bigint>")("text")).alias(
        "shingle"
    )
    shingles = docs.select("doc_id", "n_shingles", shingle)
    # Shingles that occur only once sort first and are never shared, so they can be dropped.
    counts = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    sorted_shingles = (
        shingles.join(counts, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first)
    )
    n_shared = size("shared").cast("bigint").alias("n_shared")
    exploded = sorted_shingles.select(
        "doc_id", "n_shingles", n_shared, posexplode("shared").alias("at", "shingle")
    )
    entries = exploded.select(
        "doc_id", "n_shingles", "shingle", (col("n_shared") - col("at")).alias("rest")
    )
    prefix_entries = entries.filter(
        100 * col("rest") >= similarity.percent * col("n_shingles")
    )
    return prefix_entries.withColumn(
        "leads", _can_meet_threshold(col("n_shingles"), similarity)
    )


def open_groups(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of groups that span multiple components, given ``prefixes`` rows with a ``component``.

    A posting list's ``pivot`` is the leading document with the fewest rarer shingles, typically the original among
    its edited copies. A group needs ``n_blocks`` tasks, and ``main`` is its largest component by weight.
    """
    pivot_order = struct(~col("leads"), col("n_shingles") - col("rest"), "doc_id")
    posting_lists = entries.groupBy("shingle").agg(
        min_by("doc_id", pivot_order).alias("pivot"),
        F.min(when(col("leads"), col("n_shingles"))).alias("shortest"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    postings = entries.join(
        materialize(posting_lists.filter("is_open AND shortest IS NOT NULL")), "shingle"
    )
    members = materialize(
        postings.filter(_can_meet_threshold(col("shortest"), similarity))
        .groupBy(
            "pivot",
            "doc_id",
            "component",
            (col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        )
        .agg(F.max("leads").alias("leads"))
    )
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("pivot").agg(
        count("*").alias("n_components"),
        ceil(F.sum("weight") / similarity.leaf_weight).alias("n_blocks"),
        max_by("component", struct("weight", "component")).alias("main"),
    )
    return members.join(
        materialize(groups.filter("n_components > 1").drop("n_components")), "pivot"
    )


def around_pivots(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bundle each block of a large group with its pivot, which connects a star-shaped cluster at linear cost."""
    bundle = xxhash64("pivot", pmod(xxhash64("doc_id"), "n_blocks")).alias("bundle")
    return members.filter("n_blocks > 1").select(
        explode(array("doc_id", "pivot")).alias("doc_id"), bundle
    )


def across_components(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bundle every pair of blocks in a group, unless both are in its main component or neither has ``leads`` set."""
    is_large = col("n_blocks") > 1
    subgroup_keys = ["pivot", "is_main", "leads"]
    members = members.withColumns(
        {
            "is_main": is_large & (col("component") == col("main")),
            "leads": col("leads") | ~is_large,
        }
    ).drop("n_blocks")
    n_blocks = least(ceil(F.sum("weight") / similarity.leaf_weight), count("*")).alias(
        "n_blocks"
    )
    block_counts = materialize(members.groupBy(*subgroup_keys).agg(n_blocks))
    block = xxhash64(*subgroup_keys, pmod(xxhash64("doc_id"), "n_blocks")).alias(
        "block"
    )
    block_assignments = materialize(
        members.join(block_counts, subgroup_keys).select(
            "doc_id", *subgroup_keys, block
        )
    )

    blocks = materialize(block_assignments.select(*subgroup_keys, "block").distinct())
    other_blocks = blocks.toDF("pivot", "other_is_main", "other_leads", "other")
    pairs = blocks.join(other_blocks, "pivot").filter(
        "NOT (is_main AND other_is_main) AND (leads OR other_leads)"
    )
    bundle = xxhash64(least("block", "other"), greatest("block", "other")).alias(
        "bundle"
    )
    return block_assignments.join(
        materialize(pairs.select("block", bundle)), "block"
    ).select("doc_id", "bundle")


def _can_meet_threshold(other_size: Column, similarity: SimilarityConfig) -> Column:
    """Check whether sharing ``rest`` shingles with a document of ``other_size`` would meet the Jaccard threshold."""
    return (100 + similarity.percent) * col("rest") >= similarity.percent * (
        col("n_shingles") + other_size
    )
