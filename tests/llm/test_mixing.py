import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from purser.llm import queries
from purser.llm.mixing import (
    pivotal_rounding,
    plan_mix,
    rotating_weights,
    explode_copies,
)
from tests.llm.texts import EDGE_CASE_TEXTS, read_stored_rows, tokenize_words
from tests.support import create_df, to_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string, copies string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped_targets = {
        source: rank % 3 + 1 for rank, source in enumerate(sources)
    }, {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        size_per_weight = (
            sum(sizes.values()) - sum(capped_targets.values())
        ) / uncapped_weight
        targets = {
            source: size_per_weight * weights[source] for source in sizes
        } | capped_targets
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped_targets |= newly_capped


def assert_valid_mixture(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    targets = reference_targets(
        {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        source_size = sum(row["size"] for row in source_rows)
        assert all(
            (row["source_size"], row["target"])
            == (source_size, pytest.approx(targets[source]))
            for row in source_rows
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) + 1e-6
        )
        assert all(
            row["copies"] <= 3 and abs(row["copies"] - row["target"] / source_size) < 1
            for row in source_rows
            if row["size"]
        )


def test_pivotal_rounding_preserves_expected_values_and_total():
    probabilities = [0.2, 0.9, 0.0, 0.5, 0.35, 1.0, 0.6]
    sizes = [70, 3, 9, 20, 20, 5, 1]
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [
            pivotal_rounding(probabilities, sizes, rng.random(len(sizes)))
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


@pytest.mark.parametrize("long_size, largest_miss", [(20_000, 20_000), (3_000, 200)])
def test_long_and_short_documents_are_sampled_at_expected_rate(
    spark, long_size, largest_miss
):
    docs_df = spark.range(400 * 50).selectExpr(
        "id AS doc_id", "id DIV 50 AS source", "id % 50 = 0 AS is_long"
    )
    size_col = when(col("is_long"), long_size).otherwise(200)
    mix_df = plan_mix(
        docs_df,
        lambda sources_df: sources_df.withColumn("weight", lit(1.0)),
        size_col,
        total_share=0.3,
    )
    sampling_rates = dict(mix_df.groupBy("is_long").avg("copies").collect())
    assert sampling_rates == pytest.approx({True: 0.3, False: 0.3}, abs=0.07)
    deviations_df = mix_df.groupBy("source").agg(
        F.abs(F.sum(col("copies") * col("size")) - F.max("target"))
    )
    assert max(deviation for _, deviation in deviations_df.collect()) < largest_miss


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["a", "B", "\uffff", "😀", None] * 2 + ["rare"]
    rows = [
        (doc_id, rng.choice(sources), "w " * rng.randint(0, 30))
        for doc_id in range(1500)
    ]
    rows += [(None, "odd", text) for text in EDGE_CASE_TEXTS] + [
        (1, "wordless", None),
        *[(2, "a", "same row")] * 3,
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    mix_df = plan_mix(docs_df.repartition(5), rotating_weights, group_size=12)
    result = mix_df.toArrow().to_pylist()
    assert len(result) == len(rows) and all(
        row["size"] == len(tokenize_words(row["text"])) for row in result
    )
    assert_valid_mixture(result)
    assert to_sorted_rows(
        plan_mix(docs_df.orderBy(desc("doc_id")), rotating_weights, group_size=12)
    ) == to_sorted_rows(mix_df)
    assert explode_copies(mix_df).count() == sum(row["copies"] for row in result)


def test_unweighted_sources_get_no_copies_and_weighted_sources_are_capped(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "wanted", "a"), (2, "other", "b " * 9)]
    )
    mix_df = plan_mix(
        docs_df,
        lambda sources_df: sources_df.withColumn(
            "weight", when(sources_df.source == "wanted", 1.0)
        ),
    )
    assert to_sorted_rows(mix_df.select("doc_id", "target", "copies")) == [
        (1, 3.0, 3),
        (2, 0.0, 0),
    ]
    assert (
        plan_mix(create_df(spark, DOCUMENTS_SCHEMA, []), rotating_weights).count() == 0
    )


def test_source_mix_is_valid_on_sample_corpus(spark, dirty_tables):
    result = queries.source_mix(spark, dirty_tables).toArrow().to_pylist()
    expected_sizes = {
        doc["doc_id"]: len(tokenize_words(doc["text"]))
        for doc in read_stored_rows(dirty_tables, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in result} == expected_sizes
    assert_valid_mixture(result)
