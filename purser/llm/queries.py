"""Queries that run the operators with production settings, given a SparkSession and a folder of Parquet tables.

Each returns a compact report covering its entire input table. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from purser.llm.attention import AttentionModel
from purser.llm.chat_format import digest_conversations, format_turns
from purser.llm.conversation_repair import FAULT_TYPES, plan_repairs
from purser.llm.decontamination import find_contamination
from purser.llm.digests import EMPTY_DIGEST, digest_groups
from purser.llm.identifiers import BASE_DETECTORS
from purser.llm.minhash import SimilarityConfig
from purser.llm.mixing import plan_mix, rotating_weights, word_count
from purser.llm.near_duplicates import group_near_duplicates
from purser.llm.personal_data import find_personal_data
from purser.llm.prefix_trie import build_trie
from purser.llm.quality_classifier import fit_quality_model, score_quality
from purser.llm.quality_rules import apply_quality_rules
from purser.llm.repeated_passages import remove_repeated_passages
from purser.llm.secret_scan import BASE_RULES, scan_history
from purser.llm.spans import format_spans
from purser.llm.tokenization import Vocabulary, encode_and_decode
from purser.llm.url_filter import UrlRule, classify_urls, is_junk_page
from purser.sources.scratch import materialize
from purser.sources.warehouse import Warehouse

MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def _build_span_report(
    findings_df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans formatted as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id", *counts, digest, format_spans(col(spans_col)).alias("spans")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans in each document, using a new ledger and treating each document as one file version."""
    findings_df = scan_history(
        read_table(spark, folder, "documents"), Warehouse.scratch(spark), ["doc_id"]
    )
    return _build_span_report(
        findings_df, "findings", [rule.kind for rule in BASE_RULES]
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to templates learned from the rules and page text."""
    classified_df = classify_urls(
        read_table(spark, folder, "pages"), URL_RULES, is_junk_page(col("html"))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def held_out() -> Column:
    """Return whether a document belongs to the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, folder: str) -> AttentionModel:
    """Train the quality classifier on the folder's labels, excluding the holdout set (``held_out``)."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~held_out())
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted quality score and whether it is at least ``MIN_QUALITY_SCORE``."""
    docs = read_table(spark, folder, "documents")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = score_quality(docs, train_quality_model(docs, folder))
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and rule results. ``base_failed`` means under 50 words or over 50% repeated words."""
    evaluated_df = apply_quality_rules(read_table(spark, folder, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", array(lit("n_words"), lit("repeated_word_share"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group at 85% similarity and whether deduplication keeps the document."""
    grouped_df = group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(percent=85)
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML and report a per-conversation summary parsed back from the formatted output."""
    return digest_conversations(format_turns(turns))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans in each document that contain personal identifiers or terms that reveal one."""
    findings_df = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return _build_span_report(
        findings_df, "spans", [detector.kind for detector in BASE_DETECTORS]
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with a benchmark item, with a digest of those items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan_df = plan_mix(doc_sizes_df, rotating_weights, col("size"))
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with previously seen passages of 50 or more words removed, along with their offsets."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    ranges = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return deduplicated_df.select(
        "doc_id", "text", "n_removed", array_join(ranges, ",").alias("spans")
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report each listed ``conv_id``'s faults, the cost and ``audit`` of its minimum-cost repair, and a result digest.

    The digest covers the repaired turns as 'role:text', one per line. A conversation with no turns needs no repair.
    """
    count_exprs = {
        "gaps": col("gap"),
        **{fault: col("fault").eqNullSafe(fault) for fault in FAULT_TYPES},
        **{name: col(name) for name in ("illegal", "cost")},
    }
    totals = {name: count.cast("bigint") for name, count in count_exprs.items()} | {
        "audit": col("edit")
    }
    line = when(col("edit") != "D", concat_ws(":", "role", "text"))
    digests_df = digest_groups(
        plan_repairs(turns), "conv_id", ["edit_no"], line, "\n", totals
    )
    conv_ids_df = conversations.select(col("conv_id").alias("listed")).distinct()
    report_df = conv_ids_df.join(
        digests_df, col("listed").eqNullSafe(col("conv_id")), "left"
    )
    report_df = report_df.fillna(
        dict.fromkeys(count_exprs, 0) | {"audit": "", "sha256": EMPTY_DIGEST}
    )
    return report_df.select(
        col("listed").alias("conv_id"), *totals, col("sha256").alias("repaired_sha256")
    )


def shared_prefix_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report each distinct conversation prefix, the tokens saved by sharing it, and a digest of the IDs that end there."""
    trie = build_trie(turns, conversations)
    end_digests_df = digest_groups(
        trie.ends, "node_id", ["conv_id"], col("conv_id").cast("string"), ","
    )
    digest = coalesce("sha256", lit(EMPTY_DIGEST)).alias("ends_sha256")
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return trie.nodes.join(end_digests_df, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *count_cols, digest
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text.

    Loads ``TOKENIZER_FILE`` from ``tokenizer_folder``, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.from_file(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode_and_decode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
