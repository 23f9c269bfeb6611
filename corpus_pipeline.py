"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input columns. Every stage processes texts without
truncation, returns empty output for empty input, and passes extra columns through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from purser.llm.decontamination import find_contamination
from purser.llm.frames import apply_preserving_columns, unique_column_name
from purser.llm.mixing import plan_mix, rotating_weights, explode_copies
from purser.llm.near_duplicates import drop_near_duplicates
from purser.llm.personal_data import sanitize
from purser.llm.quality_classifier import score_quality
from purser.llm.queries import MIN_QUALITY_SCORE, train_quality_model, read_table
from purser.llm.secret_scan import redact_secrets
from purser.session import start_session
from purser.sources.scratch import materialize_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Null text is scored as empty, and duplicate rows are kept or dropped together. With no labels, all rows are kept.
    """
    model = train_quality_model(docs, sf_dir)
    return apply_preserving_columns(
        docs,
        lambda df: score_quality(df, model).filter(col("score") >= MIN_QUALITY_SCORE),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (five-word shingles, 80% similarity), keeping one row with the smallest id per group.

    Texts with no words never count as duplicates, and a row with a null id only matches identical rows.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the text around a test question often contains its answer.

    Null and empty texts never match, and duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("n_hit = 0")
    )


def sanitize_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers, terms that reveal them, and credentials, then recompute ``n_chars``.

    No rows are dropped, and null text stays null.
    """
    sanitized_df = apply_preserving_columns(docs, sanitize).withColumn(
        "text", redact_secrets(col("text"))
    )
    return (
        sanitized_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else sanitized_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to rotating source weights of 1, 2, 3, with up to three copies numbered by ``copy_no``.

    A null source is its own group, texts with no words are excluded, and duplicate rows are sampled identically.
    An added column gets a trailing underscore if its name collides with an input column.
    """
    required_columns = ("doc_id", "source", "text")
    aliases = [
        name if name in required_columns else f"_column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    mixed_df = explode_copies(plan_mix(docs.toDF(*aliases), rotating_weights))
    return mixed_df.toDF(
        *docs.columns,
        *[unique_column_name(docs, name) for name in mixed_df.columns[len(aliases) :]],
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("personal_data", sanitize_texts),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        # Build the input inside the callback so it is released once this stage's output is materialized.
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(start_session(), options.folder).write.parquet(options.output)
