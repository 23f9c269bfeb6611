"""Tests for the corpus pipeline. All documents, addresses, credentials and benchmark items are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from purser.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_key, generate_words
from tests.support import create_df, get_physical_plan

# The last three column names deliberately collide with the operators' output and intermediate columns.
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, score string, kept string, _column_0 string"
QUESTION = " ".join(generate_words("question", 15))


def clean(seed) -> str:
    return " ".join(generate_words(seed, 120))


def junk(seed) -> str:
    return "$$$ ".join(generate_words(seed, 120))


@pytest.fixture
def folder(tmp_path) -> str:
    labels = {
        "doc_id": range(100, 160),
        "quality": [doc_id % 2 for doc_id in range(100, 160)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    texts = {
        doc_id: (clean if doc_id % 2 else junk)(doc_id) for doc_id in range(100, 160)
    }
    texts |= {
        1: junk(1),
        2: clean(2),
        3: clean(2),
        4: clean(2) + " more",
        5: f"{clean(5)} {QUESTION}",
    }
    texts |= {6: f"{clean(6)} jo@mail.example.com", None: clean("no id")}
    texts[7] = f"{clean(7)} token=short API_KEY: 'not-a-real-key' {'ab' * 16}"
    pairs = [*texts.items(), (2, clean(2))]
    rows = [
        (doc_id, text, "a" if doc_id else None, None, "x", "y", "z")
        for doc_id, text in pairs
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage.append(
            collect_by_key(input_df).keys() - collect_by_key(docs_df).keys()
        )
    assert dropped_ids_by_stage == [{1, *range(100, 160, 2)}, {3, 4}, {5}, set()]
    assert docs_df.count() == len(collect_by_key(docs_df))
    expected = texts | {
        6: f"{clean(6)} [EMAIL]",
        7: f"{clean(7)} token=short [SECRET]' [SECRET]",
    }
    for doc_id, row in collect_by_key(docs_df).items():
        assert tuple(row.values())[1:] == (
            expected[doc_id],
            row["source"],
            len(expected[doc_id]),
            "x",
            "y",
            "z",
        )


def test_sanitize_uses_one_python_worker_per_task(spark, folder):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "write to jo@mail.example.com"), (2, None), (3, "no address")],
    )
    sanitized_df = corpus_pipeline.sanitize_texts(spark, materialize(docs_df), folder)
    assert get_physical_plan(sanitized_df).count("ArrowEvalPython") == 1
    assert dict(sanitized_df.select("doc_id", "text").collect()) == {
        1: "write to [EMAIL]",
        2: None,
        3: "no address",
    }


def test_mix_sources_preserves_input_columns_on_name_collision(spark, folder):
    schema = "doc_id bigint, text string, source string, size string, target string, copies string, copy_no string"
    docs_df = create_df(spark, schema, [(1, "two words", "a", *"wxyz")])
    (mixed_row,) = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert mixed_row[:7] == docs_df.first() and (
        mixed_row.size_,
        mixed_row.source_size,
        mixed_row.copy_no_,
    ) == (2, 2, 1)


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS * 2], ids=["no rows", "odd rows"]
)
def test_runs_end_to_end_without_labelled_documents(spark, folder, texts):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    mixed_rows = (
        corpus_pipeline.run(spark, folder).select("doc_id", "text", "copy_no").collect()
    )
    assert sorted(mixed_rows) == [
        (doc_id, texts[doc_id], 1) for doc_id in (3, 4, 5) if texts
    ]
