"""Tests for the quality rules and the quality classifier. All low-quality text is synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from purser.llm import queries
from purser.llm.attention import AttentionModel, Bags, Training
from purser.llm.quality_classifier import fit_quality_model, score_quality
from purser.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    generate_words,
    read_stored_rows,
    tokenize_words,
)
from tests.support import create_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c1 a b c",
        "x\n \nx\n \nx\r\nx",
        "#|<b>",
        "go on " * 30_000,
    ]
    rows = [*enumerate(texts), (None, "a b"), (None, "a b")]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows, kept="clashes", _value="stays")
    )
    assert result_df.count() == len(rows)
    rows_by_id = collect_by_key(result_df)
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == {doc_id: reference_counts(text) for doc_id, text in rows}
    assert {(row["kept"], row["_value"]) for row in rows_by_id.values()} == {
        (False, "stays")
    }
    assert apply_quality_rules(create_documents_df(spark, [])).count() == 0


def test_applies_custom_thresholds_and_reports_failed_rules(spark):
    thresholds = [
        Threshold("n_words", at_least=2, at_most=4),
        Threshold("bullet_line_share", at_most=0.5),
    ]
    rows_by_id = collect_by_key(
        apply_quality_rules(
            create_documents_df(spark, ["a", "a b", "- a\nb c", "- a\n- b\n- c"]),
            thresholds,
        )
    )
    failed_rules = [rows_by_id[doc_id]["failed_rules"] for doc_id in range(4)]
    assert failed_rules == [["n_words"], [], [], ["n_words", "bullet_line_share"]]
    with pytest.raises(ValueError, match="colour"):
        apply_quality_rules(create_documents_df(spark, []), [Threshold("colour")])


def test_rules_plan_has_no_shuffle_python_udf_or_explode(spark, dirty_tables):
    plan = (
        queries.quality_rule_verdicts(spark, dirty_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))


def test_rules_match_reference_and_labels_on_sample_corpus(spark, dirty_tables):
    rows_by_id = collect_by_key(queries.quality_rule_verdicts(spark, dirty_tables))
    for doc in read_stored_rows(dirty_tables, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_stored_rows(dirty_tables, "labels")
    ]
    is_correct = [
        row["kept"] == quality
        for quality, row in labelled_rows
        if quality is not None and not row["base_failed"]
    ]
    assert np.mean(is_correct) > 0.97


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.untrained(np.zeros(4), Training(width=3))
    model.weights["score"] += rng.normal(size=3)

    def compute_loss():
        scores, _ = model.predict(bags)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        for idx in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][idx] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[idx], abs=1e-4
            )
            model.weights[name][idx] -= 1e-6


def test_scores_match_unbatched_forward_pass():
    rng = np.random.default_rng(1)
    bag_sizes = [1, 4, 2]
    model = AttentionModel.untrained(rng.normal(size=4), Training(width=3))
    for weight in model.weights.values():
        weight += rng.normal(size=weight.shape)
    bags = [rng.normal(size=(size, 4)) for size in bag_sizes]
    w = model.weights
    scores, _ = model.predict(Bags(np.concatenate(bags), np.array(bag_sizes)))
    for bag, score in zip(bags, scores):
        embeddings = [
            np.tanh((passage - model.centre) @ w["embed"] + w["shift"])
            for passage in bag
        ]
        attention_weights = [
            np.exp(np.tanh(h @ w["value"]) / (1 + np.exp(-h @ w["gate"])) @ w["attend"])
            for h in embeddings
        ]
        pooled = sum(
            weight * h for weight, h in zip(attention_weights, embeddings)
        ) / sum(attention_weights)
        assert score == pytest.approx(
            1 / (1 + np.exp(-pooled @ w["score"] - w["bias"][0]))
        )


def test_attention_locates_single_bad_passage_in_long_text(spark):
    def make_text(seed, n_passages, bad_passage_idx):
        words = generate_words(seed, 64 * n_passages)
        return " ".join(
            f"{word}$$$" if i // 64 == bad_passage_idx else word
            for i, word in enumerate(words)
        )

    rows = [
        (doc_id, make_text(doc_id, 6, None if doc_id % 2 else doc_id % 5))
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (0, None),
        (1, 0),
        (2, 7),
        (4, 0),
    ]
    labels = create_df(spark, "doc_id bigint, quality int", labels)
    model = fit_quality_model(
        create_documents_df(spark, [*rows, rows[3], (None, "no id")]),
        labels,
        max_passages=600,
    )

    unseen_texts = [
        make_text("clean", 40, None),
        make_text("bad", 40, 39),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_by_key(
        score_quality(create_documents_df(spark, unseen_texts, score="clashes"), model)
    )
    assert (
        scored[0]["score"] > 0.9
        and scored[1]["score"] < 0.1
        and scored[1]["top_passage"] == 39
    )
    assert all(0 <= row["score"] <= 1 for row in scored.values())
    assert scored[2]["score"] == pytest.approx(scored[3]["score"])


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_documents_df(spark, ["a text"]),
        create_df(spark, "doc_id bigint, quality int", []),
    )
    assert [
        row.score
        for row in score_quality(
            create_documents_df(spark, ["a text", None]), model
        ).collect()
    ] == [0.5, 0.5]
    assert score_quality(create_documents_df(spark, []), model).count() == 0


def test_training_supports_string_ids_and_ignores_held_out_labels(spark, tmp_path):
    doc_ids = [f"it's {i}" for i in range(40)]
    rows = [
        (doc_id, ("$$$ " if i % 2 else " ").join(generate_words(i, 30)))
        for i, doc_id in enumerate(doc_ids)
    ]
    docs_df = create_df(spark, "doc_id string, text string", rows * 2)
    scores = []
    for flip_held_out in (False, True):
        flip_mask = [
            flip_held_out and zlib.crc32(doc_id.encode()) % 5 == 0 for doc_id in doc_ids
        ]
        labels = [
            (doc_id, int(i % 2 == flip))
            for i, (doc_id, flip) in enumerate(zip(doc_ids, flip_mask))
        ]
        create_df(spark, "doc_id string, quality int", labels).write.parquet(
            f"{tmp_path}/{flip_held_out}/labels.parquet"
        )
        model = queries.train_quality_model(docs_df, f"{tmp_path}/{flip_held_out}")
        scores.append([row.score for row in score_quality(docs_df, model).collect()])
    assert (
        any(flip_mask)
        and scores[0] == scores[1]
        and scores[0][:40] == pytest.approx(scores[0][40:])
    )
    assert all((scores[0][i] < 0.5) == i % 2 for i in range(40) if not flip_mask[i])


def test_held_out_accuracy_on_sample_corpus(spark, dirty_tables):
    scored = collect_by_key(queries.quality_scores(spark, dirty_tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labelled_rows = [
        (label["quality"], scored[label["doc_id"]])
        for label in read_stored_rows(dirty_tables, "labels")
    ]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for quality, row in labelled_rows
            if quality == label and row["held_out"]
        ]
        assert np.mean(is_correct) > 0.9
