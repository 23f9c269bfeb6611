"""Document quality classifier that encodes each passage and combines the passages with attention pooling."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64

from purser.llm.attention import AttentionModel, Bags, Training
from purser.llm.frames import filter_by_ids, with_derived_columns
from purser.llm.words import (
    TokenizedTexts,
    expand_ranges,
    counts_to_offsets,
    is_duplicate_in_group,
    text_udf,
)
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize, scratch_scope

PASSAGE_WORDS = 64
_WORD_BUCKETS = 128
# One class per ASCII character; non-ASCII UTF-8 bytes are bucketed by their upper four bits.
_BYTE_CLASSES = bytes(byte if byte < 128 else 120 + byte // 16 for byte in range(256))
_N_BYTE_CLASSES = max(_BYTE_CLASSES) + 1
N_FEATURES = _N_BYTE_CLASSES + _WORD_BUCKETS + 5


def encode_passages(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and extract ``N_FEATURES`` features from each.

    The features are a character histogram, a hashed bag of words, and length and repetition statistics. A
    text with no words yields one passage.
    """
    words = TokenizedTexts(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    rows, passage_indices = expand_ranges(np.zeros_like(n_passages), n_passages)
    word_offsets = (
        words.bounds[rows] + passage_indices * words.counts[rows] // n_passages[rows]
    )
    byte_offsets = np.where(
        passage_indices == 0,
        words.text_starts[rows],
        np.append(words.starts, 0)[word_offsets],
    )
    n_words = np.diff(word_offsets, append=len(words))
    n_bytes = np.diff(byte_offsets, append=len(words.data))
    word_to_passage = np.repeat(np.arange(len(rows)), n_words)

    def compute_histogram(
        values: np.ndarray, n_bins: int, lengths: np.ndarray
    ) -> np.ndarray:
        bin_indices = np.repeat(np.arange(len(rows)) * n_bins, lengths) + values
        counts = np.bincount(bin_indices, minlength=len(rows) * n_bins).reshape(
            -1, n_bins
        )
        return np.sqrt(counts / np.maximum(lengths, 1)[:, None])

    def compute_word_fraction(selected_words: np.ndarray) -> np.ndarray:
        return np.bincount(
            word_to_passage[selected_words], minlength=len(rows)
        ) / np.maximum(n_words, 1)

    phrase_rows, phrase_starts, lengths = words.windows(3)
    features = [
        compute_histogram(
            np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8),
            _N_BYTE_CLASSES,
            n_bytes,
        ),
        compute_histogram(
            (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
        ),
        compute_word_fraction(is_duplicate_in_group(word_to_passage, words.hashes)),
        compute_word_fraction(
            phrase_starts[
                is_duplicate_in_group(
                    phrase_rows, words.phrase_hashes(phrase_starts, lengths)
                )
            ]
        ),
        compute_word_fraction(words.ends - words.starts <= 3),
        np.log1p(n_bytes / np.maximum(n_words, 1)) / 2,
        np.log1p(n_words) / 4,
    ]
    return Bags(np.column_stack(features), n_passages)


def _pack_passages(texts: pa.Array) -> pa.Array:
    bags = encode_passages(texts)
    doc_features = np.split(
        bags.features.astype(np.float16), counts_to_offsets(bags.sizes)[1:-1]
    )
    return pa.array([features.tobytes() for features in doc_features], pa.binary())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 6_000,
    max_passages: int = 60_000,
    training_config: Training = Training(),
) -> AttentionModel:
    """Train on a bounded, deterministic sample of the documents whose ``doc_id`` is labelled 0 or 1.

    Documents are sampled by a hash of the id: up to ``max_documents`` whole documents, or as many as fit within
    ``max_passages`` passages (540 bytes each). Features come from the text only. Null ids, other label values and
    ids with conflicting labels are ignored, and duplicate rows count once. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
    )
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample_hash = xxhash64("doc_id", lit(training_config.seed))
    with scratch_scope():
        sample = materialize(
            valid_labels.orderBy(sample_hash, "doc_id").limit(max_documents)
        )
        texts = filter_by_ids(docs.select("doc_id", "text"), sample)
        encoded = texts.select(
            "doc_id", text_udf(_pack_passages, "binary")("text").alias("passages")
        )
        encoded = materialize(
            encoded.groupBy("doc_id")
            .agg(F.min("passages").alias("passages"))
            .join(sample, "doc_id")
        )
        n_passages = (length("passages") / (2 * N_FEATURES)).cast("int")
        selected_rows, remaining_budget = [], max_passages
        for doc_id, size in (
            encoded.orderBy(sample_hash, "doc_id")
            .select("doc_id", n_passages)
            .collect()
        ):
            if size <= remaining_budget:
                selected_rows.append({"doc_id": doc_id})
                remaining_budget -= size
        selected_ids = create_small_df(
            docs.sparkSession, selected_rows, encoded.select("doc_id").schema
        )
        table = (
            encoded.join(broadcast(selected_ids), "doc_id", "semi")
            .toArrow()
            .sort_by("doc_id")
        )
    if not len(table):
        return AttentionModel.untrained(np.zeros(N_FEATURES), training_config)
    doc_features = [
        np.frombuffer(packed, np.float16).reshape(-1, N_FEATURES)
        for packed in table["passages"].to_pylist()
    ]
    bags = Bags(
        np.concatenate(doc_features),
        np.array([len(features) for features in doc_features]),
    )
    return AttentionModel.fit(bags, table["label"].to_numpy(), training_config)


def _score_texts(model: AttentionModel, texts: pa.Array) -> pa.Array:
    bags = encode_passages(texts)
    scores, attention = model.predict(bags)
    attention_order = np.lexsort((-attention, bags.spread(np.arange(len(scores)))))
    bag_offsets = counts_to_offsets(bags.sizes)[:-1]
    fields = {
        "score": scores,
        "n_passages": bags.sizes,
        "top_passage": attention_order[bag_offsets] - bag_offsets,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def score_quality(
    docs: DataFrame, model: AttentionModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding ``score`` (0 to 1), ``n_passages`` and ``top_passage`` (highest attention, 0-based).

    A null or empty text is scored as one empty passage. Rows are scored independently without a shuffle, so
    duplicate rows get the same score. Long texts simply have more passages, and empty input gives empty output.
    """
    score_udf = text_udf(
        partial(_score_texts, model),
        "struct<score: double, n_passages: bigint, top_passage: bigint>",
    )
    output_columns = ("score", "n_passages", "top_passage")
    return with_derived_columns(
        docs,
        score_udf(col(text_col)),
        lambda result: {name: result[name] for name in output_columns},
    )
