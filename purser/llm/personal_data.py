"""Redact personal data (PII): direct identifiers and the terms that indirectly disclose them.

The identifiers found by the detectors are the protected entities. Following Sánchez and Batet (2016),
a term discloses an entity if their pointwise mutual information approaches the entity's information
content, -log p(entity), because a reader could then infer the entity from the term. Both quantities are
estimated from co-occurrence in the corpus. Every occurrence of such a term is generalised if its
generalised form is safe, and redacted otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    is_valid_utf8,
    lit,
    log,
    make_valid_utf8,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
)

from purser.llm.frames import join_lookup, with_derived_columns
from purser.llm.identifiers import DETECTORS, Detector, mentions, find_candidate_rows
from purser.llm.spans import replace_spans_in_text
from purser.llm.words import (
    ALPHANUMERIC_MASK,
    TokenizedTexts,
    to_list_array,
    expand_ranges,
    hash_bytes,
    map_shards,
    is_duplicate_in_group,
    text_udf,
)
from purser.sources.scratch import materialize, materialize_steps

REDACTION_PLACEHOLDER = "[REDACTED]"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
_HITS_SCHEMA = "array<struct<term: bigint, general: bigint, general_text: string, start: bigint, end: bigint>>"
_MAX_FILTER_BYTES = 2**24
_PROBE_SHIFTS = (0, 16, 32)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for flagging a term as unsafe.

    A term is unsafe if it carries at least ``max_share`` of an entity's information content and occurs within
    ``window`` words of that entity in at least ``min_documents`` independent documents. Duplicates and
    near-duplicates of a text repeat the same observation, so they count once.
    """

    max_share: float = 0.95
    window: int = 20
    min_documents: int = 3
    detectors: Sequence[Detector] = DETECTORS


class _Terms:
    """Hashed words of a batch of texts; ``free`` marks those outside any identifier mention.

    Numbers also have a generalised form, such as 9####.
    """

    def __init__(self, texts: pa.Array, detectors: Sequence[Detector]):
        self.words = words = TokenizedTexts(texts, ALPHANUMERIC_MASK, lower=True)
        self.mentions = list(mentions(texts, words, detectors))
        spans = np.array(
            [(mention.start, mention.end) for mention in self.mentions], np.int64
        ).reshape(-1, 2)
        self.firsts = np.searchsorted(words.ends, spans[:, 0], "right")
        self.limits = np.searchsorted(words.starts, spans[:, 1])
        self.free = np.ones(len(words), bool)
        self.free[expand_ranges(self.firsts, self.limits - self.firsts)[1]] = False

        data = np.frombuffer(words.data, np.uint8).copy()
        is_digit = data - ord("0") < 10
        masked_offsets = np.flatnonzero(is_digit[1:] & is_digit[:-1]) + 1
        data[masked_offsets] = ord("#")
        self.general_data = data.tobytes()
        masked_words = np.unique(
            np.searchsorted(words.starts, masked_offsets, "right") - 1
        )
        self.exact = words.hashes.view(np.int64)
        self.general = self.exact.copy()
        self.general[masked_words] = hash_bytes(
            self.general_data, words.starts[masked_words], words.ends[masked_words]
        ).view(np.int64)

    def both_forms(
        self, group_ids: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (group id, term) pairs for the given words outside mentions, in exact and generalised form."""
        group_ids = group_ids[self.free[indices]]
        indices = indices[self.free[indices]]
        is_masked = self.general[indices] != self.exact[indices]
        group_ids = np.append(group_ids, group_ids[is_masked])
        terms = np.append(self.exact[indices], self.general[indices[is_masked]])
        is_distinct = ~is_duplicate_in_group(group_ids, terms.view(np.uint64))
        return group_ids[is_distinct], terms[is_distinct]


def find_personal_data(
    docs: DataFrame,
    disclosure: DisclosureConfig = DisclosureConfig(),
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column locating the personal data in each full text.

    Each span has a ``kind``, ``start``, ``end`` (in code points, end exclusive) and ``replacement``. Spans are
    ordered by detector and then by start, with revealing terms (kind 'term') last. Null and empty texts have no
    spans. Ids are not used, so null ids and duplicate rows need no special handling. Empty input gives empty output.
    """
    term_spans = _materialize_term_spans(docs, disclosure, text)
    mention_spans = text_udf(
        partial(_find_mention_spans, disclosure.detectors), _SPANS_SCHEMA
    )(col(text))
    if term_spans is None:
        return docs.withColumn("spans", mention_spans)

    def append_term_spans(match: Column) -> dict[str, Column]:
        return {"spans": concat("spans", coalesce(match["spans"], array()))}

    return join_lookup(
        docs.withColumn("spans", mention_spans),
        _text_hash(col(text)),
        term_spans,
        append_term_spans,
    )


def sanitize(
    docs: DataFrame,
    disclosure: DisclosureConfig = DisclosureConfig(),
    text: str = "text",
) -> DataFrame:
    """Add ``spans`` as ``find_personal_data`` does and replace them in the text. Offsets refer to the original text.

    A single UDF finds the mentions and replaces all spans; a second would double the Python workers per executor.
    """
    term_spans = _materialize_term_spans(docs, disclosure, text)
    original_text = col(text)
    empty_spans = array().cast(_SPANS_SCHEMA)
    if term_spans is None:
        with_spans = docs.withColumn("spans", empty_spans)
    else:
        with_spans = join_lookup(
            docs,
            _text_hash(original_text),
            term_spans,
            lambda row: {"spans": coalesce(row["spans"], empty_spans)},
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "spans": concat(result["mentions"], "spans"),
            text: coalesce(result["text"], original_text),
        }

    repaired_text = when(~is_valid_utf8(original_text), make_valid_utf8(original_text))
    redact_udf = text_udf(
        partial(_find_and_replace, disclosure.detectors),
        f"struct<mentions: {_SPANS_SCHEMA}, text: string>",
    )
    return with_derived_columns(
        with_spans,
        redact_udf(original_text, repaired_text, "spans"),
        build_output_columns,
    )


def _find_and_replace(
    detectors: Sequence[Detector], texts: pa.Array, mended: pa.Array, terms: pa.Array
) -> pa.Array:
    """Return each text's ``mentions`` and its ``text`` with mentions and terms replaced (null if it has neither)."""
    mention_spans = _find_mention_spans(detectors, texts)
    valid_texts = mended.fill_null(texts)
    spans_by_row = map(list.__add__, mention_spans.to_pylist(), terms.to_pylist())
    redacted = [
        replace_spans_in_text(valid_texts[row].as_py(), spans) if spans else None
        for row, spans in enumerate(spans_by_row)
    ]
    return pa.StructArray.from_arrays(
        [mention_spans, pa.array(redacted, pa.string())], ["mentions", "text"]
    )


def _materialize_term_spans(
    docs: DataFrame, disclosure: DisclosureConfig, text: str
) -> DataFrame | None:
    """Materialize ``_find_term_spans`` for the revealing terms in ``docs``, or return None if there are none."""
    spark = docs.sparkSession
    texts = docs.select(col(text).alias("text"))
    unsafe = materialize_steps(spark, partial(revealing_terms, texts, disclosure))
    return (
        None
        if unsafe.isEmpty()
        else materialize_steps(
            spark, partial(_find_term_spans, texts, unsafe, disclosure)
        )
    )


def revealing_terms(texts: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    """Return each unsafe ``term`` hash with the maximum ``share`` of any entity's information that it discloses."""
    contexts = texts.mapInArrow(
        map_shards(partial(_extract_entity_contexts, disclosure)),
        "entity bigint, term bigint, family bigint",
    )
    counts = [count("*").alias("n_docs"), count_distinct("family").alias("n_families")]
    has_min_support = col("n_families") >= disclosure.min_documents
    cooccurrences = materialize(
        contexts.groupBy("entity", "term").agg(*counts).filter(has_min_support)
    )
    pairs = cooccurrences.dropna(subset="term")
    if pairs.isEmpty():
        return pairs.select("term", lit(0.0).alias("share"))

    count_terms = partial(
        _count_terms, _build_bloom_filter(pairs), disclosure.detectors
    )
    frequencies = texts.mapInArrow(
        map_shards(count_terms), "term bigint, n_with_term bigint"
    )
    frequencies = materialize(
        frequencies.groupBy("term").agg(F.sum("n_with_term").alias("n_with_term"))
    )
    information = -log(col("n_families") / texts.count())
    entities = cooccurrences.filter("term IS NULL").select(
        "entity", information.alias("information")
    )

    # Smooth with one pseudo-document that has the term but not the entity, so a few coincidences don't give p = 1.
    n_without_entity = col("n_with_term") - col("n_docs") + 1
    entity_given_term = col("n_families") / (col("n_families") + n_without_entity)
    mutual_information = log(entity_given_term) + col("information")
    share = try_divide(mutual_information, "information").alias("share")
    shares = (
        pairs.join(entities, "entity").join(frequencies, "term").select("term", share)
    )
    # Materialize before grouping by term so the join can split a skewed term that co-occurs with many entities.
    unsafe = materialize(shares.filter(col("share") >= disclosure.max_share))
    return unsafe.groupBy("term").agg(F.max("share").alias("share"))


def _text_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_term_spans(
    texts: DataFrame, unsafe: DataFrame, disclosure: DisclosureConfig
) -> DataFrame:
    """Return the ``spans`` of unsafe terms for each distinct text that contains any, keyed by text hash."""
    find_hits_udf = text_udf(
        partial(_find_term_hits, _build_bloom_filter(unsafe), disclosure.detectors),
        _HITS_SCHEMA,
    )
    hits_by_text = texts.select(
        _text_hash(col("text")).alias("key"), find_hits_udf("text").alias("hits")
    )
    hits = hits_by_text.select("key", inline("hits")).distinct()
    unsafe_general_forms = unsafe.select(
        col("term").alias("general"), lit(REDACTION_PLACEHOLDER).alias("removed")
    )
    confirmed_hits = hits.join(unsafe.select("term"), "term").join(
        unsafe_general_forms, "general", "left"
    )
    replacement = coalesce("removed", "general_text").alias("replacement")
    span = struct(lit("term").alias("kind"), "start", "end", replacement)
    return confirmed_hits.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )


def _build_bloom_filter(terms: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the ``term`` column, capped at 16 MB.

    The filter is only an optimisation: a later join with the terms removes false positives.
    """
    n_bytes = min(64 * terms.count() + 1, _MAX_FILTER_BYTES)
    probes = array(
        *[pmod(shiftright("term", shift), lit(8 * n_bytes)) for shift in _PROBE_SHIFTS]
    )
    bit = col("bit")
    bits_by_byte = terms.select(explode(probes).alias("bit")).groupBy(
        shiftright(bit, 3).cast("int").alias("at")
    )
    bitmap = np.zeros(n_bytes, np.uint8)
    nonzero_bytes = bits_by_byte.agg(
        bit_or(F.pow(2, bit % 8).cast("smallint"))
    ).toArrow()
    bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bloom_filter(bloom_filter: Broadcast, terms: np.ndarray) -> np.ndarray:
    """Return the indices of the terms that may be in the Bloom filter."""
    candidates = np.arange(len(terms))
    for shift in _PROBE_SHIFTS:
        bit = (terms[candidates] >> shift) % (8 * len(bloom_filter.value))
        candidates = candidates[bloom_filter.value[bit >> 3] >> (bit & 7) & 1 == 1]
    return candidates


def _find_mention_spans(detectors: Sequence[Detector], texts: pa.Array) -> pa.Array:
    candidate_rows = find_candidate_rows(texts, detectors)
    spans, rows = [], np.zeros(0, np.int64)
    if len(candidate_rows):
        words = TokenizedTexts(texts.take(candidate_rows))
        detected = list(mentions(texts.take(candidate_rows), words, detectors))
        rows, starts, ends = (
            np.array([mention[:3] for mention in detected], np.int64).reshape(-1, 3).T
        )
        with_offsets = zip(
            detected,
            words.characters(rows, starts).tolist(),
            words.characters(rows, ends).tolist(),
        )
        spans = [
            (mention.detector.kind, start, end, mention.detector.placeholder)
            for mention, start, end in with_offsets
        ]
    return to_list_array(
        candidate_rows[rows], len(texts), pa.array(spans, _SPAN_ARROW_TYPE)
    )


def _extract_entity_contexts(
    disclosure: DisclosureConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """For each document and entity, emit one row per nearby term and one null-term row for the entity itself.

    ``family`` is the document's minimum word-trigram hash, which its near-duplicates usually share. Trigrams near
    mentions are excluded because independent documents also match there. If none remain, the whole text is hashed.
    """
    texts = batch["text"].take(find_candidate_rows(batch["text"], disclosure.detectors))
    terms = _Terms(texts, disclosure.detectors)
    words, group_id_by_key = terms.words, {}
    mention_keys = [
        (mention.row, mention.detector.placeholder.encode() + mention.identity)
        for mention in terms.mentions
    ]
    mention_groups = np.array(
        [group_id_by_key.setdefault(key, len(group_id_by_key)) for key in mention_keys],
        np.int64,
    )
    rows = np.array([row for row, _ in group_id_by_key], np.int64)
    entities = np.frombuffer(
        b"".join(
            blake2b(entity, digest_size=8).digest() for _, entity in group_id_by_key
        ),
        np.int64,
    )

    window_starts = np.maximum(
        terms.firsts - disclosure.window, words.bounds[rows[mention_groups]]
    )
    window_ends = np.minimum(
        terms.limits + disclosure.window, words.bounds[rows[mention_groups] + 1]
    )
    mention_indices, context_words = expand_ranges(
        window_starts, window_ends - window_starts
    )
    group_ids, context_terms = terms.both_forms(
        mention_groups[mention_indices], context_words
    )

    in_context = np.bincount(context_words, minlength=len(words)) > 0
    phrase_rows, phrase_starts, lengths = words.windows(3)
    outside_context = ~(
        in_context[phrase_starts] | in_context[phrase_starts + lengths - 1]
    )
    families = hash_bytes(
        words.data, words.text_starts[:-1], words.text_starts[1:]
    ).view(np.int64)
    families[phrase_rows[outside_context]] = np.iinfo(np.int64).max
    np.minimum.at(
        families,
        phrase_rows[outside_context],
        words.phrase_hashes(
            phrase_starts[outside_context], lengths[outside_context]
        ).view(np.int64),
    )
    group_ids = np.append(group_ids, np.arange(len(group_id_by_key)))
    context_terms = pa.concat_arrays(
        [pa.array(context_terms), pa.nulls(len(group_id_by_key), pa.int64())]
    )
    return pa.record_batch(
        {
            "entity": entities[group_ids],
            "term": context_terms,
            "family": families[rows[group_ids]],
        }
    )


def _count_terms(
    wanted: Broadcast, detectors: Sequence[Detector], batch: pa.RecordBatch
) -> pa.RecordBatch:
    terms = _Terms(batch["text"], detectors)
    candidates = np.append(
        _probe_bloom_filter(wanted, terms.exact),
        np.flatnonzero(terms.general != terms.exact),
    )
    _, doc_terms = terms.both_forms(terms.words.rows[candidates], candidates)
    distinct_terms, counts = np.unique(
        doc_terms[_probe_bloom_filter(wanted, doc_terms)], return_counts=True
    )
    return pa.record_batch({"term": distinct_terms, "n_with_term": counts})


def _find_term_hits(
    wanted: Broadcast, detectors: Sequence[Detector], texts: pa.Array
) -> pa.Array:
    terms = _Terms(texts, detectors)
    words = terms.words
    candidates = _probe_bloom_filter(wanted, terms.exact)
    candidates = candidates[terms.free[candidates]]
    rows = words.rows[candidates]
    starts = words.starts[candidates]
    ends = words.ends[candidates]
    general_texts = [
        terms.general_data[start:end].decode(errors="replace")
        for start, end in zip(starts, ends)
    ]
    fields = {
        "term": terms.exact[candidates],
        "general": terms.general[candidates],
        "general_text": pa.array(general_texts, pa.string()),
        "start": words.characters(rows, starts),
        "end": words.characters(rows, ends),
    }
    return to_list_array(
        rows,
        len(texts),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
