"""Detect benchmark contamination in training text, using an FM-index per corpus shard.

Each task indexes the words of a few megabytes of documents at a time, searches the index for every
benchmark n-gram, locates the matches and merges them into spans. The corpus is never shuffled;
instead, the benchmark is broadcast in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, octet_length, struct

from purser.llm.fm_index import FMIndex
from purser.llm.frames import unique_column_name
from purser.llm.spans import (
    WORD_SPANS_SCHEMA,
    merge_word_spans,
    replace_spans,
    spans_to_word_ranges,
    count_covered_words,
)
from purser.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, to_list_array, text_udf
from purser.operators.ordered import over_earlier_rows, sum_aggregate
from purser.sources.scratch import materialize

_HITS_SCHEMA = (
    f"struct<n_words: bigint, spans: {WORD_SPANS_SCHEMA}, items: array<string>>"
)
_END_OF_TEXT_ID = 1
_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class _Phrases:
    """A benchmark block: its dictionary-encoded words, and the start, length and item of each n-gram."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Phrases":
        words = TokenizedTexts(
            block["text"].combine_chunks(), ALPHANUMERIC_MASK, lower=True
        )
        codes, vocabulary = words.encoded()
        items, starts, lengths = (
            values.astype(np.int32) for values in words.windows(window)
        )
        return cls(
            vocabulary, codes, starts, lengths, items, block["item_id"].to_numpy()
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 16 * 2**20,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, the ``spans`` and count (``n_hit``) of words matching the benchmark, and the matched ``items``.

    Words are runs of letters and digits, with A-Z lowercased. An n-gram is ``window`` consecutive words of a benchmark
    item (``item_id``, ``text``), or the whole item if it is shorter; every word of every match counts as a hit.
    ``items`` holds distinct IDs as sorted strings, with '' for null. Null and empty texts have no words in either
    input, and an empty benchmark matches nothing. Rows are matched independently, so duplicate rows get the same
    result, and a text longer than ``shard_bytes`` gets its own index. Each additional ``block_bytes`` of benchmark
    data requires another pass over the documents.
    Empty input produces empty output.
    """
    hits_col = unique_column_name(docs_df, "_hits")
    empty_hits = struct(lit(0), array(), array()).cast(_HITS_SCHEMA)
    df = docs_df.withColumn(hits_col, empty_hits)
    for block_index, block in enumerate(_blocks(benchmark_df, block_bytes)):
        # Broadcasts pickle classes by reference, so send only the fields rather than the instance.
        phrases_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            vars(_Phrases.of(block, window))
        )
        search_udf = text_udf(
            partial(_search_shard, phrases_broadcast), _HITS_SCHEMA, shard_bytes
        )
        df = (materialize(df) if block_index else df).withColumn(
            hits_col, search_udf(col(text), col(hits_col))
        )
    hits = col(hits_col)
    output_cols = {
        "n_words": hits["n_words"],
        "n_hit": count_covered_words(hits["spans"]),
        "spans": hits["spans"],
    }
    return df.withColumns(output_cols | {"items": hits["items"]}).drop(hits_col)


def remove_contaminated_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Remove the ``spans`` found by ``find_contamination`` from the text, as an alternative to dropping documents."""
    return df.withColumn(text, replace_spans(col(text), col("spans")))


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in at least one block. A block can exceed ``block_bytes`` by less than one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = benchmark_df.select(
        item_id.alias("item_id"), coalesce("text", lit("")).alias("text")
    ).distinct()
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    offsets_df = over_earlier_rows(
        items_df, [], ["item_id", "text"], offset=sum_aggregate(item_bytes)
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", floor(coalesce("offset", lit(0)) / block_bytes))
    )
    for (block_id,) in blocks_df.select("block").distinct().collect() or [(0,)]:
        yield blocks_df.filter(col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier: pa.StructArray
) -> pa.Array:
    """Search one shard for one benchmark block and merge the hits with those from ``earlier`` blocks."""
    phrases = _Phrases(**block.value)
    words = TokenizedTexts(texts, ALPHANUMERIC_MASK, lower=True)
    codes, vocabulary = words.encoded()
    index = FMIndex(
        np.insert(codes + _FIRST_WORD_ID, words.bounds[1:], _END_OF_TEXT_ID)
    )

    symbols = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-_FIRST_WORD_ID)
        .to_numpy()
        + _FIRST_WORD_ID
    )
    first_rows, counts = index.search(
        symbols[phrases.words], phrases.starts, phrases.lengths
    )
    search_results = {
        "first_row": first_rows,
        "count": counts,
        "length": phrases.lengths,
        "item": phrases.items,
    }
    matches = pd.DataFrame(
        {name: values[counts > 0] for name, values in search_results.items()}
    )
    # Identical n-grams map to the same index rows, so deduplicate them before locating occurrences.
    unique_matches = matches.drop(columns="item").drop_duplicates()
    match_indices, positions = index.locate(
        unique_matches["first_row"].to_numpy(), unique_matches["count"].to_numpy()
    )
    row_indices = (
        np.searchsorted(words.bounds + np.arange(words.n_texts + 1), positions, "right")
        - 1
    )
    occurrences = unique_matches.iloc[match_indices].assign(row=row_indices)

    prev_starts, prev_lengths = spans_to_word_ranges(words, earlier.field("spans"))
    spans = merge_word_spans(
        words,
        np.append(positions - row_indices, prev_starts),
        np.append(occurrences["length"], prev_lengths),
    )
    item_hits = (
        occurrences.drop_duplicates()
        .merge(matches.drop_duplicates())[["row", "item"]]
        .drop_duplicates()
    )
    items = _merge_item_ids(
        item_hits["row"].to_numpy(),
        phrases.item_ids[item_hits["item"].to_numpy()],
        earlier.field("items"),
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), spans, items], ["n_words", "spans", "items"]
    )


def _merge_item_ids(
    row_indices: np.ndarray, item_ids: np.ndarray, earlier: pa.ListArray
) -> pa.ListArray:
    prev_row_indices = np.repeat(
        np.arange(len(earlier)), earlier.value_lengths().to_numpy()
    )
    prev_item_ids = earlier.flatten().to_numpy(zero_copy_only=False)
    pairs = pd.DataFrame(
        {
            "row": np.append(row_indices, prev_row_indices),
            "item_id": np.append(item_ids, prev_item_ids),
        }
    )
    pairs = pairs.drop_duplicates().sort_values(["row", "item_id"])
    return to_list_array(
        pairs["row"].to_numpy(), len(earlier), pa.array(pairs["item_id"], pa.string())
    )
