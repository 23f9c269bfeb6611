"""Encode text to BPE token ids and decode it again, using a JSON tokenizer file from the tokenizers library.

The library is used only for normalization and pre-tokenization, so that its Unicode tables apply. Each distinct
word is then encoded once by ``bpe.BacktrackingEncoder``. Executors need the ``tokenizers`` and ``pyahocorasick``
packages for encoding; decoding requires neither.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from purser.llm.bpe import BacktrackingEncoder
from purser.llm.frames import with_derived_columns
from purser.llm.words import TokenizedTexts, iter_bounded_slices, counts_to_offsets

MAX_FILE_BYTES = 64 * 2**20
# A byte-level vocabulary maps these bytes to their own code points, and the rest to code points from 256 upward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256)
}
# Each worker caches token ids for this many short text spans and as many words, about 120 MB in total.
_MAX_KNOWN, _MAX_KNOWN_LENGTH = 600_000, 32


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file for a byte-level BPE model, with or without an end-of-word suffix."""

    description: dict

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file on the driver. Executors do not need a copy of the file."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} has more than {MAX_FILE_BYTES} bytes, too many to send to every executor"
            )
        return cls(json.loads(Path(path).read_bytes()))

    def __post_init__(self):
        model = self.description["model"]
        decoder = self.description["decoder"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported = {
            f"a model of type {model['type']}": model["type"] != "BPE",
            **{option: model.get(option) for option in options},
            "words that are not cut into bytes": '"ByteLevel"'
            not in json.dumps(self.description["pre_tokenizer"]),
            "its decoder": decoder and decoder["type"] != "ByteLevel",
            "inexact added tokens": any(
                token[flag]
                for token in self.description["added_tokens"]
                for flag in flags
            ),
        }
        if violations := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(
                f"This tokenizer is not supported because of {', '.join(violations)}"
            )
        known_tokens = {
            char + suffix for char in _CHAR_TO_BYTE for suffix in ("", self.word_end)
        }
        if not known_tokens <= model["vocab"].keys():
            raise ValueError("The vocabulary lacks a token for some bytes")
        for left, right in self.merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not make a new token of earlier ones"
                )
            known_tokens.add(left + right)

    @property
    def word_end(self) -> str:
        return self.description["model"].get("end_of_word_suffix") or ""

    @property
    def merges(self) -> list[list[str]]:
        return [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in self.description["model"]["merges"]
        ]

    @property
    def special_tokens(self) -> dict[str, int]:
        return {
            token["content"]: token["id"] for token in self.description["added_tokens"]
        }


class _BoundedCache(dict):
    """Memoize a function for short keys. When full, evict the newest half, since common words are seen early."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= _MAX_KNOWN:
            for _ in range(_MAX_KNOWN // 2):
                self.popitem()
        if len(key) <= _MAX_KNOWN_LENGTH:
            self[key] = result
        return result


class _TextEncoder:
    """Encoder that is built from a vocabulary once per Python worker and reused across tasks."""

    def __init__(self, vocabulary: Vocabulary, match_special: bool):
        model = vocabulary.description["model"]
        encoder = BacktrackingEncoder(
            model["vocab"], vocabulary.merges, vocabulary.word_end
        )
        self._word_ids = _BoundedCache(
            lambda word: array("i", encoder.encode(word)).tobytes()
        )
        self._text_ids = _BoundedCache(self._packed_ids)
        empty_model_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(
            json.dumps(vocabulary.description | empty_model_config)
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = vocabulary.special_tokens if match_special else {}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._drops_spaces = [
            word for word, _ in self._cut(self._normalize(" a \t\n\x0b\x0c\r b "))
        ] == ["a", "b"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_spaces:
            return self._id_lists(texts.cast(pa.binary()).fill_null(b""))
        # Tokens never cross whitespace, so each distinct whitespace-delimited span can be encoded independently.
        spans = TokenizedTexts(texts)
        indices, distinct_spans = spans.encoded()
        ids_per_span = self._id_lists(distinct_spans).take(indices)
        return pa.ListArray.from_arrays(
            ids_per_span.offsets.take(spans.bounds), ids_per_span.values
        )

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._text_ids[text] for text in texts.to_numpy(zero_copy_only=False)]
        offsets = counts_to_offsets(
            np.fromiter(map(len, packed), np.int32, len(packed)) // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _packed_ids(self, text: bytes) -> bytes:
        chunks = []
        for index, part in enumerate(
            self._around_special(text.decode(errors="replace"))
        ):
            if index % 2:
                chunks.append(array("i", [self._special[part]]).tobytes())
            elif part:
                chunks += [
                    self._word_ids[word] for word, _ in self._cut(self._normalize(part))
                ]
        return b"".join(chunks)


def _make_encoder(
    df: DataFrame, vocabulary: Vocabulary, match_special: bool
) -> Callable[[pa.Array], pa.Array]:
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"description": json.dumps(vocabulary.description)}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Workers retain broadcast values between tasks, so an encoder cached in the value is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _TextEncoder(
                Vocabulary(json.loads(broadcast.value["description"])), match_special
            )
        return broadcast.value["encoder"].encode(texts)

    return encode


def _build_offset_table(vocabulary: Vocabulary) -> tuple[np.ndarray, bytes]:
    """Return each token id's byte offset and the concatenated bytes of all tokens. Unused ids have zero length."""
    has_byte_decoder = bool(vocabulary.description["decoder"])
    tokens = vocabulary.description["model"]["vocab"] | vocabulary.special_tokens
    token_bytes = [b""] * (max(tokens.values()) + 1)
    for token, token_id in tokens.items():
        is_byte_level = has_byte_decoder and set(token) <= _CHAR_TO_BYTE.keys()
        token_bytes[token_id] = (
            bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
        )
    return counts_to_offsets(np.fromiter(map(len, token_bytes), np.int64)), b"".join(
        token_bytes
    )


def _make_decoder(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    offset_table = df.sparkSession.sparkContext.broadcast(
        _build_offset_table(vocabulary)
    )
    separator = b"" if vocabulary.description["decoder"] else b" "

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets, data = offset_table.value
        tokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0)
            & (ids < len(tokens))
            & (np.diff(offsets) > 0).take(ids, mode="clip")
        )
        row_offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_lists = pa.ListArray.from_arrays(
            counts_to_offsets(is_known.astype(np.int32))[row_offsets],
            tokens.take(ids[is_known]),
        )
        texts = pc.binary_join(token_lists, pa.scalar(separator, pa.large_binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    return decode


def _apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: str,
    length_func: Callable,
    result_type: str,
) -> Column:
    """Apply a function to chunks of about a million bytes or ids, yielding each result before computing the next."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                length_func(batch).fill_null(0).to_numpy() + 1
            ):
                yield func(batch[chunk])

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(process_chunks, result_type).asNondeterministic()(col(column))


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
    match_special: bool = True,
) -> DataFrame:
    """Add each text's token ids, matching the tokenizers library without truncation, padding or a template.

    Special tokens that appear in a text are encoded as their own ids; pass ``match_special=False`` to prevent
    special-token injection. Null and empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Runtime is
    linear in text length, even for a single very long word. Rows are encoded independently without a shuffle, so
    duplicate rows get identical ids and empty input gives empty output. An existing ``output_col`` is overwritten.
    """
    encode = _make_encoder(df, vocabulary, match_special)
    return df.withColumn(
        output_col, _apply_in_chunks(encode, text_col, pc.binary_length, "array<int>")
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each id list, including special tokens, matching the tokenizers library.

    If the tokenizer has no decoder, the raw tokens are joined with spaces. Null and unknown ids are skipped, a null
    list is treated as empty, and an incomplete UTF-8 character decodes to U+FFFD. As in ``encode_texts``, rows of
    any length are processed independently, and an existing ``output_col`` is overwritten.
    """
    return df.withColumn(
        output_col,
        _apply_in_chunks(
            _make_decoder(df, vocabulary), ids_col, pc.list_value_length, "string"
        ),
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_ids`` in one Python worker, to inspect round-trip loss."""
    encode = _make_encoder(df, vocabulary, match_special=True)
    decode = _make_decoder(df, vocabulary)
    field_names = ["token_ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], field_names)

    result = _apply_in_chunks(
        round_trip,
        text_col,
        pc.binary_length,
        "struct<token_ids: array<int>, decoded: string>",
    )
    return with_derived_columns(
        df, result, lambda struct: {name: struct[name] for name in field_names}
    )
