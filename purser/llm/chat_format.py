"""Format conversations as training text with a loss mask, using a declarative chat template.

A template is a finite-state machine whose state is the role of the previous turn. Each role defines the roles
it may follow, whether it may end a conversation, and which of its segments count towards the loss. The
output has one row per turn, so a conversation does not have to fit in a single task.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from purser.operators.ordered import (
    max_aggregate,
    over_earlier_stored_rows,
    sum_aggregate,
)

START_STATE = "(start)"
ROLE, TEXT = "{role}", "{text}"


@dataclass(frozen=True)
class Role:
    """A state in the template's state machine. ``learned`` lists the layout segments that count towards the loss."""

    follows: tuple[str, ...]
    may_end: bool = False
    learned: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template. ``layout`` lists the segments of a turn: literal strings, and ``ROLE`` followed by ``TEXT``.

    To prevent injection of control tokens (``controls``), each occurrence in a text is escaped with a backslash after
    its first character, even if backslashes are already there. Escaping is reversible and leaves other text unchanged.
    """

    layout: tuple[str, ...]
    controls: tuple[str, ...]
    roles: Mapping[str, Role]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more and no backslash"
            )
        if self.layout.count(ROLE) != 1 or self.layout.count(TEXT) != 1:
            raise ValueError(f"The layout must hold {ROLE} and {TEXT} once each")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._inside_controls(""), r"\\")

    def unescape(self, text: str) -> str:
        return re.sub(self._inside_controls(r"\\"), "", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in ``formatted_text``."""
        capture_groups = {ROLE: "(?P<role>.*?)", TEXT: "(?P<text>.*?)"}
        pattern = "".join(
            capture_groups.get(part) or re.escape(part) for part in self.layout
        )
        for turn in re.finditer(pattern, formatted_text, re.DOTALL):
            yield unquote_plus(turn["role"]), self.unescape(turn["text"])

    def _inside_controls(self, match_pattern: str) -> str:
        lookarounds = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        return (
            "|".join(
                rf"(?<={head}){match_pattern}(?=\\*+{rest})"
                for head, rest in lookarounds
            )
            or "(?!)"
        )


CHATML = ChatTemplate(
    layout=("<|im_start|>", ROLE, "\n", TEXT, "<|im_end|>", "\n"),
    controls=("<|im_start|>", "<|im_end|>"),
    roles={
        "system": Role(follows=(START_STATE,)),
        "user": Role(follows=(START_STATE, "system", "assistant")),
        "assistant": Role(follows=("user", "tool"), may_end=True, learned=(TEXT,)),
        "tool": Role(follows=("assistant", "tool")),
    },
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format each turn (``conv_id``, ``turn``, ``role``, ``text``) with a chat template.

    Returns only ``conv_id``, ``position``, ``role``, ``fault`` and ``segments``. Each segment has a ``text`` and a
    ``loss`` flag; concatenating segments by position gives the conversation. ``fault`` is 'unknown_role',
    'out_of_order' or null, and invalid turns are still formatted.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are separate turns. A null role
    or text is treated as empty, roles are percent-encoded, and rows with a null ``conv_id`` form one conversation.
    Texts are never truncated, and empty input produces empty output.
    """
    df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    order_cols = ["unnumbered", "turn", "role"]
    aggregates = {
        "previous": max_aggregate(struct(*order_cols)),
        "position": sum_aggregate(lit(1)),
    }
    df = over_earlier_stored_rows(df, ["conv_id"], [*order_cols, "text"], **aggregates)

    role = col("role")
    state = coalesce("previous.role", lit(START_STATE))
    is_allowed = _lookup_by_role(
        template, role, lambda rules: state.isin(*rules.follows)
    )
    fault = when(is_allowed.isNull(), "unknown_role").when(~is_allowed, "out_of_order")
    substitutions = {ROLE: url_encode(role), TEXT: template.escape(col("text"))}

    def build_segment(part: str) -> Column:
        loss = role.isin(
            [name for name, rules in template.roles.items() if part in rules.learned]
        )
        return struct(
            substitutions.get(part, lit(part)).alias("text"), loss.alias("loss")
        )

    position = coalesce("position", lit(0)).alias("position")
    segments = array(*map(build_segment, template.layout)).alias("segments")
    return df.select("conv_id", position, "role", fault.alias("fault"), segments)


def _lookup_by_role(
    template: ChatTemplate, role: Column, get_value: Callable[[Role], Column]
) -> Column:
    return coalesce(
        *[
            when(role == name, get_value(rules))
            for name, rules in template.roles.items()
        ]
    )


def _end_state_error(template: ChatTemplate, role: Column) -> Column:
    return when(
        ~_lookup_by_role(template, role, lambda rules: lit(rules.may_end)), "unfinished"
    )


def validate_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return one ``fault`` per ``conv_id`` in ``format_turns`` output: the first turn fault, 'unfinished' or null."""
    end_fault = _end_state_error(template, max_by("role", "position"))
    first_fault = F.min(when(isnotnull("fault"), struct("position", "fault")))["fault"]
    return formatted_df.groupBy("conv_id").agg(
        coalesce(first_fault, end_fault).alias("fault")
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit ``format_turns`` output by parsing it and computing counts and SHA-256 digests per conversation.

    ``turns_sha256`` hashes role, newline, text, newline for each parsed turn; ``loss_sha256`` hashes the
    unescaped text that counts towards the loss. Hashing is sequential, so turns are streamed one at a time.
    The same pass computes the ``fault`` that ``validate_conversations`` returns.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        buffer = []
        for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
            buffer.append({"conv_id": conv_id, **_digest_conversation(template, turns)})
            if len(buffer) == 1024:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    sorted_df = sorted_df.select(
        "conv_id",
        "segments",
        "fault",
        _end_state_error(template, col("role")).alias("if_last"),
    )
    ddl = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ddl += ", fault string"
    schema = StructType(
        [
            StructField("conv_id", formatted_df.schema["conv_id"].dataType),
            *StructType.fromDDL(ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(template: ChatTemplate, turns: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    fault = end_fault = None
    for turn in turns:
        segments, fault, end_fault = (
            turn["segments"],
            fault or turn["fault"],
            turn["if_last"],
        )
        formatted_text = "".join(segment["text"] for segment in segments)
        formatted_chars += len(formatted_text)
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in (
            template.unescape(segment["text"])
            for segment in segments
            if segment["loss"]
        ):
            loss_hash.update(text.encode())
            loss_chars += len(text)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        "fault": fault or end_fault,
    }
    return {
        "n_turns": n_turns,
        "loss_chars": loss_chars,
        "formatted_chars": formatted_chars,
        **digests,
    }
