"""Rule-based text quality: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from purser.llm.frames import bind_once, with_derived_columns
from purser.llm.words import WORD_PATTERN

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to in a is that it for on was as with be by are this at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur plus",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
_ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)
_REPEAT_NGRAM_SIZE = 3


def _make_ratio_metric(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda counts: coalesce(try_divide(counts[part], counts[whole]), lit(0.0))


QUALITY_METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": _make_ratio_metric("word_chars", "n_words"),
    "symbols_per_word": _make_ratio_metric("n_symbols", "n_words"),
    "stop_word_share": _make_ratio_metric("n_stop_words", "n_words"),
    "repeated_word_share": _make_ratio_metric("n_repeat_words", "n_words"),
    "duplicate_line_share": _make_ratio_metric("n_dup_lines", "n_lines"),
    "bullet_line_share": _make_ratio_metric("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _make_ratio_metric("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The range, ends included, in which one of the ``MEASURES`` must lie."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")


# After the filters of Rae et al. (2021). Stop words are a share, so that they count at any length, and up to
# half the lines may be repeats, so that one footer does not cost a page of three lines its place.
DEFAULT_THRESHOLDS = (
    Threshold("n_words", at_least=50),
    Threshold("mean_word_length", at_least=3, at_most=10),
    Threshold("symbols_per_word", at_most=0.1),
    Threshold("stop_word_share", at_least=0.05),
    Threshold("repeated_word_share", at_most=0.5),
    Threshold("duplicate_line_share", at_most=0.5),
    Threshold("bullet_line_share", at_most=0.9),
    Threshold("ellipsis_line_share", at_most=0.3),
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Each window is written out with its position and sorted, which puts equal ones side by side.
    """

    def labelled(_: Column, at: Column) -> Column:
        return concat_ws(
            " ", *[words[at + step] for step in range(_REPEAT_NGRAM_SIZE)], at
        )

    def twinned(ordered: Column) -> Column:
        def with_twin(phrases: Column) -> Column:
            return F.filter(
                ordered,
                lambda _, at: (phrases[at] == get(phrases, at + 1))
                | (phrases[at] == get(phrases, at - 1)),
            )

        return bind_once(
            transform(
                ordered, lambda window: substring_index(window, " ", _REPEAT_NGRAM_SIZE)
            ),
            with_twin,
        )

    def positions(window: Column) -> Column:
        return bind_once(
            substring_index(window, " ", -1).cast("int"),
            lambda at: sequence(at, at + _REPEAT_NGRAM_SIZE - 1),
        )

    windows = transform(
        F.slice(words, 1, greatest(size(words) - _REPEAT_NGRAM_SIZE + 1, lit(0))),
        labelled,
    )
    return size(
        array_distinct(
            flatten(transform(bind_once(sort_array(windows), twinned), positions))
        )
    )


def compute_text_counts(text: Column, names: Sequence[str] = COUNT_COLUMNS) -> Column:
    """A struct of some ``COUNTS`` of a text. Words are cut at ASCII white space; only lines with a word count."""
    text = coalesce(text, lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(_ALL_STOP_WORDS))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(*[values[name].cast("bigint").alias(name) for name in names])

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: counts(words, lines)),
    )


def failed_rules(
    counts: Column, thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS
) -> Column:
    """The measures of ``text_counts`` that are out of range, in the order of the table."""
    if unknown := [
        threshold.measure
        for threshold in thresholds
        if threshold.measure not in QUALITY_METRICS
    ]:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {list(QUALITY_METRICS)}"
        )
    failures = [
        when(
            ~QUALITY_METRICS[threshold.measure](counts).between(
                threshold.at_least, threshold.at_most
            ),
            threshold.measure,
        )
        for threshold in thresholds
    ]
    return array_compact(array(*failures).cast("array<string>"))


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNTS`` of each whole text, its ``failed_rules``, and ``kept`` if there are none.

    A null or empty text has counts and shares of 0, so it fails any lower bound. Rows are judged one
    by one, repeated ones alike, without a shuffle; the work on a long text is that of sorting its words.
    No rows give no rows.
    """

    def fields(counts: Column) -> dict[str, Column]:
        failed = failed_rules(counts, thresholds)
        return {name: counts[name] for name in COUNT_COLUMNS} | {
            "failed_rules": failed,
            "kept": size(failed) == 0,
        }

    return with_derived_columns(docs, compute_text_counts(col(text)), fields)
