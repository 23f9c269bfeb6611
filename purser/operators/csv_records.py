"""Strict parsing and validation of ingested CSV lines.

The input has one row per line: ``file_id``, ``line_no``, ``feed`` and ``line_text``. The header (line 1)
and empty lines are not records. Spark's CSV parser tolerates stray quotes and accepts numbers such
as '1e5' or ' 7', which would let malformed records into the features, so the grammar is defined
explicitly here and every record is either parsed exactly or rejected with a reason.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from purser.operators.skew import skew_aware_join
from purser.schemas import PASSENGER_FEEDS, Feed
from purser.sources.scratch import materialize

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_NUMBER_PATTERNS = {
    "double": r"NaN|-?[0-9]++(?:\.[0-9]++)?",
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
}


def _number_pattern(dtype: str) -> str:
    if dtype not in _NUMBER_PATTERNS:
        raise ValueError(
            f"A CSV column is of type string, {', '.join(_NUMBER_PATTERNS)}; got {dtype!r}"
        )
    return _NUMBER_PATTERNS[dtype]


def _field_pattern(dtype: str) -> str:
    return (
        _FIELD_PATTERN
        if dtype == "string"
        else f'(?:{_number_pattern(dtype)}|"(?:{_number_pattern(dtype)})?"|)'
    )


def _line_matches(pattern: str) -> Column:
    return col("line_text").rlike(rf"\A{pattern}\z")


def _lookup_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return coalesce(
        *[when(col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )


def _is_record() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _is_well_formed(feeds: Sequence[Feed]) -> Column:
    matches_schema = _lookup_by_feed(
        feeds,
        lambda feed: _line_matches(
            ",".join(_field_pattern(dtype) for _, dtype in feed.columns)
        ),
    )
    return coalesce(matches_schema, lit(False))


def _cast_field_sql(position: int, dtype: str) -> str:
    field = f"get(fields, {position})"
    unquoted = f"""replace(substr({field}, 2, len({field}) - 2), '""', '"')"""
    return f"""try_cast(nullif(if(startswith({field}, '"'), {unquoted}, {field}), '') AS {dtype})"""


def parse_records(
    lines: DataFrame,
    feeds: Sequence[Feed] = PASSENGER_FEEDS,
    keep: Sequence[str] = ("file_id", "line_no", "feed"),
) -> DataFrame:
    """Parse each well-formed line of the given feeds into the ``keep`` columns followed by typed columns.

    Empty fields become null, quoted or not; all other text is preserved exactly. Columns that belong
    only to other feeds are null.
    """
    is_valid_record = (
        col("feed").isin([feed.name for feed in feeds])
        & _is_record()
        & _is_well_formed(feeds)
    )
    return _with_fields(lines.filter(is_valid_record), lit(True)).select(
        *keep, *_typed_columns(feeds)
    )


def _with_fields(lines: DataFrame, is_valid: Column) -> DataFrame:
    quoted_split_sql = f"regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),')"
    split_fields = expr(
        f"""if(contains(line_text, '"'), {quoted_split_sql}, split(line_text, ','))"""
    )
    # explode() ensures each line is split once; otherwise every filter on a typed column would repeat the split.
    return lines.withColumn("fields", explode(array(when(is_valid, split_fields))))


def _typed_columns(feeds: Sequence[Feed]) -> list[Column]:
    cases_by_column: dict[str, list[str]] = defaultdict(list)
    for feed in feeds:
        for position, (column, dtype) in enumerate(feed.columns):
            cases_by_column[column].append(
                f"WHEN '{feed.name}' THEN {_cast_field_sql(position, dtype)}"
            )
    return [
        expr(f"CASE feed {' '.join(cases)} END").alias(column)
        for column, cases in cases_by_column.items()
    ]


def parse_feed_tables(
    lines: DataFrame, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> list[DataFrame]:
    """Return one DataFrame of parsed records per feed, containing only that feed's columns."""
    return [parse_records(lines, [feed], keep=()) for feed in feeds]


class ParsedLines:
    """Lines validated and parsed in a single scan, then materialized for jobs that need several views of them."""

    def __init__(self, lines: DataFrame, feeds: Sequence[Feed] = PASSENGER_FEEDS):
        self._line_columns = [
            column for column in lines.columns if column != "landed_at"
        ]
        is_malformed = col("fields").isNull()
        self._rows = materialize(
            _with_fields(lines.filter(_is_record()), _is_well_formed(feeds))
            .select(
                "*",
                *_typed_columns(feeds),
                when(is_malformed, _rejection_reason(feeds)).alias("reason"),
            )
            .withColumn("line_text", when(is_malformed, col("line_text")))
            .drop("fields")
        )

    def records(self, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
        """Return the feed's valid records, as in ``parse_records``."""
        return self._rows.filter((col("feed") == feed.name) & isnull("reason")).select(
            *keep, *feed.column_names
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines, as in ``get_rejected_lines``."""
        return self._rows.dropna(subset="reason").select(*self._line_columns, "reason")


def validate_records(
    records: DataFrame, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> DataFrame:
    """Parse possibly multiline records, replacing ``text`` with ``fields``, a rejection ``reason`` and typed columns.

    Quoting is as lenient as in Python's ``csv``: a quote is special only at the start of a field, and text after the
    closing quote is appended to the field. The reason is 'quoting' for an ``unclosed`` record, otherwise 'field_count'
    or 'number'. Valid records have a null reason, and only their typed columns are populated.
    """
    text, fields = col("text"), col("fields")
    terminated_text = concat(text, when(col("unclosed"), '",').otherwise(","))
    raw_fields = regexp_extract_all(
        terminated_text, lit(f'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),')
    )

    def unquote(raw_field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(raw_field, f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(raw_field.startswith('"'), unescaped).otherwise(raw_field)

    def get_rejection_reason(feed: Feed) -> Column:
        reason = when(size(fields) != len(feed.columns), "field_count")
        for position, (_, dtype) in enumerate(feed.columns):
            if dtype != "string":
                reason = reason.when(
                    ~get(fields, position).rlike(rf"\A(?:{_number_pattern(dtype)})?\z"),
                    "number",
                )
        return reason

    casts_by_column: dict[str, list[Column]] = defaultdict(list)
    for feed in feeds:
        is_valid = (col("feed") == feed.name) & isnull("reason")
        for position, (column, dtype) in enumerate(feed.columns):
            casts_by_column[column].append(
                when(is_valid, nullif(get(fields, position), lit("")).try_cast(dtype))
            )
    split_fields = when(text.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(text, ",")
    )
    return (
        records.withColumn("fields", explode(array(split_fields)))
        .withColumn(
            "reason",
            when(col("unclosed"), "quoting").otherwise(
                _lookup_by_feed(feeds, get_rejection_reason)
            ),
        )
        .drop("text", "unclosed")
        .withColumns(
            {column: coalesce(*casts) for column, casts in casts_by_column.items()}
        )
    )


def get_latest_records(
    lines: DataFrame, key: str, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> DataFrame:
    """Return one row per non-null key, with a struct per feed holding its latest record, or null if there is none.

    Records are ordered by ``landed_at``, then ``file_id``, then ``line_no``. Deduplicating with ``max`` is
    independent of arrival order, supports streaming, and partially aggregates hot keys before the shuffle.
    """
    records = tag_records_by_feed(lines, key, feeds)
    return records.groupBy(key).agg(
        *[F.max(feed.name).alias(feed.name) for feed in feeds]
    )


def tag_records_by_feed(
    lines: DataFrame, key: str, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> DataFrame:
    """Return each record with a non-null key as the key plus one struct column per feed.

    Only the struct for the record's own feed is populated. Structs sort in arrival order.
    """
    order_columns = ("landed_at", "file_id", "line_no")

    def build_feed_struct(feed: Feed) -> Column:
        record = struct(
            *order_columns, *[column for column in feed.column_names if column != key]
        )
        return when(col("feed") == feed.name, record).alias(feed.name)

    return (
        parse_records(lines, feeds, keep=("feed", *order_columns))
        .dropna(subset=key)
        .select(key, *map(build_feed_struct, feeds))
    )


def get_feed_columns(feed: Feed, key: str) -> list[Column]:
    """Extract the feed's non-key columns from its struct in the output of ``get_latest_records``."""
    return [
        col(feed.name)[column].alias(column)
        for column in feed.column_names
        if column != key
    ]


def get_rejected_lines(
    lines: DataFrame, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> DataFrame:
    """Return the record lines that cannot be parsed, each with the first ``reason`` that applies."""
    malformed_df = lines.filter(_is_record() & ~_is_well_formed(feeds))
    return malformed_df.drop("landed_at").withColumn("reason", _rejection_reason(feeds))


def _rejection_reason(feeds: Sequence[Feed]) -> Column:
    field_count_matches = _lookup_by_feed(
        feeds,
        lambda feed: _line_matches(",".join([_FIELD_PATTERN] * len(feed.columns))),
    )
    return (
        when(~col("feed").isin([feed.name for feed in feeds]), "feed")
        .when(~_line_matches(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), "quoting")
        .when(~field_count_matches, "field_count")
        .otherwise("number")
    )


def build_delivery_report(
    lines: DataFrame, feeds: Sequence[Feed] = PASSENGER_FEEDS
) -> DataFrame:
    """Report each file's empty, valid and malformed line counts, header validity, and the ID of its first copy.

    Duplicate files are detected with a 128-bit fingerprint that XORs the hashes of the numbered lines.
    It is independent of row order, so no file has to be reassembled in a single task.
    """
    is_header = (col("line_no") == 1) & (
        col("line_text") == _lookup_by_feed(feeds, lambda feed: lit(feed.header))
    )
    checksums = [
        bit_xor(xxhash64(lit(salt), "line_no", "line_text")) for salt in range(2)
    ]
    file_stats = lines.groupBy("file_id", "feed").agg(
        count_if((col("line_no") > 1) & (col("line_text") == "")).alias("n_empty"),
        count_if(_is_record() & _is_well_formed(feeds)).alias("n_good"),
        count_if(_is_record()).alias("n_records"),
        (count_if(is_header) > 0).alias("header_ok"),
        concat_ws(":", "feed", count("*"), *checksums).alias("fingerprint"),
    )
    file_stats = materialize(file_stats)
    first_copies = file_stats.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_copy_id")
    )
    return skew_aware_join(file_stats, first_copies, ["fingerprint"]).select(
        "file_id",
        "feed",
        "n_empty",
        "n_good",
        (col("n_records") - col("n_good")).alias("n_bad"),
        "header_ok",
        "first_copy_id",
    )
