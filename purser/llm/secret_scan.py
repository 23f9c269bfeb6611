"""Incremental secret scanning over file histories, using a ledger to skip content that was already scanned.

Each file version is a content-addressed blob, identified by the SHA-256 of its text. For each blob,
the ledger records which rule versions have run and their findings. A scan runs only the missing
(blob, rule version) pairs, on one copy of each blob, and joins the findings back to all paths. Editing
a rule changes its version, so only that rule is rerun. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from purser.llm.frames import join_lookup, bind_once
from purser.sources.scratch import materialize, materialize_steps
from purser.sources.warehouse import Warehouse

LEDGER_TABLE = "secret_ledger"
_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regular expression that must not match the empty string.

    Each leftmost, non-overlapping match is a finding if capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published credential formats that the base rules would miss.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer +[\w.~+/-]{20,}+=*"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def blob_id(text: Column) -> Column:
    """Return the binary SHA-256 content hash of a text, treating null as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def scan_history(
    versions: DataFrame,
    warehouse: Warehouse,
    path_cols: Sequence[str],
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Update the warehouse's ledger and return the ``path_cols`` and findings of every file version.

    Each entry in ``findings`` has ``kind``, ``start`` and ``end`` (code point offsets of the full match,
    end-exclusive). Entries are sorted by start, then by rule order. Null or empty texts have no findings.
    Null paths and duplicate rows are preserved, and empty input returns an empty DataFrame. The ledger is
    appended to in one atomic commit, so an interrupted scan is safe to rerun. Texts are never truncated.
    """
    spark = versions.sparkSession
    hashed_versions_df = versions.select(
        struct(*path_cols).alias("path"),
        xxhash64(*path_cols).alias("place"),
        blob_id(col(text)).alias("blob_id"),
        col(text).alias("text"),
    )
    blob_refs_df = materialize(hashed_versions_df.drop("text"))

    def refresh_findings() -> DataFrame:
        pending_df = materialize(_find_pending_blobs(blob_refs_df, warehouse, rules))
        if not warehouse.exists(LEDGER_TABLE) or not pending_df.isEmpty():
            # Copies of a blob have different path hashes (``place``), so this join key avoids skew and selects one copy.
            warehouse.append(
                _scan_blobs(
                    hashed_versions_df.join(pending_df, ["place", "blob_id"]), rules
                ),
                LEDGER_TABLE,
            )
        return _get_current_findings(warehouse.read(LEDGER_TABLE), rules)

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        return {
            "findings": coalesce(lookup_row["findings"], array().cast(_FINDINGS_SCHEMA))
        }

    report_df = join_lookup(
        blob_refs_df,
        col("blob_id"),
        materialize_steps(spark, refresh_findings),
        build_columns,
    )
    output_path_cols = [
        col("path")[name].alias(name)
        for name in path_cols
        if name not in ("blob_id", "findings")
    ]
    return report_df.select(
        *output_path_cols, lower(F.hex("blob_id")).alias("blob_id"), "findings"
    )


def _find_pending_blobs(
    blob_refs_df: DataFrame, warehouse: Warehouse, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs not yet scanned by every rule, each with one path hash (``place``) and its missing ``rule_versions``."""
    required_versions = array(*[lit(rule.version) for rule in rules])
    blobs_df = blob_refs_df.groupBy("blob_id").agg(F.min("place").alias("place"))
    if not warehouse.exists(LEDGER_TABLE):
        return blobs_df.withColumn("rule_versions", required_versions)
    scanned_df = (
        warehouse.read(LEDGER_TABLE)
        .groupBy("blob_id")
        .agg(flatten(collect_list("rule_versions")).alias("done"))
    )
    missing_versions = coalesce(
        array_except(required_versions, "done"), required_versions
    ).alias("rule_versions")
    return (
        blobs_df.join(scanned_df, "blob_id", "left")
        .select("blob_id", "place", missing_versions)
        .filter("size(rule_versions) > 0")
    )


def redact_secrets(
    text: Column,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    replacement: str = "[SECRET]",
) -> Column:
    """Replace the findings in the text with ``replacement``, one rule at a time. Null input returns null."""

    def redact_segment(rule: SecretRule, segment: Column) -> Column:
        is_finding = length(segment["secret"]) >= rule.min_length
        return concat_ws(
            "",
            segment["gap"],
            when(is_finding, replacement).otherwise(segment["match"]),
        )

    def apply_rule(rule: SecretRule, current_text: Column) -> Column:
        redacted_text = array_join(
            transform(
                _split_on_matches(rule, current_text),
                lambda segment: redact_segment(rule, segment),
            ),
            "",
        )
        return when(current_text.rlike(rule.pattern), redacted_text).otherwise(
            current_text
        )

    # Apply the later, format-specific rules first: a generic rule could redact part of a secret and break their match.
    for rule in reversed(rules):
        text = bind_once(text, partial(apply_rule, rule))
    return text


def _split_on_matches(rule: SecretRule, text: Column) -> Column:
    pattern = lit(rule.pattern)
    return arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in order, each with its length and the length of the gap since the previous match."""
    text = col("text")

    def build_match_struct(segment: Column, idx: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            idx.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("passes"),
        )

    should_scan = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(
        should_scan, transform(_split_on_matches(rule, text), build_match_struct)
    ).otherwise(array())


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return new ledger rows. Offsets use a windowed running sum to stay linear in the match count."""
    matches_df = blobs_df.select(
        "blob_id", "rule_versions", inline_outer(concat(*map(_extract_matches, rules)))
    ).distinct()
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob_id", "rule_version").orderBy("number")
    )
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    return (
        matches_df.repartition("blob_id")
        .withColumn("end", end_offset)
        .groupBy("blob_id", "rule_versions")
        .agg(collect_list(when(col("passes"), finding)).alias("findings"))
    )


def _get_current_findings(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the findings of ``rules`` for each blob (``key``), excluding findings from any other rule version."""
    rank = array_position(
        array(*[lit(rule.version) for rule in rules]), col("rule_version")
    ).alias("rank")
    kinds = array(*[lit(rule.kind) for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"].cast("int"))
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return (
        ledger_df.select(col("blob_id").alias("key"), inline("findings"))
        .select("key", struct("start", rank, "end").alias("finding"))
        .filter("finding.rank > 0")
        .groupBy("key")
        .agg(
            transform(sort_array(collect_set("finding")), resolve_kind).alias(
                "findings"
            )
        )
    )
