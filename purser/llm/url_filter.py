"""Filter URLs with explicit rules, falling back to a tree of path templates learned per host.

Each path is a branch of its host's tree. Numbers and ids are first replaced with ``*``. Two merges then
repeat until convergence: rare segments with many rare siblings also become ``*``, and a branch whose labels
are statistically indistinguishable from those of its most-labelled sibling is merged into it as ``~sibling``.
A template is rejected if, after smoothing, nearly all its labelled URLs are bad. Everything runs in Spark SQL.

A merge can only trigger further merges among its siblings or descendants. Each round therefore reads only the
subtrees that the previous round changed, and small subtrees are fully merged in one step regardless of depth.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from purser.llm.frames import join_lookup, bind_once
from purser.llm.quality_rules import Threshold, failed_rules, compute_text_counts
from purser.llm.template_merges import (
    COUNT_COLUMNS,
    TemplateSettings,
    merge_branches,
    merge_paths_until_stable,
)
from purser.sources.scratch import materialize, materialize_steps

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_OR_NUMBER_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+|[0-9]++"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?|&#?\w++;"
_JUNK_THRESHOLDS = (
    Threshold("symbols_per_word", at_most=0.1),
    Threshold("repeated_word_share", at_most=0.5),
)
_PATH_COLUMNS = ("key", *COUNT_COLUMNS, "segments")


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a host or its subdomains whose path starts with ``path``. The verdict is 'allow' or 'block'."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def is_junk_page(html: Column) -> Column:
    """Return whether a page's visible text has too many symbols or repeated words, or null if ``html`` is null."""
    text_counts = compute_text_counts(
        regexp_replace(html, _MARKUP_PATTERN, " "),
        ("n_words", "n_symbols", "n_repeat_words"),
    )
    return when(
        html.isNotNull(),
        bind_once(
            text_counts, lambda counts: size(failed_rules(counts, _JUNK_THRESHOLDS)) > 0
        ),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, the ``template``, its ``purity`` and the ``verdict``.

    A matching rule's verdict takes precedence over the template's. Templates are learned from the rule verdicts
    and, for unmatched URLs, from ``is_bad``, which is null where unknown. Templates without labels are allowed.
    Ties between rules of equal length go to the first rule. A null URL, or one without ``://``, gets an empty host
    and path. Duplicate rows each count as a label. Paths are never truncated, and empty input gives empty output.
    """
    url = coalesce(col(url_col), lit(""))
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _URL_PATTERN, 2)
    join_key = struct(
        host.alias("host"),
        regexp_replace(path, _ID_OR_NUMBER_PATTERN, "*").alias("shape"),
    )
    rule = bind_once(
        host,
        lambda hostname: bind_once(
            path, partial(_longest_matching_rule, rules, hostname)
        ),
    )

    label = coalesce(
        rule["verdict"] == "block", lit(None) if is_bad is None else is_bad
    )
    shapes = (
        pages.select(join_key.alias("key"), label.alias("label"))
        .groupBy("key")
        .agg(
            count("*").alias("n_urls"),
            count("label").alias("n_labelled"),
            count_if("label").alias("n_bad"),
        )
    )
    templates = materialize_steps(
        pages.sparkSession, partial(learn_templates, shapes, settings)
    )

    def build_output_columns(template_row: Column) -> dict[str, Column]:
        template_verdict = when(
            template_row["purity"] >= settings.reject_purity, "block"
        ).otherwise("allow")
        template_columns = {
            "template": template_row["template"],
            "purity": template_row["purity"],
        }
        verdict = coalesce(rule["verdict"], template_verdict)
        return {
            "host": host,
            "path": path,
            "rule": rule["name"],
            **template_columns,
            "verdict": verdict,
        }

    return join_lookup(pages, join_key, templates, build_output_columns)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def learn_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each ``key`` (host and shape) from its URL and label counts."""
    paths = materialize(
        shapes.withColumns({"segments": split("key.shape", "/"), "open_from": lit(0)})
    )
    converged_dfs = []
    while True:
        paths = materialize_steps(
            shapes.sparkSession, partial(_merge_once, paths, settings)
        )
        converged_dfs.append(paths.filter("open_from IS NULL"))
        paths = paths.filter("open_from IS NOT NULL")
        if paths.isEmpty():
            break

    paths = reduce(DataFrame.unionByName, converged_dfs)
    leaves = paths.withColumns(
        {"host": col("key.host"), "template": array_join("segments", "/")}
    )
    prior_bad = settings.prior_labels * settings.prior_purity
    purity = (
        (col("n_bad") + prior_bad) / (col("n_labelled") + settings.prior_labels)
    ).alias("purity")
    purities = materialize(
        _sum_counts(leaves, "host", "template").select("host", "template", purity)
    )
    return leaves.join(purities, ["host", "template"]).select(
        "key", "template", "purity"
    )


def _merge_once(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Run one round of sibling merges. ``open_from`` is the depth from which a path may still change, or null."""
    exploded = paths.select(
        "*", "key.host", posexplode("segments").alias("depth", "segment")
    )
    exploded = exploded.withColumn(
        "parent",
        struct("host", xxhash64(F.slice("segments", 1, col("depth"))).alias("at")),
    )
    branches = materialize(
        _sum_counts(exploded.filter("depth >= open_from"), "parent", "segment")
    )
    renames = materialize(merge_branches(branches, settings))
    if renames.isEmpty():
        return paths.withColumn("open_from", lit(None).cast("int"))
    indexed_segment = struct("depth", coalesce("merged", "segment").alias("segment"))
    shallowest_merge = F.min(when(col("merged").isNotNull(), struct("depth", "parent")))
    renamed = (
        exploded.drop("segments")
        .join(renames, ["parent", "segment"], "left")
        .groupBy("key", *COUNT_COLUMNS)
        .agg(
            sort_array(collect_list(indexed_segment))["segment"].alias("segments"),
            shallowest_merge.alias("subtree"),
        )
    )
    return _merge_small_subtrees(materialize(renamed), settings)


def _merge_small_subtrees(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Fully merge each small, changed ``subtree`` within a single row, leaving large ones for the next round."""
    changed = paths.filter("subtree IS NOT NULL")
    is_small = col("count") <= settings.small_subtree
    with_sizes = changed.join(
        materialize(changed.groupBy("subtree").count()), "subtree"
    )
    small_subtrees = (
        with_sizes.filter(is_small)
        .groupBy("subtree")
        .agg(collect_list(struct(*_PATH_COLUMNS)).alias("paths"))
    )
    merged = small_subtrees.select(
        inline(merge_paths_until_stable(col("paths"), settings))
    )
    converged = (
        paths.filter("subtree IS NULL").select(*_PATH_COLUMNS).unionByName(merged)
    )
    pending = with_sizes.filter(~is_small).select(
        *_PATH_COLUMNS, col("subtree.depth").alias("open_from")
    )
    return pending.unionByName(converged, allowMissingColumns=True)


def _sum_counts(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
