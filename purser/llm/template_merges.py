"""Merge sibling branches of a path tree, applying one rule to either a DataFrame of branches or an array of paths.

The DataFrame version runs one merge round on trees of any size. The array version runs all rounds for a small
subtree within a single row, regardless of its depth. Both use Spark SQL and produce the same templates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    equal_null,
    flatten,
    get,
    isnotnull,
    lit,
    ltrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from purser.llm.frames import bind_once
from purser.sources.scratch import materialize

COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_LEADER_COLUMNS = {"bad_leader": True, "good_leader": False}


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds and priors for learning URL templates.

    A segment is rare if it has fewer than ``min_urls`` URLs. Rare segments become wildcards when their parent
    has at least ``min_variants`` of them. Siblings merge if their bad-label rates differ by less than ``max_z``
    standard errors. Purity is the bad-label rate smoothed with ``prior_labels`` pseudo-labels, of which a fraction
    ``prior_purity`` is bad. Subtrees with up to ``small_subtree`` distinct paths are fully merged within a single
    row; this setting does not affect the results.
    """

    min_urls: int = 3
    min_variants: int = 8
    max_z: float = 1.96
    prior_labels: float = 2.0
    prior_purity: float = 0.2
    reject_purity: float = 0.8
    small_subtree: int = 32


def merge_branches(branches: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``merged`` name of every ``segment``, changed or not, under each ``parent`` that has a merge."""
    branch = struct("segment", *COUNT_COLUMNS)
    leaders = [
        F.max(_leader_rank_key(branch, is_bad, settings)).alias(name)
        for name, is_bad in _LEADER_COLUMNS.items()
    ]
    n_rare = count_if(_is_rare(branch, settings)).alias("n_rare")
    sibling_stats = materialize(branches.groupBy("parent").agg(n_rare, *leaders))
    proposal = _propose_merged_name(
        branch, struct("n_rare", *_LEADER_COLUMNS), settings
    ).alias("proposal")
    proposals = materialize(
        branches.join(sibling_stats, "parent").select("parent", "segment", proposal)
    )

    accepted = (
        proposals.dropna(subset="proposal")
        .groupBy("parent", "proposal")
        .count()
        .filter("count > 1")
    )
    # A parent has at most three distinct proposals: the wildcard and its two leaders.
    accepted = materialize(
        accepted.groupBy("parent").agg(collect_list("proposal").alias("agreed"))
    )
    merged = when(array_contains("agreed", col("proposal")), col("proposal")).otherwise(
        col("segment")
    )
    return proposals.join(accepted, "parent").select(
        "parent", "segment", merged.alias("merged")
    )


def merge_paths_until_stable(paths: Column, settings: TemplateSettings) -> Column:
    """Merge an array of paths, each with ``segments`` and ``COUNT_COLUMNS`` fields, until convergence."""

    def make_state(current_paths: Column, is_open: Column) -> Column:
        return struct(current_paths.alias("paths"), is_open.alias("is_open"))

    def run_round(state: Column, _: Column) -> Column:
        def update_state(renames: Column) -> Column:
            return make_state(
                transform(state["paths"], lambda path: _apply_renames(path, renames)),
                size(renames) > 0,
            )

        return when(
            state["is_open"],
            bind_once(_compute_renames(state["paths"], settings), update_state),
        ).otherwise(state)

    # Every merge removes a node from the tree, so the segment count bounds the number of rounds.
    return aggregate(
        flatten(paths["segments"]), make_state(paths, lit(True)), run_round
    )["paths"]


def _compute_renames(paths: Column, settings: TemplateSettings) -> Column:
    """Return one round's renames: the path prefix (``branch``) and new name (``merged``) of each merging branch."""

    def build_proposals(prefix: Column, branches: Column) -> Column:
        def find_leader(is_bad: bool) -> Column:
            return array_max(
                transform(
                    branches, lambda branch: _leader_rank_key(branch, is_bad, settings)
                )
            )

        def propose(branch: Column, sibling_stats: Column) -> Column:
            merged = _propose_merged_name(branch, sibling_stats, settings)
            return struct(
                array_append(prefix, branch["segment"]).alias("branch"),
                merged.alias("merged"),
            )

        n_rare = size(
            F.filter(branches, lambda branch: _is_rare(branch, settings))
        ).alias("n_rare")
        summary = struct(
            n_rare,
            *[
                find_leader(is_bad).alias(name)
                for name, is_bad in _LEADER_COLUMNS.items()
            ]
        )
        return bind_once(
            summary,
            lambda stats: transform(branches, lambda branch: propose(branch, stats)),
        )

    def filter_accepted(proposals: Column) -> Column:
        names = proposals["merged"]
        return F.filter(
            proposals,
            lambda proposal: size(
                F.filter(names, lambda name: name == proposal["merged"])
            )
            > 1,
        )

    def find_renames(prefix: Column) -> Column:
        return bind_once(
            bind_once(
                _aggregate_branches(paths, prefix),
                lambda branches: build_proposals(prefix, branches),
            ),
            filter_accepted,
        )

    return flatten(
        transform(
            bind_once(
                sort_array(array_distinct(paths["segments"])), _find_branch_points
            ),
            find_renames,
        )
    )


def _find_branch_points(ordered: Column) -> Column:
    """Return the common prefixes of adjacent sorted, distinct paths. These cover every node with multiple children."""

    def common_prefix_with_previous(path: Column, previous_index: Column) -> Column:
        mismatch_position = array_position(
            zip_with(path, get(ordered, previous_index), equal_null), False
        )
        return F.slice(path, 1, mismatch_position.cast("int") - 1)

    return array_distinct(
        transform(F.slice(ordered, 2, size(ordered)), common_prefix_with_previous)
    )


def _aggregate_branches(paths: Column, prefix: Column) -> Column:
    """Group the paths under ``prefix`` by their next ``segment`` and sum their ``COUNT_COLUMNS``."""

    def add_next_segment(path: Column) -> Column:
        return path.withField("segment", get(path["segments"], size(prefix)))

    def sum_counts(group: Column) -> Column:
        sums = [
            aggregate(group[name], lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
                name
            )
            for name in COUNT_COLUMNS
        ]
        return struct(group[0]["segment"].alias("segment"), *sums)

    def group_by_segment(subtree_paths: Column) -> Column:
        names = array_distinct(F.filter(subtree_paths["segment"], isnotnull))
        return transform(
            names,
            lambda name: bind_once(
                F.filter(subtree_paths, lambda path: path["segment"] == name),
                sum_counts,
            ),
        )

    return bind_once(
        transform(
            F.filter(paths, lambda path: _starts_with(path["segments"], prefix)),
            add_next_segment,
        ),
        group_by_segment,
    )


def _apply_renames(path: Column, renames: Column) -> Column:
    def replace_segment(segments: Column, rename: Column) -> Column:
        depth = size(rename["branch"])
        suffix = F.slice(segments, depth + 1, size(segments))
        return concat(F.slice(segments, 1, depth - 1), array(rename["merged"]), suffix)

    matching_renames = F.filter(
        renames, lambda rename: _starts_with(path["segments"], rename["branch"])
    )
    return path.withField(
        "segments", aggregate(matching_renames, path["segments"], replace_segment)
    )


def _starts_with(segments: Column, prefix: Column) -> Column:
    return F.slice(segments, 1, size(prefix)) == prefix


def _propose_merged_name(
    branch: Column, sibling_stats: Column, settings: TemplateSettings
) -> Column:
    """Return the branch's proposed name, or null. It is only applied if a sibling proposes the same name."""
    # Compare only with the leader on the same side of the reject threshold, so a merge never masks a bad branch.
    leader = when(
        _meets_reject_threshold(branch, settings), sibling_stats["bad_leader"]
    ).otherwise(sibling_stats["good_leader"])
    is_similar = _z_squared(_label_evidence(branch), leader) < settings.max_z**2
    is_wildcard = _is_rare(branch, settings) & (
        sibling_stats["n_rare"] >= settings.min_variants
    )
    return when(is_wildcard, "*").when(
        is_similar, concat(lit("~"), ltrim(leader["segment"], lit("~")))
    )


def _is_rare(branch: Column, settings: TemplateSettings) -> Column:
    return branch["n_urls"] < settings.min_urls


def _meets_reject_threshold(branch: Column, settings: TemplateSettings) -> Column:
    return branch["n_bad"] >= settings.reject_purity * branch["n_labelled"]


def _label_evidence(branch: Column) -> Column:
    fields = [branch[name].alias(name) for name in ("n_labelled", "n_bad", "segment")]
    return when(branch["n_labelled"] > 0, struct(*fields))


def _leader_rank_key(
    branch: Column, is_bad: bool, settings: TemplateSettings
) -> Column:
    """Return the branch's label evidence if it is on the given side of the threshold. The maximum is the leader."""
    return when(
        _meets_reject_threshold(branch, settings) == is_bad, _label_evidence(branch)
    )


def _z_squared(first: Column, second: Column) -> Column:
    """Return the squared two-proportion z-statistic: 0 for equal rates, null if either sample has no labels."""
    (bad_1, n_1), (bad_2, n_2) = (
        (sample["n_bad"], sample["n_labelled"]) for sample in (first, second)
    )
    pooled = (bad_1 + bad_2) / (n_1 + n_2)
    diff = bad_1 / n_1 - bad_2 / n_2
    return when(diff == 0, 0.0).otherwise(
        diff * diff / (pooled * (1 - pooled) * (1 / n_1 + 1 / n_2))
    )
