"""Tests for URL filtering. All hosts and paths are synthetic."""

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from purser.llm import queries, url_filter
from purser.llm.template_merges import TemplateSettings
from purser.llm.url_filter import classify_urls, is_junk_page
from tests.llm.texts import collect_by_key, generate_words, read_stored_rows
from tests.support import create_df

PAGES_SCHEMA = "url string, bad boolean, host string"
EXPECTED_RULE_RESULTS = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://NET/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/y": ("a.net", "", None, "allow"),
    "http://internet/x": ("internet", "/x", None, "allow"),
    "http://É.Example.net/en/1#top?x": (
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
    "x://example.com/de/\n?to=http://org/fr/": (
        "example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "http://a.org/fr" + "/x" * 500: ("a.org", "/fr" + "/x" * 500, "org/fr/", "allow"),
}


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (url, None, "clashes")
            for url in [*EXPECTED_RULE_RESULTS, *EXPECTED_RULE_RESULTS]
        ],
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    assert classified_df.count() == 2 * len(EXPECTED_RULE_RESULTS)
    actual = {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in collect_by_key(classified_df, "url").items()
    }
    assert actual == EXPECTED_RULE_RESULTS


def test_templates_are_generalized_merged_and_blocked_by_purity(spark, as_if_large):
    names = generate_words("names", 12)
    labelled_urls = [
        *[
            (f"http://a.com/tag/{name}/{other}", True)
            for name, other in zip(names, reversed(names))
        ],
        *[
            (f"http://a.com/{section}/{number}", False)
            for section in ("news", "sport")
            for number in range(12)
        ],
        *[(f"http://a.com/calendar/{number}", True) for number in range(9)],
        *[(f"http://a.com/archive/{number}", True) for number in range(3)],
        *[(f"http://b.com/tag/{name}/{name}", False) for name in names],
        ("http://c.com/once", True),
    ]
    expected = {
        "http://a.com/tag/unseen/too": "block",
        "http://a.com/calendar/999": "block",
        # Three labels are too few on their own; this branch is blocked because it is merged with its siblings.
        "http://a.com/archive/999": "block",
        "http://a.com/sport/999": "allow",
        "http://b.com/tag/unseen/too": "allow",
        "http://c.com/once": "allow",
        "http://d.com/tag/no/labels": "allow",
    }
    pages_df = create_df(
        spark, PAGES_SCHEMA, [*labelled_urls, *[(url, None) for url in expected]]
    )
    rows_by_url = collect_by_key(classify_urls(pages_df, [], col("bad")), "url")
    assert {url: rows_by_url[url]["verdict"] for url in expected} == expected
    assert rows_by_url["http://b.com/tag/unseen/too"]["template"] == "/tag/*/*"
    assert (
        rows_by_url["http://a.com/news/1"]["template"]
        == rows_by_url["http://a.com/sport/1"]["template"]
    )
    assert rows_by_url["http://c.com/once"]["purity"] == pytest.approx(
        (1 + 0.4) / (1 + 2)
    )


def reference_templates(
    labelled_paths: list[tuple[str, bool | None]],
) -> dict[str, tuple[str, float]]:
    """Return the template and purity of each path on a single host, using an in-memory path tree."""

    def count_labels(labels):
        return sum(label is not None for label in labels), labels.count(True)

    def have_similar_bad_rates(left_counts, right_counts):
        (n_1, bad_1), (n_2, bad_2) = left_counts, right_counts
        pooled_rate = (bad_1 + bad_2) / (n_1 + n_2)
        rate_diff = bad_1 / n_1 - bad_2 / n_2
        return not rate_diff or rate_diff**2 < 1.96**2 * pooled_rate * (
            1 - pooled_rate
        ) * (1 / n_1 + 1 / n_2)

    def find_merges(children):
        rare_segments = [name for name, labels in children.items() if len(labels) < 3]
        label_counts = {
            name: count_labels(labels)
            for name, labels in children.items()
            if count_labels(labels)[0]
        }
        is_mostly_bad = {
            name: n_bad >= 0.8 * n for name, (n, n_bad) in label_counts.items()
        }
        candidates = {}
        for name in label_counts:
            top_counts, top_segment = max(
                (label_counts[other], other)
                for other in label_counts
                if is_mostly_bad[other] == is_mostly_bad[name]
            )
            candidates |= (
                {name: f"~{top_segment.lstrip('~')}"}
                if have_similar_bad_rates(label_counts[name], top_counts)
                else {}
            )
        candidates |= dict.fromkeys(
            rare_segments if len(rare_segments) >= 8 else [], "*"
        )
        return {
            name: merged
            for name, merged in candidates.items()
            if list(candidates.values()).count(merged) > 1
        }

    segments, renames = {
        path: tuple(path.split("/")) for path, _ in labelled_paths
    }, None
    while renames is None or any(renames.values()):
        tree = defaultdict(lambda: defaultdict(list))
        for path, label in labelled_paths:
            for depth, name in enumerate(segments[path]):
                tree[segments[path][:depth]][name].append(label)
        renames = {parent: find_merges(children) for parent, children in tree.items()}
        for path, names in segments.items():
            segments[path] = tuple(
                renames[names[:depth]].get(name, name)
                for depth, name in enumerate(names)
            )
    totals = {
        template: count_labels(
            [label for path, label in labelled_paths if segments[path] == template]
        )
        for template in segments.values()
    }
    return {
        path: (
            "/".join(template),
            (totals[template][1] + 0.4) / (totals[template][0] + 2),
        )
        for path, template in segments.items()
    }


@pytest.fixture
def paths_per_round(monkeypatch) -> list[int]:
    path_counts = []
    original_merge_once = url_filter._merge_once
    monkeypatch.setattr(
        url_filter,
        "_merge_once",
        lambda *args: path_counts.append(args[0].count()) or original_merge_once(*args),
    )
    return path_counts


def generate_random_hosts(
    n_hosts: int, max_depth: int
) -> dict[str, list[tuple[str, bool | None]]]:
    rng, hosts = random.Random(1), {}
    for i in range(n_hosts):
        names, n_urls = string.ascii_uppercase[: rng.choice([2, 4, 14])], rng.choice(
            [5, 30, 90]
        )
        paths = [
            "/" + "/".join(rng.choices(names, k=rng.randint(1, max_depth)))
            for _ in range(n_urls)
        ]
        hosts[f"site-{i}.com"] = [
            (path, rng.choice([None, True, *[path[1] in "AD"] * 6])) for path in paths
        ]
    return hosts


def assert_templates_match_reference(
    spark, hosts: dict[str, list], settings: TemplateSettings = TemplateSettings()
) -> None:
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (f"http://{host}{path}", is_bad)
            for host, paths in hosts.items()
            for path, is_bad in paths
        ],
    )
    expected = {host: reference_templates(paths) for host, paths in hosts.items()}
    rows = classify_urls(pages_df, [], col("bad"), settings).collect()
    for row in rows:
        template, purity = expected[row.host][row.path]
        assert (row.template, row.purity, row.verdict) == (
            template,
            purity,
            "block" if purity >= 0.8 else "allow",
        )
    assert {row.verdict for row in rows} == {"allow", "block"} and len(rows) == sum(
        map(len, hosts.values())
    )


def test_random_hosts_match_reference_and_skip_rounds_after_converging(
    spark, paths_per_round
):
    hosts = generate_random_hosts(20, 2) | {
        "deep.com": [("/x" * 9, False), ("/y" * 9, False)]
    }
    assert_templates_match_reference(spark, hosts, TemplateSettings(small_subtree=0))
    assert paths_per_round[-3:] == [2, 2, 2]


def test_small_subtrees_merged_in_single_row_match_reference(spark):
    edge_case_paths = [
        "",
        "/",
        "//",
        "/a",
        "/a/",
        "/a//b",
        "/~a/b",
        "/*/b",
        "/b",
        "/b/a",
        "/b/a/c",
    ]
    assert_templates_match_reference(
        spark,
        generate_random_hosts(60, 5)
        | {"odd.com": [(path, "b" in path) for path in edge_case_paths]},
    )


def test_deep_paths_add_no_merge_rounds_even_on_large_hosts(spark, paths_per_round):
    deep_paths = [("/trap" + "/x" * 200, True), ("/trap" + "/y" * 200, True)] * 5
    shallow_paths = [(f"/shop/{name}", False) for name in string.ascii_letters]
    assert_templates_match_reference(
        spark, {"trap.com": deep_paths, "large.com": deep_paths + shallow_paths}
    )
    assert paths_per_round == [56, 52]


def test_is_junk_page_uses_only_visible_text(spark):
    body = " ".join(generate_words("body", 30))
    pages = [
        None,
        "",
        f"<p>{body}</p><script>a && b || c; $$$$ ####</script>",
        "<p>" + "buy now " * 20,
        "$$$ <b",
    ]
    labels_df = create_df(spark, "html string", [(page,) for page in pages]).select(
        is_junk_page(col("html"))
    )
    assert [row[0] for row in labels_df.collect()] == [None, False, False, True, True]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(create_df(spark, PAGES_SCHEMA, []), queries.URL_RULES).count()
        == 0
    )


def test_verdicts_follow_rules_then_purity_on_sample_pages(spark, dirty_tables):
    rows_by_id = collect_by_key(queries.url_verdicts(spark, dirty_tables), "page_id")
    assert rows_by_id.keys() == {
        page["page_id"] for page in read_stored_rows(dirty_tables, "pages")
    }
    for row in rows_by_id.values():
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{row['host']}".endswith(f".{rule.host}")
            and row["path"].startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        learned_verdict = "block" if row["purity"] >= 0.8 else "allow"
        assert (row["rule"], row["verdict"]) == (
            (rule.name, rule.verdict) if rule else (None, learned_verdict)
        )
