"""Tests for secret scanning. All credentials are fake."""

import re
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from purser.llm import queries
from purser.llm.secret_scan import (
    BASE_RULES,
    LEDGER_TABLE,
    DEFAULT_RULES,
    SecretRule,
    scan_history,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_documents_df,
    read_stored_rows,
)
from tests.support import create_df

HEX_TOKEN = "0123456789abcdef" * 2
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def reference_findings(text):
    findings = [
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def extract_findings(row):
    return [tuple(finding.values()) for finding in row["findings"]]


def test_findings_match_reference_on_edge_cases(spark, warehouse, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é Token = "{HEX_TOKEN}" and API_KEY:abcdefg then apikey:abcdefgh',
        "token=token: swallowed-by-the-short-match, paſsword=abcdefghij",
        f"AKIA{'Z' * 11} AKIA{'Z' * 12} {HEX_TOKEN[:-1]} {HEX_TOKEN}",
        f"{HEX_TOKEN} " * 20_000,
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (6, texts[6])]
    result_df = scan_history(
        create_documents_df(spark, rows, findings="x", blob_id="x"),
        warehouse,
        ["doc_id"],
        BASE_RULES,
    )
    assert result_df.count() == len(rows)
    assert {
        doc_id: extract_findings(row)
        for doc_id, row in collect_by_key(result_df).items()
    } == {doc_id: reference_findings(text) for doc_id, text in rows}


def test_incremental_scan_processes_only_new_blobs_and_rule_versions(spark, warehouse):
    def run_scan(rows, rules):
        history_df = create_df(spark, "path string, revision int, text string", rows)
        result = (
            scan_history(history_df, warehouse, ["path", "revision"], rules)
            .toArrow()
            .to_pylist()
        )
        n_scanned_pairs = (
            warehouse.read(LEDGER_TABLE).agg(F.sum(size("rule_versions"))).first()[0]
        )
        return {
            (row["path"], row["revision"]): [kind for kind, *_ in extract_findings(row)]
            for row in result
        }, n_scanned_pairs

    history = [
        ("a", 1, HEX_TOKEN),
        ("copy of a", 1, HEX_TOKEN),
        ("a", 2, "Bearer " + "x" * 20),
    ]
    assert run_scan(history, BASE_RULES) == (
        {("a", 1): ["hex"], ("copy of a", 1): ["hex"], ("a", 2): []},
        2 * 3,
    )

    history += [("moved a", 3, HEX_TOKEN), ("b", 3, "ftp://me:pass@host")]
    rules = [
        SecretRule("hex", "[0-9a-f]{64,}") if rule.kind == "hex" else rule
        for rule in DEFAULT_RULES
    ]
    findings, n_pairs = run_scan(history, rules)
    expected = {("a", 2): ["bearer"], ("b", 3): ["url_password"]}
    assert {key: kinds for key, kinds in findings.items() if kinds} == expected
    # The two existing blobs are rescanned with only the changed and added rules; the new blob is scanned with all rules.
    assert n_pairs == 6 + 2 * (len(rules) - 2) + len(rules)
    assert run_scan(history, rules) == (findings, n_pairs)


def test_empty_input_returns_no_rows(spark, warehouse):
    assert (
        scan_history(create_documents_df(spark, []), warehouse, ["doc_id"]).count() == 0
    )


def test_report_matches_reference_on_sample_corpus(spark, dirty_tables):
    report = collect_by_key(queries.secret_findings(spark, dirty_tables))
    assert sum(row["n_assign"] for row in report.values()) > 0
    for doc in read_stored_rows(dirty_tables, "documents"):
        expected, row = reference_findings(doc["text"]), report[doc["doc_id"]]
        assert (
            row["base_sha256"]
            == sha256(
                ",".join(":".join(map(str, finding)) for finding in expected).encode()
            ).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind, *_ in REFERENCE_RULES] == [
            sum(finding[0] == kind for finding in expected)
            for kind, *_ in REFERENCE_RULES
        ]
