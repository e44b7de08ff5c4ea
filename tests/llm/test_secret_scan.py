import hashlib
import random
import re

import pytest

from fillscope.llm import queries
from fillscope.llm.secret_scan import scan_secrets
from tests.llm.rows import EDGE_CASE_ROWS, LONG_TEXT, to_multiset, documents, table

SCHEMA = "doc_id bigint, text string, repository string, owner string"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Each rule is (kind, pattern, capture group to check, minimum length of that group).
BASE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
# All credentials in this file are synthetic.
ACCESS_KEY = "AKIA" + "Q7MADEUP4TESTS2Z"
OWN_TOKEN = "zq_Tm8Kx2Lw9Vb4Nr7Hs1Pd6Gy"
COPIED_TOKEN = "zq_Jw3Rt5Yu7Io9Pa1Sd2Fg4Hk"


def brute_force_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind, *_ in BASE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def assert_base_spans(spark, data_dir: str, rows: list[tuple]) -> None:
    actual = queries.secret_spans(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        brute_force_scan(*row) for row in rows
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("owned")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_spans_match_reference_on_sample_corpus(spark, data_dir, corpus_sql):
    rows = corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_base_spans(spark, data_dir, rows)


def test_spans_match_reference_on_edge_case_and_random_texts(
    spark, as_if_large, tmp_path
):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
    ]
    parts += ["abc", "0123456789ab", "AKIA", "ABCDEFGH", ACCESS_KEY, "é"]
    rows = [(100 + n, "".join(rng.choices(parts, k=120))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (50, "token=token: abcdefgh"),
        (51, f"{LONG_TEXT} {ACCESS_KEY}"),
    ]
    rows += [(52, "secret = 'abcdef12' 😀 " * 3_000)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_spans(spark, str(tmp_path), rows)


@pytest.fixture(scope="module")
def findings(spark):
    rows = [
        (1, f"use {OWN_TOKEN} here", "app", "ann"),
        (2, f"token = '{OWN_TOKEN}'", "fork", "ann"),
        (3, f"{OWN_TOKEN} {OWN_TOKEN}", "fork", "ann"),
        *(
            (10 + n, f"{COPIED_TOKEN} {ACCESS_KEY}", "docs", f"owner {n}")
            for n in range(3)
        ),
        (20, "password: changeme123", "app", "bo"),
        (21, "secret=h7Gk2Lp9Qw", None, None),
        (22, "secret=h7Gk2Lp9Qw", None, None),
        (
            30,
            "an_ordinary_but_very_long_identifier and counterrevolutionaries",
            "app",
            "bo",
        ),
    ]
    return dict(scan_secrets(table(spark, rows, SCHEMA)).collect())


def findings_to_tuples(doc_findings: list) -> list[tuple]:
    return [
        (f.kind, f.start, f.end, f.repositories, f.owners, f.status)
        for f in doc_findings
    ]


def test_single_owner_token_is_flagged_live_across_repositories(findings):
    assert findings_to_tuples(findings[1]) == [
        ("owned", 4, 4 + len(OWN_TOKEN), 2, 1, "live")
    ]
    assert findings_to_tuples(findings[2]) == [
        ("assign", 0, 9 + len(OWN_TOKEN), 2, 1, "live")
    ]
    assert [finding.start for finding in findings[3]] == [0, 1 + len(OWN_TOKEN)]


def test_multi_owner_key_is_classified_as_example_and_adds_no_span(findings):
    assert findings_to_tuples(findings[10]) == [("access", 27, 47, 3, 3, "example")]


def test_handles_placeholders_plain_words_and_null_owners(findings):
    assert findings_to_tuples(findings[20]) == [("assign", 0, 21, 1, 1, "unclear")]
    assert findings_to_tuples(findings[21]) == [("assign", 0, 17, 1, 1, "live")]
    assert findings[30] == []


def test_handles_empty_input(spark):
    assert scan_secrets(table(spark, [], SCHEMA)).collect() == []
