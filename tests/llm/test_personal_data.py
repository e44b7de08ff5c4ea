"""All addresses, card numbers, account numbers and identity numbers in this file are synthetic."""

import hashlib
import random
import re

import pytest

from fillscope.llm import checksums, queries
from fillscope.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    RECOGNIZERS,
    Recognizer,
    Scoring,
    find_personal_data,
    redact,
)
from tests.llm.rows import EDGE_CASE_ROWS, LONG_TEXT, to_multiset, documents, table

CARD = "4111 1111 1111 1111"
IBAN = "DE89 3704 0044 0532 0130 00"
FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "@",
    ".",
    "-",
    " ",
    " ",
    "+",
    "(",
    ")",
    "\n",
    "😀",
    "é",
    "\ufeff",
    "x",
]
FRAGMENTS += [
    "1",
    "0",
    "25",
    "256",
    "10.0.0",
    "007.1.1.1",
    CARD,
    "+49 30 1234",
    "4111",
    "5555555",
]


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text: str) -> bool:
    reversed_digits = digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


# Reference regex and validator for each high-confidence PII kind.
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def brute_force_scan(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def assert_rule_based_spans(spark, data_dir: str, rows: list[tuple]) -> None:
    actual = queries.personal_data_spans(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        brute_force_scan(*row) for row in rows
    )
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in REFERENCE_RULES)
    for row in actual:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    """Return a list of (kind, matched text, score) tuples for each text."""
    rows = sorted(
        find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(f.kind, texts[n][f.start : f.end], f.score) for f in doc_findings]
        for n, doc_findings in rows
    ]


def test_spans_match_reference_on_sample_corpus(spark, data_dir, corpus_sql):
    rows = corpus_sql.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rule_based_spans(spark, data_dir, rows)


def test_spans_match_reference_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=rng.choice([3, 30, 200]))))
        for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (50, f"{LONG_TEXT} {CARD}")]
    rows += [(51, f"{'0' * 30}1.2.3.4 1.2.3.{'9' * 30}")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rule_based_spans(spark, str(tmp_path), rows)


def test_long_runs_and_many_matches_neither_overflow_nor_take_quadratic_time(spark):
    runs = [
        "7" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + "@",
        "a@" + "b." * 300_000 + "c",
    ]
    texts = [*runs, "+1" + "(" * 500_000, "é a@b.c, 1.2.3.4;" * 40_000]
    findings_df = find_personal_data(documents(spark, enumerate(texts)))
    last_end = "try_element_at(findings, -1).end"
    assert sorted(
        findings_df.selectExpr("doc_id", "size(findings)", last_end).collect()
    ) == [
        *((doc_id, 0, None) for doc_id in range(3)),
        (3, 1, len(texts[3])),
        (4, 0, None),
        (5, 80_000, len(texts[5]) - 1),
    ]


@pytest.mark.parametrize(
    ("check", "shape", "by_hand"),
    [
        (checksums.luhn, "9" * 15, passes_luhn),
        (checksums.luhn, "9" * 16, passes_luhn),
        (
            checksums.iban,
            "AA99AAAA" + "9" * 22,
            lambda s: int("".join(str(int(char, 36)) for char in s[4:] + s[:4])) % 97
            == 1,
        ),
        (
            checksums.routing_number,
            "9" * 9,
            lambda s: sum(d * w for d, w in zip(digits(s), [3, 7, 1] * 3)) % 10 == 0,
        ),
        (checksums.nir, "9" * 15, lambda s: 97 - int(s[:13]) % 97 == int(s[13:])),
        (
            checksums.dni,
            "99999999A",
            lambda s: checksums.DNI_LETTERS[int(s[:8]) % 23] == s[8],
        ),
    ],
)
def test_checksums_match_python_integer_arithmetic(spark, check, shape, by_hand):
    rng = random.Random(1)
    alphabets = {"9": "0123456789", "A": checksums.DNI_LETTERS}
    numbers = [
        "".join(rng.choice(alphabets[char_class]) for char_class in shape)
        for _ in range(2_000)
    ]
    valid_df = (
        table(spark, zip(numbers), "number string")
        .where(check("number"))
        .select("number")
    )
    assert (
        to_multiset(valid_df)
        == to_multiset(zip(filter(by_hand, numbers)))
        != to_multiset([])
    )


def test_detects_valid_checksums_and_rejects_invalid_ones(spark):
    valid = {
        "card": CARD,
        "iban": IBAN,
        "nir": "1 85 05 78 006 084 91",
        "dni": "X1234567L",
    }
    invalid = [number[:-2] + "8" + number[-1] for number in valid.values()]
    actual = findings(
        spark, [f"at {number} BIC" for number in (*valid.values(), *invalid)]
    )
    assert [span[:2] for spans in actual[:4] for span in spans] == list(valid.items())
    assert actual[4:] == [[]] * 4


def test_context_filters_low_confidence_kinds_and_only_rescores_high_confidence_kinds(
    spark,
):
    cases = {
        "219-09-9999": [],
        "SSN: 219-09-9999": [("ssn", "219-09-9999", 0.75)],
        "219-09-9999 is my ssn": [("ssn", "219-09-9999", 0.75)],
        "ssn 666-09-9999": [],
        "assn 219-09-9999 ssns": [],
        "example ssn 219-09-9999": [],
        f"ssn{' ' * 37}219-09-9999": [("ssn", "219-09-9999", 0.75)],
        f"ssn{' ' * 38}219-09-9999": [],
        f"assn{' ' * 37}219-09-9999": [],
        "routing 123456780, not 123456781": [("routing", "123456780", 0.6)],
        "TÉLÉPHONE 01 99 00 12 34": [("local_phone", "01 99 00 12 34", 0.65)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.3)],
    }
    assert dict(zip(cases, findings(spark, list(cases)))) == cases


def test_scores_match_full_text_context_word_search(spark):
    rng = random.Random(2)
    scoring = Scoring(min_score=0)
    words = [
        "ssn",
        "Card",
        "IP",
        "order",
        "Móvil",
        "😀",
        "zip",
        "é",
        " ",
        " ",
        ", ",
        "\n",
        "ba ne",
    ]
    words += [
        f" {number} "
        for number in (CARD, IBAN, "219-09-9999", "1.2.3.4", "+34 600 000 000")
    ]
    texts = ["".join(rng.choices(words, k=60)) for _ in range(100)]
    recognizers = {recognizer.kind: recognizer for recognizer in RECOGNIZERS}
    rows = find_personal_data(
        documents(spark, enumerate(texts)), scoring=scoring
    ).collect()
    for doc_id, doc_findings in rows:
        for kind, start, end, score in doc_findings:
            context_words = {
                word[0].lower()
                for word in re.finditer(r"[^\W\d_]+", texts[doc_id])
                if start - scoring.before <= word.start()
                and word.end() <= end + scoring.after
            }
            expected = recognizers[kind].score
            expected += scoring.support * bool(
                context_words & {*recognizers[kind].context.split("|")}
            )
            expected -= scoring.penalty * bool(
                context_words & {*scoring.doubts.split("|")}
            )
            assert score == pytest.approx(min(expected, 1))
    assert (
        len({finding.score for _, doc_findings in rows for finding in doc_findings})
        > 10
    )


def test_supports_custom_recognizer(spark):
    badge_recognizer = Recognizer(
        "badge", "B[0-9]{4}", 0.2, "badge", checksums.luhn("substring(symbols, 2)")
    )
    actual = findings(
        spark, ["badge B1230 B1231", "B1230"], recognizers=[badge_recognizer]
    )
    assert actual == [[("badge", "B1230", 0.55)], []]


def test_redaction_masks_exactly_the_detected_spans(spark):
    rng = random.Random(3)
    rows = [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(50, "+1 10.0.0.1 22 33@b.c end"), (51, f"\ufeff{IBAN}\ufeff")]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS spans", "2 AS hits", "3 AS wide"
    )
    spans = {row.doc_id: row.findings for row in find_personal_data(docs).collect()}

    def redact_row(doc_id: int | None, text: str | None) -> tuple:
        parts, cursor = [], 0
        for kind, start, end, _ in spans[doc_id]:
            parts += (
                [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        return doc_id, text and "".join(parts) + text[cursor:]

    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        redact_row(*row) for row in rows
    )
    assert [redact_row(*row)[1] for row in rows[-2:]] == [
        "<PHONE> end",
        "\ufeff<IBAN>\ufeff",
    ]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    assert find_personal_data(
        documents(spark, []), HIGH_CONFIDENCE_RECOGNIZERS
    ).isEmpty()
    assert redact(documents(spark, [])).isEmpty()
    plan = (
        queries.personal_data_spans(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.toString())
