"""PII detection and redaction using regex matching, checksum validation and context-word scoring.

All logic uses row-level SQL expressions, so there is no Python UDF and no shuffle. Runtime is
roughly linear in the length of a text and in its number of matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import double_literal, aliased_columns, quoted
from fillscope.llm import checksums
from fillscope.llm.array_expressions import (
    let_binding,
    fixed_width_substring,
    encode_fixed_width,
    prefix_scan,
)
from fillscope.llm.batches import TEXT_OR_EMPTY


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of ``pattern`` is dropped unless it satisfies ``confirmed``, a SQL predicate over ``hit``
    (the matched text) and ``symbols`` (its alphanumeric characters). ``score`` is the base score,
    which a nearby ``context`` word boosts. If ``certain`` is set, matches bypass the score
    threshold. ``sign`` is a cheaper prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirmed: str = "true"
    certain: bool = False
    sign: str = "[0-9]"


@dataclass(frozen=True)
class Scoring:
    """Score adjustments for whole words within ``before`` and ``after`` characters of a match.

    A recognizer's context word adds ``support``, and a negative context word from ``doubts``
    subtracts ``penalty``. Each adjustment applies at most once, matching is case-insensitive, and
    the score is clamped to [0, 1].
    """

    before: int = 40
    after: int = 20
    support: float = 0.35
    penalty: float = 0.3
    # Words that indicate non-PII or placeholder numbers, in English, German, French and Spanish.
    doubts: str = (
        "version|build|isbn|sku|serial|order|invoice|tracking|example|dummy"
        "|bestellung|rechnung|beispiel|commande|facture|exemple|versión|pedido|factura|ejemplo"
    )
    min_score: float = 0.5


# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)


def _with_word_boundaries(pattern: str) -> str:
    """Wrap the pattern in lookarounds so it cannot match inside a longer word or number."""
    return f"(?<![A-Za-z0-9+])(?<![0-9][ .-])(?:{pattern})(?![A-Za-z0-9]|[.-][0-9])"


# Quantifiers are possessive, and matches are anchored to the start of a character run or the end of
# the previous match. This finds the same spans as the naive patterns, which would take quadratic
# time or overflow the stack on a long run.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context="e-?mail|mail|contact|kontakt|courriel|correo",
        certain=True,
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context="ip|host|client|login|address|adresse|dirección",
        confirmed="forall(split(hit, '[.]'), part -> try_cast(part AS INT) <= 255)",
        certain=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        score=0.7,
        context="card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
        confirmed=f"length(symbols) <= 19 AND {checksums.luhn('symbols')}",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        context="phone|tel|call|mobile|fax|telefon|handy|tél|téléphone|portable|teléfono|móvil",
        confirmed="length(symbols) BETWEEN 9 AND 15",
        certain=True,
    ),
)
# Weaker validation gets a lower base score. Matches that start below min_score need a context word.
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{_IBAN})(?![A-Za-z0-9])",
        score=0.85,
        context="iban|account|bank|konto|compte|banque|cuenta|banco",
        confirmed=checksums.iban("symbols"),
    ),
    Recognizer(
        "nir",
        _with_word_boundaries(
            "[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}"
        ),
        score=0.6,
        context="nir|insee|sécu|sécurité sociale",
        confirmed=checksums.nir("symbols"),
    ),
    Recognizer(
        "dni",
        _with_word_boundaries("[0-9XYZ][0-9]{7}-?[A-Z]"),
        score=0.55,
        context="dni|nie|nif|identidad",
        confirmed=checksums.dni("symbols"),
    ),
    Recognizer(
        "routing",
        _with_word_boundaries("[0-9]{9}"),
        score=0.25,
        context="routing|aba|rtn",
        confirmed=checksums.routing_number("symbols"),
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        score=0.4,
        context="ssn|social security",
        confirmed="hit NOT RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(
            r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0[1-9](?:[ ./-]?\d){7,10}+"
        ),
        score=0.3,
        context=HIGH_CONFIDENCE_RECOGNIZERS[-1].context,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Detect personal data and return ``doc_id`` and ``findings`` for every row.

    A finding has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive) and
    a ``score``. Findings are sorted by start, then by recognizer order. Matches of one kind are
    leftmost and non-overlapping, and substrings of a rejected match are not retried.

    Null and empty texts have no findings, and texts are never truncated. Duplicate rows and null
    ids each produce an output row. Empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", *aliased_columns(findings=_build_findings_expr(recognizers, scoring))
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Replace each finding in ``text`` with a tag such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping findings are merged and use the first one's tag. Null text stays null. Other edge
    cases are handled as in :func:`find_personal_data`.
    """
    prev_end = "coalesce(get(reach, number - 1), 0)"
    tagged_segment = f"{fixed_width_substring('wide', prev_end, 'span.start')} || '<' || upper(span.kind) || '>'"
    segments = f"transform(spans, (span, number) -> IF(span.start < {prev_end}, '', {tagged_segment}))"
    suffix = fixed_width_substring("wide", "array_max(reach)", "int(length(wide) / 4)")
    joined = let_binding(
        "wide", encode_fixed_width("text"), f"array_join({segments}, '') || {suffix}"
    )
    redacted = let_binding("reach", prefix_scan("greatest", "spans.end"), joined)
    text_expr = f"IF(size(spans) = 0, text, {redacted})"
    return docs.withColumn(
        "text",
        F.expr(
            let_binding("spans", _build_findings_expr(recognizers, scoring), text_expr)
        ),
    )


def _build_findings_expr(recognizers: Sequence[Recognizer], scoring: Scoring) -> str:
    prefilters = sorted({recognizer.sign for recognizer in recognizers})
    findings_by_kind = []
    for order, recognizer in enumerate(recognizers):
        extract_expr = f"regexp_extract_all(text, {quoted(recognizer.pattern)}, 0)"
        matches = (
            f"IF(signs[{prefilters.index(recognizer.sign)}], {extract_expr}, array())"
        )
        findings = (
            f"IF(size(hits) = 0, array(), {_score_matches(order, recognizer, scoring)})"
        )
        findings_by_kind.append(let_binding("hits", matches, findings))
    prefilter_checks = ", ".join(
        f"{TEXT_OR_EMPTY} RLIKE {quoted(pattern)}" for pattern in prefilters
    )
    return let_binding(
        "signs",
        f"array({prefilter_checks})",
        f"sort_array(concat({', '.join(findings_by_kind)})).finding",
    )


def _validate_matches(recognizer: Recognizer) -> str:
    """Build SQL for the ``start`` and ``end`` offsets of the ``hits`` that pass validation.

    Spark's regex extraction does not return offsets, so they are derived from the lengths of the
    matches and of the gaps between them.
    """
    gaps = f"slice(split(text, {quoted(recognizer.pattern)}, -1), 1, size(hits))"
    end_offsets = prefix_scan(
        "+", f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    is_valid = let_binding(
        "symbols", "regexp_replace(hit, '[^A-Za-z0-9]', '')", recognizer.confirmed
    )
    span = f"IF({is_valid}, struct(stop - length(hit) AS start, stop AS end), NULL)"
    return f"filter(zip_with(hits, {end_offsets}, (hit, stop) -> {span}), span -> span IS NOT NULL)"


def _score_matches(order: int, recognizer: Recognizer, scoring: Scoring) -> str:
    """Build SQL that scores and filters valid ``hits``, giving each ``finding`` a leading sort key."""
    # The text is padded with a space at both ends, and each context window includes one extra
    # character, which is only used to detect word boundaries.
    left_context = fixed_width_substring(
        "wide", f"greatest(span.start - {scoring.before}, 0)", "span.start + 1"
    )
    right_context = fixed_width_substring(
        "wide", "span.end + 1", f"span.end + {scoring.after + 2}"
    )

    def build_adjustment(words: str, delta: float) -> str:
        whole_word = quoted(rf"(?iu)\P{{L}}(?:{words})\P{{L}}")
        return f"IF(nearby RLIKE {whole_word}, {double_literal(delta)}, 0)"

    adjustments = build_adjustment(
        recognizer.context, scoring.support
    ), build_adjustment(scoring.doubts, -scoring.penalty)
    raw_score = " + ".join([double_literal(recognizer.score), *adjustments])
    score = let_binding(
        "nearby",
        f"{left_context} || '|' || {right_context}",
        f"least(greatest({raw_score}, 0), 1)",
    )
    finding = f"""struct(
        {quoted(recognizer.kind)} AS kind, span.start AS start, span.end AS end,
        round({score}, 6) AS score)"""
    keyed_finding = (
        f"struct(span.start AS start, {order} AS kind_order, {finding} AS finding)"
    )
    scored = f"transform({_validate_matches(recognizer)}, span -> {keyed_finding})"
    min_score = double_literal(0 if recognizer.certain else scoring.min_score)
    filtered = f"filter({scored}, keyed -> keyed.finding.score >= {min_score})"
    return let_binding("wide", encode_fixed_width("' ' || text || ' '"), filtered)
