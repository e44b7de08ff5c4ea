"""Detect credentials in text and classify them by their number of owners across the corpus.

A key that appears under many owners is a copied example. A high-entropy key with a single owner is
probably live, however many of that owner's repositories contain it. The scan uses only DataFrame
expressions and emits hashes of the candidates, never the plaintext.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import case_when, aliased_columns, quoted
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint


@dataclass(frozen=True)
class Detector:
    """A regex that captures a secret of at least ``min_length`` characters in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential patterns that are always reported. Their order breaks ties between spans.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Any long token containing a digit. Reported only when classified as live.
OWNED_TOKEN_DETECTOR = Detector(
    "owned", "(?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{20,}"
)
DETECTORS = (*BASE_DETECTORS, OWNED_TOKEN_DETECTOR)
# Substrings that indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying secrets as copied examples or live credentials.

    An ``example`` has at least ``example_owners`` owners, or multiple owners and at least
    ``example_repositories`` repositories. A ``live`` candidate has one owner, contains both letters
    and digits, is not a placeholder and has at least ``min_entropy`` bits of entropy per character.
    All others are ``unclear``.
    """

    example_owners: int = 3
    example_repositories: int = 20
    min_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per row. ``repository`` and ``owner`` are column names.

    Each finding has ``kind``, ``start`` and ``end`` (zero-based code point offsets of the full
    match, end exclusive), ``secret_sha256``, counts of the ``repositories`` and ``owners`` with
    that secret, and its ``status``. Findings are sorted by start, then in ``DETECTORS`` order.
    Matches of the same kind are leftmost and non-overlapping. Base detector matches are always
    reported; an ``owned`` token is reported only if it is live and not covered by a base match.

    Null and empty texts have no findings, and long texts are never truncated. All null owners count
    as one owner, and an owner's null repositories as one repository. Duplicate rows and rows with
    null ids each produce an output row. Empty input returns no rows, and other columns are ignored.
    """
    scanned = checkpoint(_scan(docs, repository, owner, thresholds.min_entropy))
    candidates = _explode_candidates(scanned)
    ownership_counts = (
        scanned.selectExpr("owner", "repository", "inline(matches)")
        .where("secret_sha256 IS NOT NULL")
        .groupBy("secret_sha256")
        .agg(
            *aliased_columns(
                repositories="count(DISTINCT repository)",
                owners="count(DISTINCT owner)",
            )
        )
    )
    status = case_when(
        {
            "example": f"owners >= {thresholds.example_owners}"
            f" OR owners > 1 AND repositories >= {thresholds.example_repositories}",
            "live": "owners = 1 AND looks_random",
        },
        otherwise="unclear",
    )
    should_report = (
        f"detector < {len(BASE_DETECTORS)} OR status = 'live' AND NOT covered"
    )
    kinds = ", ".join(quoted(detector.kind) for detector in DETECTORS)
    finding = (
        f"struct(array({kinds})[detector] AS kind, start, end, secret_sha256,"
        " repositories, owners, status)"
    )
    sorted_findings = (
        f"sort_array(collect_list(struct(start, detector, {finding} AS finding))"
        f" FILTER (WHERE secret_sha256 IS NOT NULL AND ({should_report}))).finding"
    )
    doc_findings = (
        LookupTable(ownership_counts, "secret_sha256")
        .attach(candidates)
        .withColumn("status", F.expr(status))
        .groupBy("row", "doc_id")
        .agg(*aliased_columns(findings=sorted_findings))
        .drop("row")
    )
    empty_findings = F.array().cast(
        doc_findings.schema["findings"].dataType.simpleString()
    )
    return doc_findings.union(
        scanned.where("size(matches) = 0").select("doc_id", empty_findings)
    )


def _scan(
    docs: DataFrame, repository: str, owner: str, min_entropy: float
) -> DataFrame:
    """Scan the texts in one pass, keeping the lengths and hashes of ``matches`` but no text."""
    texts = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, F.lit("/"), repository).alias("repository"),
    )
    hit_exprs = {
        f"hits_{index}": f"regexp_extract_all(text, {quoted(detector.pattern)}, 0)"
        for index, detector in enumerate(DETECTORS)
    }
    matches = ", ".join(
        _find_matches(index, min_entropy) for index in range(len(DETECTORS))
    )
    return texts.select("*", *aliased_columns(**hit_exprs)).select(
        "doc_id",
        "owner",
        "repository",
        *aliased_columns(
            row="monotonically_increasing_id()", matches=f"concat({matches})"
        ),
    )


def _find_matches(detector_index: int, min_entropy: float) -> str:
    """Build a SQL expression for one detector's matches.

    Spark's regex extraction does not return offsets, so the text between matches is measured
    instead: ``advance`` is the distance from the end of the previous match to the end of this one.
    Matches that are too short still affect the offsets, so they are included with a null hash.
    """
    detector = DETECTORS[detector_index]
    hits_col = f"hits_{detector_index}"
    pattern = quoted(detector.pattern)
    secret = (
        f"regexp_extract(hit, {pattern}, {detector.group})" if detector.group else "hit"
    )
    match_struct = f"""struct(
        {detector_index} AS detector,
        length(hit) AS length,
        length(gap) + length(hit) AS advance,
        IF(length({secret}) >= {detector.min_length}, sha2({secret}, 256), NULL) AS secret_sha256,
        {_looks_random(secret, min_entropy)} AS looks_random)"""
    gaps = f"slice(split(text, {pattern}, -1), 1, size({hits_col}))"
    return f"IF(size({hits_col}) = 0, array(), zip_with({hits_col}, {gaps}, (hit, gap) -> {match_struct}))"


def _looks_random(secret: str, min_entropy: float) -> str:
    char_frequencies = (
        f"transform(array_distinct(split({secret}, '')),"
        f" symbol -> 1 - length(replace({secret}, symbol)) / length({secret}))"
    )
    entropy = f"aggregate({char_frequencies}, 0D, (bits, share) -> bits - share * log2(share))"
    return (
        f"({secret} RLIKE '[0-9]' AND {secret} RLIKE '[A-Za-z]'"
        f" AND {secret} NOT RLIKE {quoted(PLACEHOLDER_PATTERN)} AND {entropy} >= {min_entropy})"
    )


def _explode_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per match, with its span and whether it is ``covered`` by a base match."""
    matches = scanned.selectExpr(
        "row", "doc_id", "posexplode(matches) AS (place, match)"
    )
    end = "sum(advance) OVER (PARTITION BY row, detector ORDER BY place ROWS UNBOUNDED PRECEDING)"
    base_end = (
        f"IF(detector < {len(BASE_DETECTORS)} AND secret_sha256 IS NOT NULL, end, 0)"
    )
    is_covered = (
        f"end <= max({base_end}) OVER (PARTITION BY row ORDER BY start, detector)"
    )
    return (
        matches.select("row", "doc_id", "place", "match.*")
        .repartition("row")
        .withColumn("end", F.expr(end))
        .withColumn("start", F.expr("end - length"))
        .withColumn("covered", F.expr(is_covered))
    )
