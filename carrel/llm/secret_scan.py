"""Detect credentials in text, including multi-part credentials, using only Spark SQL.

A credential has up to three roles: identifier, secret and endpoint. Strong patterns are specific enough to report
on their own. Weak patterns, such as a user name, an address or an opaque string, are common in harmless text, so
they are reported only if an interval join finds a complementary match nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from carrel.functions import Sql, literal, map_values
from carrel.llm.columns import TEXT_OR_EMPTY, extract_all_matches
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, union_by_name
from carrel.sources.folders import materialize


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of credential part. ``pattern`` must not match the empty string.

    A match is dropped if its capture group ``value_group`` is shorter than ``min_length`` characters. A ``weak``
    match is reported only if there is a complementary match nearby.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    weak: bool = False
    value_group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Default detectors for credentials and their parts. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", "[0-9a-f]{24,}"),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(user(_?name|_?id)?|uid|login|client_?id|account(_?name)?){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        weak=True,
    ),
    Detector(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(pwd|pass(phrase)?|pin|auth){_ASSIGNMENT_PATTERN}[^\s"';,]{{4,}}""",
        weak=True,
    ),
    Detector("url_login", "secret", r"//[^\s:/@]++:[^\s/@]++@", weak=True),
    Detector(
        "opaque",
        "secret",
        r"""(?<![^\s"'=:,(])(?=[\w+/-]{32})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]++={0,2}""",
        weak=True,
    ),
    Detector(
        "endpoint",
        "endpoint",
        r"""(?i)(?<![a-z0-9.])([a-z][a-z0-9+]{1,15}+://[^\s"'<>]+|\d{1,3}(\.\d{1,3}){3}(:\d{2,5})?(?!\d)"""
        rf"|(host(name)?|server){_ASSIGNMENT_PATTERN}[\w-]+\.[\w.-]+)",
        weak=True,
    ),
)

# A scope ends at a blank line, or before a section header such as "[staging]" or a document marker "---".
SCOPE_DELIMITER = r"\n[ \t\r]*+(?=\n|\[[^\[\]\n]*+\]|---)"

_SCOPE_DELIMITER_ID = -1


def find_secrets(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    scope_delimiter: str = SCOPE_DELIMITER,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start offset, then detector order.

    Each finding has a ``kind``, a ``role``, a span ``[start, end)`` in code points, and ``linked_to``: the start
    offset of the nearest complementary match (the earlier one on a tie), or null. A secret complements an
    identifier or an endpoint that is in the same scope and at most ``reach`` characters away.

    Texts are never truncated, and null or empty texts have no findings. Rows are scanned independently, even if
    their ids are duplicated or null. Other columns are ignored. Only offsets are materialized and shuffled, so no
    secret is written to a temporary file.
    """
    if reach < 1 or not detectors:
        raise ValueError("a scan needs a positive reach and at least one detector")
    scanned_df = materialize(_scan_matches(docs, detectors, scope_delimiter))
    matches_df = materialize(_locate_matches(scanned_df, detectors))
    strong_detector_ids = [
        str(detector_id)
        for detector_id, detector in enumerate(detectors)
        if not detector.weak
    ]
    strong_matches_df = matches_df.where(
        f"detector IN ({', '.join(strong_detector_ids) or 'NULL'})"
    )
    reported_df = aggregate(
        union_by_name([strong_matches_df, _join_nearby_matches(matches_df, reach)]),
        "row",
        "start",
        "detector",
        "end",
        "role",
        nearest="min(partner)",
    )
    kind = map_values(
        "each.detector",
        {detector_id: detector.kind for detector_id, detector in enumerate(detectors)},
        "NULL",
    )
    sorted_matches = "sort_array(collect_list(struct(start, detector, end, role, nearest.start AS linked_to)))"
    finding = f"struct({kind} AS kind, each.role, each.start, each.end, each.linked_to)"
    schema = "array<struct<kind: string, role: string, start: bigint, end: bigint, linked_to: bigint>>"
    findings_df = aggregate(
        reported_df,
        "row",
        findings=f"CAST(transform({sorted_matches}, each -> {finding}) AS {schema})",
    )
    return scanned_df.join(findings_df, "row", "left").selectExpr(
        "doc_id", "coalesce(findings, array()) AS findings"
    )


def _scan_matches(
    docs: DataFrame, detectors: Sequence[Detector], scope_delimiter: str
) -> DataFrame:
    """Assign row ids and collect each row's matches. Only texts with a match are searched for scope delimiters."""
    match_exprs = [
        _matches(
            detector_id, detector.pattern, detector.value_group, detector.min_length
        )
        for detector_id, detector in enumerate(detectors)
    ]
    scanned_df = docs.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text").selectExpr(
        "*", f"concat({', '.join(match_exprs)}) AS found"
    )
    return scanned_df.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        f"if(size(found) = 0, found, concat(found, {_matches(_SCOPE_DELIMITER_ID, scope_delimiter)})) AS matches",
    )


def _matches(
    detector_id: int, pattern: str, value_group: int = 0, min_length: int = 1
) -> Sql:
    """Build SQL for each match's length and preceding gap. Spark does not return match offsets, but ``split`` gives the gaps."""
    segments = (
        f"arrays_zip(split(text, {literal(pattern)}, -1), {extract_all_matches('text', pattern)},"
        f" {extract_all_matches('text', pattern, value_group)})"
    )
    named_segments = (
        f"CAST({segments} AS array<struct<gap: string, whole: string, value: string>>)"
    )
    match_struct = (
        f"struct({detector_id} AS detector, turn, length(piece.gap) AS gap, length(piece.whole) AS length,"
        f" length(piece.value) >= {min_length} AS counts)"
    )
    match_array = f"transform(filter({named_segments}, piece -> piece.whole IS NOT NULL), (piece, turn) -> {match_struct})"
    return f"if(text RLIKE {literal(pattern)}, {match_array}, array())"


def _locate_matches(scanned_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, with its span and scope."""
    end_offsets_df = (
        scanned_df.selectExpr("row", "inline(matches)")
        .repartition("row")
        .selectExpr(
            "*",
            "sum(gap + length) OVER (PARTITION BY row, detector ORDER BY turn) AS end",
        )
    )
    role = map_values(
        "detector",
        {detector_id: detector.role for detector_id, detector in enumerate(detectors)},
        "NULL",
    )
    scope = f"count_if(detector = {_SCOPE_DELIMITER_ID}) OVER (PARTITION BY row ORDER BY end - length)"
    spans_df = end_offsets_df.where("counts").selectExpr(
        "row",
        "detector",
        f"{role} AS role",
        "end - length AS start",
        "end",
        f"{scope} AS scope",
    )
    return spans_df.where(f"detector != {_SCOPE_DELIMITER_ID}")


def _join_nearby_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Pair each match with every complementary match (``partner``) within ``reach`` characters.

    The interval join is implemented as an equi-join on bins of ``reach`` characters. Matches of the same kind do
    not overlap, so the number of matches per bin is bounded regardless of how many the document has.
    """

    def explode_bins(condition: Sql, alias: str, padding: int) -> DataFrame:
        bins = f"sequence(greatest(start - {padding}, 0) div {reach}, (end + {padding}) div {reach})"
        return matches_df.where(condition).selectExpr(
            "row",
            "scope",
            f"explode({bins}) AS stretch",
            f"struct(detector, role, start, end) AS {alias}",
        )

    secrets_df = explode_bins("role = 'secret'", "secret", reach)
    non_secrets_df = explode_bins("role != 'secret'", "other", 0)
    pairs_df = skew_join(
        secrets_df, non_secrets_df, ["row", "scope", "stretch"]
    ).selectExpr(
        "*",
        "greatest(secret.start - other.end, other.start - secret.end, 0) AS distance",
    )
    both_directions = "inline(array(struct(secret AS own, other AS far), struct(other AS own, secret AS far)))"
    symmetric_pairs_df = pairs_df.where(f"distance <= {reach}").selectExpr(
        "row", "distance", both_directions
    )
    return symmetric_pairs_df.selectExpr(
        "row", "own.*", "struct(distance, far.start AS start) AS partner"
    )
