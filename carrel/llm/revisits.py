"""Resolve "not modified" WARC revisit records to their original content, using only Spark SQL.

A crawler that receives 304 Not Modified stores a revisit record without a payload. The payload is taken from the
latest earlier full response for the same URL, provided that the validators match. The headers are taken from that
response too, and updated with those that a 304 may carry.
"""

import hashlib
from base64 import b16encode, b32encode
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.functions.filters import is_in
from carrel.llm.columns import array_literal
from carrel.llm.warc import header_name, header_value, parse_records, with_canonical_url
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate
from carrel.sources.folders import materialize

# The headers that a 304 response updates. None of them describes the stored bytes or the connection.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Some crawlers record the digest of the revisit's own empty payload, which cannot be used to validate the original.
_EMPTY_PAYLOAD_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm, usedforsecurity=False).digest()).decode().lower().rstrip('=')}"
    for algorithm in ("md5", "sha1", "sha256")
    for encode in (b16encode, b32encode)
]

_IS_REVISIT = "warc_type = 'revisit' AND coalesce(profile LIKE '%/server-not-modified%', status = 304)"
_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND is_partial IS NOT TRUE"


def resolve_revisits(
    records: DataFrame, *, updatable: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit among the binary WARC records in the ``record`` column.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``captured_at``; the ``original_id`` and
    ``original_at`` of the latest strictly earlier, untruncated 200 response; and an ``outcome``:

    * ``resolved``: the validators match, and ``http_headers`` and ``payload`` are populated;
    * ``mismatch``: the payload digests or ETags differ or, if neither is comparable, the Last-Modified dates differ;
    * ``unverified``: the two records have no validator in common. Digests are comparable only if they use the same
      algorithm and encoding, and the revisit's digest is not that of an empty payload;
    * ``no_original``: there is no such response;
    * ``malformed``: the revisit has no valid URL or date.

    Ties between responses with the same timestamp go to the highest record id. Duplicate revisits each produce a
    row, and duplicate responses have no effect. Null, empty and other records are skipped, other columns are
    ignored, and payloads are never truncated. The as-of join carries capture ids instead of payloads, so each
    payload is shuffled only once.
    """
    captures_df = materialize(_extract_captures(records), codec="zstd")
    revisits_df = captures_df.where("is_revisit").drop("is_revisit", "payload")
    originals_df = captures_df.where("NOT is_revisit").selectExpr(
        "capture AS original",
        "struct(record_id, captured_at, validators, http_headers, payload) AS stored",
    )
    as_of_df = skew_join(
        revisits_df, _find_latest_originals(captures_df), ["url", "captured_at"], "left"
    )
    # Give each revisit without an original a unique negative join key to avoid null-key skew.
    salted_df = as_of_df.selectExpr(
        "* EXCEPT (original, capture)", "coalesce(original, -1 - capture) AS original"
    )
    outcome = f"""CASE
        WHEN url IS NULL OR captured_at IS NULL THEN 'malformed'
        WHEN stored IS NULL THEN 'no_original'
        ELSE CASE {_validators_match("validators", "stored.validators")}
            WHEN TRUE THEN 'resolved' WHEN FALSE THEN 'mismatch' ELSE 'unverified'
        END
    END"""
    outcomes_df = skew_join(salted_df, originals_df, "original", "left").selectExpr(
        "*", f"{outcome} AS outcome"
    )
    return outcomes_df.selectExpr(
        "record_id",
        "url",
        "captured_at",
        "stored.record_id AS original_id",
        "stored.captured_at AS original_at",
        "outcome",
        f"if(outcome = 'resolved', {_merged('stored.http_headers', 'http_headers', updatable)}, NULL) AS http_headers",
        "if(outcome = 'resolved', stored.payload, NULL) AS payload",
    )


def _extract_captures(records: DataFrame) -> DataFrame:
    """Extract revisits and full responses with unique capture ids. ETags use weak comparison, as in a conditional request."""
    parsed_df = parse_records(records.select("record")).selectExpr(
        "monotonically_increasing_id() AS capture", "* EXCEPT (record)"
    )
    etag = f"regexp_replace(coalesce({header_value('http_headers', 'ETag')}, warc_etag), '^W/', '')"
    last_modified = header_value("http_headers", "Last-Modified")
    digest = "translate(lower(payload_digest), '-=', '')"
    digest = f"if(warc_type = 'revisit' AND {is_in(digest, _EMPTY_PAYLOAD_DIGESTS)}, NULL, {digest})"
    return with_canonical_url(
        parsed_df.where(f"{_IS_REVISIT} OR {_IS_FULL_RESPONSE}"), "target_uri", "url"
    ).selectExpr(
        "capture",
        "warc_type = 'revisit' AS is_revisit",
        "record_id",
        "url",
        "captured_at",
        f"struct({digest} AS digest, {etag} AS etag, {last_modified} AS modified) AS validators",
        "http_headers",
        "payload",
    )


def _validators_match(revisit: Sql, original: Sql) -> Sql:
    """Check whether two records' validators match; null if none is comparable. Last-Modified is only a fallback."""
    algorithm = "substring_index({}.digest, ':', 1)"
    length = "length({}.digest)"
    digests_comparable = " AND ".join(
        f"{template.format(revisit)} = {template.format(original)}"
        for template in (algorithm, length)
    )
    digests_match, etags_match, dates_match = (
        f"{revisit}.{name} = {original}.{name}"
        for name in ("digest", "etag", "modified")
    )
    return f"coalesce(least(if({digests_comparable}, {digests_match}, NULL), {etags_match}), {dates_match})"


def _find_latest_originals(captures_df: DataFrame) -> DataFrame:
    """As-of join each revisit's URL and timestamp to the capture id of the latest earlier response.

    Captures are first aggregated to one row per URL and timestamp. One window then runs within each hour and another
    across hours, so no single task sorts the full history of a frequently crawled URL.
    """
    response = "if(is_revisit, NULL, struct(captured_at, record_id, capture))"
    valid_df = captures_df.where("url IS NOT NULL AND captured_at IS NOT NULL")
    per_timestamp_df = aggregate(
        valid_df,
        "url",
        "captured_at",
        response=f"max({response})",
        revisited="bool_or(is_revisit)",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    hourly_window = (
        "PARTITION BY url, date(captured_at), hour(captured_at) ORDER BY captured_at"
    )
    within_hour_df = per_timestamp_df.selectExpr(
        "url",
        "captured_at",
        "revisited",
        "response.capture AS response",
        f"last(response.capture, TRUE) OVER ({hourly_window} {preceding_frame}) AS original",
        f"lead(captured_at) OVER ({hourly_window}) IS NULL AS ends_hour",
    )
    within_hour_df = materialize(
        within_hour_df.where("revisited OR ends_hour"), codec="zstd"
    ).selectExpr("*", "date(captured_at) AS day", "hour(captured_at) AS hour")
    forward_fill = f"last(coalesce(response, original), TRUE) OVER (PARTITION BY url ORDER BY captured_at {preceding_frame})"
    hourly_df = within_hour_df.where("ends_hour").selectExpr(
        "url", "day", "hour", f"{forward_fill} AS inherited"
    )
    revisits_df = skew_join(
        within_hour_df.where("revisited"),
        hourly_df.dropna(),
        ["url", "day", "hour"],
        "left",
    )
    return revisits_df.selectExpr(
        "url", "captured_at", "coalesce(original, inherited) AS original"
    )


def _merged(
    original_headers: Sql, revisit_headers: Sql, updatable: Sequence[str]
) -> Sql:
    """Upsert the revisit's updatable headers into the original's, replacing all lines with the same header name."""
    updatable_names = array_literal([name.lower() for name in updatable], "string")
    updates = f"filter(coalesce({revisit_headers}, array()), line -> array_contains({updatable_names}, {header_name('line')}))"
    unchanged = f"filter({original_headers}, old -> NOT exists(updates, new -> {header_name('new')} = {header_name('old')}))"
    return f"transform(array({updates}), updates -> concat({unchanged}, updates))[0]"
