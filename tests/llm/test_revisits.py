"""Tests for WARC record parsing and revisit resolution, using synthetic crawl data."""

import gzip
import random
from base64 import b32encode
from datetime import datetime, timedelta
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from carrel.llm.revisits import resolve_revisits
from carrel.llm.warc import parse_records, read_records, with_canonical_url
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import create_df, collect_tuples, values

START = datetime(2024, 3, 10)
NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_type, record_id, url, minute, status, headers, body, fields
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_date = (
        "soon"
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    header_lines += [
        f"WARC-Date: {warc_date}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id,
    page,
    minute,
    headers=('ETag: "1"',),
    body=b"content",
    status=200,
    fields=(),
):
    return make_warc_record(
        "response",
        record_id,
        f"http://example.org/{page}",
        minute,
        status,
        headers,
        body,
        fields,
    )


def make_revisit_record(
    record_id, page, minute, headers=('ETag: "1"',), fields=(NOT_MODIFIED_HEADER,)
):
    return make_warc_record(
        "revisit",
        record_id,
        f"<HTTP://Example.org:80/{page}#top>",
        minute,
        304,
        headers,
        b"",
        fields,
    )


def create_records_df(spark, records):
    return create_df(spark, "record binary", [(record,) for record in records])


def test_revisit_resolves_to_latest_prior_response(spark):
    rng = random.Random(10)
    captures = [
        (f"{n:04}", rng.choice(["hot", "hot", "a", str(n % 40)]), rng.randrange(900))
        for n in range(1200)
    ]
    responses = captures[:150]
    revisits = captures[150:]
    expected = {}
    for record_id, page, minute in revisits:
        prior_responses = [
            (resp_minute, resp_id)
            for resp_id, resp_page, resp_minute in responses
            if resp_page == page and resp_minute < minute
        ]
        expected[record_id] = max(prior_responses, default=(None, None))[1]
    records = [make_response_record(*capture) for capture in responses] + [
        make_revisit_record(*capture) for capture in revisits
    ]
    assert (
        dict(
            collect_tuples(
                resolve_revisits(create_records_df(spark, records)),
                "record_id",
                "original_id",
            )
        )
        == expected
    )


def test_outcomes_for_cache_validators_and_malformed_records(spark):
    modified_monday = "Last-Modified: Monday"
    modified_tuesday = "Last-Modified: Tuesday"
    records = [
        *[
            make_response_record(
                "full",
                "a",
                0,
                ['ETag: "1"', modified_monday],
                fields=["WARC-Payload-Digest: sha1:A"],
            )
        ]
        * 2,
        make_response_record("error", "a", 1, status=500),
        make_response_record("truncated", "a", 2, fields=["WARC-Truncated: length"]),
        make_response_record("cut short", "a", 3)[:-8],
        *[make_revisit_record("weak tag", "a", 9, ['etag: W/"1"', modified_tuesday])]
        * 2,
        make_revisit_record("other tag", "a", 9, ['ETag: "2"', modified_monday]),
        make_revisit_record("same date", "a", 9, [modified_monday]),
        make_revisit_record("other date", "a", 9, [modified_tuesday]),
        make_revisit_record(
            "other digest",
            "a",
            9,
            fields=[NOT_MODIFIED_HEADER, "WARC-Payload-Digest: sha1:B"],
        ),
        make_revisit_record("bare", "a", 9, []),
        make_revisit_record("same moment", "a", 0),
        make_revisit_record("undated", "a", None),
        make_revisit_record(
            "other profile", "a", 9, fields=["WARC-Profile: identical-payload-digest"]
        ),
        *[None, b"", b"\xff\xfe no record"],
    ]
    resolved_df = resolve_revisits(
        with_conflicting_columns(
            create_records_df(spark, records), "url", "status", "outcome"
        )
    )
    assert sorted(
        collect_tuples(resolved_df, "record_id", "outcome", "original_id", "payload")
    ) == [
        ("bare", "unverified", "full", None),
        ("other date", "mismatch", "full", None),
        ("other digest", "mismatch", "full", None),
        ("other tag", "mismatch", "full", None),
        ("same date", "resolved", "full", b"content"),
        ("same moment", "no_original", None, None),
        ("undated", "malformed", None, None),
        *[("weak tag", "resolved", "full", b"content")] * 2,
    ]


def test_compares_only_digests_with_same_algorithm_and_encoding(spark):
    expected = {
        "SHA-1:" + "a" * 32: "resolved",
        "sha1:" + "B" * 32: "mismatch",
        "sha1:" + "0" * 40: "unverified",
        "md5:" + "0" * 33: "unverified",
        "sha1:" + b32encode(sha1().digest()).decode(): "unverified",
    }
    records = [
        make_response_record(
            "o", "a", 0, fields=["WARC-Payload-Digest: sha1:" + "A" * 32]
        )
    ]
    for digest in expected:
        fields = [NOT_MODIFIED_HEADER, f"WARC-Payload-Digest: {digest}"]
        records += [
            make_revisit_record(digest, "a", 1, [], fields),
            make_revisit_record(f"tagged {digest}", "a", 1, fields=fields),
        ]
    expected_with_etag = {
        f"tagged {digest}": outcome.replace("unverified", "resolved")
        for digest, outcome in expected.items()
    }
    assert (
        dict(
            collect_tuples(
                resolve_revisits(create_records_df(spark, records)),
                "record_id",
                "outcome",
            )
        )
        == expected | expected_with_etag
    )


def test_merges_only_allowed_headers_and_preserves_binary_payload(spark):
    body = b"\r\n\r\n" + bytes(range(256)) * 10_000
    original_headers = [
        'ETag: "1"',
        "Content-Type: text/html;\r\n charset=é",
        "Vary: a",
        "Vary: b",
        "Date: then",
    ]
    revisit_headers = [
        'ETag: "1"',
        "vary: c",
        "Content-Type: none",
        "Content-Length: 0",
        "Set-Cookie: x",
    ]
    resolved_df = resolve_revisits(
        create_records_df(
            spark,
            [
                make_response_record("o", "a", 0, original_headers, body),
                make_revisit_record("r", "a", 150, revisit_headers),
            ],
        )
    )
    expected_headers = [
        "Content-Type: text/html; charset=é",
        "Date: then",
        'ETag: "1"',
        "vary: c",
    ]
    assert collect_tuples(resolved_df, "http_headers", "payload", "captured_at") == [
        (expected_headers, body, datetime(2024, 3, 10, 2, 30))
    ]


def test_payload_starts_after_first_blank_line_with_crlf_or_lf(spark):
    line_endings = [b"\r\n", b"\n"]
    bodies = [b"", b"\n\nb", b"\r\n\r\nb", b"a\r\n\r\nb\n\nc"]
    header_template = b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK%bVary: a,%b b%bServer: caf\xe9%b%b"
    records = [
        header_template % (eol, eol, eol, eol, blank_line) + body
        for eol in line_endings
        for blank_line in line_endings
        for body in bodies
    ]
    parsed = collect_tuples(
        parse_records(create_records_df(spark, records)), "http_headers", "payload"
    )
    assert parsed == [(["Vary: a, b", "Server: caf�"], body) for body in bodies * 4]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@Example.ORG:443?b=2&utm_source=x&a=1#f": "https://example.org/?a=1&b=2",
        "http://example.org:443/Path?gclid=1": "http://example.org:443/Path",
        "http://example.org.:80/a/./b/../c/ ": "http://example.org/a/c/",
        "http://example.org:/../a//b/..": "http://example.org/a//",
        "http://example.org/a/%2E%2e/.hidden/...": "http://example.org/.hidden/...",
        "http://example.org/%7euser%2f%41%2541%zz%": "http://example.org/~user%2FA%2541%zz%",
        "http://example.org?%75tm_id=1&q=%c3%a9%26": "http://example.org/?q=%C3%A9%26",
        "http://[::1]:80": "http://[::1]/",
        "no url": None,
        None: None,
    }
    urls_df = create_df(spark, "given string", [(url,) for url in expected])
    assert dict(collect_tuples(with_canonical_url(urls_df, "given", "url"))) == expected


def test_splits_files_by_content_length(spark, tmp_path):
    nested_record = make_response_record("inner", "b", 0)
    (tmp_path / "plain.warc").write_bytes(
        make_response_record("o", "a", 0, body=nested_record)
        + make_revisit_record("first", "a", 1)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(
            gzip.compress(make_revisit_record(record_id, "a", 2)) for record_id in "xy"
        )
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    assert (
        values(resolve_revisits(read_records(spark, str(tmp_path))), "payload")
        == [nested_record] * 3
    )
    (tmp_path / "damaged.warc").write_bytes(b"something else\r\n\r\n")
    with pytest.raises(PythonException, match="no WARC record"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_conflicting_columns(spark):
    assert resolve_revisits(create_records_df(spark, [])).isEmpty()
    assert_columns_preserved(
        parse_records(
            with_conflicting_columns(create_records_df(spark, [b""]), "block", "status")
        )
    )
