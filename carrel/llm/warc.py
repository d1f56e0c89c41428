"""Read records from WARC files and parse them into columns."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions import Sql, literal
from carrel.llm.batches import CHUNK_BYTES, limit_arrow_batch_size
from carrel.llm.columns import restore_columns, stash_columns

# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = ("utm_[a-z]+", "gclid", "fbclid", "msclkid")

# Percent-encoded unreserved characters (letters, digits and "-._~"), which are equivalent to their decoded form.
_UNRESERVED_ESCAPE = r"%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"
_PERCENT_ESCAPE = r"%[\da-f]{2}"

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row (``file``, ``record``) per record.

    A task loads one raw file into memory, which must be under 2 GB, and streams its records. An empty file yields
    no records, and a corrupt file fails the job.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _iter_record_batches(file_path, content.as_py()):
                    yield pa.record_batch(
                        {"file": [file_path] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    limit_arrow_batch_size(files)
    return files.mapInArrow(extract_records, "file string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary WARC ``record`` and its HTTP response into columns, in pure Spark SQL.

    Adds ``record_id``, ``warc_type``, ``target_uri``, ``captured_at`` (UTC), ``profile``, ``payload_digest``,
    ``warc_etag``, ``is_partial`` (truncated or segmented), ``status``, ``http_headers`` (an array of
    ``name: value`` lines) and ``payload``. Folded header lines are unfolded, and a bare LF is accepted as a line
    ending because some servers send it. Missing or malformed fields are null, as are all fields of a null or empty
    record. Output columns replace existing columns with the same name.
    """
    parsed = stash_columns(records, record="record").selectExpr(
        "*", *_split_header_block("record", "warc_head", "block")
    )
    content_length = (
        f"try_cast({_extract_header_field('warc_head', 'Content-Length')} AS int)"
    )
    parsed = parsed.selectExpr(
        "*",
        f"substring(block, 1, coalesce({content_length}, length(block))) AS message",
    )
    parsed = parsed.selectExpr(
        "*", *_split_header_block("message", "http_head", "body")
    )
    parsed = parsed.selectExpr(
        "*",
        rf"try_cast(regexp_extract(http_head, '^HTTP/[\\d.]+ (\\d{{3}})') AS int) AS status",
    )

    def warc_field(name: str) -> Sql:
        return _extract_header_field("warc_head", name)

    header_lines = r"split(regexp_replace(http_head, '\r?\n[ \t]+', ' '), '[\r\n]+')"
    return restore_columns(
        parsed,
        records,
        record_id=warc_field("WARC-Record-ID"),
        warc_type=f"lower({warc_field('WARC-Type')})",
        target_uri=f"btrim({warc_field('WARC-Target-URI')}, '<>')",
        captured_at=f"try_cast({warc_field('WARC-Date')} AS timestamp_ntz)",
        profile=warc_field("WARC-Profile"),
        payload_digest=warc_field("WARC-Payload-Digest"),
        warc_etag=warc_field("WARC-Etag"),
        is_partial=f"{warc_field('(?:WARC-Truncated|WARC-Segment-Number)')} IS NOT NULL OR length(message) < {content_length}",
        status="status",
        http_headers=f"if(status IS NULL, NULL, filter({header_lines}, (line, number) -> number > 0 AND line != ''))",
        payload="if(status IS NULL, NULL, body)",
    )


def header_name(line: Sql) -> Sql:
    """Extract the lowercase header name from a header line."""
    return f"lower(trim(substring_index({line}, ':', 1)))"


def header_value(lines: Sql, name: str) -> Sql:
    """Extract the value of the first header called ``name``, or null if it is missing or empty."""
    return _extract_header_field(rf"concat_ws('\r\n', '', {lines})", name)


def with_canonical_url(df: DataFrame, url: str, output_col: str) -> DataFrame:
    """Add a column with the canonical form of a URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host. Removes the userinfo, default port, trailing dot of the host, fragment and
    tracking parameters, and sorts the remaining parameters. Percent-encoding and dot segments are normalized
    per RFC 3986, and an empty path becomes a slash.
    """
    url_pattern = literal(
        r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    scheme, host, path, query = (
        f"regexp_extract(rtrim({url}), {url_pattern}, {group})" for group in range(1, 5)
    )
    host = f"regexp_replace({host}, '[.](?=:|$)|:$', '')"
    default_port = literal(r"^(?:(http://.*):80|(https://.*):443)$")
    origin = f"nullif(regexp_replace(lower({scheme} || '://' || {host}), {default_port}, '$1$2'), '://')"
    tracking_pattern = literal(f"(?i)^({'|'.join(TRACKING_PARAMETERS)})(=|$)")
    query_params = f"filter(split({_normalize_percent_encoding(query)}, '&'), each -> each != '' AND NOT each RLIKE {tracking_pattern})"
    query = (
        f"regexp_replace(array_join(sort_array({query_params}), '&'), '^(?=.)', '?')"
    )
    return df.withColumn(
        output_col,
        F.expr(
            f"{origin} || {_remove_dot_segments(_normalize_percent_encoding(path))} || {query}"
        ),
    )


def _normalize_percent_encoding(component: Sql) -> Sql:
    """Decode percent-encoded unreserved characters in a URL component and uppercase the remaining escapes."""
    normalized_escape = f"""CASE
        WHEN piece RLIKE {literal(f"(?i)^{_UNRESERVED_ESCAPE}")} THEN string(unhex(substring(piece, 2, 2)))
        WHEN piece RLIKE {literal(f"(?i)^{_PERCENT_ESCAPE}")} THEN upper(left(piece, 3))
        ELSE left(piece, 3)
    END"""
    return f"array_join(transform(split({component}, '(?=%)'), piece -> {normalized_escape} || substring(piece, 4)), '')"


def _remove_dot_segments(path: Sql) -> Sql:
    """Resolve "." and ".." in an absolute path, stopping at the root. A final dot segment leaves a trailing slash."""
    segments = f"split(substring(regexp_replace({path}, '/[.][.]?$', '$0/'), 2), '/')"
    merge_expr = """CASE segment
        WHEN '.' THEN walked WHEN '..' THEN regexp_replace(walked, '/[^/]*+$', '') ELSE walked || '/' || segment
    END"""
    return f"aggregate({segments}, '', (walked, segment) -> {merge_expr})"


def _split_header_block(message: Sql, header_col: str, body_col: str) -> list[Sql]:
    """Split binary data at its first blank line. The string cast does not validate UTF-8, and offsets are in bytes."""
    header_text = rf"substring_index(substring_index(string({message}), '\n\r\n', 1) || '\n\n', '\n\n', 1)"
    body_start = f"octet_length({header_text}) + if(substring({message}, octet_length({header_text}) + 2, 1) = X'0A', 3, 4)"
    return [
        f"make_valid_utf8({header_text}) AS {header_col}",
        f"substring({message}, {body_start}) AS {body_col}",
    ]


def _extract_header_field(header_block: Sql, name: str) -> Sql:
    pattern = literal(rf"(?i)\n{name}:(?:[ \t]|\r\n(?=[ \t]))*+([^\r\n]*)")
    return f"nullif(trim(regexp_extract({header_block}, {pattern})), '')"


def _iter_record_batches(file_path: str, content: bytes) -> Iterator[list[bytes]]:
    """Yield a file's records in size-bounded batches."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    batch, batch_bytes, header = [], 0, b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"{file_path} holds something that is no WARC record")
            batch.append(header + line + stream.read(int(length_match[1])))
            batch_bytes = batch_bytes + len(batch[-1])
            header = b""
            if batch_bytes >= CHUNK_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if header:
        raise ValueError(f"{file_path} ends within the header of a record")
    if batch:
        yield batch
