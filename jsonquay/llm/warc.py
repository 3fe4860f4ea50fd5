"""Write web pages as WARC 1.1 archives, and read individual records back by byte range.

Each record is a separate gzip member. Payloads are deduplicated: duplicate pages are written as
revisit records. Each task attempt writes to new filenames, and only the filenames that Spark
commits are referenced, so a lost executor leaves at most some orphaned files.
"""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonquay.functions.sql import aliased_columns
from jsonquay.llm.tasks import as_text, map_partitions
from jsonquay.scratch import materialize
from jsonquay.session import get_parallelism
from jsonquay.storage import Folder, open_task_filesystem

CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "timestamp": pa.string(),
        "digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?]*)?(?:\?(.*))?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_MAX_KEY_LENGTH = 1024

# Records that start in the same file extent of this size are read by one task.
_EXTENT_BYTES = 256 << 10


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII. A missing URL is ``about:blank``."""
    return quote(url or "about:blank", safe=punctuation)


def url_key(url: str | None) -> str:
    """The form in which a site's URLs sort together, such as ``org,example,docs)/a?x=1&y=2``.

    Case, scheme, user, ``www``, default port, fragment and the order of arguments are ignored.
    The rest of a very long key is replaced by its hash.
    """
    key = target_uri(url).lower().partition("#")[0]
    if url_match := _URL.fullmatch(key):
        scheme, host, port, path, query = url_match.groups("")
        key = ",".join(reversed(host.removeprefix("www.").split(".")))
        if port not in ("", _DEFAULT_PORTS.get(scheme)):
            key += f":{port}"
        key += f"){path or '/'}" + (
            f"?{'&'.join(sorted(query.split('&')))}" if query else ""
        )
    if len(key) > _MAX_KEY_LENGTH:
        key = f"{key[:_MAX_KEY_LENGTH]}#{payload_digest(key.encode())}"
    return key


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return b32encode(sha1(payload).digest()).decode()


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    target_file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row and return ``CAPTURE_SCHEMA`` rows.

    Among pages with identical payloads, the one with the lowest ``page_id`` (NULLs last, ties
    broken by lowest URL) is the response record and the others are revisit records. Exact
    duplicate rows produce identical records. NULL html is written as an empty payload, and
    empty input writes no files.
    """
    folder = Folder(pages.sparkSession, location)
    folder.create()
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        as_text("url").alias("url"),
        as_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_page_expr = "min(struct(page_id IS NULL AS unnamed, page_id, url))"
    payload_groups = hashed_pages.groupBy("content").agg(
        *aliased_columns(first=first_page_expr, copies="count(*)")
    )
    originals = materialize(payload_groups.filter("copies > 1").drop("copies"))
    target = folder.location
    captured_at_utc = captured_at.astimezone(UTC)
    return materialize(
        map_partitions(
            hashed_pages.join(originals, "content", "left").drop("content"),
            lambda partition: _write_files(
                partition, target, captured_at_utc, target_file_bytes, compression_level
            ),
            CAPTURE_SCHEMA,
        )
    )


def read_records(captures: DataFrame, location: str) -> DataFrame:
    """Read each (``filename``, ``offset``, ``length``) byte range as a ``RECORD_SCHEMA`` row.

    Size and digest describe the full payload, even for revisit records, whose payload is NULL.
    A corrupt record or a payload digest mismatch fails the job.
    """
    spark = captures.sparkSession
    source = Folder(spark, location).location

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, root = open_task_filesystem(source)
        for filename, file_captures in groupby(rows, itemgetter("filename")):
            with filesystem.open_input_file(f"{root}/{filename}") as file:
                for capture in file_captures:
                    yield _parse_record(
                        gunzip(file.read_at(capture["length"], capture["offset"]))
                    )

    return (
        captures.select("filename", "offset", "length")
        .repartition(
            get_parallelism(spark), "filename", F.expr(f"offset DIV {_EXTENT_BYTES}")
        )
        .sortWithinPartitions("filename", "offset")
        .transform(map_partitions, read_partition, RECORD_SCHEMA)
    )


def gzip_member(content: bytes, level: int = 6) -> bytes:
    """Compress the content into an independently readable gzip member."""
    return zlib.compress(content, level, wbits=31)


def gunzip(member: bytes) -> bytes:
    """Decompress a gzip member and verify its checksum."""
    return zlib.decompress(member, wbits=31)


def _write_files(
    pages: Iterator[dict],
    location: str,
    captured_at: datetime,
    target_file_bytes: int,
    compression_level: int,
) -> Iterator[dict]:
    filesystem, root = open_task_filesystem(location)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    for first_page in pages:
        filename = f"{timestamp}-{uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(f"{root}/{filename}", None, 1 << 20) as file:
            offset = file.write(gzip_member(_build_file_header(filename, date)))
            for page in chain([first_page], pages):
                digest = payload_digest(page["payload"])
                length = file.write(
                    gzip_member(
                        _build_page_record(page, digest, date), compression_level
                    )
                )
                values = (
                    url_key(page["url"]),
                    timestamp,
                    digest,
                    filename,
                    offset,
                    length,
                )
                yield dict(zip(CAPTURE_SCHEMA.names, values))
                offset += length
                if offset >= target_file_bytes:
                    break


def _build_file_header(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, filename).urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: jsonquay\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, digest: str, date: str) -> bytes:
    def build_record_id(row: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((row['page_id'], row['url'], digest, date))).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    )
    original = page["first"] or page
    if (original["page_id"], original["url"]) == (page["page_id"], page["url"]):
        return _serialize_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _parse_record(record: bytes) -> dict:
    header, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http_headers, _, payload = block[: int(fields["Content-Length"])].partition(
        b"\r\n\r\n"
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
