"""Tests for WARC archives and their capture index. The pages are synthetic."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from jsonquay.llm.capture_index import build_archive
from jsonquay.llm.queries import archived_pages
from jsonquay.llm.warc import url_key
from tests.helpers import row_multiset, to_local_path
from tests.llm.corpora import create_test_df, read_sample_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARCHIVE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)
ROWS = [
    *(
        (n, f"https://h{n % 7}.example.org/{n}", f"<p>{n % 150}</p>")
        for n in range(200)
    ),
    *((n, "http://hot.example.com/", "same é") for n in range(200, 300)),
    (300, None, None),
    (301, "", ""),
    (
        302,
        "http://a.example/x y\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (303, "http://a.example/" + "long" * 2000, "big " * 2_000_000),
    (304, "http://a.example/twice", "twice"),
    (304, "http://a.example/twice", "twice"),
    (None, "not a url", "twice"),
]


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference


def lookup_page_ids(spark, archive, urls, prefix=False):
    records_df = archive.records(
        create_test_df(spark, [(url,) for url in urls], "url string"), prefix
    )
    return sorted(row.page_id for row in records_df.collect())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("archive"))
    return build_archive(
        create_test_df(spark, ROWS, PAGES_SCHEMA),
        location,
        ARCHIVE_TIMESTAMP,
        block_lines=6,
    )


def test_url_key_reverses_host_and_canonicalizes_url():
    url = "HTTPS://me@www.Docs.example.org:443/A?y=2&x=1#z"
    assert url_key(url) == "org,example,docs)/a?x=1&y=2"
    assert url_key("http://example.org:8080") == "org,example:8080)/"


def test_sample_pages_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_table(sample_dir, "pages")]
    assert row_multiset(archived_pages(spark, sample_dir)) == row_multiset(
        expected_records(rows)
    )


def test_edge_case_pages_round_trip(spark, archive):
    records = archive.records(create_test_df(spark, ROWS, PAGES_SCHEMA)).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert row_multiset(
        [row[name] for name in columns] for row in records
    ) == row_multiset(expected_records(ROWS))
    payloads_by_digest = {
        row.payload_digest: row.payload for row in records if row.payload is not None
    }
    restored = (
        (row.page_id, bytes(payloads_by_digest[row.payload_digest]).decode())
        for row in records
    )
    assert row_multiset(restored) == row_multiset(
        (page_id, html or "") for page_id, _, html in ROWS
    )


def test_warc_files_can_be_read_sequentially(archive):
    record_types = []
    for path in to_local_path(archive.location).glob("records/*.warc.gz"):
        with gzip.open(path) as file:
            while file.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.strip().split(b": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                assert file.read(int(headers[b"Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                record_types.append(headers[b"WARC-Type"])
    assert len(record_types) - record_types.count(b"warcinfo") == len(ROWS)


def test_lookups_by_url_and_by_prefix(spark, archive):
    urls = [
        "http://www.hot.example.com",
        "http://hot.example.com/",
        "http://h1.example.org/1",
    ]
    assert lookup_page_ids(spark, archive, [*urls, "http://no.example/", "zz"]) == [
        1,
        *range(200, 300),
    ]
    assert lookup_page_ids(
        spark, archive, ["http://h3.example.org/"], prefix=True
    ) == list(range(3, 200, 7))


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    rows = [(n, f"http://a.example/{n:03}", str(n)) for n in range(400)]
    small_archive = build_archive(
        create_test_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        ARCHIVE_TIMESTAMP,
        block_lines=2,
    )
    index_path = next(
        path for path in tmp_path.glob("index/*.idx") if "/000 " in path.read_text()
    )
    # Deliberately corrupt the first index block.
    with open(index_path.with_suffix(".cdxj.gz"), "r+b") as file:
        file.write(b"broken")
    assert lookup_page_ids(spark, small_archive, ["http://a.example/003"]) == [3]
    with pytest.raises(PythonException):
        lookup_page_ids(spark, small_archive, ["http://a.example/001"])


def test_empty_archive_returns_no_records(spark, tmp_path):
    empty_archive = build_archive(
        create_test_df(spark, [], PAGES_SCHEMA), str(tmp_path), ARCHIVE_TIMESTAMP
    )
    assert lookup_page_ids(spark, empty_archive, ["http://a.example/"]) == []
