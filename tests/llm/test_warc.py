"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from lorelake.errors import GateError
from lorelake.llm.capture_index import IndexReader, read_shards
from lorelake.llm.columns import url_key
from lorelake.llm.members import MemberReader
from lorelake.llm.warc import write_archive
from lorelake.llm.warc_records import parse_record
from tests.helpers import rows, values
from tests.llm.corpus import create_df, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
DUPLICATE_HTML = "é" * 50
RECORDS = [
    *[
        (
            n,
            f"https://site{n % 7}.example.org/{n}",
            DUPLICATE_HTML if n % 3 == 0 else prose(n, 30),
        )
        for n in range(100, 400)
    ],
    *[(n, "http://hot.example.com/", prose(n, 5)) for n in range(400, 500)],
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://a.test/x y\r\nWARC-Type: z", DUPLICATE_HTML),
        (None, "no id", DUPLICATE_HTML),
    ],
    *[(4, "http://example.com", "x" * 99), (5, "http://example.community", "x" * 99)],
    *[
        (6, "http://b.test/\t😀", "\r\n\r\nWARC/1.1\r\n\r\n" + prose(1, 400_000)),
        *[(7, "http://c.test", "y" * 100)] * 2,
    ],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, RECORDS)
    ).repartition(3)
    root = tmp_path_factory.mktemp("web archive")
    return write_archive(
        pages_df,
        str(root),
        datetime(2025, 3, 1, tzinfo=UTC),
        file_bytes=20_000,
        block_lines=8,
    )


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "HTTPS://me@WWW.Blog.Example.com:443/A?b=2&a=1#top": "com,example,blog)/a?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "no url": "",
        None: "",
    }
    assert (
        dict(rows(create_df(spark, "url string", zip(expected)), "url", url_key("url")))
        == expected
    )


def test_all_pages_round_trip(spark, archive):
    def build_expected_row(page_id, url, html):
        refers_to = 3 if html == DUPLICATE_HTML and page_id not in (3, None) else None
        return (
            page_id,
            url,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )

    all_rows = rows(archive.read_all())
    assert all_rows == sorted(
        (build_expected_row(*record) for record in RECORDS), key=lambda row: row[0] or 0
    )
    assert (
        rows(
            archive.read_pages(
                create_df(spark, PAGES_SCHEMA, [*RECORDS, (999, "http://c.test", None)])
            )
        )
        == all_rows
    )


def test_looks_up_captures_by_url_and_domain(spark, archive):
    urls = ["https://www.HOT.example.com#x", "http://site4.example.org/102", "http://z"]
    urls = create_df(spark, "url string", zip(urls))
    assert values(archive.read_urls(urls), "page_id") == [102, *range(400, 500)]
    domains = create_df(spark, "domain string", zip(["example.com", None]))
    assert values(archive.read_domains(domains), "page_id") == [4, *range(400, 500)]


def test_index_lookup_reads_one_directory_and_one_block(spark, archive):
    class CountingMemberReader(MemberReader):
        reads = 0

        def read(self, location):
            self.reads += 1
            return super().read(location)

    shards = read_shards(spark, archive.root)
    with CountingMemberReader(Path(archive.root).as_uri()) as member_reader:
        (entry,) = IndexReader(member_reader, shards).find("org,example,site4)/200 200")
    assert (
        entry["url"] == "https://site4.example.org/200"
        and member_reader.reads == 2
        and len(shards) > 2
    )


def test_output_files_are_standard_gzipped_warc(archive):
    files = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive.root, "warc").glob("*.warc.gz")
    ]
    records = []
    for data in files:
        while data:
            end = (
                data.index(b"\r\n\r\n")
                + 8
                + int(re.search(rb"Content-Length: (\d+)", data)[1])
            )
            records.append(parse_record(data[:end]))
            data = data[end:]
    responses = {
        fields["WARC-Record-ID"]: body
        for fields, body in records
        if fields["WARC-Type"] == "response"
    }
    assert len(files) > 3 and len(records) == len(RECORDS) + len(files)
    for fields, body in records:
        assert fields["WARC-Date"] == "2025-03-01T00:00:00Z"
        if fields["WARC-Type"] == "revisit":
            digest = hashlib.sha256(responses[fields["WARC-Refers-To"]]).hexdigest()
            assert body == b"" and fields["WARC-Payload-Digest"] == f"sha256:{digest}"


def test_rejects_truncated_record_and_existing_archive_path(spark, archive):
    with pytest.raises(ValueError, match="not a whole"):
        parse_record(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n")
    with pytest.raises(GateError, match="already"):
        write_archive(create_df(spark, PAGES_SCHEMA, []), archive.root)


def test_ignores_partial_files_from_failed_write(spark, tmp_path, as_if_large):
    for subdir in ("warc", "index"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "torn.gz").write_bytes(b"\x1f\x8b")
    new_archive = write_archive(
        create_df(spark, PAGES_SCHEMA, RECORDS[:300]), str(tmp_path)
    )
    assert values(new_archive.read_all(), "payload") == sorted(
        html.encode() for *_, html in RECORDS[:300]
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        rows(
            write_archive(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)).read_all()
        )
        == []
    )
