"""Test that pages round-trip exactly through WARC archives. All pages and URLs are synthetic."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.builders import make_df, sorted_rows, rows_of
from tests.llm.corpus import with_conflicting_columns
from topupwatch.llm.warc import index
from topupwatch.llm.warc.archive import write_archive
from topupwatch.llm.warc.records import build_page_record, parse_record
from topupwatch.llm.warc.urls import surt_key, target_uri

CRAWL_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)
LONG_URL = f"https://example.org/{'a' * 300}"
PAGES = [
    *[
        (n, f"https://s{n % 7}.example.com/{n}", f"<p>é {n % 90}</p>")
        for n in range(100)
    ],
    *[(n, "http://example.net/hot", "<p>same</p>") for n in range(100, 300)],
    *[(n, f"{LONG_URL}{n}", str(n)) for n in range(300, 320)],
    (400, None, None),
    (401, "", ""),
    (
        402,
        "http://example.com/a b\r\nWARC-Type: x\N{LINE SEPARATOR}",
        "\r\n\r\nWARC/1.1\r\n\r\n\0",
    ),
    (403, "not a url", "x" * 3_000_000),
    *[(404, "http://example.com/twice", "twice")] * 2,
    (None, "http://example.com/anonymous", "twice"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    ).repartition(3)


def list_record_files(archive):
    return list(Path(archive.folder.removeprefix("file://"), "records").iterdir())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_uri = f"file://{tmp_path_factory.mktemp('archive')}/march crawl"
    return write_archive(
        make_pages_df(spark, PAGES),
        archive_uri,
        CRAWL_TIME,
        file_bytes=10_000,
        block_lines=8,
    )


def test_all_pages_round_trip(spark, archive):
    expected = sorted_rows(
        (page_id, target_uri(url), html or "") for page_id, url, html in PAGES
    )
    assert rows_of(archive.pages(make_pages_df(spark, PAGES))) == expected


def test_duplicate_payloads_are_revisit_records_referring_to_max_page_id(
    spark, archive
):
    response_ids = {html or "": page_id for page_id, _, html in sorted_rows(PAGES)}
    expected = []
    for page_id, _, html in PAGES:
        response_id = response_ids[html or ""]
        payload_bytes = len((html or "").encode())
        expected.append(
            (
                page_id,
                payload_bytes,
                *(
                    ("response", None)
                    if response_id == page_id
                    else ("revisit", response_id)
                ),
            )
        )
    records = archive.records(archive.captures(make_pages_df(spark, PAGES)))
    assert rows_of(
        records.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == sorted_rows(expected)


def test_files_can_be_read_sequentially_without_index(archive):
    type_counts = Counter()
    files = list_record_files(archive)
    for file in files:
        content = gzip.decompress(file.read_bytes())
        while content:
            header, _, content = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and content[length : length + 4] == b"\r\n\r\n"
            )
            type_counts[re.search(rb"\nWARC-Type: (\w+)", header)[1]] += 1
            content = content[length + 4 :]
    assert type_counts[b"warcinfo"] == len(files) > 3 and type_counts[
        b"response"
    ] + type_counts[b"revisit"] == len(PAGES)


def test_lookups_by_url_and_by_domain(spark, archive):
    urls = [
        "HTTP://www.S3.example.com:80/10#top",
        f"{LONG_URL}305",
        "https://s3.example.com/1",
        "http://zz.zz/",
        "0",
    ]
    assert rows_of(
        archive.captures(make_df(spark, zip(urls), "url string")).select("page_id")
    ) == [(10,), (305,)]
    subdomain_captures = archive.captures_under(
        make_df(spark, [("com,example,",)], "key string")
    )
    assert rows_of(subdomain_captures.select("page_id")) == list(zip(range(100)))


def test_lookup_reads_one_directory_and_one_block(spark, archive, monkeypatch):
    shard = min(
        map(tuple, spark.read.parquet(f"{archive.folder}/index/manifest").collect())
    )
    reads, original_read = [], index.read_members
    monkeypatch.setattr(
        index,
        "read_members",
        lambda folder, locations: reads.extend(locations)
        or original_read(folder, locations),
    )
    shards_uri = index.resolve_arrow_uri(spark, f"{archive.folder}/index/shards")
    assert (
        len(
            list(
                index._read_matching_lines(
                    shards_uri, shard, ["com,example,s1)/8"], False
                )
            )
        )
        == 1
    )
    assert [name.partition(".")[2] for name, _, _ in reads] == [
        "directory.json.gz",
        "cdxj.gz",
    ]


def test_write_uses_deterministic_file_names_and_never_overwrites(
    spark, archive, tmp_path
):
    second_archive = write_archive(
        make_pages_df(spark, PAGES), str(tmp_path), CRAWL_TIME, file_bytes=10_000
    )
    file_names = [
        {file.name for file in list_record_files(warc_archive)}
        for warc_archive in (archive, second_archive)
    ]
    assert file_names[0] == file_names[1]
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), archive.folder)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_pages_df(
        spark, [(n, "http://example.com/", "ab" if n < 2 else "abc") for n in range(4)]
    )
    captures = write_archive(pages, str(tmp_path), min_revisit_bytes=3).captures(pages)
    assert rows_of(captures.where("record_type = 'revisit'").select("page_id")) == [
        (2,)
    ]


def test_empty_archive_returns_no_pages(spark, tmp_path):
    assert (
        rows_of(
            write_archive(make_pages_df(spark, []), str(tmp_path)).pages(
                make_pages_df(spark, PAGES[:3])
            )
        )
        == []
    )


def test_parse_record_rejects_corrupted_payload():
    record = build_page_record(
        {
            "page_id": 1,
            "url": "http://example.com/",
            "payload": b"right",
            "original": None,
        },
        "2024",
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"right", b"wrong"))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://user@www.Example.com:443/A?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.com.:8080", "com,example,blog:8080)/"),
        ("http://192.0.2.1/", "192.0.2.1)/"),
        ("http://[2001:db8::1]:81/x", "[2001:db8::1]:81)/x"),
        (None, "about:blank"),
    ],
)
def test_surt_key_canonicalises_urls(url, key):
    assert surt_key(url) == key
