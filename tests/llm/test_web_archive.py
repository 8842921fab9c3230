import base64
import gzip
import hashlib
import random

import pytest

from dossier.llm import web_archive

# Invented pages: copies, null and empty payloads, odd addresses, and bytes that look like a record.
PAGES = [
    (1, "http://a.example/1", "<p>one</p>"),
    (2, "http://a.example/2 \r\nWARC-Type: x", "<p>one</p>"),
    (3, None, None),
    (4, "http://é.example/", ""),
    (5, "http://a.example/5", "\x1f\x8b\x08 WARC/1.1\r\n\r\nWARC/1.1" * 50),
    (6, "http://a.example/6", "<p>one</p>"),
    (7, "http://a.example/7", "".join(chr(random.Random(1).randrange(32, 9000)) for _ in range(9000)) * 9),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, payload string")


def described(rows):
    return {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in rows}


def expected(pages):
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    result = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = last[html or ""] == page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        result[page_id] = (len(payload), digest, "response" if first else "revisit", None if first else last[html or ""])
    return result


@pytest.mark.parametrize("range_bytes", [7, 300, 1 << 24])
def test_round_trip_in_ranges_of_any_size(spark, pages, scratch, range_bytes):
    files = web_archive.write_archives(pages, f"file://{scratch}/warc")
    rows = web_archive.read_archives(files, range_bytes).collect()
    assert len(rows) == len(PAGES)
    assert described(rows) == expected(PAGES)
    html = {page[0]: (page[2] or "").encode() for page in PAGES}
    assert all(bytes(row.payload) == html[row.page_id] for row in rows if row.record_type == "response")
    assert {row.page_id: row.url for row in rows}[4] == "http://é.example/"


def test_files_are_plain_concatenated_gzip(spark, pages, scratch):
    files = web_archive.write_archives(pages, f"file://{scratch}/warc").collect()
    text = b"".join(gzip.open(row.path.removeprefix("file://")).read() for row in files)
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)


def test_corpus_pages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html").collect()
    assert described(web_archive.page_records(spark, root).collect()) == expected(pages)


def test_empty_table(spark, pages, scratch):
    files = web_archive.write_archives(pages.limit(0), f"file://{scratch}/warc")
    assert web_archive.read_archives(files).collect() == []
