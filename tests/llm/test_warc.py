from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from chainmart.llm.warc import read_archives, write_archives

LONG = "<p>é</p>\r\n\r\n" * 200
ROWS = [(1, "http://a", LONG), (2, "http://b", LONG), (9, "http://c\nX: y", LONG), (3, None, None), (4, "", ""), (5, "u", "x" * 999), (6, "u", "x" * 999), (7, "u", "y" * 1000), (7, "u", "y" * 1000)]
ROWS += [(100 + i, f"u{i}", f"page {i} " * (i * 7)) for i in range(120)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(4)


def expected():
    out = []
    for page, _, html in ROWS:
        data = (html or "").encode()
        last = max(p for p, _, h in ROWS if (h or "") == (html or ""))
        refers = last if len(data) >= 1000 and last != page else None
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    return sorted(out, key=str)


def test_archives_give_back_every_page(spark, pages, tmp_path):
    manifest = write_archives(pages, f"file://{tmp_path}/w", file_bytes=3000, date="2024-01-01T00:00:00Z")
    assert manifest.count() > 4 and manifest.agg(F.sum("records")).first()[0] == len(ROWS)
    back = read_archives(spark, f"file://{tmp_path}/w").collect()
    assert sorted((tuple(r)[:1] + tuple(r)[3:] for r in back), key=str) == expected()
    html = {p: h or "" for p, _, h in ROWS}
    assert all(r.payload == html[r.page_id] for r in back if r.record_type == "response")
    files = sorted(os.listdir(tmp_path / "w/archives"))
    assert not [f for f in files if f.startswith(".") and not f.endswith(".crc")]
    whole = gzip.decompress((tmp_path / "w/archives" / files[0]).read_bytes())
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")


def test_writing_again_gives_the_same_bytes(pages, tmp_path):
    sums = [
        sorted(map(tuple, write_archives(pages, f"{tmp_path}/{x}", 3000, "2024-01-01T00:00:00Z").collect()))
        for x in ("a", "b")
    ]
    assert sums[0] == sums[1]


def test_empty_table(spark, pages, tmp_path):
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
