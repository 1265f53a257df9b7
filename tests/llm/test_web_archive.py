"""Web archives: pages made up for the tests are written, found and read back."""

import gzip
import hashlib

from pyspark.sql import functions as F

from citeloom.llm import web_archive

PAGES = "page_id bigint, url string, html string, key string, digest int"  # the last two clash with names used inside


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES)


def test_url_keys(spark):
    urls = ["https://www.Example.org/A?b=c.d", "http://example.org", None, "a.b/c", "ftp://x.y:8/z#q"]
    keys = spark.createDataFrame([(u,) for u in urls], "url string").select(web_archive.url_key(F.col("url")))
    assert [r[0] for r in keys.collect()] == ["org,example,www)/A?b=c.d", "org,example)", ")", "b,a)/c", "y:8,x)/z#q"]


def test_round_trip(spark, tmp_dir):
    long, other = "é" * 600, "<p>" + "x y " * 50_000
    rows = [(k, f"http://site{k % 7}.example.org/p/{k % 50}", f"page {k}") for k in range(300)]
    rows += [(1000 + k, "http://same.example.org/", long) for k in range(40)]
    rows += [(2000, None, None), (2001, "http://a b\n.org/\r\n\r\n", other), (None, "http://null.example.org", long), (2002, "x", "short"), (2003, "x", "short")]
    pages = pages_of(spark, rows)
    captures = web_archive.write_archives(pages.repartition(3), f"{tmp_dir}/records", file_bytes=20_000)
    parts = web_archive.write_index(captures, f"{tmp_dir}/index", block_rows=7)
    found = {r.id: r for r in web_archive.read_records(web_archive.find_captures(parts, pages.union(pages), id_col="page_id")).collect()}
    assert len(found) == len(rows) == captures.count()
    for page_id, url, html in rows:
        r, payload = found["" if page_id is None else str(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        shared = html == long and page_id != 1039
        assert (r.record_type, r.refers_to) == (("revisit", "1039") if shared else ("response", None))
        assert r.payload == (None if shared else html or "")
    # By URL alone all captures come back, also those that fill many blocks.
    asked = pages.where("url = 'http://same.example.org/' or url = 'http://site3.example.org/p/3'")
    ids = [r.id for r in web_archive.find_captures(parts, asked).collect()]
    assert sorted(ids) == sorted(str(i) for i, url, _ in rows if url in ("http://same.example.org/", "http://site3.example.org/p/3"))
    assert web_archive.find_captures(parts, pages_of(spark, [(1, "http://nowhere.example.org", "")])).count() == 0
    # Every file is one series of compressed records, as other tools read it.
    files = [r.file for r in captures.select("file").distinct().collect()]
    assert len(files) > 3 and gzip.open(files[0]).read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark, tmp_dir):
    pages = pages_of(spark, [])
    parts = web_archive.write_index(web_archive.write_archives(pages, f"{tmp_dir}/records"), f"{tmp_dir}/index")
    assert parts == [] and web_archive.read_records(web_archive.find_captures(parts, pages)).count() == 0
