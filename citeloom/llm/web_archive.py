"""Web archives: pages written as WARC files, found again by URL through a two-level index.

Every Spark task writes the pages of its partition to archive files of its own, one
compressed record after the other.  A page whose payload is that of another one is
written as a revisit without it.

The index lists all captures by their URL with the host reversed, so that a site's
pages stand together.  Each task writes a range of that list as compressed blocks,
and a directory with the first entry of every block.  A search halves its way through
the directory, reads the one block that can hold the URL, halves its way through
that, and then reads the record's bytes from the archive.

Files are reached by URI with ``pyarrow.fs``: a shared folder, HDFS or an object store.
A task that runs again writes new files; only those of the attempt that Spark accepts
are listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.tables import mapped_rows, small_side, stored, table
from citeloom.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:capture:"

CAPTURES = "key string, id string, file string, offset bigint, length bigint"
INDEX_PARTS = "file string, last_key string, last_id string, directory_bytes bigint"
RECORDS = "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload string"


def url_key(url: Column) -> Column:
    """A URL with its host reversed and no scheme: ``org,example,www)/page``."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


# Records

def record_bytes(page_id: str, url: str | None, html: str | None, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (html or "").encode() if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{quote(page_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{quote(refers_to, safe='')}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value for name, value in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> tuple:
    """The ``RECORDS`` fields of a compressed record; fails if its payload doesn't match its digest."""
    head, rest = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["content-length"])].split(b"\r\n\r\n", 1)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    size = int(_fields(http)["content-length"])
    name = lambda field: unquote(fields[field][1:-1].removeprefix(_ID)) if field in fields else None
    response = fields["warc-type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    return (name("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], name("warc-refers-to"), size, digest,
            payload.decode() if response else None)


# Files

def _opened(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def _new_file(folder: str, ending: str, part: int = 0):
    """(URI, stream) of a file that no other attempt of any task writes."""
    task = TaskContext.get()
    uri = f"{folder}/{task.partitionId():05d}-{part:03d}-{task.taskAttemptId()}{ending}"
    files, path = _opened(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, files.open_output_stream(path, compression=None)


def _read(uri: str, offset: int, length: int) -> bytes:
    files, path = _opened(uri)
    with files.open_input_file(path) as file:
        return file.read_at(length, offset)


# Writing

def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_shared: int = 1_000, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 30,
) -> DataFrame:
    """Writes ``pages`` as archive files below ``folder``; returns where each capture lies.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the
    largest id is stored and the others revisit it.  A null payload is an empty one.
    A null id is written as an empty name and never referred to while another id has
    the payload; rows that repeat that largest id are all stored.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    read = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"),
    )
    # Only digests and sizes are grouped.
    shared = read.where(F.col("size") >= least_shared).groupBy("digest").agg(F.max("id").alias("stored_id"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1 and stored_id is not null").select("digest", "stored_id"), "shared-payloads")
    revisit = F.col("stored_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored_id"))
    marked = read.join(small_side(shared), "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", F.when(~revisit, F.col("html")).alias("html"), "digest", "size",
        F.when(revisit, F.col("stored_id").cast("string")).alias("refers_to"), url_key(F.col("url")).alias("key"),
    )

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        file, offset, part = None, 0, 0
        try:
            for page_id, url, text, digest, size, refers_to, key in rows:
                if file is None or offset >= file_bytes:
                    if file is not None:
                        file.close()
                    uri, file = _new_file(folder, ".warc.gz", part)
                    offset, part = 0, part + 1
                data = record_bytes(page_id, url, text, digest, size, refers_to, date)
                file.write(data)
                yield key, page_id, uri, offset, len(data)
                offset += len(data)
        finally:
            if file is not None:
                file.close()

    return stored(mapped_rows(marked, write, CAPTURES), "captures")


# Index

class IndexPart(NamedTuple):
    """One file of index blocks with the directory at its end, and its last entry."""

    file: str
    last_key: str
    last_id: str
    directory_bytes: int


def write_index(captures: DataFrame, folder: str, block_rows: int = 3_000) -> list[IndexPart]:
    """Writes the index of ``captures`` below ``folder``.

    Only one row for each task that wrote a part comes back.
    """
    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id", "file", "offset")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        file, directory, block, offset, entry = None, [], [], 0, None

        def put(entries: list) -> int:
            return file.write(gzip.compress("\n".join(map(json.dumps, entries)).encode(), 6, mtime=0))

        for entry in rows:
            if file is None:
                uri, file = _new_file(folder, ".index.gz")
            block.append(entry)
            if len(block) == block_rows:
                length = put(block)
                directory.append((*block[0][:2], offset, length))
                offset, block = offset + length, []
        if file is None:
            return
        if block:
            length = put(block)
            directory.append((*block[0][:2], offset, length))
        length = put(directory)
        file.close()
        yield uri, entry[0], entry[1], length

    parts = stored(mapped_rows(ordered.select("key", "id", "file", "offset", "length"), write, INDEX_PARTS), "index-parts")
    return [IndexPart(*row) for row in sorted(parts.collect(), key=lambda row: (row.last_key, row.last_id))]


def _entries(data: bytes) -> list[list]:
    return [json.loads(line) for line in gzip.decompress(data).decode().split("\n")]


@lru_cache(maxsize=4)
def _directory(file: str, length: int) -> list[list]:
    files, path = _opened(file)
    return _entries(_read(file, files.get_file_info(path).size - length, length))


@lru_cache(maxsize=8)
def _block(file: str, offset: int, length: int) -> list[list]:
    return _entries(_read(file, offset, length))


def search(parts: list[IndexPart], wanted: list[str]) -> Iterator[list]:
    """Index entries that start with ``wanted``: a key, or a key and an id."""
    ends = [[part.last_key, part.last_id][:len(wanted)] for part in parts]
    for part in parts[bisect_left(ends, wanted):]:
        directory = _directory(part.file, part.directory_bytes)
        for _, _, offset, length in directory[max(0, bisect_left(directory, wanted) - 1):]:
            block = _block(part.file, offset, length)
            for k in range(bisect_left(block, wanted), len(block)):
                if block[k][:len(wanted)] != wanted:
                    return
                yield block[k]


def find_captures(parts: list[IndexPart], requests: DataFrame, url_col: str = "url", id_col: str | None = None) -> DataFrame:
    """Where the captures of the requested URLs lie, or only those with the requested ids.

    Requests are sorted first, so neighbours use the same block.  One that is made
    twice is answered once.
    """
    columns = [url_key(F.col(url_col)).alias("key")]
    if id_col:
        columns.append(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"))
    wanted = requests.select(*columns)

    def find(rows: Iterator[tuple]) -> Iterator[tuple]:
        last = None
        for row in rows:
            if row != last:
                yield from map(tuple, search(parts, list(row)))
            last = row

    ordered = wanted.repartitionByRange(*wanted.columns).sortWithinPartitions(*wanted.columns)
    return mapped_rows(ordered, find, CAPTURES)


# Reading

def read_records(captures: DataFrame, payload: bool = True, read_bytes: int = 8 << 20, task_bytes: int = 64 << 20) -> DataFrame:
    """The records at the given places, read file by file in stretches of up to ``read_bytes``.

    The places take little room, so the tasks are dealt by the bytes they will read.

    Without ``payload`` the records are read and checked all the same, but the texts
    stay behind.  Revisits have the size and digest of the payload they refer to.
    """
    tasks = -(-(captures.agg(F.sum("length")).first()[0] or 1) // task_bytes)
    ordered = captures.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").select("file", "offset", "length")

    def records(stretch: list[tuple]) -> Iterator[tuple]:
        if stretch:
            start = stretch[0][1]
            data = _read(stretch[0][0], start, stretch[-1][1] + stretch[-1][2] - start)
            for _, offset, length in stretch:
                found = parse_record(data[offset - start:offset - start + length])
                yield found if payload else (*found[:-1], None)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        stretch: list[tuple] = []
        for row in rows:
            file, offset, length = row
            if stretch and (file != stretch[-1][0] or offset != stretch[-1][1] + stretch[-1][2] or offset + length - stretch[0][1] > read_bytes):
                yield from records(stretch)
                stretch = []
            stretch.append(row)
        yield from records(stretch)

    return mapped_rows(ordered, read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives, looked up by URL and read back: (page_id, payload_bytes, payload_digest, record_type, refers_to)."""
    pages = table(spark, data_dir, "pages")
    folder = scratch_path(spark, "web-archive")
    parts = write_index(write_archives(pages, f"{folder}/records"), f"{folder}/index")
    found = stored(find_captures(parts, pages, id_col="page_id"), "found-captures")
    number = lambda name: F.nullif(F.col(name), F.lit("")).cast(pages.schema["page_id"].dataType)
    return read_records(found, payload=False).select(
        number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"),
    )
