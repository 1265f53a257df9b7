"""Benchmark decontamination: find and remove test passages in training texts.

The word windows of the benchmark form a hash set that every executor holds;
training texts stream past it, and each hash hit is verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.tables import stored, table, whole_rows

# In UTF-8 every byte of a non-ASCII character is 0x80 or more, so words can be
# cut from bytes; bytes.lower() changes A-Z alone.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HITS = "array<struct<start:int,end:int>>"
_SCAN_SCHEMA = f"n_words bigint, hits {_HITS}, items array<string>"


def _window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        hashes = (hashes ^ ids[k:k + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes


class WindowIndex:
    """The word windows of some benchmark items, by width and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.vocabulary: dict[bytes, int] = {}
        windows = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = _WORD.findall((text or "").encode().lower())
            ids = tuple(self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words)
            size = min(width, len(ids))
            for k in range(len(ids) - size + 1 if size else 0):
                windows[size][ids[k:k + size]].add(item)
        self.windows = {size: dict(found) for size, found in windows.items()}
        self.hashes = {
            size: np.unique(np.concatenate([_window_hashes(np.array(w, np.uint64), size) for w in found]))
            for size, found in self.windows.items()
        }

    def scan(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, merged word ranges that benchmark windows cover, and their items."""
        words = _WORD.findall((text or "").encode().lower())
        known = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.uint64, len(words))
        ranges, items = [], set()
        for size, hashes in self.hashes.items():
            if len(known) < size:
                continue
            unknown = np.concatenate([[0], np.cumsum(known == 0)])
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            found = _window_hashes(known, size)[starts]
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for start in starts[hashes[at] == found].tolist():
                owners = self.windows[size].get(tuple(known[start:start + size].tolist()))
                if owners:
                    items |= owners
                    ranges.append((start, start + size))
        return len(words), [{"start": a, "end": b} for a, b in merged(ranges)], sorted(i for i in items if i is not None)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(r) for r in items.collect()], width))

    @F.pandas_udf(_SCAN_SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(index.value.scan, texts), columns=["n_words", "hits", "items"])

    return docs.withColumn("found", scan("text"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_chars: int = 2_000_000,
) -> DataFrame:
    """All columns of ``docs`` in ``row``, with what its text shares with the benchmark.

    Adds ``n_words``, ``hits`` (word ranges inside benchmark windows) and
    ``items`` (ids as strings, sorted).  A window is ``width`` words in a row; a
    shorter item is one window.  A benchmark of more than ``block_chars``
    characters is scanned in several blocks, so that what an executor holds
    stays bounded whatever the size of the benchmark.  Null and empty texts have
    no words and no hits; repeated rows and null ids are kept; an empty benchmark
    hits nothing; an item without id marks words but isn't listed.
    """
    rows = whole_rows(docs, text=F.col(text_col))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    if blocks == 1:
        return _scan(rows, items, width).select("row", "text", "found.*")
    rows = stored(rows.withColumn("position", F.monotonically_increasing_id()), "decontamination-texts")
    parts = [
        _scan(rows.select("position", "text"), items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k), width)
        .select("position", "found.*")
        for k in range(blocks)
    ]
    found = (
        reduce(DataFrame.unionByName, parts).groupBy("position")
        .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    )
    return rows.join(found, "position").select("row", "text", "n_words", F.pandas_udf(_merge, _HITS)("hits").alias("hits"), "items")


def _pairs(hits) -> list[tuple[int, int]]:
    return [(h["start"], h["end"]) for h in hits]


def _merge(hits: pd.Series) -> pd.Series:
    return hits.map(lambda found: [{"start": a, "end": b} for a, b in merged(_pairs(found))])


def without_words(text: str, hits: list[tuple[int, int]]) -> str:
    """``text`` without the words in the given ranges and what stands between them."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data.lower())]
    kept, last = [], 0
    for start, end in hits:
        kept.append(data[last:words[start][0]])
        last = words[end - 1][1]
    return b"".join([*kept, data[last:]]).decode()


def _cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
    return pd.Series([
        without_words(text, _pairs(found)) if text and len(found) else text
        for text, found in zip(texts, hits)
    ], dtype=object)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated documents, or (``remove="spans"``) without the passages.

    Keeps the columns of ``docs`` and every clean row as it is.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = find_contamination(docs, benchmark, text_col=text_col, **options)
    if remove == "documents":
        return found.where(F.size("hits") == 0).select("row.*")
    return found.select("row", F.pandas_udf(_cut, "string")("text", "hits").alias("cut")).select(
        *[(F.col("cut") if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark: counts of words, hit words and items.

    ``items_sha256`` is the digest of the comma-joined ids of the items found.
    """
    found = find_contamination(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
