"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least ``min_words`` words and two periods, and that no
neighbouring word extends.  Every word of a run occurs in it twice or more.  So a
word that is alone in the text can't be in a run and splits the text; a word that
is alone in one of the parts splits that part, and so on.  Only parts without such
words are searched, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.tables import mapped_rows

Run = tuple[int, int, int]  # start, length, period

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RESULT = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))


def repeating_parts(words: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """(start, end) of the parts of ``min_words`` words or more in which no word is alone.

    A part is searched for a lone word from both ends at once, so a split costs no
    more than its smaller side: n log n steps in all, however the splits fall.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][again]] = order[:-1][again]
    after[order[:-1][again]] = order[1:][again]
    cuts = np.concatenate([[-1], np.flatnonzero((before < 0) & (after >= n)), [n]])
    long = np.flatnonzero(np.diff(cuts) > min_words)
    waiting = [(int(cuts[k]) + 1, int(cuts[k + 1])) for k in long]
    if not waiting:
        return []
    before, after, found = before.tolist(), after.tolist(), []
    while waiting:
        start, end = waiting.pop()
        low, high = start, end - 1
        while low <= high:
            if before[low] < start and after[low] >= end:
                cut = low
                break
            if before[high] < start and after[high] >= end:
                cut = high
                break
            low, high = low + 1, high - 1
        else:
            found.append((start, end))
            continue
        waiting += [part for part in ((start, cut), (cut + 1, end)) if part[1] - part[0] >= min_words]
    return sorted(found)


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many words from the start two stretches have in common."""
    at, size, most = 0, 64, min(len(left), len(right))
    while at < most:
        differ = left[at:min(at + size, most)] != right[at:min(at + size, most)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, size = min(at + size, most), 2 * size
    return most


def scan_lags(words: np.ndarray, min_words: int) -> list[Run]:
    """All runs of a part, by rising period.

    In a run of period q, some number of consecutive words equal those q later.
    That stretch is long enough to hold, at one of a few evenly spaced places, a
    sequence of ``min_words / 2`` words that occurs again q later.  Comparing the
    hashes of such sequences at those places finds every run; the words themselves
    then tell how far it goes.
    """
    n, piece = len(words), -(-min_words // 2)
    if n < min_words:
        return []
    hashes = np.zeros(n - piece + 1, np.uint64)
    for k in range(piece):
        hashes = (hashes ^ words[k:n - piece + 1 + k].astype(np.uint64)) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    runs: list[Run] = []
    for lag in range(1, n // 2 + 1):
        equal = max(min_words - lag, lag)
        step = equal - piece + 1
        later = hashes[lag::step]
        places = np.flatnonzero(hashes[::step][:len(later)] == later)
        if not len(places):
            continue
        places *= step
        for start, length, period in runs:
            # A run repeats at multiples of its period too, exactly as far as it goes.
            if lag % period == 0 and length > lag:
                places = places[(places < start) | (places >= start + length - lag)]
        reached = 0
        for place in places.tolist():
            if place < reached:
                continue
            reached = place + _equal_ahead(words[place:], words[place + lag:])
            start = place - _equal_ahead(words[:place][::-1], words[:place + lag][::-1])
            if reached - start >= equal:
                runs.append((start, reached - start + lag, lag))
    return runs


def find_runs(words: np.ndarray, min_words: int = 12) -> list[Run]:
    """All runs of a text's word numbers, by start, then period."""
    return sorted(
        ((start + at, length, period)
         for start, end in repeating_parts(words, min_words)
         for at, length, period in scan_lags(words[start:end], min_words)),
        key=lambda run: (run[0], run[2]),
    )


def kept_words(n: int, runs: list[Run]) -> np.ndarray:
    """Which words stay when every run is cut to its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return change.cumsum()[:n] == 0


def periodic_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed): the periodic runs of every text.

    ``runs`` lists (start, length, period) by start, then period; words are
    numbered from 0 and end at ASCII white space.  ``collapsed`` is the text with
    only the first period of each run, its words joined by one blank.  A null or
    empty text has no words, no runs and an empty ``collapsed``.  There is one row
    for each input row, repeated and null ids included; other columns are ignored.
    """

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = (text or "").encode().split()
            runs = find_runs(word_numbers(words), min_words) if len(words) >= min_words else []
            kept = [words[k] for k in np.flatnonzero(kept_words(len(words), runs))] if runs else words
            yield doc_id, len(words), runs, b" ".join(kept).decode()

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Few rows at a time, as their texts may be long.
    return mapped_rows(read, search, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, {RESULT}", batch_rows=100)
