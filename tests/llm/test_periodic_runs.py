"""Periodic runs, against a search that compares all words at all distances."""

import numpy as np

from citeloom.llm import periodic_runs


def plain_runs(words, least):
    found, known = [], set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            stretch = (start, at + period)
            if at > start and at + period - start >= max(least, 2 * period) and stretch not in known:
                known.add(stretch)
                found.append((start, at + period - start, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_the_plain_search():
    random = np.random.default_rng(3)
    some = 0
    for k in range(1500):
        words = random.integers(0, random.integers(1, 9), random.integers(0, 120))
        if k % 3 == 0:  # a long repeat among words that occur once
            part = np.tile(random.integers(0, 50, random.integers(1, 30)), 4)
            words = np.concatenate([np.arange(100, 110), part, words, part[:40]])
        for least in (12, 5):
            expected = plain_runs(words.tolist(), least)
            assert periodic_runs.find_runs(words, least) == expected
            some += len(expected)
    assert some > 1000


def test_parts_have_no_lone_word():
    words = np.array([1, 2, 3, 1, 2, 9, 3, 4, 4, 3, 5, 5])
    assert periodic_runs.repeating_parts(words, 2) == [(6, 12)]


def test_very_long_repeats_are_found_quickly():
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    chain = np.repeat(np.arange(100_000), 2)[1:-1]  # every split leaves one more lone word at either end
    chain = np.concatenate([chain[::2], chain[1::2]])
    assert periodic_runs.find_runs(chain[:50_000]) == []


def test_odd_texts(spark):
    texts = [(1, None), (1, None), (2, ""), (3, " \n"), (None, "ha " * 12), (4, "a b " * 12 + "é"), (5, "only a few words")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, found string")
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[None].runs] == [(0, 12, 1)] and rows[None].collapsed == "ha"
    assert [tuple(r) for r in rows[4].runs] == [(0, 12, 1)] and rows[4].collapsed == "a b é"
    assert (rows[1].n_words, rows[1].runs, rows[1].collapsed) == (0, [], "") and rows[3].n_words == 0
    assert rows[5].collapsed == "only a few words"
    assert periodic_runs.periodic_runs(docs).count() == len(texts)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
