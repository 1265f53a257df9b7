"""De-duplication, mixing and neighbour search, on small rows made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from citeloom.llm import mixing, near_duplicates, nearest
from citeloom.llm.groups import linked_groups, pairs_apart

DOCS = "doc_id bigint, text string, source string, kept int"


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_linked_groups_on_chains_stars_and_random_links(spark):
    random = np.random.default_rng(3)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(900, 900)]
    links += [tuple(map(int, random.integers(1000, 1300, 2))) for _ in range(180)]
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = smallest_reachable({n for link in links for n in link if link[0] != link[1]}, [link for link in links if link[0] != link[1]])
    assert found == expected


def family(random, size, words=60):
    """A made-up text and ever more distant copies of it."""
    text = [f"w{n}" for n in random.integers(0, 10_000, words)]
    out = [" ".join(text)]
    for k in range(size - 1):
        copy = list(text)
        for place in random.integers(0, words, k % 5):
            copy[place] = f"x{random.integers(0, 5)}"
        out.append(" ".join(copy))
    return out


def test_parities_never_count_more_differences_than_there_are(spark):
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(-2**62, 2**62, n)) for n in (1, 60, 3000)]
    sets += [np.concatenate([s[len(s) // 9:], random.integers(-2**62, 2**62, 7)]) for s in sets]
    frame = spark.createDataFrame([([int(x) for x in s],) for s in sets], "shingles array<bigint>").coalesce(1)
    bits = [[b % 2**64 for b in r.odd] for r in frame.select(near_duplicates._parities("shingles").alias("odd")).collect()]
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            apart = sum((p ^ q).bit_count() for p, q in zip(x, y))
            assert apart <= len(np.setxor1d(a, b)) and (len(a) > 100 or a is b or apart > 0)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    random = np.random.default_rng(4)
    texts = [t for size in (40, 9, 2, 1, 1) for t in family(random, size)] + ["a b", "A  B", "a", "", None, None, "\x1c", "b a"]
    docs = [(k, t, None, 0) for k, t in enumerate(texts)]
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    expected = smallest_reachable(range(len(texts)), links)
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, DOCS), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), expected[k], expected[k] == k) for k in range(len(texts))}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(2, text, "a", 1), (1, text, "b", 2), (1, text, "b", 2), (3, None, "c", 3), (None, text, "d", 4), (4, "other words", None, None)], DOCS)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_bands_and_bounds_keep_the_miss_probability():
    rows = near_duplicates.band_rows(0.85, 100, 1e-4)
    assert (1 - 0.85**rows) ** (100 // rows) <= 1e-4 < (1 - 0.85 ** (rows + 1)) ** (100 // (rows + 1))
    bounds = near_duplicates.least_matches(0.85, 100, 20, 1e-4)
    draws = np.random.default_rng(5).random((20_000, 100)) < 0.85
    assert np.mean(np.any(draws.cumsum(axis=1)[:, 19::20] < bounds, axis=1)) < 2e-3


def edited(random, text, edits):
    """``text`` with made-up misspellings."""
    text = list(text)
    for _ in range(edits):
        place = int(random.integers(0, len(text)))
        text[place:place + 1] = [["q"], [], ["q", text[place]]][int(random.integers(0, 3))]
    return "".join(text)


def test_pairs_of_small_buckets(spark):
    rows = [(1, 1, 0), (1, 2, 0), (1, 3, 9), (2, 2, 0), (2, 1, 0), (2, 4, 0), (3, 5, 0), (3, 6, 0)]
    members = spark.createDataFrame(rows, "bucket bigint, node bigint, about int")
    groups = spark.createDataFrame([(5, 5), (6, 5), (4, 4)], "node bigint, root bigint")
    found = pairs_apart(members, groups, lambda a, b: a["about"] == b["about"]).collect()
    assert sorted(map(tuple, found)) == [(1, 2), (1, 4), (2, 4)]


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(7)
    docs = [(k, "w \t" * int(random.lognormal(4, 1)), (None, "a", "b", "c", "é")[min(int(random.integers(0, 9)), 4)], 0) for k in range(3000)]
    docs += [(5000, None, "a", 0), (5001, "", "aa", 0), (5002, None, "", 0), (None, "x y", "a", 0), (7, docs[7][1], docs[7][2], 0)]
    df = spark.createDataFrame(docs, DOCS)
    found = mixing.mix_sources(df).collect()
    sizes, taken, source = defaultdict(int), Counter(), {}
    for _, text, s, _ in docs:
        sizes[s] += len((text or "").split())
    targets = plain_targets(sizes)
    assert sorted({round(r.target, 3) for r in found}) == sorted({round(t, 3) for t in targets.values()} | {0})
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[round(r.target, 3)] += r.taken
    for target in targets.values():
        assert taken[round(target, 3)] == pytest.approx(target, rel=0.02)
    again = mixing.mix_sources(df.repartition(5)).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in found)


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:500] = vectors[200]  # many equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (None, [1.0] * 16), (2004, [1.0, 2.0]), (7, rows[7][1])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0"), shard_size=400).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert set(found) == set(range(0, 1500, 20))  # 2000 and 2001 take no part
    hits = 0
    for query, got in found.items():
        exact = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = sorted((d, k) for k, d in enumerate(exact) if k != query)[:10]
        assert got == sorted(got) and len(got) == 10
        hits += len({k for _, k in best} & {k for _, k in got})
    assert hits >= 0.95 * 10 * len(found)
    assert [k for _, k in found[300]] == list(range(200, 210))
