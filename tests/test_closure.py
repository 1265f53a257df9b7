"""Closure on small graphs with known answers, against a brute-force model,
and agreement between the plan variants."""

import random

import pytest
from pyspark.sql import functions as F

from brute import closed_pairs, triplets, two_hop_pairs
from conftest import papers_frame
from citeloom.operators import closure, cocitation, two_hop
from citeloom.sources.papers import current_papers, reference_sets

A, B, C, D, E, X = 1, 2, 3, 4, 5, 99

# name: (edges as {paper: refs}, closed pairs, listed, distinct)
MICRO_GRAPHS = {
    "readme": ({A: [B, C, D, E], B: [C]}, {(A, C)}, 5, 5),
    "diamond": ({A: [B, C, D], B: [D], C: [D]}, {(A, D)}, 5, 5),
    "k4": ({A: [B, C, D], B: [C, D], C: [D]}, {(A, C), (A, D), (B, D)}, 6, 6),
    "cycle3": ({A: [B], B: [C], C: [A]}, set(), 3, 3),
    "mutual": ({A: [B], B: [A]}, set(), 2, 2),
    "chain": ({A: [B, D], B: [C], C: [D]}, set(), 4, 4),
    "selfsrc": ({A: [A, B, C]}, {(A, A), (A, B), (A, C)}, 3, 3),
    "selfdst": ({A: [B], B: [B]}, {(A, B), (B, B)}, 2, 2),
    "dup": ({A: [B, B, C, C], B: [C]}, {(A, C)}, 5, 3),
    "dangling": ({A: [B, X], B: [X]}, {(A, X)}, 3, 3),
}

PLANS = {
    "fused": {},
    "paths": {"fused_max_refs": 0},
    "salted": {"bytes_per_split": 15},
    "salted_paths": {"fused_max_refs": 0, "bytes_per_split": 15},
}


OFFSET = 1000


def all_micro_graphs():
    """Every micro-graph in one corpus, graph ``i`` shifted by ``i * OFFSET``."""
    graph, expected = {}, {}
    for i, name in enumerate(sorted(MICRO_GRAPHS), start=1):
        edges, closed, _, _ = MICRO_GRAPHS[name]
        shift = i * OFFSET
        for p, refs in edges.items():
            graph[p + shift] = [r + shift for r in refs]
        expected[name] = {(a + shift, c + shift) for a, c in closed}
    return graph, expected


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_micro_graphs(spark, plan):
    graph, expected = all_micro_graphs()
    cur = current_papers(papers_frame(spark, graph))
    got = {(r.src, r.dst) for r in closure.closed_citations(reference_sets(cur), **PLANS[plan]).collect()}
    per_paper = closure.paper_closure(cur, **PLANS[plan]).collect()
    listed = {r.paper_id: len(r.references) for r in cur.collect()}
    for i, name in enumerate(sorted(MICRO_GRAPHS), start=1):
        _, closed, n_listed, n_distinct = MICRO_GRAPHS[name]
        lo, hi = i * OFFSET, (i + 1) * OFFSET
        assert {p for p in got if lo <= p[0] < hi} == expected[name], name
        mine = [r for r in per_paper if lo <= r.paper_id < hi]
        assert sum(r.closed for r in mine) == len(closed), name
        assert sum(r.total for r in mine) == n_distinct, name
        assert sum(v for k, v in listed.items() if lo <= k < hi) == n_listed, name


def test_readme_ratio(spark):
    graph = MICRO_GRAPHS["readme"][0]
    per_paper = {r.paper_id: r for r in closure.paper_closure(current_papers(papers_frame(spark, graph))).collect()}
    assert per_paper[A].prop == pytest.approx(0.25)
    assert per_paper[B].prop == 0.0
    summary = closure.closure_summary(current_papers(papers_frame(spark, graph))).first()
    assert summary.prop == pytest.approx(0.2)


def test_empty_corpus(spark):
    cur = current_papers(papers_frame(spark, {}))
    row = closure.closure_summary(cur).first()
    assert (row.closed, row.total, row.prop) == (0, 0, None)
    assert closure.closed_count(cur).first().closed == 0
    assert closure.citation_total(cur).first().asDict() == {"listed": 0, "distinct": 0}


def test_paper_without_references_has_null_ratio(spark):
    cur = current_papers(papers_frame(spark, {A: [], B: None, C: [A]}))
    rows = {r.paper_id: r for r in closure.paper_closure(cur).collect()}
    assert rows[A].total == 0 and rows[A].prop is None
    assert rows[B].total == 0 and rows[B].prop is None
    assert rows[C].total == 1 and rows[C].prop == 0.0


def random_graph(seed, papers=60, hubs=3):
    rng = random.Random(seed)
    graph = {}
    for p in range(1, papers + 1):
        refs = [rng.randint(1, papers + 10) for _ in range(rng.randint(0, 8))]
        refs += [rng.randint(1, hubs) for _ in range(rng.randint(0, 2))]
        if rng.random() < 0.05:
            refs.append(p)
        graph[p] = refs
    return graph


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 3), (3, 16)])
def test_random_graphs_agree_with_brute_force(spark, seed, partitions):
    graph = random_graph(seed)
    cur = current_papers(papers_frame(spark, graph).repartition(partitions))
    refs = reference_sets(cur)
    expected = closed_pairs(graph)
    for plan in PLANS.values():
        got = {(r.src, r.dst) for r in closure.closed_citations(refs, **plan).collect()}
        assert got == expected
        got_t = {(r.src, r.via, r.dst) for r in closure.closure_triplets(refs, **plan).collect()}
        assert got_t == triplets(graph)
    pairs = {(r.src, r.dst) for r in two_hop.two_hop_pairs(cur, bytes_per_split=15).collect()}
    assert pairs == two_hop_pairs(graph)


def test_invariants(spark):
    graph = random_graph(7, papers=80)
    cur = current_papers(papers_frame(spark, graph))
    refs = reference_sets(cur)
    closed = {(r.src, r.dst) for r in closure.closed_citations(refs).collect()}
    e = {(a, c) for a, rs in graph.items() for c in rs}
    assert closed <= e
    summary = closure.closure_summary(cur).first()
    by_year = closure.closure_by_year(cur).agg(F.sum("closed"), F.sum("total")).first()
    assert (by_year[0], by_year[1]) == (summary.closed, summary.total)
    by_degree = closure.closure_by_out_degree(cur).agg(F.sum("closed"), F.sum("cited")).first()
    assert (by_degree[0], by_degree[1]) == (summary.closed, summary.total)
    # Relabelling ids changes nothing.
    shifted = {p + 1000: [r + 1000 for r in rs] for p, rs in graph.items()}
    again = closure.closure_summary(current_papers(papers_frame(spark, shifted))).first()
    assert (again.closed, again.total) == (summary.closed, summary.total)
    # Repeating a reference changes only the listed total.
    doubled = {p: rs + rs[:1] for p, rs in graph.items()}
    cur2 = current_papers(papers_frame(spark, doubled))
    assert closure.closure_summary(cur2).first().closed == summary.closed
    witnesses = {(r.src, r.dst) for r in closure.closure_witness_counts(refs).collect()}
    assert witnesses == closed


def test_latest_version_wins(spark):
    # Paper 1 is loaded twice; the later record drops the closing reference.
    papers = papers_frame(spark, {1: [2, 3], 2: [3]}, extra=[(1, [2], 10), (1, [2], 10)])
    cur = current_papers(papers)
    assert {r.paper_id: r.references for r in cur.collect()}[1] == [2]
    assert closure.closure_summary(cur).first().closed == 0


def test_excluding_self_citations(spark):
    graph = {A: [A, B, C], B: [B, C]}
    cur = current_papers(papers_frame(spark, graph))
    with_self = closure.closure_summary(cur).first()
    without = closure.closure_excluding_self(cur).first()
    assert (with_self.closed, with_self.total) == (5, 5)
    assert (without.closed, without.total) == (1, 3)


def test_citation_support_counts_papers_citing_both_ends(spark):
    graph = {A: [B, C], D: [B, C, A], B: [C]}
    refs = reference_sets(current_papers(papers_frame(spark, graph)))
    rows = {(r.src, r.dst): r.papers for r in cocitation.citation_support(refs).collect()}
    # B cites C: A and D cite both; A cites B and C: only D cites A as well.
    assert rows == {(B, C): 2, (A, B): 1, (A, C): 1}


@pytest.mark.parametrize("seed", [4, 5])
def test_all_strategies_agree(spark, seed):
    graph = random_graph(seed)
    cur = current_papers(papers_frame(spark, graph).repartition(3))
    expected = closed_pairs(graph)
    for strategy in closure.STRATEGIES:
        got = {(r.src, r.dst) for r in closure.closed_citations_by(cur, strategy).collect()}
        assert got == expected, strategy
