"""Components, cycles, PageRank and sketches against exact Python answers."""

import random

import pytest
from pyspark.sql import functions as F

from brute import components, pagerank, strongly_connected
from conftest import papers_frame
from citeloom.operators import components as comp
from citeloom.operators import ranking, sketches
from citeloom.operators.closure import closure_summary
from citeloom.sources.papers import current_papers


def random_graph(seed, papers=40):
    rng = random.Random(seed)
    graph = {}
    for p in range(1, papers + 1):
        refs = [rng.randint(1, papers + 5) for _ in range(rng.randint(0, 3))]
        graph[p] = refs
    return graph


def nodes_and_edges(graph):
    nodes = set(graph) | {r for refs in graph.values() for r in refs}
    edges = {(a, b) for a, refs in graph.items() for b in refs}
    return nodes, edges


@pytest.mark.parametrize("seed", [3, 4])
def test_weak_components(spark, seed):
    graph = random_graph(seed)
    nodes, edges = nodes_and_edges(graph)
    got = {r.paper_id: r.component for r in comp.weakly_connected_components(current_papers(papers_frame(spark, graph))).collect()}
    assert got == components(nodes, [(a, b) for a, b in edges if a != b])


def test_long_chain_components(spark):
    graph = {p: [p - 1] for p in range(2, 300)}
    got = comp.weakly_connected_components(current_papers(papers_frame(spark, graph)))
    assert got.agg(F.max("component"), F.count("*")).first() == (1, 299)


@pytest.mark.parametrize("seed", [5, 6])
def test_cycles(spark, seed):
    graph = random_graph(seed, papers=30)
    nodes, edges = nodes_and_edges(graph)
    scc = strongly_connected(nodes, [(a, b) for a, b in edges if a != b])
    expected = {n: label for n, (label, size) in scc.items() if size >= 2}
    got = {r.paper_id: r.component for r in comp.citation_cycles(current_papers(papers_frame(spark, graph))).collect()}
    assert got == expected


def test_pagerank(spark):
    graph = random_graph(8, papers=30)
    nodes, edges = nodes_and_edges(graph)
    expected = pagerank(nodes, edges)
    got = {r.paper_id: r.rank for r in ranking.citation_pagerank(current_papers(papers_frame(spark, graph)), tolerance=1e-9).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, rel=1e-4)


def test_pagerank_steps_repeat_no_earlier_step(spark):
    current = current_papers(papers_frame(spark, random_graph(8, papers=30))).checkpoint()
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def stages_run(steps):
        group = f"ranks-{steps}"
        context.setJobGroup(group, group)
        with pytest.raises(RuntimeError, match="not converged"):
            ranking.citation_pagerank(current, max_iterations=steps)
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        return sum(1 for s in stages if (info := tracker.getStageInfo(s)) and info.numCompletedTasks)

    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        two, three, four = stages_run(2), stages_run(3), stages_run(4)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        context.setLocalProperty("spark.jobGroup.id", None)
    assert four - three == three - two <= 3


def test_sketches_within_their_bounds(spark):
    rng = random.Random(11)
    graph = {p: [rng.choice([1, 1, 1, 2, 3]) if rng.random() < 0.3 else rng.randint(1, 500) for _ in range(rng.randint(0, 6))] for p in range(1, 400)}
    cur = current_papers(papers_frame(spark, graph))
    cited = {r for refs in graph.values() for r in refs}
    assert sketches.approx_distinct_cited(cur).first().cited == pytest.approx(len(cited), rel=0.02)
    listed = [r for refs in graph.values() for r in refs]
    heavy = {r.paper_id: r.citations for r in sketches.approx_heavy_cited(cur, phi=0.01).collect()}
    assert heavy == {x: listed.count(x) for x in set(listed) if listed.count(x) >= 0.01 * len(listed)}
    exact = closure_summary(cur).first()
    estimate = sketches.approx_closure_summary(cur, start_rate=0.5, relative_error=0.5).first()
    assert estimate.total == exact.total
    assert estimate.closed == pytest.approx(exact.closed, rel=0.5)
    quantiles = {r.quantile: r.prop for r in sketches.approx_paper_closure_quantiles(cur).collect()}
    assert sorted(quantiles) == [0.5, 0.9, 0.99]


def test_sampled_closure_stays_within_its_error(spark):
    # In each of 3,000 groups of three papers the first one's citations are partly closed.
    groups = spark.range(3000).select((F.col("id") * 3 + 1).alias("a"))
    paper = lambda name, refs: groups.select(name.alias("paper_id"), refs.alias("references"))
    a = F.col("a")
    cur = paper(a, F.array(a + 1, a + 2)).unionByName(paper(a + 1, F.array(a + 2))).unionByName(paper(a + 2, F.array().cast("array<bigint>"))).cache()
    rates = set()
    for seed in range(12):
        row = sketches.approx_closure_summary(cur, relative_error=0.2, start_rate=1 / 16, seed=seed).first()
        assert row.closed == pytest.approx(3000, rel=0.2) and row.total == 9000
        rates.add(row.closed)
    assert len(rates) > 1  # they are estimates, not full counts


def test_cycles_along_rising_ids(spark):
    # Two rings whose ids rise along the citations, joined by a chain.
    graph = {p: [p + 1] for p in range(1, 12)} | {4: [1, 5], 12: [9]}
    current = current_papers(papers_frame(spark, graph))
    got = {tuple(r) for r in comp.citation_cycles(current, max_rounds=15).collect()}
    assert got == {(p, 1, 4) for p in range(1, 5)} | {(p, 9, 4) for p in range(9, 13)}
