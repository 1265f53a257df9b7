"""Research communities, on graphs made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from citeloom.operators.communities import _sweep, citation_links, modularity, research_communities
from citeloom.sources.table import laid_out


def frame(spark, graph):
    return spark.createDataFrame(list(graph.items()), "paper_id bigint, references array<bigint>").withColumn("year", F.lit(2000))


def plain_modularity(graph, group):
    pairs = [(a, c) for a, refs in graph.items() for c in set(refs) if a != c and c in graph]
    degree, inside = {}, 0
    for a, c in pairs:
        inside += group[a] == group[c]
        for node in (a, c):
            degree[group[node]] = degree.get(group[node], 0) + 1
    return inside / len(pairs) - sum((n / (2 * len(pairs))) ** 2 for n in degree.values())


def test_planted_communities_are_found(spark):
    choose = random.Random(1)
    graph = {p: [choose.randrange(p % 6, 240, 6) if choose.random() < 0.85 else choose.randrange(240) for _ in range(8)] for p in range(240)}
    graph[500] = [500, 9999]  # cites itself and an id without a paper
    current = frame(spark, graph)
    found = {r.paper_id: (r.community, r.papers) for r in research_communities(current).collect()}
    assert found.pop(500) == (500, 1)
    assert {group for group, _ in found.values()} == set(range(6))
    assert sum(found[p][0] == p % 6 for p in found) >= 0.97 * len(found)
    labels = {p: group for p, (group, _) in found.items()} | {500: 500}
    groups = spark.createDataFrame([(p, g) for p, g in labels.items()], "node bigint, label bigint")
    exact = plain_modularity(graph, labels)
    assert modularity(citation_links(current), groups) == pytest.approx(exact)
    assert exact >= plain_modularity(graph, {p: p % 6 for p in graph}) - 1e-3


def test_no_links(spark):
    assert [tuple(r) for r in research_communities(frame(spark, {1: [], 2: [7]})).orderBy("paper_id").collect()] == [(1, 1, 1), (2, 2, 1)]
    assert research_communities(frame(spark, {1: []}).limit(0)).count() == 0


def test_a_sweep_leaves_links_where_they_are(spark):
    pairs = [(a, b) for group in (range(4), range(4, 8)) for a in group for b in group if a != b]
    links = laid_out(spark.createDataFrame([(a, b, 1, 3) for a, b in pairs], "src bigint, dst bigint, weight bigint, degree bigint"), "dst", "some-links")
    nodes = spark.range(8).select(F.col("id").alias("node"), F.lit(3).cast("bigint").alias("degree"), F.col("id").alias("label")).checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        swept = _sweep(links, nodes, len(pairs), 0)
        plan = swept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange hashpartitioning(dst" in plan  # the groups of the nodes go to the links
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\(node#\w+, label", plan)  # one shuffle by node serves both groupings
    assert all(row.label // 4 == row.node // 4 for row in swept.collect())
