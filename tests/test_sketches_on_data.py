"""The sketches meet their stated bounds on the sf0.01 tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeloom.operators import closure, edges, sketches, two_hop
from citeloom.sources.papers import current_papers, read_papers


@pytest.fixture(scope="module")
def current(spark, data_root):
    return current_papers(read_papers(spark, os.path.join(data_root, "sf0.01", "papers.parquet"))).cache()


def test_distinct_and_pair_counts_within_two_percent(current):
    exact_cited = edges.distinct_edges(current).select("dst").distinct().count()
    assert sketches.approx_distinct_cited(current).first().cited == pytest.approx(exact_cited, rel=0.02)
    exact_pairs = two_hop.two_hop_pairs(current).count()
    assert sketches.approx_two_hop_pair_count(current).first().pairs == pytest.approx(exact_pairs, rel=0.02)


def test_heavy_cited_ids(current):
    counts = Counter(r.dst for r in edges.citation_edges(current).collect())
    got = {r.paper_id: r.citations for r in sketches.approx_heavy_cited(current, 0.001).collect()}
    assert got == {x: n for x, n in counts.items() if n >= 0.001 * counts.total()}


def test_closure_estimate_and_quantiles(current):
    exact = closure.closure_summary(current).first()
    estimate = sketches.approx_closure_summary(current, start_rate=0.25).first()
    assert estimate.total == exact.total
    assert estimate.closed == pytest.approx(exact.closed, rel=0.02)
    props = sorted(
        r.prop for r in closure.paper_closure(current).where(F.col("total") > 0).select("prop").collect()
    )
    population = len(props)
    for row in sketches.approx_paper_closure_quantiles(current).collect():
        lo = sum(1 for p in props if p < row.prop)
        hi = sum(1 for p in props if p <= row.prop)
        target = row.quantile * population
        assert lo - 0.01 * population <= target <= hi + 0.01 * population
