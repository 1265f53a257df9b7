"""Approximate answers with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard error of 0.5%, so a 2% error is a four-sigma event;
* heavy cited ids are counted exactly, as partial aggregation makes that cheap;
* the corpus closure is estimated from a hash sample of citing papers whose
  rate grows until the sample's own standard error meets the target;
* quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.closure import CLOSURE_SUMMARY_SQL, closure_triplets_between, paper_closure
from citeloom.operators.edges import citation_edges, distinct_edges
from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, salted_join
from citeloom.sources.papers import reference_sets

HLL_RSD = 0.005
LEAST_PAPERS = 100  # a smaller sample can't tell its own error


def approx_distinct_cited(current: DataFrame) -> DataFrame:
    """One row: ``cited``, the estimated number of distinct cited ids."""
    return citation_edges(current).agg(F.approx_count_distinct("dst", rsd=HLL_RSD).cast("double").alias("cited"))


def approx_two_hop_pair_count(current: DataFrame, lg_size: int = 15, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT) -> DataFrame:
    """One row: ``pairs``, the estimated number of distinct two-hop pairs.

    No path is expanded.  Every paper's references become a sketch for counting
    distinct ids, each citation passes the cited paper's sketch on, and the sketches
    that reach a paper are merged.  Up to some thousand ids a sketch counts almost
    exactly; beyond, its standard error is 1.04 / sqrt(2 ** ``lg_size``), 0.6 %.
    """
    edges = distinct_edges(current)
    lists = edges.groupBy(F.col("src").alias("via")).agg(F.hll_sketch_agg("dst", lg_size).alias("sketch"))
    passed = salted_join(edges.withColumnRenamed("dst", "via"), lists, "via", salt_by=["src"], bytes_per_split=bytes_per_split)
    reached = passed.groupBy("src").agg(F.hll_union_agg("sketch").alias("sketch"))
    return reached.agg(F.coalesce(F.sum(F.hll_sketch_estimate("sketch")), F.lit(0)).cast("double").alias("pairs"))


def approx_heavy_cited(current: DataFrame, phi: float = 0.001) -> DataFrame:
    """``paper_id, citations`` for the ids that make up at least ``phi`` of all
    listed references.  Counts are exact; only these few rows are returned."""
    listed = citation_edges(current).groupBy(F.col("dst").alias("paper_id")).agg(F.count("*").cast("double").alias("citations"))
    total = current.select(F.sum(F.size("references"))).scalar()
    return listed.where(F.col("citations") >= F.lit(phi) * total)


def approx_closure_summary(
    current: DataFrame, relative_error: float = 0.02, confidence: float = 0.99, start_rate: float = 1 / 256, seed: int = 0, **plan
) -> DataFrame:
    """One row ``closed, total, prop`` with ``closed`` estimated from a hash
    sample of citing papers.

    Every corpus starts at ``start_rate``.  The sample tells which rate keeps
    the estimate within ``relative_error``; until that is reached the next
    sample is at least four times as large, and a corpus too small for any
    sample is counted in full.  The chance of a larger error is shared out over
    all samples that may be looked at, so that it stays below 1 - ``confidence``
    in all.  ``total`` is exact.
    """
    refs = reference_sets(current)
    total = distinct_edges(current).count()
    if total == 0:
        return current.sparkSession.createDataFrame([(0.0, 0, None)], "closed double, total bigint, prop double")
    looks = max(1, math.ceil(math.log(1 / start_rate, 4)))
    width = NormalDist().inv_cdf(1 - (1 - confidence) / (2 * looks))
    rate, buckets = start_rate, 1 << 30
    while True:
        chosen = refs.where(F.pmod(F.xxhash64("paper_id", F.lit(seed)), F.lit(buckets)) < F.lit(int(rate * buckets)))
        stats = (
            closed_by_paper_sample(refs if rate >= 1 else chosen, refs, **plan)
            .agg(F.count("*").alias("papers"), F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("s2"))
            .first()
        )
        found = float(stats["s"] or 0)
        if rate >= 1:
            break
        if stats["papers"] >= LEAST_PAPERS:
            # At rate p the estimate's variance is (1 - p) / p times the sum of squares over all papers.
            spread = width**2 * (stats["s2"] / rate) / (found / rate) ** 2
            needed = spread / (spread + relative_error**2)
            if needed <= rate:
                break
        rate = min(1.0, max(4 * rate, 1.2 * needed if stats["papers"] >= LEAST_PAPERS else 0))
    closed = found / rate
    return current.sparkSession.createDataFrame(
        [(closed, total, closed / total)], "closed double, total bigint, prop double"
    )


def closed_by_paper_sample(sample: DataFrame, refs: DataFrame, **plan) -> DataFrame:
    """``c``: closed citation counts of the sampled citing papers, with the
    middle papers drawn from the whole corpus."""
    return (
        closure_triplets_between(sample, refs, **plan)
        .groupBy("src")
        .agg(F.count_distinct("dst").alias("c"))
    )


def approx_paper_closure_quantiles(current: DataFrame, accuracy: int = 10_000, **plan) -> DataFrame:
    """``quantile, prop`` for 0.5, 0.9 and 0.99 of the per-paper closure ratio
    over papers with at least one citation (rank error ``1/accuracy``)."""
    qs = [0.5, 0.9, 0.99]
    props = paper_closure(current, **plan).where(F.col("total") > 0)
    values = props.agg(F.percentile_approx("prop", qs, accuracy).alias("_v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("prop"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.prop").alias("prop"))


# DuckDB SQL for the closure estimate of a corpus that is too small to sample:
# it is then the exact count.
APPROX_CLOSURE_SUMMARY_EXACT_SQL = (
    "SELECT CAST(closed AS DOUBLE) AS closed, total, prop FROM (" + CLOSURE_SUMMARY_SQL + ")"
)
