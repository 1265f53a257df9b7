"""Link analysis over the citation graph.

PageRank on DataFrames: each paper has a row with the rank that it has passed on to its
distinct references and the rank that still waits.  A step passes on what waits where it
matters most, so papers whose rank has settled send nothing.  The shares are summed per
cited id (partial aggregation pre-sums a hub's incoming mass in each task) and joined to
the rows, one per id.  References and ranks lie in buckets of the paper id, so that a step
shuffles nothing but these sums.  The ranks are stored in the shared scratch folder every
few steps, which cuts the lineage and lets a lost executor's work be recomputed from there
instead of from the first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.sources.papers import reference_sets
from citeloom.sources.table import laid_out

# A paper waits with its rank until it has this share of the largest one that waits, relative to its own.
LEAST_SENT = 0.2


def graph_nodes(current: DataFrame) -> DataFrame:
    """``paper_id``: every current paper and every id its references name."""
    cited = distinct_edges(current).select(F.col("dst").alias("paper_id"))
    return current.select("paper_id").unionByName(cited).where(F.col("paper_id").isNotNull()).distinct()


@contextmanager
def _fixed_layout(spark: SparkSession) -> Iterator[None]:
    """Frames cached inside are known to be partitioned as they were.

    An adaptive plan may join partitions of what it caches, so the next join on the
    same key would shuffle all rows again.
    """
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def citation_pagerank(
    current: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``paper_id, rank``: the PageRank of every node (ranks sum to 1).

    Edges are the distinct citations without self-citations.  Iterates until no paper
    has more than the share ``tolerance`` of its rank left to pass on.

    Every node starts with the same rank and gets ``damping`` times what its citers
    pass on.  Nodes without references would spread theirs evenly, which only
    multiplies all ranks by one number; so they keep it, and ranks are scaled at the end.
    For the same reason every node may give up the same amount of waiting rank in each
    step, which brings the rest close to zero sooner.
    """
    with _fixed_layout(current.sparkSession):
        return _settled_ranks(current, damping, tolerance, max_iterations, checkpoint_every)


def _settled_ranks(current: DataFrame, damping: float, tolerance: float, max_iterations: int, checkpoint_every: int) -> DataFrame:
    spark = current.sparkSession
    cited = reference_sets(current).select("paper_id", F.array_except("refs", F.array("paper_id")).alias("refs"))
    cited = laid_out(cited.where(F.size("refs") > 0), "paper_id", "rank-references")
    rows = graph_nodes(current).select("paper_id", F.lit(0.0).alias("passed"), F.lit(1.0).alias("waiting"))
    rows = laid_out(rows, "paper_id", "ranks")
    if rows.isEmpty():
        return spark.createDataFrame([], "paper_id bigint, rank double")
    left = lambda: F.abs(F.col("waiting") / (F.col("passed") + F.col("waiting")))
    largest, surplus, held = 1.0, 0.0, []
    for step in range(1, max_iterations + 1):
        rows = rows.withColumn("waiting", F.col("waiting") - F.lit(surplus))
        sent = F.when(left() > max(tolerance / 2, LEAST_SENT * largest), F.col("waiting")).otherwise(0.0)
        received = (
            cited.join(rows.select("paper_id", sent.alias("_sent")).where(F.col("_sent") != 0), "paper_id")
            .select(F.explode("refs").alias("paper_id"), (F.lit(damping) * F.col("_sent") / F.size("refs")).alias("_part"))
            .groupBy("paper_id")
            .agg(F.sum("_part").alias("_in"))
        )
        updated = rows.join(received, "paper_id", "left").select(
            "paper_id", (F.col("passed") + sent).alias("passed"), (F.col("waiting") - sent + F.coalesce("_in", F.lit(0.0))).alias("waiting")
        ).cache()
        stats = updated.agg(F.max(left()).alias("largest"), F.avg("waiting").alias("surplus"), F.sum(F.col("passed") + F.col("waiting")).alias("total")).first()
        # The steps since the ranks were last stored stay cached: without one of them, those after it would be worked out again.
        held.append(updated)
        if step % checkpoint_every == 0:
            updated = laid_out(updated, "paper_id", "ranks")
            while held:
                held.pop().unpersist()
        rows, largest, surplus = updated, stats["largest"], stats["surplus"]
        if largest < tolerance:
            return rows.select("paper_id", ((F.col("passed") + F.col("waiting")) / F.lit(stats["total"])).alias("rank"))
    raise RuntimeError(f"ranks have not converged in {max_iterations} iterations")
