"""Papers that belong together by what they cite, and works that a paper might cite too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, salted_join
from citeloom.operators.two_hop import two_hop_lists, two_hop_path_count
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets

MOST_HUBS = 10


def _first(rows: DataFrame, k: int, group: str, *order) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``.

    Spark limits every task's share of a group before the shuffle, so a group of any
    size arrives as ``k`` rows a task.
    """
    window = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def _subsets(mask: str):
    """All non-empty subsets of a set of up to ``MOST_HUBS`` hubs, as bits."""
    return F.explode(F.filter(F.sequence(F.lit(1), F.col(mask)), lambda s: s.bitwiseAND(F.col(mask)) == s))


def most_cited(lists: DataFrame, hubs: int) -> Column:
    """The ids that most ``refs`` lists hold, at most ``hubs`` of them, as an array."""
    if not 0 <= hubs <= MOST_HUBS:
        raise ValueError(f"hubs must lie between 0 and {MOST_HUBS}")
    cited = lists.select(F.explode("refs").alias("cited")).groupBy("cited").count().where("count > 1")
    top = cited.orderBy(F.desc("count"), "cited").limit(hubs).collect()
    return F.array(*[F.lit(row["cited"]) for row in top]).cast("array<bigint>")


def hub_bits(refs: str, hub_ids: Column) -> Column:
    """Which hubs a list holds, one bit for each."""
    bit = lambda ref: F.call_function("shiftleft", F.lit(1), F.array_position(hub_ids, ref).cast("int") - 1)
    return F.aggregate(F.array_intersect(refs, hub_ids), F.lit(0), lambda bits, ref: bits.bitwiseOR(bit(ref)))


def related_papers(current: DataFrame, k: int = 10, hubs: int = MOST_HUBS, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT) -> DataFrame:
    """``paper_id, related, shared, rank``: for each paper the ``k`` papers that share
    most references with it, then those with the smallest id.

    Papers meet over the references they share, which takes the square of a
    reference's citers.  The ``hubs`` most cited references are therefore left out of
    that join: each paper carries them as bits, which add to the count of any pair.
    Papers that share nothing but hubs are found without pairing them up.  Of all
    papers that cite a certain set of hubs only the ``k + 1`` with the smallest ids
    can be among the first ``k`` of another one, and there are few such sets.  The
    result is exact for any number of hubs up to ``MOST_HUBS``.
    """
    refs = reference_sets(current)
    hub_ids = most_cited(refs, hubs)
    papers = refs.select("paper_id", F.array_except("refs", hub_ids).alias("refs"), hub_bits("refs", hub_ids).alias("mask"))

    # Pairs that share another reference, each once.
    one = papers.select(F.explode("refs").alias("cited"), F.col("paper_id").alias("p"), F.col("mask").alias("p_mask"))
    two = one.select("cited", F.col("p").alias("q"), F.col("p_mask").alias("q_mask"))
    both_hubs = F.bit_count(F.col("p_mask").bitwiseAND(F.col("q_mask")))
    pairs = (
        salted_join(one, two, "cited", salt_by=["p"], bytes_per_split=bytes_per_split).where("p < q")
        .groupBy("p", "q").agg((F.count("*") + F.first(both_hubs)).alias("shared"))
    )
    pair = lambda p, q: F.struct(F.col(p).alias("paper_id"), F.col(q).alias("related"))
    mirrored = pairs.select(F.explode(F.array(pair("p", "q"), pair("q", "p"))).alias("pair"), "shared").select("pair.*", "shared")
    best = ["paper_id", F.desc("shared"), "related"]
    over_others = _first(mirrored, k, *best).drop("rank")

    # For every set of hubs, the papers that share most of it.
    citing = papers.where("mask > 0").select("mask", F.col("paper_id").alias("related"))
    first_of_mask = _first(citing, k + 1, "mask", "related")
    index = _first(first_of_mask.select(_subsets("mask").alias("common"), "related"), k + 1, "common", "related").select("common", "related")
    masks = citing.select("mask").distinct()
    reached = masks.select("mask", _subsets("mask").alias("common")).join(index, "common")
    reached = reached.groupBy("mask", "related").agg(F.max(F.bit_count("common")).cast("bigint").alias("shared"))
    over_hubs = _first(reached, k + 1, "mask", F.desc("shared"), "related").select("mask", "related", "shared")
    # At most 2 ** hubs sets with k + 1 papers each.
    over_hubs = papers.select("paper_id", "mask").join(F.broadcast(over_hubs), "mask").where("paper_id <> related").drop("mask")

    found = over_others.unionByName(over_hubs).groupBy("paper_id", "related").agg(F.max("shared").alias("shared"))
    return _first(found, k, *best).select("paper_id", "related", "shared", "rank")


def suggested_references(current: DataFrame, k: int = 10, paths_per_task: int = 1_000_000, **plan) -> DataFrame:
    """``paper_id, suggestion, support, rank``: for each paper the ``k`` works that most
    of its references cite and that it doesn't cite itself.

    A paper's own list is counted together with those of its references, so leaving out
    what it cites takes no further join.  The lists meet by citing paper before they are
    taken apart, in so many tasks that each counts some ``paths_per_task`` two-step paths.
    """
    tasks = 1 + two_hop_path_count(current) // paths_per_task
    further = two_hop_lists(current, **plan).select("src", "next", F.lit(0).alias("direct"))
    own = reference_sets(current).select(F.col("paper_id").alias("src"), F.col("refs").alias("next"), F.lit(1).alias("direct"))
    cited = further.unionByName(own).repartition(tasks, "src").select("src", F.explode("next").alias("dst"), "direct")
    counted = cited.where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("support"), F.max("direct").alias("direct"))
    new = counted.where("direct = 0").select(F.col("src").alias("paper_id"), F.col("dst").alias("suggestion"), "support")
    return _first(new, k, "paper_id", F.desc("support"), "suggestion")


# DuckDB SQL over a ``papers`` view.
RELATED_PAPERS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src AS paper_id, y.src AS related, CAST(count(*) AS BIGINT) AS shared,
       CAST(row_number() OVER (PARTITION BY x.src ORDER BY count(*) DESC, y.src) AS INTEGER) AS rank
FROM edges x JOIN edges y ON x.dst = y.dst AND x.src <> y.src
GROUP BY x.src, y.src
QUALIFY rank <= 10"""

SUGGESTED_REFERENCES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src AS paper_id, y.dst AS suggestion, CAST(count(*) AS BIGINT) AS support,
       CAST(row_number() OVER (PARTITION BY x.src ORDER BY count(*) DESC, y.dst) AS INTEGER) AS rank
FROM edges x JOIN edges y ON x.dst = y.src
WHERE x.src <> y.dst AND NOT EXISTS (SELECT 1 FROM edges d WHERE d.src = x.src AND d.dst = y.dst)
GROUP BY x.src, y.dst
QUALIFY rank <= 10"""
