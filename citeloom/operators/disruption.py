"""Disruption: whether later work cites a paper instead of its references, or together with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.related import MOST_HUBS, hub_bits, most_cited
from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, salted_join
from citeloom.sources.papers import CURRENT_PAPERS_SQL


def _later_citers_of_hubs(papers: DataFrame) -> DataFrame:
    """``refs_mask, year, citers``: for each set of hubs and year, how many papers of later
    years cite one of them.  Both sides are first counted by set and year, so they are small."""
    citing = papers.where("mask > 0").groupBy("mask", F.col("year").alias("later")).agg(F.count("*").alias("n"))
    asked = papers.where("refs_mask > 0").select("refs_mask", "year").distinct()
    meets = F.filter(F.sequence(F.lit(1), F.lit(2**MOST_HUBS - 1)), lambda mask: mask.bitwiseAND(F.col("refs_mask")) != 0)
    by_year = asked.select("refs_mask").distinct().select("refs_mask", F.explode(meets).alias("mask")).join(citing, "mask")
    by_year = by_year.groupBy("refs_mask", "later").agg(F.sum("n").alias("n"))
    return asked.join(by_year, "refs_mask").where("later > year").groupBy("refs_mask", "year").agg(F.sum("n").alias("hub_citers"))


def disruption_index(current: DataFrame, hubs: int = MOST_HUBS, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT) -> DataFrame:
    """``paper_id, only_focal, both, only_references, disruption`` of every current paper with a year.

    Counted are the papers of later years that cite the paper and none of its
    references, both, or only references; ``disruption`` is the first less the second,
    over all three.  Who cites one of the most cited references is read off counts by
    year, so only citers of the others are paired with the paper.
    """
    dated = current.where("year is not null").select("paper_id", "year", F.array_distinct(F.array_compact("references")).alias("refs"))
    hub_ids = most_cited(dated, hubs)
    dated = dated.withColumn("others", F.array_remove("refs", F.col("paper_id")))
    papers = dated.withColumns({"mask": hub_bits("refs", hub_ids), "refs_mask": hub_bits("others", hub_ids)})

    # Later papers that cite the paper, and those of them that cite a reference of it too.
    citing = papers.select(F.explode("refs").alias("paper_id"), F.col("paper_id").alias("citing"), F.col("year").alias("later"), F.col("refs").alias("also"))
    focal = papers.select("paper_id", "year", "others")
    citing = salted_join(citing, focal, "paper_id", salt_by=["citing"], bytes_per_split=bytes_per_split).where("later > year")
    direct = citing.groupBy("paper_id").agg(F.count("*").alias("citers"), F.count_if(F.arrays_overlap("also", "others")).alias("both"))

    # Later papers that cite a reference, but none of the hubs among the references.
    cites = papers.select(F.explode(F.array_except("refs", hub_ids)).alias("cited"), F.col("paper_id").alias("citing"), F.col("year").alias("later"), "mask")
    asks = papers.select(F.explode(F.array_except("others", hub_ids)).alias("cited"), "paper_id", "year", "refs_mask")
    pairs = salted_join(cites, asks, "cited", salt_by=["citing"], bytes_per_split=bytes_per_split)
    pairs = pairs.where((F.col("later") > F.col("year")) & (F.col("mask").bitwiseAND(F.col("refs_mask")) == 0))
    indirect = pairs.select("paper_id", "citing").distinct().groupBy("paper_id").agg(F.count("*").alias("other_citers"))

    joined = papers.select("paper_id", "year", "refs_mask").join(direct, "paper_id", "left").join(indirect, "paper_id", "left")
    # At most 2 ** hubs sets for each year.
    joined = joined.join(F.broadcast(_later_citers_of_hubs(papers)), ["refs_mask", "year"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    counts = joined.select(
        "paper_id", (count("citers") - count("both")).alias("only_focal"), count("both").alias("both"),
        (count("other_citers") + count("hub_citers") - count("both")).alias("only_references"),
    )
    everyone = F.col("only_focal") + F.col("both") + F.col("only_references")
    return counts.withColumn("disruption", F.try_divide((F.col("only_focal") - F.col("both")).cast("double"), everyone))


# DuckDB SQL over a ``papers`` view: every later paper that cites the paper or a reference of it.
DISRUPTION_INDEX_SQL = "WITH " + CURRENT_PAPERS_SQL + """,
near AS (
  SELECT src AS focal, dst AS cited FROM edges WHERE src <> dst UNION SELECT paper_id, paper_id FROM current_papers
),
later AS (
  SELECT f.paper_id, e.src, bool_or(e.dst = f.paper_id) AS focal, bool_or(e.dst <> f.paper_id) AS refs
  FROM current_papers f JOIN near n ON n.focal = f.paper_id JOIN edges e ON e.dst = n.cited
  JOIN current_papers p ON p.paper_id = e.src AND p.year > f.year
  GROUP BY f.paper_id, e.src
),
counted AS (
  SELECT f.paper_id, count(*) FILTER (l.focal AND NOT l.refs) AS only_focal, count(*) FILTER (l.focal AND l.refs) AS "both",
         count(*) FILTER (l.refs AND NOT l.focal) AS only_references
  FROM current_papers f LEFT JOIN later l ON l.paper_id = f.paper_id WHERE f.year IS NOT NULL GROUP BY f.paper_id
)
SELECT *, (only_focal - "both") / nullif(only_focal + "both" + only_references, 0) AS disruption FROM counted"""
