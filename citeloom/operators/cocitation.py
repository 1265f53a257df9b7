"""Co-citation: pairs of papers cited together by the same paper.

The pairs of one paper are expanded in-row from its own distinct reference
array (no join, no shuffle); counts over the corpus are a grouped aggregate
whose partial step combines repeats map-side.  Support of a citation
``b → c`` is read off the closure triplets rather than the co-citation
table, so it never builds all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.closure import closure_triplets
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets


def co_reference_pairs(current: DataFrame) -> DataFrame:
    """``src, first, second``: every ordered pair of two different papers in
    ``src``'s distinct references (both orders)."""
    refs = reference_sets(current)
    return (
        refs.select(F.col("paper_id").alias("src"), "refs", F.explode("refs").alias("first"))
        .select("src", "first", F.explode("refs").alias("second"))
        .where(F.col("first") != F.col("second"))
    )


def _unordered_pairs(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``first < second`` pairs per citing paper, built from the sorted list so
    each unordered pair is emitted once; ``keep`` names columns of the citing
    paper to carry along."""
    refs = current.select(
        *keep, F.array_sort(F.array_distinct(F.array_compact("references"))).alias("refs")
    )
    # Two steps, so that the pairs stream and never stand in one array.
    firsts = refs.select(*keep, "refs", F.posexplode("refs").alias("i", "first"))
    later = F.slice("refs", F.col("i") + 2, F.greatest(F.size("refs") - F.col("i") - 1, F.lit(0)))
    return firsts.select(*keep, "first", F.explode(later).alias("second"))


def co_citation_counts(current: DataFrame) -> DataFrame:
    """``first, second, papers``: for each ordered pair of different papers,
    how many papers cite both.  Counted once per unordered pair, then
    mirrored, which halves the shuffled pairs."""
    counts = _unordered_pairs(current).groupBy("first", "second").agg(F.count(F.lit(1)).alias("papers"))
    mirrored = counts.select(F.col("second").alias("first"), F.col("first").alias("second"), "papers")
    return counts.unionByName(mirrored)


def co_citation_by_year(current: DataFrame) -> DataFrame:
    """``year, first, second, papers``: for each publication year of the
    citing papers (null year is a group), unordered pairs ``first < second``
    and how many papers of that year cite both."""
    return (
        _unordered_pairs(current, keep=("year",))
        .groupBy("year", "first", "second")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def top_co_cited_pairs(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` unordered pairs (``first < second``) cited together most
    often, ranked by count, then ``first``, then ``second``.  The top-k is
    taken per partition before the final merge (``TakeOrderedAndProject``)."""
    counts = _unordered_pairs(current).groupBy("first", "second").agg(F.count(F.lit(1)).alias("papers"))
    top = counts.orderBy(F.desc("papers"), "first", "second").limit(k)
    order = Window.orderBy(F.desc("papers"), "first", "second")
    return top.select("first", "second", "papers", F.row_number().over(order).alias("rank"))


def citation_support(refs: DataFrame, **plan) -> DataFrame:
    """``src, dst, papers``: for each citation ``b → c`` (``b != c``), how many
    distinct papers cite both ``b`` and ``c``; citations with none are left
    out.  A paper citing both ends of an existing citation is exactly a
    closure triplet with ``b`` as the middle paper, so this groups the
    triplets by their last two papers."""
    return (
        closure_triplets(refs, **plan)
        .where(F.col("via") != F.col("dst"))
        .groupBy(F.col("via").alias("src"), F.col("dst"))
        .agg(F.count(F.lit(1)).alias("papers"))
    )


# DuckDB SQL for the co-citation queries over a ``papers`` view.
CO_REFERENCE_PAIRS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src, x.dst AS first, y.dst AS second
FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst"""

CO_CITATION_COUNTS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.dst AS first, y.dst AS second, CAST(count(*) AS BIGINT) AS papers
FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst
GROUP BY x.dst, y.dst"""

TOP_CO_CITED_PAIRS_SQL = "WITH " + CURRENT_PAPERS_SQL + """,
pairs AS (
  SELECT x.dst AS first, y.dst AS second, CAST(count(*) AS BIGINT) AS papers
  FROM edges x JOIN edges y ON x.src = y.src AND x.dst < y.dst
  GROUP BY x.dst, y.dst
)
SELECT first, second, papers,
       CAST(row_number() OVER (ORDER BY papers DESC, first, second) AS INTEGER) AS rank
FROM pairs ORDER BY papers DESC, first, second LIMIT 100"""

CITATION_SUPPORT_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT b.src, b.dst, CAST(count(DISTINCT x.src) AS BIGINT) AS papers
FROM edges b
JOIN edges x ON x.dst = b.src
JOIN edges y ON y.src = x.src AND y.dst = b.dst
WHERE b.src <> b.dst
GROUP BY b.src, b.dst"""

CO_CITATION_BY_YEAR_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT p.year, x.dst AS first, y.dst AS second, CAST(count(*) AS BIGINT) AS papers
FROM edges x JOIN edges y ON x.src = y.src AND x.dst < y.dst
JOIN current_papers p ON p.paper_id = x.src
GROUP BY p.year, x.dst, y.dst"""
