"""Ratings from citations received: authors by h-index, venues by two-year impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.sources.papers import CURRENT_PAPERS_SQL


def author_h_index(current: DataFrame) -> DataFrame:
    """``author, papers, citations, h_index`` from current papers with ``authors``.

    An author's papers are first counted by how often they are cited.  The h-index is
    then read off these counts: the greatest h, over the numbers of citations c that
    occur, of the smaller of c and the number of papers cited at least c times.  So
    even an author of a third of all papers comes down to a few rows.
    """
    citers = distinct_edges(current).groupBy(F.col("dst").alias("paper_id")).agg(F.count("*").alias("citers"))
    wrote = current.select("paper_id", F.explode(F.array_distinct("authors")).alias("author")).where("author <> ''")
    cited = wrote.join(citers, "paper_id", "left").select("author", F.coalesce("citers", F.lit(0)).cast("bigint").alias("citers"))
    histogram = cited.groupBy("author", "citers").agg(F.count("*").alias("papers"))
    most_first = Window.partitionBy("author").orderBy(F.desc("citers"))
    at_least = histogram.withColumn("at_least", F.sum("papers").over(most_first))
    return at_least.groupBy("author").agg(
        F.sum("papers").alias("papers"),
        F.sum(F.col("papers") * F.col("citers")).alias("citations"),
        F.max(F.least("citers", "at_least")).alias("h_index"),
    )


def venue_impact_by_year(current: DataFrame) -> DataFrame:
    """``venue, year, items, citations, impact`` from current papers with ``venue``: for
    every year of the corpus, the papers that a venue brought out in the two years
    before, and how often papers of that year cite them.

    Citations are counted by cited paper and citing year before they meet the cited
    paper's venue, so a hub arrives there as one row a year.
    """
    next_two = F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year")
    years = current.where("year is not null").select("year").distinct()
    items = current.where("venue is not null").select("venue", next_two).groupBy("venue", "year").agg(F.count("*").alias("items"))
    citing = current.where("year is not null").select(F.col("year").alias("citing_year"), F.explode(F.array_distinct("references")).alias("cited"))
    citing = citing.where("cited is not null").groupBy("cited", "citing_year").agg(F.count("*").alias("citations"))
    published = current.where("venue is not null and year is not null").select(F.col("paper_id").alias("cited"), "venue", "year")
    cited = citing.join(published, "cited").where("citing_year - year in (1, 2)")
    cited = cited.groupBy("venue", F.col("citing_year").alias("year")).agg(F.sum("citations").alias("citations"))
    rated = items.join(years, "year", "left_semi").join(cited, ["venue", "year"], "left")
    citations = F.coalesce("citations", F.lit(0)).cast("bigint")
    return rated.select("venue", "year", "items", citations.alias("citations"), (citations / F.col("items")).alias("impact"))


# DuckDB SQL over a ``papers`` view.
_DETAILS_SQL = CURRENT_PAPERS_SQL + """,
details AS (
  SELECT paper_id, year, venue, authors FROM papers
  QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY load_seq DESC) = 1
)"""

AUTHOR_H_INDEX_SQL = "WITH " + _DETAILS_SQL + """,
cited AS (
  SELECT DISTINCT a.author, d.paper_id, (SELECT count(*) FROM edges e WHERE e.dst = d.paper_id) AS citers
  FROM details d, unnest(d.authors) a(author) WHERE a.author <> ''
),
ranked AS (
  SELECT author, citers, row_number() OVER (PARTITION BY author ORDER BY citers DESC) AS place FROM cited
)
SELECT author, CAST(count(*) AS BIGINT) AS papers, CAST(sum(citers) AS BIGINT) AS citations,
       CAST(count(*) FILTER (citers >= place) AS BIGINT) AS h_index
FROM ranked GROUP BY author"""

VENUE_IMPACT_BY_YEAR_SQL = "WITH " + _DETAILS_SQL + """,
years AS (SELECT DISTINCT year FROM details WHERE year IS NOT NULL),
items AS (
  SELECT d.venue, y.year, d.paper_id FROM details d JOIN years y ON y.year - d.year IN (1, 2) WHERE d.venue IS NOT NULL
),
cited AS (
  SELECT i.venue, i.year, count(*) AS citations
  FROM items i JOIN edges e ON e.dst = i.paper_id JOIN details s ON s.paper_id = e.src AND s.year = i.year
  GROUP BY i.venue, i.year
),
counted AS (SELECT venue, year, count(*) AS items FROM items GROUP BY venue, year)
SELECT venue, year, CAST(items AS BIGINT) AS items, CAST(coalesce(citations, 0) AS BIGINT) AS citations,
       coalesce(citations, 0) / items AS impact
FROM counted LEFT JOIN cited USING (venue, year)"""
