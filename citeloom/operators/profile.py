"""Degree reports and data-quality profiles of the citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, salted_join
from citeloom.sources.papers import CURRENT_PAPERS_SQL


def citer_counts(current: DataFrame) -> DataFrame:
    """``paper_id, citers``: distinct citing papers per cited id (map-side
    partial counts, so a hub's citations are pre-aggregated per task)."""
    return (
        distinct_edges(current)
        .groupBy(F.col("dst").alias("paper_id"))
        .agg(F.count(F.lit(1)).alias("citers"))
    )


def in_degree_distribution(current: DataFrame) -> DataFrame:
    """``in_degree, papers``: how many ids are cited by exactly d distinct papers."""
    return (
        citer_counts(current)
        .groupBy(F.col("citers").alias("in_degree"))
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def out_degree_distribution(current: DataFrame) -> DataFrame:
    """``out_degree, papers``: how many current papers cite exactly d distinct
    papers, zero included."""
    return (
        current.select(F.size(F.array_distinct(F.array_compact("references"))).cast("bigint").alias("out_degree"))
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def top_cited_papers(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids with the most distinct citers, ties by id, with a 1-based rank."""
    top = citer_counts(current).orderBy(F.desc("citers"), "paper_id").limit(k)
    order = Window.orderBy(F.desc("citers"), "paper_id")
    return top.select("paper_id", "citers", F.row_number().over(order).alias("rank"))


def mutual_citations(current: DataFrame) -> DataFrame:
    """``first < second`` pairs of different papers citing each other.
    The join key is the citation pair itself, which is unique: no hot key."""
    e = distinct_edges(current).where(F.col("src") != F.col("dst"))
    forward = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("first"), F.col("dst").alias("second"))
    backward = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("first"), F.col("src").alias("second"))
    return forward.join(backward, ["first", "second"], "left_semi")


def edges_with_years(
    current: DataFrame,
    bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT,
) -> DataFrame:
    """Distinct citations with both papers' years: ``src, dst, src_year,
    dst_year, dst_known`` (``dst_known`` false for a reference without a row).
    The lookup of the cited paper is salted on hub ids."""
    refs = current.select(
        F.col("paper_id").alias("src"),
        F.col("year").alias("src_year"),
        F.explode(F.array_distinct(F.array_compact("references"))).alias("dst"),
    )
    cited = current.select(F.col("paper_id").alias("dst"), F.col("year").alias("dst_year"), F.lit(True).alias("_known"))
    joined = salted_join(
        refs, cited, "dst", how="left", salt_by=["src"], bytes_per_split=bytes_per_split
    )
    return joined.select(
        "src", "dst", "src_year", "dst_year", F.coalesce(F.col("_known"), F.lit(False)).alias("dst_known")
    )


def citation_quality_summary(current: DataFrame, **plan) -> DataFrame:
    """One-row profile of citation defects: ``papers, empty, listed, distinct,
    repeated, self, dangling, forward``."""
    per_paper = current.agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(F.when(F.size("references") == 0, 1)).alias("empty"),
        F.coalesce(F.sum(F.size("references")), F.lit(0)).cast("bigint").alias("listed"),
    )
    per_edge = edges_with_years(current, **plan).agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self"),
        F.count(F.when(~F.col("dst_known"), 1)).alias("dangling"),
        F.count(F.when(F.col("dst_year") > F.col("src_year"), 1)).alias("forward"),
    )
    # Two one-row aggregates folded into one row (a union, not a join).
    both = per_paper.unionByName(per_edge, allowMissingColumns=True)
    names = ["papers", "empty", "listed", "distinct", "self", "dangling", "forward"]
    row = both.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return row.select(
        "papers",
        "empty",
        "listed",
        "distinct",
        (F.col("listed") - F.col("distinct")).alias("repeated"),
        "self",
        "dangling",
        "forward",
    )


def citation_age_by_year(current: DataFrame, **plan) -> DataFrame:
    """Per citing year: dated citations, their mean age in years and how many
    cite a later paper (both papers need a row and a year)."""
    dated = edges_with_years(current, **plan).where(F.col("src_year").isNotNull() & F.col("dst_year").isNotNull())
    age = F.col("src_year") - F.col("dst_year")
    return (
        dated.groupBy(F.col("src_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("citations"),
            F.avg(age.cast("double")).alias("mean_age"),
            F.count(F.when(age < 0, 1)).alias("forward"),
        )
    )


# DuckDB SQL for the profile queries over a ``papers`` view.
IN_DEGREE_DISTRIBUTION_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT in_degree, CAST(count(*) AS BIGINT) AS papers
FROM (SELECT dst, CAST(count(*) AS BIGINT) AS in_degree FROM edges GROUP BY dst)
GROUP BY in_degree"""

OUT_DEGREE_DISTRIBUTION_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT CAST(len(list_distinct(refs)) AS BIGINT) AS out_degree, CAST(count(*) AS BIGINT) AS papers
FROM current_papers GROUP BY 1"""

TOP_CITED_PAPERS_SQL = "WITH " + CURRENT_PAPERS_SQL + """,
counts AS (SELECT dst AS paper_id, CAST(count(*) AS BIGINT) AS citers FROM edges GROUP BY dst)
SELECT paper_id, citers, CAST(row_number() OVER (ORDER BY citers DESC, paper_id) AS INTEGER) AS rank
FROM counts ORDER BY citers DESC, paper_id LIMIT 100"""

MUTUAL_CITATIONS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src AS first, x.dst AS second
FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst"""

CITATION_QUALITY_SUMMARY_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM current_papers) AS papers,
  (SELECT CAST(count(*) AS BIGINT) FROM current_papers WHERE len(refs) = 0) AS empty,
  (SELECT CAST(count(*) AS BIGINT) FROM listed) AS listed,
  (SELECT CAST(count(*) AS BIGINT) FROM edges) AS "distinct",
  (SELECT CAST(count(*) AS BIGINT) FROM listed) - (SELECT CAST(count(*) AS BIGINT) FROM edges) AS repeated,
  (SELECT CAST(count(*) AS BIGINT) FROM edges WHERE src = dst) AS self,
  (SELECT CAST(count(*) AS BIGINT) FROM edges e WHERE NOT EXISTS
      (SELECT 1 FROM current_papers p WHERE p.paper_id = e.dst)) AS dangling,
  (SELECT CAST(count(*) AS BIGINT) FROM edges e
      JOIN current_papers s ON s.paper_id = e.src
      JOIN current_papers d ON d.paper_id = e.dst
      WHERE d.year > s.year) AS forward"""

CITATION_AGE_BY_YEAR_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT s.year, CAST(count(*) AS BIGINT) AS citations,
       avg(CAST(s.year - d.year AS DOUBLE)) AS mean_age,
       CAST(count(*) FILTER (WHERE s.year < d.year) AS BIGINT) AS forward
FROM edges e
JOIN current_papers s ON s.paper_id = e.src
JOIN current_papers d ON d.paper_id = e.dst
WHERE s.year IS NOT NULL AND d.year IS NOT NULL
GROUP BY s.year"""
