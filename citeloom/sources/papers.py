"""Typed paper records and their current versions.

A paper id may be loaded several times; the record with the greatest
``load_seq`` is the current one (exact copies share ``load_seq`` and are
identical, so ties cannot disagree).  Versions are resolved with ``max_by``
inside a grouped aggregate: Spark combines copies map-side before the
shuffle, so a paper loaded very many times never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.ids import empty_if_null

PAPER_COLUMNS = [
    "paper_id",
    "load_seq",
    "loaded_at",
    "year",
    "title",
    "authors",
    "venue",
    "references",
    "abstract",
]


def read_papers(spark: SparkSession, path: str) -> DataFrame:
    """Read typed paper records (Parquet) from a file or folder."""
    return spark.read.parquet(path)


def latest_per_id(papers: DataFrame, key: str = "paper_id", order: str = "load_seq") -> DataFrame:
    """For each id, its last loaded record with every column unchanged."""
    others = [c for c in papers.columns if c != key]
    latest = (
        papers.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_latest"))
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def current_papers(papers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The current version of each paper: ``paper_id, references, year``
    plus any ``extra`` columns of the same record.

    ``references`` keeps listed order and repeats; a null list becomes empty.
    Only the needed columns are read, so the scan prunes the rest.
    """
    fields = [F.col("references"), F.col("year"), *[F.col(c) for c in extra]]
    latest = (
        papers.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(F.max_by(F.struct(*fields), F.col("load_seq")).alias("_latest"))
    )
    return latest.select(
        "paper_id",
        empty_if_null("_latest.references", "bigint").alias("references"),
        F.col("_latest.year").alias("year"),
        *[F.col(f"_latest.{c}").alias(c) for c in extra],
    )


def reference_sets(current: DataFrame) -> DataFrame:
    """``paper_id, refs``: each paper's distinct references (nulls dropped).

    Because ``paper_id`` is unique in ``current``, exploding ``refs`` yields
    the distinct citation set without any shuffle.
    """
    return current.select("paper_id", F.array_distinct(F.array_compact("references")).alias("refs"))


def version_conflicts(papers: DataFrame) -> DataFrame:
    """Papers loaded under at least two load sequence numbers.

    ``references_changed`` is true when the versions' reference lists (as
    ordered lists, null equal to empty) are not all the same; it compares the
    smallest and largest list, which keeps the aggregate constant-size.
    """
    refs = empty_if_null("references", "bigint")
    return (
        papers.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(
            F.count_distinct("load_seq").alias("versions"),
            F.min("load_seq").alias("first_load_seq"),
            F.max("load_seq").alias("last_load_seq"),
            F.min(refs).alias("_lo"),
            F.max(refs).alias("_hi"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "paper_id",
            F.col("versions").cast("bigint").alias("versions"),
            "first_load_seq",
            "last_load_seq",
            (F.col("_lo") != F.col("_hi")).alias("references_changed"),
        )
    )


# DuckDB SQL stating the current papers and the citation set ``edges`` over a
# ``papers`` view; query modules append their own common table expressions.
CURRENT_PAPERS_SQL = """
current_papers AS (
  SELECT paper_id, coalesce("references", []::BIGINT[]) AS refs, year
  FROM papers
  WHERE paper_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY load_seq DESC) = 1
),
listed AS (
  SELECT paper_id AS src, unnest(refs) AS dst FROM current_papers
),
edges AS (
  SELECT DISTINCT src, dst FROM listed WHERE dst IS NOT NULL
)"""

# DuckDB SQL for the version queries over a ``papers`` view.
LATEST_PER_ID_SQL = """
SELECT paper_id, load_seq, loaded_at, year, title, authors, venue, "references", abstract
FROM papers
WHERE paper_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY load_seq DESC) = 1"""

VERSION_CONFLICTS_SQL = """
SELECT paper_id,
       CAST(count(DISTINCT load_seq) AS BIGINT) AS versions,
       min(load_seq) AS first_load_seq,
       max(load_seq) AS last_load_seq,
       count(DISTINCT coalesce("references", []::BIGINT[])) > 1 AS references_changed
FROM papers
WHERE paper_id IS NOT NULL
GROUP BY paper_id
HAVING count(DISTINCT load_seq) >= 2"""

PAPER_TABLE_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT paper_id, refs AS "references", year FROM current_papers"""
