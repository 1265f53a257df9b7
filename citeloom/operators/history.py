"""When each citation was listed, and the citation graph at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.ids import empty_if_null


def citation_history(papers: DataFrame) -> DataFrame:
    """``paper_id, cited, from_seq, until_seq`` from all loaded records: one row for each
    stretch of consecutive versions of a paper that list an id.

    ``from_seq`` is the ``load_seq`` of the first of these versions, ``until_seq`` that of
    the version that dropped the id, or null while it is listed.  Only the changes
    between neighbouring versions are taken apart, so a long list that is loaded again
    and again adds rows only where it differs.
    """
    refs = F.array_distinct(F.array_compact(empty_if_null("references", "bigint")))
    versions = papers.where("paper_id is not null").select("paper_id", "load_seq", refs.alias("refs")).dropDuplicates(["paper_id", "load_seq"])
    before = F.coalesce(F.lag("refs").over(Window.partitionBy("paper_id").orderBy("load_seq")), F.array().cast("array<bigint>"))
    changes = versions.withColumn("before", before)
    change = lambda ids, listed: F.transform(ids, lambda cited: F.struct(cited.alias("cited"), F.lit(listed).alias("listed")))
    both = F.concat(change(F.array_except("refs", "before"), True), change(F.array_except("before", "refs"), False))
    events = changes.select("paper_id", "load_seq", F.explode(both).alias("event")).select("paper_id", "event.*", "load_seq")
    following = F.lead("load_seq").over(Window.partitionBy("paper_id", "cited").orderBy("load_seq"))
    return events.withColumn("until_seq", following).where("listed").select("paper_id", "cited", F.col("load_seq").alias("from_seq"), "until_seq")


def citations_at(history: DataFrame, load_seq: int) -> DataFrame:
    """``src, dst``: the distinct citations of the current papers after all records up to ``load_seq``."""
    listed = (F.col("from_seq") <= load_seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > load_seq))
    return history.where(listed).select(F.col("paper_id").alias("src"), F.col("cited").alias("dst"))


# DuckDB SQL over a ``papers`` view: every listed id per version, numbered by stretch.
CITATION_HISTORY_SQL = """
WITH versions AS (
  SELECT paper_id, load_seq, list_distinct(coalesce(any_value("references"), []::BIGINT[])) AS refs,
         row_number() OVER (PARTITION BY paper_id ORDER BY load_seq) AS version,
         lead(load_seq) OVER (PARTITION BY paper_id ORDER BY load_seq) AS next_seq
  FROM papers WHERE paper_id IS NOT NULL GROUP BY paper_id, load_seq
),
listed AS (
  SELECT *, version - row_number() OVER (PARTITION BY paper_id, cited ORDER BY version) AS stretch
  FROM (SELECT paper_id, load_seq, version, next_seq, unnest(refs) AS cited FROM versions) WHERE cited IS NOT NULL
)
SELECT paper_id, cited, min(load_seq) AS from_seq, arg_max(struct_pack(s := next_seq), version).s AS until_seq
FROM listed GROUP BY paper_id, cited, stretch"""
