"""Closure of several bibliographies side by side, whatever form they come in."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.closure import closure_counts
from citeloom.sources import read_latest_papers
from citeloom.sources.pairs import write_summary_line
from citeloom.sources.papers import reference_sets
from citeloom.sources.table import WHOLE_LOAD, read_batches, write_batch

SOURCE_ROWS = "id string, references array<string>, year int"
REPORT = "source string, papers bigint, closed bigint, total bigint, listed bigint, prop double, listed_prop double"


class Source(NamedTuple):
    """Where a bibliography lies, and how ``read_paper_records`` reads it."""

    name: str
    path: str
    fmt: str = "tagged"
    id_type: str = "string"


def closure_of_source(spark: SparkSession, source: Source, output: str) -> tuple:
    """Loads a source into its own paper table below ``output``, answers ``REPORT`` from
    that table and writes ``Count: n, Total: m`` (closed and listed citations) beside it."""
    table = f"{output}/{source.name}-papers"
    write_batch(read_latest_papers(spark, source.path, source.fmt, source.id_type), table, "id")
    papers = read_batches(spark, table, SOURCE_ROWS).where(F.col("batch") == WHOLE_LOAD).select(F.col("id").alias("paper_id"), "references")
    closed, total = closure_counts(reference_sets(papers)).first()
    count, listed = papers.agg(F.count("*"), F.coalesce(F.sum(F.size(F.array_compact("references"))), F.lit(0))).first()
    share = lambda whole: closed / whole if whole else None
    line = spark.createDataFrame([(closed, listed)], "closed bigint, listed bigint")
    write_summary_line(line, f"{output}/{source.name}-summary", "Count: %d, Total: %d", ["closed", "listed"])
    return source.name, count, closed, total, listed, share(total), share(listed)


def closure_by_source(spark: SparkSession, sources: list[Source], output: str) -> DataFrame:
    """``REPORT`` with one row per source; sources never mix, even where ids look alike."""
    return spark.createDataFrame([closure_of_source(spark, source, output) for source in sources], REPORT)


def _closure_sql(name: str, rows: str) -> str:
    """SQL for one source over its current papers ``rows`` (``id, refs``)."""
    return f"""
{name}_listed AS (SELECT id AS src, dst FROM (SELECT id, unnest(refs) AS dst FROM {rows}) WHERE dst IS NOT NULL),
{name}_edges AS (SELECT DISTINCT src, dst FROM {name}_listed),
{name}_closed AS (
  SELECT src, dst FROM {name}_edges INTERSECT
  SELECT x.src, y.dst FROM {name}_edges x JOIN {name}_edges y ON x.dst = y.src
),
{name}_row AS (
  SELECT '{name}' AS source, (SELECT count(*) FROM {rows}) AS papers, (SELECT count(*) FROM {name}_closed) AS closed,
         (SELECT count(*) FROM {name}_edges) AS total, (SELECT count(*) FROM {name}_listed) AS listed
)"""


def closure_by_source_sql(tagged_sql: str, json_sql: str, typed_sql: str) -> str:
    """DuckDB SQL of the report over the rows of three loads (``id, references, year`` each)."""
    rows = {"tagged": tagged_sql, "json": json_sql, "typed": typed_sql}
    tables = [f'{name}_papers(id, refs, year) AS ({sql})' for name, sql in rows.items()]
    parts = [_closure_sql(name, f"{name}_papers") for name in rows]
    union = " UNION ALL ".join(f"SELECT * FROM {name}_row" for name in rows)
    return "WITH " + ",\n".join(tables + parts) + f"""
SELECT *, closed / nullif(total, 0) AS prop, closed / nullif(listed, 0) AS listed_prop FROM ({union})"""
