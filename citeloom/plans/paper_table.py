"""Jobs around the keyed paper table: full loads, batch upserts, queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.closure import CLOSED_SQL, closed_by_paper
from citeloom.sources.pairs import write_summary_line
from citeloom.sources.papers import reference_sets
from citeloom.sources.table import PAPER_ROWS, WHOLE_LOAD, paper_table_rows, read_batches, read_papers_table, write_batch

TABLE_COLUMNS = ["paper_id", "references", "year"]


def load_papers_table(spark: SparkSession, papers: DataFrame, root: str) -> DataFrame:
    """Write the current version of every paper to the keyed table at ``root``,
    in place of the last such load, and return what was loaded."""
    write_batch(paper_table_rows(papers), root, "paper_id")
    return read_batches(spark, root, PAPER_ROWS).where(F.col("batch") == WHOLE_LOAD).select(*TABLE_COLUMNS)


def last_loaded(spark: SparkSession, root: str) -> int | None:
    """The greatest ``load_seq`` that loads and batches, not streams, have put in the table."""
    batches = read_batches(spark, root, PAPER_ROWS).where(F.col("batch").startswith(WHOLE_LOAD))
    return batches.agg(F.max("load_seq")).first()[0]


def incremental_load(spark: SparkSession, papers: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Apply what ``papers`` holds beyond the last load to the table at ``root``, in
    ``batches`` ranges of ``load_seq``, in rising order.

    A batch is there as a whole or not at all, and its greatest ``load_seq`` with it.
    So a rerun after a stop starts with the first batch that is missing.  Any split
    into batches gives the same final table.
    """
    done = last_loaded(spark, root)
    waiting = papers if done is None else papers.where(F.col("load_seq") > done)
    bounds = waiting.agg(F.min("load_seq").alias("low"), F.max("load_seq").alias("high")).first()
    if bounds["low"] is not None:
        low, high = int(bounds["low"]) - 1, int(bounds["high"])
        step = max(1, -(-(high - low) // batches))
        for start in range(low, high, step):
            end = min(high, start + step)
            batch = paper_table_rows(waiting.where((F.col("load_seq") > start) & (F.col("load_seq") <= end)))
            write_batch(batch, root, "paper_id", f"{WHOLE_LOAD}-{end:020d}")
    return read_papers_table(spark, root).select(*TABLE_COLUMNS)


def closure_from_paper_table(
    spark: SparkSession, papers: DataFrame, root: str, summary_path: str | None = None, **plan
) -> DataFrame:
    """From the keyed paper table: ``closed`` citations (distinct, ``b`` must
    have a row), ``total`` listed references (repeats counted) and ``prop``.
    Loads the table from ``papers`` first, writes ``Count: n, Total: m`` as a
    text line and prints the three figures."""
    stored = load_papers_table(spark, papers, root)
    closed = closed_by_paper(reference_sets(stored), **plan).agg(
        F.coalesce(F.sum(F.size("closed_refs")), F.lit(0)).cast("bigint").alias("closed")
    )
    listed = stored.agg(F.coalesce(F.sum(F.size("references")), F.lit(0)).cast("bigint").alias("total"))
    result = (
        closed.unionByName(listed, allowMissingColumns=True)
        .agg(F.max("closed").alias("closed"), F.max("total").alias("total"))
        .select("closed", "total", F.try_divide(F.col("closed").cast("double"), F.col("total")).alias("prop"))
    )
    row = result.first()
    result = spark.createDataFrame([tuple(row)], "closed bigint, total bigint, prop double")  # computed once
    write_summary_line(result, summary_path or f"{root}-summary", "Count: %d, Total: %d", ["closed", "total"])
    print(f"Count: {row['closed']}, Total: {row['total']}, Prop: {row['prop']}")
    return result


# DuckDB SQL over a ``papers`` view: closed citations against listed ones.
CLOSURE_FROM_PAPER_TABLE_SQL = "WITH " + CLOSED_SQL + """
SELECT CAST((SELECT count(*) FROM closed) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM listed) AS BIGINT) AS total,
       CAST((SELECT count(*) FROM closed) AS DOUBLE) / nullif((SELECT count(*) FROM listed), 0) AS prop"""
