"""Reports kept up to date while paper records stream in.

Both reports run in ``foreachBatch`` over a checkpointed stream and compare the
paper table before a micro-batch with the table after it.  The table keeps every
micro-batch apart, so both states can be read at any time, and a micro-batch that
runs again after a failure writes the same figures over its first attempt.

* Citation counts: each replaced record withdraws one citation per distinct
  reference it listed and the new record adds one per distinct reference it
  lists.  Only the counts that change are written.
* Closure summary: a replaced record can change the closed citations of the paper
  itself and of every paper citing it.  Exactly those papers are recomputed, before
  and after, and the change is added to the previous summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.operators.closure import closure_counts, closure_triplets_between
from citeloom.streaming.ingest import _run, batch_name, paper_stream
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets
from citeloom.sources.table import PAPER_ROWS, latest_rows, paper_table_rows, read_batches, write_batch


COUNT_ROWS = "paper_id bigint, citers bigint, changed_in bigint"


def _before(rows: DataFrame, batch: str) -> DataFrame:
    """Table rows without those of the batch that is being written."""
    return rows.where(F.col("batch") != batch)


def _citation_deltas(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``paper_id, delta``: +1 per distinct reference of each winning new
    record, -1 per distinct reference of the record it replaces."""
    old = stored.select("paper_id", F.col("references").alias("_old_refs"), F.col("load_seq").alias("_old_seq"))
    changed = (
        new_rows.join(old, "paper_id", "left")
        .where(F.col("_old_seq").isNull() | (F.col("load_seq") > F.col("_old_seq")))
        .select("paper_id", "references", "_old_refs")
    )
    cited = lambda name: F.explode(F.array_distinct(F.array_compact(name))).alias("cited")
    added = changed.select(cited("references"), F.lit(1).alias("delta"))
    removed = changed.where(F.col("_old_refs").isNotNull()).select(cited("_old_refs"), F.lit(-1).alias("delta"))
    return added.unionByName(removed).groupBy(F.col("cited").alias("paper_id")).agg(F.sum("delta").alias("delta"))


def citation_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """``paper_id, citers`` of every paper that is cited, as of the last micro-batch."""
    counts = latest_rows(read_batches(spark, counts_root, COUNT_ROWS), "paper_id", "changed_in")
    return counts.where("citers > 0").select("paper_id", "citers")


def track_citation_counts(
    spark: SparkSession,
    source: str,
    table_root: str,
    counts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the number of distinct current citing papers per cited id at
    ``counts_root`` while records stream into the table at ``table_root``; read it
    with ``citation_counts``.  Both start empty."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, rows = batch_name(checkpoint, batch_id), paper_table_rows(batch)
        stored = latest_rows(_before(read_batches(spark, table_root, PAPER_ROWS), name), "paper_id", "load_seq")
        known = latest_rows(_before(read_batches(spark, counts_root, COUNT_ROWS), name), "paper_id", "changed_in")
        changed = _citation_deltas(rows, stored).where("delta <> 0").join(known, "paper_id", "left").select(
            "paper_id", (F.coalesce("citers", F.lit(0)) + F.col("delta")).alias("citers"), F.lit(batch_id).cast("bigint").alias("changed_in")
        )
        write_batch(changed, counts_root, "paper_id", name)
        write_batch(rows, table_root, "paper_id", name)

    return _run(paper_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def track_closure_summary(
    spark: SparkSession,
    source: str,
    table_root: str,
    summary_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``closed, total, prop`` to ``summary_root`` (one ``batch=<id>``
    folder per micro-batch) for the table at ``table_root``.

    Only papers whose closure can change are recomputed: the papers in the
    micro-batch and the papers citing them.  Their closed and distinct
    citation counts are computed on the table before the batch and on the
    table after it, and the difference is added to the previous summary.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name, rows = batch_name(checkpoint, batch_id), paper_table_rows(batch)
        write_batch(rows, table_root, "paper_id", name)
        table = read_batches(spark, table_root, PAPER_ROWS)
        ids = rows.select("paper_id")
        new_row = _affected_counts(latest_rows(table, "paper_id", "load_seq"), ids).first()
        old_row = _affected_counts(latest_rows(_before(table, name), "paper_id", "load_seq"), ids).first()
        if batch_id == 0:  # the table may have been loaded before the stream began
            previous = closure_counts(reference_sets(latest_rows(_before(table, name), "paper_id", "load_seq"))).first()
        else:
            previous = _summary_before(spark, summary_root, batch_id)
        closed = previous[0] + new_row[0] - old_row[0]
        total = previous[1] + new_row[1] - old_row[1]
        result = spark.createDataFrame(
            [(closed, total, closed / total if total else None)], "closed bigint, total bigint, prop double"
        )
        result.write.mode("overwrite").parquet(f"{summary_root}/batch={batch_id}")

    return _run(paper_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def _affected_counts(snapshot: DataFrame, ids: DataFrame) -> DataFrame:
    """One row ``closed, total`` over the papers in ``ids`` and their citers
    in ``snapshot`` (``paper_id, references``)."""
    refs = reference_sets(snapshot.select("paper_id", "references"))
    cites_changed = (
        refs.select("paper_id", F.explode("refs").alias("_cited"))
        .join(ids.select(F.col("paper_id").alias("_cited")), "_cited", "left_semi")
        .select("paper_id")
    )
    affected = ids.select("paper_id").unionByName(cites_changed)
    citing = refs.join(affected, "paper_id", "left_semi")
    closed = (
        closure_triplets_between(citing, refs)
        .groupBy("src")
        .agg(F.count_distinct("dst").alias("_c"))
        .agg(F.sum("_c").alias("closed"))
    )
    total = citing.agg(F.sum(F.size("refs")).alias("total"))
    return closed.unionByName(total, allowMissingColumns=True).agg(
        F.coalesce(F.max("closed"), F.lit(0)).cast("bigint").alias("closed"),
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def _summary_before(spark: SparkSession, summary_root: str, batch_id: int) -> tuple[int, int]:
    """Cumulative ``closed, total`` of the last batch before ``batch_id``."""
    rows = spark.read.parquet(summary_root).where(F.col("batch") < batch_id)
    last = rows.orderBy(F.desc("batch")).select("closed", "total").first()
    return (0, 0) if last is None else (int(last["closed"]), int(last["total"]))


def latest_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """The summary row of the last processed micro-batch."""
    rows = spark.read.parquet(summary_root)
    return rows.orderBy(F.desc("batch")).limit(1).select("closed", "total", "prop")


# DuckDB SQL over a ``papers`` view: what the counts hold after the stream.
CITER_COUNTS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT dst AS paper_id, CAST(count(*) AS BIGINT) AS citers FROM edges GROUP BY dst"""
