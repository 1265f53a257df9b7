"""The keyed paper table: Parquet folders of upserted batches.

Every load, batch or micro-batch is written by Spark to a folder of its own::

    <root>/batch=<name>/part-*.parquet     range-partitioned and sorted by key

Spark stages the files and puts the folder in place when all of them are written.
So a batch is there as a whole or not at all, a batch that runs again takes the
place of its first attempt, and no batch rewrites the rest of the table.  Readers
take the latest row of each key.

Sorted files let an id-range scan (``scan_id_range``) skip most row groups.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.ids import empty_if_null
from citeloom.session import scratch_path
from citeloom.sources.papers import CURRENT_PAPERS_SQL

# Rows of typed papers, and of records from dump and export files.
PAPER_ROWS = "paper_id bigint, references array<bigint>, year int, load_seq bigint"
RECORD_ROWS = "id string, references array<string>, year int, position struct<file_name: string, line_no: bigint>"

# The batch of a load that replaces the one before.
WHOLE_LOAD = "load"


def write_batch(rows: DataFrame, root: str, key: str, batch: str = WHOLE_LOAD) -> None:
    """Write ``rows`` as the batch of that name, in place of an earlier one.

    The earlier one stays until the new files are complete.  Without rows nothing
    changes.
    """
    (
        rows.withColumn("batch", F.lit(batch)).repartitionByRange(key).sortWithinPartitions("batch", key)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of all batches with their ``batch``; none if nothing was written yet."""
    schema = f"{schema}, batch string"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` of each key, without ``batch``."""
    others = [c for c in rows.columns if c not in (key, "batch")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def read_papers_table(spark: SparkSession, root: str) -> DataFrame:
    """``PAPER_ROWS`` of the table of typed papers at ``root``, one per paper."""
    return latest_rows(read_batches(spark, root, PAPER_ROWS), "paper_id", "load_seq")


def read_records_table(spark: SparkSession, root: str) -> DataFrame:
    """``RECORD_ROWS`` of the table of file records at ``root``, one per id."""
    return latest_rows(read_batches(spark, root, RECORD_ROWS), "id", "position")


def record_rows(records: DataFrame) -> DataFrame:
    """``RECORD_ROWS`` from the latest record of each id (later ``file_name``, then
    line), given records with ids as text and either kind of line number."""
    line = "first_line_no" if "first_line_no" in records.columns else "line_no"
    position = F.struct("file_name", F.col(line).alias("line_no")).alias("position")
    return latest_rows(records.select("id", "references", "year", position), "id", "position")


def write_bucketed(df: DataFrame, name: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, bucketed and sorted by
    ``key`` (stored at ``path`` when given).  A later equi-join on ``key``
    against a side shuffled into the same number of partitions reads this
    table without shuffling it, as a merge against a sorted store would."""
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def laid_out(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` stored once in buckets of ``key`` in the shared scratch folder.

    Jobs of many rounds join it on ``key`` in each of them: only the other side is
    shuffled, into as many partitions as the session's shuffles have."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, name)
    return write_bucketed(df.repartition(buckets, key), path.rsplit("/", 1)[1].replace("-", "_"), key, buckets, path)


def paper_table_rows(papers: DataFrame) -> DataFrame:
    """``paper_id, references, year, load_seq`` of each paper's latest record, as
    every writer of the paper table stores them."""
    return (
        papers.where(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(F.max_by(F.struct("references", "year", "load_seq"), "load_seq").alias("_r"))
        .select(
            "paper_id",
            empty_if_null("_r.references", "bigint").alias("references"),
            F.col("_r.year").alias("year"),
            F.col("_r.load_seq").alias("load_seq"),
        )
    )


def scan_id_range(table: DataFrame, start: int, n: int, key: str = "paper_id") -> DataFrame:
    """The first ``n`` rows with ``key >= start`` in key order.  The bound is
    pushed to the Parquet scan and the limit runs as a distributed top-n."""
    return table.where(F.col(key) >= F.lit(start)).orderBy(key).limit(n)


def pack_references(current: DataFrame) -> DataFrame:
    """``paper_id, packed``: references as decimal text joined with commas in
    listed order (empty string when none)."""
    return current.select(
        "paper_id",
        F.array_join(F.transform(empty_if_null("references", "bigint"), lambda r: r.cast("string")), ",").alias("packed"),
    )


def unpack_references(packed: DataFrame, column: str = "packed", element_type: str = "bigint") -> DataFrame:
    """Comma-joined reference cells back to lists, dropping empty tokens;
    order and repeats kept.  Other columns are carried along."""
    tokens = F.array_remove(F.split(F.coalesce(F.col(column), F.lit("")), ","), "")
    return packed.withColumn("references", F.transform(tokens, lambda t: t.cast(element_type))).drop(column)


# DuckDB SQL over a ``papers`` view for the table-shaped queries.
SCAN_ID_RANGE_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT paper_id, refs AS "references" FROM current_papers
WHERE paper_id >= 1000 ORDER BY paper_id LIMIT 50"""

PACK_REFERENCES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT paper_id, array_to_string(refs, ',') AS packed FROM current_papers"""

UNPACK_REFERENCES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT paper_id, refs AS "references" FROM current_papers"""
