"""Jobs that read bibliography dump files by path.

Tagged dumps and JSON-lines exports are read with Spark's splittable text
reader (``read_text_lines``), so one large file is spread over many tasks.
Loaders keep the latest record per id in the keyed table; the closure jobs
pool the references of every record of an id, as a file-based count does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.closure import closure_counts
from citeloom.session import checkpoint_root
from citeloom.sources import jsonl, read_paper_records, tagged
from citeloom.sources.lines import read_text_lines
from citeloom.sources.pairs import write_summary_line
from citeloom.sources.table import RECORD_ROWS, WHOLE_LOAD, read_batches, record_rows, write_batch


def dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, text`` of the tagged dump files under ``path``."""
    return read_text_lines(spark, path)


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of the JSON-lines files under ``path``."""
    return read_text_lines(spark, path).withColumnRenamed("text", "line")


def _loaded(records: DataFrame, table_root: str) -> DataFrame:
    """``id, references, year`` of the latest record of each id, written to the keyed
    table at ``table_root`` in place of the last load."""
    write_batch(record_rows(records), table_root, "id")
    rows = read_batches(records.sparkSession, table_root, RECORD_ROWS)
    return rows.where(F.col("batch") == WHOLE_LOAD).select("id", "references", "year")


def load_tagged_dump(spark: SparkSession, path: str, table_root: str) -> DataFrame:
    """Load the tagged dump into the keyed table (string ids, the latest
    block of an id wins) and return what was loaded.  The last load stays in
    place until this one is complete."""
    return _loaded(tagged.read_tagged(dump_lines(spark, path)), table_root)


def load_json_dump(spark: SparkSession, path: str, table_root: str, rejects_path: str | None = None) -> DataFrame:
    """Load the JSON-lines export into the keyed table (string ids, the
    latest valid line of an id wins).  Invalid lines are written to
    ``rejects_path`` (default: beside the table)."""
    lines = export_lines(spark, path)
    jsonl.invalid_lines(lines).write.mode("errorifexists").parquet(rejects_path or f"{table_root}-rejects")
    return _loaded(jsonl.read_json(lines), table_root)


def _pooled(records: DataFrame) -> DataFrame:
    """Distinct pooled references per id, checkpointed: the closure plan reads
    them in several branches, and re-reading the files in each branch would
    repeat the scan, the line numbering and the block assembly."""
    checkpoint_root(records.sparkSession)
    return (
        records.groupBy(F.col("id").alias("paper_id"))
        .agg(F.array_distinct(F.flatten(F.collect_list("references"))).alias("refs"))
        .checkpoint()
    )


def _counted(records: DataFrame, output: str | None, **plan) -> DataFrame:
    """``closed, total`` of the pooled records, computed once for both the
    returned row and the text line written to ``output``."""
    result = closure_counts(_pooled(records), **plan)
    if output:
        result = records.sparkSession.createDataFrame([tuple(result.first())], "closed bigint, total bigint")
        write_summary_line(result, output, "(%d,%d)", ["closed", "total"])
    return result


def closure_from_files(
    spark: SparkSession, path: str, fmt: str = "tagged", id_type: str = "string", output: str | None = None,
    strict: bool = False, **plan,
) -> DataFrame:
    """``closed, total`` straight from the files under ``path``, of any form that
    ``read_paper_records`` knows: records of one id are pooled, ``total`` is the
    number of distinct citations.  Unreadable values are dropped, or fail the
    job when ``strict``.  Writes ``(closed,total)`` to ``output`` when given."""
    return _counted(read_paper_records(spark, path, fmt, id_type, strict), output, **plan)


def closure_from_tagged(
    spark: SparkSession, path: str, id_type: str = "string", output: str | None = None, strict: bool = False, **plan
) -> DataFrame:
    """``closure_from_files`` for a tagged dump with ``string`` (exact text) or
    ``int`` (32-bit) ids."""
    return closure_from_files(spark, path, "tagged", id_type, output, strict, **plan)


def closure_from_json_uuid(
    spark: SparkSession, path: str, output: str | None = None, strict: bool = False, **plan
) -> DataFrame:
    """``closure_from_files`` for a JSON-lines export with UUID ids (compared
    lower-cased)."""
    return closure_from_files(spark, path, "json", "uuid", output, strict, **plan)


def _closure_over(records_cte: str) -> str:
    """DuckDB SQL counting closed and distinct citations over pooled records
    (``id, refs``) named by ``records_cte``."""
    return f""",
pooled_edges AS (
  SELECT DISTINCT id AS src, dst FROM (SELECT id, unnest(refs) AS dst FROM {records_cte}) WHERE dst IS NOT NULL
),
pooled_closed AS (
  SELECT src, dst FROM pooled_edges
  INTERSECT
  SELECT x.src, y.dst FROM pooled_edges x JOIN pooled_edges y ON x.dst = y.src
)
SELECT CAST((SELECT count(*) FROM pooled_closed) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM pooled_edges) AS BIGINT) AS total"""


# DuckDB SQL for the file-based counts over the stored line tables.
CLOSURE_FROM_TAGGED_STRING_SQL = "WITH " + tagged.TAGGED_BLOCKS_SQL + _closure_over("records")
CLOSURE_FROM_TAGGED_INT_SQL = "WITH " + tagged.TAGGED_BLOCKS_SQL + _closure_over("int_records")
CLOSURE_FROM_JSON_UUID_SQL = "WITH " + jsonl.JSON_FIELDS_SQL + _closure_over("uuid_records")
