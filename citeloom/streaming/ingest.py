"""Streaming ingest into the keyed paper table.

Each stream runs with a checkpoint location, so a stopped query restarts
where it left off.  ``foreachBatch`` reduces a micro-batch to its latest record per
id and writes it as one batch of the table, named by the stream and the
micro-batch.  One that is run again after a failure replaces itself, so nothing
is lost or doubled.  Readers take the record with the greatest order value, so
late rows count, wherever they arrive.

Dump and export files are picked up with the ``binaryFile`` source reduced
to file paths (the file bytes are not read by the stream); each micro-batch
then reads its new files with the splittable batch readers.  The number of
paths per micro-batch is bounded by ``max_files_per_trigger``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.sources import jsonl, tagged
from citeloom.sources.lines import read_text_lines
from citeloom.sources.table import paper_table_rows, record_rows, write_batch

PAPERS_SCHEMA = (
    "paper_id bigint, load_seq bigint, loaded_at timestamp, year int, title string, "
    "authors array<string>, venue string, references array<bigint>, abstract string"
)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def batch_name(checkpoint: str, batch_id: int) -> str:
    """What a stream, known by its checkpoint, calls the table batch of a micro-batch."""
    return f"stream-{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id:012d}"


def paper_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paper records arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(PAPERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_papers(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream paper records into the keyed table at ``table_root``
    (``paper_id, references, year, load_seq``), latest ``load_seq`` winning."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(paper_table_rows(batch), table_root, "paper_id", batch_name(checkpoint, batch_id))

    return _run(paper_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1, pattern: str | None = None) -> DataFrame:
    """New files under ``source`` as a stream of paths (contents not read)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    reader = reader.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(source).select("path")


def _new_paths(batch: DataFrame) -> list[str]:
    # At most max_files_per_trigger short path strings per micro-batch.
    return sorted(row["path"] for row in batch.collect())


def ingest_dump_files(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Stream tagged dump files into the keyed table (string ids); the latest
    block of an id (later file name, then later line) wins."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = _new_paths(batch)
        if not paths:
            return
        records = tagged.read_tagged(read_text_lines(spark, paths, base_path=source))
        write_batch(record_rows(records), table_root, "id", batch_name(checkpoint, batch_id))

    return _run(file_stream(spark, source, max_files_per_trigger, pattern), handle, checkpoint, available_now)


def ingest_json_files(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    rejects_root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Stream JSON-lines export files into the keyed table (string ids);
    invalid lines are appended to ``rejects_root``, one folder per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = _new_paths(batch)
        if not paths:
            return
        lines = read_text_lines(spark, paths, base_path=source).withColumnRenamed("text", "line")
        jsonl.invalid_lines(lines).write.mode("overwrite").parquet(
            f"{rejects_root}/batch={batch_id}"
        )
        write_batch(record_rows(jsonl.read_json(lines)), table_root, "id", batch_name(checkpoint, batch_id))

    return _run(file_stream(spark, source, max_files_per_trigger, pattern), handle, checkpoint, available_now)
