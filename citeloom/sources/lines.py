"""Line-oriented dump files: reading them, numbering lines, cutting blocks.

A dump file is a sequence of lines; records are maximal runs of non-empty
lines (blank lines separate them, however many).  Files can be far larger
than one task, so neither step assumes a file fits in one partition:

* ``read_text_lines`` reads files with Spark's splittable text reader and
  numbers each file's lines exactly: every split counts its own lines, a
  small per-split summary is turned into running offsets, and each line
  adds its position inside the split.
* ``assign_blocks`` finds, for each non-empty line, the blank line before it
  (its block key) without a window over a whole file: lines are cut into
  chunks of ``chunk_rows`` consecutive line numbers and chunks into groups,
  the last blank line is carried forward over per-chunk and per-group
  summaries, and every in-chunk or in-group window is bounded by
  ``chunk_rows`` rows.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.functions.ids import strip_trailing_cr

DEFAULT_CHUNK_ROWS = 4096


def read_text_lines(spark: SparkSession, path: str | list[str], base_path: str | None = None) -> DataFrame:
    """Read text files into ``file_name, line_no, text``.

    ``line_no`` is the 1-based physical line number within the file; the
    text keeps no ``\\n``, which alone ends a line; the ``\\r`` of CRLF files is left
    to the parsers.  ``file_name`` is the ``file_name`` partition column when the
    files are laid out as ``file_name=<name>/part-*`` folders (the parts of
    one name are read in part order as one file), else the file's path below the
    deepest folder that holds all files, which is the base name in a flat folder.
    ``base_path`` is the layout's root when ``path`` lists individual files.
    """
    reader = spark.read.option("lineSep", "\n")
    reader = reader.option("basePath", base_path) if base_path else reader
    raw = reader.text(path)
    has_name_column = "file_name" in raw.columns
    if has_name_column:
        name = F.col("file_name")
    else:
        # Spark writes the slashes after a scheme in two ways.
        folders = [re.sub("/+", "/", file).split("/")[:-1] for file in raw.inputFiles()]
        shared = os.path.commonprefix(folders)  # whole path parts, as these are lists
        name = F.array_join(F.slice(F.split(F.col("_metadata.file_path"), "/+"), len(shared) + 1, 1_000), "/")
    lines = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
    )
    # One row per split: how many lines it holds and where its row ids begin.
    splits = lines.groupBy("file_name", "_path", "_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    # Parts of one name are ordered by path length, then path, so part-100000
    # follows part-99999; splits of one part follow their byte offsets.
    in_file = Window.partitionBy("file_name").orderBy(F.length("_path"), "_path", "_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_path", "_start", "_first_row", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_offset")
    )
    return lines.join(offsets, ["_path", "_start"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "text",
    )


def assign_blocks(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Non-empty lines with their block: adds ``block_after``, the line number
    of the blank line before the block (null for a file's first block).

    ``lines`` is ``file_name, line_no, text`` with ``(file_name, line_no)``
    unique; a trailing ``\\r`` is removed from ``text`` first.  Extra columns
    are carried along.

    The last blank line is carried forward on two levels: within chunks of
    ``chunk_rows`` line numbers, over the chunks of a group of ``chunk_rows``
    chunks, and over the groups of a file.  Every window but the last holds
    at most ``chunk_rows`` rows; the last holds one row per
    ``chunk_rows ** 2`` line numbers of a file.
    """
    clean = (
        lines.withColumn("text", strip_trailing_cr("text"))
        .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_rows)))
        .withColumn("_group", F.floor(F.col("_chunk") / F.lit(chunk_rows)))
    )
    blank_no = F.when(F.col("text") == "", F.col("line_no"))
    before = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = clean.withColumn("_local_blank", F.max(blank_no).over(before))

    # Grouped on the window's own partitioning: no second shuffle of the lines.
    chunks = (
        local.groupBy("file_name", "_chunk")
        .agg(F.max(blank_no).alias("_last_blank"))
        .withColumn("_group", F.floor(F.col("_chunk") / F.lit(chunk_rows)))
    )
    in_group = Window.partitionBy("file_name", "_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_group_blank", F.max("_last_blank").over(in_group))
    groups = chunks.groupBy("file_name", "_group").agg(F.max("_last_blank").alias("_group_last"))
    in_file = Window.partitionBy("file_name").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("file_name", "_group", F.max("_group_last").over(in_file).alias("_file_blank"))
    carried = chunks.join(groups, ["file_name", "_group"], "left").select(
        "file_name", "_chunk", F.coalesce("_group_blank", "_file_blank").alias("_carried_blank")
    )
    return (
        local.where(F.col("text") != "")
        .join(carried, ["file_name", "_chunk"], "left")
        .withColumn("block_after", F.coalesce("_local_blank", "_carried_blank"))
        .drop("_chunk", "_group", "_local_blank", "_carried_blank")
    )


def read_blocks(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``file_name, first_line_no, block``: one row per blank-line-separated
    block, its lines joined with ``\\n``.  Independent of how files are split."""
    return (
        assign_blocks(lines, chunk_rows)
        .groupBy("file_name", "block_after")
        .agg(F.min("line_no").alias("first_line_no"), F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
        .select("file_name", "first_line_no", F.array_join(F.transform("_lines", lambda x: x["text"]), "\n").alias("block"))
    )
