"""Tagged bibliography dumps: blocks of ``#``-tagged lines, one per paper.

Tags at line start: ``#*`` title, ``#@`` authors, ``#t`` year, ``#c`` venue,
``#index`` paper id, ``#%`` one reference (repeats), ``#!`` abstract.  A tag
quoted in the middle of a line is text.  Per block the id is the text after
``#index`` on the last such line, each non-empty ``#%`` value is a
reference (listed order and repeats kept), and the year is the ``#t`` text
when it is digits only.

Parsing is per line (narrow, vectorised expressions), then one grouped
aggregate per block; a block is small, so the per-block lists are bounded
by the block itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.ids import as_int32, as_year
from citeloom.sources.lines import DEFAULT_CHUNK_ROWS, assign_blocks

# Line tags read by the parser, and the kind each one marks.
INDEX_TAG = "#index"
REFERENCE_TAG = "#%"
YEAR_TAG = "#t"


def _tagged_lines(lines: DataFrame, chunk_rows: int) -> DataFrame:
    text = F.col("text")
    kind = (
        F.when(text.startswith(INDEX_TAG), F.lit("index"))
        .when(text.startswith(REFERENCE_TAG), F.lit("ref"))
        .when(text.startswith(YEAR_TAG), F.lit("year"))
    )
    value = (
        F.when(text.startswith(INDEX_TAG), F.substring(text, len(INDEX_TAG) + 1, 1 << 30))
        .when(text.startswith(REFERENCE_TAG), F.substring(text, len(REFERENCE_TAG) + 1, 1 << 30))
        .when(text.startswith(YEAR_TAG), F.substring(text, len(YEAR_TAG) + 1, 1 << 30))
    )
    return assign_blocks(lines, chunk_rows).select(
        "file_name", "block_after", "line_no", kind.alias("kind"), value.alias("value")
    )


def parse_blocks(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every block with its raw fields: ``file_name, first_line_no, id,
    references, year, index_lines, second_index_line_no``.

    ``id`` is null when the block has no ``#index`` line; ``references`` are
    the non-empty ``#%`` texts in listed order; ``year`` is null unless the
    last ``#t`` text is digits only.  Blocks are not filtered.
    """
    tagged = _tagged_lines(lines, chunk_rows)
    is_index = F.col("kind") == "index"
    is_ref = (F.col("kind") == "ref") & (F.col("value") != "")
    blocks = tagged.groupBy("file_name", "block_after").agg(
        F.min("line_no").alias("first_line_no"),
        F.max_by("value", F.when(is_index, F.col("line_no"))).alias("id"),
        F.max_by("value", F.when(F.col("kind") == "year", F.col("line_no"))).alias("_year_text"),
        F.array_sort(F.collect_list(F.when(is_ref, F.struct("line_no", "value")))).alias("_refs"),
        F.count(F.when(is_index, 1)).alias("index_lines"),
        F.array_sort(F.collect_list(F.when(is_index, F.col("line_no")))).alias("_index_nos"),
    )
    return blocks.select(
        "file_name",
        "first_line_no",
        "id",
        F.transform("_refs", lambda r: r["value"]).alias("references"),
        as_year("_year_text").alias("year"),
        F.col("index_lines").cast("bigint").alias("index_lines"),
        F.get("_index_nos", 1).alias("second_index_line_no"),
    )


def read_tagged(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One paper record per block with string ids: ``file_name,
    first_line_no, id, references, year``; blocks without a (non-empty) id
    give no row.  Ids are exact strings: case, spaces and zeros count."""
    return (
        parse_blocks(lines, chunk_rows)
        .where(F.col("id").isNotNull() & (F.col("id") != ""))
        .select("file_name", "first_line_no", "id", "references", "year")
    )


def read_tagged_int(lines: DataFrame, strict: bool = False, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Paper records with 32-bit integer ids (``007`` is 7).  A block whose id
    is not such a number gives no row and such a reference is dropped; with
    ``strict=True`` the job fails on the first one instead."""
    blocks = read_tagged(lines, chunk_rows)
    parsed = blocks.select(
        "file_name",
        "first_line_no",
        "id",
        as_int32("id").alias("_int_id"),
        "references",
        F.transform("references", lambda r: as_int32(r)).alias("_int_refs"),
        "year",
    )
    if strict:
        bad_id = F.col("_int_id").isNull()
        bad_ref = F.exists("_int_refs", lambda r: r.isNull())
        parsed = parsed.withColumn(
            "_int_id",
            F.when(
                bad_id | bad_ref,
                F.raise_error(F.concat(F.lit("unreadable integer id or reference in block with id "), F.col("id"))),
            ).otherwise(F.col("_int_id")),
        )
    return parsed.where(F.col("_int_id").isNotNull()).select(
        "file_name",
        "first_line_no",
        F.col("_int_id").alias("id"),
        F.filter("_int_refs", lambda r: r.isNotNull()).alias("references"),
        "year",
    )


def latest_blocks(records: DataFrame) -> DataFrame:
    """``id, references, year`` from the latest block of each id (later
    ``file_name``, then larger ``first_line_no``), as a keyed table holds it."""
    order = F.struct("file_name", "first_line_no")
    return (
        records.groupBy("id")
        .agg(F.max_by(F.struct("references", "year"), order).alias("_latest"))
        .select("id", F.col("_latest.references").alias("references"), F.col("_latest.year").alias("year"))
    )


def merged_papers(records: DataFrame) -> DataFrame:
    """``id, references, year`` with the references of all blocks of an id
    pooled (blocks in file order, each list in listed order, repeats kept)
    and the year of its last block, as the file-based queries see them."""
    order = F.struct("file_name", "first_line_no")
    return (
        records.groupBy("id")
        .agg(
            F.array_sort(F.collect_list(F.struct("file_name", "first_line_no", "references"))).alias("_blocks"),
            F.max_by("year", order).alias("year"),
        )
        .select("id", F.flatten(F.transform("_blocks", lambda b: b["references"])).alias("references"), "year")
    )


def validate_tagged_dump(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every defect that makes a block or reference unusable, one row per
    ``file_name, line_no, problem``:

    * ``no_id``: no ``#index`` line, or an empty id after the last one (at the
      block's first line);
    * ``two_ids``: more than one ``#index`` line (at the second);
    * ``empty_reference``: a line that is exactly ``#%``;
    * ``bad_int_id``: the last ``#index`` id is not a 32-bit integer (at that line);
    * ``bad_int_reference``: a non-empty ``#%`` value that is not one.
    """
    tagged = _tagged_lines(lines, chunk_rows)
    line_problems = tagged.where(F.col("kind") == "ref").select(
        "file_name",
        "line_no",
        F.when(F.col("value") == "", F.lit("empty_reference"))
        .when(as_int32("value").isNull(), F.lit("bad_int_reference"))
        .alias("problem"),
    )
    is_index = F.col("kind") == "index"
    blocks = tagged.groupBy("file_name", "block_after").agg(
        F.min("line_no").alias("first_line_no"),
        F.max_by("value", F.when(is_index, F.col("line_no"))).alias("id"),
        F.max(F.when(is_index, F.col("line_no"))).alias("last_index_no"),
        F.array_sort(F.collect_list(F.when(is_index, F.col("line_no")))).alias("_index_nos"),
    )
    no_id = blocks.where(F.col("id").isNull() | (F.col("id") == "")).select(
        "file_name", F.col("first_line_no").alias("line_no"), F.lit("no_id").alias("problem")
    )
    two_ids = blocks.where(F.size("_index_nos") > 1).select(
        "file_name", F.get("_index_nos", 1).alias("line_no"), F.lit("two_ids").alias("problem")
    )
    bad_id = blocks.where((F.col("id") != "") & as_int32("id").isNull()).select(
        "file_name", F.col("last_index_no").alias("line_no"), F.lit("bad_int_id").alias("problem")
    )
    return (
        line_problems.where(F.col("problem").isNotNull())
        .unionByName(no_id)
        .unionByName(two_ids)
        .unionByName(bad_id)
        .distinct()
    )


# DuckDB SQL over a ``dump_lines`` view: blocks are runs of non-empty lines
# (a running count of blank lines names them) and the per-block fields
# follow the rules above.
TAGGED_BLOCKS_SQL = r"""
lines AS (
  SELECT file_name, line_no, regexp_replace(text, '\r$', '') AS text FROM dump_lines
),
numbered AS (
  SELECT *, sum(CASE WHEN text = '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
  FROM lines
),
tagged AS (
  SELECT file_name, blk, line_no,
         CASE WHEN starts_with(text, '#index') THEN 'index'
              WHEN starts_with(text, '#%') THEN 'ref'
              WHEN starts_with(text, '#t') THEN 'year' END AS kind,
         CASE WHEN starts_with(text, '#index') THEN substr(text, 7)
              WHEN starts_with(text, '#%') THEN substr(text, 3)
              WHEN starts_with(text, '#t') THEN substr(text, 3) END AS value
  FROM numbered WHERE text <> ''
),
blocks AS (
  SELECT file_name, min(line_no) AS first_line_no,
         arg_max(value, line_no) FILTER (WHERE kind = 'index') AS id,
         arg_max(value, line_no) FILTER (WHERE kind = 'year') AS year_text,
         coalesce(list(value ORDER BY line_no) FILTER (WHERE kind = 'ref' AND value <> ''), []::VARCHAR[]) AS refs,
         list(line_no ORDER BY line_no) FILTER (WHERE kind = 'index') AS index_lines
  FROM tagged GROUP BY file_name, blk
),
records AS (
  SELECT file_name, first_line_no, id, refs,
         CASE WHEN regexp_full_match(year_text, '[0-9]+') THEN TRY_CAST(year_text AS INTEGER) END AS year
  FROM blocks WHERE id IS NOT NULL AND id <> ''
),
int_records AS (
  SELECT file_name, first_line_no, CAST(id AS INTEGER) AS id,
         list_transform(
           list_filter(refs, lambda r: regexp_full_match(r, '-?[0-9]+') AND TRY_CAST(r AS INTEGER) IS NOT NULL),
           lambda r: CAST(r AS INTEGER)) AS refs,
         year
  FROM records WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL
)"""

READ_BLOCKS_SQL = r"""WITH lines AS (
  SELECT file_name, line_no, regexp_replace(text, '\r$', '') AS text FROM dump_lines
),
numbered AS (
  SELECT *, sum(CASE WHEN text = '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk
  FROM lines
)
SELECT file_name, min(line_no) AS first_line_no, string_agg(text, chr(10) ORDER BY line_no) AS block
FROM numbered WHERE text <> '' GROUP BY file_name, blk"""

READ_TAGGED_SQL = "WITH " + TAGGED_BLOCKS_SQL + """
SELECT file_name, first_line_no, id, refs AS "references", year FROM records"""

READ_TAGGED_INT_SQL = "WITH " + TAGGED_BLOCKS_SQL + """
SELECT file_name, first_line_no, id, refs AS "references", year FROM int_records"""

MERGED_TAGGED_PAPERS_SQL = "WITH " + TAGGED_BLOCKS_SQL + """
SELECT id, flatten(list(refs ORDER BY file_name, first_line_no)) AS "references",
       list(year ORDER BY file_name DESC, first_line_no DESC)[1] AS year
FROM records GROUP BY id"""

LATEST_TAGGED_SQL = "WITH " + TAGGED_BLOCKS_SQL + """
SELECT id, refs AS "references", year FROM records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, first_line_no DESC) = 1"""

VALIDATE_TAGGED_DUMP_SQL = "WITH " + TAGGED_BLOCKS_SQL + """,
problems AS (
  SELECT file_name, line_no, 'empty_reference' AS problem FROM tagged WHERE kind = 'ref' AND value = ''
  UNION ALL
  SELECT file_name, line_no, 'bad_int_reference' FROM tagged
  WHERE kind = 'ref' AND value <> ''
    AND NOT coalesce(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL, false)
  UNION ALL
  SELECT file_name, first_line_no, 'no_id' FROM blocks WHERE id IS NULL OR id = ''
  UNION ALL
  SELECT file_name, index_lines[2], 'two_ids' FROM blocks WHERE len(index_lines) > 1
  UNION ALL
  SELECT file_name, index_lines[-1], 'bad_int_id' FROM blocks
  WHERE id <> '' AND NOT coalesce(regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL, false)
)
SELECT DISTINCT file_name, CAST(line_no AS BIGINT) AS line_no, problem FROM problems"""
