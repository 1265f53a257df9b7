"""Reading the text tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.session import scratch_path, short_lived_shuffles


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet in the shared scratch folder and read back.

    Cuts the lineage: later reads neither repeat the work nor depend on the
    executors that did it.  The files stay until ``discard`` removes them or the
    folder named by ``spark.checkpoint.dir`` is cleaned up.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    with short_lived_shuffles(spark):
        frame.write.parquet(path)
    found = spark.read.schema(frame.schema).parquet(path)
    _folders[found] = path
    return found


def discard(*frames: DataFrame) -> None:
    """Removes the files of tables returned by ``stored`` that nothing reads any more.

    Other frames, and those removed before, are left alone.
    """
    for frame in frames:
        path = _folders.pop(frame, None)
        if path:
            context = frame.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(frame: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """A stored ``frame`` of narrow rows, to be broadcast only if it has at most ``max_rows``.

    Above that it comes back as it is, and the join shuffles.
    """
    return F.broadcast(frame) if frame.limit(max_rows + 1).count() <= max_rows else frame


def whole_rows(frame: DataFrame, **beside: Column) -> DataFrame:
    """Every row of ``frame`` as one struct ``row``, so that no column's name can clash with those ``beside`` it."""
    return frame.select(F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("row"), *[column.alias(name) for name, column in beside.items()])


def sampled_texts(labelled: DataFrame, label_col: str, text_col: str, most: int) -> DataFrame:
    """Up to ``most`` different texts of each label, chosen by their hashes.

    Repeated texts count once, however many copies there are.  Only hashes are
    shuffled, and of each label every task passes on no more than ``most``.
    """
    rows = labelled.select(label_col, text_col).withColumn("_hash", F.xxhash64(text_col, F.lit("sample")))
    order = Window.partitionBy(label_col).orderBy("_hash")
    chosen = rows.select(label_col, "_hash").distinct().withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    return rows.join(F.broadcast(chosen.drop("_rank")), [label_col, "_hash"]).dropDuplicates([label_col, "_hash"]).select(label_col, text_col)


def mapped_rows(frame: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, batch_rows: int = 1_000) -> DataFrame:
    """``work``, a function of a partition's rows in their order, applied to every partition.

    Rows stream through it, so a partition needn't fit in memory.
    """
    target = frame.sparkSession.createDataFrame([], schema).toArrow().schema

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in work(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns))):
            rows.append(row)
            if len(rows) == batch_rows:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    return frame.mapInArrow(batches, schema)
