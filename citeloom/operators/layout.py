"""Physical layouts of the citation set for later merge-style reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.edges import distinct_edges


def cluster_edges(spark: SparkSession, current: DataFrame, path: str, files: int) -> DataFrame:
    """Write the distinct citations to ``files`` Parquet files, each holding
    one contiguous, disjoint range of citing ids, rows sorted by ``src`` then
    ``dst`` (range partitioning + in-partition sort: the secondary sort a
    merge reader wants).  Returns the written rows read back."""
    (
        distinct_edges(current)
        .repartitionByRange(files, "src")
        .sortWithinPartitions("src", "dst")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return spark.read.parquet(path)
