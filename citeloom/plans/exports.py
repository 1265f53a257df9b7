"""Two-stage closure through exported two-hop pairs.

Stage one writes every pair joined by a two-step path as ``a,c`` text lines
and counts the listed references while it reads the papers (an observed
metric of the same job).  Stage two reads the lines back with a fixed
schema, keeps the distinct pairs that are also direct citations (a
semi-join on the unique pair key) and reports the closed and listed counts
as job figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.closure import CLOSED_SQL
from citeloom.operators.edges import distinct_edges
from citeloom.operators.skew import salted_join
from citeloom.sources.pairs import read_pairs, write_pairs
from citeloom.sources.papers import reference_sets


def export_pairs(current: DataFrame, path: str) -> dict:
    """Write the two-hop pairs of ``current`` to ``path``; returns
    ``{"listed": n}``, the listed references counted during the same job."""
    observation = Observation("listed_references")
    observed = current.observe(observation, F.coalesce(F.sum(F.size("references")), F.lit(0)).alias("listed"))
    first = reference_sets(observed).select(F.col("paper_id").alias("src"), F.explode("refs").alias("via"))
    second = reference_sets(current).select(F.col("paper_id").alias("via"), F.col("refs").alias("_next"))
    pairs = (
        salted_join(first, second, "via", salt_by=["src"])
        .select("src", F.explode("_next").alias("dst"))
        .distinct()
    )
    write_pairs(pairs, path)
    return {"listed": int(observation.get.get("listed", 0))}


def two_hop_pairs_export(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Export the two-hop pairs to ``path`` and return the written rows."""
    figures = export_pairs(current, path)
    print(f"listed references: {figures['listed']}")
    return read_pairs(spark, path)


def closure_from_pairs(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Second stage over the pairs exported to ``path`` (exported first when
    the folder is absent): one row ``closed, total``."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path):
        listed = current.agg(F.coalesce(F.sum(F.size("references")), F.lit(0))).first()[0]
    else:
        listed = export_pairs(current, path)["listed"]
    observation = Observation("closed_pairs")
    closed_pairs = (
        read_pairs(spark, path)
        .distinct()
        .join(distinct_edges(current), ["src", "dst"], "left_semi")
        .observe(observation, F.count(F.lit(1)).alias("closed"))
    )
    closed_pairs.write.format("noop").mode("overwrite").save()
    closed = int(observation.get.get("closed", 0))
    print(f"closed: {closed}, listed: {listed}")
    return spark.createDataFrame([(closed, int(listed))], "closed bigint, total bigint")


# DuckDB SQL over a ``papers`` view: two-hop pairs that are direct citations,
# against listed references.
CLOSURE_FROM_PAIRS_SQL = "WITH " + CLOSED_SQL + """
SELECT CAST((SELECT count(*) FROM closed) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM listed) AS BIGINT) AS total"""
