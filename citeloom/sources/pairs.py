"""Text sinks and sources between stages: pair lines and result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_pairs(pairs: DataFrame, path: str, observe: dict | None = None) -> dict:
    """Write ``src, dst`` rows as ``src,dst`` text lines (no header) to a new
    folder.  ``observe`` maps names to aggregate columns counted over the rows
    while they are written (no second pass); their values are returned."""
    out = pairs.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))
    observation = None
    if observe:
        observation = Observation("pairs_export")
        out = out.observe(observation, *[c.alias(n) for n, c in observe.items()])
    out.write.mode("errorifexists").text(path)
    return dict(observation.get) if observation is not None else {}


def read_pairs(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read ``src,dst`` lines back with a fixed schema (no inference)."""
    return spark.read.schema(f"src {id_type}, dst {id_type}").option("mode", "FAILFAST").csv(path)


def write_summary_line(summary: DataFrame, path: str, template: str, columns: list[str]) -> None:
    """Write a one-row result as a single text line, e.g. ``(%d,%d)`` or
    ``Count: %d, Total: %d``, to a new folder."""
    line = summary.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value"))
    line.coalesce(1).write.mode("errorifexists").text(path)
