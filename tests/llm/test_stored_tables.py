"""Intermediate tables kept as files."""

import os
import re

from pyspark.sql import functions as F

from citeloom.llm.tables import discard, stored
from citeloom.session import strip_scheme


def test_only_stored_tables_are_removed(spark, tmp_dir):
    given = f"{tmp_dir}/given"
    spark.range(3).write.parquet(given)
    mine, other = stored(spark.range(5), "numbers"), stored(spark.range(7), "numbers")
    folder = os.path.dirname(strip_scheme(mine.inputFiles()[0]))
    discard(mine, spark.read.parquet(given), mine.select("id"))
    discard(mine)
    assert not os.path.exists(folder)
    assert other.count() == 7 and spark.read.parquet(given).count() == 3


def test_storing_leaves_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+", blocks.getAllFiles().mkString(" ")))
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, kept = shuffles(), spark.conf.get(setting)
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
    # The count above is a query of its own, which leaves one shuffle.
    assert len(shuffles() - before) <= 1
    assert spark.conf.get(setting) == kept
