"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies.  Among all rates
that meet each source's word target, entropy balancing takes those closest to 1
in relative entropy: an exponential tilt in the document's size, stopped at the
most copies allowed.  The tilt of a source solves a convex problem in one
variable, by Newton steps that Spark computes over counts of sizes.  Rates then
become whole copies by passing the rounding error on from document to document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.llm.tables import small_side, stored, table

_UNIT = 1 << 20  # rates are summed as integers, so that no order of summation matters


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    squeezed = F.regexp_replace(spaced, " {2,}", " ")
    words = F.length(squeezed) - F.length(F.replace(squeezed, F.lit(" "), F.lit(""))) + 1
    return F.coalesce(F.when(squeezed == "", 0).otherwise(words), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn, those
    without words too, and share ``total_share`` of all words.  A target stops at ``most_copies`` times
    its source; the excess goes to the others by weight.  Filling by weight
    saturates sources in the order of size per weight, so one running sum over
    that order finds the final level.  There is one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("level", F.col("room") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(total_share))
        .withColumn("before", F.coalesce(F.sum("room").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("fill", (F.col("total") - F.col("before")) / F.col("open"))
    )
    # The first source that its share doesn't fill sets the level for all after it.
    level = F.min(F.when(F.col("fill") < F.col("level"), F.struct("level", "fill"))).over(everything)["fill"]
    target = F.least("room", F.coalesce(level * F.col("weight"), F.col("room")))
    return filled.select("source", "source_size", target.alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most_copies: int = 2, tolerance: float = 1e-6, max_steps: int = 60) -> DataFrame:
    """(source, tilt) with which the sources' rates meet their targets.

    ``sizes`` has (source, size, n).  Each step evaluates the dual's gradient
    and curvature for all sources in one aggregation.  A Newton step that leaves
    the bracket known to hold the solution is replaced by halving the bracket.
    A tilt is per mean document size, so the bracket is free of the unit.
    """
    stats = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.max("size").alias("largest"), F.min("size").alias("smallest"))
    state = targets.join(stats, targets["source"].eqNullSafe(stats["source"])).select(
        targets["source"], "target", "mean",
        # Beyond these, even the smallest document is at the cap, or all rates are next to 0.
        F.lit(0.0).alias("tilt"), (-F.lit(50.0) * F.col("mean") / F.col("smallest")).alias("low"),
        (F.lit(1.0) * F.log(F.lit(float(most_copies))) * F.col("mean") / F.col("smallest")).alias("high"), F.lit(False).alias("done"),
    )
    state = stored(state, "mixing-tilts")
    for _ in range(max_steps):
        s, h = state.alias("s"), sizes.alias("h")
        x = F.col("h.size") / F.col("s.mean")
        raw = F.exp(F.least(F.col("s.tilt") * x, F.lit(50.0)))
        words = F.col("h.size") * F.col("h.n")
        sums = (
            h.join(small_side(state).alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
            .groupBy("s.source", "s.target", "s.mean", "s.tilt", "s.low", "s.high")
            .agg(F.sum(words * F.least(raw, F.lit(float(most_copies)))).alias("taken"),
                 F.sum(F.when(raw < most_copies, words * raw * x).otherwise(0.0)).alias("slope"))
        )
        gap = F.col("taken") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        done = F.abs(gap) <= F.greatest(F.lit(tolerance) * F.col("target"), F.lit(1e-3))
        state = stored(
            sums.select("source", "target", "mean", low.alias("low"), high.alias("high"), done.alias("done"), "tilt", step.alias("step"))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2)).drop("step"),
            "mixing-tilts",
        )
        if state.where("not done").isEmpty():
            return state.select("source", "tilt", "mean")
    raise RuntimeError(f"entropy balancing has not converged in {max_steps} steps")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_copies: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``taken`` (words taken, repeats
    counted), ``copies`` and ``rate``.  A document without words has rate 1, and
    is taken once.  Rows without a source form a source of their own; repeated
    rows count each.  The result doesn't depend on partitions or row order.
    Other columns are ignored.
    """
    read = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "mixing-sizes",
    )
    sizes = stored(read.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mixing-counts")
    targets = stored(
        source_targets(read.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_copies).where("source_size > 0"),
        "mixing-targets",
    )
    tilts = balance(sizes, targets, most_copies)
    known = targets.join(tilts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    known = stored(known, "mixing-solution").withColumnRenamed("source", "_source")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))), F.lit(float(most_copies)))
    )
    rated = read.join(small_side(known), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.round(rate * _UNIT).cast("bigint").alias("rate"),
    )
    # A total order over all rows, cut into ranges, gives running sums without a
    # task per source.  Neighbours have nearly the same size, so an error of half
    # a copy that is passed on costs only the difference between two sizes.
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64("doc_id"), F.col("doc_id"), F.col("rate")]
    ranged = stored(rated.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mixing-order")
    totals = ranged.groupBy("part").agg(F.sum("rate").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("offset") + F.sum("rate").over(running) + _UNIT // 2
    whole = lambda x: F.floor(x / _UNIT)
    return (
        ranged.join(F.broadcast(offsets), "part").withColumn("upto", upto)
        .withColumn("copies", whole(F.col("upto")) - whole(F.col("upto") - F.col("rate")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                "copies", (F.col("rate") / _UNIT).alias("rate"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of every document for a mix of one and a half times the corpus."""
    return mix_sources(table(spark, data_dir, "documents"))
