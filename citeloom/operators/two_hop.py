"""Two-step citation paths ``a → b → c`` and what is built from them.

All joins here are on the middle paper ``b`` and go through ``salted_join``:
a hub cited by a large share of the corpus would otherwise send all of its
citers to one task.  The path count is the sum over ``b`` of
``in(b) · out(b)``, so these outputs are large by nature; the closure
queries avoid them (see ``citeloom.operators.closure``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.edges import citation_edges
from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, hot_keys, salted_join
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets


def two_hop_lists(current: DataFrame, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT) -> DataFrame:
    """``src, via, next`` for every distinct citation ``(src, via)`` of a paper ``via``
    with a row: ``next`` is its list of distinct references."""
    refs = reference_sets(current)
    first = refs.select(F.col("paper_id").alias("src"), F.explode("refs").alias("via"))
    second = refs.select(F.col("paper_id").alias("via"), F.col("refs").alias("next"))
    return salted_join(first, second, "via", salt_by=["src"], bytes_per_split=bytes_per_split).select("src", "via", "next")


def two_hop_paths(current: DataFrame, **plan) -> DataFrame:
    """Every ``src, via, dst`` with ``(src, via)`` and ``(via, dst)`` distinct
    citations.  Rows are distinct because each paper's list is."""
    return two_hop_lists(current, **plan).select("src", "via", F.explode("next").alias("dst"))


def two_hop_path_count(current: DataFrame) -> int:
    """The number of rows of ``two_hop_paths``, from degrees alone."""
    refs = reference_sets(current)
    cited = refs.select(F.explode("refs").alias("paper_id")).groupBy("paper_id").agg(F.count("*").alias("citers"))
    paths = cited.join(refs.select("paper_id", F.size("refs").alias("listed")), "paper_id")
    return paths.agg(F.coalesce(F.sum(F.col("citers") * F.col("listed")), F.lit(0))).first()[0]


def two_hop_grouped(
    current: DataFrame,
    bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT,
) -> DataFrame:
    """The two-hop bag with its middle paper: for every listed reference ``b``
    of a paper ``a`` and every listed reference ``c`` of paper ``b``, one
    ``src=a, via=b, dst=c`` row.  Repeats multiply; ``b`` without a row adds
    nothing.  Each middle paper's list is joined once to its listed citers,
    then expanded in-row."""
    first = citation_edges(current).select("src", F.col("dst").alias("via"))
    second = current.select(F.col("paper_id").alias("via"), F.col("references").alias("_next"))
    return salted_join(
        first, second, "via", salt_by=["src"], bytes_per_split=bytes_per_split
    ).select("src", "via", F.explode("_next").alias("dst"))


def two_hop_merge(current: DataFrame, bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT) -> DataFrame:
    """The two-hop bag without the middle paper: listed citations joined to
    the paper table on the cited id with a sort-merge join, then expanded.
    Equal, as a bag, to ``two_hop_grouped`` with ``via`` dropped.

    When the paper table is stored bucketed by id (``citeloom.sources.table``)
    the table side of the merge needs no shuffle.  Hubs, whose citers would all
    meet in one task of the merge, are joined apart from it, with salts.
    """
    first = citation_edges(current).select("src", F.col("dst").alias("via"))
    table = current.select(F.col("paper_id").alias("via"), F.col("references").alias("_next"))
    hubs = F.broadcast(hot_keys(first, "via", bytes_per_split))
    merged = first.join(hubs, "via", "left_anti").join(table.hint("merge"), "via")
    split = salted_join(first.join(hubs, "via", "left_semi"), table.join(hubs, "via", "left_semi"), "via", hot=hubs)
    return merged.unionByName(split).select("src", F.explode("_next").alias("dst"))


def two_hop_pairs(current: DataFrame, **plan) -> DataFrame:
    """Distinct ``src, dst`` joined by some two-step path (partial
    aggregation drops repeats before the shuffle)."""
    return two_hop_paths(current, **plan).select("src", "dst").distinct()


def two_hop_sets(current: DataFrame, **plan) -> DataFrame:
    """``paper_id, two_hop``: per paper the ascending set of papers reachable
    in exactly two steps."""
    return (
        two_hop_paths(current, **plan)
        .groupBy(F.col("src").alias("paper_id"))
        .agg(F.array_sort(F.collect_set("dst")).alias("two_hop"))
    )


# DuckDB SQL for the two-hop queries over a ``papers`` view.
TWO_HOP_PATHS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src, x.dst AS via, y.dst FROM edges x JOIN edges y ON x.dst = y.src"""

TWO_HOP_PAIRS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT DISTINCT x.src, y.dst FROM edges x JOIN edges y ON x.dst = y.src"""

TWO_HOP_SETS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src AS paper_id, list_sort(list(DISTINCT y.dst)) AS two_hop
FROM edges x JOIN edges y ON x.dst = y.src GROUP BY x.src"""

TWO_HOP_GROUPED_SQL = "WITH " + CURRENT_PAPERS_SQL + """,
bag AS (SELECT src, dst FROM listed WHERE dst IS NOT NULL)
SELECT x.src, x.dst AS via, y.dst
FROM bag x JOIN current_papers p ON p.paper_id = x.dst
JOIN bag y ON y.src = p.paper_id"""

TWO_HOP_MERGE_SQL = "WITH " + CURRENT_PAPERS_SQL + """,
bag AS (SELECT src, dst FROM listed WHERE dst IS NOT NULL)
SELECT x.src, y.dst
FROM bag x JOIN current_papers p ON p.paper_id = x.dst
JOIN bag y ON y.src = p.paper_id"""
