"""Closed citations: the corpus-level question this library is built around.

``E`` is the set of distinct citations ``(a, c)``.  A citation is *closed*
when some paper ``b`` (``a`` or ``c`` included) has ``(a, b)`` and ``(b, c)``
in ``E``.  Self-citations are kept: a paper citing itself closes all of its
citations, and every citation of a self-citing paper is closed.

Plan
----
For paper ``a`` the closed references are the union over ``b`` in
``refs(a)`` of ``refs(a) ∩ refs(b)``.  The default ("fused") plan explodes
each paper's distinct reference array to ``b`` while keeping the array,
joins ``b`` to its own array and intersects in-row.  It needs one join and
never materialises or shuffles the two-hop paths, which outnumber the
citations by a wide margin.

The fused plan copies ``refs(a)`` once per reference, which is quadratic in
a paper's out-degree.  Papers listing more than ``fused_max_refs``
references take the path plan instead: explode to ``(a, b)``, join ``b``'s
edges to get candidates ``(a, c)`` and keep those in ``E`` with a semi-join
on the unique pair key.

Both joins are on the cited id ``b`` and go through ``salted_join`` so that
hub papers cited by a large share of the corpus are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.operators.skew import DEFAULT_BYTES_PER_SPLIT, ROW_BYTES, hot_keys, salted_join
from citeloom.operators.two_hop import two_hop_grouped, two_hop_merge, two_hop_paths
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets

DEFAULT_FUSED_MAX_REFS = 1000


def closure_triplets(
    refs: DataFrame,
    fused_max_refs: int = DEFAULT_FUSED_MAX_REFS,
    bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT,
) -> DataFrame:
    """Distinct ``src, via, dst`` with ``(src, via)``, ``(via, dst)`` and
    ``(src, dst)`` all citations.  ``refs`` is ``paper_id, refs`` with
    distinct references per paper (``reference_sets``)."""
    return closure_triplets_between(refs, refs, fused_max_refs, bytes_per_split)


def closure_triplets_between(
    citing: DataFrame,
    refs: DataFrame,
    fused_max_refs: int = DEFAULT_FUSED_MAX_REFS,
    bytes_per_split: int = DEFAULT_BYTES_PER_SPLIT,
) -> DataFrame:
    """Closure triplets whose citing paper comes from ``citing`` (a subset of
    ``refs``, e.g. a sample); middle papers come from all of ``refs``."""
    sources = citing.select(F.col("paper_id").alias("src"), F.col("refs").alias("src_refs"))
    middles = refs.select(F.col("paper_id").alias("via"), F.col("refs").alias("via_refs"))
    # One join serves both plans; heavy papers do not carry their own list.
    light = F.size("src_refs") <= F.lit(fused_max_refs)
    # Hub papers by the bytes their citers bring along: the join key that would otherwise pile up.
    id_bytes = 8 if dict(citing.dtypes)["refs"] == "array<bigint>" else 48
    row_bytes = F.lit(ROW_BYTES) + F.when(light, F.size("src_refs") * id_bytes).otherwise(0)
    sizes = sources.select("src_refs", row_bytes.alias("_size")).select(F.explode("src_refs").alias("via"), "_size")
    hot = hot_keys(sizes, "via", bytes_per_split, F.col("_size"))
    spread = sources.select(
        "src", F.when(light, F.col("src_refs")).alias("src_refs"), F.explode("src_refs").alias("via")
    )
    joined = salted_join(spread, middles, "via", salt_by=["src"], hot=hot)
    fused = joined.where(F.col("src_refs").isNotNull()).select(
        "src", "via", F.explode(F.array_intersect("src_refs", "via_refs")).alias("dst")
    )
    candidates = joined.where(F.col("src_refs").isNull()).select("src", "via", F.explode("via_refs").alias("dst"))
    direct = sources.where(~light).select("src", F.explode("src_refs").alias("dst"))
    by_paths = candidates.join(direct, ["src", "dst"], "left_semi").select("src", "via", "dst")

    return fused.unionByName(by_paths)


def closed_by_paper(refs: DataFrame, **plan) -> DataFrame:
    """``paper_id, closed_refs``: ascending closed references of each paper
    with at least one.  A paper's set is bounded by its own reference list."""
    return (
        closure_triplets(refs, **plan)
        .groupBy(F.col("src").alias("paper_id"))
        .agg(F.array_sort(F.collect_set("dst")).alias("closed_refs"))
    )


def closed_citations(refs: DataFrame, **plan) -> DataFrame:
    """The closed citations as distinct ``src, dst`` pairs (a subset of ``E``)."""
    return closed_by_paper(refs, **plan).select(
        F.col("paper_id").alias("src"), F.explode("closed_refs").alias("dst")
    )


STRATEGIES = ("fused", "paths", "grouped", "merge")


def closed_citations_by(current: DataFrame, strategy: str = "fused", **plan) -> DataFrame:
    """Closed citations (distinct ``src, dst``) computed by one of several
    equivalent plans, for comparison and for graphs where one fits better:

    * ``fused``: in-row intersection of reference sets (the default plan);
    * ``paths``: two-hop paths over distinct citations, semi-joined with them;
    * ``grouped``: the two-hop bag joined per middle paper, de-duplicated,
      then semi-joined;
    * ``merge``: the two-hop bag from a sort-merge join against the paper
      table, de-duplicated, then semi-joined.
    """
    if strategy == "fused":
        return closed_citations(reference_sets(current), **plan)
    if strategy == "paths":
        pairs = two_hop_paths(current, **plan).select("src", "dst")
    elif strategy == "grouped":
        pairs = two_hop_grouped(current, **plan).select("src", "dst")
    elif strategy == "merge":
        pairs = two_hop_merge(current).select("src", "dst")
    else:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    return pairs.distinct().join(distinct_edges(current), ["src", "dst"], "left_semi")


def closure_witness_counts(refs: DataFrame, **plan) -> DataFrame:
    """For each closed citation, the number of distinct middle papers closing it."""
    return (
        closure_triplets(refs, **plan)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("witnesses"))
    )


def paper_closure(current: DataFrame, refs: DataFrame | None = None, **plan) -> DataFrame:
    """Per current paper (those without references included):
    ``paper_id, year, closed, total, prop``.

    ``total`` counts distinct references; ``prop`` is null when it is 0.
    The closed sets come out grouped by paper id, as ``current`` is, so the
    final left join lines up on the same key.
    """
    if refs is None:
        refs = reference_sets(current)
    closed = closed_by_paper(refs, **plan).select("paper_id", F.size("closed_refs").alias("_closed"))
    base = current.select("paper_id", "year", F.size(F.array_distinct(F.array_compact("references"))).alias("_total"))
    return base.join(closed, "paper_id", "left").select(
        "paper_id",
        "year",
        F.coalesce(F.col("_closed"), F.lit(0)).cast("bigint").alias("closed"),
        F.col("_total").cast("bigint").alias("total"),
    ).withColumn("prop", F.try_divide(F.col("closed").cast("double"), F.col("total")))


def closure_summary(current: DataFrame, refs: DataFrame | None = None, **plan) -> DataFrame:
    """One row: ``closed`` citations, ``total`` distinct citations and ``prop``."""
    if refs is None:
        refs = reference_sets(current)
    counts = closure_counts(refs, **plan)
    return counts.select("closed", "total", F.try_divide(F.col("closed").cast("double"), F.col("total")).alias("prop"))


def closure_counts(refs: DataFrame, **plan) -> DataFrame:
    """One row ``closed, total`` from distinct reference sets of any id type
    (``paper_id, refs``): closed citations and distinct citations.  The two
    sums are separate aggregates folded into one row, so the per-paper sets
    need no join back to the papers."""
    closed = closed_by_paper(refs, **plan).agg(F.sum(F.size("closed_refs")).alias("closed"))
    total = refs.agg(F.sum(F.size("refs")).alias("total"))
    both = closed.unionByName(total, allowMissingColumns=True)
    return both.agg(
        F.coalesce(F.max("closed"), F.lit(0)).cast("bigint").alias("closed"),
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def closed_count(current: DataFrame, **plan) -> DataFrame:
    """One row: the number of closed citations (0 for an empty corpus)."""
    return closure_summary(current, **plan).select("closed")


def citation_total(current: DataFrame) -> DataFrame:
    """One row: ``listed`` references (repeats counted) and ``distinct`` citations."""
    return current.agg(
        F.coalesce(F.sum(F.size("references")), F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce(F.sum(F.size(F.array_distinct(F.array_compact("references")))), F.lit(0)).cast("bigint").alias("distinct"),
    )


def closure_by_year(current: DataFrame, **plan) -> DataFrame:
    """Closure per publication year of the citing paper (null year is a group)."""
    return (
        paper_closure(current, **plan)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.sum("closed").cast("bigint").alias("closed"),
            F.sum("total").cast("bigint").alias("total"),
            F.avg("prop").alias("mean_prop"),
        )
        .select(
            "year",
            "papers",
            "closed",
            "total",
            F.try_divide(F.col("closed").cast("double"), F.col("total")).alias("pooled_prop"),
            "mean_prop",
        )
    )


def closure_by_out_degree(current: DataFrame, **plan) -> DataFrame:
    """Closure grouped by the citing paper's number of distinct references."""
    return (
        paper_closure(current, **plan)
        .groupBy(F.col("total").alias("out_degree"))
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.sum("closed").cast("bigint").alias("closed"),
            F.sum("total").cast("bigint").alias("cited"),
        )
        .select(
            "out_degree",
            "papers",
            "closed",
            "cited",
            F.try_divide(F.col("closed").cast("double"), F.col("cited")).alias("pooled_prop"),
        )
    )


def closure_by_venue(current: DataFrame, **plan) -> DataFrame:
    """Closure per venue of the citing paper (``current`` carries ``venue``;
    null venue is a group).  Venues are heavily skewed, which the grouped
    aggregate absorbs with partial sums per task."""
    per_paper = paper_closure(current, **plan).join(current.select("paper_id", "venue"), "paper_id")
    return (
        per_paper.groupBy("venue")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.sum("closed").cast("bigint").alias("closed"),
            F.sum("total").cast("bigint").alias("total"),
            F.avg("prop").alias("mean_prop"),
        )
        .select(
            "venue",
            "papers",
            "closed",
            "total",
            F.try_divide(F.col("closed").cast("double"), F.col("total")).alias("pooled_prop"),
            "mean_prop",
        )
    )


def without_self_citations(current: DataFrame) -> DataFrame:
    """Current papers with each paper's references to itself removed."""
    return current.withColumn("references", F.filter("references", lambda r: r != F.col("paper_id")))


def closure_excluding_self(current: DataFrame, **plan) -> DataFrame:
    """Corpus closure after removing self-citations."""
    return closure_summary(without_self_citations(current), **plan)


# DuckDB SQL for the closure queries over a ``papers`` view: the closed
# citations are E intersected with the two-hop pairs over E.
CLOSED_SQL = CURRENT_PAPERS_SQL + """,
closed AS (
  SELECT src, dst FROM edges
  INTERSECT
  SELECT x.src, y.dst FROM edges x JOIN edges y ON x.dst = y.src
),
per_paper AS (
  SELECT p.paper_id, p.year,
         count(c.dst) AS closed,
         count(e.dst) AS total
  FROM current_papers p
  LEFT JOIN edges e ON e.src = p.paper_id
  LEFT JOIN closed c ON c.src = e.src AND c.dst = e.dst
  GROUP BY p.paper_id, p.year
)"""

CLOSURE_SUMMARY_SQL = "WITH " + CLOSED_SQL + """
SELECT CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS total,
       CAST(sum(closed) AS DOUBLE) / nullif(sum(total), 0) AS prop
FROM per_paper"""

CLOSED_COUNT_SQL = "WITH " + CLOSED_SQL + """
SELECT CAST(count(*) AS BIGINT) AS closed FROM closed"""

CLOSED_CITATIONS_SQL = "WITH " + CLOSED_SQL + """
SELECT src, dst FROM closed"""

CLOSED_BY_PAPER_SQL = "WITH " + CLOSED_SQL + """
SELECT src AS paper_id, list_sort(list(dst)) AS closed_refs FROM closed GROUP BY src"""

PAPER_CLOSURE_SQL = "WITH " + CLOSED_SQL + """
SELECT paper_id, year, CAST(closed AS BIGINT) AS closed, CAST(total AS BIGINT) AS total,
       CAST(closed AS DOUBLE) / nullif(total, 0) AS prop
FROM per_paper"""

CLOSURE_BY_YEAR_SQL = "WITH " + CLOSED_SQL + """
SELECT year, CAST(count(*) AS BIGINT) AS papers,
       CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(closed) AS DOUBLE) / nullif(sum(total), 0) AS pooled_prop,
       avg(CAST(closed AS DOUBLE) / nullif(total, 0)) AS mean_prop
FROM per_paper GROUP BY year"""

CLOSURE_BY_OUT_DEGREE_SQL = "WITH " + CLOSED_SQL + """
SELECT CAST(total AS BIGINT) AS out_degree, CAST(count(*) AS BIGINT) AS papers,
       CAST(sum(closed) AS BIGINT) AS closed, CAST(sum(total) AS BIGINT) AS cited,
       CAST(sum(closed) AS DOUBLE) / nullif(sum(total), 0) AS pooled_prop
FROM per_paper GROUP BY total"""

TRIPLETS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src, x.dst AS via, y.dst
FROM edges x JOIN edges y ON x.dst = y.src
JOIN edges z ON z.src = x.src AND z.dst = y.dst"""

CLOSURE_WITNESS_COUNTS_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT x.src, y.dst, CAST(count(*) AS BIGINT) AS witnesses
FROM edges x JOIN edges y ON x.dst = y.src
JOIN edges z ON z.src = x.src AND z.dst = y.dst
GROUP BY x.src, y.dst"""

CITATION_TOTAL_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT CAST((SELECT count(*) FROM listed) AS BIGINT) AS listed,
       CAST((SELECT count(*) FROM edges) AS BIGINT) AS "distinct\""""

CLOSURE_EXCLUDING_SELF_SQL = CLOSURE_SUMMARY_SQL.replace(
    "SELECT DISTINCT src, dst FROM listed WHERE dst IS NOT NULL",
    "SELECT DISTINCT src, dst FROM listed WHERE dst IS NOT NULL AND dst <> src",
)

CLOSURE_BY_VENUE_SQL = "WITH " + CLOSED_SQL + """,
venues AS (
  SELECT paper_id, venue FROM papers WHERE paper_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY load_seq DESC) = 1
)
SELECT v.venue, CAST(count(*) AS BIGINT) AS papers,
       CAST(sum(p.closed) AS BIGINT) AS closed, CAST(sum(p.total) AS BIGINT) AS total,
       CAST(sum(p.closed) AS DOUBLE) / nullif(sum(p.total), 0) AS pooled_prop,
       avg(CAST(p.closed AS DOUBLE) / nullif(p.total, 0)) AS mean_prop
FROM per_paper p JOIN venues v ON v.paper_id = p.paper_id
GROUP BY v.venue"""
