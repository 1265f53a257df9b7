"""Connected structure of the citation graph.

Weakly connected components use the alternating *large-star* /
*small-star* algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014):
every round rewires edges towards the smallest id of each neighbourhood, so
the number of rounds grows with ``log² n`` rather than with the graph's
diameter (citation chains make the diameter long).  Each step is a grouped
minimum (partial aggregation) plus one join on the node id.  A star's
centre holds its whole component as neighbours, so that join is skewed by
design; it is left to adaptive execution's skew-join handling, which splits
an oversized partition at run time without extra jobs per round (explicit
salting would add a counting job and a broadcast to every round).  The edge
set is checkpointed every round.

Strongly connected components (papers on citation cycles) first peel off
nodes that cannot lie on a cycle, then label the rest forwards and search
each label's part of the graph backwards (see ``citation_cycles``).  The
edges are stored in buckets, so that the rounds shuffle labels only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.sources.papers import CURRENT_PAPERS_SQL
from citeloom.operators.ranking import graph_nodes
from citeloom.session import checkpoint_root
from citeloom.sources.table import laid_out


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of each undirected edge ``u, v`` (no self loops)."""
    forward = pairs.select("u", "v")
    backward = pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return forward.unionByName(backward).where(F.col("u") != F.col("v")).distinct()


def _large_star(adjacent: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest id around ``u``."""
    smallest = adjacent.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    larger = adjacent.where(F.col("v") > F.col("u"))
    linked = larger.join(smallest, "u")
    return _symmetric(linked.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(adjacent: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    smaller = adjacent.where(F.col("v") < F.col("u"))
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(smallest, "u")
    neighbours = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = smallest.select("u", F.col("m").alias("v"))
    return _symmetric(neighbours.unionByName(centres))


def weakly_connected_components(current: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``paper_id, component``: every node (current papers and cited ids)
    with the smallest id reachable over citations in either direction."""
    checkpoint_root(current.sparkSession)
    edges = distinct_edges(current).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    adjacent = _symmetric(edges).checkpoint()
    for _ in range(max_rounds):
        rewired = _small_star(_large_star(adjacent)).checkpoint()
        changed = rewired.exceptAll(adjacent).limit(1).count() + adjacent.exceptAll(rewired).limit(1).count()
        adjacent = rewired
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = adjacent.groupBy(F.col("u").alias("paper_id")).agg(F.least(F.col("paper_id"), F.min("v")).alias("component"))
    return graph_nodes(current).join(labels, "paper_id", "left").select(
        "paper_id", F.coalesce("component", "paper_id").alias("component")
    )


def _propagate_min(edges: DataFrame, labels: DataFrame, max_rounds: int) -> DataFrame:
    """Smallest label that reaches each node along ``edges`` (``u → v``),
    starting from ``labels`` (``node, label``; null: none yet), until nothing changes.

    Only nodes whose label dropped in the previous round push it on, so a
    round shuffles the moving frontier's labels.  ``edges`` laid out by ``u``
    stay where they are."""
    labels = labels.select("node", "label", F.col("label").isNotNull().alias("_moved")).checkpoint()
    for _ in range(max_rounds):
        frontier = labels.where(F.col("_moved")).select(F.col("node").alias("u"), "label")
        pushed = (
            edges.join(frontier, "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.min("label").alias("_pushed"))
        )
        dropped = F.col("_pushed").isNotNull() & (F.col("label").isNull() | (F.col("_pushed") < F.col("label")))
        labels = (
            labels.select("node", "label")
            .join(pushed, "node", "left")
            .select("node", F.least("label", "_pushed").alias("label"), dropped.alias("_moved"))
            .checkpoint()
        )
        if labels.where(F.col("_moved")).limit(1).count() == 0:
            return labels.select("node", "label")
    raise RuntimeError("label propagation did not converge")


def _trimmed(edges: DataFrame, max_rounds: int, least_gone: float = 0.1) -> tuple[DataFrame, int]:
    """``edges`` laid out by ``u`` without those at nodes that lack an incoming or
    outgoing edge, and their number.

    Such nodes lie on no cycle.  Leaving them out bares others; it is repeated while
    it removes at least the share ``least_gone`` of the edges."""
    edges = laid_out(edges, "u", "cycle-edges")
    size = edges.count()
    for _ in range(max_rounds):
        live = edges.select(F.col("u").alias("node")).distinct().join(edges.select(F.col("v").alias("node")).distinct(), "node")
        kept = edges.join(live.select(F.col("node").alias("u")), "u", "left_semi").join(
            live.select(F.col("node").alias("v")), "v", "left_semi"
        )
        edges = laid_out(kept.select("u", "v"), "u", "cycle-edges")
        before, size = size, edges.count()
        if before - size <= least_gone * before:
            break
    return edges, size


def citation_cycles(current: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``paper_id, component, size`` for ids in a strongly connected component
    of at least two ids (self-citations ignored); ``component`` is the
    component's smallest id.

    Each round labels the remaining nodes with the smallest id that reaches
    them.  Nodes of one component get the same label, so edges between
    different labels are dropped.  The nodes from which the label's own node
    can be reached in turn are its component; that search starts at the
    labels' own nodes and passes every edge once.  Found components are
    removed and the rest is labelled again, by the greatest id in every other
    round, so that chains of rising ids fall apart as fast as those of
    falling ones.
    """
    checkpoint_root(current.sparkSession)
    edges = (
        distinct_edges(current).where(F.col("src") != F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    )
    found = []
    for turn in range(max_rounds):
        # Inverted bits put the greatest id first.
        number = F.bitwise_not("node") if turn % 2 else F.col("node")
        edges, size = _trimmed(edges, max_rounds)
        if size == 0:
            break
        nodes = edges.select(F.col("u").alias("node")).distinct().unionByName(edges.select(F.col("v").alias("node")).distinct()).distinct()
        forward = _propagate_min(edges, nodes.select("node", number.alias("label")), max_rounds)
        within = (
            edges.join(forward.select(F.col("node").alias("u"), F.col("label").alias("_lu")), "u")
            .join(forward.select(F.col("node").alias("v"), F.col("label").alias("_lv")), "v")
            .where(F.col("_lu") == F.col("_lv"))
        )
        turned = laid_out(within.select(F.col("v").alias("u"), F.col("u").alias("v")), "u", "cycle-edges")
        roots = forward.select("node", F.when(F.col("label") == number, F.col("label")).alias("label"))
        component = _propagate_min(turned, roots, max_rounds).where(F.col("label").isNotNull())
        found.append(component.select("node", F.lit(turn).alias("turn"), "label"))
        done = component.select(F.col("node").alias("u"))
        edges = (
            turned.join(done, "u", "left_anti")
            .join(done.select(F.col("u").alias("v")), "v", "left_anti")
            .select(F.col("v").alias("u"), F.col("u").alias("v"))
        )
    else:
        raise RuntimeError(f"components are still incomplete after {max_rounds} rounds")
    if not found:
        return current.sparkSession.createDataFrame([], "paper_id bigint, component bigint, size bigint")
    members = found[0]
    for more in found[1:]:
        members = members.unionByName(more)
    sizes = members.groupBy("turn", "label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    return members.join(sizes, ["turn", "label"]).select(F.col("node").alias("paper_id"), "component", "size")


# DuckDB SQL over a ``papers`` view, by recursive reachability (exact, for
# checking on small corpora; it lists every reachable pair).
WEAKLY_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + CURRENT_PAPERS_SQL + """,
nodes AS (SELECT paper_id AS node FROM current_papers UNION SELECT dst FROM edges),
links AS (
  SELECT src AS u, dst AS v FROM edges WHERE src <> dst
  UNION
  SELECT dst, src FROM edges WHERE src <> dst
),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.v, r.label FROM reach r JOIN links l ON l.u = r.node
)
SELECT node AS paper_id, min(label) AS component FROM reach GROUP BY node"""

CITATION_CYCLES_SQL = "WITH RECURSIVE " + CURRENT_PAPERS_SQL + """,
links AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst),
reach(a, b) AS (
  SELECT u, v FROM links
  UNION
  SELECT r.a, l.v FROM reach r JOIN links l ON l.u = r.b
),
mutual AS (SELECT x.a, x.b FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a)
SELECT a AS paper_id, min(b) AS component, CAST(count(*) AS BIGINT) AS size FROM mutual GROUP BY a"""
