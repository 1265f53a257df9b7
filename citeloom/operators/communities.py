"""Research communities: groups of papers that cite each other far more than chance.

The measure is modularity: the share of links inside groups, less what it would be if
every paper kept its number of links but drew its partners at random.  Papers first
form groups of one.  In each sweep every paper looks at the groups of its neighbours
and joins the one that adds most to the measure.  Then each group becomes a single node
of a smaller graph, and the sweeps start again there, until merging gains nothing.

Half of the nodes, drawn anew by a hash, move in a sweep, so that neighbours don't keep
changing places.  Links are stored in buckets of one end, so that a sweep shuffles what
nodes learn about their neighbours and not the links themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.edges import distinct_edges
from citeloom.session import checkpoint_root
from citeloom.sources.table import laid_out


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Of ``groups`` (node, label), over ``links`` (src, dst, weight) listed in both directions."""
    label = lambda side: groups.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
    inside = links.join(label("src"), "src").join(label("dst"), "dst").groupBy("src_label").agg(
        F.sum("weight").alias("all"), F.sum(F.when(F.col("src_label") == F.col("dst_label"), F.col("weight")).otherwise(0)).alias("inside")
    )
    sums = inside.agg(F.sum("all"), F.sum("inside"), F.sum(F.col("all").cast("double") ** 2)).first()
    return float(sums[1] / sums[0] - sums[2] / float(sums[0]) ** 2) if sums[0] else 0.0


def _sweep(links: DataFrame, nodes: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` (node, degree, label) after half of them moved to their best neighbouring
    group; ``moved`` tells which did.

    Only links of the nodes whose turn it is are shuffled, and only once: ``links`` lie
    by ``dst``, where they get the group of that end and its size.
    """
    its_turn = lambda node: F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 0
    sizes = nodes.groupBy("label").agg(F.sum("degree").alias("size"))
    sized = nodes.select("node", "degree", "label").join(sizes, "label")
    partners = sized.select(F.col("node").alias("dst"), "label", "size")
    near = links.where((F.col("src") != F.col("dst")) & its_turn("src")).join(partners, "dst").select(
        F.col("src").alias("node"), "degree", "label", "size", "weight", F.lit(False).alias("own")
    )
    stay = sized.where(its_turn("node")).select("node", "degree", "label", "size", F.lit(0).cast("bigint").alias("weight"), F.lit(True).alias("own"))
    options = near.unionByName(stay).repartition("node").groupBy("node", "label").agg(
        F.first("degree").alias("degree"), F.first("size").alias("size"), F.sum("weight").alias("links"), F.max("own").alias("own")
    )
    others = F.col("size") - F.when(F.col("own"), F.col("degree")).otherwise(0)
    # Whole numbers below 2 ** 53 stay exact, so equal options tie: stay, else the smaller label.
    gain = F.col("links") * F.lit(float(total)) - F.col("degree").cast("double") * others
    best = options.groupBy("node").agg(F.max_by("label", F.struct(gain, "own", -F.col("label"))).alias("best"))
    return nodes.select("node", "degree", "label").join(best, "node", "left").select(
        "node", "degree", F.coalesce("best", "label").alias("label"), F.coalesce(F.col("best") != F.col("label"), F.lit(False)).alias("moved")
    )


def communities(links: DataFrame, sweeps: int = 6, least_moved: float = 0.01, least_gain: float = 1e-4, max_levels: int = 20) -> DataFrame:
    """``node, label`` for all nodes of ``links`` (src, dst, weight), listed in both directions."""
    checkpoint_root(links.sparkSession)
    graph = laid_out(links, "src", "community-links")
    total = graph.agg(F.sum("weight")).first()[0]
    groups, reached = graph.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct().checkpoint(), -1.0
    if not total:
        return groups
    for _ in range(max_levels):
        nodes = graph.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("degree")).withColumn("label", F.col("node")).checkpoint()
        weighed = laid_out(graph.join(nodes.select(F.col("node").alias("src"), "degree"), "src"), "dst", "community-links")
        for turn in range(sweeps):
            nodes = _sweep(weighed, nodes, total, turn).checkpoint()
            moved, count = nodes.agg(F.count_if("moved"), F.count("*")).first()
            if moved <= least_moved * count:
                break
        step = nodes.select(F.col("node").alias("label"), F.col("label").alias("next"))
        merged = groups.join(step, "label").select("node", F.col("next").alias("label")).checkpoint()
        label = lambda side: step.select(F.col("label").alias(side), F.col("next").alias(f"{side}_next"))
        joined = weighed.join(label("dst"), "dst").join(label("src"), "src")
        graph = laid_out(
            joined.groupBy(F.col("src_next").alias("src"), F.col("dst_next").alias("dst")).agg(F.sum("weight").alias("weight")), "src", "community-links"
        )
        # The graph of the groups has the same measure as the groups in the first one.
        now = modularity(graph, graph.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct())
        if now < reached + least_gain:
            break
        groups, reached = merged, now
    return groups


def citation_links(current: DataFrame) -> DataFrame:
    """``src, dst, weight``: citations between two different current papers, in both
    directions; papers that cite each other have weight 2."""
    ids = current.select(F.col("paper_id").alias("dst"))
    edges = distinct_edges(current).where("src <> dst").join(ids, "dst", "left_semi")
    both = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("link")
    return edges.select(both).select("link.*").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def research_communities(current: DataFrame, **options) -> DataFrame:
    """``paper_id, community, papers`` for every current paper: the smallest paper id of
    its community, and how many papers that has.  A paper without links to others is
    a community of its own."""
    found = communities(citation_links(current), **options)
    sizes = found.groupBy("label").agg(F.min("node").alias("community"), F.count("*").alias("papers"))
    named = found.join(sizes, "label").select(F.col("node").alias("paper_id"), "community", "papers")
    return current.select("paper_id").join(named, "paper_id", "left").select(
        "paper_id", F.coalesce("community", "paper_id").alias("community"), F.coalesce("papers", F.lit(1)).cast("bigint").alias("papers")
    )
