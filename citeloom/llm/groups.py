"""Groups of linked items, for de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.tables import discard, small_side, stored


def _roots(parents: DataFrame) -> DataFrame:
    """(node, root) by pointer jumping; ``parents`` has (node, root) with root <= node."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        parents = stored(
            parents.join(above, "root", "left").select(
                "node", F.coalesce("above", "root").alias("root"), (F.col("above") < F.col("root")).alias("moved")
            ),
            "group-roots",
        )
        if parents.where("moved").isEmpty():
            return parents.drop("moved")
        parents = parents.drop("moved")


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Every node points to its smallest neighbour, pointers are followed to their
    end, and the links between the trees so found form the next, smaller graph.
    All tables in between are stored, so joins on a hub's key read from files
    and adaptive execution can split them.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "group-links")
    groups = None
    while groups is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        roots = _roots(stored(parents, "group-parents"))
        if groups is None:
            groups = roots
        else:
            after = roots.select(F.col("node").alias("root"), F.col("root").alias("after"))
            groups = stored(groups.join(after, "root", "left").select("node", F.coalesce("after", "root").alias("root")), "groups")
        of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        links = stored(
            links.join(of("a"), "a").join(of("b"), "b").where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
            "group-links",
        )
    return groups


def shared_members(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (bucket, node) in buckets of more than one row, with the bucket's ``size``, stored.

    Most items are alone in their buckets.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-buckets")
    members = stored(members.join(small_side(sizes), "bucket"), "bucket-members")
    discard(sizes)
    return members


def bucket_links(members: DataFrame, possible, verify, describe=None, star_rounds: int = 2) -> DataFrame:
    """Groups of the verified links between items that share a bucket, as (node, root).

    ``members`` comes from ``shared_members`` and is removed once it is read.
    ``describe`` may add a column ``about`` to (node, central), the items that are
    not alone; ``possible`` is a cheap condition on two items' ``node`` and
    ``about`` that every link meets, and ``verify`` takes distinct pairs (a, b) and
    returns those that are linked.

    Testing all pairs of a bucket would take the square of its size.  First the
    member that shares most buckets, which is the likeliest original of a family
    of copies, is tested against the others and leaves the bucket; then the next.
    Only possible pairs that these links leave in different groups are tested in
    full.  Pairs within a group can't change it, so the groups are those of all
    links.  Items without links are left out.
    """
    nodes = members.groupBy("node").agg(F.sum("size").alias("central"))
    nodes = stored(describe(nodes) if describe else nodes.withColumn("about", F.lit(0)), "bucket-nodes")
    described = stored(members.select("bucket", "node").join(nodes, "node"), "bucket-members")
    discard(members, nodes)
    members = last = described
    links = groups = None
    for star in range(star_rounds + 1):
        if groups is None:
            current = members.withColumn("root", F.col("node"))
        else:
            current = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        hub = F.min(F.struct((-F.col("central")).alias("order"), "node", "root", "about")).alias("hub")
        buckets = current.groupBy("bucket").agg(hub, F.min("root").alias("low"), F.max("root").alias("high"))
        buckets = stored(buckets.where("low <> high").select("bucket", "hub"), "open-buckets")
        if buckets.isEmpty():
            break
        current = stored(current.join(buckets, "bucket"), "bucket-members")
        discard(last, buckets)
        last = current
        if star < star_rounds:
            pairs = current.where((F.col("root") != F.col("hub.root")) & possible(F.struct("node", "about"), F.col("hub")))
            pairs = pairs.select(F.col("node").alias("x"), F.col("hub.node").alias("y"))
            members = current.where("node <> hub.node").select(*members.columns)
        else:
            side = lambda name: current.select("bucket", F.struct("node", "root", "about").alias(name))
            x, y = F.col("x"), F.col("y")
            pairs = side("x").join(side("y"), "bucket").where((x["root"] < y["root"]) & possible(x, y)).select("x.node", "y.node").toDF("x", "y")
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        found = stored(verify(pairs), "links")
        links = links.unionByName(found) if links is not None else found
        groups = linked_groups(links)
    return groups if groups is not None else linked_groups(members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0))


def pairs_apart(members: DataFrame, groups: DataFrame, possible) -> DataFrame:
    """Distinct pairs (a, b) of nodes that share a bucket, are ``possible`` and lie in different ``groups`` (node, root).

    For ``members`` (bucket, node, about) of small buckets only: each gives all of its pairs.
    """
    side = lambda name: members.select("bucket", F.struct("node", "about").alias(name))
    x, y = F.col("x"), F.col("y")
    pairs = side("x").join(side("y"), "bucket").where((x["node"] < y["node"]) & possible(x, y))
    pairs = pairs.select(x["node"].alias("a"), y["node"].alias("b")).distinct()
    root = lambda name: groups.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    pairs = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
    return pairs.where("root_a is null or root_b is null or root_a <> root_b").select("a", "b")
