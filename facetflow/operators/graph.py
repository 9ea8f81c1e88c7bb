"""Connected components of an edge list, by repeated contraction.

In each round every node that still has links joins the first node among
itself and its neighbours, in an order that is shuffled anew for the round.
Links between joined nodes vanish and the rest connect what is left, which is
a fraction of the nodes whatever the shape of the graph (a long chain or a
star).  So the data of all rounds together stays in proportion to the input.
Nodes are numbered first: the rounds move only pairs of numbers.

Skew: a hub node with a large share of all edges only appears as a join key
on the edge side and as a group key of an aggregate, which Spark combines
map-side; AQE splits the skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (direction is ignored), both among the nodes.  Returns (node,
    component).
    """
    distinct = nodes.select("node").distinct()
    if distinct.schema["node"].dataType.simpleString() == "bigint":
        numbered = distinct.withColumn("id", F.col("node"))
        links = edges.select("src", "dst")
    else:
        numbered = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "numbered_nodes")
        links = _replaced(edges, numbered.select("node", F.col("id").alias("to")))
    chosen = _contracted(links)
    if chosen is None:
        return distinct.withColumn("component", F.col("node"))
    rooted = numbered.join(chosen.withColumnRenamed("node", "id"), "id", "left").select("node", F.coalesce("to", "id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return stored(rooted.join(smallest, "root").select("node", "component"), "components")


def _replaced(links: DataFrame, of_node: DataFrame) -> DataFrame:
    """``links`` between what ``of_node`` (node, to) gives for their ends."""
    src, dst = (of_node.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in ("src", "dst"))
    return links.join(src, "src").join(dst, "dst").select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst"))


def _contracted(links: DataFrame) -> DataFrame | None:
    """For every number with links, one number (``to``) that its whole component shares; None without links."""
    rounds: list[DataFrame] = []
    while True:
        once = links.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        links = stored(once, "component_links")
        if links.isEmpty():
            break
        # The hash of one number is never that of another, so no two nodes tie.
        place = lambda column: F.xxhash64(F.lit(len(rounds)), column)
        both = links.unionAll(links.select("dst", "src"))
        first = both.groupBy("src").agg(F.min_by("dst", place("dst")).alias("dst"))
        joined = F.when(place("dst") < place("src"), F.col("dst")).otherwise(F.col("src"))
        near = first.select(F.col("src").alias("node"), joined.alias("to"))
        # What a node joins may itself join another: going there at once saves rounds.
        far = near.select(F.col("node").alias("to"), F.col("to").alias("last"))
        rounds.append(stored(near.join(far, "to").select("node", F.col("last").alias("to")), "joined_nodes"))
        links = _replaced(links, rounds[-1])
    if not rounds:
        return None
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        found = rounds.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    return found
