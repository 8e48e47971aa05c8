"""Connected components of an undirected graph given as an edge table.

Min-label propagation with root hooking and pointer jumping, written with
joins and grouped aggregations only: every node starts with its own id as
label; each round takes the smallest label among a node and its
neighbours, hooks the node named by a label onto any smaller label seen
next to one of its members, then replaces each label by its label's
label.  Labels only decrease and always name a
node of the same component, so at the fixed point each node carries its
component's smallest id.  Pointer jumping makes long chains converge in a
logarithmic number of rounds rather than one round per hop.

Each round's labels are written as a table under the session's shared
checkpoint folder and read back, which cuts the lineage: the plan stays the
same size every round and a lost executor recomputes one round, not the
whole loop.  The driver only reads one number per round (how many labels
changed).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.sources.sinks import materialize, shared_dir


def connected_components(edges: DataFrame, src="src", dst="dst", nodes: DataFrame = None,
                         jumps=1, initial: DataFrame = None) -> DataFrame:
    """``node, component`` for every node; ``component`` is the smallest node id reachable.

    ``nodes`` (column ``node``) adds nodes without edges.  Edge direction is
    ignored.  ``jumps`` pointer-jumping steps run per round, inside the same
    job.  ``initial`` (``node, label``) may seed labels already known to be
    ids of nodes in the same component (for example the smallest member of
    a path the node lies on); good seeds save rounds.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    all_nodes = both.select(F.col("a").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    work = shared_dir(edges.sparkSession, "components")
    start = all_nodes.distinct().select("node", F.col("node").alias("label"))
    if initial is not None:
        seeds = initial.groupBy("node").agg(F.min("label").alias("_seed"))
        start = start.join(seeds, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_seed"), F.col("label"))).alias("label"))
    labels = materialize(start, f"{work}/labels-0")
    links = materialize(both, f"{work}/links")

    for round_no in count(1):  # labels only decrease, so this ends
        neighbour_min = (
            links.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        # Each node takes its smallest neighbour label, and also hooks the node its label names
        # (its tree's root) onto that smaller label, so whole trees merge in one round.
        with_min = labels.join(neighbour_min, labels["node"] == neighbour_min["a"], "left")
        hooks = (
            with_min.where(F.col("nl") < F.col("label"))
            .groupBy(F.col("label").alias("_h"))
            .agg(F.min("nl").alias("_hl"))
        )
        spread = with_min.join(hooks, with_min["node"] == hooks["_h"], "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label")),
                    F.coalesce(F.col("_hl"), F.col("label"))).alias("label"),
        )
        jumped = spread
        for _ in range(jumps):
            parent = jumped.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
            jumped = jumped.join(parent, jumped["label"] == parent["_p"], "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
            )
        jumped = materialize(jumped, f"{work}/labels-{round_no}")
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
            .where(F.col("label") != F.col("_old"))
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
