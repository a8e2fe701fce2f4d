"""Breadth-first reachability over an edge DataFrame.

Each round joins the frontier to the edges, drops nodes already reached
(``left_anti``) and stops when the frontier is empty, so cycles terminate
after at most (number of nodes) rounds. Every frontier is checkpointed and the
reached set every few rounds, so the plan does not grow with the depth of the
graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.session import checkpoint_root

CHECKPOINT_EVERY = 8


def reachable(edges: DataFrame, start: DataFrame, start_hops: int,
              include_start: bool) -> DataFrame:
    """Fewest hops from any start node to every node reachable along edges.

    ``edges`` has ``src``/``tgt``; ``start`` has ``node``. Start nodes get
    ``start_hops`` when ``include_start`` (multi-source distances); otherwise
    they only appear if a cycle leads back to them, with that cycle's length.
    Further columns of ``start`` tell walks apart: each of their values gets its own
    distances. Returns these columns, ``node`` and ``hops``.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "tgt").distinct()
    walk = [c for c in start.columns if c != "node"]
    frontier = start.select(*walk, "node").distinct()
    if include_start:
        reached = frontier.withColumn("hops", F.lit(start_hops))
    else:
        reached = frontier.limit(0).withColumn("hops", F.lit(start_hops))
    hops = start_hops
    while True:
        hops += 1
        # Each round's frontier is written once (eager checkpoint), so the
        # emptiness test and the next round read it instead of recomputing
        # every earlier round.
        nxt = (frontier.withColumnRenamed("node", "src").join(links, "src")
                       .select(*walk, F.col("tgt").alias("node")).distinct()
                       .join(reached, [*walk, "node"], "left_anti")).checkpoint()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hops)))
        if hops % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint()
        frontier = nxt
    return reached
