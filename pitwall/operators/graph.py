"""Connected components of an undirected graph held as DataFrames.

Each round gives every node the smallest label among its neighbours' and its own, hooks the node that
its old label names to the new one, and then jumps each label to that label's own label. Labels so
travel twice as far each round, and a chain of n nodes takes about log n rounds. Rounds go on until
nothing changes. Each one ends with a reliable ``checkpoint()``, so plans stay short and a lost
executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes``: one column ``id``; ``edges``: columns ``src``, ``dst``, whose ends are all nodes.

    Returns ``id`` and ``component`` = the smallest id of its component."""
    shared_dir(nodes.sparkSession)
    links = edges.where("src != dst").selectExpr("greatest(src, dst) as src", "least(src, dst) as dst").distinct().checkpoint()
    both = links.unionByName(links.selectExpr("dst as src", "src as dst"))
    linked = both.selectExpr("src as id").distinct()
    labels = linked.selectExpr("id", "id as label").checkpoint()
    while True:
        offers = (both.join(labels, F.col("dst") == F.col("id")).groupBy("src").agg(F.min("label").alias("offer"))
                  .withColumnRenamed("src", "id"))
        offered = labels.join(offers, "id").select("id", "label", F.least("label", "offer").alias("new"))
        # A node passes what it was offered on to the node that its old label names.
        hooked = (offered.select("id", "new").unionByName(offered.where("new < label").selectExpr("label as id", "new"))
                  .groupBy("id").agg(F.min("new").alias("new")).checkpoint())
        jumped = (hooked.join(hooked.selectExpr("id as new", "new as further"), "new")
                  .select("id", F.least("new", "further").alias("label")).checkpoint())
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where("label != old")
        done = changed.isEmpty()
        labels = jumped
        if done:
            break
    alone = nodes.select("id").distinct().join(linked, "id", "left_anti").selectExpr("id", "id as component")
    return labels.withColumnRenamed("label", "component").unionByName(alone)
