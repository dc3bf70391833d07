"""Connected components of users linked by shared order addresses.

Labels spread through the bipartite user-address graph: each address takes
the smallest label of its users, then each user the smallest label of its
addresses and of its label's own label (pointer jumping, so long chains
settle in logarithmically many rounds), until no user label changes.  Every round is two aggregates and
two joins keyed by address and by user; lineage is cut each round with a
reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of a bipartite edge list (node, via).

    The component is the smallest node (byte order) reachable through shared
    ``via`` values.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "via").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        via_label = (edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("label")))
        spread = edges.join(via_label, "via").groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a node of the same component, so taking the
        # smaller of a node's label and that label's own label halves chains each round.
        jumped = (spread.alias("s").join(spread.alias("l"), F.col("s.label") == F.col("l.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("l.label"), F.col("s.label"))).alias("label"))
                  .checkpoint())
        settled = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).isEmpty())
        labels = jumped
        if settled:
            return labels.withColumnRenamed("label", "component")


def normalized_address(email) -> F.Column:
    """Address compared without leading or trailing white space, lower-cased."""
    edge_space = r"(?U)^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"
    return F.lower(F.regexp_replace(email, edge_space, ""))


def linked_accounts(records: DataFrame) -> DataFrame:
    """Users in groups of two or more linked by shared addresses: (user_id, group_id, group_size)."""
    edges = (records.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")
                           & F.col("order_email").isNotNull())
             .select(F.col("user_id").alias("node"), normalized_address("order_email").alias("via")))
    comp = components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"))
