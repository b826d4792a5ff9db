"""Graph measures over the zone-to-zone trip network.

The network is first reduced to weighted edges by a ``groupBy`` over the fact
(partial aggregation: one counter per zone pair and task), so the iterative
part touches at most one row per zone pair however many trips there are.
Ranks are a DataFrame like everything else; every few iterations the rank
table is checkpointed to the shared checkpoint folder to cut lineage and the
change since the last checkpoint is measured for convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.warehouse import shared_folder


def zone_edges(fct: DataFrame) -> DataFrame:
    """(src, dst, w): trips from pickup zone to dropoff zone, self-loops included."""
    return fct.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_iter: int = 500, check_every: int = 10) -> DataFrame:
    """PageRank with edge weights; rank mass of nodes without out-edges is spread evenly.

    Solves r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D / N) where W(u) is
    u's out-weight and D the rank held by nodes with no out-edges.  Returns
    (node, rank) with ranks summing to 1.
    """
    spark = edges.sparkSession
    shared_folder(spark)  # make sure a checkpoint folder is set
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    trans = trans.checkpoint()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    everything = Window.partitionBy()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        contrib = trans.join(r, trans["src"] == r["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        full = nodes.join(contrib, "node", "left").select("node", F.coalesce("c", F.lit(0.0)).alias("c"))
        # Rank that flowed along edges; the rest sat on nodes without out-edges.
        flowed = F.sum("c").over(everything)
        return full.select(
            "node",
            ((1 - damping) / n + damping * (F.col("c") + (F.lit(1.0) - flowed) / n)).alias("rank"),
        )

    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(check_every):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        done += check_every
        delta = ranks.join(prev.withColumnRenamed("rank", "old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d")
        ).first()["d"]
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change after {max_iter} steps")


def zone_flow_rank(fct: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of zones in the trip network; one row per zone id seen."""
    shared_folder(fct.sparkSession)
    ranks = weighted_pagerank(zone_edges(fct).checkpoint(), damping)
    return ranks.select(F.col("node").cast("int").alias("location_id"), F.col("rank").alias("flow_rank"))
