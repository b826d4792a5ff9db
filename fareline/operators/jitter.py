"""Clusters of fact trips that are one physical trip resent with clock jitter.

Two trips are linked when vendor, pickup zone and dropoff zone are equal (a
null equals a null) and both their pickup and their dropoff times differ by
less than a second.  Clusters are the connected components of these links.

Nearly all trips have no other of their route within a second, and are left out
first, most of them before anything but a hash is shuffled.  Trips of one route whose pickups lie in one second, and their dropoffs too,
are all linked, so each is tied to the first of them.  Only times in
neighbouring seconds are compared in pairs, each distinct pair of times once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import wall_clock_micros
from fareline.operators.components import connected_components
from fareline.operators.key_filter import may_be_among, may_repeat
from fareline.sources.trips import TRIP_KEY
from fareline.sources.warehouse import shared_folder

ROUTE = ("vendor_id", "pickup_location_id", "dropoff_location_id")
SECOND = 1_000_000


def _near_another(trips: DataFrame, tolerance_micros: int) -> DataFrame:
    """``trips`` without those whose pickup is far from any other of their route.

    Pickups that are close share a cell of at least one of two grids, shifted by half a cell.
    Among trips that may share one, neighbours are looked for within an hour; trips at its
    ends may have some beyond and stay.
    """
    cells = trips.withColumns({f"cell_{shift}": F.floor((F.col("pu") + shift * tolerance_micros) / (2 * tolerance_micros))
                               for shift in (0, 1)})
    trips = cells.where(may_repeat(cells, ["route", "cell_0"]) | may_repeat(cells, ["route", "cell_1"])).select(*trips.columns)
    hour = 3600 * SECOND
    along = Window.partitionBy("route", F.floor(F.col("pu") / hour)).orderBy("pu")
    gap = F.least(F.col("pu") - F.lag("pu").over(along), F.lead("pu").over(along) - F.col("pu"),
                  F.pmod("pu", F.lit(hour)), hour - F.pmod("pu", F.lit(hour)))
    return trips.withColumn("gap", gap).where(F.col("gap") < tolerance_micros).drop("gap")


def jitter_links(fct: DataFrame, tolerance_micros: int = SECOND) -> DataFrame:
    """(a, b): ids of linked trips; as many links as it takes to connect what belongs together."""
    cell = ("route", "pu_b", "do_b")
    trips = fct.select(
        F.col("trip_surrogate_id").alias("id"),
        F.struct(*[F.col(c) for c in ROUTE]).alias("route"),  # null-safe: structs compare nulls as equal
        wall_clock_micros("pickup_datetime").alias("pu"),
        wall_clock_micros("dropoff_datetime").alias("do"),
    )
    shared_folder(fct.sparkSession)
    trips = _near_another(trips, tolerance_micros).checkpoint().select(
        "*",
        F.floor(F.col("pu") / tolerance_micros).cast("long").alias("pu_b"),
        F.floor(F.col("do") / tolerance_micros).cast("long").alias("do_b"),
    )
    first = trips.groupBy(*cell).agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    inside = trips.join(first, list(cell)).where("id != b").select(F.col("id").alias("a"), "b")
    times = trips.groupBy(*cell, "pu", "do").agg(F.min("id").alias("id"))
    ahead = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d")) for p, d in ((0, 1), (1, -1), (1, 0), (1, 1))])
    near = times.select(F.col("id").alias("a"), "route", F.col("pu").alias("a_pu"), F.col("do").alias("a_do"),
                        "pu_b", "do_b", F.inline(ahead)).select(
        "a", "route", "a_pu", "a_do", (F.col("pu_b") + F.col("p")).alias("pu_b"), (F.col("do_b") + F.col("d")).alias("do_b"))
    across = near.join(times, list(cell)).where(
        (F.abs(F.col("a_pu") - F.col("pu")) < tolerance_micros)
        & (F.abs(F.col("a_do") - F.col("do")) < tolerance_micros)).select("a", F.col("id").alias("b"))
    return inside.union(across)


def jitter_duplicate_clusters(fct: DataFrame, tolerance_micros: int = SECOND) -> DataFrame:
    """Fact trips in clusters of two or more, with each cluster's first pickup and size."""
    clusters = connected_components(jitter_links(fct, tolerance_micros)).checkpoint()
    trips = fct.select(F.col("trip_surrogate_id").alias("id"), *TRIP_KEY).where(may_be_among(clusters, ["id"])).join(clusters, "id")
    sized = trips.groupBy("component").agg(
        F.min("pickup_datetime").alias("cluster_first_pickup"), F.count(F.lit(1)).alias("cluster_size"))
    return trips.join(sized, "component").select(
        *TRIP_KEY, "cluster_first_pickup", F.col("cluster_size").cast("long"))


def repeated_trips(trips: DataFrame, tolerance_micros: int = SECOND) -> DataFrame:
    """Ids of the trips that only repeat another of their cluster.

    ``trips`` has trip_surrogate_id, the trip key and source_filename.  Of each
    cluster the copy from the greatest file stays, and of several the one with
    the earliest times.
    """
    clusters = connected_components(jitter_links(trips, tolerance_micros)).checkpoint()
    members = trips.withColumnRenamed("trip_surrogate_id", "id").where(may_be_among(clusters, ["id"])).join(
        clusters, "id").checkpoint()
    early = lambda c: -wall_clock_micros(c)
    stays = members.groupBy("component").agg(F.max(F.struct(
        "source_filename", early("pickup_datetime"), early("dropoff_datetime"), "id"))["id"].alias("stays"))
    return members.join(stays, "component").where("id != stays").select(F.col("id").alias("trip_surrogate_id"))
