"""What happens between trips: cabs under way at once, and waits for the next passenger.

Trips enter only as counts of events by moment.  Time is cut into slices; each
is worked through on its own, and what it hands to its neighbours is one row,
so a busy hour or zone never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.calendar import wall_clock_micros
from fareline.sources.warehouse import shared_folder

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _moment(text: str) -> Column:
    return wall_clock_micros(F.lit(text).cast("timestamp_ntz"))


def occupied_cabs_by_hour(fct: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Peak and mean number of trips under way in each clock hour of the window.

    A trip counts from its pickup, included, to its dropoff, excluded.  Within
    each minute the number is followed from event to event; the totals of the
    minutes before, one row each, are added afterwards.
    """
    start, hours = cfg.window_start.isoformat(sep=" "), int((cfg.window_end - cfg.window_start).total_seconds() // 3600)
    events = fct.select(F.inline(F.array(
        F.struct(wall_clock_micros("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(wall_clock_micros("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))))
    # Every minute begins with an event of its own, so none is missing.
    begins = fct.sparkSession.range(hours * 60).select(
        (_moment(start) + F.col("id") * MINUTE).alias("at"), F.lit(0).alias("change"))
    moments = events.union(begins).groupBy(F.floor(F.col("at") / MINUTE).alias("minute"), "at").agg(F.sum("change").alias("change"))
    along = Window.partitionBy("minute").orderBy("at")
    levels = moments.select(
        "minute", "change", F.sum("change").over(along).alias("level"),
        (F.coalesce(F.lead("at").over(along), (F.col("minute") + 1) * MINUTE) - F.col("at")).alias("lasts"))
    minutes = levels.groupBy("minute").agg(
        F.sum("change").alias("net"), F.max("level").alias("peak"), F.sum(F.col("level") * F.col("lasts")).alias("busy"))
    # One row for each minute of the calendar, however many trips there are.
    before = F.sum("net").over(Window.orderBy("minute")) - F.col("net")
    return minutes.withColumn("before", before).groupBy(F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.max(F.col("before") + F.col("peak")).alias("peak_trips"),
        F.sum(F.col("before") * MINUTE + F.col("busy")).alias("busy")).select(
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(
            hours=(F.col("hour") - F.floor(_moment(start) / HOUR)).cast("int"))).alias("hour_start"),
        F.col("peak_trips").cast("long").alias("peak_trips"), (F.col("busy") / float(HOUR)).alias("avg_trips"))


def next_pickup_wait_by_zone(fct: DataFrame) -> DataFrame:
    """How long after a drop-off in each zone the next trip starts there, on average and in the median.

    The next pickup is looked for within the hour of the drop-off; where that
    hour has none left, the first of the zone's later hours counts.
    """
    at = lambda zone, time, drops, pickup: F.struct(
        F.col(zone).alias("zone"), wall_clock_micros(time).alias("at"), F.lit(drops).alias("drops"), F.lit(pickup).alias("pickups"))
    moments = fct.select(F.inline(F.array(
        at("dropoff_location_id", "dropoff_datetime", 1, 0), at("pickup_location_id", "pickup_datetime", 0, 1)))).groupBy(
        "zone", F.floor(F.col("at") / HOUR).alias("hour"), "at").agg(F.sum("drops").alias("drops"), F.sum("pickups").alias("pickups"))
    shared_folder(fct.sparkSession)
    moments = moments.checkpoint()
    pickup = F.when(F.col("pickups") > 0, F.col("at"))
    ahead = Window.partitionBy("zone", "hour").orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    soon = moments.withColumn("next", F.min(pickup).over(ahead)).where("drops > 0")
    later = Window.partitionBy("zone").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = moments.groupBy("zone", "hour").agg(F.min(pickup).alias("first")).select(
        "zone", "hour", F.min("first").over(later).alias("later"))
    same = [soon["zone"].eqNullSafe(hours["zone"]), soon["hour"] == hours["hour"]]
    waits = soon.join(hours, same, "left").select(
        soon["zone"].alias("zone"), "drops", (F.coalesce("next", "later") - F.col("at")).alias("wait"))
    # Equal waits are counted before the median is taken, so a zone keeps one entry for each length of wait.
    counted = waits.groupBy("zone", "wait").agg(F.sum("drops").alias("drops"))
    met = F.when(F.col("wait").isNotNull(), F.col("drops"))
    return counted.groupBy(F.col("zone").alias("dropoff_location_id")).agg(
        F.sum("drops").alias("dropoff_count"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("drops"))), F.lit(0)).cast("long").alias("no_next_pickup_count"),
        (F.sum(F.col("wait").cast("decimal(38,0)") * F.col("drops")).cast("double") / (F.sum(met) * float(MINUTE))).alias("avg_wait_minutes"),
        (F.percentile("wait", 0.5, F.col("drops")) / float(MINUTE)).alias("median_wait_minutes"))
