"""Patterns in the demand of pickup zones: lasting shifts of level, and zones that surge together."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.calendar import hour_start
from fareline.sources.warehouse import shared_folder

SHIFTS_TYPE = "pickup_location_id int, first int, last int, avg_daily_trips double, change_trips double"


def level_stretches(series: list[int], least_days: int = 7, penalty: int = 15) -> list[tuple[int, int]]:
    """Cuts a series into stretches of at least ``least_days`` values at the least cost: (first, last) of each.

    The cost is the squared distance of the values from the mean of their
    stretch, and for every cut ``penalty`` times the variance of the noise,
    which the differences between neighbours tell.  Of equal costs the one
    with fewest cuts wins, then the one whose cuts come first.  Costs are
    whole multiples of a common fraction, so that ties are exact.
    """
    n = len(series)
    noise_part = 2 * max(n - 1, 1)
    scale = math.lcm(*range(1, n + 1), noise_part)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    cut = penalty * sum((b - a) ** 2 for a, b in zip(series, series[1:])) * (scale // noise_part)
    cost = lambda i, j: (squares[j] - squares[i]) * scale - (sums[j] - sums[i]) ** 2 * (scale // (j - i))
    best: list[tuple[int, int, tuple[int, ...]] | None] = [None] * (n + 1)
    for j in range(1, n + 1):
        options = [(cost(0, j), 0, ())] if j >= min(least_days, n) else []
        options += [(b[0] + cost(i, j) + cut, b[1] + 1, (*b[2], i)) for i in range(least_days, j - least_days + 1) if (b := best[i])]
        best[j] = min(options, default=None)
    cuts = [0, *best[n][2], n]
    return [(a, b - 1) for a, b in zip(cuts, cuts[1:])]


def zone_demand_shifts(fct: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stretches of days over which each zone's daily pickups kept one level.

    Trips are counted by Spark; what is cut is one number for each zone and
    day of the window.
    """
    days = (cfg.window_end - cfg.window_start).days
    day = F.datediff(F.to_date("pickup_datetime"), F.lit(cfg.window_start_date))
    daily = fct.groupBy("pickup_location_id", day.alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    zones = daily.groupBy("pickup_location_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "trips"))).alias("trips"))
    series = zones.select("pickup_location_id", F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("trips", d), F.lit(0))).alias("series"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for zone, values in zip(batch["pickup_location_id"], batch["series"]):
                values, before = [int(v) for v in values], None
                for first, last in level_stretches(values):
                    mean = sum(values[first:last + 1]) / (last + 1 - first)
                    rows.append((zone, first, last, mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=["pickup_location_id", "first", "last", "avg_daily_trips", "change_trips"])

    date = lambda c: F.date_add(F.lit(cfg.window_start_date), F.col(c))
    return series.repartition("pickup_location_id").mapInPandas(stretches, SHIFTS_TYPE).select(
        "pickup_location_id", date("first").alias("start_date"), date("last").alias("end_date"), "avg_daily_trips", "change_trips")


def surging_zones(fct: DataFrame, times_usual: float = 1.5, least_trips: int = 5) -> DataFrame:
    """(hour, zones): the zones that had far more pickups in an hour than is usual there at that time of the week.

    An hour counts as a surge with at least ``least_trips`` pickups and
    ``times_usual`` times the mean over the same weekday and hour.
    """
    hourly = fct.groupBy("pickup_location_id", hour_start("pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    shared_folder(fct.sparkSession)
    hourly = hourly.checkpoint()
    slot = [F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")]
    weeks = hourly.agg(F.ceil((F.datediff(F.max("hour"), F.min("hour")) + 1) / 7).alias("weeks"))  # a single row
    usual = hourly.groupBy("pickup_location_id", *slot).agg(F.sum("trips").alias("all_trips")).crossJoin(weeks)
    return hourly.select("*", *slot).join(usual, ["pickup_location_id", "weekday", "hour_of_day"]).where(
        (F.col("trips") >= least_trips) & (F.col("trips") >= times_usual * F.col("all_trips") / F.col("weeks"))).groupBy("hour").agg(
        F.collect_list("pickup_location_id").alias("zones"))


def frequent_groups(baskets: DataFrame, least_share: float) -> DataFrame:
    """(zones, hours, share, lift) of all groups of two or more that occur together in ``least_share`` of the baskets.

    ``lift`` is how many times more often they do than if each surged on its own.
    """
    total = baskets.count()
    found = FPGrowth(itemsCol="zones", minSupport=least_share, minConfidence=0.0).fit(baskets).freqItemsets
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("zone"), (F.col("freq") / total).alias("alone"))
    groups = found.where("size(items) > 1").select(F.array_sort("items").alias("zones"), "freq")
    chance = groups.select("zones", "freq", F.explode("zones").alias("zone")).join(single, "zone").groupBy("zones", "freq").agg(
        F.exp(F.sum(F.log("alone"))).alias("chance"))
    share = F.col("freq") / F.lit(total)
    return chance.select("zones", F.col("freq").alias("hours"), share.alias("share"), (share / F.col("chance")).alias("lift"))


def zones_that_surge_together(fct: DataFrame, least_share: float = 0.005) -> DataFrame:
    """Groups of zones that surge in the same hours more often than chance would have it.

    A group must do so in ``least_share`` of the hours with any surge.
    """
    return frequent_groups(surging_zones(fct).checkpoint(), least_share).where("lift > 1")
