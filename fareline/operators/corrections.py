"""What later records changed, took back or repeated: restated revenue, reversals, resends and unlisted charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.calendar import wall_clock_micros
from fareline.operators import cleanse, dedupe
from fareline.operators.key_filter import may_be_among
from fareline.sources.trips import MONEY_COLUMNS, TRIP_KEY
from fareline.sources.warehouse import shared_folder

SECOND = 1_000_000
LISTED_CHARGES = tuple(c for c in MONEY_COLUMNS if c != "total_amount_usd")


def trip_key() -> Column:
    """The trip key as one value, in which a null equals a null."""
    return F.struct(*TRIP_KEY)


def revenue_restatements(cleansed: DataFrame) -> DataFrame:
    """How each delivered file changed the trips and revenue of each pickup date.

    Files count in the order of their names.  The copy of a trip that counts
    after a file is the best one of the last file that has the trip, so each
    file's best copy replaces the one before it, and the differences, summed
    by date, are what the file changed.
    """
    total = F.when(~F.col("is_suspect_row"), F.col("total_amount_usd"))
    copies = cleansed.groupBy(*TRIP_KEY, "source_filename").agg(
        F.bool_or(~F.col("is_suspect_row")).cast("long").alias("trips"),  # a plausible copy wins within a file
        F.coalesce(F.max(total), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    files = Window.partitionBy(*TRIP_KEY).orderBy("source_filename")
    change = lambda c: F.col(c) - F.coalesce(F.lag(c).over(files), F.lit(0))
    changes = copies.select("source_filename", F.to_date("pickup_datetime").alias("pickup_date"),
                            change("trips").alias("trips"), change("revenue").alias("revenue")).groupBy(
        "source_filename", "pickup_date").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("pickup_date").orderBy("source_filename")
    after = changes.where("trips != 0 OR revenue != 0").select(
        "*", F.sum("trips").over(so_far).alias("trips_after"), F.sum("revenue").over(so_far).alias("revenue_after"))
    money = lambda c, name: c.cast("decimal(18,2)").alias(name)
    return after.select(
        "source_filename", "pickup_date", (F.col("trips_after") - F.col("trips")).alias("trips_before"), "trips_after",
        money(F.col("revenue_after") - F.col("revenue"), "revenue_before_usd"), money(F.col("revenue_after"), "revenue_after_usd"))


def reversed_charges(staged: DataFrame, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact trips whose total some delivered record of the same trip negates exactly, with the number of such records.

    Reversals are few.  They are counted first, and only trips that may have
    one are deduplicated.
    """
    reversals = staged.where("total_amount_usd < 0").groupBy(
        trip_key().alias("trip"), (-F.col("total_amount_usd")).cast("decimal(10,2)").alias("total_amount_usd")).agg(
        F.count(F.lit(1)).alias("reversal_rows"))
    shared_folder(staged.sparkSession)
    reversals = reversals.checkpoint()
    reversed_trips = may_be_among(reversals.select("trip.*"), TRIP_KEY)
    charged = dedupe.kept_copies(cleanse.trips_cleansed(staged, cfg).where(reversed_trips)).where("NOT is_suspect_row AND total_amount_usd > 0").select(
        trip_key().alias("trip"), "payment_type", "total_amount_usd")
    return charged.join(reversals, ["trip", "total_amount_usd"]).select(
        "trip.*", "payment_type", "total_amount_usd", "reversal_rows")


def store_and_fwd_resends(cleansed: DataFrame) -> DataFrame:
    """Per vendor and file: cleansed, store-and-forward and resent records, and resends that the trip key misses.

    Two records of a vendor and route are copies when their pickups lie less
    than a second apart and their dropoffs too; all but the first, by file and
    times, are resends.  Records are counted by their exact times.  Copies
    within the same two clock seconds are found by a minimum over these; only
    times in neighbouring seconds are compared.
    """
    route = F.struct("vendor_id", "pickup_location_id", "dropoff_location_id").alias("route")
    held = cleansed.where("store_and_fwd_flag = 'Y'").groupBy(
        route, wall_clock_micros("pickup_datetime").alias("pu"), wall_clock_micros("dropoff_datetime").alias("do"),
        "source_filename").agg(F.count(F.lit(1)).alias("n"))
    shared_folder(cleansed.sparkSession)
    held = held.checkpoint()  # a small part of all records, used several times
    order = lambda file: F.struct(F.col(file).alias("file"), F.col("pu"), F.col("do"))
    times = held.groupBy("route", "pu", "do").agg(F.min("source_filename").alias("first_file")).select(
        "*", F.floor(F.col("pu") / SECOND).alias("pu_s"), F.floor(F.col("do") / SECOND).alias("do_s"))
    cell = ["route", "pu_s", "do_s"]
    inside = times.groupBy(*cell).agg(F.min(order("first_file")).alias("first"))
    around = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(d).alias("d")) for p in (-1, 0, 1) for d in (-1, 0, 1) if p or d])
    asked = times.select("route", F.col("pu").alias("own_pu"), F.col("do").alias("own_do"), "pu_s", "do_s", F.inline(around)).select(
        "route", "own_pu", "own_do", (F.col("pu_s") + F.col("p")).alias("pu_s"), (F.col("do_s") + F.col("d")).alias("do_s"))
    near = asked.join(times, cell).where(
        (F.abs(F.col("pu") - F.col("own_pu")) < SECOND) & (F.abs(F.col("do") - F.col("own_do")) < SECOND)).groupBy(
        "route", F.col("own_pu").alias("pu"), F.col("own_do").alias("do")).agg(F.min(order("first_file")).alias("beside"))
    known = times.join(inside, cell).join(near, ["route", "pu", "do"], "left").select(
        "route", "pu", "do", "first_file", F.least("first", "beside").alias("earliest"))
    judged = held.join(known, ["route", "pu", "do"]).select(
        "route.vendor_id", "source_filename", "n", (F.col("first_file") < F.col("source_filename")).alias("repeats"),
        (F.col("earliest") < order("source_filename")).alias("follows"))
    # Of records equal in file and times, all but one have an exact copy before them.
    found = judged.groupBy("vendor_id", "source_filename").agg(
        F.sum("n").alias("held"), F.sum(F.when(F.col("follows"), F.col("n")).otherwise(F.col("n") - 1)).alias("resent"),
        F.count_if(F.col("follows") & ~F.col("repeats")).alias("jittered")).withColumnRenamed("vendor_id", "vendor")
    every = cleansed.groupBy("vendor_id", "source_filename").agg(F.count(F.lit(1)).alias("cleansed_rows"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return every.join(found.withColumnRenamed("source_filename", "file"), (
        F.col("vendor_id").eqNullSafe(F.col("vendor"))) & (F.col("source_filename") == F.col("file")), "left").select(
        "vendor_id", "source_filename", "cleansed_rows", none("held").alias("store_and_fwd_rows"), none("resent").alias("resent_rows"),
        none("jittered").alias("jittered_rows"), (none("resent") * 100.0 / F.col("cleansed_rows")).alias("resent_pct"))


def unexplained_charges(deduped: DataFrame) -> DataFrame:
    """Differences between billed totals and the charges listed for them, by vendor and file.

    Each occurs with its number of trips and their share of all plausible
    trips of the vendor and file.  Trips that add up or have no total only
    count towards the latter.
    """
    listed = sum((F.coalesce(F.col(c), F.lit(0)) for c in LISTED_CHARGES), F.lit(0))
    counted = deduped.where("NOT is_suspect_row").groupBy(
        "vendor_id", "source_filename", (F.col("total_amount_usd") - listed).cast("decimal(18,2)").alias("difference_usd")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    every = F.sum("trip_count").over(Window.partitionBy("vendor_id", "source_filename"))
    return counted.withColumn("trip_pct", F.col("trip_count") * 100.0 / every).where("difference_usd != 0")
