"""Dashboard answers computed from the marts and the fact.

Answers over a mart read a table of bounded size (at most one row per hour
of the reporting window, per zone, per payment code or per weekday-hour), so
the few whole-mart windows below (display positions, shares of a total) run
on a handful of rows.  Answers over the fact are ``groupBy`` aggregations
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.calendar import iso_week, iso_year
from fareline.functions.exact import mean_2dp, total_2dp

# Weekday rows of the heatmaps, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
HOURS = tuple(range(24))


def hour_column_name(h: int) -> str:
    return f"h{h:02d}"


def hour_label(h: int) -> str:
    """Display label of an hour column, e.g. '07:00'."""
    return f"{h:02d}:00"


def with_position(mart: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, 1 to the row count, in the given order.

    The window spans the whole mart, which is bounded by its grain.
    """
    w = Window.orderBy(*order)
    return mart.select(F.row_number().over(w).alias("position"), *mart.columns)


def ordered_trips_by_time(mart: DataFrame) -> DataFrame:
    return with_position(mart, [F.col("pickup_date").asc(), F.col("pickup_hour").asc()])


def ordered_revenue_by_zone(mart: DataFrame) -> DataFrame:
    return with_position(
        mart, [F.col("total_revenue_usd").desc_nulls_last(), F.col("pickup_location_id").asc()]
    )


def ordered_payment_behavior(mart: DataFrame) -> DataFrame:
    return with_position(
        mart, [F.col("trip_count").desc_nulls_last(), F.col("payment_type").asc_nulls_last()]
    )


def ordered_tip_rate_by_time(mart: DataFrame) -> DataFrame:
    return with_position(mart, [F.col("day_of_week_num").asc(), F.col("hour_of_day").asc()])


def headline_kpis(time_mart: DataFrame) -> DataFrame:
    """Total trips and revenue, and trip-weighted means of the mart's hourly averages."""
    n = F.col("trip_count")

    def weighted(avg: str) -> Column:
        return F.sum(F.when(F.col(avg).isNotNull(), F.col(avg) * n)).cast("double")

    agg = time_mart.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_trips"),
        total_2dp("total_revenue_usd").alias("total_revenue_usd"),
        weighted("avg_trip_distance_miles").alias("_dist"),
        weighted("avg_trip_duration_minutes").alias("_dur"),
    )
    t = F.col("total_trips")
    return agg.select(
        "total_trips",
        "total_revenue_usd",
        F.when(t > 0, F.coalesce(F.col("_dist"), F.lit(0.0)) / t.cast("double")).alias("avg_distance_miles"),
        F.when(t > 0, F.coalesce(F.col("_dur"), F.lit(0.0)) / t.cast("double")).alias("avg_duration_minutes"),
    )


def _sum_trips(time_mart: DataFrame, key: str) -> DataFrame:
    return time_mart.groupBy(key).agg(F.sum("trip_count").cast("long").alias("trip_count"))


def volume_by_day(time_mart: DataFrame) -> DataFrame:
    return _sum_trips(time_mart, "pickup_date")


def volume_by_week(time_mart: DataFrame) -> DataFrame:
    """Trips per ISO week number; weeks of different years merge."""
    return _sum_trips(time_mart, "iso_week")


def volume_by_hour(time_mart: DataFrame) -> DataFrame:
    return _sum_trips(time_mart, "pickup_hour")


def volume_by_iso_year_week(fct: DataFrame) -> DataFrame:
    """Trips and revenue per ISO week, keyed by week-numbering year and week."""
    d = F.to_date("pickup_datetime")
    return fct.groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
    )


def payment_share(pay_mart: DataFrame) -> DataFrame:
    """Each payment type's percent of all trips, beside its revenue."""
    everything = Window.partitionBy()
    return pay_mart.select(
        "payment_type",
        "payment_type_label",
        "trip_count",
        (F.col("trip_count") * 100.0 / F.sum("trip_count").over(everything)).alias("trip_share_pct"),
        "total_revenue_usd",
    )


def payment_comparison(pay_mart: DataFrame) -> DataFrame:
    """Payment behaviour under display-oriented column names."""
    return pay_mart.select(
        F.col("payment_type_label").alias("payment_type"),
        F.col("trip_count").alias("trips"),
        "avg_fare_usd",
        "avg_tip_usd",
        "avg_tip_pct",
        F.col("avg_trip_distance_miles").alias("avg_distance_miles"),
        F.col("avg_trip_duration_minutes").alias("avg_duration_minutes"),
        F.col("airport_trip_count").alias("airport_trips"),
    )


# Display labels of the payment comparison columns.
PAYMENT_COMPARISON_LABELS = {
    "payment_type": "Payment Type",
    "trips": "Trips",
    "avg_fare_usd": "Avg Fare ($)",
    "avg_tip_usd": "Avg Tip ($)",
    "avg_tip_pct": "Avg Tip %",
    "avg_distance_miles": "Avg Distance (mi)",
    "avg_duration_minutes": "Avg Duration (min)",
    "airport_trips": "Airport Trips",
}


def pickup_boroughs(zone_mart: DataFrame) -> DataFrame:
    return zone_mart.select("pickup_borough").where(F.col("pickup_borough").isNotNull()).distinct()


def filter_borough(zone_mart: DataFrame, borough: str | None = None) -> DataFrame:
    """Optional borough filter; None or 'All' keeps every zone."""
    if borough is None or borough == "All":
        return zone_mart
    return zone_mart.where(F.col("pickup_borough") == borough)


TOP_ZONE_METRICS = ("total_revenue_usd", "trip_count", "avg_fare_usd")


def top_zones(zone_mart: DataFrame, metric: str = "total_revenue_usd", n: int = 15,
              borough: str | None = None) -> DataFrame:
    """The n zones with the greatest metric, ranked; nulls rank last.

    ``orderBy(...).limit(n)`` plans as a top-n per task and a final merge of n
    rows per task, never a full sort.
    """
    if metric not in TOP_ZONE_METRICS:
        raise ValueError(f"metric must be one of {TOP_ZONE_METRICS}")
    if not 1 <= n:
        raise ValueError("n must be positive")
    top = (
        filter_borough(zone_mart, borough)
        .orderBy(F.col(metric).desc_nulls_last(), F.col("pickup_location_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col("pickup_location_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "pickup_location_id", "pickup_zone_name", "pickup_borough",
        "trip_count", "total_revenue_usd", "avg_fare_usd",
    )


def top_zones_by_metric(zone_mart: DataFrame, n: int = 50) -> DataFrame:
    """For every metric and every choice of borough, or 'All', its n zones with the greatest metric.

    Each zone is ranked once among all and once in its borough, so 'All' holds
    zones without a borough too, and stays apart from a borough of that name.
    """
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(18,2)").alias("metric_value"))
                        for m in TOP_ZONE_METRICS])
    choices = F.array(F.struct(F.lit(True).alias("everywhere"), F.lit("All").alias("borough_choice")),
                      F.struct(F.lit(False).alias("everywhere"), F.col("pickup_borough").alias("borough_choice")))
    w = Window.partitionBy("metric", "everywhere", "borough_choice").orderBy(
        F.col("metric_value").desc_nulls_last(), F.col("pickup_location_id").asc())
    choice = F.inline(choices)
    return (
        zone_mart.select("*", F.inline(metrics)).select("*", choice)
        .where(F.col("borough_choice").isNotNull())
        .select("metric", "borough_choice", F.row_number().over(w).alias("rank"), "metric_value",
                "pickup_location_id", "pickup_zone_name", "pickup_borough", "trip_count",
                "total_revenue_usd", "avg_fare_usd")
        .where(F.col("rank") <= n)
    )


def top_zones_by_borough(zone_mart: DataFrame, n: int = 15) -> DataFrame:
    """Per pickup borough, its n zones with the greatest revenue, ranked within it."""
    w = Window.partitionBy("pickup_borough").orderBy(
        F.col("total_revenue_usd").desc_nulls_last(), F.col("pickup_location_id").asc()
    )
    return (
        zone_mart.where(F.col("pickup_borough").isNotNull())
        .select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("pickup_borough", "rank", "pickup_location_id", "pickup_zone_name",
                "trip_count", "total_revenue_usd", "avg_fare_usd")
    )


def zone_share_of_borough(zone_mart: DataFrame) -> DataFrame:
    """Each zone's share of its borough's revenue and its rank within the borough."""
    rows = zone_mart.where(
        F.col("pickup_borough").isNotNull() & F.col("total_revenue_usd").isNotNull()
    )
    by_borough = Window.partitionBy("pickup_borough")
    ranked = Window.partitionBy("pickup_borough").orderBy(F.col("total_revenue_usd").desc())
    rev = F.col("total_revenue_usd")
    out = rows.select(
        "pickup_location_id", "pickup_borough", "total_revenue_usd",
        F.sum(rev).over(by_borough).cast("decimal(18,2)").alias("borough_revenue_usd"),
        F.rank().over(ranked).cast("int").alias("revenue_rank"),
    )
    b = F.col("borough_revenue_usd")
    return out.select(
        "pickup_location_id", "pickup_borough", "total_revenue_usd", "borough_revenue_usd",
        F.when(b != 0, rev.cast("double") * 100.0 / b.cast("double")).alias("revenue_share_pct"),
        "revenue_rank",
    )


def borough_flow_matrix(fct: DataFrame) -> DataFrame:
    return fct.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
        mean_2dp("trip_distance_miles").alias("avg_trip_distance_miles"),
    )


def daily_borough_revenue(fct: DataFrame) -> DataFrame:
    return fct.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_revenue_usd"),
        total_2dp("tip_amount_usd").alias("total_tips_usd"),
    )


def rolling_seven_day_volume(dim_date: DataFrame, fct: DataFrame) -> DataFrame:
    """Daily trips and a trailing seven-day sum and mean over the calendar's days.

    Trips are first reduced to one count per day (a partial aggregate), so the
    calendar-wide window only ever sees one row per calendar day.
    """
    daily = fct.groupBy(F.to_date("pickup_datetime").alias("date_day")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    days = dim_date.select("date_day").join(daily, "date_day", "left").select(
        "date_day", F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count")
    )
    day_num = F.datediff(F.col("date_day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_num).rangeBetween(-6, 0)
    return days.select(
        "date_day",
        "trip_count",
        F.sum("trip_count").over(w).cast("long").alias("trailing_7d_trips"),
        (F.sum("trip_count").over(w) / F.count(F.lit(1)).over(w)).cast("double").alias("trailing_7d_avg"),
    )


def suspect_share_by_vendor(cleansed: DataFrame) -> DataFrame:
    return cleansed.groupBy("vendor_id", "source_filename").agg(
        F.count(F.lit(1)).alias("cleansed_rows"),
        F.count_if(F.col("is_suspect_row")).alias("suspect_rows"),
    ).select(
        "vendor_id", "source_filename", "cleansed_rows", "suspect_rows",
        (F.col("suspect_rows") * 100.0 / F.col("cleansed_rows")).alias("suspect_pct"),
    )


def _heatmap(tip_mart: DataFrame, population: str, value: str, dtype: str) -> DataFrame:
    cells = tip_mart.groupBy("day_of_week").agg(
        *[
            F.max(F.when(F.col("hour_of_day") == h, F.col(value))).cast(dtype).alias(hour_column_name(h))
            for h in HOURS
        ]
    )
    days = weekday_frame(tip_mart)
    return days.join(cells, "day_of_week", "left").select(
        F.lit(population).alias("population"),
        "day_of_week",
        *[hour_column_name(h) for h in HOURS],
    )


def weekday_frame(like: DataFrame) -> DataFrame:
    """The seven weekday names, Monday first, as a one-column frame."""
    return like.sparkSession.createDataFrame([(d,) for d in WEEKDAYS], "day_of_week string")


def tip_rate_heatmap(tip_mart: DataFrame) -> DataFrame:
    """Weekday by hour matrix of average tip percent, all observed tips and card only."""
    return _heatmap(tip_mart, "observed", "avg_tip_pct", "decimal(10,2)").unionByName(
        _heatmap(tip_mart, "card", "cc_avg_tip_pct", "decimal(10,2)")
    )


def trip_count_heatmap(tip_mart: DataFrame) -> DataFrame:
    """Weekday by hour matrix of the trip counts behind the tip heatmap."""
    return _heatmap(tip_mart, "observed", "trip_count", "long").unionByName(
        _heatmap(tip_mart, "card", "cc_trip_count", "long")
    )
