"""Reference SQL for the batch jobs, written for DuckDB.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``trips``, ``trips_legacy``, ``taxi_zones``,
``payment_types``, ``rate_codes``).  They state what each Spark job must
return and are used by the tests to check the jobs row for row.  Money is
rounded the same way as in the jobs: exact integer hundredths, half away
from zero.
"""

from __future__ import annotations

KEY = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"

MONEY_RAW = (
    ("fare_amount_usd", "fare_amount"),
    ("extra_usd", "extra"),
    ("mta_tax_usd", "mta_tax"),
    ("tip_amount_usd", "tip_amount"),
    ("tolls_amount_usd", "tolls_amount"),
    ("improvement_surcharge_usd", "improvement_surcharge"),
    ("total_amount_usd", "total_amount"),
    ("congestion_surcharge_usd", "congestion_surcharge"),
    ("airport_fee_usd", "airport_fee"),
    ("cbd_congestion_fee_usd", "cbd_congestion_fee"),
)
MONEY = ", ".join(m for m, _ in MONEY_RAW)

STAGED_COLUMNS = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance_miles, "
    "rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, "
    f"{MONEY}, source_filename"
)


def _dec(col: str) -> str:
    """A double as decimal(10,2), rounded half away from zero from its shortest text."""
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(10,2))"


def _half_away(num: str, den: str) -> str:
    """num / den rounded half away from zero, both integral, den > 0."""
    return (f"(sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) + CAST({den} AS HUGEINT)) "
            f"// (2 * CAST({den} AS HUGEINT))))")


def _mean2(col: str) -> str:
    """Exact mean of the non-null values of a decimal/integer column, 2 places."""
    s = f"sum(CAST(CAST({col} AS DECIMAL(20,2)) * 100 AS HUGEINT))"
    c = f"count({col})"
    return f"CAST(CASE WHEN {c} > 0 THEN {_half_away(s, c)} / 100 END AS DECIMAL(10,2))"


def _mean2_double(col: str) -> str:
    """Exact mean of doubles holding 2-place values."""
    s = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    c = f"count({col})"
    return f"CAST(CASE WHEN {c} > 0 THEN {_half_away(s, c)} / 100 END AS DECIMAL(10,2))"


def _total(col: str) -> str:
    return f"CAST(sum({col}) AS DECIMAL(18,2))"


_WINDOW = "TIMESTAMP '2026-01-01 00:00:00'", "TIMESTAMP '2026-04-01 00:00:00'"

_SUSPECT = (
    "(coalesce(trip_distance_miles < 0 OR trip_distance_miles > 100, false)"
    " OR coalesce(fare_amount_usd < 0 OR fare_amount_usd > 1000, false)"
    " OR coalesce(passenger_count < 0 OR passenger_count > 8, false))"
)

_IN_WINDOW = (
    f"pickup_datetime >= {_WINDOW[0]} AND pickup_datetime < {_WINDOW[1]}"
    f" AND dropoff_datetime >= {_WINDOW[0]} AND dropoff_datetime < {_WINDOW[1]}"
)
_VALID = "trip_distance_miles >= 0 AND fare_amount_usd >= -10.00 AND pickup_datetime < dropoff_datetime"

_REST_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in (
        "passenger_count", "trip_distance_miles", "rate_code_id", "store_and_fwd_flag",
        "payment_type", "fare_amount_usd", "extra_usd", "mta_tax_usd", "tip_amount_usd",
        "tolls_amount_usd", "improvement_surcharge_usd", "congestion_surcharge_usd",
        "airport_fee_usd", "cbd_congestion_fee_usd",
    )
)
_WINNER_ORDER = (
    "source_filename DESC NULLS LAST, is_suspect_row ASC NULLS LAST, "
    f"total_amount_usd DESC NULLS LAST, {_REST_ORDER}"
)

_SURROGATE = (
    "md5(concat_ws('|', "
    + ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), '\\N')"
        for c in ("vendor_id", "pickup_datetime", "dropoff_datetime",
                  "pickup_location_id", "dropoff_location_id")
    )
    + "))"
)

_DURATION = "date_diff('minute', pickup_datetime, dropoff_datetime)"

ENRICHED_COLUMNS = (
    "trip_surrogate_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, "
    "trip_distance_miles, rate_code_id, rate_code_label, store_and_fwd_flag, pickup_location_id, "
    "pickup_borough, pickup_zone_name, pickup_service_zone, dropoff_location_id, dropoff_borough, "
    "dropoff_zone_name, dropoff_service_zone, payment_type, payment_type_label, "
    f"{MONEY}, source_filename, is_suspect_row, trip_duration_minutes, average_speed_mph, "
    "tip_pct_of_fare, is_airport_trip, is_cash_tip_unobservable"
)
FACT_COLUMNS = ENRICHED_COLUMNS.replace(" source_filename, is_suspect_row,", "")

# The shared chain from raw tables to the four marts, as CTEs.
CHAIN = f"""
raw_trips AS (
    SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trips_legacy
),
staged_trips AS (
    SELECT
        CAST(VendorID AS INTEGER) AS vendor_id,
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
        CAST(passenger_count AS INTEGER) AS passenger_count,
        {_dec("trip_distance")} AS trip_distance_miles,
        CAST(RatecodeID AS INTEGER) AS rate_code_id,
        CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
        CAST(PULocationID AS INTEGER) AS pickup_location_id,
        CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
        CAST(payment_type AS INTEGER) AS payment_type,
        {", ".join(f"{_dec(raw)} AS {m}" for m, raw in MONEY_RAW)},
        CAST(filename AS VARCHAR) AS source_filename
    FROM raw_trips
),
staged_zones AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone_name,
           service_zone
    FROM taxi_zones
),
staged_payment_types AS (
    SELECT CAST(payment_type_code AS INTEGER) AS payment_type, payment_type_label FROM payment_types
),
staged_rate_codes AS (
    SELECT CAST(rate_code_id AS INTEGER) AS rate_code_id, rate_code_label FROM rate_codes
),
cleansed AS (
    SELECT *, {_SUSPECT} AS is_suspect_row
    FROM staged_trips
    WHERE {_IN_WINDOW} AND {_VALID}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {_WINNER_ORDER}) AS rn
    FROM cleansed
),
deduped AS (
    SELECT {_SURROGATE} AS trip_surrogate_id, {STAGED_COLUMNS}, is_suspect_row
    FROM ranked WHERE rn = 1
),
derived AS (
    SELECT d.*,
        pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
        pz.service_zone AS pickup_service_zone,
        dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
        dz.service_zone AS dropoff_service_zone,
        pt.payment_type_label, rc.rate_code_label,
        CAST({_DURATION} AS BIGINT) AS trip_duration_minutes,
        CASE WHEN {_DURATION} > 0 THEN
            CAST({_half_away("CAST(d.trip_distance_miles * 100 AS HUGEINT) * 60", _DURATION)} AS DOUBLE) / 100
        END AS average_speed_mph,
        CASE WHEN d.fare_amount_usd > 0 THEN
            CAST({_half_away("CAST(d.tip_amount_usd * 100 AS HUGEINT) * 10000",
                             "CAST(d.fare_amount_usd * 100 AS HUGEINT)")} AS DOUBLE) / 100
        END AS tip_pct_of_fare,
        (coalesce(pz.service_zone = 'Airports', false)
            OR coalesce(dz.service_zone = 'Airports', false)) AS is_airport_trip,
        coalesce(d.payment_type IN (2, 3, 4, 5, 6), false) AS is_cash_tip_unobservable
    FROM deduped d
    LEFT JOIN staged_zones pz ON d.pickup_location_id = pz.location_id
    LEFT JOIN staged_zones dz ON d.dropoff_location_id = dz.location_id
    LEFT JOIN staged_payment_types pt ON d.payment_type = pt.payment_type
    LEFT JOIN staged_rate_codes rc ON d.rate_code_id = rc.rate_code_id
),
enriched AS (
    SELECT {ENRICHED_COLUMNS} FROM derived
),
fct AS (
    SELECT {FACT_COLUMNS} FROM enriched WHERE NOT is_suspect_row
),
dim_zone AS (
    SELECT md5(CAST(location_id AS VARCHAR)) AS zone_key, location_id, borough, zone_name, service_zone
    FROM staged_zones
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day,
        CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
        CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofweek(d) AS BIGINT) AS day_of_week_num,
        dayname(d) AS day_of_week_name, CAST(weekofyear(d) AS BIGINT) AS iso_week,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)
),
trips_by_time AS (
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
        CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
        CAST(weekofyear(CAST(pickup_datetime AS DATE)) AS BIGINT) AS iso_week,
        dayname(CAST(pickup_datetime AS DATE)) AS day_of_week,
        dayofweek(CAST(pickup_datetime AS DATE)) IN (0, 6) AS is_weekend,
        count(*) AS trip_count,
        {_total("fare_amount_usd")} AS total_fare_usd,
        {_total("total_amount_usd")} AS total_revenue_usd,
        {_mean2("trip_distance_miles")} AS avg_trip_distance_miles,
        {_mean2("trip_duration_minutes")} AS avg_trip_duration_minutes
    FROM fct GROUP BY ALL
),
revenue_by_pickup_zone AS (
    SELECT pickup_location_id, pickup_borough, pickup_zone_name, pickup_service_zone,
        count(*) AS trip_count,
        {_total("total_amount_usd")} AS total_revenue_usd,
        {_total("fare_amount_usd")} AS total_fare_usd,
        {_mean2("fare_amount_usd")} AS avg_fare_usd,
        {_total("tip_amount_usd")} AS total_tips_usd,
        {_mean2("total_amount_usd")} AS avg_total_amount_usd
    FROM fct GROUP BY ALL
),
payment_type_behavior AS (
    SELECT payment_type, payment_type_label,
        count(*) AS trip_count,
        {_total("total_amount_usd")} AS total_revenue_usd,
        {_mean2("fare_amount_usd")} AS avg_fare_usd,
        {_mean2("tip_amount_usd")} AS avg_tip_usd,
        {_mean2_double("tip_pct_of_fare")} AS avg_tip_pct,
        {_mean2("trip_distance_miles")} AS avg_trip_distance_miles,
        {_mean2("trip_duration_minutes")} AS avg_trip_duration_minutes,
        CAST(count(*) FILTER (WHERE is_airport_trip) AS BIGINT) AS airport_trip_count
    FROM fct GROUP BY ALL
),
tip_rate_by_time AS (
    SELECT dayname(CAST(pickup_datetime AS DATE)) AS day_of_week,
        CAST(dayofweek(CAST(pickup_datetime AS DATE)) AS BIGINT) AS day_of_week_num,
        CAST(hour(pickup_datetime) AS BIGINT) AS hour_of_day,
        count(*) AS trip_count,
        {_mean2_double("tip_pct_of_fare")} AS avg_tip_pct,
        {_mean2("tip_amount_usd")} AS avg_tip_usd,
        {_mean2("fare_amount_usd")} AS avg_fare_usd,
        CAST(count(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS cc_trip_count,
        {_mean2_double("CASE WHEN payment_type = 1 THEN tip_pct_of_fare END")} AS cc_avg_tip_pct
    FROM fct WHERE NOT is_cash_tip_unobservable GROUP BY ALL
)
"""


def _q(body: str) -> str:
    return f"WITH {CHAIN.strip()}\n{body.strip()}\n"


STAGED_TRIPS_SQL = _q("SELECT * FROM staged_trips")
STAGED_ZONES_SQL = _q("SELECT * FROM staged_zones")
STAGED_PAYMENT_TYPES_SQL = _q("SELECT * FROM staged_payment_types")
STAGED_RATE_CODES_SQL = _q("SELECT * FROM staged_rate_codes")
TRIPS_IN_WINDOW_SQL = _q(f"SELECT * FROM staged_trips WHERE {_IN_WINDOW}")
VALID_TRIPS_SQL = _q(f"SELECT * FROM staged_trips WHERE {_VALID}")
TRIPS_CLEANSED_SQL = _q("SELECT * FROM cleansed")
SUSPECT_TRIPS_SQL = _q("""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    source_filename, passenger_count, trip_distance_miles, fare_amount_usd,
    coalesce(trip_distance_miles < 0 OR trip_distance_miles > 100, false) AS distance_out_of_bounds,
    coalesce(fare_amount_usd < 0 OR fare_amount_usd > 1000, false) AS fare_out_of_bounds,
    coalesce(passenger_count < 0 OR passenger_count > 8, false) AS passengers_out_of_bounds
FROM cleansed WHERE is_suspect_row
""")
TRIPS_DEDUPED_SQL = _q("SELECT * FROM deduped")
TRIP_DURATION_SPEED_SQL = _q(f"SELECT {KEY}, trip_duration_minutes, average_speed_mph FROM enriched")
TRIP_TIP_METRICS_SQL = _q(
    f"SELECT {KEY}, payment_type, tip_pct_of_fare, is_cash_tip_unobservable FROM enriched"
)
AIRPORT_TRIP_FLAGS_SQL = _q(
    f"SELECT {KEY}, pickup_service_zone, dropoff_service_zone, is_airport_trip FROM enriched"
)
TRIPS_ENRICHED_SQL = _q("SELECT * FROM enriched")
FCT_TRIPS_SQL = _q("SELECT * FROM fct")
DIM_ZONE_SQL = _q("SELECT * FROM dim_zone")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
TRIPS_BY_TIME_SQL = _q("SELECT * FROM trips_by_time")
REVENUE_BY_PICKUP_ZONE_SQL = _q("SELECT * FROM revenue_by_pickup_zone")
PAYMENT_TYPE_BEHAVIOR_SQL = _q("SELECT * FROM payment_type_behavior")
TIP_RATE_BY_TIME_SQL = _q("SELECT * FROM tip_rate_by_time")

ORDERED_TRIPS_BY_TIME_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY pickup_date, pickup_hour) AS INTEGER) AS position, *
FROM trips_by_time
""")
ORDERED_REVENUE_BY_ZONE_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, pickup_location_id)
    AS INTEGER) AS position, *
FROM revenue_by_pickup_zone
""")
ORDERED_PAYMENT_BEHAVIOR_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, payment_type NULLS LAST) AS INTEGER)
    AS position, *
FROM payment_type_behavior
""")
ORDERED_TIP_RATE_BY_TIME_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY day_of_week_num, hour_of_day) AS INTEGER) AS position, *
FROM tip_rate_by_time
""")
HEADLINE_KPIS_SQL = _q("""
SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS total_trips,
    CAST(sum(total_revenue_usd) AS DECIMAL(18,2)) AS total_revenue_usd,
    CASE WHEN sum(trip_count) > 0 THEN
        CAST(coalesce(sum(avg_trip_distance_miles * trip_count), 0) AS DOUBLE) / sum(trip_count) END
        AS avg_distance_miles,
    CASE WHEN sum(trip_count) > 0 THEN
        CAST(coalesce(sum(avg_trip_duration_minutes * trip_count), 0) AS DOUBLE) / sum(trip_count) END
        AS avg_duration_minutes
FROM trips_by_time
""")
VOLUME_BY_DAY_SQL = _q(
    "SELECT pickup_date, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM trips_by_time GROUP BY 1"
)
VOLUME_BY_WEEK_SQL = _q(
    "SELECT iso_week, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM trips_by_time GROUP BY 1"
)
VOLUME_BY_HOUR_SQL = _q(
    "SELECT pickup_hour, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM trips_by_time GROUP BY 1"
)
VOLUME_BY_ISO_YEAR_WEEK_SQL = _q(f"""
SELECT CAST(isoyear(CAST(pickup_datetime AS DATE)) AS BIGINT) AS iso_year,
    CAST(weekofyear(CAST(pickup_datetime AS DATE)) AS BIGINT) AS iso_week,
    count(*) AS trip_count, {_total("total_amount_usd")} AS total_revenue_usd
FROM fct GROUP BY 1, 2
""")
PAYMENT_SHARE_SQL = _q("""
SELECT payment_type, payment_type_label, trip_count,
    trip_count * 100.0 / sum(trip_count) OVER () AS trip_share_pct, total_revenue_usd
FROM payment_type_behavior
""")
PAYMENT_COMPARISON_SQL = _q("""
SELECT payment_type_label AS payment_type, trip_count AS trips, avg_fare_usd, avg_tip_usd,
    avg_tip_pct, avg_trip_distance_miles AS avg_distance_miles,
    avg_trip_duration_minutes AS avg_duration_minutes, airport_trip_count AS airport_trips
FROM payment_type_behavior
""")
PICKUP_BOROUGHS_SQL = _q(
    "SELECT DISTINCT pickup_borough FROM revenue_by_pickup_zone WHERE pickup_borough IS NOT NULL"
)
TOP_ZONES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue_usd DESC NULLS LAST, pickup_location_id)
    AS INTEGER) AS rank,
    pickup_location_id, pickup_zone_name, pickup_borough, trip_count, total_revenue_usd, avg_fare_usd
FROM revenue_by_pickup_zone
ORDER BY total_revenue_usd DESC NULLS LAST, pickup_location_id
LIMIT 15
""")
TOP_ZONES_BY_BOROUGH_SQL = _q("""
SELECT pickup_borough, rank, pickup_location_id, pickup_zone_name, trip_count, total_revenue_usd,
    avg_fare_usd
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough
        ORDER BY total_revenue_usd DESC NULLS LAST, pickup_location_id) AS INTEGER) AS rank
    FROM revenue_by_pickup_zone WHERE pickup_borough IS NOT NULL
) WHERE rank <= 15
""")
ZONE_SHARE_OF_BOROUGH_SQL = _q("""
SELECT pickup_location_id, pickup_borough, total_revenue_usd,
    CAST(sum(total_revenue_usd) OVER (PARTITION BY pickup_borough) AS DECIMAL(18,2)) AS borough_revenue_usd,
    CASE WHEN sum(total_revenue_usd) OVER (PARTITION BY pickup_borough) <> 0 THEN
        CAST(total_revenue_usd AS DOUBLE) * 100
        / CAST(sum(total_revenue_usd) OVER (PARTITION BY pickup_borough) AS DOUBLE) END
        AS revenue_share_pct,
    CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY total_revenue_usd DESC) AS INTEGER)
        AS revenue_rank
FROM revenue_by_pickup_zone
WHERE pickup_borough IS NOT NULL AND total_revenue_usd IS NOT NULL
""")
BOROUGH_FLOW_MATRIX_SQL = _q(f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count,
    {_total("total_amount_usd")} AS total_revenue_usd,
    {_mean2("trip_distance_miles")} AS avg_trip_distance_miles
FROM fct GROUP BY 1, 2
""")
DAILY_BOROUGH_REVENUE_SQL = _q(f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, pickup_borough, count(*) AS trip_count,
    {_total("total_amount_usd")} AS total_revenue_usd, {_total("tip_amount_usd")} AS total_tips_usd
FROM fct GROUP BY 1, 2
""")
ROLLING_SEVEN_DAY_VOLUME_SQL = _q("""
SELECT d.date_day, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count,
    CAST(sum(coalesce(c.n, 0)) OVER w AS BIGINT) AS trailing_7d_trips,
    CAST(sum(coalesce(c.n, 0)) OVER w AS DOUBLE) / count(*) OVER w AS trailing_7d_avg
FROM dim_date d
LEFT JOIN (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM fct GROUP BY 1) c
    ON c.day = d.date_day
WINDOW w AS (ORDER BY d.date_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
""")
SUSPECT_SHARE_BY_VENDOR_SQL = _q("""
SELECT vendor_id, source_filename, count(*) AS cleansed_rows,
    count(*) FILTER (WHERE is_suspect_row) AS suspect_rows,
    count(*) FILTER (WHERE is_suspect_row) * 100.0 / count(*) AS suspect_pct
FROM cleansed GROUP BY 1, 2
""")


def _heatmap(population: str, value: str, dtype: str) -> str:
    cells = ", ".join(
        f"CAST(max(CASE WHEN hour_of_day = {h} THEN {value} END) AS {dtype}) AS h{h:02d}"
        for h in range(24)
    )
    days = ", ".join(f"('{d}')" for d in
                     ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"))
    hours = ", ".join(f"h{h:02d}" for h in range(24))
    return (f"SELECT '{population}' AS population, w.day_of_week, {hours} "
            f"FROM (VALUES {days}) w(day_of_week) "
            f"LEFT JOIN (SELECT day_of_week, {cells} FROM tip_rate_by_time GROUP BY 1) c "
            f"ON c.day_of_week = w.day_of_week")


TIP_RATE_HEATMAP_SQL = _q(
    _heatmap("observed", "avg_tip_pct", "DECIMAL(10,2)") + "\nUNION ALL\n"
    + _heatmap("card", "cc_avg_tip_pct", "DECIMAL(10,2)")
)
TRIP_COUNT_HEATMAP_SQL = _q(
    _heatmap("observed", "trip_count", "BIGINT") + "\nUNION ALL\n"
    + _heatmap("card", "cc_trip_count", "BIGINT")
)

REQUIRED_COLUMN_NULLS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM staged_trips"
    for c in ("vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
              "dropoff_location_id")
))
ACCEPTED_VALUE_VIOLATIONS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS row_count "
    f"FROM staged_trips WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY 1, 2"
    for c, vals in (
        ("vendor_id", "1, 2, 6, 7"),
        ("rate_code_id", "1, 2, 3, 4, 5, 6, 99"),
        ("store_and_fwd_flag", "'Y', 'N'"),
        ("payment_type", "0, 1, 2, 3, 4, 5, 6"),
    )
))
OUT_OF_RANGE_TIMESTAMPS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < {_WINDOW[0]} OR {c} > {_WINDOW[1]}) "
    f"AS violating_rows FROM staged_trips"
    for c in ("pickup_datetime", "dropoff_datetime")
))
ACCEPTED_RANGE_VIOLATIONS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) "
    f"AS violating_rows FROM cleansed"
    for c, lo, hi in (("trip_distance_miles", 0, 100), ("fare_amount_usd", 0, 1000),
                      ("passenger_count", 0, 8))
))


def _key_check_sql(table: str, column: str, source: str | None = None) -> str:
    src = source or table
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {src} "
        f"UNION ALL SELECT '{table}', '{column}', 'unique', count(*) FROM "
        f"(SELECT {column} FROM {src} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )


def _not_null_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}")


LOOKUP_KEY_CHECKS_SQL = _q(" UNION ALL ".join([
    _key_check_sql("staged_zones", "location_id"),
    _key_check_sql("staged_payment_types", "payment_type"),
    _key_check_sql("staged_rate_codes", "rate_code_id"),
    _key_check_sql("dim_zone", "zone_key"),
    _key_check_sql("dim_zone", "location_id"),
    _key_check_sql("dim_date", "date_day"),
    _not_null_sql("staged_zones", "borough"),
    _not_null_sql("staged_payment_types", "payment_type_label"),
    _not_null_sql("staged_rate_codes", "rate_code_label"),
]))
TRIP_KEY_CHECKS_SQL = _q(
    "SELECT table_name, check_name, failures FROM ("
    + " UNION ALL ".join(
        _key_check_sql(name, "trip_surrogate_id", src)
        for name, src in (("trips_deduped", "deduped"), ("trips_enriched", "enriched"), ("fct_trips", "fct"))
    ) + ")"
)
MART_KEY_CHECKS_SQL = _q(" UNION ALL ".join([
    _key_check_sql("revenue_by_pickup_zone", "pickup_location_id"),
    "SELECT 'revenue_by_pickup_zone', 'pickup_location_id', 'relationships', count(*) "
    "FROM revenue_by_pickup_zone WHERE pickup_location_id IS NOT NULL "
    "AND pickup_location_id NOT IN (SELECT location_id FROM dim_zone WHERE location_id IS NOT NULL)",
    _key_check_sql("payment_type_behavior", "payment_type"),
    "SELECT 'payment_type_behavior', 'payment_type', 'relationships', count(*) "
    "FROM payment_type_behavior WHERE payment_type IS NOT NULL "
    "AND payment_type NOT IN (SELECT payment_type FROM staged_payment_types WHERE payment_type IS NOT NULL)",
]))
ORPHAN_ZONE_REFERENCES_SQL = _q(" UNION ALL ".join(
    f"SELECT '{role}' AS role, {col} AS location_id, count(*) AS row_count FROM fct "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT location_id FROM dim_zone "
    f"WHERE location_id IS NOT NULL) GROUP BY 1, 2"
    for role, col in (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id"))
))
NEGATIVE_REVENUE_TRIPS_SQL = _q(f"""
SELECT {KEY}, payment_type, fare_amount_usd, tip_amount_usd, tolls_amount_usd, total_amount_usd
FROM fct WHERE total_amount_usd < 0 AND payment_type NOT IN (3, 4, 6)
""")
PICKUP_NOT_BEFORE_DROPOFF_SQL = _q(f"SELECT {KEY} FROM fct WHERE pickup_datetime >= dropoff_datetime")
ZERO_TIP_CARD_SHARE_SQL = _q("""
SELECT * FROM (
    SELECT count(*) AS total_cc_trips, count(*) FILTER (WHERE tip_amount_usd = 0) AS zero_tip_cc_trips
    FROM fct WHERE payment_type = 1
) WHERE zero_tip_cc_trips > 0.15 * total_cc_trips
""")
KEY_COLLISIONS_SQL = _q(f"SELECT {KEY}, count(*) AS row_count FROM cleansed GROUP BY ALL HAVING count(*) > 1")
MART_RECONCILIATION_SQL = _q("""
SELECT m.mart_name, m.n AS mart_trip_count, e.n AS expected_trip_count, m.n = e.n AS matches
FROM (
    SELECT 'trips_by_time' AS mart_name, CAST(sum(trip_count) AS BIGINT) AS n FROM trips_by_time
    UNION ALL SELECT 'revenue_by_pickup_zone', CAST(sum(trip_count) AS BIGINT) FROM revenue_by_pickup_zone
    UNION ALL SELECT 'payment_type_behavior', CAST(sum(trip_count) AS BIGINT) FROM payment_type_behavior
    UNION ALL SELECT 'tip_rate_by_time', CAST(sum(trip_count) AS BIGINT) FROM tip_rate_by_time
) m JOIN (
    SELECT 'trips_by_time' AS mart_name, count(*) AS n FROM fct
    UNION ALL SELECT 'revenue_by_pickup_zone', count(*) FROM fct
    UNION ALL SELECT 'payment_type_behavior', count(*) FROM fct
    UNION ALL SELECT 'tip_rate_by_time', count(*) FROM fct WHERE NOT is_cash_tip_unobservable
) e USING (mart_name)
""")
REJECTED_TRIP_ROWS_SQL = _q(f"""
SELECT {STAGED_COLUMNS},
    CASE
        WHEN NOT coalesce({_IN_WINDOW}, false) THEN 'outside_window'
        WHEN NOT coalesce(trip_distance_miles >= 0, false) THEN 'bad_distance'
        WHEN NOT coalesce(fare_amount_usd >= -10.00, false) THEN 'fare_below_floor'
        ELSE 'dropoff_not_after_pickup'
    END AS reason
FROM staged_trips WHERE NOT coalesce({_IN_WINDOW} AND {_VALID}, false)
""")
DEDUPE_DISCARDS_SQL = _q(f"""
SELECT {STAGED_COLUMNS}, is_suspect_row,
    first_value(source_filename) OVER (PARTITION BY {KEY} ORDER BY {_WINNER_ORDER}) AS kept_source_filename
FROM ranked QUALIFY rn > 1
""")
CLEANSING_DROP_RATE_SQL = _q("""
SELECT s.n AS staged_rows, c.n AS cleansed_rows, s.n - c.n AS dropped_rows,
    CASE WHEN s.n > 0 THEN (s.n - c.n) * 100.0 / s.n END AS dropped_pct
FROM (SELECT count(*) AS n FROM staged_trips) s, (SELECT count(*) AS n FROM cleansed) c
""")
FILE_LOAD_SUMMARY_SQL = _q(f"""
SELECT s.source_filename, s.raw_rows, s.out_of_window_rows, s.invalid_rows, s.cleansed_rows,
    s.suspect_rows, coalesce(d.deduped_rows, 0) AS deduped_rows, coalesce(d.fact_rows, 0) AS fact_rows
FROM (
    SELECT source_filename, count(*) AS raw_rows,
        count(*) FILTER (WHERE NOT coalesce({_IN_WINDOW}, false)) AS out_of_window_rows,
        count(*) FILTER (WHERE coalesce({_IN_WINDOW}, false) AND NOT coalesce({_VALID}, false)) AS invalid_rows,
        count(*) FILTER (WHERE coalesce({_IN_WINDOW} AND {_VALID}, false)) AS cleansed_rows,
        count(*) FILTER (WHERE coalesce({_IN_WINDOW} AND {_VALID}, false) AND {_SUSPECT}) AS suspect_rows
    FROM staged_trips GROUP BY 1
) s LEFT JOIN (
    SELECT source_filename, count(*) AS deduped_rows,
        count(*) FILTER (WHERE NOT is_suspect_row) AS fact_rows
    FROM deduped GROUP BY 1
) d ON s.source_filename IS NOT DISTINCT FROM d.source_filename
""")
_BUILT_COUNTS = (
    ("trips_cleansed", "cleansed"), ("trips_deduped", "deduped"), ("trips_enriched", "enriched"),
    ("fct_trips", "fct"), ("dim_zone", "dim_zone"), ("dim_date", "dim_date"),
    ("trips_by_time", "trips_by_time"), ("revenue_by_pickup_zone", "revenue_by_pickup_zone"),
    ("payment_type_behavior", "payment_type_behavior"), ("tip_rate_by_time", "tip_rate_by_time"),
)
_TRIPS_GATE = (
    "(SELECT count(*) FROM staged_trips WHERE vendor_id IS NULL OR pickup_datetime IS NULL"
    " OR dropoff_datetime IS NULL OR pickup_location_id IS NULL OR dropoff_location_id IS NULL"
    " OR vendor_id NOT IN (1, 2, 6, 7) OR rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)"
    " OR store_and_fwd_flag NOT IN ('Y', 'N') OR payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) = 0"
)
_FACT_GATE = (
    "(SELECT count(*) FROM fct WHERE pickup_datetime >= dropoff_datetime"
    " OR pickup_location_id NOT IN (SELECT location_id FROM dim_zone)) = 0"
)
FULL_BUILD_SQL = _q(
    f"SELECT table_name, ok AS written, CASE WHEN ok THEN n END AS row_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, "
        + ("true" if name in ("dim_zone", "dim_date") else _TRIPS_GATE
           if name in ("trips_cleansed", "trips_deduped", "trips_enriched", "fct_trips")
           else f"{_TRIPS_GATE} AND {_FACT_GATE}")
        + f" AS ok, count(*) AS n FROM {src}"
        for name, src in _BUILT_COUNTS
    ) + ")"
)
EXPORT_MART_SNAPSHOTS_SQL = _q(" UNION ALL ".join(
    f"SELECT '{name}' AS mart_name, count(*) AS row_count FROM {name}"
    for name in ("trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time")
))
READ_MART_WITH_FALLBACK_SQL = TRIPS_BY_TIME_SQL
INCREMENTAL_FILE_LOAD_SQL = _q(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, true AS written, count(*) AS row_count FROM {src}"
    for name, src in (("fct_trips", "fct"), ("trips_by_time", "trips_by_time"),
                      ("revenue_by_pickup_zone", "revenue_by_pickup_zone"),
                      ("payment_type_behavior", "payment_type_behavior"),
                      ("tip_rate_by_time", "tip_rate_by_time"))
))
STREAM_QUALITY_COUNTS_SQL = _q(f"""
SELECT source_filename, count(*) AS raw_rows,
    count(*) FILTER (WHERE NOT coalesce({_IN_WINDOW}, false)) AS out_of_window_rows,
    count(*) FILTER (WHERE coalesce({_IN_WINDOW}, false) AND NOT coalesce({_VALID}, false)) AS invalid_rows,
    count(*) FILTER (WHERE coalesce({_IN_WINDOW} AND {_VALID}, false)) AS cleansed_rows,
    count(*) FILTER (WHERE coalesce({_IN_WINDOW} AND {_VALID}, false) AND {_SUSPECT}) AS suspect_rows
FROM staged_trips GROUP BY 1
""")
STREAM_ZONE_HOUR_COUNTS_SQL = _q(f"""
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS window_start,
    date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
    count(*) AS trip_count, {_total("total_amount_usd")} AS total_amount_usd
FROM cleansed GROUP BY 1, 2, 3
""")
STREAM_REJECTED_ROWS_SQL = REJECTED_TRIP_ROWS_SQL
TRIP_STREAM_UPSERT_SQL = FCT_TRIPS_SQL
STREAM_TRIPS_BY_TIME_SQL = TRIPS_BY_TIME_SQL

# Corrections of stored tables: the hourly mart over other files, and over another window.
FILE_WITHDRAWAL_SQL = TRIPS_BY_TIME_SQL.replace(
    "FROM raw_trips\n", "FROM raw_trips WHERE filename < (SELECT max(filename) FROM raw_trips)\n")
WINDOW_ROLLOVER_SQL = TRIPS_BY_TIME_SQL.replace(_WINDOW[0], "TIMESTAMP '2026-02-01'").replace(_WINDOW[1], "TIMESTAMP '2026-05-01'")

REVENUE_RESTATEMENTS_SQL = _q(f"""
, files AS (SELECT DISTINCT source_filename AS upto FROM staged_trips),
states AS (
    SELECT upto, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, coalesce(sum(total_amount_usd), 0) AS revenue
    FROM (
        SELECT upto, c.*, row_number() OVER (PARTITION BY upto, {KEY} ORDER BY {_WINNER_ORDER}) AS place
        FROM files JOIN cleansed c ON c.source_filename <= upto
    ) WHERE place = 1 AND NOT is_suspect_row GROUP BY ALL
),
every AS (
    SELECT upto, pickup_date, coalesce(trips, 0) AS trips, coalesce(revenue, 0) AS revenue
    FROM files CROSS JOIN (SELECT DISTINCT pickup_date FROM states) LEFT JOIN states USING (upto, pickup_date)
),
compared AS (
    SELECT *, coalesce(lag(trips) OVER w, 0) AS trips_old, coalesce(lag(revenue) OVER w, 0) AS revenue_old
    FROM every WINDOW w AS (PARTITION BY pickup_date ORDER BY upto)
)
SELECT upto AS source_filename, pickup_date, trips_old AS trips_before, trips AS trips_after,
    revenue_old AS revenue_before_usd, revenue AS revenue_after_usd
FROM compared WHERE trips <> trips_old OR revenue <> revenue_old
""")

_SAME_TRIP = " AND ".join(f"a.{c.strip()} IS NOT DISTINCT FROM b.{c.strip()}" for c in KEY.split(","))

REVERSED_CHARGES_SQL = _q(f"""
SELECT {", ".join(f"a.{c.strip()}" for c in KEY.split(","))}, a.payment_type, a.total_amount_usd, count(*) AS reversal_rows
FROM fct a JOIN staged_trips b ON {_SAME_TRIP} AND b.total_amount_usd = -a.total_amount_usd
WHERE a.total_amount_usd > 0 GROUP BY ALL
""")

STREAM_REVERSAL_MATCHES_SQL = _q(f"""
SELECT {KEY}, abs(total_amount_usd) AS amount_usd, count(*) FILTER (WHERE total_amount_usd > 0) AS charge_rows,
    count(*) FILTER (WHERE total_amount_usd < 0) AS reversal_rows, least(charge_rows, reversal_rows) AS paired_rows
FROM staged_trips WHERE total_amount_usd <> 0 GROUP BY ALL HAVING reversal_rows > 0
""")

STORE_AND_FWD_RESENDS_SQL = _q("""
, held AS (
    SELECT *, row_number() OVER (ORDER BY source_filename, pickup_datetime, dropoff_datetime) AS place
    FROM cleansed WHERE store_and_fwd_flag = 'Y'
),
resends AS (
    SELECT b.place, b.vendor_id, b.source_filename,
        bool_or(a.pickup_datetime = b.pickup_datetime AND a.dropoff_datetime = b.dropoff_datetime) AS exact
    FROM held a JOIN held b ON a.place < b.place AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
        AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
        AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id
        AND abs(date_diff('microsecond', a.pickup_datetime, b.pickup_datetime)) < 1000000
        AND abs(date_diff('microsecond', a.dropoff_datetime, b.dropoff_datetime)) < 1000000
    GROUP BY ALL
)
SELECT c.vendor_id, c.source_filename, c.n AS cleansed_rows, c.held AS store_and_fwd_rows,
    count(r.place) AS resent_rows, count(r.place) FILTER (WHERE NOT r.exact) AS jittered_rows,
    count(r.place) * 100.0 / c.n AS resent_pct
FROM (SELECT vendor_id, source_filename, count(*) AS n, count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS held
      FROM cleansed GROUP BY ALL) c
LEFT JOIN resends r ON r.vendor_id IS NOT DISTINCT FROM c.vendor_id AND r.source_filename = c.source_filename
GROUP BY c.vendor_id, c.source_filename, c.n, c.held
""")

UNEXPLAINED_CHARGES_SQL = _q(f"""
, plausible AS (
    SELECT vendor_id, source_filename, total_amount_usd - ({" + ".join(
        f"coalesce({m}, 0)" for m, _ in MONEY_RAW if m != "total_amount_usd")}) AS difference_usd
    FROM deduped WHERE NOT is_suspect_row
)
SELECT vendor_id, source_filename, difference_usd, count(*) AS trip_count, count(*) * 100.0 / every AS trip_pct
FROM (SELECT *, count(*) OVER (PARTITION BY vendor_id, source_filename) AS every FROM plausible)
WHERE difference_usd <> 0 GROUP BY vendor_id, source_filename, difference_usd, every
""")

OCCUPIED_CABS_BY_HOUR_SQL = _q(f"""
, hours AS (SELECT h AS hour_start, h + INTERVAL 1 HOUR AS hour_end
            FROM range({_WINDOW[0]}, {_WINDOW[1]}, INTERVAL 1 HOUR) t(h)),
changes AS (SELECT moment, sum(change) AS change FROM (
    SELECT pickup_datetime AS moment, 1 AS change FROM fct UNION ALL SELECT dropoff_datetime, -1 FROM fct) GROUP BY 1),
levels AS (SELECT moment, lead(moment) OVER (ORDER BY moment) AS until, sum(change) OVER (ORDER BY moment) AS level FROM changes),
peaks AS (SELECT hour_start, max(level) AS peak FROM hours JOIN levels ON moment < hour_end AND until > hour_start GROUP BY 1),
shares AS (
    SELECT hour_start, sum(date_diff('microsecond', greatest(pickup_datetime, hour_start), least(dropoff_datetime, hour_end))) AS busy
    FROM hours JOIN fct ON pickup_datetime < hour_end AND dropoff_datetime > hour_start GROUP BY 1)
SELECT hour_start, CAST(coalesce(peak, 0) AS BIGINT) AS peak_trips, coalesce(busy, 0) / 3600000000.0 AS avg_trips
FROM hours LEFT JOIN peaks USING (hour_start) LEFT JOIN shares USING (hour_start)
""")

NEXT_PICKUP_WAIT_BY_ZONE_SQL = _q("""
, waits AS (
    SELECT d.dropoff_location_id, date_diff('microsecond', d.dropoff_datetime, p.pickup_datetime) AS wait
    FROM fct d ASOF LEFT JOIN (SELECT DISTINCT pickup_location_id, pickup_datetime FROM fct) p
        ON d.dropoff_location_id = p.pickup_location_id AND d.dropoff_datetime <= p.pickup_datetime
)
SELECT dropoff_location_id, count(*) AS dropoff_count, count(*) - count(wait) AS no_next_pickup_count,
    sum(wait) / (count(wait) * 60000000.0) AS avg_wait_minutes, median(wait) / 60000000.0 AS median_wait_minutes
FROM waits GROUP BY 1
""")
