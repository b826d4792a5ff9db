"""Streaming jobs over the trip record stream.

* ``stream_rejected_rows``: records cleansing drops, appended to a quarantine
  through the Parquet file sink, whose commit log makes each batch land
  exactly once across restarts.
* ``stream_quality_counts``: running per-file counts, a streaming aggregation
  whose state lives in the checkpoint; each batch rewrites the small count
  table in full (complete output), so a replayed batch writes the same table.
* ``stream_zone_hour_counts``: pickups and amounts per zone and wall-clock
  hour, again a checkpointed aggregation.  No watermark is set: late records
  are never dropped.  The state is one row per zone and hour seen.
* ``trip_stream_upsert`` / ``stream_trips_by_time``: each batch is cleansed and
  merged into the stored deduplicated trips by trip key (see
  ``fareline.plans.incremental.TripStore``); the fact or the hourly mart is
  refreshed for the pickup dates the batch touches, which removes the
  contribution of any copy the batch replaced.  Merging is idempotent, so a
  batch replayed after a restart changes nothing.
* ``stream_reversal_matches``: each batch adds its counts of charges and
  reversals, by trip key and amount, to a table in a folder of its own, which a
  replayed batch writes again.  Pairs are found when the table is read, so a
  reversal is matched whenever its charge arrives, and no state grows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.functions.exact import total_2dp
from fareline.operators import cleanse
from fareline.operators.audit import staged_file_counts
from fareline.plans.incremental import TripStore
from fareline.plans.tables import TripInputs
from fareline.sources.trips import STAGED_TRIP_NAMES, TRIP_KEY
from fareline.sources.warehouse import Warehouse
from fareline.streaming.sources import run_available, staged_trip_stream, stream_checkpoint

REJECTED_COLUMNS = (*STAGED_TRIP_NAMES, "reason")


def _tag(inputs: TripInputs) -> str:
    return repr(inputs)


def stream_rejected_rows(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                         cfg: BuildConfig = DEFAULT_CONFIG, checkpoint: str | None = None) -> DataFrame:
    """Append every record cleansing would drop to the quarantine table, with its reason."""
    stream = cleanse.rejected_trip_rows(staged_trip_stream(spark, inputs.trips), cfg)
    out = warehouse.path("stream_quarantine")
    writer = stream.writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, checkpoint or stream_checkpoint(spark, "stream_rejected_rows", _tag(inputs)))
    return spark.read.parquet(out).select(*REJECTED_COLUMNS)


def _rewrite_each_batch(warehouse: Warehouse, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.write(batch.repartition(1), table)
    return write


def stream_quality_counts(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                          cfg: BuildConfig = DEFAULT_CONFIG, checkpoint: str | None = None) -> DataFrame:
    """Running raw, out-of-window, invalid, cleansed and suspect counts per source file."""
    counts = staged_file_counts(staged_trip_stream(spark, inputs.trips), cfg)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _rewrite_each_batch(warehouse, "stream_quality_counts"))
    run_available(writer, checkpoint or stream_checkpoint(spark, "stream_quality_counts", _tag(inputs)))
    return warehouse.read("stream_quality_counts")


def stream_zone_hour_counts(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                            cfg: BuildConfig = DEFAULT_CONFIG, checkpoint: str | None = None) -> DataFrame:
    """Hourly pickup counts and amounts per zone over the streamed cleansed records."""
    cleansed = cleanse.trips_cleansed(staged_trip_stream(spark, inputs.trips), cfg)
    hourly = cleansed.groupBy(
        "pickup_location_id", F.window("pickup_datetime", "1 hour").alias("w")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        total_2dp("total_amount_usd").alias("total_amount_usd"),
    ).select(
        "pickup_location_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trip_count",
        "total_amount_usd",
    )
    writer = hourly.writeStream.outputMode("complete").foreachBatch(
        _rewrite_each_batch(warehouse, "stream_zone_hour_counts"))
    run_available(writer, checkpoint or stream_checkpoint(spark, "stream_zone_hour_counts", _tag(inputs)))
    return warehouse.read("stream_zone_hour_counts")


def _merge_each_batch(store: TripStore, refresh: tuple[str, ...]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.merge(cleanse.trips_cleansed(batch, store.cfg), refresh)
        finally:
            batch.unpersist()
    return merge


def _run_upserts(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse, name: str,
                 refresh: tuple[str, ...], cfg: BuildConfig, checkpoint: str | None) -> TripStore:
    store = TripStore(spark, inputs, warehouse, cfg)
    writer = staged_trip_stream(spark, inputs.trips).writeStream.foreachBatch(
        _merge_each_batch(store, refresh))
    run_available(writer, checkpoint or stream_checkpoint(spark, name, _tag(inputs)))
    return store


def trip_stream_upsert(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                       cfg: BuildConfig = DEFAULT_CONFIG, checkpoint: str | None = None) -> DataFrame:
    """Upsert streamed records into the stored deduplicated trips; returns the current fact."""
    store = _run_upserts(spark, inputs, warehouse, "trip_stream_upsert", ("fct_trips",), cfg, checkpoint)
    return store.stored("fct_trips")


def stream_trips_by_time(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                         cfg: BuildConfig = DEFAULT_CONFIG, checkpoint: str | None = None) -> DataFrame:
    """Keep the hourly trips mart current as records stream in; returns the mart."""
    store = _run_upserts(spark, inputs, warehouse, "stream_trips_by_time", ("trips_by_time",), cfg,
                         checkpoint)
    return store.stored("trips_by_time")


CHARGES = "charge_counts"
CHARGES_TYPE = ("vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, "
                "dropoff_location_id int, amount_usd decimal(10,2), records long, kind string")


def reversal_matches(warehouse: Warehouse) -> DataFrame:
    """Reversals that have arrived so far, by trip key and amount, with the charges they take back.

    Trips without a reversal are left out before their charges are added up.
    """
    spark = warehouse.spark
    counts = (spark.read.schema(CHARGES_TYPE).parquet(warehouse.path(CHARGES)) if warehouse.exists(CHARGES)
              else spark.createDataFrame([], CHARGES_TYPE))
    amounts = [F.struct(*TRIP_KEY).alias("trip"), "amount_usd"]
    back = counts.where("kind = 'reversal'").groupBy(*amounts).agg(F.sum("records").alias("reversal_rows"))
    charged = counts.where("kind = 'charge'").select(*amounts, "records").join(
        back, ["trip", "amount_usd"], "left_semi").groupBy("trip", "amount_usd").agg(F.sum("records").alias("charges"))
    found = F.coalesce("charges", F.lit(0)).cast("long")
    return back.join(charged, ["trip", "amount_usd"], "left").select(
        "trip.*", "amount_usd", found.alias("charge_rows"), "reversal_rows", F.least(found, "reversal_rows").alias("paired_rows"))


def stream_reversal_matches(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                            checkpoint: str | None = None) -> DataFrame:
    """Count charges and reversals as they stream in; returns the matches over all that has arrived."""
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*TRIP_KEY, F.abs("total_amount_usd").cast("decimal(10,2)").alias("amount_usd"),
                               F.when(F.col("total_amount_usd") < 0, "reversal").otherwise("charge").alias("kind")).agg(
            F.count(F.lit(1)).alias("records"))
        warehouse.write(counts, f"{CHARGES}/batch={batch_id}", partition_by=["kind"])

    charges = staged_trip_stream(spark, inputs.trips).where("total_amount_usd != 0").select(*TRIP_KEY, "total_amount_usd")
    run_available(charges.writeStream.foreachBatch(add),
                  checkpoint or stream_checkpoint(spark, "stream_reversal_matches", _tag(inputs)))
    return reversal_matches(warehouse)
