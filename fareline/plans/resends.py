"""The fact and its marts with every resent trip counted once, beside the ordinary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.operators import jitter
from fareline.operators.key_filter import may_be_among
from fareline.plans.tables import TripTables
from fareline.sources.trips import TRIP_KEY
from fareline.sources.warehouse import Warehouse, shared_folder

MARTS = ("trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time")


def build_without_resends(tables: TripTables, warehouse: Warehouse) -> DataFrame:
    """Write the fact without trips that only repeat another under a jittered clock, and its four marts.

    Only keys and file names are kept to find the repeats; they are few, and
    the fact is filtered by their ids as it is written.  Returns the fact.
    """
    shared_folder(tables.spark)
    keys = tables.deduped.where("NOT is_suspect_row").select("trip_surrogate_id", *TRIP_KEY, "source_filename").checkpoint()
    repeats = jitter.repeated_trips(keys).checkpoint()
    suspected = may_be_among(repeats, ["trip_surrogate_id"])
    once = tables.fct.where(~suspected).union(tables.fct.where(suspected).join(repeats, "trip_surrogate_id", "left_anti"))
    corrected = TripTables(tables.spark, tables.inputs, tables.cfg)
    corrected.fct = warehouse.write(once, "fct_trips")
    for name in MARTS:
        warehouse.write(getattr(corrected, name), name)
    return corrected.fct
