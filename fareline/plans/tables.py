"""The trip tables as one lazily composed plan.

``TripTables`` binds the raw inputs and a configuration; every property is a
``DataFrame`` built from the ones before it, so asking for a mart composes
the whole chain from raw files to aggregate and lets Catalyst prune columns
and push filters end to end.  Nothing is computed until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.operators import cleanse, dedupe, enrich, marts
from fareline.operators.joins import sized_broadcast
from fareline.sources.lookups import (
    LookupFiles,
    read_staged_payment_types,
    read_staged_rate_codes,
    read_staged_zones,
)
from fareline.sources.trips import TripFiles, read_staged_trips


@dataclass(frozen=True)
class TripInputs:
    """Raw inputs of a build: trip files in both layouts and the three lookups."""

    trips: TripFiles
    lookups: LookupFiles

    @classmethod
    def in_folder(cls, folder: str) -> TripInputs:
        return cls(TripFiles.in_folder(folder), LookupFiles.in_folder(folder))


@dataclass
class TripTables:
    """The trip tables of one set of inputs, read from the files each time an action runs."""

    spark: SparkSession
    inputs: TripInputs
    cfg: BuildConfig = field(default=DEFAULT_CONFIG)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, cfg: BuildConfig = DEFAULT_CONFIG) -> TripTables:
        return cls(spark, TripInputs.in_folder(folder), cfg)

    # Staging -------------------------------------------------------------
    @cached_property
    def staged_trips(self) -> DataFrame:
        return read_staged_trips(self.spark, self.inputs.trips)

    @cached_property
    def staged_zones(self) -> DataFrame:
        return read_staged_zones(self.spark, self.inputs.lookups)

    @cached_property
    def staged_payment_types(self) -> DataFrame:
        return read_staged_payment_types(self.spark, self.inputs.lookups)

    @cached_property
    def staged_rate_codes(self) -> DataFrame:
        return read_staged_rate_codes(self.spark, self.inputs.lookups)

    # Lookups as joined: broadcast once their size is checked ----------------
    @cached_property
    def zones_lookup(self) -> DataFrame:
        return sized_broadcast(self.staged_zones, self.cfg.broadcast_row_limit)

    @cached_property
    def payment_types_lookup(self) -> DataFrame:
        return sized_broadcast(self.staged_payment_types, self.cfg.broadcast_row_limit)

    @cached_property
    def rate_codes_lookup(self) -> DataFrame:
        return sized_broadcast(self.staged_rate_codes, self.cfg.broadcast_row_limit)

    # Silver --------------------------------------------------------------
    @cached_property
    def cleansed(self) -> DataFrame:
        return cleanse.trips_cleansed(self.staged_trips, self.cfg)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe.trips_deduped(self.cleansed)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.trips_enriched(
            self.deduped, self.zones_lookup, self.payment_types_lookup,
            self.rate_codes_lookup, self.cfg, sizes_checked=True,
        )

    # Gold ----------------------------------------------------------------
    @cached_property
    def fct(self) -> DataFrame:
        return enrich.fct_trips(self.enriched)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return marts.dim_zone(self.staged_zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.cfg)

    @cached_property
    def trips_by_time(self) -> DataFrame:
        return marts.trips_by_time(self.fct)

    @cached_property
    def revenue_by_pickup_zone(self) -> DataFrame:
        return marts.revenue_by_pickup_zone(self.fct)

    @cached_property
    def payment_type_behavior(self) -> DataFrame:
        return marts.payment_type_behavior(self.fct)

    @cached_property
    def tip_rate_by_time(self) -> DataFrame:
        return marts.tip_rate_by_time(self.fct, self.cfg)
