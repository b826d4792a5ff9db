"""Full rebuild of the trip tables with checks gating publication.

Each table is written to the warehouse (replacing the earlier version) and
read back, so every later table starts from the written one: the dedupe
shuffle and the lookup joins run once, and lineage never spans more than one
stage of the build.  After each table is written its error checks run; a
failing error check leaves every table built from the checked one unwritten.
Warnings are recorded and never stop the build.  Every write replaces the
whole table and every step is deterministic, so a rerun after a stop midway
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.config import DEFAULT_CONFIG, BuildConfig
from fareline.operators import quality as q
from fareline.plans import checks
from fareline.plans.tables import TripInputs, TripTables
from fareline.sources.warehouse import Warehouse

BUILT_TABLES = (
    "trips_cleansed", "trips_deduped", "trips_enriched", "fct_trips", "dim_zone", "dim_date",
    "trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time",
)

# Attribute of TripTables holding each built table.
_ATTR = {
    "trips_cleansed": "cleansed",
    "trips_deduped": "deduped",
    "trips_enriched": "enriched",
    "fct_trips": "fct",
    "dim_zone": "dim_zone",
    "dim_date": "dim_date",
    "trips_by_time": "trips_by_time",
    "revenue_by_pickup_zone": "revenue_by_pickup_zone",
    "payment_type_behavior": "payment_type_behavior",
    "tip_rate_by_time": "tip_rate_by_time",
}

# Inputs of each built table; a failed or unwritten input blocks the table.
_DEPENDS = {
    "trips_cleansed": ("staged_trips",),
    "trips_deduped": ("trips_cleansed",),
    "trips_enriched": ("trips_deduped", "staged_zones", "staged_payment_types", "staged_rate_codes"),
    "fct_trips": ("trips_enriched",),
    "dim_zone": ("staged_zones",),
    "dim_date": (),
    "trips_by_time": ("fct_trips",),
    "revenue_by_pickup_zone": ("fct_trips",),
    "payment_type_behavior": ("fct_trips",),
    "tip_rate_by_time": ("fct_trips",),
}

CHECK_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

BUILD_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class BuildState:
    """What a build run wrote, what it blocked and the check rows it produced."""

    written: dict[str, int] = field(default_factory=dict)
    failed: set[str] = field(default_factory=set)
    check_rows: list[dict] = field(default_factory=list)

    def blocked(self, table: str) -> bool:
        return any(d in self.failed for d in _DEPENDS.get(table, ()))


def _error_failures(check_frames: list[DataFrame], state: BuildState) -> bool:
    """Run a group of checks (one small job); True when an error check fails."""
    rows = q.union_checks(check_frames).collect()
    state.check_rows.extend(r.asDict() for r in rows)
    return any(r["severity"] == q.ERROR and r["failures"] > 0 for r in rows)


class TripBuild:
    """Writes the trip tables in dependency order, gating on error checks."""

    def __init__(self, spark: SparkSession, inputs: TripInputs, warehouse: Warehouse,
                 cfg: BuildConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.warehouse = warehouse
        self.tables = TripTables(spark, inputs, cfg)
        self.state = BuildState()

    def _gate(self, name: str, frames: Callable[[], list[DataFrame]]) -> None:
        if name in self.state.failed:
            return
        if _error_failures(frames(), self.state):
            self.state.failed.add(name)

    def _gate_tables(self, frames: dict[str, list[DataFrame]]) -> None:
        """Run the checks of several tables in one job; fail each table whose error check fails."""
        tagged = [f.withColumn("_gated", F.lit(name)) for name, fs in frames.items() for f in fs]
        rows = q.union_checks(tagged).collect()
        for r in rows:
            row = r.asDict()
            row.pop("_gated")
            self.state.check_rows.append(row)
            if r["severity"] == q.ERROR and r["failures"] > 0:
                self.state.failed.add(r["_gated"])

    def _gate_same_rows(self, name: str, source: str) -> None:
        """Fail a table that has not one row for each of its source: with unique lookup keys, its own stay unique."""
        if name in self.state.written:
            off = abs(self.state.written[name] - self.state.written[source])
            self.state.check_rows.append({
                "table_name": name, "column_name": "trip_surrogate_id", "check_name": "one_row_per_source_row",
                "severity": q.ERROR, "failures": off})
            if off:
                self.state.failed.add(name)

    def _publish(self, name: str) -> None:
        if self.state.blocked(name):
            self.state.failed.add(name)
            return
        t = self.tables
        df = getattr(t, _ATTR[name])
        back, rows = self.warehouse.write_counted(df, name)
        # Later tables are built from the written copy.
        t.__dict__[_ATTR[name]] = back
        self.state.written[name] = rows

    def run(self) -> DataFrame:
        t = self.tables
        # Checks on the staged inputs run together as one job.
        self._gate_tables({
            "staged_trips": checks.staged_trip_checks(t), **checks.staged_lookup_checks(t)})

        self._publish("dim_date")
        self._publish("dim_zone")
        gates = {"dim_date": [q.key_checks(t.dim_date, "dim_date", "date_day")]}
        if "dim_zone" in self.state.written:
            gates["dim_zone"] = [q.key_checks(t.dim_zone, "dim_zone", "zone_key"),
                                 q.key_checks(t.dim_zone, "dim_zone", "location_id")]
        self._gate_tables(gates)

        self._publish("trips_cleansed")
        self._gate("trips_cleansed", lambda: checks.cleansed_checks(t))
        self._publish("trips_deduped")
        self._gate("trips_deduped", lambda: [q.key_checks(t.deduped, "trips_deduped", "trip_surrogate_id", stored=True)])
        self._publish("trips_enriched")
        self._gate_same_rows("trips_enriched", "trips_deduped")
        self._publish("fct_trips")
        if "dim_zone" in self.state.failed or "dim_zone" not in self.state.written:
            self.state.failed.add("fct_trips")
        self._gate("fct_trips", lambda: checks.fact_checks(t, stored=True))
        for mart in ("trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time"):
            self._publish(mart)
        if {"revenue_by_pickup_zone", "payment_type_behavior"} <= self.state.written.keys():
            self._gate("marts", lambda: checks.mart_checks(t))
        self._record_checks()
        return self.result()

    def _record_checks(self) -> None:
        """Publish this run's check results (a few dozen rows) beside the tables."""
        rows = [(r["table_name"], r["column_name"], r["check_name"], r["severity"], r["failures"],
                 "pass" if r["failures"] == 0 else r["severity"]) for r in self.state.check_rows]
        report = self.spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)
        self.warehouse.write(report.coalesce(1), "build_checks")

    def result(self) -> DataFrame:
        rows = [(name, name in self.state.written, self.state.written.get(name)) for name in BUILT_TABLES]
        return self.spark.createDataFrame(rows, BUILD_RESULT_SCHEMA)


def full_build(spark: SparkSession, inputs: TripInputs, warehouse: Warehouse | None = None,
               cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild every trip table from the raw files; one row per table written or blocked."""
    wh = warehouse or Warehouse.in_session(spark)
    return TripBuild(spark, inputs, wh, cfg).run()
