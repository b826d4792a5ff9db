"""Sources and sinks: lookup files, snapshots and the warehouse fallback."""

import tempfile

from compare import diff
from conftest import DATA_DIR
from fareline.plans.build import full_build
from fareline.plans.tables import TripInputs, TripTables
from fareline.sources import snapshots
from fareline.sources.lookups import LookupFiles, read_staged_zones
from fareline.sources.warehouse import Warehouse

FOLDER = f"{DATA_DIR}/sf0.001"


def test_zone_csv_keeps_text_values(spark, scratch):
    # A made-up two-row lookup in the delivered CSV form.
    path = f"{scratch}/zones.csv"
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n264,"Unknown","N/A","N/A"\n265,"N/A","Outside","N/A"\n')
    files = LookupFiles(zones=path, payment_types="", rate_codes="")
    rows = {r["location_id"]: r.asDict() for r in read_staged_zones(spark, files).collect()}
    assert rows[264]["zone_name"] == "N/A" and rows[265]["borough"] == "N/A"


def test_snapshots_round_trip_and_fallback(spark):
    t = TripTables.in_folder(spark, FOLDER)
    marts = {name: getattr(t, name) for name in
             ("trips_by_time", "revenue_by_pickup_zone", "payment_type_behavior", "tip_rate_by_time")}
    folder = tempfile.mkdtemp(prefix="fareline-snap-") + "/snapshots"
    counts = {r["mart_name"]: r["row_count"] for r in snapshots.export_marts(spark, marts, folder).collect()}
    empty = Warehouse(spark, tempfile.mkdtemp(prefix="fareline-wh-"))
    for name, mart in marts.items():
        back = snapshots.read_mart(spark, name, empty, folder)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in mart.schema]
        assert counts[name] == mart.count()
        assert not diff([tuple(r) for r in back.collect()], [tuple(r) for r in mart.collect()])
    # With the warehouse built, the warehouse table is served instead of the snapshot.
    built = Warehouse(spark, tempfile.mkdtemp(prefix="fareline-wh-"))
    full_build(spark, TripInputs.in_folder(FOLDER), built)
    served = snapshots.read_mart(spark, "trips_by_time", built, folder + "-missing")
    assert served.count() == marts["trips_by_time"].count()


def test_full_build_rerun_gives_same_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="fareline-wh-"))
    first = {r["table_name"]: r["row_count"] for r in full_build(spark, TripInputs.in_folder(FOLDER), wh).collect()}
    fct = [tuple(r) for r in wh.read("fct_trips").collect()]
    second = {r["table_name"]: r["row_count"] for r in full_build(spark, TripInputs.in_folder(FOLDER), wh).collect()}
    assert first == second
    assert not diff([tuple(r) for r in wh.read("fct_trips").collect()], fct)
    checks = wh.read("build_checks").collect()
    assert checks and all(r["status"] in ("pass", "warn") for r in checks)
