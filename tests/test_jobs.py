"""Load sequences: replays, restarts, refusals, failed gates and the mark."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import sqlcheck
from roadmart.operators import validate
from roadmart.plans import catalog
from roadmart.plans.ingest import STEPS, LoadParams, run_load

T0 = datetime(2019, 1, 15, tzinfo=timezone.utc)


def _params(**kw):
    base = dict(batch_id="b" + "0" * 31, ingested_at=T0, started_at=T0, finished_at=T0)
    base.update(kw)
    return LoadParams(**base)


def _state(wh):
    return {name: sqlcheck.normalized(sqlcheck.spark_rows(getattr(wh, name)()))
            for name in ("raw", "runs", "checks", "marks", "quarantine")}


def test_replay_changes_nothing(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    source = catalog.load_source(spark, small)
    run_load(wh, source, _params())
    first = _state(wh)
    run_load(wh, source, _params())
    assert _state(wh) == first


@pytest.mark.parametrize("step", STEPS[:-1])
def test_restart_after_any_step_converges(spark, small, step):
    source = catalog.load_source(spark, small)
    clean = catalog.fresh_warehouse(spark, small)
    run_load(clean, source, _params())
    stopped = catalog.fresh_warehouse(spark, small)
    run_load(stopped, source, _params(), stop_after=step)
    assert stopped.marks().first()["last_batch_id"] != _params().batch_id
    run_load(stopped, source, _params())
    assert _state(stopped) == _state(clean)


def test_refused_window_writes_nothing(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    before = _state(wh)
    with pytest.raises(validate.LoadRefused, match="No valid rows"):
        run_load(wh, catalog.load_source(spark, small), _params(start=datetime(2030, 1, 1)))
    assert _state(wh) == before


def test_failed_gate_writes_only_quarantine(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    before = _state(wh)
    # Made-up damage for the test: one row in 50 gets a negative rain reading.
    source = catalog.load_source(spark, small).withColumn(
        "rain_1h", F.when(F.col("line_number") % 50 == 7, F.lit("-1")).otherwise(F.col("rain_1h")))
    with pytest.raises(validate.LoadRefused) as err:
        run_load(wh, source, _params())
    assert "quality checks failed" in str(err.value)
    assert any(not r["passed"] for r in err.value.rows)
    after = _state(wh)
    assert after["quarantine"] != before["quarantine"]
    for table in ("raw", "runs", "checks", "marks"):
        assert after[table] == before[table]


def test_backfill_never_lowers_mark(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    before = wh.marks().first()["last_event_at"]
    try:
        run_load(wh, catalog.load_source(spark, small),
                 _params(start=datetime(2016, 3, 1), end=datetime(2016, 3, 31, 23)))
    except validate.LoadRefused:
        pass
    assert wh.marks().first()["last_event_at"] >= before


def test_consecutive_windows_equal_one_load(spark, small):
    source = catalog.load_source(spark, small)
    cols = ["observation_id", "observed_at", "traffic_volume", "source_row_number"]
    split = catalog.fresh_warehouse(spark, small)
    for start, end in ((datetime(2018, 7, 1), datetime(2018, 9, 30, 23)),
                       (datetime(2018, 10, 1), datetime(2018, 12, 31, 23))):
        run_load(split, source, _params(start=start, end=end, batch_id=f"b{start:%m}".ljust(32, "0")))
    whole = catalog.fresh_warehouse(spark, small)
    run_load(whole, source, _params(start=datetime(2018, 7, 1), end=datetime(2018, 12, 31, 23)))
    a = sqlcheck.normalized(sqlcheck.spark_rows(split.raw().select(*cols)))
    b = sqlcheck.normalized(sqlcheck.spark_rows(whole.raw().select(*cols)))
    assert a == b


def test_quarantine_replaces_only_its_batch(spark, small):
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_work_dir(spark, "quarantine-test"))
    rejected = validate.rejected_from_tagged(validate.tag_batch(catalog.load_source(spark, small)))
    total = rejected.count()
    wh.write_quarantine(rejected, "qa")
    wh.write_quarantine(rejected.limit(1), "qb")
    wh.write_quarantine(rejected, "qa")
    counts = {r["batch_id"]: r["count"] for r in wh.quarantine().groupBy("batch_id").count().collect()}
    assert counts == {"qa": total, "qb": 1}
    wh.write_quarantine(rejected.limit(2), "qa")
    assert wh.quarantine("qa").count() == 2 and wh.quarantine("qb").count() == 1


def test_rerun_keeps_rows_that_another_pipeline_wrote_meanwhile(spark, small):
    source = catalog.load_source(spark, small)
    wh = catalog.fresh_warehouse(spark, small)
    run_load(wh, source, _params(), stop_after="raw")
    # A reading made up for the test, written to the same months by another load.
    other = wh.raw().limit(1).withColumn("observation_id", F.lit("f" * 32)).checkpoint()
    month = other.select(F.date_format("observed_at", "yyyy-MM")).first()[0]
    wh.merge_raw(lambda target: target.unionByName(other), [month])
    rows = wh.raw().count()
    run_load(wh, source, _params())
    assert wh.raw().where(F.col("observation_id") == "f" * 32).count() == 1
    assert wh.raw().count() == rows


def test_an_empty_quarantine_replaces_an_earlier_one(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    run_load(wh, catalog.load_source(spark, small), _params())
    batch = _params().batch_id
    assert wh.quarantine(batch).count() > 0
    wh.write_quarantine(wh.quarantine(batch).where("false"), batch)
    assert wh.quarantine(batch).count() == 0


def test_explicit_bounds_override_the_recorded_window(spark, small):
    source = catalog.load_source(spark, small)
    wh = catalog.fresh_warehouse(spark, small)
    run_load(wh, source, _params())
    start, end = datetime(2018, 8, 1), datetime(2018, 8, 31, 23)
    again = run_load(wh, source, _params(start=start, end=end))
    assert (again.effective_start, again.effective_end) == (start, end)
