"""Jobs that stop while they publish lose nothing and are finished by running them again."""

from datetime import datetime, timezone

import pytest

import sqlcheck
from roadmart.plans import catalog
from roadmart.plans.ingest import run_load
from roadmart.sources.versions import Versions, VersionTaken
from roadmart.sources.warehouse import Warehouse


class Stopped(Exception):
    """Stands for the end of a job's process."""


def rows(df):
    return sqlcheck.normalized(sqlcheck.spark_rows(df))


@pytest.fixture()
def stop_publish(monkeypatch):
    """Lets the next publish fail after all data files are written."""
    publish = Versions.publish

    def arm():
        def fail(self, after, state):
            monkeypatch.setattr(Versions, "publish", publish)
            raise Stopped
        monkeypatch.setattr(Versions, "publish", fail)
    return arm


def test_load_stopped_before_its_version_counts(spark, small, stop_publish):
    source = catalog.load_source(spark, small)
    whole = catalog.fresh_warehouse(spark, small)
    run_load(whole, source, catalog.replay_params())
    stopped = catalog.fresh_warehouse(spark, small)
    before = rows(stopped.raw())
    stop_publish()
    with pytest.raises(Stopped):
        run_load(stopped, source, catalog.replay_params())
    assert rows(stopped.raw()) == before
    run_load(stopped, source, catalog.replay_params())
    for table in ("raw", "runs", "checks", "marks", "quarantine"):
        assert rows(getattr(stopped, table)()) == rows(getattr(whole, table)())


def test_load_stopped_while_it_writes_a_month(spark, small, monkeypatch):
    """Some files of a month are written, the rest never is."""
    wh = catalog.fresh_warehouse(spark, small)
    before = rows(wh.raw())
    write = Warehouse.write_months

    def half(self, merged, table):
        write(self, merged.where("substring(observation_id, 1, 1) < '8'"), table)
        raise Stopped
    monkeypatch.setattr(Warehouse, "write_months", half)
    with pytest.raises(Stopped):
        run_load(wh, catalog.load_source(spark, small), catalog.replay_params())
    monkeypatch.setattr(Warehouse, "write_months", write)
    assert rows(wh.raw()) == before
    run_load(wh, catalog.load_source(spark, small), catalog.replay_params())
    assert rows(wh.raw()) == rows(catalog.ingest_incremental(spark, small))


def test_two_jobs_cannot_publish_the_same_version(spark, scratch):
    versions = Versions(spark, scratch + "/versions")
    assert versions.latest() == (0, {})
    assert versions.publish(0, {"2018-01": "a"}) == 1
    with pytest.raises(VersionTaken):
        versions.publish(0, {"2018-01": "b"})
    assert versions.latest() == (1, {"2018-01": "a"})
