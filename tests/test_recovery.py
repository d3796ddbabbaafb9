"""Republishing after lost requests, and landing tenants' tables; logs and rows are made up."""

import datetime as dt

import pytest
from tenant_exports.plans.recovery import lost_export_recovery
from tenant_exports.sources.jdbc import land_tenant_rows

START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def test_landing_replaces_each_tenants_rows(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    path = str(tmp_path / "offer.parquet")
    landed = lambda: sorted(map(tuple, spark.read.parquet(path).select("tenant", "id").collect()))
    land_tenant_rows({"north": rows(1, 2), "south": rows(3), "west": rows()}, path)
    assert landed() == [("north", 1), ("north", 2), ("south", 3)]
    land_tenant_rows({"north": rows(), "west": rows(4)}, path)
    assert landed() == [("south", 3), ("west", 4)]
    with pytest.raises(ValueError):
        land_tenant_rows({"../north": rows(1)}, path)


def test_shared_tables_are_landed_once(spark, tmp_path, monkeypatch):
    from tenant_exports.sources import jdbc
    read = []
    monkeypatch.setattr(jdbc, "scan_tenant_jdbc", lambda spark, tenant, table, **_: read.append((tenant, table)) or spark.range(2))
    paths = jdbc.ingest_tenant_tables(spark, iter(["north", "south"]), ["offer", "country"], str(tmp_path))
    assert read == [("north", "offer"), ("south", "offer"), ("north", "country")]
    assert spark.read.parquet(paths["country"]).count() == 2 and spark.read.parquet(paths["offer"]).count() == 4
