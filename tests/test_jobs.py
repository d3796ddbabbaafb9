"""Publishing jobs: CSV format, per-tenant exports, the request-driven job and change detection.

Tenants, names and payloads below are made up for the tests.
"""

import csv
import datetime as dt
import io
import uuid

from pyspark.sql import functions as F
from tenant_exports.plans import changes
from tenant_exports.sources.tables import Tables
from tests.oracle import data_root

UTC = dt.timezone.utc


def _tables_with_empty_tenant(spark, scale):
    tables = Tables(spark, data_root(scale))
    extra = spark.createDataFrame(
        [(10**15, "quiet-tenant", "First", "Last")], "id long, tenant string, first_name string, last_name string")
    cand = tables["candidate"].unionByName(extra, allowMissingColumns=True)
    return Tables(spark, data_root(scale), overrides={"candidate": cand})


def _inv(i, payload, attempt=1, age=0, error=None):
    start = dt.datetime(2026, 10, 1, tzinfo=UTC) + dt.timedelta(minutes=i)
    return (i, "csv_export", f"req{i}", attempt, start - dt.timedelta(seconds=age), start, 5, payload, error)


def test_changed_tenant_exports_republish_only_changes(spark, tmp_path):
    tables = Tables(spark, data_root("sf0.001"))
    state, root = str(tmp_path / "fp"), str(tmp_path / "exports")
    first = changes.changed_tenant_exports(spark, tables, root, state).collect()
    assert first and all(r.changed for r in first)
    second = changes.changed_tenant_exports(spark, tables, root, state).collect()
    assert not any(r.changed for r in second) and all(r.path is None and r.text is None for r in second)
    # Change one tenant's data: only that tenant is republished.
    victim = sorted(r.tenant for r in first if r.row_count > 0)[0]
    cand = tables["candidate"].withColumn(
        "last_name", F.when(F.col("tenant") == victim, F.concat("last_name", F.lit("x"))).otherwise(F.col("last_name")))
    changed = Tables(spark, data_root("sf0.001"), overrides={"candidate": cand})
    third = changes.changed_tenant_exports(spark, changed, root, state).collect()
    assert [r.tenant for r in third if r.changed] == [victim]


def test_jdbc_connection_options_come_from_the_environment():
    from tenant_exports.sources.jdbc import connection_options
    # Made-up connection settings for the test.
    env = {"DB_HOST": "db.internal", "DB_PORT": "6543", "DB_USER": "reader", "DB_PASSWORD": "not-a-real-secret"}
    opts = connection_options("acme", env=env)
    assert opts == {"url": "jdbc:postgresql://db.internal:6543/acme", "user": "reader", "password": "not-a-real-secret"}
    assert connection_options("acme", env={}) == {"url": "jdbc:postgresql://localhost:5432/acme"}
