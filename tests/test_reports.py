"""Reports without a single plain-SQL statement, checked against brute force or exact counts."""

import json
import math
from collections import defaultdict

import pytest

from tenant_exports import queries
from tests.oracle import data_root, duckdb_connection

SCALES = ["sf0.01", "odd"]


def test_start_delay_quantiles_rank_tolerance(spark):
    root = data_root("sf0.01")
    con = duckdb_connection(root)
    delays = defaultdict(list)
    for fn, day, d in con.execute("""
        SELECT function, CAST(started_at AS DATE), (epoch_us(started_at) - epoch_us(enqueued_at)) / 1e6
        FROM (SELECT DISTINCT * FROM function_invocations)""").fetchall():
        delays[(fn, day)].append(d)
    rows = queries.start_delay_quantiles(spark, root).collect()
    assert len(rows) == len(delays)
    for r in rows:
        values = sorted(delays[(r.function, r.day)])
        n = len(values)
        assert r.invocations == n and r.max_s == pytest.approx(values[-1])
        for q, got in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got)]
            assert any(abs(rank - target) <= max(1, 0.01 * n) for rank in ranks), (r.function, r.day, q)


def test_export_run_status_bodies(spark):
    rows = queries.export_run_status(spark, data_root("sf0.01")).collect()
    assert rows
    for r in rows:
        body = json.loads(r.body)
        assert isinstance(body, str)
        if r.status_code == 200:
            assert r.error is None and body == "exported csv successfully"
        else:
            assert r.status_code == 500 and r.error in body
