"""Change files, script checks, outages and announcements against brute force."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tenant_exports import queries
from tenant_exports.plans import notifications, requests
from tenant_exports.plans.recruitment import payroll_csv_lines
from tenant_exports.sources.tables import Tables, read_table
from tests.oracle import data_root

MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_turn_the_last_export_into_the_new_one(spark, scale):
    root = data_root(scale)
    lines = lambda tables: Counter(map(tuple, payroll_csv_lines(tables).select("tenant", "line").collect()))
    last = lines(Tables(spark, root, overrides={"candidate": read_table(spark, root, "candidate_snapshot")}))
    changes = queries.payroll_change_file(spark, root).collect()
    assert changes and len({(c.tenant, c.line) for c in changes}) == len(changes)
    for c in changes:
        assert c.copies >= 1
        last[c.tenant, c.line] += c.copies if c.change == "added" else -c.copies
    assert +last == lines(Tables(spark, root)) and min(last.values()) >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_incidents(spark, scale):
    root = data_root(scale)
    runs = requests.export_requests(queries.invocation_log(spark, root)).select("request_id", "tenant", "error", "started_at").collect()
    minute = lambda t: t.replace(second=0, microsecond=0)
    bad = {minute(r.started_at) for r in runs if r.error is not None}
    runs = [r for r in runs if r.tenant is not None]
    saved = {r.request_id for r in runs if r.error is None}
    hits = defaultdict(set)
    for r in runs:
        if r.error is not None:
            start = end = minute(r.started_at)
            while start - MINUTE in bad:
                start -= MINUTE
            while end in bad:
                end += MINUTE
            hits[start, end, r.tenant].add(r.request_id)
    expected = {(*key, len(ids), len(ids - saved), min((r.started_at for r in runs if r.error is None and r.tenant == key[2] and r.started_at >= key[1]), default=None))
                for key, ids in hits.items()}
    found = queries.export_incident_report(spark, root).collect()
    assert expected and len(found) == len(expected) and set(map(tuple, found)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_announcements(spark, scale):
    root = data_root(scale)
    log = queries.invocation_log(spark, root)
    sent = {r.invocation_id: r.enqueued_at for r in log.where("error IS NULL").select("invocation_id", "enqueued_at").collect()}
    notices = defaultdict(list)
    for r in notifications.file_arrival_notifications(log).select("invocation_id", "object_key").collect():
        if r.invocation_id in sent:
            notices[r.object_key].append(sent[r.invocation_id])
    published = {r.invocation_id: (r.dest, r.started_at + timedelta(milliseconds=r.duration_ms)) for r in
                 requests.export_requests(log).where("error IS NULL AND dest IS NOT NULL").select("invocation_id", "dest", "started_at", "duration_ms").collect()}
    times = defaultdict(set)
    for dest, at in published.values():
        times[dest].add(at)
    expected = set()
    for key, (dest, at) in published.items():
        until = min((t for t in times[dest] if t > at), default=None)
        expected.add((key, dest, at, min((n for n in notices[dest] if n >= at and (until is None or n < until)), default=None)))
    found = queries.export_announcement_audit(spark, root).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(row[3] for row in expected)
