"""Alarm recoveries and overlapping runs, on logs made up for the tests."""

import datetime as dt

from tenant_exports.plans.alarms import alarm_recoveries, error_alarm_windows
from tenant_exports.plans.concurrency import concurrent_runs_peak
from tenant_exports.plans.incidents import export_incident_report
from tenant_exports.sources.invocations import INVOCATION_SCHEMA

START = dt.datetime(2026, 10, 1, 23, 50, tzinfo=dt.timezone.utc)
after = lambda **span: (START + dt.timedelta(**span)).replace(tzinfo=None)


def log_of(spark, *runs):
    """An invocation log from (function, seconds after START, duration in ms, error)."""
    rows = [(at, function, f"r{at}", 1, START, START + dt.timedelta(seconds=seconds), duration, "{}", error)
            for at, (function, seconds, duration, error) in enumerate(runs)]
    return spark.createDataFrame(rows + rows[:1], INVOCATION_SCHEMA)


def test_alarms_end_with_the_next_healthy_window(spark):
    log = log_of(spark, ("f", 0, 1, None), ("f", 60, 1, "x"), ("f", 300, 1, ""), ("f", 301, 1, "x"), ("f", 600, 1, None), ("f", 700, 1, None),
                 ("f", 780, 1, "x"), ("f", 840, 1, None), ("f", 900, 1, "still open"), ("g", 0, 1, "never healthy"), ("g", 60, 1, "x"))
    found = sorted(map(tuple, alarm_recoveries(error_alarm_windows(log)).collect()))
    assert found == [("f", after(minutes=1), after(minutes=10), 2, 3), ("f", after(minutes=13), after(minutes=14), 1, 1)]


def test_no_row_is_compared_with_all_later_ones(spark):
    """Spark works out a frame that is open at its end anew for each row, which takes hours on a long log."""
    log = log_of(spark, ("csv_export", 0, 1, "x"), ("csv_export", 60, 1, None))
    for report in alarm_recoveries(error_alarm_windows(log)), export_incident_report(log):
        assert "unboundedfollowing" not in report._jdf.queryExecution().optimizedPlan().toString().lower()


def test_peak_of_overlapping_runs(spark):
    hour = 3600
    log = log_of(spark, ("f", 0, 1000, None), ("f", 1, 1000, "failed"), ("f", 1.5, 0, None), ("f", 1.5, 100, None), ("f", 1.7, 100, None),
                 ("g", 0, 600_000, None), ("h", 60, 50 * hour * 1000, None), ("h", 30 * hour, 1, None), ("i", 5, 0, None), ("i", 9, None, None))
    found = sorted(map(tuple, concurrent_runs_peak(log).collect()))
    day = lambda number: dt.date(2026, 10, number)
    assert found == [
        ("f", day(1), 2, after(seconds=1.5)), ("g", day(1), 1, after()),
        ("h", day(1), 1, after(minutes=1)), ("h", day(2), 1, dt.datetime(2026, 10, 2)), ("h", day(3), 2, after(hours=30)),
        ("h", day(4), 1, dt.datetime(2026, 10, 4))]
