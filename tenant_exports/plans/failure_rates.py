"""Days from which on a function fails more or less often than before."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.functions.timeutil import utc_date
from tenant_exports.sources.invocations import dedupe_invocations

# Tasks get the functions below themselves, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Days that a rate must last to count as one of its own; shorter outages are alarms, not changes.
LEAST_DAYS = 5
# Evidence for a change: the log-likelihood it must gain, per logarithm of the number of days.
LEAST_GAIN = 4.0
CHANGES = "function string, changed_on date, rate_before double, rate_after double, days_before int, days_after int"


def _log_likelihood(runs: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """The likelihood of ``failures`` among ``runs`` at their own rate."""
    rate = np.clip(failures / np.maximum(runs, 1), 1e-12, 1 - 1e-12)
    return failures * np.log(rate) + (runs - failures) * np.log1p(-rate)


def _spread(runs: np.ndarray, failures: np.ndarray) -> float:
    """How many times more the daily rates vary than chance would have it, judged by neighbouring days.

    Failures come in bursts; without this every burst would look like a change.
    """
    rate = failures.sum() / runs.sum()
    steps = np.diff(failures / runs) ** 2 / np.maximum(rate * (1 - rate) * (1 / runs[1:] + 1 / runs[:-1]), 1e-12)
    return max(1.0, float(steps.mean())) if len(steps) else 1.0


def change_days(runs: np.ndarray, failures: np.ndarray) -> list[int]:
    """The days (by place) on which a new rate begins, by splitting the time where that explains most."""
    total_runs, total_failures = (np.concatenate([[0], np.cumsum(each)]) for each in (runs, failures))
    needed = LEAST_GAIN * np.log(max(len(runs), 2)) * _spread(runs, failures) if len(runs) else 0.0
    found, open_parts = [], [(0, len(runs))]
    while open_parts:
        begin, end = open_parts.pop()
        days = np.arange(begin + LEAST_DAYS, end - LEAST_DAYS + 1)
        if not len(days):
            continue
        part = lambda since, until: _log_likelihood(total_runs[until] - total_runs[since], total_failures[until] - total_failures[since])
        gain = part(begin, days) + part(days, end) - part(begin, end)
        if gain.max() > needed:
            day = int(days[gain.argmax()])
            found.append(day)
            open_parts += [(begin, day), (day, end)]
    return sorted(found)


def _changes_of(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    runs, failures = days["runs"].to_numpy(), days["failures"].to_numpy()
    bounds = [0, *change_days(runs, failures), len(days)]
    rate = lambda since, until: failures[since:until].sum() / runs[since:until].sum()
    rows = [(days["function"].iloc[0], days["day"].iloc[at], rate(before, at), rate(at, after), at - before, after - at)
            for before, at, after in zip(bounds, bounds[1:], bounds[2:])]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in CHANGES.split(", ")])


def failure_rate_changes(log: DataFrame) -> DataFrame:
    """Lasting changes of each function's failure rate, with the rates before and after.

    The log is counted per function and UTC day first, so one function's days
    are all that a task holds.  Days without runs are passed over.
    """
    daily = dedupe_invocations(log).groupBy("function", utc_date(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count("error").alias("failures"))
    return daily.groupBy("function").applyInPandas(_changes_of, CHANGES)
