"""Error alarm windows, alarm transitions and alarm episodes.

An alarm fires when a function has at least one error in a 60-second window
(tumbling, aligned to whole UTC minutes, half-open).  Per-minute aggregates
are bounded by the minutes in the time range times the number of functions,
whatever the log volume, which is what lets the episode step order them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.functions.timeutil import MICROS_PER_MINUTE, minute_start
from tenant_exports.sources.invocations import dedupe_invocations

# Errors within one window that put the function into the alarm state.
ALARM_THRESHOLD = 1
WINDOW_SECONDS = 60


def window_counts(invocations: DataFrame) -> DataFrame:
    """Invocations and errors per function and minute (input already de-duplicated)."""
    return (invocations.groupBy("function", minute_start(F.col("started_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("invocations"), F.count("error").alias("errors")))


def with_breach(windows: DataFrame, threshold: int = ALARM_THRESHOLD) -> DataFrame:
    return windows.withColumn("breach", F.col("errors") >= F.lit(threshold))


def error_alarm_windows(log: DataFrame) -> DataFrame:
    """Per function and minute with invocations: invocations, errors, breach."""
    return with_breach(window_counts(dedupe_invocations(log)))


def _previous_minute(ts) -> F.Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(MICROS_PER_MINUTE))


def alarm_transitions(windows: DataFrame) -> DataFrame:
    """Breaching windows whose preceding minute did not breach: one alert per alarm entry.

    An anti-join on (function, previous minute) instead of a window over each
    function, so no partition holds a whole function.
    """
    breaching = windows.where(F.col("breach")).select("function", "window_start", "errors")
    previous = breaching.select("function", F.col("window_start").alias("prev_start"))
    return (breaching.withColumn("prev_start", _previous_minute(F.col("window_start")))
            .join(previous, ["function", "prev_start"], "left_anti")
            .select("function", "window_start", "errors"))


def alarm_episodes(windows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breaching minutes per function.

    Gaps and islands: minute number minus row number is constant within a run.
    """
    breaching = windows.where(F.col("breach")).select("function", "window_start", "errors")
    minute_no = (F.unix_micros("window_start") / F.lit(MICROS_PER_MINUTE)).cast("bigint")
    w = Window.partitionBy("function").orderBy("window_start")
    islands = breaching.withColumn("island", minute_no - F.row_number().over(w))
    return (islands.groupBy("function", "island")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_start").alias("last_start"),
                 F.count(F.lit(1)).alias("minutes"), F.sum("errors").alias("errors"))
            .select("function", "episode_start",
                    F.timestamp_micros(F.unix_micros("last_start") + F.lit(MICROS_PER_MINUTE)).alias("episode_end"),
                    "minutes", F.col("errors").cast("bigint").alias("errors")))


def alarm_recoveries(windows: DataFrame) -> DataFrame:
    """Every alarm that ended: when it opened, when the function worked again, and its breaches and errors.

    An alarm lasts from a breaching window to the function's next window
    without a breach; minutes without invocations have no window and end
    nothing.  An alarm that is still open gives no row.
    """
    # Latest first: Spark extends a frame from its start row by row, but works out one open at its end anew for each row.
    onwards = Window.partitionBy("function").orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = F.min(F.when(~F.col("breach"), F.col("window_start"))).over(onwards)
    return (windows.withColumn("recovered_at", ends).where("breach AND recovered_at IS NOT NULL")
            .groupBy("function", "recovered_at")
            .agg(F.min("window_start").alias("opened_at"), F.count(F.lit(1)).alias("breaches"), F.sum("errors").cast("bigint").alias("errors"))
            .select("function", "opened_at", "recovered_at", "breaches", "errors"))
