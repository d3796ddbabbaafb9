"""How many runs of a function overlap, to size concurrency limits and connection pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.functions.timeutil import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_date
from tenant_exports.sources.invocations import dedupe_invocations


def concurrent_runs_peak(log: DataFrame) -> DataFrame:
    """The most runs of each function at one instant of each UTC day, and the first such instant.

    A run counts from its start until just before its end, so one that ends
    when another starts does not overlap it; one of 0 ms never runs.  Every
    start adds one run and every end takes one off.  How many run when a minute
    begins comes from the sums of all minutes before it, so only the events of
    one minute are ever sorted together.  A run past midnight also has an event
    there, which changes nothing but makes the new day see it.
    """
    begin = F.unix_micros("started_at")
    runs = dedupe_invocations(log).where("duration_ms > 0").select(
        "function", begin.alias("begin"), (begin + F.col("duration_ms").cast("long") * 1000).alias("end"))
    day = lambda micros: F.floor(micros / MICROS_PER_DAY)
    next_day, last_day = day(F.col("begin")) + 1, day(F.col("end") - 1)
    midnights = F.when(next_day <= last_day, F.transform(F.sequence(next_day, last_day), lambda number: F.struct(
        (number * MICROS_PER_DAY).alias("at"), F.lit(0).alias("change"))))
    event = lambda name, change: F.struct(F.col(name).alias("at"), F.lit(change).alias("change"))
    events = F.concat(F.array(event("begin", 1), event("end", -1)), F.coalesce(midnights, F.array().cast("array<struct<at:bigint,change:int>>")))
    changes = runs.select("function", F.inline(events)).groupBy("function", "at").agg(F.sum("change").alias("change")).withColumn(
        "minute", F.floor(F.col("at") / MICROS_PER_MINUTE))

    earlier = Window.partitionBy("function").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("function", "minute").agg(F.sum("change").alias("change")).select(
        "function", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("running"))
    so_far = Window.partitionBy("function", "minute").orderBy("at")
    running = changes.withColumn("since", F.sum("change").over(so_far)).join(minutes, ["function", "minute"]).select(
        "function", F.timestamp_micros("at").alias("at"), (F.col("running") + F.col("since")).alias("runs"))
    return running.where("runs > 0").groupBy("function", utc_date(F.col("at")).alias("day")).agg(
        F.max("runs").alias("peak"), F.min_by("at", F.struct(-F.col("runs"), "at")).alias("peak_at"))
