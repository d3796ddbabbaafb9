"""Changes of failure rates in logs made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenant_exports.plans.failure_rates import change_days, failure_rate_changes


def test_planted_changes_are_found(spark):
    day = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    runs = spark.range(90 * 60).select(
        F.col("id").alias("invocation_id"), F.lit("r").alias("request_id"), F.lit(1).alias("attempt"), F.lit(5).alias("duration_ms"), F.lit("{}").alias("payload"),
        F.floor(F.col("id") / 60).alias("day")).withColumn("started_at", F.lit(day) + F.make_dt_interval("day")).withColumn("enqueued_at", F.col("started_at"))
    chance = F.pmod(F.xxhash64("invocation_id"), F.lit(1000)) / 1000
    log = runs.withColumn("function", F.lit("worse")).withColumn("limit", F.when(F.col("day") < 40, 0.03).otherwise(0.25)).unionByName(
        runs.withColumns({"invocation_id": F.col("invocation_id") + 10**6, "function": F.lit("steady"), "limit": F.lit(0.1)})).withColumn(
            "error", F.when(chance < F.col("limit"), F.lit("x")))
    (found,) = failure_rate_changes(log).collect()
    assert found.function == "worse" and abs((found.changed_on - dt.date(2026, 11, 10)).days) <= 1
    assert found.rate_before == pytest.approx(0.03, abs=0.02) and found.rate_after == pytest.approx(0.25, abs=0.04)
    assert failure_rate_changes(log.limit(0)).isEmpty()


def test_bursts_are_no_changes():
    false_alarms = 0
    for seed in range(50):
        pick = np.random.default_rng(seed)
        runs = pick.poisson(200, 92) + 1
        failures = pick.binomial(runs, 0.02) + (pick.random(92) < 0.15) * pick.integers(10, 60, 92)
        false_alarms += bool(change_days(runs, failures))
    assert false_alarms <= 2
    assert change_days(np.array([5]), np.array([5])) == change_days(np.empty(0), np.empty(0)) == []
