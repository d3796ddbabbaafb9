"""Reports that follow export failures and publications through the invocation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.functions.payloads import member, records
from tenant_exports.functions.text import form_url_decode
from tenant_exports.functions.timeutil import MICROS_PER_MINUTE, minute_start
from tenant_exports.plans.alarms import alarm_episodes, error_alarm_windows
from tenant_exports.plans.requests import export_requests
from tenant_exports.sources.invocations import CSV_EXPORT, FILE_NOTIFY, invocations_of


def export_incident_report(log: DataFrame) -> DataFrame:
    """Per export outage and tenant it hit: failed and lost requests, and the next success.

    An outage is an alarm episode of the export function.  Failures find theirs
    by minute, an equal-key join.  A request is lost when none of its attempts
    ever succeeded.  The next success is looked up among the first successes of
    each tenant's minutes, so no task sorts a tenant's whole log.
    """
    outages = alarm_episodes(error_alarm_windows(log.where(F.col("function") == CSV_EXPORT)))
    last_minute = F.timestamp_micros(F.unix_micros("episode_end") - MICROS_PER_MINUTE)
    minutes = outages.select("episode_start", "episode_end", F.explode(
        F.sequence("episode_start", last_minute, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    runs = export_requests(log).where("tenant IS NOT NULL").select(
        "request_id", "tenant", "error", "started_at", minute_start(F.col("started_at")).alias("minute"))
    successes = runs.where("error IS NULL")
    saved = successes.select("request_id").distinct().withColumn("saved", F.lit(True))
    hits = (runs.where("error IS NOT NULL").join(minutes, "minute")
            .select("episode_start", "episode_end", "tenant", "request_id").distinct()
            .join(saved, "request_id", "left")
            .groupBy("episode_start", "episode_end", "tenant")
            .agg(F.count(F.lit(1)).alias("failed_requests"), F.count_if(F.col("saved").isNull()).alias("lost_requests")))
    timeline = hits.withColumn("minute", F.col("episode_end")).unionByName(
        successes.groupBy("tenant", "minute").agg(F.min("started_at").alias("success_at")), allowMissingColumns=True)
    # Latest first: Spark extends a frame from its start row by row, but works out one open at its end anew for each row.
    onwards = Window.partitionBy("tenant").orderBy(F.desc("minute")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (timeline.withColumn("next_success_at", F.min("success_at").over(onwards))
            .where("episode_start IS NOT NULL")
            .select("episode_start", "episode_end", "tenant", "failed_requests", "lost_requests", "next_success_at"))


def export_announcement_audit(log: DataFrame) -> DataFrame:
    """Each published export with the first notification that announced it (NULL if nobody was told).

    A notification belongs to the latest publication of its object key that is
    not later than the notification itself.
    """
    published = export_requests(log).where("error IS NULL AND dest IS NOT NULL").select(
        "invocation_id", "dest", F.timestamp_micros(F.unix_micros("started_at") + F.col("duration_ms").cast("long") * 1000).alias("published_at"))
    events = invocations_of(log, FILE_NOTIFY).where("error IS NULL").select("enqueued_at", F.explode(records(F.col("payload"))).alias("record"))
    notices = events.select(form_url_decode(member(F.col("record"), "$.s3.object.key")).alias("dest"), F.col("enqueued_at").alias("noticed_at"))
    timeline = (published.select("dest", "published_at", F.col("published_at").alias("at")).distinct().unionByName(
        notices.where("dest IS NOT NULL").distinct().withColumn("at", F.col("noticed_at")), allowMissingColumns=True))
    so_far = Window.partitionBy("dest").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    announced = (timeline.withColumn("published_at", F.max("published_at").over(so_far))
                 .where("noticed_at IS NOT NULL AND published_at IS NOT NULL")
                 .groupBy("dest", "published_at").agg(F.min("noticed_at").alias("announced_at")))
    return published.join(announced, ["dest", "published_at"], "left").select("invocation_id", "dest", "published_at", "announced_at")
