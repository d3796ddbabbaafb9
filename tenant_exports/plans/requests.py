"""Export requests in the invocation log: parsing, liveness, retries, outcomes.

Every report starts from the de-duplicated ``csv_export`` invocations, so a
repeated delivery counts once.  Time buckets are whole UTC units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.functions.payloads import export_request, json_object, member, records
from tenant_exports.functions.text import first_line
from tenant_exports.functions.timeutil import hour_start, seconds_between, utc_date, utc_week_start
from tenant_exports.sources.invocations import (CSV_EXPORT, ERROR_ALARM, FILE_NOTIFY, dedupe_invocations,
                                                invocations_of)

# Oldest request age (seconds between queueing and start) that may still run.
MAX_REQUEST_AGE_SECONDS = 90
# Retries allowed after the first attempt; later attempts are exhausted.
MAX_RETRIES = 2

# JSON text of the export function's success body.
SUCCESS_BODY = '"exported csv successfully"'


def parse_export_requests(log: DataFrame) -> DataFrame:
    """One row per export invocation with tenant, file name and destination."""
    req = export_request(F.col("payload"))
    return invocations_of(log, CSV_EXPORT).select(
        "invocation_id", "request_id", *[req[k].alias(k) for k in ("valid_json", "tenant", "csv_file_name", "dest")])


def liveness_state(age_seconds, attempt) -> F.Column:
    """``expired`` past the age limit, else ``exhausted`` past the retries, else ``live``."""
    return (F.when(age_seconds > F.lit(MAX_REQUEST_AGE_SECONDS), F.lit("expired"))
            .when(attempt > F.lit(MAX_RETRIES + 1), F.lit("exhausted"))
            .otherwise(F.lit("live")))


def export_requests(log: DataFrame) -> DataFrame:
    """De-duplicated export invocations with parsed payload, age and liveness state.

    Columns: the log's columns, valid_json, tenant, csv_file_name, dest,
    age_seconds and state.
    """
    req = export_request(F.col("payload"))
    age = seconds_between(F.col("enqueued_at"), F.col("started_at"))
    return invocations_of(log, CSV_EXPORT).select(
        "*", *[req[k].alias(k) for k in ("valid_json", "tenant", "csv_file_name", "dest")],
        age.alias("age_seconds"), liveness_state(age, F.col("attempt")).alias("state"))


def request_liveness(log: DataFrame) -> DataFrame:
    """Each export request labelled live, expired or exhausted."""
    return export_requests(log).select("invocation_id", "request_id", "attempt", "age_seconds", "state")


def request_outcome_daily(log: DataFrame) -> DataFrame:
    """Export requests per tenant, UTC day of queueing and state, with errors."""
    return (export_requests(log)
            .groupBy("tenant", utc_date(F.col("enqueued_at")).alias("day"), "state")
            .agg(F.count(F.lit(1)).alias("invocations"), F.count("error").alias("errors")))


def request_retry_chains(log: DataFrame) -> DataFrame:
    """Each request across its retries: attempts, timing, success and final error."""
    r = export_requests(log)
    return (r.groupBy("request_id").agg(
        F.min_by("tenant", F.struct("attempt", "invocation_id")).alias("tenant"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("max_attempt"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.bool_or(F.col("error").isNull()).alias("succeeded"),
        F.max_by("error", F.struct("attempt", "started_at", "invocation_id")).alias("final_error")))


def status_body(status_code, dest, error) -> F.Column:
    """The export function's reply body as a JSON string literal."""
    failure = F.concat(F.lit("Failed to export "), F.coalesce(dest, F.lit("")), F.lit(" with error: "),
                       F.coalesce(error, F.lit("")))
    return F.when(status_code == 200, F.lit(SUCCESS_BODY)).otherwise(F.to_json(failure.cast("variant")))


def export_run_status(log: DataFrame) -> DataFrame:
    """Status the export function reported per invocation: 200 success, 500 failure."""
    r = export_requests(log)
    code = F.when(F.col("error").isNull(), F.lit(200)).otherwise(F.lit(500))
    return r.select("invocation_id", "request_id", "tenant", code.alias("status_code"), "error",
                    status_body(code, F.col("dest"), F.col("error")).alias("body"))


def tenant_export_freshness(log: DataFrame) -> DataFrame:
    """Per requested tenant: last success, successes, failures and failures since the last success."""
    r = export_requests(log).where(F.col("tenant").isNotNull()).select("tenant", "started_at", "error")
    ok = F.col("error").isNull()
    last = r.groupBy("tenant").agg(F.max(F.when(ok, F.col("started_at"))).alias("last_success_at"))
    since = (r.join(last, ["tenant"])
             .groupBy("tenant")
             .agg(F.first("last_success_at").alias("last_success_at"),
                  F.count_if(ok).alias("successes"),
                  F.count_if(~ok).alias("failures"),
                  F.count_if(~ok & (F.col("last_success_at").isNull()
                                    | (F.col("started_at") > F.col("last_success_at"))))
                  .alias("failures_since_success")))
    return since.select("tenant", "last_success_at", "successes", "failures", "failures_since_success")


def tenant_export_health_hourly(log: DataFrame) -> DataFrame:
    """Export invocations and failures per tenant and UTC hour."""
    return (export_requests(log)
            .groupBy("tenant", hour_start(F.col("started_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("invocations"), F.count("error").alias("errors"))
            .withColumn("failure_rate", F.col("errors") / F.col("invocations")))


def top_failing_tenants_weekly(log: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` tenants with most failed exports per week (Monday, UTC).

    Ranking runs on the per-week, per-tenant aggregate, so each window
    partition holds at most one row per tenant.
    """
    weekly = (export_requests(log).where(F.col("tenant").isNotNull())
              .groupBy(utc_week_start(F.col("started_at")).alias("week_start"), "tenant")
              .agg(F.count("error").alias("failures"), F.count(F.lit(1)).alias("invocations"))
              .where(F.col("failures") >= 1))
    w = Window.partitionBy("week_start").orderBy(F.col("failures").desc(), F.col("tenant").asc())
    return (weekly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("week_start", "rank", "tenant", "failures", "invocations"))


def error_message_counts(log: DataFrame) -> DataFrame:
    """Failures per function and first line of the error, with tenants and time span."""
    req = export_request(F.col("payload"))
    tenant = F.when(F.col("function") == F.lit(CSV_EXPORT), req["tenant"])
    failures = (dedupe_invocations(log).where(F.col("error").isNotNull())
                .select("function", first_line(F.col("error")).alias("message"), tenant.alias("tenant"),
                        "started_at"))
    return (failures.groupBy("function", "message")
            .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct("tenant").alias("tenants"),
                 F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at")))


def start_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate start-delay quantiles per function and UTC day of start.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most 1/10,000 of the group size.
    """
    delay = seconds_between(F.col("enqueued_at"), F.col("started_at"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (dedupe_invocations(log)
            .groupBy("function", utc_date(F.col("started_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("invocations"), q.alias("q"), F.max(delay).alias("max_s"))
            .select("function", "day", "invocations", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"), "max_s"))


def malformed_payload_quarantine(log: DataFrame) -> DataFrame:
    """Invocations whose payload the function cannot use, with the reason."""
    obj = json_object(F.col("payload"))
    tenant = member(obj, "$.tenant")
    recs = records(F.col("payload"))
    fn = F.col("function")
    reason = (F.when(obj.isNull(), F.lit("invalid_json"))
              .when((fn == F.lit(CSV_EXPORT)) & (tenant.isNull() | (tenant == F.lit(""))), F.lit("missing_tenant"))
              .when((fn == F.lit(FILE_NOTIFY)) & (recs.isNull() | (F.size(recs) == 0)), F.lit("no_records")))
    return (dedupe_invocations(log)
            .select("invocation_id", "function", reason.alias("reason"), "payload")
            .where(F.col("reason").isNotNull()))


def quarantine_payloads(log: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the unusable invocations to the quarantine table; return the others unchanged.

    Validation runs once: the flagged invocations are written (replacing the
    table at ``quarantine_path``) and the usable ones are those of the log
    whose id is not in the written table.
    """
    malformed_payload_quarantine(log).write.mode("overwrite").parquet(quarantine_path)
    bad = log.sparkSession.read.parquet(quarantine_path).select("invocation_id")
    return dedupe_invocations(log).join(bad, ["invocation_id"], "left_anti")


__all__ = [
    "CSV_EXPORT", "ERROR_ALARM", "FILE_NOTIFY", "parse_export_requests", "request_liveness",
    "request_outcome_daily", "request_retry_chains", "export_run_status", "tenant_export_freshness",
    "tenant_export_health_hourly", "top_failing_tenants_weekly", "error_message_counts",
    "start_delay_quantiles", "malformed_payload_quarantine", "quarantine_payloads",
]
