"""Object-created events and alarm envelopes turned into chat outbox rows.

A notifier reads one event per invocation; here every record of every event
becomes a row, with its position (position 0 is the first record).  Pass
``repeated=False`` for a log that holds each invocation once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.functions.payloads import alarm_message, json_object, member, records
from tenant_exports.functions.text import fill_template, form_url_decode
from tenant_exports.sources.invocations import ERROR_ALARM, FILE_NOTIFY, invocations_of

# Chat message templates.  Placeholders: object key and bucket; alarm message.
FILE_ARRIVAL_TEMPLATE = ":white_check_mark: Object key {key} has been uploaded to bucket {bucket} successfully !"
ALARM_TEMPLATE = ":boom:ALERT:boom:\n export data got error: {message} \n Check cloudwatch for the log"


def object_records(log: DataFrame, repeated: bool = True) -> DataFrame:
    """Records of object-created events with the invocation's start time."""
    events = invocations_of(log, FILE_NOTIFY, repeated).select(
        "invocation_id", "started_at", F.posexplode(records(F.col("payload"))).alias("pos", "rec"))
    return events.select(
        "invocation_id", "pos", "started_at",
        member(F.col("rec"), "$.eventName").alias("event_name"),
        member(F.col("rec"), "$.s3.bucket.name").alias("bucket"),
        member(F.col("rec"), "$.s3.object.key").alias("raw_key"),
        member(F.col("rec"), "$.s3.object.size", "bigint").alias("size"))


def parse_object_events(log: DataFrame, repeated: bool = True) -> DataFrame:
    """One row per record of each object-created event: bucket, raw key, size."""
    return object_records(log, repeated).select("invocation_id", "pos", "event_name", "bucket", "raw_key", "size")


def decode_object_keys(log: DataFrame) -> DataFrame:
    """Each distinct raw object key with its decoded object name."""
    keys = parse_object_events(log).select("raw_key").where(F.col("raw_key").isNotNull()).distinct()
    return keys.select("raw_key", form_url_decode(F.col("raw_key")).alias("object_key"))


def file_arrival_notifications(log: DataFrame, repeated: bool = True) -> DataFrame:
    """Outbox rows for created objects: decoded key, bucket and message text."""
    ev = parse_object_events(log, repeated)
    key = form_url_decode(F.col("raw_key"))
    return ev.select("invocation_id", "pos", "bucket", key.alias("object_key"),
                     fill_template(FILE_ARRIVAL_TEMPLATE, key=key, bucket=F.col("bucket")).alias("text"))


def parse_alarm_messages(log: DataFrame, repeated: bool = True) -> DataFrame:
    """The alarm text of each envelope, and alarm name and state when it is JSON."""
    msgs = invocations_of(log, ERROR_ALARM, repeated).select("invocation_id", alarm_message(F.col("payload")).alias("message"))
    inner = json_object(F.col("message"))
    return msgs.select("invocation_id", "message",
                       member(inner, "$.AlarmName").alias("alarm_name"),
                       member(inner, "$.NewStateValue").alias("new_state"))


def alarm_notifications(log: DataFrame, repeated: bool = True) -> DataFrame:
    """The chat alert text of each alarm envelope."""
    return parse_alarm_messages(log, repeated).select(
        "invocation_id", "message", fill_template(ALARM_TEMPLATE, message=F.col("message")).alias("text"))


def outbox_body(text) -> F.Column:
    """The chat request body: a JSON object whose only member is ``text``."""
    return F.to_json(F.struct(text.alias("text")))


def notification_outbox(log: DataFrame, repeated: bool = True) -> DataFrame:
    """File notifications and alarm alerts as one outbox of chat messages."""
    files = (file_arrival_notifications(log, repeated).where(F.col("text").isNotNull())
             .select(F.lit(FILE_NOTIFY).alias("source"), "invocation_id", "pos", "text"))
    alarms = alarm_notifications(log, repeated).select(F.lit(ERROR_ALARM).alias("source"), "invocation_id",
                                             F.lit(0).alias("pos"), "text")
    return files.unionByName(alarms).withColumn("body", outbox_body(F.col("text")))


def object_key_registry(log: DataFrame, repeated: bool = True) -> DataFrame:
    """Every object reported as created: first and last report time and report count."""
    ev = object_records(log, repeated).select("bucket", form_url_decode(F.col("raw_key")).alias("object_key"),
                                          "started_at")
    return (ev.where(F.col("object_key").isNotNull())
            .groupBy("bucket", "object_key")
            .agg(F.min("started_at").alias("first_seen_at"), F.max("started_at").alias("last_seen_at"),
                 F.count(F.lit(1)).alias("reports")))
