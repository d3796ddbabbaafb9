"""The status each function reported for each invocation.

All three functions answer with a status code and a JSON string body: 200
and a success text when the work succeeded, 500 and a text naming the error
when it failed.  The log's ``error`` column says which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.functions.payloads import export_request, member, records
from tenant_exports.functions.text import fill_template, form_url_decode
from tenant_exports.sources.invocations import CSV_EXPORT, ERROR_ALARM, FILE_NOTIFY, dedupe_invocations

# Reply texts of the three functions.
EXPORT_SUCCESS = "exported csv successfully"
NOTIFY_SUCCESS = "File key {key} has been uploaded successfully"
ALARM_SUCCESS = "send alarm successfully"
SEND_FAILURE = "Cannot send notification: {error}"
EXPORT_FAILURE = "Failed to export {dest} with error: {error}"


def _json_text(text) -> F.Column:
    """A string column as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def function_run_status(log: DataFrame) -> DataFrame:
    """One row per invocation: invocation_id, function, status_code, body."""
    inv = dedupe_invocations(log)
    fn, error = F.col("function"), F.col("error")
    first_key = form_url_decode(member(F.get(records(F.col("payload")), 0), "$.s3.object.key"))
    dest = export_request(F.col("payload"))["dest"]
    none = F.lit("None")
    success = (F.when(fn == F.lit(CSV_EXPORT), F.lit(EXPORT_SUCCESS))
               .when(fn == F.lit(FILE_NOTIFY), fill_template(NOTIFY_SUCCESS, key=F.coalesce(first_key, none)))
               .when(fn == F.lit(ERROR_ALARM), F.lit(ALARM_SUCCESS)))
    failure = (F.when(fn == F.lit(CSV_EXPORT), fill_template(EXPORT_FAILURE, dest=F.coalesce(dest, none), error=error))
               .otherwise(fill_template(SEND_FAILURE, error=error)))
    ok = error.isNull()
    return inv.select("invocation_id", "function",
                      F.when(ok, F.lit(200)).otherwise(F.lit(500)).alias("status_code"),
                      _json_text(F.when(ok, success).otherwise(failure)).alias("body"))
