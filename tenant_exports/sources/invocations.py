"""The function invocation log: explicit schema, reading, and de-duplication.

The log feed delivers some invocations twice as exact copies, so every job
starts from one row per ``invocation_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOCATION_SCHEMA = T.StructType([
    T.StructField("invocation_id", T.LongType()),
    T.StructField("function", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

INVOCATION_COLUMNS = [f.name for f in INVOCATION_SCHEMA.fields]

# Function names as they appear in the log.
CSV_EXPORT = "csv_export"
FILE_NOTIFY = "file_notify"
ERROR_ALARM = "error_alarm"


def read_invocations(spark: SparkSession, path: str) -> DataFrame:
    """Read the invocation log (Parquet) with the explicit schema."""
    return spark.read.schema(INVOCATION_SCHEMA).parquet(path)


def dedupe_invocations(log: DataFrame) -> DataFrame:
    """One row per ``invocation_id``; copies share every column, so any one stands for all.

    Runs as a hash aggregate on the id with map-side combining, so copies
    inside one task are dropped before the shuffle.
    """
    return log.select(*INVOCATION_COLUMNS).dropDuplicates(["invocation_id"])


def invocations_of(log: DataFrame, function: str, repeated: bool = True) -> DataFrame:
    """De-duplicated invocations of one function (the filter reaches the scan).

    A log without repeated deliveries (``repeated=False``) is not shuffled to look for them.
    """
    rows = log.where(F.col("function") == F.lit(function))
    return dedupe_invocations(rows) if repeated else rows.select(*INVOCATION_COLUMNS)
