"""Notifications for files as they appear under an export root.

The export folders are watched with Spark's ``binaryFile`` stream source,
selecting only file metadata (path, size, time) so file contents are never
read.  Every new CSV part file gives one outbox row with its key relative to
the root and the chat message text; republishing an export writes new part
file names, so it is announced again.  Each micro-batch writes its own
``batch_id`` partition of the outbox, which makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenant_exports.functions.text import fill_template
from tenant_exports.plans.notifications import FILE_ARRIVAL_TEMPLATE
from tenant_exports.streaming.source import run_available
from tenant_exports.streaming.tables import BatchTable

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False), T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False), T.StructField("content", T.BinaryType(), True)])

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType()),
    T.StructField("size", T.LongType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("text", T.StringType())])


def file_arrivals(files: DataFrame, root: str, bucket: str) -> DataFrame:
    """Outbox rows for ``binaryFile`` metadata rows under ``root``."""
    prefix = root.rstrip("/").split("://")[-1] + "/"
    path = F.url_decode(F.regexp_replace(F.col("path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:", ""))
    key = F.when(F.instr(path, F.lit(prefix)) > 0, F.substring_index(path, prefix, -1))
    return files.select(F.lit(bucket).alias("bucket"), key.alias("object_key"), F.col("length").alias("size"),
                        F.col("modificationTime").alias("modified_at"),
                        fill_template(FILE_ARRIVAL_TEMPLATE, key=key, bucket=F.lit(bucket)).alias("text"))


def stream_file_arrivals(spark: SparkSession, root: str, state: str, bucket: str = "exports",
                         file_glob: str = "*.csv") -> DataFrame:
    """Announce every file under ``root`` not announced before; return the whole outbox."""
    outbox = BatchTable(spark, f"{state}/outbox", ARRIVAL_SCHEMA)
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        outbox.write(file_arrivals(batch, root, bucket), batch_id)

    run_available(files, handle, f"{state}/checkpoint")
    return outbox.rows()
