"""The export refresh on a schedule: a clock starts each run, no request does.

Spark's ``rate`` source is the clock.  Every micro-batch is one run, numbered
from 1, and the checkpoint remembers the last finished one: after a restart a
run that was cut short is done again under its own number, and the next one
follows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenant_exports.plans.jobs import publish_all_tenant_exports
from tenant_exports.streaming.tables import BatchTable

REFRESH_INTERVAL = "10 minutes"

RUN_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("tenant", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType())])


class ScheduledRefresh:
    """Publishes every tenant's export in each run and logs one row per run and tenant.

    ``read_tables`` opens the recruitment tables; it is called in every run, so
    that each sees the rows of its time.
    """

    def __init__(self, spark: SparkSession, read_tables: Callable[[], Mapping[str, DataFrame]], export_root: str, state: str):
        self.spark = spark
        self.read_tables = read_tables
        self.export_root = export_root
        self.state = state
        self.run_log = BatchTable(spark, f"{state}/run_log", RUN_SCHEMA)

    def _publish(self, ticks: DataFrame, batch_id: int) -> None:
        published = publish_all_tenant_exports(self.spark, self.read_tables(), self.export_root)
        self.run_log.write(published.withColumn("run", F.lit(batch_id + 1)), batch_id)

    def _clock(self) -> DataStreamWriter:
        ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        return ticks.writeStream.foreachBatch(self._publish).option("checkpointLocation", f"{self.state}/checkpoint")

    def start(self, every: str = REFRESH_INTERVAL) -> StreamingQuery:
        """Run now and then once per ``every``, until the query is stopped."""
        return self._clock().trigger(processingTime=every).start()

    def run_until(self, runs: int) -> DataFrame:
        """Do the runs up to number ``runs`` one right after the other; return the run log."""
        while (self.last_run() or 0) < runs:
            self._clock().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def last_run(self) -> int | None:
        return self.run_log.read().agg(F.max("run").alias("last")).first()["last"]

    def result(self) -> DataFrame:
        return self.run_log.rows()
