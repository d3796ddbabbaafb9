"""After failures, republish only the exports that no later success has made good."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.operators.publish import is_safe_name
from tenant_exports.plans.jobs import publish_destinations
from tenant_exports.plans.requests import export_requests
from tenant_exports.session import run_folder


def stale_exports(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """Destinations that miss a lost request: dest, tenant, lost_requests and last_success_at.

    A request is lost if none of its attempts succeeded.  Its destination is
    stale if no export succeeded there since; ``tenants`` holds the known ones.
    """
    known = tenants.select("tenant").distinct()
    runs = export_requests(log).where(is_safe_name(F.col("tenant")) & is_safe_name(F.col("csv_file_name"))).join(known, "tenant", "left_semi").select(
        "dest", "tenant", "request_id", "started_at", "error")
    saved = export_requests(log).where("error IS NULL").select("request_id").distinct()
    successes = runs.where("error IS NULL").groupBy("dest").agg(F.max("started_at").alias("last_success_at"))
    return (runs.join(saved, "request_id", "left_anti").join(successes, "dest", "left")
            .where("last_success_at IS NULL OR started_at > last_success_at")
            .groupBy("dest", "tenant", "last_success_at").agg(F.countDistinct("request_id").alias("lost_requests")))


def lost_export_recovery(spark: SparkSession, log: DataFrame, tables: Mapping[str, DataFrame], export_root: str) -> DataFrame:
    """Republish every stale export; other exports stay untouched.

    Returns the rows of ``stale_exports`` with row_count, the data rows written
    (NULL if that failed again).
    """
    staged = run_folder(spark, "stale-exports")
    stale_exports(log, tables["candidate"]).write.parquet(staged)
    stale = spark.read.parquet(staged)
    written = publish_destinations(spark, tables, stale, export_root)
    return stale.join(written, ["dest", "tenant"]).select("dest", "tenant", "lost_requests", "last_success_at", "row_count")
