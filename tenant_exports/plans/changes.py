"""Republish only the tenant exports whose rows changed since the last publish.

Each tenant's export is summarised by an order-independent fingerprint: the
row count and the sum of a 64-bit hash of every row's values (as an exact decimal, so
repeated identical rows still count).  The fingerprint is a distributed
aggregate with map-side combining; comparing it with the one stored at the
last publish needs no access to the previous files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenant_exports.operators.csv import layout_csv_line
from tenant_exports.operators.layout import PAYROLL_LAYOUT, source_columns
from tenant_exports.operators.publish import publish_each, raise_failures, stage_by_tenant
from tenant_exports.plans.jobs import SCHEDULED_FILE_NAME, _as_export, publishable_tenants, stage_payroll
from tenant_exports.functions.text import fill_template
from tenant_exports.plans.notifications import FILE_ARRIVAL_TEMPLATE
from tenant_exports.plans.payroll import payroll_rows
from tenant_exports.session import run_folder
from tenant_exports.streaming.tables import UpsertTable

FINGERPRINT_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("row_hash_sum", T.DecimalType(38, 0)), T.StructField("published_path", T.StringType())])


def export_fingerprints(staged: DataFrame, tenants: DataFrame) -> DataFrame:
    """Row count and hash sum of each tenant's export (0 and 0 when it has no rows).

    A missing and an empty value look the same in the export, so they hash alike.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in source_columns(PAYROLL_LAYOUT)]
    sums = staged.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.xxhash64(*values).cast(T.DecimalType(38, 0))).alias("row_hash_sum"))
    return (tenants.join(sums, ["tenant"], "left")
            .select("tenant", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("row_hash_sum", F.lit(0).cast(T.DecimalType(38, 0))).alias("row_hash_sum")))


def changed_tenant_exports(spark: SparkSession, tables: Mapping[str, DataFrame], export_root: str,
                           state_path: str, file_name: str = SCHEDULED_FILE_NAME,
                           bucket: str = "exports") -> DataFrame:
    """Compare every tenant's export with its last published fingerprint; republish the changed ones.

    Returns one row per tenant: tenant, row_count, changed, path (NULL when
    unchanged) and the notification text for republished exports.  The new
    fingerprints are upserted into the table at ``state_path`` only after
    the exports are written, so a failed run republishes on the next one.
    """
    state = UpsertTable(spark, state_path, FINGERPRINT_SCHEMA, ["tenant"])
    tenants, _ = publishable_tenants(tables)
    staged = stage_payroll(spark, tables)
    now = export_fingerprints(staged, tenants)
    before = state.current().select("tenant", F.col("row_count").alias("prev_count"),
                                    F.col("row_hash_sum").alias("prev_sum"))
    compared = (now.join(before, ["tenant"], "left")
                .withColumn("changed", F.col("prev_count").isNull()
                            | (F.col("prev_count") != F.col("row_count"))
                            | (F.col("prev_sum") != F.col("row_hash_sum"))))
    run = f"{state_path}-runs/{uuid.uuid4().hex}"
    compared.write.parquet(run)
    compared = spark.read.parquet(run)
    changed = [r.tenant for r in compared.where("changed").select("tenant").collect()]
    root = export_root.rstrip("/")
    raise_failures(publish_each(_as_export(staged), [(t, f"{root}/{t}/{file_name}") for t in changed]))
    path = F.when(F.col("changed"), F.concat(F.col("tenant"), F.lit("/" + file_name)))
    out = compared.select("tenant", "row_count", "changed", path.alias("path"),
                          fill_template(FILE_ARRIVAL_TEMPLATE, key=path, bucket=F.lit(bucket)).alias("text"))
    batch = _next_batch(state)
    state.write(compared.where("changed").select("tenant", "row_count", "row_hash_sum",
                                                 path.alias("published_path")), batch)
    return out


def _next_batch(state: UpsertTable) -> int:
    last = state.read().agg(F.max("batch_id").alias("b")).first()["b"]
    return 0 if last is None else int(last) + 1


def payroll_line_changes(tables: Mapping[str, DataFrame], snapshot: DataFrame) -> DataFrame:
    """Payroll lines whose number of copies differs from the export made of ``snapshot``.

    ``snapshot`` is the candidate table of the last publish.  A person whose
    record did not change has the same lines in both exports, so only changed
    records go through the payroll joins.  Columns: tenant, change (added or
    removed), copies, line.
    """
    def lines(candidates: DataFrame, sign: int) -> DataFrame:
        rows = payroll_rows({**tables, "candidate": candidates})
        return rows.select("tenant", layout_csv_line(rows, PAYROLL_LAYOUT).alias("line"), F.lit(sign).alias("sign"))

    now, before = tables["candidate"], snapshot.select(*tables["candidate"].columns)
    counted = lines(now.exceptAll(before), 1).unionByName(lines(before.exceptAll(now), -1)).groupBy(
        "tenant", "line").agg(F.sum("sign").alias("more")).where("more != 0")
    return counted.select("tenant", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("more").alias("copies"), "line")


def payroll_change_file(spark: SparkSession, tables: Mapping[str, DataFrame], snapshot: DataFrame, change_root: str,
                        file_name: str = SCHEDULED_FILE_NAME) -> DataFrame:
    """Write the changed payroll lines of each tenant to ``<change_root>/<tenant>/<file_name>`` and return them all.

    Tenants without changes get no file.  Use a new folder for each run, so that no earlier change is imported twice.
    """
    changes = stage_by_tenant(payroll_line_changes(tables, snapshot), run_folder(spark, "payroll-changes"))
    _, changed = publishable_tenants({"candidate": changes})
    root = change_root.rstrip("/")
    raise_failures(publish_each(changes, [(tenant, f"{root}/{tenant}/{file_name}") for tenant in changed]))
    return changes
