"""Reading a tenant's recruitment tables from its own relational database.

Each tenant is one database on a shared server; its name is the database
name in the JDBC URL.  Credentials come from environment variables, never
from code.  Large tables are read in parallel by splitting a numeric key
range into ``num_partitions`` queries; filters and column selections on the
result are pushed down into those queries by Spark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tenant_exports.sources.tables import TENANT_TABLES

# Environment variables holding the connection settings.
ENV_USER = "DB_USER"
ENV_PASSWORD = "DB_PASSWORD"
ENV_HOST = "DB_HOST"
ENV_PORT = "DB_PORT"

DEFAULT_URL_TEMPLATE = "jdbc:postgresql://{host}:{port}/{tenant}"


def connection_options(tenant: str, url_template: str = DEFAULT_URL_TEMPLATE,
                       env: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC url, user and password for ``tenant`` from the environment."""
    env = os.environ if env is None else env
    url = url_template.format(host=env.get(ENV_HOST, "localhost"), port=env.get(ENV_PORT, "5432"),
                              tenant=tenant)
    opts = {"url": url}
    if env.get(ENV_USER):
        opts["user"] = env[ENV_USER]
    if env.get(ENV_PASSWORD):
        opts["password"] = env[ENV_PASSWORD]
    return opts


def scan_tenant_jdbc(spark: SparkSession, tenant: str, table: str | None = None, query: str | None = None,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     url_template: str = DEFAULT_URL_TEMPLATE, fetch_size: int = 10_000,
                     env: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table (or a query the database runs itself) of ``tenant``'s database.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries (a query cannot be split).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").options(**connection_options(tenant, url_template, env))
    reader = reader.option("fetchsize", str(fetch_size))
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def land_tenant_rows(rows: Mapping[str, DataFrame], path: str) -> None:
    """Write one table of several tenants to ``path``, partitioned by tenant.

    ``rows`` holds each tenant's whole table.  It replaces what the tenant had
    before, also when no rows are left; tenants not in ``rows`` stay.
    """
    for tenant, table in rows.items():
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", tenant):
            raise ValueError(f"tenant {tenant!r} cannot name a partition")
        # The tenant's own folder is written, since an empty result replaces no partition of the whole table.
        table.drop("tenant").write.mode("overwrite").parquet(f"{path.rstrip('/')}/tenant={tenant}")


def ingest_tenant_tables(spark: SparkSession, tenants: Iterable[str], tables: Iterable[str], out_root: str,
                         url_template: str = DEFAULT_URL_TEMPLATE, partitioning: Mapping[str, dict] | None = None,
                         env: Mapping[str, str] | None = None) -> dict[str, str]:
    """Land every table of every tenant as Parquet at ``<out_root>/<table>.parquet``.

    Tables with tenant rows get a ``tenant`` column (see ``land_tenant_rows``).
    Tables that all tenants share are landed once, from the first tenant.
    ``partitioning`` optionally maps a table to scan_tenant_jdbc split options.
    Returns the path of each table.
    """
    tenants, paths = list(tenants), {}
    for table in tables:
        read = lambda tenant: scan_tenant_jdbc(spark, tenant, table=table, url_template=url_template, env=env, **(partitioning or {}).get(table, {}))
        paths[table] = f"{out_root.rstrip('/')}/{table}.parquet"
        if table in TENANT_TABLES:
            land_tenant_rows({tenant: read(tenant) for tenant in tenants}, paths[table])
        elif tenants:
            read(tenants[0]).write.mode("overwrite").parquet(paths[table])
    return paths
