"""A copy of the recruitment store with unrecognisable people, for test systems."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.sources.tables import RECRUITMENT_TABLES

# The columns that say who somebody is, where they live or where their money goes.
PERSONAL_COLUMNS = {
    "candidate": ("first_name", "middle_name", "last_name", "phone2", "email"),
    "user_account": ("name", "first_name", "last_name"),
    "common_location": ("address_line1", "address_line2", "post_code"),
    "configurable_form_core_field_value": ("field_value",),
}


def pseudonym(value: Column, column: str, secret: str) -> Column:
    """A replacement for a value: equal for equal values of one column, and no hint at the value.

    Without the secret nobody can compute the replacement of a guessed value.
    160 bits of the digest make it unlikely beyond concern that two values
    share a replacement or that one occurs in real data.  NULL and ``''`` stay.
    """
    return F.when(value == "", value).otherwise(F.left(F.sha2(F.concat(F.lit(f"{secret}:{column}:"), value), 256), F.lit(40)))


def masked_table(name: str, table: DataFrame, secret: str) -> DataFrame:
    """One table of the store with its personal columns replaced and dates of birth cut to their year."""
    changed = {column: pseudonym(F.col(column), f"{name}.{column}", secret) for column in PERSONAL_COLUMNS.get(name, ())}
    if name == "candidate":
        changed["date_of_birth"] = F.trunc("date_of_birth", "year")
    return table.withColumns(changed) if changed else table


def masked_test_store(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write a masked copy of all recruitment tables to ``<root>/<table>.parquet``; return the copy of ``candidate``.

    Every row, key, reference and code stays, so exports of the copy have the
    rows of the real ones.  The secret behind the replacements is drawn for
    this copy alone and kept nowhere; two copies can't be linked by them.  It
    does stand in the query plans while the job runs, so keep the event logs of
    this job from those who get the copy.
    """
    secret = secrets.token_hex(32)
    for name in RECRUITMENT_TABLES:
        masked_table(name, tables[name], secret).write.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spark.read.parquet(f"{root.rstrip('/')}/candidate.parquet")
