"""Parquet tables of the recruitment store, one file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# The eleven tables the payroll export reads.
RECRUITMENT_TABLES = (
    "candidate",
    "candidate_extension",
    "user_account",
    "position_candidate",
    "offer",
    "offer_personal_info",
    "user_primary_brand",
    "team_group",
    "common_location",
    "country",
    "configurable_form_core_field_value",
)

# The recruitment tables that carry a ``tenant`` column (``country`` is shared).
TENANT_TABLES = tuple(t for t in RECRUITMENT_TABLES if t != "country")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables(Mapping):
    """Lazily opened tables under one folder, addressed by name.

    Reading a table only builds a plan; Spark scans the files when an action
    runs, pruning columns and pushing filters into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._names = tuple(names) if names is not None else RECRUITMENT_TABLES
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
