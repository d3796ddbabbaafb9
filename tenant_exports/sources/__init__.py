"""Readers for the recruitment store, the invocation log and stored scripts."""

from tenant_exports.sources.tables import RECRUITMENT_TABLES, TENANT_TABLES, Tables, read_table

__all__ = ["RECRUITMENT_TABLES", "TENANT_TABLES", "Tables", "read_table"]
