"""Joins used by the exports, always matching on tenant as well as on id.

Ids are unique across tenants, but a reference stored under one tenant must
never resolve to another tenant's row, so every key includes ``tenant``.
"""

from __future__ import annotations

def tenant_keys(*columns: str) -> list[str]:
    """Join columns for a tenant-scoped equi-join on ``columns``."""
    return ["tenant", *columns]
