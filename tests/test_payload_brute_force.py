"""Payload parsing checked against a row-by-row Python reading of the same log."""

import json
from urllib.parse import unquote_plus

import pytest

from tenant_exports import queries
from tests.oracle import data_root, duckdb_connection


def _payloads(root, function):
    con = duckdb_connection(root)
    return con.execute(
        "SELECT DISTINCT invocation_id, payload FROM function_invocations WHERE function = ?", [function]).fetchall()


def _object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _get(obj, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(obj, list) or len(obj) <= step:
                return None
        elif not isinstance(obj, dict):
            return None
        obj = obj[step] if isinstance(step, int) else obj.get(step)
    return obj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_object_keys_brute_force(spark, scale):
    got = {r.raw_key: r.object_key for r in queries.decode_object_keys(spark, data_root(scale)).collect()}
    assert got and all(unquote_plus(raw) == decoded for raw, decoded in got.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_requests_brute_force(spark, scale):
    root = data_root(scale)
    want = {}
    for inv, payload in _payloads(root, "csv_export"):
        obj = _object(payload)
        tenant = obj.get("tenant") if obj is not None else None
        name = obj.get("csv_file_name") if obj is not None else None
        name = (name or "output.csv") if obj is not None else None
        dest = f"{tenant}/{name}" if tenant is not None and name is not None else None
        want[inv] = (obj is not None, tenant, name, dest)
    got = {r.invocation_id: (r.valid_json, r.tenant, r.csv_file_name, r.dest)
           for r in queries.parse_export_requests(spark, root).collect()}
    assert got == want
