"""Plan properties that matter at scale: single scans, pushed filters, no Python in the hot path."""

import re

import pytest

from tenant_exports import queries
from tests.oracle import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payroll_export_reads_the_attribute_table_once_with_pushed_filters(spark):
    plan = _plan(queries.payroll_export(spark, data_root("sf0.001")))
    scans = re.findall(r"FileScan parquet \S*\[([^\]]*)\][^\n]*configurable_form_core_field_value", plan)
    assert len(scans) == 1
    assert re.search(r"PushedFilters: \[In\(field_id, \[[0-9,]+\]\)", plan)
    assert "ReadSchema: struct<entity_id:bigint,tenant:string,field_id:int,field_value:string>" in plan


@pytest.mark.parametrize("name", [
    "payroll_export", "payroll_csv_lines", "candidate_owner_lists",
    "request_retry_chains", "parse_object_events", "decode_object_keys",
    "error_message_counts", "start_delay_quantiles"])
def test_no_python_evaluation(spark, name):
    df = getattr(queries, name)(spark, data_root("sf0.001"))
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, (name, node)


def test_log_reports_prune_columns(spark):
    plan = _plan(queries.request_liveness(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(function), EqualTo(function,csv_export)]" in plan
    (columns,) = re.findall(r"FileScan parquet \S*\[([^\]]*)\]", plan)
    assert "duration_ms" not in columns and "payload" not in columns and "attempt" in columns
