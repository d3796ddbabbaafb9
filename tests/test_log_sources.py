"""Stream jobs over a log in one file and in a folder of files; payloads that only look like JSON objects."""

import pytest
from pyspark.sql import functions as F

from tenant_exports import queries
from tenant_exports.functions.payloads import json_object
from tests.oracle import data_root


@pytest.fixture(scope="module")
def folder_log(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    log = spark.read.parquet(f"{data_root('sf0.001')}/{queries.LOG_FILE}")
    log.repartition(3).write.parquet(f"{root}/{queries.LOG_FILE}")
    return str(root)


@pytest.mark.parametrize("payload, valid", [
    ('{"tenant":"a"}', True), (' {"tenant":"a"}\n', True), ("{}", True), ('{"tenant":"a","tenant":"b"}', True),
    ('{"tenant":"a"} junk', False), ('{"tenant":"a"}}', False), ('{"tenant":"a"},{"b":1}', False), ('{"a":1}], [', False),
    ('{"tenant":', False), ("[]", False), ("", False), (None, False)])
def test_only_one_whole_json_object_counts(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "payload string").select(json_object(F.col("payload")).isNotNull().alias("valid")).first()
    assert row.valid is valid
