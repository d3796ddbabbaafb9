"""Small recruitment tables made up row by row for tests."""

import os
from pathlib import Path

from tenant_exports.sources.tables import RECRUITMENT_TABLES, read_table


def made_up_tables(spark, **rows):
    """All recruitment tables, empty but for ``rows``: dicts per table, absent columns NULL."""
    known = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    tables = {}
    for name in RECRUITMENT_TABLES:
        schema = read_table(spark, known, name).schema
        tables[name] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])], schema)
    return tables


def two_tenants(spark):
    """Tenants north and south; every person, number and address is invented."""
    north, south = {"tenant": "north"}, {"tenant": "south"}
    return made_up_tables(
        spark,
        candidate=[
            {**north, "id": 1, "first_name": "Ada", "user_account_id": 70, "current_location_id": 50},
            {**north, "id": 2, "first_name": "Ben", "user_account_id": 71, "current_location_id": 51},
            {**north, "id": 3, "first_name": "Cleo"},
            {**south, "id": 4, "first_name": "Dan", "current_location_id": 51}],
        position_candidate=[{**north, "id": 10, "candidate_id": 1}, {**north, "id": 11, "candidate_id": 2},
                            {**south, "id": 12, "candidate_id": 4}],
        offer=[{**north, "id": 100, "position_candidate_id": 10}, {**north, "id": 101, "position_candidate_id": 10}],
        configurable_form_core_field_value=[
            {**north, "entity_id": 1, "field_id": 5, "field_value": "QQ1"},
            {**north, "entity_id": 1, "field_id": 5, "field_value": "QQ2"},
            {**north, "entity_id": 1, "field_id": 12, "field_value": "BACS"}],
        common_location=[{**north, "id": 50, "address_line1": "1 Mill Lane", "country_code": "GB"},
                         {**south, "id": 51, "address_line1": "2 Quay Street", "country_code": "GB"}],
        country=[{"code": "GB", "system_name": "United Kingdom"}])
