"""The masked copy keeps keys, counts and equal values, and no personal value."""

import pytest
from pyspark.sql import functions as F

from tenant_exports.plans.masking import PERSONAL_COLUMNS, masked_test_store
from tenant_exports.plans.recruitment import payroll_row_multiplicity
from tenant_exports.sources.tables import RECRUITMENT_TABLES, Tables
from tests.oracle import data_root, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stores(spark, request, tmp_path_factory):
    real, root = Tables(spark, data_root(request.param)), str(tmp_path_factory.mktemp("masked"))
    returned = masked_test_store(spark, real, root)
    copy = Tables(spark, root)
    assert rows_of_spark(returned) == rows_of_spark(copy["candidate"]) and returned.columns == real["candidate"].columns
    return real, copy


def test_values_are_replaced_one_to_one(stores):
    real, copy = stores
    for name in RECRUITMENT_TABLES:
        hidden = PERSONAL_COLUMNS.get(name, ())
        open_columns = [c for c in real[name].columns if c not in (*hidden, "date_of_birth")]
        assert rows_of_spark(real[name].select(*open_columns)) == rows_of_spark(copy[name].select(*open_columns))
        for column in hidden:
            sizes = lambda table: sorted(r["count"] for r in table[name].groupBy(column).count().collect())
            values = lambda table: {r[0] for r in table[name].select(column).distinct().collect()} - {None, ""}
            assert sizes(real) == sizes(copy) and not values(real) & values(copy)
            for kept in (F.col(column).isNull(), F.col(column) == ""):
                assert real[name].where(kept).count() == copy[name].where(kept).count()


def test_copy_exports_like_the_real_store(stores):
    rows = [payroll_row_multiplicity(*(s[t] for t in ("candidate", "position_candidate", "offer", "offer_personal_info",
                                                      "configurable_form_core_field_value"))) for s in stores]
    assert rows_of_spark(rows[0]) == rows_of_spark(rows[1])
    years = stores[1]["candidate"].select("date_of_birth").where("date_of_birth != trunc(date_of_birth, 'year')")
    assert years.isEmpty()


def test_two_copies_have_nothing_in_common(spark, stores, tmp_path):
    real, copy = stores
    other = masked_test_store(spark, real, str(tmp_path))
    assert other.select("email").where("email != ''").intersect(copy["candidate"].select("email")).isEmpty()
