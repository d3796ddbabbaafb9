"""The payroll record over made-up tables, with expected rows written by hand."""
from tenant_exports.plans import payroll
from tests.recruitment import two_tenants


def test_rows_of_two_tenants(spark):
    tables = two_tenants(spark)
    rows = payroll.payroll_rows(tables).select(
        "tenant", "first_name", "ni_number", "pay_method", "address_line1", "employer_ref").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        # Two offers and two insurance numbers give four rows.
        ("north", "Ada", "QQ1", "BACS", "1 Mill Lane", "CE"), ("north", "Ada", "QQ1", "BACS", "1 Mill Lane", "CE"),
        ("north", "Ada", "QQ2", "BACS", "1 Mill Lane", "CE"), ("north", "Ada", "QQ2", "BACS", "1 Mill Lane", "CE"),
        # The location of another tenant is not this person's address.
        ("north", "Ben", None, None, None, "CE"),
        ("south", "Dan", None, None, "2 Quay Street", "CE")], key=str)


def test_parts_of_the_export(spark):
    tables = two_tenants(spark)
    located = payroll.candidate_location_country(tables["candidate"], tables["common_location"], tables["country"])
    assert sorted(map(tuple, located.select("candidate_id", "address_line1", "country_name").collect())) == [
        (1, "1 Mill Lane", "United Kingdom"), (2, None, None), (3, None, None), (4, "2 Quay Street", "United Kingdom")]
    fields = payroll.candidate_payroll_attributes(tables["candidate"], tables["configurable_form_core_field_value"])
    assert sorted(map(tuple, fields.select("candidate_id", "ni_number", "pay_method", "ni_table_letter").collect()), key=str) == [
        (1, "QQ1", "BACS", None), (1, "QQ2", "BACS", None), (2, None, None, None), (3, None, None, None), (4, None, None, None)]
    chain = payroll.application_offer_chain(tables["position_candidate"], tables["offer"], tables["offer_personal_info"])
    assert sorted(map(tuple, chain.select("application_id", "offer_id", "start_date").collect()), key=str) == [
        (10, 100, None), (10, 101, None), (11, None, None), (12, None, None)]
