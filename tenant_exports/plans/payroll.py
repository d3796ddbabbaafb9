"""The payroll import export and its building blocks.

The export flattens eleven recruitment tables into the 141-column payroll
record (see ``PAYROLL_LAYOUT``).  It has one row per application, times each
offer and offer detail row, times every combination of repeated payroll
attribute values; candidates without applications are left out.  Nothing is
de-duplicated, so identical rows are expected.

Plan shape (one shuffle per distinct join key):

1. candidates are enriched first, while there is one row per candidate:
   location, country and division lookups, then owner lists and attribute
   lists (both grouped on candidate id, so the two joins share one
   partitioning).  No broadcast is forced: Spark broadcasts a lookup only when
   its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (from
   file sizes when planning, from shuffle sizes at run time with adaptive
   execution) and joins by shuffle beyond it;
2. applications are extended by offers and offer details;
3. the application chain is joined to the enriched candidates on candidate
   id, attribute lists are exploded, and the layout is projected last, so
   constants and blanks never cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.functions.codes import GENDER_LABELS, MARITAL_STATUS_LABELS, decode
from tenant_exports.functions.text import first_chars, initials
from tenant_exports.operators.aggregates import ordered_list
from tenant_exports.operators.layout import PAYROLL_LAYOUT, project_layout
from tenant_exports.operators.widen import attribute_lists, explode_lists

# Custom form field ids of the six payroll attributes, in the order the
# record widens them, with the column each one fills.
PAYROLL_FIELDS = {
    5: "ni_number",
    6: "ni_table_letter",
    12: "pay_method",
    19: "sort_code",
    16: "account_number",
    17: "account_name",
}

# Group type whose names make up a user's division.
BRANCH_GROUP_TYPE = "BRANCH"

# Code used for the employer reference and division when a user has no division.
DEFAULT_DIVISION_CODE = "CE"

LOCATION_COLUMNS = ("address_line1", "address_line2", "district", "city", "state", "post_code",
                    "country_code")


def owner_id_positions(candidate_extension: DataFrame) -> DataFrame:
    """One row per element of each owner id list, with its 0-based position.

    NULL elements are kept; a NULL or empty list gives no row.
    Columns: tenant, candidate_id, pos, owner_id.
    """
    return candidate_extension.select(
        "tenant", "candidate_id",
        F.posexplode("candidate_owner_ids").alias("pos", "owner_id"))


def candidate_owner_lists(candidate_extension: DataFrame, user_account: DataFrame) -> DataFrame:
    """Resolve owner ids to users and aggregate names and initials in list order.

    Unknown and NULL ids drop out, repeats stay.  ``owner_names`` skips NULL
    names; ``consultant_code`` holds the initials of owners whose first and
    last name are both set.  Candidates without a resolvable owner give no row.
    Columns: tenant, candidate_id, owner_names, consultant_code, owners.
    """
    owners = owner_id_positions(candidate_extension).where(F.col("owner_id").isNotNull())
    users = user_account.select(
        "tenant", F.col("id").alias("owner_id"), F.col("name").alias("owner_name"),
        initials(F.col("first_name"), F.col("last_name")).alias("owner_initials"))
    return (owners.join(users, ["tenant", "owner_id"], "inner")
            .groupBy("tenant", "candidate_id")
            .agg(ordered_list("owner_name", ",", "pos").alias("owner_names"),
                 ordered_list("owner_initials", ",", "pos").alias("consultant_code"),
                 F.count(F.lit(1)).cast("int").alias("owners")))


def user_divisions(user_primary_brand: DataFrame, team_group: DataFrame) -> DataFrame:
    """Each user's branch names joined with ``', '`` in code-point order.

    Only groups of type exactly ``BRANCH`` of the link's tenant count; repeated
    links repeat the name; NULL names are skipped and ``division`` is NULL
    when none remain.  Columns: tenant, user_id, division, branches.
    """
    branches = (team_group.where(F.col("group_type") == F.lit(BRANCH_GROUP_TYPE))
                .select("tenant", F.col("id").alias("primary_brand_id"), F.col("name").alias("branch_name")))
    links = user_primary_brand.select("tenant", "user_id", "primary_brand_id")
    return (links.join(branches, ["tenant", "primary_brand_id"], "left")
            .groupBy("tenant", "user_id")
            .agg(ordered_list("branch_name", ", ", "branch_name").alias("division"),
                 F.count("branch_name").cast("int").alias("branches")))


def employer_ref(division) -> F.Column:
    """First three characters of the division, upper-cased; ``CE`` without one."""
    return F.upper(F.coalesce(first_chars(division, 3), F.lit(DEFAULT_DIVISION_CODE)))


def division_code(division) -> F.Column:
    """``C`` and the first character of the division, upper-cased; ``CE`` without one."""
    return F.upper(F.coalesce(F.concat(F.lit("C"), first_chars(division, 1)),
                              F.lit(DEFAULT_DIVISION_CODE)))


def employer_division_codes(user_primary_brand: DataFrame, team_group: DataFrame) -> DataFrame:
    """Employer reference and division code of each user with brand links.

    Columns: tenant, user_id, division, employer_ref, division_code.
    """
    divisions = user_divisions(user_primary_brand, team_group)
    return divisions.select("tenant", "user_id", "division",
                            employer_ref(F.col("division")).alias("employer_ref"),
                            division_code(F.col("division")).alias("division_code"))


def candidate_location_country(candidate: DataFrame, common_location: DataFrame,
                               country: DataFrame) -> DataFrame:
    """Each candidate's current address and country name (NULLs when unmatched).

    Country codes match exactly; ``''`` matches no country.
    """
    located = _with_location(
        candidate.select("tenant", F.col("id").alias("candidate_id"), "current_location_id"),
        common_location, country)
    return located.select("tenant", "candidate_id", *LOCATION_COLUMNS, "country_name")


def _with_location(candidates: DataFrame, common_location: DataFrame, country: DataFrame) -> DataFrame:
    locations = common_location.select("tenant", F.col("id").alias("current_location_id"),
                                       *LOCATION_COLUMNS)
    countries = (country.where(F.col("code") != F.lit(""))
                 .select(F.col("code").alias("country_code"), F.col("system_name").alias("country_name")))
    return (candidates.join(locations, ["tenant", "current_location_id"], "left")
            .join(countries, ["country_code"], "left"))


def candidate_payroll_attributes(candidate: DataFrame, attributes: DataFrame) -> DataFrame:
    """The six payroll fields of each candidate widened into columns.

    One row per candidate and combination of one value per field; a field
    without rows contributes one NULL, so rows = product of max(1, values).
    """
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"))
    lists = attribute_lists(attributes, PAYROLL_FIELDS,
                            entities=cands.withColumnRenamed("candidate_id", "entity_id")) \
        .withColumnRenamed("entity_id", "candidate_id")
    widened = explode_lists(cands.join(lists, ["tenant", "candidate_id"], "left"),
                            list(PAYROLL_FIELDS.values()))
    return widened.select("tenant", "candidate_id", *PAYROLL_FIELDS.values())


def application_offer_chain(position_candidate: DataFrame, offer: DataFrame,
                            offer_personal_info: DataFrame) -> DataFrame:
    """Applications followed to their offers and offer details (left joins).

    Columns: tenant, application_id, candidate_id, offer_id, start_date.
    """
    apps = position_candidate.select("tenant", F.col("id").alias("application_id"), "candidate_id")
    offers = offer.select("tenant", F.col("id").alias("offer_id"),
                          F.col("position_candidate_id").alias("application_id"))
    details = offer_personal_info.select("tenant", "offer_id", "start_date")
    offer_details = offers.join(details, ["tenant", "offer_id"], "left")
    return (apps.join(offer_details, ["tenant", "application_id"], "left")
            .select("tenant", "application_id", "candidate_id", "offer_id", "start_date"))


def enriched_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per candidate with every per-candidate value of the record.

    Attribute values stay as lists here; they are exploded after the join
    with applications so the per-candidate side of that join stays one row.
    """
    candidates = tables["candidate"].select(
        "tenant", F.col("id").alias("candidate_id"), "first_name", "middle_name", "last_name",
        "gender_title", decode(F.col("male"), GENDER_LABELS).alias("gender"), "date_of_birth",
        decode(F.col("maritalstatus"), MARITAL_STATUS_LABELS).alias("marital_status"),
        "phone2", "email", "user_account_id", "current_location_id")
    located = _with_location(candidates, tables["common_location"], tables["country"])

    divisions = (user_divisions(tables["user_primary_brand"], tables["team_group"])
                 .select("tenant", F.col("user_id").alias("user_account_id"), "division"))
    with_division = located.join(divisions, ["tenant", "user_account_id"], "left")

    owners = candidate_owner_lists(tables["candidate_extension"], tables["user_account"]) \
        .select("tenant", "candidate_id", "owner_names", "consultant_code")
    lists = attribute_lists(tables["configurable_form_core_field_value"], PAYROLL_FIELDS,
                            entities=tables["candidate"].select("tenant", F.col("id").alias("entity_id"))) \
        .withColumnRenamed("entity_id", "candidate_id")
    return (with_division
            .join(owners, ["tenant", "candidate_id"], "left")
            .join(lists, ["tenant", "candidate_id"], "left"))


def payroll_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payroll rows before the layout: tenant, candidate_id and every source column."""
    chain = application_offer_chain(tables["position_candidate"], tables["offer"],
                                     tables["offer_personal_info"]).select("tenant", "candidate_id", "start_date")
    rows = chain.join(enriched_candidates(tables), ["tenant", "candidate_id"], "inner")
    rows = explode_lists(rows, list(PAYROLL_FIELDS.values()))
    return (rows.withColumn("employer_ref", employer_ref(F.col("division")))
                .withColumn("division_code", division_code(F.col("division"))))


def payroll_export(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The payroll export: ``tenant`` followed by the 141 layout columns."""
    return project_layout(payroll_rows(tables), PAYROLL_LAYOUT, keep=["tenant"])


def payroll_export_with_candidate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The payroll export with the candidate id kept, for per-candidate reports."""
    return project_layout(payroll_rows(tables), PAYROLL_LAYOUT, keep=["tenant", "candidate_id"])
