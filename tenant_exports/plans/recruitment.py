"""Reports over the recruitment tables: applications, offers, starts, owners.

Every match is on equal ids and equal tenant.  Per-candidate facts are
aggregated before they are joined, so no report materialises the payroll
row product unless it has to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.functions.text import strip_blanks
from tenant_exports.operators.csv import layout_csv_line
from tenant_exports.operators.layout import PAYROLL_LAYOUT
from tenant_exports.plans.payroll import (PAYROLL_FIELDS, employer_ref, owner_id_positions, payroll_rows,
                                          user_divisions)


def candidate_applications(candidate: DataFrame, position_candidate: DataFrame) -> DataFrame:
    """Each application paired with its candidate (inner join).

    Columns: tenant, application_id, candidate_id, last_name, first_name.
    """
    apps = position_candidate.select("tenant", F.col("id").alias("application_id"), "candidate_id")
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"), "last_name", "first_name")
    return (apps.join(cands, ["tenant", "candidate_id"], "inner")
            .select("tenant", "application_id", "candidate_id", "last_name", "first_name"))


def candidates_not_exported(candidate: DataFrame, position_candidate: DataFrame) -> DataFrame:
    """Candidates without any application of their tenant; the export leaves them out."""
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"), "last_name", "first_name")
    apps = position_candidate.select("tenant", "candidate_id")
    return cands.join(apps, ["tenant", "candidate_id"], "left_anti")


def application_funnel(candidate: DataFrame, position_candidate: DataFrame, offer: DataFrame,
                       offer_personal_info: DataFrame) -> DataFrame:
    """Per tenant: candidates, those who applied, got an offer, got a start date.

    Flags are folded up level by level (offer -> application -> candidate),
    each level grouped on the key of the next join.
    """
    started_offers = (offer_personal_info.where(F.col("start_date").isNotNull())
                      .select("tenant", "offer_id").distinct()
                      .withColumn("has_start", F.lit(1)))
    offers = offer.select("tenant", F.col("id").alias("offer_id"),
                          F.col("position_candidate_id").alias("application_id"))
    per_application = (offers.join(started_offers, ["tenant", "offer_id"], "left")
                       .groupBy("tenant", "application_id")
                       .agg(F.max("has_start").alias("has_start")))
    apps = position_candidate.select("tenant", F.col("id").alias("application_id"), "candidate_id")
    per_candidate = (apps.join(per_application.withColumn("has_offer", F.lit(1)),
                               ["tenant", "application_id"], "left")
                     .groupBy("tenant", "candidate_id")
                     .agg(F.max("has_offer").alias("has_offer"), F.max("has_start").alias("has_start")))
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"))
    return (cands.join(per_candidate.withColumn("applied", F.lit(1)), ["tenant", "candidate_id"], "left")
            .groupBy("tenant")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count("applied").alias("applied"),
                 F.count("has_offer").alias("offered"),
                 F.count("has_start").alias("started")))


def monthly_starts(offer_personal_info: DataFrame, offer: DataFrame,
                   position_candidate: DataFrame) -> DataFrame:
    """Offer detail rows with a start date per tenant and month, and the candidates behind them."""
    details = (offer_personal_info.where(F.col("start_date").isNotNull())
               .select("tenant", "offer_id", F.trunc("start_date", "month").alias("month")))
    chain = (offer.select("tenant", F.col("id").alias("offer_id"),
                          F.col("position_candidate_id").alias("application_id"))
             .join(position_candidate.select("tenant", F.col("id").alias("application_id"), "candidate_id"),
                   ["tenant", "application_id"], "inner"))
    return (details.join(chain, ["tenant", "offer_id"], "left")
            .groupBy("tenant", "month")
            .agg(F.count(F.lit(1)).alias("detail_rows"),
                 F.countDistinct("candidate_id").alias("candidates")))


def field_fill_rates(candidate: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per tenant and payroll field: candidates with a non-blank value, and the rate."""
    fields = sorted(PAYROLL_FIELDS)
    value = F.col("field_value")
    filled = (attributes.where(F.col("field_id").isin(fields) & value.isNotNull()
                               & (strip_blanks(value) != F.lit("")))
              .select("tenant", F.col("entity_id").alias("candidate_id"), "field_id").distinct())
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"))
    filled_counts = (filled.join(cands, ["tenant", "candidate_id"], "left_semi")
                     .groupBy("tenant", "field_id").agg(F.count(F.lit(1)).alias("filled")))
    per_tenant = (cands.groupBy("tenant").agg(F.count(F.lit(1)).alias("candidates"))
                  .withColumn("field_id", F.explode(F.array(*[F.lit(f) for f in fields]))))
    return (per_tenant.join(filled_counts, ["tenant", "field_id"], "left")
            .select("tenant", "field_id", "candidates",
                    F.coalesce("filled", F.lit(0)).alias("filled"),
                    (F.coalesce("filled", F.lit(0)) / F.col("candidates")).alias("fill_rate")))


def consultant_candidate_load(candidate_extension: DataFrame, user_account: DataFrame,
                              position_candidate: DataFrame) -> DataFrame:
    """Per consultant: distinct candidates owned and those candidates' applications."""
    owned = (owner_id_positions(candidate_extension).where(F.col("owner_id").isNotNull())
             .select("tenant", F.col("owner_id").alias("user_id"), "candidate_id").distinct())
    apps = position_candidate.groupBy("tenant", "candidate_id").agg(F.count(F.lit(1)).alias("apps"))
    load = (owned.join(apps, ["tenant", "candidate_id"], "left")
            .groupBy("tenant", "user_id")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.sum(F.coalesce("apps", F.lit(0))).alias("applications")))
    users = user_account.select("tenant", F.col("id").alias("user_id"), "name")
    return (users.join(load, ["tenant", "user_id"], "left")
            .select("tenant", "user_id", "name",
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications")))


def payroll_row_multiplicity(candidate: DataFrame, position_candidate: DataFrame, offer: DataFrame,
                             offer_personal_info: DataFrame, attributes: DataFrame) -> DataFrame:
    """How many payroll rows each candidate with applications produces, and why.

    payroll_rows = attr_factor x sum over applications of
    max(1, sum over its offers of max(1, detail rows)); computed from counts,
    without building the rows.
    """
    details = offer_personal_info.groupBy("tenant", "offer_id").agg(F.count(F.lit(1)).alias("details"))
    per_app = (offer.select("tenant", F.col("id").alias("offer_id"),
                            F.col("position_candidate_id").alias("application_id"))
               .join(details, ["tenant", "offer_id"], "left")
               .groupBy("tenant", "application_id")
               .agg(F.count(F.lit(1)).alias("offers"),
                    F.sum(F.coalesce("details", F.lit(0))).alias("detail_rows"),
                    F.sum(F.greatest(F.lit(1), F.coalesce("details", F.lit(0)))).alias("app_rows")))
    cands = candidate.select("tenant", F.col("id").alias("candidate_id"))
    per_cand = (position_candidate.select("tenant", F.col("id").alias("application_id"), "candidate_id")
                .join(cands, ["tenant", "candidate_id"], "left_semi")
                .join(per_app, ["tenant", "application_id"], "left")
                .groupBy("tenant", "candidate_id")
                .agg(F.count(F.lit(1)).alias("applications"),
                     F.sum(F.coalesce("offers", F.lit(0))).alias("offers"),
                     F.sum(F.coalesce("detail_rows", F.lit(0))).alias("detail_rows"),
                     F.sum(F.coalesce("app_rows", F.lit(1))).alias("chain_rows")))
    factors = (attributes.where(F.col("field_id").isin(list(PAYROLL_FIELDS)))
               .groupBy("tenant", "entity_id", "field_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("tenant", F.col("entity_id").alias("candidate_id"))
               .agg(F.product("n").cast("bigint").alias("attr_factor")))
    out = per_cand.join(factors, ["tenant", "candidate_id"], "left")
    attr_factor = F.coalesce("attr_factor", F.lit(1)).cast("bigint")
    return out.select(
        "tenant", "candidate_id",
        F.col("applications").cast("bigint").alias("applications"),
        F.col("offers").cast("bigint").alias("offers"),
        F.col("detail_rows").cast("bigint").alias("detail_rows"),
        attr_factor.alias("attr_factor"),
        (attr_factor * F.col("chain_rows").cast("bigint")).alias("payroll_rows"))


def _multiplicity(tables: Mapping[str, DataFrame]) -> DataFrame:
    return payroll_row_multiplicity(tables["candidate"], tables["position_candidate"], tables["offer"],
                                    tables["offer_personal_info"],
                                    tables["configurable_form_core_field_value"])


def tenant_export_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per tenant of candidate: payroll rows, candidates with rows, largest fan-out."""
    sizes = (_multiplicity(tables).groupBy("tenant")
             .agg(F.sum("payroll_rows").alias("payroll_rows"),
                  F.count(F.lit(1)).alias("candidates"),
                  F.max("payroll_rows").alias("max_rows_per_candidate")))
    tenants = tables["candidate"].select("tenant").distinct()
    return (tenants.join(sizes, ["tenant"], "left")
            .select("tenant",
                    F.coalesce("payroll_rows", F.lit(0)).cast("bigint").alias("payroll_rows"),
                    F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.coalesce("max_rows_per_candidate", F.lit(0)).cast("bigint")
                    .alias("max_rows_per_candidate")))


def employer_candidate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Payroll rows and distinct candidates per tenant and Employer Ref.

    Uses the per-candidate row counts and the candidate's user division, so
    the payroll rows themselves are never built.
    """
    divisions = (user_divisions(tables["user_primary_brand"], tables["team_group"])
                 .select("tenant", F.col("user_id").alias("user_account_id"), "division"))
    refs = (tables["candidate"].select("tenant", F.col("id").alias("candidate_id"), "user_account_id")
            .join(divisions, ["tenant", "user_account_id"], "left")
            .select("tenant", "candidate_id", employer_ref(F.col("division")).alias("employer_ref")))
    return (_multiplicity(tables).join(refs, ["tenant", "candidate_id"], "inner")
            .groupBy("tenant", "employer_ref")
            .agg(F.sum("payroll_rows").cast("bigint").alias("payroll_rows"),
                 F.count(F.lit(1)).alias("candidates")))


def payroll_csv_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each payroll export row rendered as its CSV line. Columns: tenant, line."""
    rows = payroll_rows(tables)
    return rows.select("tenant", layout_csv_line(rows, PAYROLL_LAYOUT).alias("line"))
