"""Every job of the package as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per name
(``<tables_dir>/<table>.parquet``).  Each function returns a DataFrame; jobs
that publish files or maintain tables write under the session's work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.plans import (alarms, changes, concurrency, duplicates, failure_rates, incidents, masking, notifications, payroll,
                                  recovery, recruitment, requests, status)
from tenant_exports.session import run_folder, work_dir
from tenant_exports.streaming import arrivals, schedule
from tenant_exports.sources import invocations
from tenant_exports.sources.invocations import read_invocations
from tenant_exports.sources.tables import RECRUITMENT_TABLES, Tables, read_table


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _source_key(tables_dir: str) -> str:
    """A short stable name for a tables folder, to keep state of different sources apart."""
    return hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:16]


# --- payroll export and its parts -------------------------------------------------

def payroll_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.payroll_export(_tables(spark, tables_dir))


def owner_id_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll.owner_id_positions(_tables(spark, tables_dir)["candidate_extension"])


def candidate_owner_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.candidate_owner_lists(t["candidate_extension"], t["user_account"])


def user_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.user_divisions(t["user_primary_brand"], t["team_group"])


def employer_division_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.employer_division_codes(t["user_primary_brand"], t["team_group"])


def candidate_location_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.candidate_location_country(t["candidate"], t["common_location"], t["country"])


def candidate_payroll_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.candidate_payroll_attributes(t["candidate"], t["configurable_form_core_field_value"])


def application_offer_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return payroll.application_offer_chain(t["position_candidate"], t["offer"], t["offer_personal_info"])


# --- recruitment reports ------------------------------------------------------------

def candidate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.candidate_applications(t["candidate"], t["position_candidate"])


def candidates_not_exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.candidates_not_exported(t["candidate"], t["position_candidate"])


def application_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.application_funnel(t["candidate"], t["position_candidate"], t["offer"],
                                          t["offer_personal_info"])


def monthly_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.monthly_starts(t["offer_personal_info"], t["offer"], t["position_candidate"])


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.field_fill_rates(t["candidate"], t["configurable_form_core_field_value"])


def consultant_candidate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.consultant_candidate_load(t["candidate_extension"], t["user_account"],
                                                 t["position_candidate"])


def payroll_row_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recruitment.payroll_row_multiplicity(t["candidate"], t["position_candidate"], t["offer"],
                                                t["offer_personal_info"], t["configurable_form_core_field_value"])


def tenant_export_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruitment.tenant_export_sizes(_tables(spark, tables_dir))


def employer_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruitment.employer_candidate_counts(_tables(spark, tables_dir))


def payroll_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recruitment.payroll_csv_lines(_tables(spark, tables_dir))


# --- data quality ---------------------------------------------------------------------


def probable_duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return duplicates.probable_duplicate_candidates(t["candidate"], t["common_location"])


# --- invocation log -------------------------------------------------------------------

def invocation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invocation log of ``tables_dir`` read with its explicit schema."""
    return read_invocations(spark, f"{tables_dir.rstrip('/')}/function_invocations.parquet")


def dedupe_invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invocations.dedupe_invocations(invocation_log(spark, tables_dir))


def parse_export_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_export_requests(invocation_log(spark, tables_dir))


def request_liveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_liveness(invocation_log(spark, tables_dir))


def request_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_outcome_daily(invocation_log(spark, tables_dir))


def request_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_retry_chains(invocation_log(spark, tables_dir))


def export_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.export_run_status(invocation_log(spark, tables_dir))


def function_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.function_run_status(invocation_log(spark, tables_dir))


def top_failing_tenants_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.top_failing_tenants_weekly(invocation_log(spark, tables_dir))


def error_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.error_message_counts(invocation_log(spark, tables_dir))


def start_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.start_delay_quantiles(invocation_log(spark, tables_dir))


def malformed_payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the log into ``<work>/quarantine/<source>`` (unusable payloads) and ``<work>/usable/<source>``; return the former."""
    path = f"{work_dir(spark)}/quarantine/{_source_key(tables_dir)}"
    usable = requests.quarantine_payloads(invocation_log(spark, tables_dir), path)
    usable.write.mode("overwrite").parquet(f"{work_dir(spark)}/usable/{_source_key(tables_dir)}")
    return spark.read.parquet(path)


def parse_object_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.parse_object_events(invocation_log(spark, tables_dir))


def decode_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.decode_object_keys(invocation_log(spark, tables_dir))


def parse_alarm_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.parse_alarm_messages(invocation_log(spark, tables_dir))


def alarm_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.alarm_notifications(invocation_log(spark, tables_dir))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alarms.alarm_episodes(alarms.error_alarm_windows(invocation_log(spark, tables_dir)))


def concurrent_runs_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.concurrent_runs_peak(invocation_log(spark, tables_dir))


def failure_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rates.failure_rate_changes(invocation_log(spark, tables_dir))


def export_incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.export_incident_report(invocation_log(spark, tables_dir))


def export_announcement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.export_announcement_audit(invocation_log(spark, tables_dir))


# --- publishing jobs ------------------------------------------------------------------

def export_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the jobs below publish the exports made from ``tables_dir``: ``<work folder>/exports/<source>``."""
    return f"{work_dir(spark)}/exports/{_source_key(tables_dir)}"


def run_log_path(spark: SparkSession) -> str:
    """The run log table the export jobs append status rows to."""
    return f"{work_dir(spark)}/run_log"


def changed_tenant_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change-detection cycle against the fingerprints of the last one from ``tables_dir``.

    Its exports, ``<exports>/on_change``, are written by no other job, so the fingerprints always tell what they hold.
    """
    return changes.changed_tenant_exports(spark, _tables(spark, tables_dir), f"{export_root(spark, tables_dir)}/on_change",
                                          f"{work_dir(spark)}/fingerprints/{_source_key(tables_dir)}")


def payroll_change_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added or removed since the export of ``candidate_snapshot``, also written per tenant to a new folder under ``<work>/changes``."""
    return changes.payroll_change_file(spark, _tables(spark, tables_dir), read_table(spark, tables_dir, "candidate_snapshot"),
                                       run_folder(spark, "changes"))


def masked_test_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a masked copy of the recruitment tables to a new folder under ``<work>/masked``; return its candidates."""
    return masking.masked_test_store(spark, _tables(spark, tables_dir), run_folder(spark, "masked"))


def lost_export_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the exports whose lost requests no later success has made good."""
    return recovery.lost_export_recovery(spark, invocation_log(spark, tables_dir), _tables(spark, tables_dir), export_root(spark, tables_dir))


# --- streaming jobs over the invocation log ---------------------------------------------
# Each reads ``<tables_dir>/function_invocations.parquet`` as a file stream, consumes
# what is available and returns its final table.  Stream state lives under the work
# folder, keyed by the source, so a repeated call resumes instead of recounting.

# All but the clean table and the export refresh share one stream, which stores the log once;
# each of these functions brings the tables of its own job up to date with it.

LOG_FILE = "function_invocations.parquet"


def scheduled_export_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log of a new schedule after its first two runs, which follow each other without a wait."""
    refresh = schedule.ScheduledRefresh(spark, lambda: _tables(spark, tables_dir), export_root(spark, tables_dir), run_folder(spark, "schedule"))
    return refresh.run_until(2)
