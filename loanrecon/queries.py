"""Named queries: one function of ``(spark, tables_dir)`` per query.

``tables_dir`` is a folder holding the inputs as ``<name>.parquet``. Each
function reads what it needs with the declared schemas and returns a lazy
DataFrame of the default month-end (2017-12-31). Jobs that store results
write them under a fresh folder inside the session's ``spark.checkpoint.dir``
and return what they stored.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loanrecon.config import DEFAULT_CONFIG, REAL_ESTATE_CATEGORIES
from loanrecon.plans import diagnostics as dg
from loanrecon.plans import drift
from loanrecon.plans import follow_up as fu
from loanrecon.plans import jobs
from loanrecon.plans import outcomes
from loanrecon.plans import portfolio as pf
from loanrecon.plans import reviews as rv
from loanrecon.plans import scans
from loanrecon.plans import shared_keys
from loanrecon.plans import slips
from loanrecon.plans import steps
from loanrecon.sources.readers import load_tables
from loanrecon.sources.store import new_run_folder

CFG = DEFAULT_CONFIG


# --- inputs ---------------------------------------------------------------

def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.scan_ledger(load_tables(spark, tables_dir), CFG)


def scan_review_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.scan_review_lists(load_tables(spark, tables_dir), CFG)


def scan_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.scan_lookups(load_tables(spark, tables_dir))


# --- keys and text --------------------------------------------------------

def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.match_key_values(load_tables(spark, tables_dir))


def customer_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.derived_keys(load_tables(spark, tables_dir), "customer_key")


def loan_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.derived_keys(load_tables(spark, tables_dir), "loan_key")


def short_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.derived_keys(load_tables(spark, tables_dir), "short_number")


def review_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.review_keys(load_tables(spark, tables_dir), CFG)


# --- reviews --------------------------------------------------------------

def conform_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.conform_reviews(load_tables(spark, tables_dir), CFG)


def union_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.union_reviews(load_tables(spark, tables_dir), CFG)


def consolidate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.consolidate_reviews(load_tables(spark, tables_dir), CFG)


def review_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_donors(rv.consolidate_reviews(load_tables(spark, tables_dir), CFG))


# --- single steps -----------------------------------------------------------

def open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.open_loans(load_tables(spark, tables_dir).ledger, CFG)


def commercial_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.commercial_flag(load_tables(spark, tables_dir), CFG)


def join_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.join_origination(load_tables(spark, tables_dir), CFG)


def join_loan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.join_loan_facts(load_tables(spark, tables_dir), CFG)


def join_employee_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.join_employee_loans(load_tables(spark, tables_dir), CFG)


def join_collateral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.join_collateral(load_tables(spark, tables_dir), CFG)


def join_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.join_reviews(load_tables(spark, tables_dir), CFG)


def review_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.review_flags(load_tables(spark, tables_dir), CFG)


def resolve_orig_fico(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.resolve_orig_fico_rows(load_tables(spark, tables_dir), CFG)


def resolve_orig_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return steps.resolve_orig_ltv_rows(load_tables(spark, tables_dir), CFG)


# --- portfolio and reports ------------------------------------------------

def portfolio_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.enrich_portfolio(load_tables(spark, tables_dir), CFG)


def portfolio_reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reconcile(load_tables(spark, tables_dir), CFG)


def reviewed_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reviewed_loans(pf.reconcile(load_tables(spark, tables_dir), CFG))


def report_afs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reviewed_loans(pf.reconcile(load_tables(spark, tables_dir), CFG), "AFS")


def report_ml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reviewed_loans(pf.reconcile(load_tables(spark, tables_dir), CFG), "ML")


def report_il(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reviewed_loans(pf.reconcile(load_tables(spark, tables_dir), CFG), "IL")


def with_orig_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reconcile(load_tables(spark, tables_dir), replace(CFG, with_orig_balance=True))


def category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reconcile(load_tables(spark, tables_dir), replace(CFG, only_categories=REAL_ESTATE_CATEGORIES))


def unmatched_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.reconcile(load_tables(spark, tables_dir), replace(CFG, unmatched_status="NA"))


def order_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.order_portfolio(load_tables(spark, tables_dir), CFG)


# --- checks of the close --------------------------------------------------

def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.orphan_reviews(load_tables(spark, tables_dir), CFG)


def review_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.review_conflicts(load_tables(spark, tables_dir), CFG)


def cross_source_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.cross_source_reviews(load_tables(spark, tables_dir), CFG)


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.key_collisions(load_tables(spark, tables_dir), CFG)


def lookup_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.lookup_fanout(load_tables(spark, tables_dir), CFG)


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.ledger_duplicates(load_tables(spark, tables_dir))


def ledger_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.ledger_restatements(load_tables(spark, tables_dir))


def attribute_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.attribute_gaps(load_tables(spark, tables_dir), CFG)


def review_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.review_discrepancies(load_tables(spark, tables_dir), CFG)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.report_summary(load_tables(spark, tables_dir), CFG)


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.lookup_coverage(load_tables(spark, tables_dir), CFG)


# --- jobs that store results ----------------------------------------------

def month_end_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_folder(spark, "month_end_reconciliation")
    return jobs.month_end_reconciliation(load_tables(spark, tables_dir), store, CFG)


def split_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.split_reports(load_tables(spark, tables_dir), new_run_folder(spark, "split_reports"), CFG)


def rerun_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.rerun_overwrite(load_tables(spark, tables_dir), new_run_folder(spark, "rerun_overwrite"), CFG)


def materialize_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_folder(spark, "materialize_roundtrip")
    return jobs.materialize_roundtrip(load_tables(spark, tables_dir), store, CFG)


def backfill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_folder(spark, "backfill_nulls")
    return jobs.backfill_stored_portfolio(load_tables(spark, tables_dir), store, CFG)


def merge_review_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_folder(spark, "merge_review_backfill")
    return jobs.merge_review_backfill(load_tables(spark, tables_dir), store, CFG)


def reconcile_all_month_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_run_folder(spark, "reconcile_all_month_ends")
    return jobs.reconcile_all_month_ends(load_tables(spark, tables_dir), store, CFG)


# --- streams ----------------------------------------------------------------

def review_stream_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loanrecon.streaming.reviews import review_stream_consolidation as run

    return run(spark, tables_dir)


def review_stream_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loanrecon.streaming.reviews import review_stream_reconciliation as run

    return run(spark, tables_dir)


# --- further checks of the close ----------------------------------------------

def placeholder_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.placeholder_loans(load_tables(spark, tables_dir), CFG)


def review_status_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.review_status_classes(load_tables(spark, tables_dir), CFG)


def review_coverage_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.review_coverage_by_category(load_tables(spark, tables_dir), CFG)


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.attribute_changes(load_tables(spark, tables_dir), CFG)


def month_end_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.month_end_movement(load_tables(spark, tables_dir), CFG)


def credit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dg.credit_profile(load_tables(spark, tables_dir), CFG)


# --- follow-up of reviews and loans ---------------------------------------

def review_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fu.review_age(load_tables(spark, tables_dir), CFG)


def recover_orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fu.recover_orphan_reviews(load_tables(spark, tables_dir), CFG)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fu.review_sample(load_tables(spark, tables_dir), CFG)


def loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fu.loan_history(load_tables(spark, tables_dir))


def mistyped_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slips.mistyped_reviews(load_tables(spark, tables_dir), CFG)


# --- how loans end ------------------------------------------------------------

def credit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.credit_outcomes(load_tables(spark, tables_dir), CFG)


def loss_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.loss_curves(load_tables(spark, tables_dir), CFG)


# --- watching inputs ------------------------------------------------------------

def attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.attribute_drift(load_tables(spark, tables_dir), new_run_folder(spark, "attribute_drift"), CFG)


def shared_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_keys.shared_key_groups(load_tables(spark, tables_dir), CFG)
