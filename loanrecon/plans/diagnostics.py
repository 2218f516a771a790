"""Checks of the close: where reviews, keys and lookups do not line up.

Every check is an aggregate or a join over the same inputs as the
reconciliation. Counts are computed per distinct loan number or review key
with map-side partial aggregation, so a placeholder loan number shared by a
large share of the ledger is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.config import (
    DEFAULT_CONFIG,
    FICO_BANDS,
    LTV_BANDS,
    PLACEHOLDER_LOAN_NUMBER,
    REVIEW_STATUS_CLASSES,
    ReconConfig,
)
from loanrecon.functions.keys import customer_key_sql, loan_key_sql, short_number_sql
from loanrecon.functions.text import match_key, match_key_sql, sql_string
from loanrecon.plans.portfolio import (
    LOOKUP_JOIN_KEY,
    distinct_loan_numbers,
    enriched_with_reviews,
    loan_review_key_sql,
    open_loans,
    reconcile,
    reviewed_loans,
)
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.plans.steps import join_reviews
from loanrecon.schemas import LEDGER_COLUMNS, REVIEW_COLUMNS
from loanrecon.sources.readers import LoanTables

LOOKUPS = ("origination", "loan_facts", "employee_loans", "collateral")
LOOKUP_KEY_COLUMN = {
    "origination": "customer_key",
    "loan_facts": "loan_key",
    "employee_loans": "customer_key",
    "collateral": "short_nbr",
}
MATCH_COUNT = {
    "origination": "origination_matches",
    "loan_facts": "facts_matches",
    "employee_loans": "employee_matches",
    "collateral": "collateral_matches",
}


def _review_keys_of_open_loans(loans: DataFrame, cfg: ReconConfig) -> DataFrame:
    return loans.selectExpr(f"{match_key_sql(loan_review_key_sql(cfg))} AS __rk").where("__rk IS NOT NULL")


def orphan_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated reviews whose account key matches no open loan of the month-end."""
    keys = _review_keys_of_open_loans(open_loans(tables.ledger, cfg), cfg).distinct()
    reviews = consolidate_reviews(tables, cfg).withColumn("__rk", match_key("acct_nbr"))
    return reviews.join(keys, "__rk", "left_anti").select(REVIEW_COLUMNS)


def review_conflicts(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review keys carrying two or more consolidated reviews, with open rows they touch."""
    reviews = consolidate_reviews(tables, cfg).select(
        match_key("acct_nbr").alias("__rk"), match_key("status").alias("__ms")
    ).where(F.col("__rk").isNotNull())
    per_status = reviews.groupBy("__rk", "__ms").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_status.groupBy("__rk").agg(
        F.sum("__n").cast("bigint").alias("reviews"), F.count(F.lit(1)).alias("statuses")
    ).where(F.col("reviews") >= 2)
    open_rows = (
        _review_keys_of_open_loans(open_loans(tables.ledger, cfg), cfg)
        .groupBy("__rk")
        .agg(F.count(F.lit(1)).alias("open_rows"))
    )
    return per_key.join(open_rows, "__rk", "left").select(
        F.col("__rk").alias("review_key"),
        "reviews",
        "statuses",
        F.coalesce("open_rows", F.lit(0)).cast("bigint").alias("open_rows"),
    )


def cross_source_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans matched by a review from another source's list."""
    j = join_reviews(tables, cfg)
    return j.where(
        F.col("review_acct_nbr").isNotNull()
        & ~match_key("src_type_cd").eqNullSafe(F.col("review_src_type_cd"))
    ).select(
        "date_key",
        "acct_nbr",
        "loan_nbr_fmt",
        F.col("src_type_cd").alias("loan_source"),
        F.col("review_src_type_cd").alias("review_source"),
        F.col("review_status").alias("review_status"),
    )


KEY_KINDS = (("customer_key", customer_key_sql), ("loan_key", loan_key_sql), ("short_number", short_number_sql))


def key_collisions(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derived keys shared by two or more distinct loan numbers of the month-end."""
    numbers = (
        open_loans(tables.ledger, cfg)
        .select("loan_nbr_fmt")
        .where(F.col("loan_nbr_fmt").isNotNull())
        .distinct()
    )
    kinds = ", ".join(
        f"struct('{k}' AS key_kind, {match_key_sql(fn('loan_nbr_fmt'))} AS derived_key)" for k, fn in KEY_KINDS
    )
    pairs = numbers.selectExpr(f"{match_key_sql('loan_nbr_fmt')} AS __mn", f"inline(array({kinds}))").distinct()
    return (
        pairs.groupBy("key_kind", "derived_key")
        .agg(F.count(F.lit(1)).alias("loan_numbers"))
        .where(F.col("loan_numbers") >= 2)
    )


def ledger_duplicates(tables: LoanTables) -> DataFrame:
    """Ledger rows stored more than once (all columns equal, NULL equal to NULL).

    Nearly all rows stand alone, so rows are counted by a short hash first: a
    task then holds a few bytes for each row. Only rows whose hash repeats are
    compared in full.
    """
    rows = tables.ledger.withColumn("__hash", F.xxhash64(*LEDGER_COLUMNS))
    repeated = rows.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where("__rows >= 2").select("__hash")
    return (
        rows.join(repeated, "__hash", "left_semi")
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def ledger_restatements(tables: LoanTables) -> DataFrame:
    """Accounts with two or more different rows in one month-end.

    Distinct rows are counted first with a map-side partial aggregate, so a
    row loaded many times collapses before it is shuffled; the per-account
    step then aggregates those counts.
    """
    versions = tables.ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy("date_key", "acct_nbr")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("__copies").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def lookup_match_counts(loans: DataFrame, tables: LoanTables) -> DataFrame:
    """Per distinct loan number: how many rows of each lookup match it."""
    numbers = distinct_loan_numbers(loans)
    for name in LOOKUPS:
        key = LOOKUP_JOIN_KEY[name]
        counts = (
            tables.table(name)
            .select(match_key(LOOKUP_KEY_COLUMN[name]).alias(key))
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(MATCH_COUNT[name]))
        )
        numbers = numbers.join(counts, key, "left")
    return numbers.select(
        "loan_nbr_fmt", *[F.coalesce(MATCH_COUNT[n], F.lit(0)).alias(MATCH_COUNT[n]) for n in LOOKUPS]
    )


def review_match_counts(reviews: DataFrame) -> DataFrame:
    """Per review key (match form of the account): number of consolidated reviews."""
    return (
        reviews.select(match_key("acct_nbr").alias("__rk"))
        .where(F.col("__rk").isNotNull())
        .groupBy("__rk")
        .agg(F.count(F.lit(1)).alias("review_matches"))
    )


def lookup_fanout(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans yielding more than one reconciled row, with the match count per lookup."""
    loans = open_loans(tables.ledger, cfg)
    groups = loans.groupBy("src_type_cd", "acct_nbr", "loan_nbr_fmt").agg(
        F.count(F.lit(1)).alias("ledger_rows")
    ).selectExpr("*", f"{match_key_sql(loan_review_key_sql(cfg))} AS __rk")
    counts = lookup_match_counts(loans, tables)
    reviews = review_match_counts(consolidate_reviews(tables, cfg))
    # Loans not yet boarded share one review key. Dealt out by another key first, the
    # reviews are shuffled for the join itself, and only such joins are split when skewed.
    reviews = reviews.repartition("__rk", "review_matches")
    j = groups.join(counts, "loan_nbr_fmt", "left").join(reviews, "__rk", "left")
    count_cols = [MATCH_COUNT[n] for n in ("origination", "loan_facts", "employee_loans", "collateral")]
    count_cols.append("review_matches")
    filled = j.select(
        "src_type_cd", "acct_nbr", "loan_nbr_fmt", "ledger_rows",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in count_cols],
    )
    result = F.col("ledger_rows")
    for c in count_cols:
        result = result * F.greatest(F.col(c), F.lit(1))
    return filled.withColumn("result_rows", result.cast("bigint")).where(F.col("result_rows") > 1)


def lookup_coverage(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per source and lookup: open rows, rows with a match, rows with a NULL key."""
    loans = open_loans(tables.ledger, cfg)
    counts = lookup_match_counts(loans, tables)
    reviews = review_match_counts(consolidate_reviews(tables, cfg))
    rows = (
        loans.select(
            match_key("src_type_cd").alias("source"),
            "loan_nbr_fmt",
            F.expr(f"{match_key_sql(loan_review_key_sql(cfg))} AS __rk"),
        )
        .groupBy("source", "loan_nbr_fmt", "__rk")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .join(counts, "loan_nbr_fmt", "left")
        .join(reviews, "__rk", "left")
    )
    lookups = {
        "origination": ("origination_matches", F.col("loan_nbr_fmt")),
        "loan_facts": ("facts_matches", F.col("loan_nbr_fmt")),
        "employee_loans": ("employee_matches", F.col("loan_nbr_fmt")),
        "collateral": ("collateral_matches", F.col("loan_nbr_fmt")),
        "reviews": ("review_matches", F.col("__rk")),
    }
    per_lookup = F.array(
        *[
            F.struct(
                F.lit(name).alias("lookup"),
                (F.coalesce(F.col(cnt), F.lit(0)) > 0).cast("int").alias("__hit"),
                key.isNull().cast("int").alias("__null"),
            )
            for name, (cnt, key) in lookups.items()
        ]
    )
    stats = (
        rows.select("source", "__rows", F.inline(per_lookup))
        .groupBy("source", "lookup")
        .agg(
            F.sum("__rows").alias("open_rows"),
            F.sum(F.col("__hit") * F.col("__rows")).cast("bigint").alias("matched_rows"),
            F.sum(F.col("__null") * F.col("__rows")).cast("bigint").alias("null_key_rows"),
        )
    )
    grid = tables.spark.createDataFrame(
        [(s, name) for s in cfg.sources for name in lookups], "source string, lookup string"
    )
    return grid.join(stats, ["source", "lookup"], "left").select(
        "source",
        "lookup",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("open_rows", "matched_rows", "null_key_rows")],
    )


def attribute_gaps(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reconciled rows still missing current FICO, original FICO or original LTV."""
    p = reconcile(tables, cfg)
    return p.where(F.col("fico_curr").isNull() | F.col("orig_fico").isNull() | F.col("orig_ltv").isNull())


ATTRIBUTES = (("fico_curr", "review_fico_curr"), ("orig_fico", "review_orig_fico"), ("orig_ltv", "review_orig_ltv"))


def review_discrepancies(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reviewed rows whose system value differs from the matching review, one row per attribute."""
    rows = enriched_with_reviews(tables, cfg).where(F.col("included") == F.lit("Y"))
    exact = "decimal(9,4)"
    pairs = F.array(
        *[
            F.struct(
                F.lit(attr).alias("attribute"),
                F.col(attr).cast(exact).alias("system_value"),
                F.col(rev).cast(exact).alias("review_value"),
            )
            for attr, rev in ATTRIBUTES
        ]
    )
    return (
        rows.select("date_key", "src_type_cd", "acct_nbr", "loan_nbr_fmt", "check_status", F.inline(pairs))
        .where(
            F.col("system_value").isNotNull()
            & F.col("review_value").isNotNull()
            & (F.col("system_value") != F.col("review_value"))
        )
    )


def report_summary(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, accounts, open loans and gap rows of each source report."""
    reviewed = reviewed_loans(reconcile(tables, cfg)).withColumn("report", match_key("src_type_cd"))
    gap = (F.col("fico_curr").isNull() | F.col("orig_fico").isNull() | F.col("orig_ltv").isNull()).cast("int")
    per_account = reviewed.groupBy("report", "acct_nbr").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum(gap).alias("__gaps")
    )
    stats = per_account.groupBy("report").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count("acct_nbr").alias("accounts"),
        F.sum("__gaps").cast("bigint").alias("gaps"),
    )
    opened = (
        open_loans(tables.ledger, cfg)
        .select(match_key("src_type_cd").alias("report"))
        .groupBy("report")
        .agg(F.count(F.lit(1)).alias("open_loans"))
    )
    grid = tables.spark.createDataFrame([(s,) for s in cfg.sources], "report string")
    return grid.join(stats, "report", "left").join(opened, "report", "left").select(
        "report",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "accounts", "open_loans", "gaps")],
    )


__all__ = [
    "orphan_reviews",
    "review_conflicts",
    "cross_source_reviews",
    "key_collisions",
    "ledger_duplicates",
    "ledger_restatements",
    "lookup_match_counts",
    "lookup_fanout",
    "lookup_coverage",
    "attribute_gaps",
    "review_discrepancies",
    "report_summary",
    "placeholder_loans",
    "review_status_classes",
    "review_coverage_by_category",
    "attribute_changes",
    "credit_profile",
]


def placeholder_loans(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans on the placeholder loan number, per month-end and source.

    Such loans are not yet boarded onto a loan system, so no lookup can
    know them; the count and balance per month-end show what is left to
    board before a close. A balance counts once for an account, however often
    its row was loaded; a restated balance counts beside the one it restates.
    """
    loans = open_loans(tables.ledger, cfg, all_dates=True).where(
        f"{match_key_sql('loan_nbr_fmt')} = '{PLACEHOLDER_LOAN_NUMBER}'"
    )
    source = match_key("src_type_cd").alias("source")
    per_balance = loans.groupBy("date_key", source, "acct_nbr", "orig_balance").agg(F.count(F.lit(1)).alias("__rows"))
    per_account = per_balance.groupBy("date_key", "source", "acct_nbr").agg(
        F.sum("__rows").alias("__rows"), F.sum("orig_balance").alias("__balance")
    )
    return per_account.groupBy("date_key", "source").agg(
        F.sum("__rows").cast("bigint").alias("placeholder_rows"),
        F.count("acct_nbr").alias("accounts"),
        F.sum("__balance").alias("balance"),
    )


def review_status_class_sql(status: str) -> str:
    """SQL CASE giving the class of a review status (see ``REVIEW_STATUS_CLASSES``)."""
    branches = " ".join(
        f"WHEN {match_key_sql(status)} IN ({', '.join(sql_string(v) for v in values)}) THEN '{name}'"
        for name, values in REVIEW_STATUS_CLASSES.items()
    )
    return f"CASE WHEN {status} IS NULL OR trim({status}) = '' THEN 'missing' {branches} ELSE 'other' END"


def review_status_classes(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated reviews per list and status class, with the spellings seen."""
    classed = consolidate_reviews(tables, cfg).selectExpr(
        "src_type_cd AS list", f"{review_status_class_sql('status')} AS status_class", "status"
    )
    per_spelling = classed.groupBy("list", "status_class", "status").agg(F.count(F.lit(1)).alias("__n"))
    return per_spelling.groupBy("list", "status_class").agg(
        F.sum("__n").cast("bigint").alias("reviews"),
        F.count("status").alias("spellings"),
    )


def review_coverage_by_category(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans per source and category, and how many of them a review matched."""
    reviews = review_match_counts(consolidate_reviews(tables, cfg))
    loans = open_loans(tables.ledger, cfg).selectExpr(
        f"{match_key_sql('src_type_cd')} AS source",
        f"{match_key_sql('balance_sheet_category')} AS category",
        f"{match_key_sql(loan_review_key_sql(cfg))} AS __rk",
    ).groupBy("source", "category", "__rk").agg(F.count(F.lit(1)).alias("__rows"))
    flagged = loans.join(reviews, "__rk", "left").selectExpr(
        "source", "category", "__rows", "if(review_matches > 0, __rows, 0) AS __hit"
    )
    return flagged.groupBy("source", "category").agg(
        F.sum("__rows").alias("open_rows"), F.sum("__hit").cast("bigint").alias("reviewed_rows")
    )


def attribute_changes(
    tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG, portfolio: DataFrame | None = None
) -> DataFrame:
    """Accounts whose reconciled original FICO or LTV differs between month-ends.

    Original attributes of an originated loan should not move; a change
    points at restated lookups, key collisions or a review that overrode a
    value in one month only. An account with several lookup rows has several
    values in every month-end; it is reported only if the set of its values
    changes. Month-ends without any value are passed over. ``portfolio`` is the reconciled portfolio of
    every month-end (computed when not given).
    """
    if portfolio is None:
        portfolio = reconcile(tables, cfg, all_dates=True)
    keyed = portfolio.selectExpr(
        f"{match_key_sql('src_type_cd')} AS source", "acct_nbr", "date_key", "orig_fico", "orig_ltv"
    ).repartition("source", "acct_nbr")  # both steps below group within an account
    values = lambda column: F.nullif(F.array_sort(F.collect_set(column)).cast("string"), F.lit("[]"))
    per_date = keyed.groupBy("source", "acct_nbr", "date_key").agg(
        values("orig_fico").alias("orig_fico"), values("orig_ltv").alias("orig_ltv")
    )
    per_account = per_date.groupBy("source", "acct_nbr").agg(
        F.count("date_key").alias("month_ends"),
        F.size(F.collect_set("orig_fico")).cast("bigint").alias("fico_values"),
        F.size(F.collect_set("orig_ltv")).cast("bigint").alias("ltv_values"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    return per_account.where("fico_values > 1 OR ltv_values > 1")


def ltv_band_sql(ltv: str) -> str:
    """SQL CASE giving the LTV band of a value (see ``LTV_BANDS``); NULL is 'missing'."""
    branches = " ".join(f"WHEN {ltv} <= {bound} THEN '{label}'" for bound, label in LTV_BANDS if bound is not None)
    return f"CASE WHEN {ltv} IS NULL THEN 'missing' {branches} ELSE '{LTV_BANDS[-1][1]}' END"


def fico_band_sql(fico: str) -> str:
    """SQL CASE giving the FICO band of a score (see ``FICO_BANDS``); NULL is 'missing'."""
    branches = " ".join(f"WHEN {fico} >= {bound} THEN '{label}'" for bound, label in FICO_BANDS if bound is not None)
    return f"CASE WHEN {fico} IS NULL THEN 'missing' {branches} ELSE '{FICO_BANDS[-1][1]}' END"


def credit_profile(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reconciled portfolio rows per source, original LTV band and original FICO band.

    The distribution the reconciled attributes feed into; the 'missing'
    bands show what the backfill could not fill.
    """
    banded = reconcile(tables, cfg).selectExpr(
        f"{match_key_sql('src_type_cd')} AS source",
        f"{ltv_band_sql('orig_ltv')} AS ltv_band",
        f"{fico_band_sql('orig_fico')} AS fico_band",
        "acct_nbr",
        "CAST(included = 'Y' AS INT) AS __reviewed",
    )
    per_account = banded.groupBy("source", "ltv_band", "fico_band", "acct_nbr").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("__reviewed").alias("__reviewed")
    )
    return per_account.groupBy("source", "ltv_band", "fico_band").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count("acct_nbr").alias("accounts"),
        F.sum("__reviewed").cast("bigint").alias("reviewed_rows"),
    )


def month_index_sql(date_key: str) -> str:
    """SQL for the calendar month number (year * 12 + month) of a yyyymmdd key."""
    return f"(({date_key} DIV 10000) * 12 + ({date_key} DIV 100) % 100)"


def snapshot_pairs(ledger: DataFrame) -> DataFrame:
    """Each month-end snapshot of the ledger with the snapshot of the month before (NULL if none).

    Built from the distinct snapshot dates, a table with one row per
    month-end; the join is an equi-join on the month number.
    """
    snapshots = ledger.select("date_key").distinct()
    before = snapshots.selectExpr("date_key AS previous_date_key")
    cond = F.expr(f"{month_index_sql('previous_date_key')} = {month_index_sql('date_key')} - 1")
    return snapshots.join(before, cond, "left")


def month_end_movement(
    tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG, portfolio: DataFrame | None = None
) -> DataFrame:
    """Accounts entering and leaving the reviewed population between consecutive month-ends.

    Per source and month-end: accounts with a reviewed row (``included =
    'Y'``), how many of them were not reviewed at the snapshot of the month
    before (``entered``; at the first snapshot, or after a missing month,
    every reviewed account has entered), how many were reviewed at both
    (``stayed``), and how many were reviewed the month before but not now
    (``exited``), of which ``exited_still_open`` are still open loans, so the
    review sample lost them rather than the books. ``portfolio`` is the
    reconciled portfolio of every month-end (computed when not given).

    Each reviewed account is emitted twice, at its month-end and carried to
    the next one; both copies and the open accounts are reduced per
    (source, account, month-end) with partial aggregates, so the movement
    costs two aggregations over the reviewed rows and no per-account window.
    """
    if portfolio is None:
        portfolio = reconcile(tables, cfg, all_dates=True)
    source = f"{match_key_sql('src_type_cd')} AS source"
    reviewed = portfolio.where("included = 'Y'").selectExpr(source, "acct_nbr", "date_key").distinct()
    pairs = snapshot_pairs(tables.ledger)
    following = pairs.where("previous_date_key IS NOT NULL").selectExpr(
        "previous_date_key AS __from", "date_key AS __to"
    )
    now = reviewed.selectExpr("*", "1 AS __now", "0 AS __before", "0 AS __open")
    carried = reviewed.join(following, F.col("date_key") == F.col("__from")).selectExpr(
        "source", "acct_nbr", "__to AS date_key", "0 AS __now", "1 AS __before", "0 AS __open"
    )
    still_open = open_loans(tables.ledger, cfg, all_dates=True).selectExpr(
        source, "acct_nbr", "date_key", "0 AS __now", "0 AS __before", "1 AS __open"
    )
    flags = (
        now.unionByName(carried)
        .unionByName(still_open)
        .groupBy("source", "acct_nbr", "date_key")
        .agg(*[F.max(c).alias(c) for c in ("__now", "__before", "__open")])
        .where("__now = 1 OR __before = 1")
    )

    def count_where(cond: str) -> Column:
        return F.count(F.when(F.expr(cond), F.lit(1)))

    counts = flags.groupBy("source", "date_key").agg(
        count_where("__now = 1").alias("reviewed_accounts"),
        count_where("__now = 1 AND __before = 0").alias("entered"),
        count_where("__now = 1 AND __before = 1").alias("stayed"),
        count_where("__now = 0 AND __before = 1").alias("exited"),
        count_where("__now = 0 AND __before = 1 AND __open = 1").alias("exited_still_open"),
    )
    return counts.join(pairs, "date_key", "left").select(
        "source",
        "date_key",
        "previous_date_key",
        "reviewed_accounts",
        "entered",
        "stayed",
        "exited",
        "exited_still_open",
    )
