"""What to do about reviews and loans next: review age, lost reviews, the next sample, and the loans' history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, PLACEHOLDER_LOAN_NUMBER, ReconConfig
from loanrecon.functions.text import match_in, match_key, match_key_sql
from loanrecon.plans.diagnostics import orphan_reviews
from loanrecon.plans.portfolio import loan_review_key_sql, open_loans
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.schemas import REVIEW_COLUMNS
from loanrecon.sources.readers import LoanTables

STATE_TEXTS = ("src_type_cd", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "status_description")
STATE_COLUMNS = (
    "src_type_cd", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "lien_position", "orig_dt",
    "status_description", "orig_balance",
)


def _month_ends_until(date: str) -> str:
    """Calendar month-ends up to and including ``date``, counted from a fixed start."""
    return f"(year({date}) * 12 + month({date}) + if({date} = last_day({date}), 1, 0))"


def review_age(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each consolidated review with its loan's age in month-ends and whether the loan is still open.

    The loan is looked for in all snapshots up to the month-end. A review
    without one has no age and is not open.
    """
    day = int(cfg.date_key)
    is_open = match_in("status_description", [cfg.open_status])
    loans = (
        tables.ledger.where(F.col("date_key") <= day).where(match_in("src_type_cd", cfg.sources))
        .groupBy(match_key(loan_review_key_sql(cfg)).alias("__rk"))
        .agg(F.min("orig_dt").alias("orig_dt"), F.max(F.when(is_open, F.col("date_key"))).alias("last_open"))
    )
    end = f"to_date('{day}', 'yyyyMMdd')"
    age = f"greatest({_month_ends_until(end)} - {_month_ends_until('orig_dt')}, 0)"
    reviews = consolidate_reviews(tables, cfg).withColumn("__rk", match_key("acct_nbr"))
    return reviews.join(loans, "__rk", "left").select(
        *REVIEW_COLUMNS,
        "orig_dt",
        F.when(F.col("orig_dt").isNotNull(), F.expr(age)).cast("bigint").alias("month_ends"),
        "last_open",
        F.coalesce(F.col("last_open") == day, F.lit(False)).alias("still_open"),
    )


def recover_orphan_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reviews without an open loan, traced to the loan they mean.

    A review's key may have lost leading zeros; failing that, its loan number
    may lead to the loan. ``repaired_key`` is given only if one loan key fits.
    """
    known = lambda c: F.when(F.col(c) != PLACEHOLDER_LOAN_NUMBER, F.col(c))
    bare = lambda c: F.ltrim(known(c), F.lit("0"))
    loans = open_loans(tables.ledger, cfg).select(
        match_key(loan_review_key_sql(cfg)).alias("rk"), match_key("loan_nbr_fmt").alias("number")
    ).distinct()

    def by(key, name: str) -> DataFrame:
        found = loans.select(key.alias(name), "rk").where(F.col(name).isNotNull()).distinct()
        return found.groupBy(name).agg(F.count("rk").alias(f"{name}_n"), F.min("rk").alias(f"{name}_rk"))

    reviews = orphan_reviews(tables, cfg).withColumns(
        {"__acct": match_key("acct_nbr"), "__number": match_key("loan_nbr_fmt")}
    ).withColumns({"zeros": bare("__acct"), "number": known("__number")})
    traced = reviews.join(by(bare("rk"), "zeros"), "zeros", "left").join(by(known("number"), "number"), "number", "left")
    by_zeros = F.col("zeros_n") > 0
    candidates = F.when(by_zeros, F.col("zeros_n")).otherwise(F.coalesce("number_n", F.lit(0)))
    return traced.select(
        *REVIEW_COLUMNS,
        F.when(candidates == 1, F.when(by_zeros, F.col("zeros_rk")).otherwise(F.col("number_rk"))).alias("repaired_key"),
        F.when(by_zeros, "zeros").when(F.col("number_n") > 0, "loan number").alias("traced_by"),
        candidates.cast("bigint").alias("candidates"),
    )


def review_sample(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG, percent: int = 30) -> DataFrame:
    """The next loans to review: ``percent`` of the unreviewed ones of each source and category, rounded up.

    Loans are drawn in the order of a SHA-256 digest, so that an audit can draw
    the same sample again. Ranks come from counts by the digest's first digits:
    only loans that share these digits are sorted together.
    """
    reviewed = consolidate_reviews(tables, cfg).select(match_key("acct_nbr").alias("review_key")).distinct()
    group = ["source", "__category"]
    candidates = (
        open_loans(tables.ledger, cfg)
        .groupBy(match_key("src_type_cd").alias("source"), match_key(loan_review_key_sql(cfg)).alias("review_key"))
        .agg(F.min(match_key("balance_sheet_category")).alias("balance_sheet_category"))
        .where(F.col("review_key") != PLACEHOLDER_LOAN_NUMBER)
        .join(reviewed, "review_key", "left_anti")
        .withColumn("digest", F.sha2(F.concat_ws("|", F.lit(str(cfg.date_key)), "source", "review_key"), 256))
        # A joinable form of the category, in which NULL is a value of its own.
        .withColumn("__category", F.coalesce(F.concat(F.lit("="), "balance_sheet_category"), F.lit("")))
        .withColumn("digits", F.substring("digest", 1, 4))
    )
    whole = Window.partitionBy(*group)
    counts = (
        candidates.groupBy(*group, "digits").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("candidates", F.sum("n").over(whole))
        .withColumn("before", F.sum("n").over(whole.orderBy("digits")) - F.col("n"))
        .withColumn("drawn", F.expr(f"(candidates * {int(percent)} + 99) div 100"))
        .where("before < drawn")
    )
    place = F.row_number().over(Window.partitionBy(*group, "digits").orderBy("digest"))
    return (
        candidates.join(counts, [*group, "digits"]).withColumn("place", F.col("before") + place)
        .where("place <= drawn")
        .select("source", "review_key", "balance_sheet_category", "candidates", "drawn")
    )


def loan_history(tables: LoanTables) -> DataFrame:
    """From when to when each loan had which number, category, lien, status and balance.

    One row per state and unbroken run of snapshots that hold it. Case and
    trailing spaces make no new state, and a month without any snapshot breaks
    no run.
    """
    # One row per month-end, so this window without partitions stays small.
    snapshots = F.broadcast(
        tables.ledger.select("date_key").distinct().withColumn("nth", F.row_number().over(Window.orderBy("date_key")).cast("bigint"))
    )
    # A loan keeps its state for many month-ends, so each stored spelling is first reduced to one
    # number for every 63 snapshots, whose bits tell which of them hold it.
    held = (
        tables.ledger.join(snapshots, "date_key")
        .groupBy(*STATE_COLUMNS, F.expr("nth div 63").alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(nth % 63 as int)))").alias("bits"))
    )
    places = lambda bits: f"filter(sequence(0, 62), i -> getbit({bits}, i) = 1)"
    runs = held.selectExpr(
        *STATE_COLUMNS, "block",
        f"inline(arrays_zip({places('bits & ~shiftleft(bits, 1)')}, {places('bits & ~shiftright(bits, 1)')})) AS (first, last)",
    ).selectExpr(*STATE_COLUMNS, "block * 63 + first AS first", "block * 63 + last AS last")

    # Runs of other spellings and of the next 63 snapshots may overlap or go on.
    state = {f"__{c}": F.expr(match_key_sql(c)) if c in STATE_TEXTS else F.col(c) for c in STATE_COLUMNS}
    ordered = Window.partitionBy(*state).orderBy("first")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumns(state).withColumn("starts", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*state, "run").agg(*[F.min(c).alias(c) for c in STATE_COLUMNS], F.min("first").alias("first"), F.max("last").alias("last"))
        .join(snapshots.select(F.col("nth").alias("first"), F.col("date_key").alias("valid_from")), "first")
        .join(snapshots.select(F.col("nth").alias("last"), F.col("date_key").alias("valid_to")), "last")
        .select(*STATE_COLUMNS, "valid_from", "valid_to")
    )
