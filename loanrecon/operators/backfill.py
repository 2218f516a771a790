"""Filling missing values from a donor table without multiplying rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.functions.text import match_key_sql


def first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    key_name: str = "key",
) -> DataFrame:
    """One row per non-NULL ``key`` (a SQL expression): the row first by ``order_by``.

    Ordering is ascending with NULLs last on each column in turn. It is
    computed as ``min`` of a struct led by null flags, an aggregate with a
    map-side partial step, so a key held by a third of all rows is reduced
    before the shuffle instead of being sorted in one task.
    """
    parts = []
    for c in order_by:
        parts += [f"{c} IS NULL AS __null_{c}", f"{c} AS __v_{c}"]
    parts += [f"{c} AS __v_{c}" for c in columns if c not in order_by]
    best = f"min(struct({', '.join(parts)})) AS __best"
    out = (
        df.selectExpr(f"{key} AS {key_name}", *dict.fromkeys([*order_by, *columns]))
        .where(f"{key_name} IS NOT NULL")
        .groupBy(key_name)
        .agg(F.expr(best))
    )
    return out.selectExpr(key_name, *[f"__best.__v_{c} AS {c}" for c in columns])


def backfill_nulls(
    target: DataFrame,
    target_key: str,
    donors: DataFrame,
    donor_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Fill NULLs of ``target`` from the donor row with the same key.

    ``target_key`` is a SQL expression over ``target``; ``donors`` must hold
    at most one row per ``donor_key`` (see ``first_per_key``), so the row
    count of ``target`` is kept. ``columns`` maps each target column to the
    donor column that fills it; non-NULL target values never change, and
    filled values take the target column's type. Idempotent: applying it to
    its own output changes nothing. Keys compare in match form.
    """
    k = "__backfill_key"
    d = donors.selectExpr(
        f"{match_key_sql(donor_key)} AS {k}",
        *[f"{src} AS __donor_{dst}" for dst, src in columns.items()],
    )
    joined = target.selectExpr("*", f"{match_key_sql(target_key)} AS {k}").join(d, k, "left")
    types = dict(target.dtypes)
    filled = [
        f"coalesce(`{c}`, CAST(__donor_{c} AS {types[c]})) AS `{c}`" if c in columns else f"`{c}`"
        for c in target.columns
    ]
    return joined.selectExpr(*filled)
