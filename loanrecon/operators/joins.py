"""Left joins on keys derived from the left side."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanrecon.functions.text import match_key_sql


def keyed_left_join(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    columns: Mapping[str, str],
    key_name: str = "__join_key",
) -> DataFrame:
    """Left outer equi-join comparing the match forms of two key expressions.

    ``left_key`` and ``right_key`` are SQL expressions over each side.
    ``columns`` maps output names to right-side columns (prefixing them keeps
    names apart; keeping the right key shows whether a row matched). Every
    left row appears once per matching right row, or once with NULLs when
    nothing matches; a NULL key matches nothing. Neither side is deduplicated.

    The key is one projected column on each side, so Catalyst plans a plain
    equi-join: a broadcast hash join when the right side's size is known to be
    under ``spark.sql.autoBroadcastJoinThreshold``, otherwise a sort-merge
    join whose skewed partitions AQE splits at run time.
    """
    r = right.selectExpr(
        f"{match_key_sql(right_key)} AS {key_name}",
        *[f"{src} AS {dst}" for dst, src in columns.items()],
    ).where(f"{key_name} IS NOT NULL")
    l = left.selectExpr("*", f"{match_key_sql(left_key)} AS {key_name}")
    return l.join(r, key_name, "left").drop(key_name)
