"""Text comparison form.

The source systems' text compares equal regardless of case and of trailing
spaces, so every join key and every text predicate goes through
``match_key`` on both sides. Stored spellings are never changed in outputs.

Functions in this package take SQL expressions as strings (a column name
is the simplest one) and return Columns parsed once on the JVM side; the
``*_sql`` variants return the expression text for composing larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expr(sql: str | Column) -> Column:
    return sql if isinstance(sql, Column) else F.expr(sql)


def match_key_sql(e: str) -> str:
    return f"upper(rtrim({e}))"


def match_key(e: str) -> Column:
    """Trailing spaces removed, then upper-cased; leading and inner spaces kept.

    NULL stays NULL, so a NULL key never matches anything.
    """
    return F.expr(match_key_sql(e))


def match_in_sql(e: str, values) -> str:
    listed = ", ".join(sql_string(v.rstrip(" ").upper()) for v in values)
    return f"{match_key_sql(e)} IN ({listed})"


def match_in(e: str, values) -> Column:
    """``e`` is one of ``values`` under the match form (NULL for NULL input)."""
    return F.expr(match_in_sql(e, values))
