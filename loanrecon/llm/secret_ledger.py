"""Secret scans over all versions of all files, each text scanned once per rule version.

Every version is addressed by the SHA-256 of its text. A ledger, a Parquet
folder, keeps which blobs were scanned under which rule versions and what was
found. A scan reads only the texts of blobs that lack some current rule, adds
their findings to the ledger and joins the findings back to every path that
holds the blob. A new version of one rule rescans for that rule only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut
from loanrecon.sources.store import path_exists

LEDGER = "blob string, rules array<string>, found array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if their ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that known texts are scanned again. One of ``needles``,
    in lower case, stands in every match; texts without any are not searched.
    """

    name: str
    pattern: str
    needles: tuple[str, ...] = ()
    least: int = 1
    group: int = 0
    flags: int = re.ASCII
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    def spans(self, text: str, lowered: str) -> list[tuple[int, int]]:
        """Leftmost matches that do not overlap; those with too few characters still take their place."""
        if self.needles and not any(n in lowered for n in self.needles):
            return []
        return [m.span() for m in self.compiled.finditer(text) if len(m[self.group]) >= self.least]


BASE_RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ("passw", "secret", "token", "api"), 12, 2, re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Formats that their issuers publish: private keys, tokens with a fixed start, signed web tokens, logins inside URLs.
RULES = BASE_RULES + (
    Rule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", ("private key-----",)),
    Rule("prefixed", r"\b(gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})", ("gh", "xox", "aiza")),
    Rule("web-token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", ("eyj",)),
    Rule("url-login", r"://[^\s/:@]+:[^\s/:@]+@", ("://",)),
)


def scan_versions(versions: DataFrame, ledger: str, key: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(<key>, blob, found)`` for every row of ``versions``, which has the columns ``key`` and ``text``.

    ``found`` holds ``(start, end, rule)`` in code points, ordered by start, then by the rules' order. A
    null text counts as empty. Rows with a null or repeated key are all kept, and other columns are
    ignored. ``ledger`` is the ledger's folder, made by the first scan; a scan that stops part way
    leaves it as it was.
    """
    spark = versions.sparkSession
    blob = F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")
    stored = cut(versions.select(F.col(key).alias("path"), blob))
    wanted = F.array(*(F.lit(r.key) for r in rules))
    unseen = stored.groupBy("blob").agg(F.min("path").alias("at")).withColumn("rules", wanted)
    if path_exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger)
        seen = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        left = F.array_except("rules", F.coalesce("seen", F.array().cast("array<string>")))
        unseen = unseen.join(seen, "blob", "left").select("blob", "at", left.alias("rules")).where(F.size("rules") > 0)
    # One row of each blob is read. The path is part of the key, so many copies of a text are no hot key.
    unseen = cut(unseen)
    texts = versions.select(F.col(key).alias("path"), blob, F.coalesce("text", F.lit("")).alias("text"))
    read = texts.join(unseen.withColumnRenamed("blob", "new"), F.expr("blob = new and path <=> at"))
    scanned = read.select("blob", "rules", _found("text", "rules", rules).alias("found")).dropDuplicates(["blob"])
    scanned.write.mode("append").parquet(ledger)

    current = F.filter("found", lambda f: F.array_contains(wanted, f["rule"]))
    hits = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode(current).alias("f")).distinct()
    ordered = hits.groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("f.start", F.array_position(wanted, F.col("f.rule")).alias("nth"), "f.end"))).alias("hits")
    )
    names = F.array(*(F.lit(r.name) for r in rules))
    found = F.transform("hits", lambda h: F.struct(h["start"], h["end"], F.element_at(names, h["nth"].cast("int")).alias("rule")))
    none = F.array().cast("array<struct<start: int, end: int, rule: string>>")
    return stored.join(ordered, "blob", "left").select(F.col("path").alias(key), "blob", F.coalesce(found, none).alias("found"))


def _found(text: str, wanted: str, rules: tuple[Rule, ...]) -> Column:
    """Findings of the rules whose keys ``wanted`` names."""
    kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<rule: string, start: int, end: int>>")
    def found(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for one, asked in zip(texts, keys):
            content, asked = one.as_py(), asked.as_py()
            lowered = content.lower()
            rows.append([(r.key, *span) for r in rules if r.key in asked for span in r.spans(content, lowered)])
        return pa.array([[dict(zip(("rule", "start", "end"), f)) for f in row] for row in rows], kind)

    return found(text, wanted)
