"""Find secrets in every version of many files, scanning each content only once.

A *blob* is a content, named by its SHA-256.  The ledger is a folder of Parquet
files that says for each blob which rules have looked at it and what they
found.  A scan reads only blobs that the ledger does not hold or that a rule
in its present version has not seen, appends what it finds, and joins the
findings back to every path and version with that content.  A changed rule
has a new version, so old contents are looked at again with this rule alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored

FINDINGS = "array<struct<rule:string,begin:long,until:long>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A name that changes with everything that decides what the rule finds."""
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # The head line of a private key, a signed web token, and a password inside an address.
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("url", r"://[^\s/:@]{1,64}:([^\s/:@]{4,64})@"),
)


def matches(text: Column, rule: Rule) -> Column:
    """The spans of a rule in a text, as code points with an exclusive end.

    A match begins after all gaps and matches before it, so the pieces of the
    text between the matches give its place.
    """
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
    none = F.array().cast(FINDINGS)

    def placed(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        until = begin + match["whole"]
        span = F.array(F.struct(F.lit(rule.version).alias("rule"), begin.alias("begin"), until.alias("until")))
        return F.struct(F.when(match["judged"] >= rule.min_chars, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
                        until.alias("at"))

    found = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"), lengths(0).alias("whole"),
                         lengths(rule.group).alias("judged"))
    # The last gap has no match behind it.
    spans = F.aggregate(F.filter(found, lambda match: match["whole"].isNotNull()),
                        F.struct(none.alias("spans"), F.lit(0).cast("long").alias("at")), placed, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_secrets(versions: DataFrame, keys: Sequence[str], ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets in every row of ``versions``: its ``keys`` and ``secrets``, an array of (begin, rank, kind, until).

    ``keys`` name the columns that tell a file's path and version; the content
    is in ``text`` (NULL: empty).  ``secrets`` is ordered by begin, then by the
    order of ``rules`` (``rank``), and empty if nothing was found.  What the
    scan learns is appended to the folder ``ledger``; two scans at once may
    both add a blob, which changes no result.
    """
    spark = versions.sparkSession
    current = F.array(*(F.lit(rule.version) for rule in rules))
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    # One row of each content is scanned; rows that also share this number are scanned twice, to no harm.
    place = F.xxhash64(*keys).alias("place")

    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    contents = versions.select(blob, place).groupBy("blob").agg(F.min("place").alias("place"))
    missing = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = stored(contents.join(seen, "blob", "left").select("blob", "place", missing.alias("rules")).where(F.size("rules") > 0), "unseen-blobs")

    found = F.concat(*(F.when(F.array_contains("rules", rule.version), matches(F.col("text"), rule)).otherwise(F.array().cast(FINDINGS))
                       for rule in rules))
    scanned = versions.select(blob, place, text.alias("text")).join(unseen, ["blob", "place"])
    scanned.select("blob", "rules", found.alias("findings")).write.mode("append").parquet(ledger)

    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    rank = lambda finding: F.array_position(current, finding["rule"]).cast("int")
    known = lambda findings: F.filter(findings, lambda finding: rank(finding) > 0)
    secrets = F.transform(known(F.flatten(F.collect_list("findings"))), lambda finding: F.struct(
        finding["begin"].alias("begin"), rank(finding).alias("rank"), F.get(kinds, rank(finding) - 1).alias("kind"), finding["until"].alias("until")))
    findings = _read_ledger(spark, ledger).where(F.size("findings") > 0).groupBy("blob").agg(F.sort_array(F.array_distinct(secrets)).alias("secrets"))
    return versions.select(F.struct(*keys).alias("of"), blob).join(findings, "blob", "left").select(
        "of.*", F.coalesce("secrets", F.array().cast("array<struct<begin:long,rank:int,kind:string,until:long>>")).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Secrets as text: ``kind:begin:until`` with commas between them."""
    return F.array_join(F.transform(secrets, lambda each: F.concat_ws(":", each["kind"], each["begin"], each["until"])), ",")
