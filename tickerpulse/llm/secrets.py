"""Secret scans over a ledger of file contents.

Every version of every path is addressed by the hash of its content (a blob).
The ledger records which rule versions have scanned which blob and what they
found, so a scan reads only pairs of blob and rule version that it has not
seen.  Findings are joined back to every path that holds the blob.  All steps
are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.quality import bound
from tickerpulse.llm.store import documents
from tickerpulse.session import new_state_dir
from tickerpulse.storage import list_dirs, path_exists

SPAN = "struct<start:bigint,rank:int,stop:bigint,kind:string,version:int>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern``.  A match counts when its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """The spans of a rule in a text, in code points.

    Splitting a text at the pattern gives what lies between the matches, so
    the lengths of both lists add up to the positions."""

    def located(matches: Column, groups: Column, between: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

        def add(state: Column, i: Column) -> Column:
            first = state["at"] + F.length(F.get(between, i))
            stop = first + F.length(F.get(matches, i))
            span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                            F.lit(rule.kind).alias("kind"),
                            F.lit(rule.version).alias("version"))
            found = F.when(F.length(F.get(groups, i)) >= rule.least, F.concat(state["found"], F.array(span)))
            return F.struct(stop.alias("at"), F.coalesce(found, state["found"]).alias("found"))

        return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, add, lambda state: state["found"])

    pattern = F.lit(rule.pattern)
    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0,
        bound(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda groups: bound(
            F.split(text, rule.pattern, -1), lambda between: located(matches, groups, between))),
    ).otherwise(F.array().cast(f"array<{SPAN}>")))


class Ledger:
    """Scanned blobs in one folder; each scan adds a table of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame | None:
        """All finished scans; one that was stopped midway has no success mark and is left out."""
        done = [f"{self.path}/{d}" for d in list_dirs(self.spark, self.path) if path_exists(self.spark, f"{self.path}/{d}/_SUCCESS")]
        return self.spark.read.schema(LEDGER).parquet(*done) if done else None

    def add(self, scanned: DataFrame) -> None:
        scanned.write.parquet(f"{self.path}/scan-{uuid4().hex}")


def blob_of(text: Column) -> Column:
    """The address of a content.  Null contents count as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def may_hold(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether any rule's pattern occurs in a text.  Null texts hold none."""
    found = F.lit(False)
    for rule in rules:
        found = found | F.coalesce(text.rlike(rule.pattern), F.lit(False))
    return found


def scan(versions: DataFrame, ledger: Ledger, rules: Sequence[Rule] = RULES, path: str = "path", text: str = "text") -> DataFrame:
    """``path, blob, spans`` for every row of ``versions``.

    Null contents count as empty.  Repeated rows and equal contents are
    scanned once and reported for each row; other columns are ignored.  Only
    texts in which a pattern occurs are moved to remove equal ones."""
    content = F.when(may_hold(F.col(text), rules), F.col(text))
    addressed = versions.select(F.col(path).alias("path"), blob_of(F.col(text)).alias("blob"), content.alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = addressed.groupBy("blob").agg(F.first("text").alias("text"))
    seen = ledger.read()
    if seen is None:
        unseen = blobs.withColumn("rules", keys)
    else:
        known = seen.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("known"))
        unseen = blobs.join(known, "blob", "left").withColumn(
            "rules", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>")))
        ).where(F.size("rules") > 0)
    found = F.concat(*[
        F.when(F.array_contains("rules", r.key), spans(F.col("text"), r, i)).otherwise(F.array().cast(f"array<{SPAN}>"))
        for i, r in enumerate(rules)
    ])
    ledger.add(unseen.select("blob", "rules", found.alias("spans")))
    current = F.concat_ws("@", "span.kind", "span.version").isin([r.key for r in rules])
    hits = (
        ledger.read().where(F.arrays_overlap("rules", keys) & (F.size("spans") > 0))
        .select("blob", F.explode("spans").alias("span")).where(current).distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    return addressed.select("path", "blob").join(hits, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    )


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def found_of(kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, scanned into a new ledger."""
    ledger = Ledger(spark, new_state_dir(spark, "secret-ledger"))
    found = scan(documents(spark, tables_dir, "doc_id", "text"), ledger, path="doc_id")
    return found.select(
        F.col("path").alias("doc_id"),
        *[found_of(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
