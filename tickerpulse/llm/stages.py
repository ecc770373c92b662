"""The filters and the final packing of the corpus pipeline.

Each stage reads every document that the one before it kept.  All but the last
return the columns they were given."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import decontamination, packing, quality, secrets, simhash
from tickerpulse.llm.store import saved
from tickerpulse.session import new_state_dir

PLACEHOLDER = "<secret>"


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as it takes to clash with no column."""
    while name.lower() in (column.lower() for column in docs.columns):
        name = f"_{name}"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    verdict = free_name(docs, "verdict")
    return quality.judge(docs, into=verdict).where(F.col(f"{verdict}.kept")).drop(verdict)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: of those with the smallest doc_id, the first.

    Ids may be missing or repeated, so each row is written with a key of its own."""
    row = free_name(docs, "row")
    keyed = saved(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    rows = keyed.select(F.col(row).alias("key"), F.col("doc_id").alias("id"))
    groups = simhash.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), 3, 3)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows, "key")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key"))["key"]
    kept = groups.groupBy("component_id").agg(first.alias("key")).select("key")
    dropped = saved(rows.select("key").join(kept, "key", "left_anti"), "dropped")
    return keyed.join(dropped.withColumnRenamed("key", row), row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_leaks(docs, benchmark)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by the placeholder."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], before, F.lit(PLACEHOLDER)))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.coalesce(done, state["done"]).alias("done"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"))))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder and ``n_chars`` counted anew."""
    ledger = secrets.Ledger(spark, new_state_dir(spark, "secret-ledger"))
    found = secrets.scan(docs, ledger, path="doc_id").where(F.size("spans") > 0)
    blob, spans = free_name(docs, "blob"), free_name(docs, "secrets")
    found = saved(found.groupBy(F.col("blob").alias(blob)).agg(F.first("spans").alias(spans)), "secrets")
    # Findings belong to a content, so they reach every row that holds it, whatever its id.
    # Texts without any pattern stay where they are.
    suspect = secrets.may_hold(F.col("text"))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col(spans)))
    cleaned = docs.where(suspect).withColumn(blob, secrets.blob_of(F.col("text"))).join(found, blob, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return docs.where(~suspect).unionByName(cleaned.select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, cut from all documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
