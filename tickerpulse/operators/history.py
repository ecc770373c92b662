"""The history of vote and comment counters, which the keyed merges overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counter_periods(observations: DataFrame) -> DataFrame:
    """``item_kind, item_id, from_batch, to_batch, score, num_comments``: one
    row per period in which an item's counters stayed the same.

    ``observations`` has ``item_kind, item_id, batch_id, seq, score,
    num_comments``.  A run's latest observation counts for the run, found by a
    partial aggregate; an item's window then holds one row per run that listed
    it.  A run that didn't list it neither ends nor starts a period."""
    item = ["item_kind", "item_id"]
    per_run = observations.groupBy(*item, "batch_id").agg(
        F.max_by(F.struct("score", "num_comments"), "seq").alias("counters")
    )
    by_run = Window.partitionBy(*item).orderBy("batch_id")
    starts = per_run.withColumn("before", F.lag("counters").over(by_run)).where(
        F.col("before").isNull() | ~F.col("counters").eqNullSafe(F.col("before"))
    )
    return starts.select(
        *item,
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(by_run).alias("to_batch"),
        "counters.score",
        "counters.num_comments",
    )
