"""Streaming jobs over a tables folder: the landed feed files are read as
streams until exhausted (``availableNow``), with progress checkpointed
below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse import schemas, storage
from tickerpulse.jobs.common import log, output_dir, raw_feed, run_time, table
from tickerpulse.plans.ingest import read_tables
from tickerpulse.sources.tables import table_path
from tickerpulse.streaming import feed as streaming


def stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest both feeds as streams; returns the stored posts once the
    streams are exhausted.  Pass ``state_dir`` again to resume."""
    state = state_dir or output_dir(spark, "stream-ingest")
    folder, counts = streaming.stream_ingest(
        spark, table_path(tables_dir, "raw_posts"), table_path(tables_dir, "raw_comments"), state
    )
    log.info("stream ingest wrote %s", counts)
    return read_tables(spark, folder).posts.select(schemas.POSTS_COLUMNS)


def stream_daily_sentiment(
    spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """Keep the daily table current while both feeds stream in; returns the
    daily table after the last micro-batch."""
    posts, comments = raw_feed(spark, tables_dir)
    state = state_dir or output_dir(spark, "stream-daily")
    folder = streaming.stream_daily_sentiment(
        spark,
        table_path(tables_dir, "raw_posts"),
        table_path(tables_dir, "raw_comments"),
        table(spark, tables_dir, "post_scores"),
        table(spark, tables_dir, "comment_scores"),
        table(spark, tables_dir, "daily_history"),
        table(spark, tables_dir, "lexicon"),
        run_time(as_of, posts, comments),
        state,
    )
    return storage.read_table(spark, folder)
