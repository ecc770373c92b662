"""What every job shares: reading a tables folder, the stored state the
ingest builds from it, the run clock, and fresh output folders.

A *tables folder* holds one Parquet table per name (``raw_posts.parquet``,
``post_scores.parquet``, ...).  Jobs read the landed feed and the current
state from it and write what they produce to a new folder below the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import storage
from tickerpulse.functions.time import epoch_to_timestamp
from tickerpulse.operators import feed
from tickerpulse.operators.ingest import (
    IngestTables,
    comment_observations,
    merge_comments,
    merge_posts,
    post_observations,
)
from tickerpulse.operators.scoring import as_timestamp
from tickerpulse.plans.ingest import IngestResult, ingest_feed
from tickerpulse.session import new_state_dir
from tickerpulse.sources.tables import read_table

log = logging.getLogger("tickerpulse")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def raw_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "raw_posts"), table(spark, tables_dir, "raw_comments")


def stored(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
) -> IngestResult:
    """The ingest of the whole landed feed into an empty state (lazy)."""
    posts, comments = raw_feed(spark, tables_dir)
    return ingest_feed(spark, posts, comments, None, targets, limit)


#: First-observation columns the rollups read.
ROLLUP_POST_CONTENT = ("community", "username", "created_utc")
ROLLUP_COMMENT_CONTENT = ("post_id", "username", "created_utc")

#: First-observation columns that scoring reads, per kind of item.
TEXT_CONTENT = (("title", "selftext", "created_utc"), ("body", "created_utc"))


def stored_for_rollups(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    post_content: Sequence[str] = ROLLUP_POST_CONTENT,
) -> IngestResult:
    """Stored posts and comments with only the columns the rollups read
    (``post_content`` of posts, username, day, latest score, links): item
    texts and audit JSON are neither built nor shuffled.  Dimension tables
    are not built."""
    posts, comments = raw_feed(spark, tables_dir)
    kept_posts = feed.kept_posts(posts, targets, limit)
    kept_comments = feed.kept_comments(comments, kept_posts)
    lean_posts = merge_posts(None, post_observations(kept_posts), post_content)
    lean_comments = merge_comments(None, comment_observations(kept_comments), ROLLUP_COMMENT_CONTENT)
    return IngestResult(IngestTables(lean_posts, lean_comments, None, None, None), None, kept_posts, kept_comments)


def observations_for_scoring(spark: SparkSession, tables_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Kept post and comment observations in stored-row form, with texts but
    without audit JSON and links to pages; written once below ``folder``.

    Finding the comments of kept posts shuffles every landed body, so jobs that
    merge the observations more than once read these files instead."""
    posts, comments = raw_feed(spark, tables_dir)
    unread = ("raw_json", "url", "permalink")
    post_obs = persist(spark, post_observations(feed.kept_posts(posts)).drop(*unread), folder, "post_observations")
    kept = post_obs.select(F.col("last_batch_id").alias("batch_id"), F.col("post_id").alias("id"))
    comment_obs = comment_observations(feed.kept_comments(comments, kept)).drop(*unread)
    return post_obs, persist(spark, comment_obs, folder, "comment_observations")


def merged_observations(
    post_obs: DataFrame, comment_obs: DataFrame, content: tuple[Sequence[str], Sequence[str]] = TEXT_CONTENT
) -> IngestTables:
    """Stored posts and comments with the ``content`` of their first observation
    (of posts, of comments), latest counters and links.  Dimension tables are
    not built."""
    posts, comments = merge_posts(None, post_obs, content[0]), merge_comments(None, comment_obs, content[1])
    return IngestTables(posts, comments, None, None, None)


def feed_clock(raw_posts: DataFrame, raw_comments: DataFrame) -> Column:
    """The newest creation time in the landed feed, as a timestamp literal.

    Used as the run time when none is given, so that a replay of the same
    feed scores and stamps exactly as the original run did."""
    newest = (
        raw_posts.select("created_utc")
        .unionByName(raw_comments.select("created_utc"))
        .agg(F.max("created_utc"))
        .first()[0]
    )
    if newest is None:
        raise ValueError("the feed has no creation times to take a run time from")
    return epoch_to_timestamp(F.lit(float(newest)))


def run_time(as_of, raw_posts: DataFrame, raw_comments: DataFrame) -> Column:
    """``as_of`` as a timestamp column; None means the feed clock."""
    if as_of is None:
        return feed_clock(raw_posts, raw_comments)
    if isinstance(as_of, (str, dt.datetime, Column)):
        return as_timestamp(as_of)
    raise TypeError(f"as_of must be a timestamp, an ISO string or None, not {type(as_of).__name__}")


def output_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one job's outputs below the shared checkpoint folder."""
    return new_state_dir(spark, purpose)


def persist(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` below ``folder`` and return it read
    back; a lost executor later recomputes from these files, not from the
    whole plan."""
    path = f"{folder}/{name}"
    rows = storage.write_table(df, path)
    log.info("wrote %s: %d rows", name, rows)
    return storage.read_table(spark, path)


def both_kinds(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``item_kind, item_id, ...`` rows of both stored tables together."""
    return posts.select(F.lit("post").alias("item_kind"), F.col("post_id").alias("item_id"), "*").drop(
        "post_id"
    ).unionByName(
        comments.select(F.lit("comment").alias("item_kind"), F.col("comment_id").alias("item_id"), "*").drop(
            "comment_id"
        ),
        allowMissingColumns=True,
    )
