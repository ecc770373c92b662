"""Ingest jobs: the keyed tables from the landed feed, and each keyed merge
on its own.

The merge jobs split the feed at a run ``C``: the table built from the runs
before ``C`` is written and read back as the current state, and the runs
from ``C`` on are merged into it.  By the merge laws the result equals one
pass over the whole feed, whatever ``C`` is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.jobs.common import log, output_dir, persist, raw_feed, stored
from tickerpulse.operators import feed
from tickerpulse.operators import ingest as merge
from tickerpulse.plans import ingest as plan


def _split_run(raw_posts: DataFrame, split_at: int | None) -> int:
    """``split_at``, or the middle run of the feed when None."""
    if split_at is not None:
        return int(split_at)
    low, high = raw_posts.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return 0
    return int(low) + (int(high) - int(low) + 1) // 2


def _observations(spark: SparkSession, tables_dir: str, targets, limit):
    posts, comments = raw_feed(spark, tables_dir)
    kept_posts = feed.kept_posts(posts, targets, limit)
    kept_comments = feed.kept_comments(comments, kept_posts)
    return posts, merge.post_observations(kept_posts), merge.comment_observations(kept_comments)


def _before(df: DataFrame, run: int) -> DataFrame:
    return df.where(F.col("first_batch_id") < F.lit(run))


def _from(df: DataFrame, run: int) -> DataFrame:
    return df.where(F.col("first_batch_id") >= F.lit(run))


def ingest_feed(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
) -> DataFrame:
    """Ingest the whole feed: write the quarantine and the seven tables,
    log rows per table, and return the stored posts."""
    result = stored(spark, tables_dir, targets, limit)
    folder = output_dir(spark, "ingest")
    persist(spark, result.quarantine, folder, "quarantine")
    counts = plan.write_tables(result.tables, f"{folder}/tables")
    log.info("ingest wrote %s", counts)
    return plan.read_tables(spark, f"{folder}/tables").posts.select(schemas.POSTS_COLUMNS)


def ingest_restart(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    stop_after: int | None = 1,
) -> DataFrame:
    """Ingest run by run into a run store, stopping after ``stop_after``
    runs and then restarting, which resumes after the last committed run.
    Writes the seven tables from the store and returns the stored posts."""
    posts, comments = raw_feed(spark, tables_dir)
    state = output_dir(spark, "ingest-runs")
    plan.ingest_run_by_run(spark, posts, comments, state, targets, limit, stop_after=stop_after)
    store = plan.ingest_run_by_run(spark, posts, comments, state, targets, limit)
    counts = plan.write_tables(store.tables(targets), f"{state}/tables")
    log.info("run-by-run ingest of runs %s wrote %s", store.committed_runs(), counts)
    return plan.read_tables(spark, f"{state}/tables").posts.select(schemas.POSTS_COLUMNS)


def upsert_posts(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """Posts of the runs before ``split_at`` merged with the runs from it."""
    raw_posts, post_obs, _ = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    folder = output_dir(spark, "upsert-posts")
    current = persist(spark, merge.merge_posts(None, _before(post_obs, run)), folder, "current")
    merged = persist(spark, merge.merge_posts(current, _from(post_obs, run)), folder, "posts")
    return merged.select(schemas.POSTS_COLUMNS)


def upsert_comments(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """Comments of the runs before ``split_at`` merged with the runs from it."""
    raw_posts, _, comment_obs = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    folder = output_dir(spark, "upsert-comments")
    current = persist(spark, merge.merge_comments(None, _before(comment_obs, run)), folder, "current")
    merged = persist(spark, merge.merge_comments(current, _from(comment_obs, run)), folder, "comments")
    return merged.select(schemas.COMMENTS_COLUMNS)


def _merge_links(spark, folder: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Links of ``before`` (written as the current table) plus the pairs of
    ``after`` not yet present: links only grow."""
    current = persist(spark, merge.links(before, key).distinct(), folder, "current")
    incoming = merge.links(after, key).distinct()
    added = incoming.join(current, [key, "ticker"], "left_anti")
    return persist(spark, current.unionByName(added), folder, "links")


def link_post_tickers(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """``post_id, ticker``: every symbol any kept observation of a post
    mentioned, merged run-split as the other keyed tables."""
    raw_posts, post_obs, _ = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    return _merge_links(spark, output_dir(spark, "post-tickers"), _before(post_obs, run), _from(post_obs, run), "post_id")


def link_comment_tickers(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """``comment_id, ticker``: every symbol any kept observation of a
    comment mentioned in its own body."""
    raw_posts, _, comment_obs = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    return _merge_links(
        spark, output_dir(spark, "comment-tickers"), _before(comment_obs, run), _from(comment_obs, run), "comment_id"
    )


def upsert_communities(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    split_at: int | None = None,
) -> DataFrame:
    """``community, community_id`` for every requested listing, merged
    run-split: names that earlier runs listed keep their id."""
    raw_posts, _ = raw_feed(spark, tables_dir)
    requested = merge.community_rows(spark, targets)
    earlier = raw_posts.where(F.col("batch_id") < F.lit(_split_run(raw_posts, split_at)))
    listed = earlier.select(F.col("listing").alias("community")).distinct()
    folder = output_dir(spark, "communities")
    current = persist(spark, requested.join(listed, "community", "left_semi"), folder, "current")
    return persist(spark, merge.insert_absent(current, requested, "community"), folder, "communities")


def upsert_authors(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """``username, author_id`` from every kept observation, merged
    run-split: names already present keep their id."""
    raw_posts, post_obs, comment_obs = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    folder = output_dir(spark, "authors")
    current = persist(spark, merge.author_rows(_before(post_obs, run), _before(comment_obs, run)), folder, "current")
    incoming = merge.author_rows(_from(post_obs, run), _from(comment_obs, run))
    return persist(spark, merge.insert_absent(current, incoming, "username"), folder, "authors")


def upsert_tickers(spark: SparkSession, tables_dir: str, split_at: int | None = None) -> DataFrame:
    """``symbol, ticker_id`` for every symbol linked to a stored item,
    merged run-split: symbols already present keep their id."""
    raw_posts, post_obs, comment_obs = _observations(spark, tables_dir, feed.DEFAULT_TARGETS, feed.DEFAULT_LIMIT)
    run = _split_run(raw_posts, split_at)
    folder = output_dir(spark, "tickers")
    current = persist(spark, merge.ticker_rows(_before(post_obs, run), _before(comment_obs, run)), folder, "current")
    incoming = merge.ticker_rows(_from(post_obs, run), _from(comment_obs, run))
    return persist(spark, merge.insert_absent(current, incoming, "symbol"), folder, "tickers")


def resolve_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community, author and post ids of every kept observation."""
    result = stored(spark, tables_dir)
    return plan.resolve_dimension_ids(result.kept_posts, result.kept_comments)
