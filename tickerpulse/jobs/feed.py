"""Jobs over the landed feed rows themselves: reading, de-duplication,
validation, listing selection and per-row derived values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.audit import comment_raw_json as comment_json
from tickerpulse.functions.audit import post_raw_json as post_json
from tickerpulse.functions.text import author_username as username_of
from tickerpulse.functions.text import comment_text, extract_tickers as tickers_in, post_text
from tickerpulse.functions.time import epoch_to_timestamp as to_instant
from tickerpulse.functions.time import utc_date as day_of
from tickerpulse.jobs.common import output_dir, persist, raw_feed, table
from tickerpulse.operators import feed
from tickerpulse.sources import tables


def scan_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post observations with the declared schema, unchanged."""
    return tables.scan_posts(spark, tables.table_path(tables_dir, "raw_posts"))


def scan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comment observations without 'load more' stubs."""
    return tables.scan_comments(spark, tables.table_path(tables_dir, "raw_comments"))


def validate_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: one row per distinct feed row the ingest cannot store,
    with the first failing rule as its reason.  Written, then returned."""
    posts, comments = raw_feed(spark, tables_dir)
    return persist(spark, feed.quarantine(posts, comments), output_dir(spark, "quarantine"), "quarantine")


def dedupe_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, batch_id, seq, copies`` per distinct landed row; the
    de-duplicated feed is written alongside."""
    posts, comments = raw_feed(spark, tables_dir)
    folder = output_dir(spark, "deduped-feed")
    persist(spark, feed.dedupe(posts), folder, "raw_posts")
    persist(spark, feed.dedupe(comments), folder, "raw_comments")
    return feed.landed_copies(posts, "raw_posts").unionByName(feed.landed_copies(comments, "raw_comments"))


def filter_communities(
    spark: SparkSession, tables_dir: str, targets: Sequence[str] = feed.DEFAULT_TARGETS
) -> DataFrame:
    """Post rows of the target listings, unchanged, repeats included."""
    return feed.filter_communities(table(spark, tables_dir, "raw_posts"), targets)


def limit_per_community(spark: SparkSession, tables_dir: str, n: int = feed.DEFAULT_LIMIT) -> DataFrame:
    """``source, batch_id, seq`` of the first ``n`` post rows of every
    listing in every run, and of the comment rows listed under them."""
    posts, comments = raw_feed(spark, tables_dir)
    kept_posts = feed.first_listed(feed.dedupe(posts), n)
    kept_comments = feed.comments_of_posts(feed.dedupe(comments), kept_posts)
    return kept_posts.select(F.lit("raw_posts").alias("source"), "batch_id", "seq").unionByName(
        kept_comments.select(F.lit("raw_comments").alias("source"), "batch_id", "seq")
    )


def normalize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted post rows (all listings, once each) with defaults applied."""
    posts = feed.valid_posts(feed.dedupe(table(spark, tables_dir, "raw_posts")))
    return feed.normalize_posts(posts)


def normalize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted comment rows (once each) with defaults applied, flat."""
    comments = feed.valid_comments(feed.dedupe(table(spark, tables_dir, "raw_comments")))
    return feed.normalize_comments(comments)


def extract_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, batch_id, seq, symbol``: distinct candidate symbols of
    every distinct feed row."""
    posts, comments = raw_feed(spark, tables_dir)
    post_symbols = feed.dedupe(posts).select(
        F.lit("raw_posts").alias("source"),
        "batch_id",
        "seq",
        F.explode(tickers_in(post_text(F.col("title"), F.col("selftext")))).alias("symbol"),
    )
    comment_symbols = feed.dedupe(comments).select(
        F.lit("raw_comments").alias("source"),
        "batch_id",
        "seq",
        F.explode(tickers_in(comment_text(F.col("body")))).alias("symbol"),
    )
    return post_symbols.unionByName(comment_symbols)


def author_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``author, username`` for every distinct author value (NULL included)
    of the post rows and of the comment rows of kind 'comment'."""
    posts, comments = raw_feed(spark, tables_dir)
    authors = (
        posts.select("author")
        .unionByName(comments.where(F.col("kind") == F.lit("comment")).select("author"))
        .distinct()
    )
    return authors.select("author", username_of(F.col("author")).alias("username"))


def _creation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, comments = raw_feed(spark, tables_dir)
    return (
        posts.select("created_utc")
        .unionByName(comments.select("created_utc"))
        .where(F.col("created_utc").isNotNull())
        .distinct()
    )


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``created_utc, ts`` for every distinct creation time in the feed."""
    return _creation_times(spark, tables_dir).select("created_utc", to_instant(F.col("created_utc")).alias("ts"))


def utc_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``created_utc, date``: the UTC day of every distinct creation time."""
    return _creation_times(spark, tables_dir).select(
        "created_utc", day_of(to_instant(F.col("created_utc"))).alias("date")
    )


def post_raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, seq, raw_json`` per accepted post row."""
    posts = feed.valid_posts(feed.dedupe(table(spark, tables_dir, "raw_posts")))
    return posts.select(
        "batch_id",
        "seq",
        post_json(
            F.col("id"),
            F.col("community"),
            F.col("author"),
            F.col("title"),
            F.col("selftext"),
            F.col("url"),
            F.col("permalink"),
            F.col("score"),
            F.col("num_comments"),
        ).alias("raw_json"),
    )


def comment_raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, seq, raw_json`` per accepted comment row."""
    comments = feed.valid_comments(feed.dedupe(table(spark, tables_dir, "raw_comments")))
    return comments.select(
        "batch_id",
        "seq",
        comment_json(
            F.col("id"), F.col("post_id"), F.col("author"), F.col("body"), F.col("score"), F.col("created_utc")
        ).alias("raw_json"),
    )
