"""Keyed merges that turn feed observations into the stored tables.

A stored post or comment keeps the content of its *first* observation and
the counters of its *latest*, where first and latest are ordered by
``(batch_id, seq)``.  Each stored row carries the keys of the observations
it took those values from (``first_batch_id``, ``first_seq``,
``last_batch_id``, ``last_seq``).  That makes the merge an aggregation with
``min_by``/``max_by`` that is associative, commutative and idempotent:
merging runs one at a time, in any order, in any micro-batching, or all at
once gives the same table, and merging the same rows twice changes nothing.

The ``tickers`` array holds every symbol any observation of the item ever
mentioned: links only grow.  Exploding it gives the link tables.  The
``usernames`` array likewise holds every username any observation used, so
the author dimension comes from the stored items alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions.audit import comment_raw_json, post_raw_json
from tickerpulse.functions.text import (
    author_username,
    comment_text,
    dimension_id,
    extract_tickers,
    post_text,
)
from tickerpulse.functions.time import epoch_to_timestamp

_POST_CONTENT = ["community", "username", "title", "selftext", "url", "permalink", "created_utc", "raw_json"]
_POST_COUNTERS = ["score", "num_comments"]
_COMMENT_CONTENT = ["post_id", "username", "body", "created_utc", "raw_json"]
_COMMENT_COUNTERS = ["score"]
_BOOKKEEPING = ["first_batch_id", "first_seq", "last_batch_id", "last_seq", "tickers", "usernames"]

#: Stored posts: the reported columns plus merge bookkeeping.
STORED_POSTS_COLUMNS = schemas.POSTS_COLUMNS + _BOOKKEEPING
#: Stored comments: the reported columns plus merge bookkeeping.
STORED_COMMENTS_COLUMNS = schemas.COMMENTS_COLUMNS + _BOOKKEEPING


def _key(batch: Column, seq: Column) -> Column:
    return F.struct(batch.alias("batch_id"), seq.alias("seq"))


def post_observations(kept_posts: DataFrame) -> DataFrame:
    """Kept post observations in stored-row form, one row each."""
    return kept_posts.select(
        F.col("id").alias("post_id"),
        F.col("listing").alias("community"),
        author_username(F.col("author")).alias("username"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "selftext", "url", "permalink")],
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        post_raw_json(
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
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        F.coalesce(F.col("num_comments"), F.lit(0)).cast("long").alias("num_comments"),
        F.col("batch_id").alias("first_batch_id"),
        F.col("seq").alias("first_seq"),
        F.col("batch_id").alias("last_batch_id"),
        F.col("seq").alias("last_seq"),
        extract_tickers(post_text(F.col("title"), F.col("selftext"))).alias("tickers"),
        F.array(author_username(F.col("author"))).alias("usernames"),
    )


def comment_observations(kept_comments: DataFrame) -> DataFrame:
    """Kept comment observations in stored-row form, one row each."""
    return kept_comments.select(
        F.col("id").alias("comment_id"),
        "post_id",
        author_username(F.col("author")).alias("username"),
        comment_text(F.col("body")).alias("body"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        comment_raw_json(
            F.col("id"), F.col("post_id"), F.col("author"), F.col("body"), F.col("score"), F.col("created_utc")
        ).alias("raw_json"),
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        F.lit(None).cast("string").alias("parent_comment_id"),
        F.col("batch_id").alias("first_batch_id"),
        F.col("seq").alias("first_seq"),
        F.col("batch_id").alias("last_batch_id"),
        F.col("seq").alias("last_seq"),
        extract_tickers(F.col("body")).alias("tickers"),
        F.array(author_username(F.col("author"))).alias("usernames"),
    )


def _collapse(
    rows: DataFrame, key: str, content: Sequence[str], counters: Sequence[str], extra: Sequence[str], by_run: bool
) -> DataFrame:
    """Collapse stored-row-shaped rows to one per key, or per key and run
    (first content, latest counters, union of tickers).

    ``min_by``/``max_by`` and the ticker union are partial aggregates, so a
    hot item observed in every run is combined map-side before the shuffle.
    """
    first_key = _key(F.col("first_batch_id"), F.col("first_seq"))
    last_key = _key(F.col("last_batch_id"), F.col("last_seq"))
    run = [F.col("first_batch_id").alias("_run")] if by_run else []
    agg = rows.groupBy(key, *run).agg(
        F.min_by(F.struct(*content, *extra), first_key).alias("_first"),
        F.min(first_key).alias("_first_key"),
        F.max_by(F.struct(*counters), last_key).alias("_last"),
        F.max(last_key).alias("_last_key"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tickers")))).alias("tickers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("usernames")))).alias("usernames"),
    )
    return agg.select(
        key,
        "_first.*",
        "_last.*",
        F.col("_first_key.batch_id").alias("first_batch_id"),
        F.col("_first_key.seq").alias("first_seq"),
        F.col("_last_key.batch_id").alias("last_batch_id"),
        F.col("_last_key.seq").alias("last_seq"),
        "tickers",
        "usernames",
    )


def merge_posts(
    current: DataFrame | None, observations: DataFrame, content: Sequence[str] | None = None, by_run: bool = False
) -> DataFrame:
    """Next stored posts from the current ones and new observations.

    ``content`` narrows the first-observation columns kept (default: all);
    the rollups keep only what they read, so item texts and audit JSON are
    neither computed nor shuffled for them.  ``by_run`` keeps one row per item
    and run, so that a run can still be replaced."""
    full = content is None
    content = _POST_CONTENT if full else list(content)
    columns = STORED_POSTS_COLUMNS if full else ["post_id", *content, *_POST_COUNTERS, *_BOOKKEEPING]
    rows = observations.select(columns) if current is None else current.select(columns).unionByName(
        observations.select(columns)
    )
    return _collapse(rows, "post_id", content, _POST_COUNTERS, [], by_run).select(columns)


def merge_comments(
    current: DataFrame | None, observations: DataFrame, content: Sequence[str] | None = None, by_run: bool = False
) -> DataFrame:
    """Next stored comments.  A later '[deleted]' body or missing author is
    a later observation and so changes nothing but the score."""
    full = content is None
    content = _COMMENT_CONTENT if full else list(content)
    extra = ["parent_comment_id"] if full else []
    columns = STORED_COMMENTS_COLUMNS if full else ["comment_id", *content, *_COMMENT_COUNTERS, *_BOOKKEEPING]
    rows = observations.select(columns) if current is None else current.select(columns).unionByName(
        observations.select(columns)
    )
    return _collapse(rows, "comment_id", content, _COMMENT_COUNTERS, extra, by_run).select(columns)


def merge_touched(
    current: DataFrame | None, incoming: DataFrame, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> DataFrame:
    """``merge`` applied to the stored rows that ``incoming`` observes again.

    All other stored rows pass unchanged.  The new runs' keys are few beside
    the table, so Spark can broadcast them and leave stored texts in place."""
    if current is None:
        return merge(None, incoming)
    keys = incoming.select(key)
    merged = merge(current.join(keys, key, "left_semi"), incoming)
    return current.join(keys, key, "left_anti").unionByName(merged)


def links(stored: DataFrame, key: str) -> DataFrame:
    """One row per stored item and linked symbol: ``(key, ticker)``."""
    return stored.select(key, F.explode("tickers").alias("ticker"))


def insert_absent(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Get-or-create: rows of ``incoming`` whose key is absent are added;
    existing rows (and their ids) stay."""
    incoming = incoming.dropDuplicates([key])
    if current is None:
        return incoming
    return current.unionByName(incoming.join(current.select(key), key, "left_anti"))


def author_rows(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every username any kept observation used, with its id.  Works on
    observations and on stored rows alike (both carry ``usernames``)."""
    names = (
        posts.select(F.explode("usernames").alias("username"))
        .unionByName(comments.select(F.explode("usernames").alias("username")))
        .distinct()
    )
    return names.select("username", dimension_id(F.col("username")).alias("author_id"))


def community_rows(spark: SparkSession, targets: Sequence[str]) -> DataFrame:
    """One row per requested listing, whether or not anything was listed."""
    names = spark.createDataFrame([(t,) for t in dict.fromkeys(targets)], "community string")
    return names.select("community", dimension_id(F.col("community")).alias("community_id"))


def ticker_rows(stored_posts: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """Every symbol linked to a stored item, with its id."""
    symbols = (
        links(stored_posts, "post_id")
        .select("ticker")
        .unionByName(links(stored_comments, "comment_id").select("ticker"))
        .distinct()
        .withColumnRenamed("ticker", "symbol")
    )
    return symbols.select("symbol", dimension_id(F.col("symbol")).alias("ticker_id"))


@dataclass
class IngestTables:
    """The seven keyed tables an ingest maintains (stored-row form)."""

    posts: DataFrame
    comments: DataFrame
    authors: DataFrame
    communities: DataFrame
    tickers: DataFrame
    #: The state merged into and the requested listings, when the
    #: dimensions were derived by :func:`with_dimensions`; lets a writer
    #: derive them again from the written items.
    base: "IngestTables | None" = None
    targets: tuple[str, ...] | None = None

    @property
    def post_tickers(self) -> DataFrame:
        return links(self.posts, "post_id")

    @property
    def comment_tickers(self) -> DataFrame:
        return links(self.comments, "comment_id")

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "posts": self.posts,
            "comments": self.comments,
            "authors": self.authors,
            "communities": self.communities,
            "tickers": self.tickers,
            "post_tickers": self.post_tickers,
            "comment_tickers": self.comment_tickers,
        }


def merge_items(
    current: IngestTables | None, kept_post_rows: DataFrame, kept_comment_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Next stored posts and comments from kept observations."""
    posts = merge_posts(current.posts if current else None, post_observations(kept_post_rows))
    comments = merge_comments(current.comments if current else None, comment_observations(kept_comment_rows))
    return posts, comments


def with_dimensions(
    spark: SparkSession,
    current: IngestTables | None,
    posts: DataFrame,
    comments: DataFrame,
    targets: Sequence[str],
) -> IngestTables:
    """The seven tables around the given stored items: dimension rows for
    every username, requested listing and linked symbol, existing ids kept."""
    authors = insert_absent(current.authors if current else None, author_rows(posts, comments), "username")
    communities = insert_absent(
        current.communities if current else None, community_rows(spark, targets), "community"
    )
    tickers = insert_absent(current.tickers if current else None, ticker_rows(posts, comments), "symbol")
    return IngestTables(posts, comments, authors, communities, tickers, current, tuple(targets))


def merge_ingest(
    spark: SparkSession,
    current: IngestTables | None,
    kept_post_rows: DataFrame,
    kept_comment_rows: DataFrame,
    targets: Sequence[str],
) -> IngestTables:
    """Merge kept observations into the current tables (or an empty state)."""
    posts, comments = merge_items(current, kept_post_rows, kept_comment_rows)
    return with_dimensions(spark, current, posts, comments, targets)


def stored_posts_report(posts: DataFrame) -> DataFrame:
    """Stored posts with the reported columns only."""
    return posts.select(schemas.POSTS_COLUMNS)


def stored_comments_report(comments: DataFrame) -> DataFrame:
    return comments.select(schemas.COMMENTS_COLUMNS)
