"""Feed hygiene: de-duplication, validation, target listings and limits.

Order within the feed is data, never arrival: every observation carries
``(batch_id, seq)`` - the collection run and its position in that run - and
"first" and "latest" always mean lowest and highest ``(batch_id, seq)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import epoch_to_timestamp

#: Listings ingested by default.
DEFAULT_TARGETS = ("stocks", "wallstreetbets", "investing")

#: Posts kept per listing and run by default (the collector's page size).
DEFAULT_LIMIT = 200


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per ``(batch_id, seq)``.

    Rows equal in ``(batch_id, seq)`` are copies of one landed row, so this
    equals a full-row distinct while comparing only two columns, and keeps
    every distinct observation of a repeated id.
    """
    return raw.dropDuplicates(["batch_id", "seq"])


def landed_copies(raw: DataFrame, source: str) -> DataFrame:
    """``source, batch_id, seq, copies``: how often each distinct row landed."""
    return (
        raw.groupBy("batch_id", "seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit(source).alias("source"), "batch_id", "seq", "copies")
    )


# --- validation ------------------------------------------------------------


def post_rejection():
    """Reason a post row cannot be stored, or NULL when it is fine."""
    return F.when(F.col("id").isNull(), F.lit("missing_id")).when(
        F.col("created_utc").isNull(), F.lit("missing_created")
    )


def comment_rejection():
    """Reason a non-stub comment row cannot be stored, or NULL.

    The first failing rule wins: kind, id, post, creation time.
    """
    return (
        F.when(~F.coalesce(F.col("kind") == F.lit("comment"), F.lit(False)), F.lit("bad_kind"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("post_id").isNull(), F.lit("missing_post"))
        .when(F.col("created_utc").isNull(), F.lit("missing_created"))
    )


def is_stub():
    return F.coalesce(F.col("kind") == F.lit("more"), F.lit(False))


def valid_posts(raw_posts: DataFrame) -> DataFrame:
    return raw_posts.where(post_rejection().isNull())


def valid_comments(raw_comments: DataFrame) -> DataFrame:
    """Storable comment rows: stubs dropped, the rest validated."""
    return raw_comments.where(~is_stub() & comment_rejection().isNull())


def quarantine(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """One row per distinct bad feed row: ``source, batch_id, seq, id, reason``."""
    bad_posts = raw_posts.select(
        F.lit("raw_posts").alias("source"), "batch_id", "seq", "id", post_rejection().alias("reason")
    ).where(F.col("reason").isNotNull())
    bad_comments = (
        raw_comments.where(~is_stub())
        .select(
            F.lit("raw_comments").alias("source"),
            "batch_id",
            "seq",
            "id",
            comment_rejection().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    return bad_posts.unionByName(bad_comments).dropDuplicates(["source", "batch_id", "seq"])


# --- listings and limits -----------------------------------------------------


def filter_communities(raw_posts: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Post rows whose requested listing is a target, compared exactly."""
    return raw_posts.where(F.col("listing").isin(list(targets)))


def first_listed(raw_posts: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Post rows among the ``limit`` lowest ``seq`` of their run and listing.

    Copies of a landed row share a ``seq`` and so a dense rank: they count
    once.  The rank filter lets Spark cut each group to its top rows on the
    map side before the shuffle, so a listing holding most of a run's rows
    moves only ``limit`` rows per task.
    """
    if limit is None:
        return raw_posts
    listing_order = Window.partitionBy("batch_id", "listing").orderBy("seq")
    ranked = raw_posts.withColumn("_listed_rank", F.dense_rank().over(listing_order))
    return ranked.where(F.col("_listed_rank") <= F.lit(limit)).drop("_listed_rank")


def comments_of_posts(raw_comments: DataFrame, post_rows: DataFrame) -> DataFrame:
    """Comment rows listed under one of ``post_rows`` in the same run."""
    keys = post_rows.select("batch_id", F.col("id").alias("post_id")).distinct()
    return raw_comments.join(keys, ["batch_id", "post_id"], "left_semi")


def kept_posts(
    raw_posts: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Post observations the ingest stores: target listing, within the
    per-run limit (counted over every landed row), and valid."""
    return valid_posts(first_listed(filter_communities(raw_posts, targets), limit))


def kept_comments(raw_comments: DataFrame, kept_post_rows: DataFrame) -> DataFrame:
    """Valid comment rows of kind 'comment' listed under a kept post row."""
    return comments_of_posts(valid_comments(raw_comments), kept_post_rows)


# --- defaults ----------------------------------------------------------------


def normalize_posts(posts: DataFrame) -> DataFrame:
    """Text fields NULL to '', counters NULL to 0, epoch seconds to an instant."""
    return posts.select(
        "batch_id",
        "seq",
        "listing",
        "id",
        "community",
        "author",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "selftext", "url", "permalink")],
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        F.coalesce(F.col("num_comments"), F.lit(0)).cast("long").alias("num_comments"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
    )


def normalize_comments(comments: DataFrame) -> DataFrame:
    """Body NULL to '', score NULL to 0, instant creation time; the parent
    link is always dropped (comments are stored flat)."""
    return comments.select(
        "batch_id",
        "seq",
        "id",
        "post_id",
        "author",
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
        F.lit(None).cast("string").alias("parent_comment_id"),
    )
