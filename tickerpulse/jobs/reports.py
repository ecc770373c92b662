"""Reports over the stored posts and comments and the daily table: trends,
attention, authors, discussions and how symbols are used.

All but the last few read lean stored items, without texts and audit JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.jobs.common import (
    ROLLUP_POST_CONTENT,
    both_kinds,
    output_dir,
    persist,
    raw_feed,
    stored,
    stored_for_rollups,
    table,
)
from tickerpulse.jobs.rollup import only_listed, ticker_daily_mentions, without_stop_symbols
from tickerpulse.jobs.symbols import listed_symbols
from tickerpulse.operators import discussion, feed, history, lexicon, rollup, scoring, threads, trends
from tickerpulse.plans import refresh

#: Header names under which the exchange directories list their symbols.
ALL_DIRECTORIES = ("Symbol", "ACT Symbol")


def _daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table with a fresh rollup merged in."""
    tables = stored_for_rollups(spark, tables_dir).tables
    scores = [table(spark, tables_dir, name) for name in ("post_scores", "comment_scores")]
    return refresh.daily_table(tables, *scores, table(spark, tables_dir, "daily_history"))


def _item_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id, username, created_utc, text`` of every stored item."""
    tables = stored(spark, tables_dir).tables
    parts = [
        items.select(F.lit(name[:-1]).alias("item_kind"), F.col(key).alias("item_id"), "username", "created_utc", text().alias("text"))
        for name, items in (("posts", tables.posts), ("comments", tables.comments))
        for _, key, text in [scoring.ITEM_KINDS[name]]
    ]
    return parts[0].unionByName(parts[1])


# --- trends -------------------------------------------------------------------


def ticker_sentiment_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day sentiment, mentions and weight per ticker and day."""
    return trends.trailing_sentiment(_daily_table(spark, tables_dir))


def ticker_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers of each day, ranked by how far their mood moved from the week before."""
    return trends.sentiment_shift(_daily_table(spark, tables_dir))


def ticker_mention_surge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers of each day, ranked by how far mentions exceed their usual level."""
    return trends.mention_surge(ticker_daily_mentions(spark, tables_dir))


def forecast_ticker_sentiment(spark: SparkSession, tables_dir: str, test_days: int = 14) -> DataFrame:
    """Each ticker's sentiment forecast for the next day, with forecasts for
    the latest days beside what came true."""
    daily = persist(spark, _daily_table(spark, tables_dir), output_dir(spark, "forecast"), "daily")
    return trends.sentiment_forecast(daily, test_days)


def daily_sentiment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention behind the daily sentiment, with its rank, contribution
    and the permalink of its post."""
    tables = stored_for_rollups(spark, tables_dir, post_content=[*ROLLUP_POST_CONTENT, "permalink"]).tables
    on_posts = rollup.mentions(tables.posts, table(spark, tables_dir, "post_scores"), "post")
    on_comments = rollup.mentions(tables.comments, table(spark, tables_dir, "comment_scores"), "comment", ["post_id"])
    both = on_posts.withColumn("item_id", F.col("post_id")).withColumn("item_kind", F.lit("post")).unionByName(
        on_comments.withColumnRenamed("comment_id", "item_id").withColumn("item_kind", F.lit("comment"))
    )
    return rollup.drivers(both).join(tables.posts.select("post_id", "permalink"), "post_id").select(
        "ticker", "date", "rank", "item_kind", "item_id", "contribution", "permalink"
    )


# --- history ------------------------------------------------------------------


def item_vote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per period in which a stored item's counters stayed the same."""
    posts, comments = raw_feed(spark, tables_dir)
    kept = feed.kept_posts(posts)
    counters = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("score", "num_comments")}
    observed = kept.select(
        F.lit("post").alias("item_kind"), F.col("id").alias("item_id"), "batch_id", "seq", *counters.values()
    ).unionByName(
        feed.kept_comments(comments, kept).select(
            F.lit("comment").alias("item_kind"), F.col("id").alias("item_id"), "batch_id", "seq",
            counters["score"], F.lit(None).cast("long").alias("num_comments"),
        )
    )
    return history.counter_periods(observed)


# --- discussions ----------------------------------------------------------------


def author_ticker_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per author and ticker, with their share of both totals."""
    tables = stored_for_rollups(spark, tables_dir).tables
    return discussion.author_activity(rollup.item_links(tables.posts, tables.comments).select("username", "ticker"))


def _listed_tickers(spark: SparkSession, tables_dir: str, links: DataFrame) -> DataFrame:
    """Links to listed symbols that are not on the stop list."""
    kept = without_stop_symbols(links, table(spark, tables_dir, "stop_symbols"))
    return only_listed(kept, listed_symbols(spark, tables_dir, ALL_DIRECTORIES))


def ticker_co_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of listed tickers that stored items name together."""
    tables = stored_for_rollups(spark, tables_dir).tables
    links = rollup.item_links(tables.posts, tables.comments).select("item_kind", "item_id", "ticker")
    kept = _listed_tickers(spark, tables_dir, links)
    return discussion.co_mentions(kept.groupBy("item_kind", "item_id").agg(F.collect_set("ticker").alias("tickers")))


def copied_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts naming a ticker that at least two accounts posted word for word."""
    texts = persist(spark, _item_texts(spark, tables_dir), output_dir(spark, "copied-promotions"), "texts")
    return discussion.copied_texts(texts)


def symbol_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each symbol is written, how often as a cashtag, and whether it
    is listed or stopped."""
    used = discussion.symbol_usage(_item_texts(spark, tables_dir))
    listed = listed_symbols(spark, tables_dir, ALL_DIRECTORIES).withColumn("listed", F.lit(True))
    stopped = table(spark, tables_dir, "stop_symbols").distinct().withColumn("stopped", F.lit(True))
    return used.join(listed, "symbol", "left").join(stopped, "symbol", "left").select(
        "symbol", "items", "cashtag_items", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("listed", "stopped")]
    )


def post_reception(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, commenters and their mood beside each post's own sentiment."""
    tables = stored_for_rollups(spark, tables_dir).tables
    scores = [table(spark, tables_dir, name) for name in ("post_scores", "comment_scores")]
    return rollup.post_reception(tables.posts, tables.comments, *scores)


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the lexicon lacks, with the model's mean judgement of the
    texts that use them."""
    scores = both_kinds(table(spark, tables_dir, "post_scores"), table(spark, tables_dir, "comment_scores"))
    judged = scores.where("finbert_signed IS NOT NULL").select("item_kind", "item_id", "finbert_signed")
    texts = _item_texts(spark, tables_dir).join(judged, ["item_kind", "item_id"]).select("text", "finbert_signed")
    return lexicon.unknown_words(texts, table(spark, tables_dir, "lexicon"))


# --- threads ------------------------------------------------------------------


def _threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, comments = raw_feed(spark, tables_dir)
    return threads.with_parents(threads.first_parents(feed.kept_comments(comments, feed.kept_posts(posts))))


def _climbed(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    rounds = iter(range(1 << 20))
    return threads.climb(links, lambda rows: persist(spark, rows, folder, f"round-{next(rounds)}"))


def comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parent, the top of the thread and the depth of every stored comment."""
    folder = output_dir(spark, "threads")
    found = persist(spark, _threads(spark, tables_dir), folder, "parents")
    tops = _climbed(spark, found.select(F.col("comment_id").alias("id"), F.col("parent_comment_id").alias("up")), folder)
    return found.join(tops.withColumnRenamed("id", "comment_id"), "comment_id").select(
        "comment_id", "post_id", "parent_comment_id", "parent_missing",
        F.col("top").alias("root_comment_id"), F.col("steps").alias("depth"),
    )


def daily_sentiment_with_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment of listed tickers in which a comment that names none
    counts under those of what it replies to."""
    folder = output_dir(spark, "replies")
    tables = stored_for_rollups(spark, tables_dir).tables
    links = rollup.item_links(tables.posts, tables.comments).select("item_kind", "item_id", "ticker")
    own = persist(
        spark,
        _listed_tickers(spark, tables_dir, links).groupBy("item_kind", "item_id").agg(F.collect_set("ticker").alias("own")),
        folder,
        "own",
    )
    named = own.where("item_kind = 'comment'").select(F.col("item_id").alias("comment_id"), "own")
    silent = _threads(spark, tables_dir).join(named, "comment_id", "left").select(
        F.col("comment_id").alias("id"), F.when(F.col("own").isNull(), F.col("parent_comment_id")).alias("up")
    )
    tops = _climbed(spark, silent, folder).select(F.col("id").alias("comment_id"), "top")
    from_comment = named.select(F.col("comment_id").alias("top"), F.col("own").alias("of_comment"))
    from_post = own.where("item_kind = 'post'").select(F.col("item_id").alias("post_id"), F.col("own").alias("of_post"))
    comments = tables.comments.drop("tickers").join(tops, "comment_id").join(from_comment, "top", "left").join(from_post, "post_id", "left")
    comments = comments.withColumn("tickers", F.coalesce("of_comment", "of_post")).withColumn(
        "inherited", F.when(F.col("of_comment").isNotNull() & (F.col("top") == F.col("comment_id")), 0).otherwise(1)
    )
    posts = tables.posts.drop("tickers").join(from_post.withColumnRenamed("of_post", "tickers"), "post_id").withColumn("inherited", F.lit(0))
    kept = ["ticker", "date", "s", "w", "inherited"]
    mentions = rollup.mentions(posts, table(spark, tables_dir, "post_scores"), "post", ["inherited"]).select(kept).unionByName(
        rollup.mentions(comments, table(spark, tables_dir, "comment_scores"), "comment", ["inherited"]).select(kept)
    )
    return rollup.daily_rollup(mentions, extra=[("inherited", F.sum("inherited"))]).withColumn("sentiment", F.round("sentiment", trends.DECIMALS))
