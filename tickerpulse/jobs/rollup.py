"""Rollup jobs: mentions, the vote-weighted daily series and its variants,
mention counts, and the estimated reports.

A mention is a stored item and one of its own linked tickers, counted only
when the item has a sentiment row.  Its ``s`` is the model score when there
is one, else the lexicon compound; its weight ``w`` is the item's latest
vote score floored at 0; its day is the UTC day the item was created.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.jobs.common import (
    log,
    merged_observations,
    observations_for_scoring,
    output_dir,
    persist,
    raw_feed,
    run_time,
    stored,
    stored_for_rollups,
    table,
)
from tickerpulse.jobs.symbols import directory_data_lines, listed_symbols, symbol_universe
from tickerpulse.operators import rollup, scoring
from tickerpulse.operators.model import ClassifierFactory, punctuation_classifier_factory
from tickerpulse.plans import refresh

#: Share of all mentions from which a ticker counts as heavily mentioned.
HEAVY_SHARE = 0.001


def _scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "post_scores"), table(spark, tables_dir, "comment_scores")


def post_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_id, ticker, date, s, w`` per scored stored post and link."""
    posts = stored_for_rollups(spark, tables_dir).tables.posts
    return rollup.mentions(posts, table(spark, tables_dir, "post_scores"), "post")


def comment_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``comment_id, ticker, date, s, w`` per scored stored comment and link."""
    comments = stored_for_rollups(spark, tables_dir).tables.comments
    return rollup.mentions(comments, table(spark, tables_dir, "comment_scores"), "comment")


def union_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post and comment mentions together, nothing merged."""
    return rollup.union_mentions(post_mentions(spark, tables_dir), comment_mentions(spark, tables_dir))


def effective_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id, s, w`` per scored stored item."""
    result = stored_for_rollups(spark, tables_dir)
    post_scores, comment_scores = _scores(spark, tables_dir)
    return rollup.effective(result.tables.posts, post_scores, "post").unionByName(
        rollup.effective(result.tables.comments, comment_scores, "comment")
    )


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and UTC day: weighted mean sentiment, mentions, weight."""
    return rollup.daily_rollup(union_mentions(spark, tables_dir))


def upsert_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after merging the fresh rollup into the history:
    recomputed keys replaced, all other keys kept.  Written, then returned."""
    result = stored_for_rollups(spark, tables_dir)
    post_scores, comment_scores = _scores(spark, tables_dir)
    daily = refresh.daily_table(result.tables, post_scores, comment_scores, table(spark, tables_dir, "daily_history"))
    return persist(spark, daily, output_dir(spark, "daily"), "daily_sentiment")


def aggregate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the rollup over all history and merge it into the daily
    table; returns the next daily table."""
    return upsert_daily_sentiment(spark, tables_dir)


def full_refresh(
    spark: SparkSession, tables_dir: str, as_of=None, model: ClassifierFactory | None = None
) -> DataFrame:
    """Ingest, score new posts and comments with the lexicon (and the model,
    if one is given), roll up; the daily table after the run."""
    posts, comments = raw_feed(spark, tables_dir)
    post_scores, comment_scores = _scores(spark, tables_dir)
    result = refresh.full_refresh(
        spark,
        posts,
        comments,
        post_scores,
        comment_scores,
        table(spark, tables_dir, "daily_history"),
        table(spark, tables_dir, "lexicon"),
        run_time(as_of, posts, comments),
        output_dir(spark, "full-refresh"),
        model=model,
    )
    log.info("full refresh counts %s", result.counts)
    return result.daily


def full_refresh_with_model(
    spark: SparkSession, tables_dir: str, as_of=None, model: ClassifierFactory = punctuation_classifier_factory
) -> DataFrame:
    """A full refresh in which newly scored items enter the daily table with
    the model's signed score.  A simple stand-in serves as the model by default."""
    return full_refresh(spark, tables_dir, as_of, model)


def daily_after_each_batch(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """``after_batch, ticker, date, sentiment, count, weight_sum``: the
    rollup as a full refresh over the runs up to each run would leave it."""
    posts, comments = raw_feed(spark, tables_dir)
    clock = run_time(as_of, posts, comments)
    post_obs, comment_obs = observations_for_scoring(spark, tables_dir, output_dir(spark, "daily-after-each-run"))
    tables = merged_observations(post_obs, comment_obs)
    post_scores, comment_scores = _scores(spark, tables_dir)
    lexicon = table(spark, tables_dir, "lexicon")
    scores_p = refresh.effective_scores(tables.posts, post_scores, lexicon, "posts", clock)
    scores_c = refresh.effective_scores(tables.comments, comment_scores, lexicon, "comments", clock)
    facts_p = refresh.item_facts(tables.posts, scores_p, "post_id")
    facts_c = refresh.item_facts(tables.comments, scores_c, "comment_id")
    runs = [int(r[0]) for r in post_obs.select("last_batch_id").distinct().collect()]
    return rollup.daily_after_each_run(post_obs, comment_obs, facts_p, facts_c, runs)


def community_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup per community: a comment counts in its post's."""
    result = stored_for_rollups(spark, tables_dir)
    post_scores, comment_scores = _scores(spark, tables_dir)
    return rollup.community_daily(result.tables.posts, result.tables.comments, post_scores, comment_scores)


def ticker_daily_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked posts, linked comments and distinct authors per ticker and
    UTC day, scored or not."""
    result = stored_for_rollups(spark, tables_dir)
    return rollup.ticker_daily_mentions(result.tables.posts, result.tables.comments)


def top_tickers_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tickers of each UTC day."""
    return rollup.top_tickers(ticker_daily_mentions(spark, tables_dir), k)


def approx_daily_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per ticker and UTC day."""
    result = stored_for_rollups(spark, tables_dir)
    return rollup.approx_daily_distinct_authors(result.tables.posts, result.tables.comments)


def approx_ticker_mentions(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Tickers with at least ``share`` of all mentions, with their counts.

    Counts are exact partial aggregates; only the grand total reaches the
    driver, as one number."""
    result = stored_for_rollups(spark, tables_dir)
    counts = rollup.mention_counts(result.tables.posts, result.tables.comments)
    total = counts.agg(F.sum("mentions")).first()[0] or 0
    return rollup.heavy_hitters(counts, int(total), share)


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of mention sentiment per ticker
    and UTC day."""
    return rollup.approx_sentiment_quantiles(union_mentions(spark, tables_dir))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = stored_for_rollups(spark, tables_dir)
    return (
        result.tables.post_tickers.select(F.lit("post").alias("item_kind"), F.col("post_id").alias("item_id"), "ticker")
        .unionByName(
            result.tables.comment_tickers.select(
                F.lit("comment").alias("item_kind"), F.col("comment_id").alias("item_id"), "ticker"
            )
        )
    )


def without_stop_symbols(df: DataFrame, stop_symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``ticker`` is not a stop value, compared exactly."""
    stop = stop_symbols.select(F.col("symbol").alias("ticker")).distinct()
    return df.join(stop, "ticker", "left_anti")


def only_listed(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``ticker`` is a listed equity symbol."""
    return df.join(universe.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")


def drop_stop_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker links without those on the stop list."""
    kept = without_stop_symbols(_links(spark, tables_dir), table(spark, tables_dir, "stop_symbols"))
    return kept.select("item_kind", "item_id", "ticker")


def keep_valid_tickers(
    spark: SparkSession, tables_dir: str, symbol_columns: Sequence[str] = ("Symbol",)
) -> DataFrame:
    """Ticker links whose symbol is a listed equity symbol."""
    universe = listed_symbols(spark, tables_dir, symbol_columns)
    return only_listed(_links(spark, tables_dir), universe).select("item_kind", "item_id", "ticker")


def daily_sentiment_curated(
    spark: SparkSession, tables_dir: str, symbol_columns: Sequence[str] = ("Symbol",)
) -> DataFrame:
    """The daily rollup over mentions of listed symbols not on the stop list."""
    mentions = union_mentions(spark, tables_dir)
    curated = only_listed(
        without_stop_symbols(mentions, table(spark, tables_dir, "stop_symbols")),
        listed_symbols(spark, tables_dir, symbol_columns),
    )
    return rollup.daily_rollup(curated)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``metric, value``: items a scoring run selects per table, data lines
    per directory file, and symbols in the universe."""
    result = stored(spark, tables_dir)
    post_scores, comment_scores = _scores(spark, tables_dir)
    posts_todo = scoring.scan_for_scoring(result.tables.posts, post_scores, "posts")
    comments_todo = scoring.scan_for_scoring(result.tables.comments, comment_scores, "comments")

    def metric(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    per_file = directory_data_lines(spark, tables_dir).select(
        F.concat(F.col("file"), F.lit("_rows")).alias("metric"), F.col("rows").alias("value")
    )
    return (
        metric("posts_scored", posts_todo)
        .unionByName(metric("comments_scored", comments_todo))
        .unionByName(per_file)
        .unionByName(metric("symbols_written", symbol_universe(spark, tables_dir)))
    )
