"""Mentions and the vote-weighted daily rollups.

A mention is a stored item and one of its linked tickers, kept only when
the item has a sentiment row.  Each mention carries the item's UTC day, its
effective sentiment ``s`` and its vote weight ``w``; the rollup per
``(ticker, date)`` is ``sum(s*w) / sum(w)`` (NULL when the weight is 0),
the mention count and the total weight.

``s*w`` is summed as a decimal so the result does not depend on the order
in which partitions are combined; all measures are partial aggregates, so
a ticker holding a large share of mentions is combined map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.sentiment import effective_sentiment, vote_weight
from tickerpulse.functions.time import utc_date

#: Exact type of the summed ``s*w`` products.
WEIGHTED_SUM_TYPE = "decimal(38,10)"

_KINDS = {"post": "post_id", "comment": "comment_id"}


def effective(stored: DataFrame, scores: DataFrame, kind: str) -> DataFrame:
    """``item_kind, item_id, s, w`` per stored item with a score row."""
    key = _KINDS[kind]
    joined = stored.select(key, "score").join(scores.select(key, "finbert_signed", "vader_compound"), key)
    return joined.select(
        F.lit(kind).alias("item_kind"),
        F.col(key).alias("item_id"),
        effective_sentiment(F.col("finbert_signed"), F.col("vader_compound")).alias("s"),
        vote_weight(F.col("score")).alias("w"),
    )


def mentions(stored: DataFrame, scores: DataFrame, kind: str, extra: list[str] | None = None) -> DataFrame:
    """``<key>, ticker, date, s, w`` (plus ``extra`` stored columns) per
    stored item with a score row and each of its own linked tickers.

    The join runs on the item key before the links are exploded, so the
    shuffle moves items, not mentions.
    """
    key = _KINDS[kind]
    extra = extra or []
    joined = stored.select(key, "created_utc", "score", "tickers", *extra).join(
        scores.select(key, "finbert_signed", "vader_compound"), key
    )
    return joined.select(
        key,
        F.explode("tickers").alias("ticker"),
        utc_date(F.col("created_utc")).alias("date"),
        effective_sentiment(F.col("finbert_signed"), F.col("vader_compound")).alias("s"),
        vote_weight(F.col("score")).alias("w"),
        *extra,
    )


def union_mentions(post_mentions: DataFrame, comment_mentions: DataFrame) -> DataFrame:
    """Post and comment mentions together; duplicates are kept."""
    return post_mentions.select(
        F.lit("post").alias("item_kind"), F.col("post_id").alias("item_id"), "ticker", "date", "s", "w"
    ).unionByName(
        comment_mentions.select(
            F.lit("comment").alias("item_kind"), F.col("comment_id").alias("item_id"), "ticker", "date", "s", "w"
        )
    )


def weighted_product(s, w):
    return (s * w).cast(WEIGHTED_SUM_TYPE)


def partial_measures(mentions_df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, sw, n, weight`` partial sums; can be re-aggregated."""
    return mentions_df.groupBy(*keys).agg(
        F.sum(weighted_product(F.col("s"), F.col("w"))).alias("sw"),
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("weight"),
    )


def finish_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine partial sums into ``sentiment, count, weight_sum``."""
    agg = partials.groupBy(*keys).agg(
        F.sum("sw").alias("sw"), F.sum("n").alias("count"), F.sum("weight").alias("weight_sum")
    )
    return agg.select(*keys, *_measures())


def _measures():
    return [
        F.when(F.col("weight_sum") != 0, F.col("sw").cast("double") / F.col("weight_sum").cast("double"))
        .cast("double")
        .alias("sentiment"),
        F.col("count").cast("long").alias("count"),
        F.col("weight_sum").cast("long").alias("weight_sum"),
    ]


def daily_rollup(
    mentions_df: DataFrame, keys: list[str] | None = None, extra: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """``keys, sentiment, count, weight_sum`` (default keys ticker, date), and
    any ``extra`` named aggregates."""
    keys = keys or ["ticker", "date"]
    agg = mentions_df.groupBy(*keys).agg(
        F.sum(weighted_product(F.col("s"), F.col("w"))).alias("sw"),
        F.count(F.lit(1)).alias("count"),
        F.sum("w").alias("weight_sum"),
        *[value.alias(name) for name, value in extra],
    )
    return agg.select(*keys, *_measures(), *[name for name, _ in extra])


def community_daily(
    stored_posts: DataFrame, stored_comments: DataFrame, post_scores: DataFrame, comment_scores: DataFrame
) -> DataFrame:
    """Rollup per ``(community, ticker, date)``; a comment counts in the
    stored community of its post.

    Comment mentions are first summed per ``(post_id, ticker, date)`` - a
    thread with a huge share of comments collapses to a few rows - and only
    those partial sums are joined to the posts for the community.
    """
    post_part = partial_measures(
        mentions(stored_posts, post_scores, "post", ["community"]), ["community", "ticker", "date"]
    )
    comment_part = partial_measures(
        mentions(stored_comments, comment_scores, "comment", ["post_id"]), ["post_id", "ticker", "date"]
    )
    communities = stored_posts.select("post_id", "community")
    comment_part = comment_part.join(communities, "post_id").drop("post_id")
    return finish_measures(post_part.unionByName(comment_part), ["community", "ticker", "date"])


def item_links(stored_posts: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """``item_kind, item_id, ticker, date, username`` per stored link,
    scored or not."""
    posts = stored_posts.select(
        F.lit("post").alias("item_kind"),
        F.col("post_id").alias("item_id"),
        F.explode("tickers").alias("ticker"),
        utc_date(F.col("created_utc")).alias("date"),
        "username",
    )
    comments = stored_comments.select(
        F.lit("comment").alias("item_kind"),
        F.col("comment_id").alias("item_id"),
        F.explode("tickers").alias("ticker"),
        utc_date(F.col("created_utc")).alias("date"),
        "username",
    )
    return posts.unionByName(comments)


def ticker_daily_mentions(stored_posts: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """Per ``(ticker, date)``: linked posts, linked comments and distinct
    authors.  Counted in two partial aggregations (by author, then by day),
    never by collecting a group."""
    links = item_links(stored_posts, stored_comments)
    is_post = (F.col("item_kind") == "post").cast("long")
    per_author = links.groupBy("ticker", "date", "username").agg(
        F.sum(is_post).alias("p"), F.sum(1 - is_post).alias("c")
    )
    return per_author.groupBy("ticker", "date").agg(
        F.sum("p").cast("long").alias("post_mentions"),
        F.sum("c").cast("long").alias("comment_mentions"),
        F.count(F.lit(1)).cast("long").alias("authors"),
    )


def top_tickers(daily_mentions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tickers per day (ties by ticker).  The rank
    filter lets Spark keep only each day's top ``k`` per task before the
    shuffle."""
    ranked = daily_mentions.select(
        "date", "ticker", (F.col("post_mentions") + F.col("comment_mentions")).alias("mentions")
    ).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("date").orderBy(F.col("mentions").desc(), F.col("ticker").asc())),
    )
    return ranked.where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("long").alias("rank"), "ticker", F.col("mentions").cast("long")
    )


def drivers(mentions_df: DataFrame) -> DataFrame:
    """Mentions (with their other columns) and how much each contributed to the
    sentiment of its ticker and day: ``rank`` and ``contribution``.  Days whose
    weights sum to 0 have no sentiment to explain."""
    day = Window.partitionBy("ticker", "date")
    product = F.col("s") * F.col("w")
    order = day.orderBy(F.abs(F.round(product, 10)).desc(), "item_kind", "item_id")
    return (
        mentions_df.withColumn("total", F.sum("w").over(day))
        .where("total <> 0")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .withColumn("contribution", F.round(product / F.col("total"), 10))
        .drop("total")
    )


def post_reception(stored_posts: DataFrame, stored_comments: DataFrame, post_scores: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """``post_id, post_sentiment, comments, commenters, comment_sentiment`` of
    every stored post.

    Comments are summed per post and author before they are counted per post,
    so a thread with a large share of all comments is combined map-side."""
    scored = effective(stored_comments, comment_scores, "comment").select(F.col("item_id").alias("comment_id"), "s", "w")
    per_author = (
        stored_comments.select("comment_id", "post_id", "username").join(scored, "comment_id", "left")
        .groupBy("post_id", "username")
        .agg(F.count("*").alias("n"), F.sum(weighted_product(F.col("s"), F.col("w"))).alias("sw"), F.sum("w").alias("weight"))
    )
    discussion = per_author.groupBy("post_id").agg(
        F.sum("n").alias("comments"), F.count("*").alias("commenters"), F.sum("sw").alias("sw"), F.sum("weight").alias("weight")
    )
    own = effective(stored_posts, post_scores, "post").select(F.col("item_id").alias("post_id"), F.col("s").alias("post_sentiment"))
    mean = F.when(F.col("weight") != 0, F.round(F.col("sw").cast("double") / F.col("weight"), 10))
    return stored_posts.select("post_id").join(own, "post_id", "left").join(discussion, "post_id", "left").select(
        "post_id",
        "post_sentiment",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("comments", "commenters")],
        mean.alias("comment_sentiment"),
    )


# --- approximate reports -------------------------------------------------------

#: log2 of the HLL sketch size: ~0.8% relative standard error; sketches of
#: small groups stay in exact list mode.
HLL_LG_K = 14


def approx_daily_distinct_authors(stored_posts: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """Estimated distinct authors per ``(ticker, date)`` from mergeable HLL
    sketches built map-side."""
    links = item_links(stored_posts, stored_comments)
    return links.groupBy("ticker", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", HLL_LG_K)).cast("double").alias("authors_estimate")
    )


def mention_counts(stored_posts: DataFrame, stored_comments: DataFrame) -> DataFrame:
    """``ticker, mentions`` over the whole feed (links, scored or not)."""
    return item_links(stored_posts, stored_comments).groupBy("ticker").agg(F.count(F.lit(1)).alias("mentions"))


def heavy_hitters(counts: DataFrame, total: int, share: float) -> DataFrame:
    """Tickers whose mention count is at least ``share`` of ``total``."""
    return counts.where(F.col("mentions") >= F.lit(share * total)).select(
        "ticker", F.col("mentions").cast("double").alias("mentions_estimate")
    )


def approx_sentiment_quantiles(mentions_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of unweighted mention sentiment per
    ``(ticker, date)``, from mergeable quantile summaries."""
    q = F.percentile_approx("s", [0.5, 0.9], accuracy)
    return mentions_df.groupBy("ticker", "date").agg(q.alias("_q")).select(
        "ticker", "date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# --- the rollup as it stood after each run ------------------------------------------


def _item_runs(observations: DataFrame, key: str) -> DataFrame:
    """``key, run, w, tickers``: per item and run it was observed in, the
    weight of its latest observation in that run and every symbol it had
    been linked to up to and including that run.

    The window per item holds one row per run the item was seen in."""
    per_run = observations.groupBy(key, F.col("last_batch_id").alias("run")).agg(
        F.max_by("score", "last_seq").alias("score"),
        F.array_distinct(F.flatten(F.collect_set("tickers"))).alias("run_tickers"),
    )
    upto = Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        key,
        "run",
        vote_weight(F.col("score")).alias("w"),
        F.array_distinct(F.flatten(F.collect_list("run_tickers").over(upto))).alias("tickers"),
    )


def _contribution_deltas(states: DataFrame, key: str, facts: DataFrame) -> DataFrame:
    """``ticker, date, run, sw, n, weight``: how each item's contribution
    to the rollup changed at each run it was observed in (its new links and
    weight in, its previous ones out)."""
    prev = Window.partitionBy(key).orderBy("run")
    with_prev = states.select(
        "*",
        F.lag("w").over(prev).alias("prev_w"),
        F.lag("tickers").over(prev).alias("prev_tickers"),
    ).join(facts, key)
    def change(linked: str, weight: Column, n: int) -> Column:
        return F.struct(F.col(linked).alias("linked"), weight.alias("weight"), F.lit(n).cast("long").alias("n"))

    # One pass gives both signs; an item's first run has no previous links to take out.
    changes = with_prev.select(
        "date",
        "run",
        "s",
        F.inline(F.array(change("tickers", F.col("w"), 1), change("prev_tickers", -F.col("prev_w"), -1))),
    )
    return changes.select(
        F.explode("linked").alias("ticker"),
        "date",
        "run",
        weighted_product(F.col("s"), F.col("weight")).alias("sw"),
        "n",
        "weight",
    )


def daily_after_each_run(
    post_observations: DataFrame,
    comment_observations: DataFrame,
    post_facts: DataFrame,
    comment_facts: DataFrame,
    runs: list[int],
) -> DataFrame:
    """``after_batch, ticker, date, sentiment, count, weight_sum``: the
    rollup as it stood after each run in ``runs``.

    ``*_observations`` are kept observations in stored-row form (one per
    observation: ``last_batch_id``/``last_seq`` its key, ``score``,
    ``tickers``); ``*_facts`` give each item's fixed ``date`` and ``s``.
    Rather than re-running the rollup once per run, each item's change in
    contribution is summed per ``(ticker, date, run)`` and the exact
    decimal deltas are accumulated over the runs of each ``(ticker, date)``.
    A sum holds until the next run that changes it; it is repeated for the
    runs between only after the last shuffle, as the output grows with runs
    times groups.
    """
    deltas = _contribution_deltas(_item_runs(post_observations, "post_id"), "post_id", post_facts).unionByName(
        _contribution_deltas(_item_runs(comment_observations, "comment_id"), "comment_id", comment_facts)
    )
    per_run = deltas.groupBy("ticker", "date", "run").agg(
        F.sum("sw").alias("sw"), F.sum("n").alias("n"), F.sum("weight").alias("weight")
    )
    spark = per_run.sparkSession
    places = F.broadcast(spark.createDataFrame(list(enumerate(sorted(runs))), "place long, run long"))
    group = Window.partitionBy("ticker", "date").orderBy("run")
    upto = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_run.join(places, "run").select(
        "ticker",
        "date",
        "place",
        F.lead("place", 1, len(runs)).over(group).alias("next_place"),
        F.sum("sw").over(upto).alias("sw"),
        F.sum("n").over(upto).alias("count"),
        F.sum("weight").over(upto).alias("weight_sum"),
    )
    held = running.where(F.col("count") > 0).select(
        "ticker", "date", *_measures(), F.explode(F.sequence("place", F.col("next_place") - 1)).alias("place")
    )
    return held.join(places, "place").select(
        F.col("run").alias("after_batch"), "ticker", "date", "sentiment", "count", "weight_sum"
    )
