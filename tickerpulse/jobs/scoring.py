"""Scoring jobs: which stored items a run scores, their lexicon (and
optional model) sentiment, and the merge into the sentiment tables.

A run either scores items that have no sentiment row yet, at any age, or
re-scores every item created within a look-back window before the run time;
the two selections never mix.  The run time ``as_of`` defaults to the newest
creation time in the landed feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions.sentiment import signed_sentiment as signed
from tickerpulse.jobs.common import (
    both_kinds,
    log,
    merged_observations,
    observations_for_scoring,
    output_dir,
    persist,
    raw_feed,
    run_time,
    stored,
    table,
)
from tickerpulse.operators import lexicon as lex
from tickerpulse.operators import scoring
from tickerpulse.operators.model import (
    ClassifierFactory,
    model_scores,
    punctuation_classifier_factory,
)
from tickerpulse.plans.refresh import backfill_model_scores as backfill
from tickerpulse.plans.refresh import daily_table, score_and_merge

_SCORES = {"posts": "post_scores", "comments": "comment_scores"}


def _stored_table(result, table_name: str) -> DataFrame:
    return result.tables.posts if table_name == "posts" else result.tables.comments


def _scores_of(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    if table_name not in _SCORES:
        raise ValueError(f"table must be 'posts' or 'comments', not {table_name!r}")
    return table(spark, tables_dir, _SCORES[table_name])


def _score_job(spark, tables_dir, table_name, as_of, rescore, since_days, model=None) -> DataFrame:
    posts, comments = raw_feed(spark, tables_dir)
    result = stored(spark, tables_dir)
    folder = output_dir(spark, f"score-{table_name}")
    next_scores, scored = score_and_merge(
        spark,
        _stored_table(result, table_name),
        _scores_of(spark, tables_dir, table_name),
        table(spark, tables_dir, "lexicon"),
        table_name,
        run_time(as_of, posts, comments),
        folder,
        rescore,
        since_days,
        model,
    )
    log.info("scored %d %s", scored, table_name)
    return next_scores


def score_posts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Next post sentiment table after scoring the unscored stored posts."""
    return _score_job(spark, tables_dir, "posts", as_of, False, scoring.DEFAULT_SINCE_DAYS)


def score_comments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Next comment sentiment table after scoring the unscored stored comments."""
    return _score_job(spark, tables_dir, "comments", as_of, False, scoring.DEFAULT_SINCE_DAYS)


def rescore_recent_posts(
    spark: SparkSession, tables_dir: str, as_of=None, since_days: int = scoring.DEFAULT_SINCE_DAYS
) -> DataFrame:
    """Next post sentiment table after re-scoring the window's posts."""
    return _score_job(spark, tables_dir, "posts", as_of, True, since_days)


def rescore_recent_comments(
    spark: SparkSession, tables_dir: str, as_of=None, since_days: int = scoring.DEFAULT_SINCE_DAYS
) -> DataFrame:
    """Next comment sentiment table after re-scoring the window's comments."""
    return _score_job(spark, tables_dir, "comments", as_of, True, since_days)


def upsert_post_sentiment(
    spark: SparkSession, tables_dir: str, as_of=None, since_days: int = scoring.DEFAULT_SINCE_DAYS
) -> DataFrame:
    """Merge of fresh whole post sentiment rows (here: a window re-score)
    into the post sentiment table; replaced rows lose every old value."""
    return rescore_recent_posts(spark, tables_dir, as_of, since_days)


def upsert_comment_sentiment(
    spark: SparkSession, tables_dir: str, as_of=None, since_days: int = scoring.DEFAULT_SINCE_DAYS
) -> DataFrame:
    """Merge of fresh whole comment sentiment rows into the comment
    sentiment table."""
    return rescore_recent_comments(spark, tables_dir, as_of, since_days)


def item_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id, text``: the first stored text of every item."""
    result = stored(spark, tables_dir)
    posts = scoring.item_text(result.tables.posts, "posts")
    comments = scoring.item_text(result.tables.comments, "comments")
    return posts.select(F.lit("post").alias("item_kind"), "item_id", "text").unionByName(
        comments.select(F.lit("comment").alias("item_kind"), "item_id", "text")
    )


def _unscored(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = stored(spark, tables_dir)
    posts = result.tables.posts.join(table(spark, tables_dir, "post_scores").select("post_id"), "post_id", "left_anti")
    comments = result.tables.comments.join(
        table(spark, tables_dir, "comment_scores").select("comment_id"), "comment_id", "left_anti"
    )
    return both_kinds(posts, comments)


def select_unscored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id`` of stored items without a sentiment row."""
    return _unscored(spark, tables_dir).select("item_kind", "item_id")


def select_rescore_window(
    spark: SparkSession, tables_dir: str, as_of=None, since_days: int = scoring.DEFAULT_SINCE_DAYS
) -> DataFrame:
    """``item_kind, item_id, created_utc`` of stored items created at or
    after ``as_of`` minus ``since_days`` days, scored or not."""
    posts, comments = raw_feed(spark, tables_dir)
    start = scoring.window_start(run_time(as_of, posts, comments), since_days)
    result = stored(spark, tables_dir)
    items = both_kinds(result.tables.posts, result.tables.comments)
    return items.where(F.col("created_utc") >= start).select("item_kind", "item_id", "created_utc")


def scan_for_scoring(
    spark: SparkSession,
    tables_dir: str,
    table_name: str = "posts",
    rescore: bool = False,
    since_days: int = scoring.DEFAULT_SINCE_DAYS,
    as_of=None,
) -> DataFrame:
    """``item_id, score, created_utc, text`` of the items a run of
    ``table_name`` must score."""
    current = _scores_of(spark, tables_dir, table_name)
    posts, comments = raw_feed(spark, tables_dir)
    clock = run_time(as_of, posts, comments) if rescore else None
    result = stored(spark, tables_dir)
    return scoring.scan_for_scoring(_stored_table(result, table_name), current, table_name, rescore, since_days, clock)


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id, pos, neg, neu, compound`` of every stored item."""
    texts = item_text(spark, tables_dir)
    return lex.score_items(texts, ["item_kind", "item_id"], "text", table(spark, tables_dir, "lexicon"))


def sentiment_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven sentiment columns for every unscored stored item, model off."""
    unscored = _unscored(spark, tables_dir)
    texts = unscored.select(
        "item_kind",
        "item_id",
        F.when(
            F.col("item_kind") == "post",
            F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit(""))),
        )
        .otherwise(F.coalesce("body", F.lit("")))
        .alias("text"),
    )
    scored = lex.score_items(texts, ["item_kind", "item_id"], "text", table(spark, tables_dir, "lexicon"))
    return scored.select(
        "item_kind",
        "item_id",
        F.col("pos").alias("vader_pos"),
        F.col("neg").alias("vader_neg"),
        F.col("neu").alias("vader_neu"),
        F.col("compound").alias("vader_compound"),
        F.lit(None).cast("string").alias("finbert_label"),
        F.lit(None).cast("double").alias("finbert_conf"),
        F.lit(None).cast("double").alias("finbert_signed"),
    )


def signed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_kind, item_id, label, conf, signed`` of every score row with a
    model label."""
    posts = table(spark, tables_dir, "post_scores")
    comments = table(spark, tables_dir, "comment_scores")
    rows = posts.select(F.lit("post").alias("item_kind"), F.col("post_id").alias("item_id"), "*").unionByName(
        comments.select(F.lit("comment").alias("item_kind"), F.col("comment_id").alias("item_id"), "*"),
        allowMissingColumns=True,
    )
    return rows.where(F.col("finbert_label").isNotNull()).select(
        "item_kind",
        "item_id",
        F.lower("finbert_label").alias("label"),
        F.col("finbert_conf").alias("conf"),
        signed(F.col("finbert_label"), F.col("finbert_conf")).alias("signed"),
    )


def model_sentiment(
    spark: SparkSession, tables_dir: str, model: ClassifierFactory = punctuation_classifier_factory
) -> DataFrame:
    """``item_kind, item_id, label, conf, signed`` from the model for every
    unscored stored item.  A simple stand-in serves as the model by default."""
    texts = item_text(spark, tables_dir).join(select_unscored(spark, tables_dir), ["item_kind", "item_id"], "left_semi")
    return texts.select("item_kind", "item_id", model_scores(F.col("text"), model).alias("m")).select(
        "item_kind", "item_id", "m.label", "m.conf", "m.signed"
    )


def score_items_with_model(
    spark: SparkSession, tables_dir: str, as_of=None, model: ClassifierFactory = punctuation_classifier_factory
) -> DataFrame:
    """Score unscored posts and comments with the lexicon and the model;
    write both next sentiment tables and return the new rows with their
    ``item_kind``."""
    posts, comments = raw_feed(spark, tables_dir)
    clock = run_time(as_of, posts, comments)
    result = stored(spark, tables_dir)
    lexicon = table(spark, tables_dir, "lexicon")
    folder = output_dir(spark, "score-with-model")
    for name in ("posts", "comments"):
        score_and_merge(
            spark, _stored_table(result, name), _scores_of(spark, tables_dir, name), lexicon, name, clock, folder,
            model=model,
        )
    new_posts = spark.read.parquet(f"{folder}/new_posts")
    new_comments = spark.read.parquet(f"{folder}/new_comments")
    return new_posts.select(
        F.lit("post").alias("item_kind"), F.col("post_id").alias("item_id"), *schemas.SCORE_VALUE_COLUMNS, "scored_at"
    ).unionByName(
        new_comments.select(
            F.lit("comment").alias("item_kind"),
            F.col("comment_id").alias("item_id"),
            *schemas.SCORE_VALUE_COLUMNS,
            "scored_at",
        )
    )


def backfill_model_scores(
    spark: SparkSession, tables_dir: str, as_of=None, model: ClassifierFactory = punctuation_classifier_factory
) -> DataFrame:
    """Classify stored items whose score rows lack a model score, and roll up
    again; the daily table afterwards.  A simple stand-in serves as the model
    by default."""
    clock = run_time(as_of, *raw_feed(spark, tables_dir))
    folder = output_dir(spark, "backfill")
    observations = observations_for_scoring(spark, tables_dir, folder)
    tables, scores = merged_observations(*observations), []
    for name, items in (("posts", tables.posts), ("comments", tables.comments)):
        current = _scores_of(spark, tables_dir, name)
        next_scores, classified = backfill(spark, items, current, name, clock, folder, model)
        log.info("classified %d %s", classified, name)
        scores.append(next_scores)
    textless = merged_observations(*observations, (["created_utc"], ["created_utc"]))
    daily = daily_table(textless, *scores, table(spark, tables_dir, "daily_history"))
    return persist(spark, daily, folder, "daily_sentiment")
