"""Selecting items to score, building sentiment rows and merging them.

Scoring is incremental: the unscored mode picks stored items without a
sentiment row (an anti-join, at any age); the rescore mode picks items
created within a look-back window, scored or not.  The two never mix.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse import schemas
from tickerpulse.functions.text import comment_text, post_text
from tickerpulse.operators import lexicon as lex
from tickerpulse.operators.model import ClassifierFactory, with_model_columns

#: Score-table key column and text expression per item kind.
ITEM_KINDS = {
    "posts": ("post", "post_id", lambda: post_text(F.col("title"), F.col("selftext"))),
    "comments": ("comment", "comment_id", lambda: comment_text(F.col("body"))),
}

DEFAULT_SINCE_DAYS = 14


def _kind(table: str):
    if table not in ITEM_KINDS:
        raise ValueError(f"table must be 'posts' or 'comments', not {table!r}")
    return ITEM_KINDS[table]


def as_timestamp(as_of) -> Column:
    """A timestamp literal for ``as_of``: a ``datetime`` (naive means UTC)
    or an ISO string in UTC, e.g. ``'2026-06-02 00:00:00'``."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def item_text(stored: DataFrame, table: str) -> DataFrame:
    """``item_id, text`` of stored items: the first stored text."""
    _, key, text = _kind(table)
    return stored.select(F.col(key).alias("item_id"), text().alias("text"))


def scan_for_scoring(
    stored: DataFrame,
    scores: DataFrame | None,
    table: str,
    rescore: bool = False,
    since_days: int = DEFAULT_SINCE_DAYS,
    as_of: Column | None = None,
) -> DataFrame:
    """Stored items a scoring run must score: ``item_id, score,
    created_utc, text``."""
    _, key, text = _kind(table)
    if rescore:
        if as_of is None:
            raise ValueError("rescore mode needs as_of")
        picked = stored.where(F.col("created_utc") >= window_start(as_of, since_days))
    elif scores is None:
        picked = stored
    else:
        picked = stored.join(scores.select(F.col(key)), key, "left_anti")
    return picked.select(
        F.col(key).alias("item_id"),
        F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score"),
        "created_utc",
        text().alias("text"),
    )


def window_start(as_of: Column, since_days: int) -> Column:
    """``as_of`` minus ``since_days`` days of 24 hours (the boundary is
    included), also across a clock change in the session's zone."""
    return F.timestamp_micros(F.unix_micros(as_of.cast("timestamp")) - F.lit(since_days * 86_400_000_000))


def sentiment_rows(
    selected: DataFrame,
    lexicon: DataFrame,
    model: ClassifierFactory | None = None,
) -> DataFrame:
    """The seven sentiment columns for selected ``item_id, text`` rows.

    ``model`` is a classifier factory (see :mod:`tickerpulse.operators.model`);
    when it is None the three model columns are NULL of their types.
    """
    scored = lex.score_items(selected, ["item_id", "text"], "text", lexicon)
    out = with_model_columns(scored, "text", model)
    return out.select(
        "item_id",
        F.col("pos").alias("vader_pos"),
        F.col("neg").alias("vader_neg"),
        F.col("neu").alias("vader_neu"),
        F.col("compound").alias("vader_compound"),
        "finbert_label",
        "finbert_conf",
        "finbert_signed",
    )


def stamp(rows: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Score-table rows: key column, seven values, ``scored_at = as_of``."""
    _, key, _ = _kind(table)
    return rows.select(
        F.col("item_id").alias(key), *schemas.SCORE_VALUE_COLUMNS, as_of.cast("timestamp").alias("scored_at")
    )


def replace_rows(current: DataFrame | None, incoming: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not incoming, plus every incoming row
    as it is (every value replaced, NULLs included).  Idempotent."""
    if current is None:
        return incoming
    kept = current.join(incoming.select(*key_cols), key_cols, "left_anti")
    return kept.unionByName(incoming.select(current.columns))


def add_new_rows(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Append rows whose keys are known to be absent from ``current``."""
    if current is None:
        return incoming
    return current.unionByName(incoming.select(current.columns))
