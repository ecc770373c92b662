"""Erasing what authors or moderators have deleted.

The ingest keeps the first content of an item for ever.  An item whose latest
observation reads '[deleted]' or '[removed]' must lose it: its row stays, so
that threads hold together, but without text, author, links or score.  The
list of erased items is kept with the tables; merges consult it, so that
neither a later run nor a repeated one brings the content back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import author_username
from tickerpulse.operators import feed

#: Texts that stand in for deleted content.
MARKERS = ("[deleted]", "[removed]")

#: Key and text columns of stored items, by kind.
_TEXTS = {"post": ("post_id", ["title", "selftext", "url", "permalink"]), "comment": ("comment_id", ["body"])}


def _latest_marker(rows: DataFrame, text: str, kind: str) -> DataFrame:
    """Items whose latest observation has a marker for its text.  Only keys
    and markers are shuffled, combined map-side."""
    marker = F.when(F.col(text).isin(*MARKERS), F.col(text))
    latest = rows.groupBy(F.col("id").alias("item_id")).agg(F.max_by(marker, F.struct("batch_id", "seq")).alias("marker"))
    return latest.where("marker IS NOT NULL").select(F.lit(kind).alias("item_kind"), "item_id", "marker")


def deleted_items(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """``item_kind, item_id, marker`` over all valid rows, whatever their
    listing or rank."""
    return _latest_marker(feed.valid_posts(raw_posts), "selftext", "post").unionByName(
        _latest_marker(feed.valid_comments(raw_comments), "body", "comment")
    )


def keys_of(erased: DataFrame, kind: str) -> DataFrame:
    """The erased items of one kind, under their stored key's name."""
    return erased.where(F.col("item_kind") == kind).select(F.col("item_id").alias(_TEXTS[kind][0]))


def without_content(rows: DataFrame, erased: DataFrame, kind: str) -> DataFrame:
    """Rows in stored form, those of erased items with empty texts, the
    deleted user, no audit record and no links.  Counters stay."""
    key, texts = _TEXTS[kind]
    nobody = author_username(F.lit(None).cast("string"))
    emptied: dict[str, Column] = {c: F.lit("") for c in texts} | {
        "username": nobody,
        "usernames": F.array(nobody),
        "raw_json": F.lit(None).cast("string"),
        "tickers": F.array().cast("array<string>"),
    }
    marked = rows.join(keys_of(erased, kind).withColumn("_erased", F.lit(True)), key, "left")
    return marked.select(
        *[F.when(F.col("_erased"), emptied[c]).otherwise(F.col(c)).alias(c) if c in emptied else F.col(c) for c in rows.columns]
    )


def erased_report(deleted: DataFrame, posts: DataFrame, comments: DataFrame, post_scores: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """``item_kind, item_id, marker, links, scored`` of every stored item
    among ``deleted``: the ticker links and score row that it loses."""
    parts = []
    for kind, items, scores in (("post", posts, post_scores), ("comment", comments, comment_scores)):
        key = _TEXTS[kind][0]
        held = items.select(F.col(key).alias("item_id"), F.size("tickers").cast("long").alias("links"))
        scored = scores.select(F.col(key).alias("item_id"), F.lit(True).alias("scored"))
        found = deleted.where(F.col("item_kind") == kind).join(held, "item_id").join(scored, "item_id", "left")
        parts.append(found.select("item_kind", "item_id", "marker", "links", F.coalesce("scored", F.lit(False)).alias("scored")))
    return parts[0].unionByName(parts[1])
