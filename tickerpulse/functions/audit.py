"""Audit JSON kept with each stored post and comment.

Values are the raw observation's, before any defaulting: NULL stays null,
except the author, which an absent account renders as the string 'None'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _raw_author(author: Column) -> Column:
    return F.coalesce(author, F.lit("None"))


def post_raw_json(
    id: Column,
    community: Column,
    author: Column,
    title: Column,
    selftext: Column,
    url: Column,
    permalink: Column,
    score: Column,
    num_comments: Column,
) -> Column:
    """Nine-key object; the post's own community is stored under 'subreddit'."""
    payload = F.struct(
        id.alias("id"),
        community.alias("subreddit"),
        _raw_author(author).alias("author"),
        title.alias("title"),
        selftext.alias("selftext"),
        url.alias("url"),
        permalink.alias("permalink"),
        score.alias("score"),
        num_comments.alias("num_comments"),
    )
    return F.to_json(payload, _KEEP_NULLS)


def comment_raw_json(
    id: Column, post_id: Column, author: Column, body: Column, score: Column, created_utc: Column
) -> Column:
    """Six-key object; ``created_utc`` stays the epoch-seconds number."""
    payload = F.struct(
        id.alias("id"),
        post_id.alias("post_id"),
        _raw_author(author).alias("author"),
        body.alias("body"),
        score.alias("score"),
        created_utc.alias("created_utc"),
    )
    return F.to_json(payload, _KEEP_NULLS)
