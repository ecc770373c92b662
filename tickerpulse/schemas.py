"""Declared schemas of the landed feed, the stored tables and the reports.

Readers apply these instead of inferring types, so a file whose column has
the wrong type fails at scan time instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_POSTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("listing", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)

RAW_COMMENTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
    ]
)

_SCORE_COLUMNS = [
    T.StructField("vader_pos", T.DoubleType()),
    T.StructField("vader_neg", T.DoubleType()),
    T.StructField("vader_neu", T.DoubleType()),
    T.StructField("vader_compound", T.DoubleType()),
    T.StructField("finbert_label", T.StringType()),
    T.StructField("finbert_conf", T.DoubleType()),
    T.StructField("finbert_signed", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
]

POST_SCORES = T.StructType([T.StructField("post_id", T.StringType())] + _SCORE_COLUMNS)
COMMENT_SCORES = T.StructType([T.StructField("comment_id", T.StringType())] + _SCORE_COLUMNS)

#: The seven score columns, in stored order (``scored_at`` is the eighth).
SCORE_VALUE_COLUMNS = [f.name for f in _SCORE_COLUMNS if f.name != "scored_at"]

DAILY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("weight_sum", T.LongType()),
    ]
)

DIRECTORY_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STOP_SYMBOLS = T.StructType([T.StructField("symbol", T.StringType())])

LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("role", T.StringType()),
    ]
)

#: Schemas of the landed and reference tables, by table name.
TABLES = {
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
    "post_scores": POST_SCORES,
    "comment_scores": COMMENT_SCORES,
    "daily_history": DAILY,
    "directory_lines": DIRECTORY_LINES,
    "stop_symbols": STOP_SYMBOLS,
    "lexicon": LEXICON,
}

#: Columns of the stored posts table, as reports show it.
POSTS_COLUMNS = [
    "post_id",
    "community",
    "username",
    "title",
    "selftext",
    "url",
    "permalink",
    "score",
    "num_comments",
    "created_utc",
    "raw_json",
]

#: Columns of the stored comments table, as reports show it.
COMMENTS_COLUMNS = [
    "comment_id",
    "post_id",
    "username",
    "body",
    "score",
    "created_utc",
    "parent_comment_id",
    "raw_json",
]

DAILY_COLUMNS = [f.name for f in DAILY.fields]
