"""What scoring writes and which audit records are kept, against rows written by hand."""

import datetime as dt
import json

import pytest
from compare import diff, spark_rows, write_tables

from tickerpulse.jobs import feed, scoring

CREATED = 1704110400.0  # 2024-01-01 12:00 UTC
AS_OF = "2024-01-10 00:00:00"
BEFORE, NOW = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 10)

# Invented feed with one word of known valence: 'good' (2.0), so that scores can be worked out by hand.
POSTS = [
    (1, 0, "stocks", "new", "Stocks", "ann", "good", None, None, "/r/1", 3, None, CREATED),
    (1, 1, "stocks", "old", None, None, 'say "hi"', "é\n", "u", None, None, 2, CREATED),
    (1, 2, "stocks", None, None, None, "no id", "", "", "", 1, 1, CREATED),
]
COMMENTS = [
    (1, 0, "comment", "c1", "new", "t3_new", None, "good day", 4, CREATED),
    (1, 1, "comment", "c2", "new", "t1_c1", "bob", None, None, CREATED + 0.5),
    (1, 2, "more", "c3", "new", None, None, None, None, None),
]
LEXICON = [("good", 2.0, "valence")]
OLD_ROW = (0.1, 0.2, 0.7, -0.3, "negative", 0.9, -0.9, BEFORE.replace(tzinfo=dt.timezone.utc))

# 2 / sqrt(4 + 15); a valence of 2 weighs 3, any other token 1.
GOOD = round(2 / 19**0.5, 4)
ALONE, WITH_NEUTRAL, NO_TOKENS = (1.0, 0.0, 0.0, GOOD), (0.75, 0.0, 0.25, GOOD), (0.0, 0.0, 0.0, 0.0)
ONLY_NEUTRAL = (0.0, 0.0, 1.0, 0.0)
OFF = (None, None, None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = {
        "raw_posts": POSTS,
        "raw_comments": COMMENTS,
        "lexicon": LEXICON,
        "post_scores": [("old", *OLD_ROW), ("gone", *OLD_ROW)],
        "comment_scores": [("c1", *OLD_ROW)],
    }
    return write_tables(spark, tmp_path_factory.mktemp("scored"), rows)


def plain(df):
    """Rows by key; times as naive UTC."""
    return {r[0]: r[1:] for r in spark_rows(df.withColumn("scored_at", df["scored_at"].cast("double")))}


def at(time):
    return time.replace(tzinfo=dt.timezone.utc).timestamp()


def test_only_new_items_are_scored(spark, tables):
    kept = (*OLD_ROW[:-1], at(BEFORE))
    assert plain(scoring.score_posts(spark, tables, AS_OF)) == {
        "old": kept, "gone": kept, "new": (*ALONE, *OFF, at(NOW)),
    }
    assert plain(scoring.score_comments(spark, tables, AS_OF)) == {"c1": kept, "c2": (*NO_TOKENS, *OFF, at(NOW))}


def test_new_score_rows_replace_every_value(spark, tables):
    got = plain(scoring.upsert_post_sentiment(spark, tables, AS_OF))
    assert got == {
        "gone": (*OLD_ROW[:-1], at(BEFORE)),
        "new": (*ALONE, *OFF, at(NOW)),
        "old": (*ONLY_NEUTRAL, *OFF, at(NOW)),
    }
    assert plain(scoring.upsert_comment_sentiment(spark, tables, AS_OF)) == {
        "c1": (*WITH_NEUTRAL, *OFF, at(NOW)), "c2": (*NO_TOKENS, *OFF, at(NOW)),
    }


def test_sentiment_columns_without_a_model(spark, tables):
    expected = [("post", "new", *ALONE, *OFF), ("comment", "c2", *NO_TOKENS, *OFF)]
    assert diff(spark_rows(scoring.sentiment_columns(spark, tables)), expected) is None


def test_audit_records(spark, tables):
    posts = {r["seq"]: json.loads(r["raw_json"]) for r in feed.post_raw_json(spark, tables).collect()}
    assert posts == {
        0: {"id": "new", "subreddit": "Stocks", "author": "ann", "title": "good", "selftext": None, "url": None,
            "permalink": "/r/1", "score": 3, "num_comments": None},
        1: {"id": "old", "subreddit": None, "author": "None", "title": 'say "hi"', "selftext": "é\n", "url": "u",
            "permalink": None, "score": None, "num_comments": 2},
    }
    comments = {r["seq"]: json.loads(r["raw_json"]) for r in feed.comment_raw_json(spark, tables).collect()}
    assert comments == {
        0: {"id": "c1", "post_id": "new", "author": "None", "body": "good day", "score": 4, "created_utc": CREATED},
        1: {"id": "c2", "post_id": "new", "author": "bob", "body": None, "score": None, "created_utc": CREATED + 0.5},
    }
