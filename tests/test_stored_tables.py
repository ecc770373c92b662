"""Stored tables: refreshes that take up where earlier ones left off, and
erasures that later runs respect."""

import pytest
from compare import diff, spark_rows, write_tables
from pyspark.sql import functions as F

from tickerpulse.jobs import rollup
from tickerpulse.jobs.common import feed_clock, output_dir, raw_feed
from tickerpulse.plans import refresh
from tickerpulse.plans.stored_tables import StoredTables
from tickerpulse.sources.tables import read_table


def new_store(spark, folder, given=("post_scores", "comment_scores", "daily_history")):
    store = StoredTables(spark, output_dir(spark, "test-store"))
    for name in given:
        store.put(name.replace("daily_history", "daily_sentiment"), read_table(spark, folder, name))
    store.commit()
    return store


@pytest.mark.parametrize("splits", [[], [-1], [10**9], [30, 60]])
def test_refresh_in_parts_equals_one_full_refresh(spark, odd_dir, splits):
    posts, comments = raw_feed(spark, odd_dir)
    lexicon, clock = read_table(spark, odd_dir, "lexicon"), feed_clock(posts, comments)
    low, high = posts.agg(F.min("batch_id"), F.max("batch_id")).first()
    cuts = [low - 1, *[low + (high - low) * s // 90 if 0 < s < 90 else s for s in splits], None]
    store = new_store(spark, odd_dir)
    for first, last in zip(cuts, cuts[1:]):
        runs = F.col("batch_id") >= F.lit(first)
        runs = runs if last is None else runs & (F.col("batch_id") < last)
        refresh.refresh_stored(store, posts.where(runs), comments.where(runs), lexicon, clock)
    expected = spark_rows(rollup.full_refresh(spark, odd_dir))
    assert diff(spark_rows(store.read("daily_sentiment")), expected) is None
    if len(splits) == 2:
        again = refresh.refresh_stored(store, posts, comments, lexicon, clock)
        assert (again["posts_scored"], again["comments_scored"]) == (0, 0)
        assert diff(spark_rows(store.read("daily_sentiment")), expected) is None


# Invented feed: a post and a comment that are deleted later, and a removal that was undone.
POSTS = [
    (1, 0, "stocks", "p1", None, "alice", "AAPL", "buy AAPL", "u", "l", 10, 2, 1704110400.0),
    (1, 1, "stocks", "p2", None, "bob", "GME", "[removed]", "u", "l", 5, 2, 1704110400.0),
    (2, 0, "stocks", "p1", None, None, "AAPL", "[removed]", "u", "l", 20, 3, 1704110400.0),
    (2, 1, "stocks", "p2", None, "bob", "GME", "back again", "u", "l", 6, 2, 1704110400.0),
]
COMMENTS = [
    (1, 0, "comment", "c1", "p1", "t3_p1", "carol", "MSFT!", 1, 1704110400.0),
    (1, 1, "comment", "c2", "p1", "t3_p1", "dave", "TSLA", 1, 1704110400.0),
    (2, 0, "comment", "c1", "p1", "t3_p1", None, "[deleted]", 2, 1704110400.0),
    (2, 1, "comment", "c2", "p1", "t3_p1", None, "TSLA", 2, 1704110400.0),
]


def test_erased_content_stays_erased(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "feed", {"raw_posts": POSTS, "raw_comments": COMMENTS})
    posts, comments = raw_feed(spark, folder)
    lexicon, clock = read_table(spark, folder, "lexicon"), feed_clock(posts, comments)
    store = new_store(spark, folder)
    refresh.refresh_stored(store, posts, comments, lexicon, clock)
    erased = {tuple(r) for r in refresh.erase_deleted(store, posts, comments).collect()}
    assert erased == {("post", "p1", "[removed]", 1, True), ("comment", "c1", "[deleted]", 1, True)}

    def check():
        assert {r["username"] for r in store.read("authors").collect()} == {"u_bob", "u_dave", "u_deleted"}
        p1 = store.read("posts").where("post_id = 'p1'").first()
        assert (p1["title"], p1["selftext"], p1["username"], p1["raw_json"], p1["score"]) == ("", "", "u_deleted", None, 20)
        assert store.read("comments").where("comment_id = 'c1'").first()["body"] == ""
        assert {r["ticker"] for r in store.read("post_tickers").collect()} == {"GME"}
        assert {r["ticker"] for r in store.read("comment_tickers").collect()} == {"TSLA"}
        assert {r["post_id"] for r in store.read("post_scores").collect()} == {"p2"}

    check()
    refresh.refresh_stored(store, posts, comments, lexicon, clock)  # the same runs once more
    check()


def test_readers_see_only_committed_versions(spark):
    store = StoredTables(spark, output_dir(spark, "test-versions"))
    assert store.version() is None and store.read("a") is None
    store.put("a", spark.range(3))
    other = StoredTables(spark, store.root)
    assert other.read("a") is None
    assert store.commit() == 1 and other.read("a").count() == 3
    store.put("b", spark.range(1))
    store.commit()
    assert other.read("a").count() == 3 and set(other.paths(1)) == {"a"} and set(other.paths()) == {"a", "b"}
