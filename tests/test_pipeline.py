"""Ingest, scoring selection and rollups end to end on a two-run feed with
hand-computed results, plus the merge laws on the tables with odd rows."""

import datetime as dt

import pytest
from compare import diff, spark_rows, write_tables

from tickerpulse import schemas
from tickerpulse.jobs import common
from tickerpulse.jobs import ingest as ingest_jobs
from tickerpulse.jobs import rollup as rollup_jobs
from tickerpulse.jobs import scoring as scoring_jobs
from tickerpulse.operators import rollup
from tickerpulse.plans import refresh
from tickerpulse.plans.ingest import ingest_feed
from tickerpulse.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Invented feed: three posts in run 1 (one re-observed, edited, in run 2) and their comments.
POSTS = [
    (1, 0, "stocks", "p1", None, "alice", "AAPL good", "AAPL beats MSFT", None, None, 10, 2, 1704110400.0),
    (1, 1, "wallstreetbets", "p2", None, None, "I love GME", None, None, None, -5, 1, 1704153599.0),
    (1, 2, "investing", "p3", None, "bob", None, None, None, None, None, None, 1704153600.0),
    (2, 3, "stocks", "p1", None, "carol", "AAPL good", "edited: NVDA", None, None, 30, 3, 1704110400.0),
]
COMMENTS = [
    (1, 0, "comment", "c1", "p1", "t3_p1", "bob", "AAPL bad", 10, 1704114000.0),
    (1, 1, "comment", "c2", "p1", "t1_c1", None, "agreed", 4, 1704117600.0),
    (1, 2, "comment", "c3", "p2", "t3_p2", "deleted", "$AAPL, GME", 2, 1704153600.0),
    (2, 3, "comment", "c1", "p1", "t3_p1", None, "[deleted]", 5, 1704114000.0),
    (2, 4, "comment", "c4", "p1", "t1_c2", "alice", "MSFT", 0, 1704121200.0),
]
SCORED_AT = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


def _score(key, compound, signed):
    return (key, 0.0, 0.0, 1.0, compound, None if signed is None else "x", None, signed, SCORED_AT)


POST_SCORES = [_score("p1", 0.5, None), _score("p2", 0.8, None), _score("p3", 0.0, None)]
COMMENT_SCORES = [
    _score("c1", -0.4, None),
    _score("c2", 0.3, None),
    _score("c3", 0.6, 0.0),
    _score("c4", 0.2, -0.5),
]

EXPECTED_DAILY = [
    (1, "AAPL", "2024-01-01", 0.05, 2, 20),
    (1, "AAPL", "2024-01-02", 0.0, 1, 2),
    (1, "GME", "2024-01-01", None, 1, 0),
    (1, "GME", "2024-01-02", 0.0, 1, 2),
    (1, "I", "2024-01-01", None, 1, 0),
    (1, "MSFT", "2024-01-01", 0.5, 1, 10),
    (2, "AAPL", "2024-01-01", 13 / 35, 2, 35),
    (2, "AAPL", "2024-01-02", 0.0, 1, 2),
    (2, "GME", "2024-01-01", None, 1, 0),
    (2, "GME", "2024-01-02", 0.0, 1, 2),
    (2, "I", "2024-01-01", None, 1, 0),
    (2, "MSFT", "2024-01-01", 0.5, 2, 30),
    (2, "NVDA", "2024-01-01", 0.5, 1, 30),
]


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("two-runs"),
        {"raw_posts": POSTS, "raw_comments": COMMENTS, "post_scores": POST_SCORES, "comment_scores": COMMENT_SCORES},
    )


def _dated(rows):
    return [(b, t, dt.date.fromisoformat(d), s, c, w) for b, t, d, s, c, w in rows]


def test_daily_after_each_run(spark, two_runs):
    got = spark_rows(rollup_jobs.daily_after_each_batch(spark, two_runs))
    assert diff(got, _dated(EXPECTED_DAILY)) is None


def test_unchanged_days_are_repeated_after_the_last_shuffle(spark):
    # Invented: one post, seen in the first of forty runs only.
    post = [("p1", 1, 0, 5, ["GME"])]
    obs = spark.createDataFrame(post, "post_id string, last_batch_id long, last_seq long, score long, tickers array<string>")
    facts = spark.createDataFrame([("p1", dt.date(2024, 1, 1), 0.5)], "post_id string, date date, s double")
    as_comment = {"post_id": "comment_id"}
    daily = rollup.daily_after_each_run(
        obs, obs.limit(0).withColumnsRenamed(as_comment), facts, facts.withColumnsRenamed(as_comment), list(range(1, 41))
    )
    assert spark_rows(daily) == [(run, "GME", dt.date(2024, 1, 1), 0.5, 1, 5) for run in range(1, 41)]
    above, found, _ = daily._jdf.queryExecution().executedPlan().toString().partition("Generate explode(sequence(")
    assert found and "Exchange hashpartitioning" not in above


def test_daily_sentiment_is_the_last_run(spark, two_runs):
    got = spark_rows(rollup_jobs.daily_sentiment(spark, two_runs))
    last = [r[1:] for r in _dated(EXPECTED_DAILY) if r[0] == 2]
    assert diff(got, last) is None


def test_stored_state_after_two_runs(spark, two_runs):
    result = common.stored(spark, two_runs)
    p1 = result.tables.posts.where("post_id = 'p1'").first()
    assert (p1["username"], p1["selftext"], p1["score"], p1["num_comments"]) == ("u_alice", "AAPL beats MSFT", 30, 3)
    assert sorted(p1["tickers"]) == ["AAPL", "MSFT", "NVDA"]
    c1 = result.tables.comments.where("comment_id = 'c1'").first()
    assert (c1["body"], c1["score"], c1["username"]) == ("AAPL bad", 5, "u_bob")
    authors = sorted(r["username"] for r in result.tables.authors.collect())
    assert authors == ["u_alice", "u_bob", "u_carol", "u_deleted"]
    assert result.tables.comments.where("parent_comment_id IS NOT NULL").count() == 0
    p3 = result.tables.posts.where("post_id = 'p3'").first()
    assert (p3["title"], p3["selftext"], p3["score"]) == ("", "", 0)


def test_observations_for_scoring_merge_to_the_stored_items(spark, two_runs):
    observations = common.observations_for_scoring(spark, two_runs, common.output_dir(spark, "test-observations"))
    assert not {"raw_json", "url", "permalink"} & {c for rows in observations for c in rows.columns}
    merged, stored = common.merged_observations(*observations), common.stored(spark, two_runs).tables
    assert diff(spark_rows(merged.posts), spark_rows(stored.posts.select(merged.posts.columns))) is None
    assert diff(spark_rows(merged.comments), spark_rows(stored.comments.select(merged.comments.columns))) is None


def test_selection_modes(spark, two_runs):
    as_of = "2024-01-15 23:59:59"
    unscored_posts = read_table(spark, two_runs, "post_scores").where("post_id = 'p2'")
    posts = common.stored(spark, two_runs).tables.posts
    from tickerpulse.operators import scoring

    clock = scoring.as_timestamp(as_of)
    unscored = scoring.scan_for_scoring(posts, unscored_posts, "posts")
    assert sorted(r["item_id"] for r in unscored.collect()) == ["p1", "p3"]
    window = scoring.scan_for_scoring(posts, unscored_posts, "posts", rescore=True, since_days=14, as_of=clock)
    assert sorted(r["item_id"] for r in window.collect()) == ["p2", "p3"]


def test_rescore_erases_model_scores(spark, two_runs):
    rescored = scoring_jobs.rescore_recent_comments(spark, two_runs, as_of="2024-01-02 00:00:00", since_days=1)
    rows = {r["comment_id"]: r for r in rescored.collect()}
    assert rows["c4"]["finbert_signed"] is None and rows["c3"]["finbert_signed"] is None
    assert rows["c4"]["scored_at"] != SCORED_AT.replace(tzinfo=None)


def _posts(df):
    return spark_rows(df.select(schemas.POSTS_COLUMNS))


def test_restart_equals_one_ingest(spark, odd_dir):
    once = _posts(ingest_jobs.ingest_feed(spark, odd_dir))
    assert diff(_posts(ingest_jobs.ingest_restart(spark, odd_dir, stop_after=1)), once) is None
    assert diff(_posts(ingest_jobs.ingest_restart(spark, odd_dir, stop_after=0)), once) is None


@pytest.mark.parametrize("split_at", [0, 2, 10**9])
def test_split_merges_equal_one_pass(spark, odd_dir, split_at):
    once = common.stored(spark, odd_dir)
    assert diff(_posts(ingest_jobs.upsert_posts(spark, odd_dir, split_at)), _posts(once.tables.posts)) is None
    comments = spark_rows(ingest_jobs.upsert_comments(spark, odd_dir, split_at))
    assert diff(comments, spark_rows(once.tables.comments.select(schemas.COMMENTS_COLUMNS))) is None
    links = spark_rows(ingest_jobs.link_comment_tickers(spark, odd_dir, split_at))
    assert diff(links, spark_rows(once.tables.comment_tickers)) is None
    authors = spark_rows(ingest_jobs.upsert_authors(spark, odd_dir, split_at))
    assert diff(authors, spark_rows(once.tables.authors)) is None


def test_merging_twice_changes_nothing(spark, odd_dir):
    from tickerpulse.operators import ingest as merge
    from tickerpulse.operators import feed

    posts, comments = common.raw_feed(spark, odd_dir)
    obs = merge.post_observations(feed.kept_posts(posts))
    once = merge.merge_posts(None, obs)
    twice = merge.merge_posts(once, obs)
    assert diff(spark_rows(twice), spark_rows(once)) is None


def test_last_run_equals_full_refresh(spark, odd_dir):
    per_run = rollup_jobs.daily_after_each_batch(spark, odd_dir)
    last = per_run.agg({"after_batch": "max"}).first()[0]
    posts, comments = common.raw_feed(spark, odd_dir)
    clock = common.feed_clock(posts, comments)
    result = common.stored(spark, odd_dir)
    lexicon = read_table(spark, odd_dir, "lexicon")
    scores_p = refresh.effective_scores(result.tables.posts, read_table(spark, odd_dir, "post_scores"), lexicon, "posts", clock)
    scores_c = refresh.effective_scores(
        result.tables.comments, read_table(spark, odd_dir, "comment_scores"), lexicon, "comments", clock
    )
    fresh = refresh.daily_table(result.tables, scores_p, scores_c, None)
    got = spark_rows(per_run.where(per_run.after_batch == last).drop("after_batch"))
    assert diff(got, spark_rows(fresh)) is None


def test_daily_laws(spark, odd_dir):
    rows = rollup_jobs.daily_sentiment(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert (r["sentiment"] is None) == (r["weight_sum"] == 0)
        if r["sentiment"] is not None:
            assert -1 - 1e-12 <= r["sentiment"] <= 1 + 1e-12


def test_community_counts_add_up(spark, odd_dir):
    community = rollup_jobs.community_daily_sentiment(spark, odd_dir)
    summed = community.groupBy("ticker", "date").agg({"count": "sum", "weight_sum": "sum"})
    daily = rollup_jobs.daily_sentiment(spark, odd_dir).select("ticker", "date", "count", "weight_sum")
    assert diff(spark_rows(summed), spark_rows(daily)) is None


def test_rollup_ignores_session_time_zone(spark, odd_dir):
    before = spark_rows(rollup_jobs.daily_sentiment(spark, odd_dir))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = spark_rows(rollup_jobs.daily_sentiment(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert diff(after, before) is None


def test_no_python_and_no_cartesian_in_rollup(spark, odd_dir):
    plan = rollup_jobs.daily_sentiment(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_unweighted_mentions_count(spark, two_runs):
    mentions = rollup_jobs.union_mentions(spark, two_runs)
    assert mentions.where("ticker = 'I'").count() == 1
    assert rollup.daily_rollup(mentions).where("ticker = 'GME'").count() == 2


def test_every_run_equals_a_refresh_of_the_feed_so_far(spark, odd_dir):
    per_run = rollup_jobs.daily_after_each_batch(spark, odd_dir)
    posts, comments = common.raw_feed(spark, odd_dir)
    clock = common.feed_clock(posts, comments)
    lexicon = read_table(spark, odd_dir, "lexicon")
    runs = sorted(r[0] for r in per_run.select("after_batch").distinct().collect())
    assert len(runs) >= 2
    for run in runs:
        result = ingest_feed(spark, posts.where(posts.batch_id <= run), comments.where(comments.batch_id <= run))
        scores_p = refresh.effective_scores(result.tables.posts, read_table(spark, odd_dir, "post_scores"), lexicon, "posts", clock)
        scores_c = refresh.effective_scores(
            result.tables.comments, read_table(spark, odd_dir, "comment_scores"), lexicon, "comments", clock
        )
        expected = spark_rows(refresh.daily_table(result.tables, scores_p, scores_c, None))
        got = spark_rows(per_run.where(per_run.after_batch == run).drop("after_batch"))
        assert diff(got, expected) is None, run
