"""Boundaries of words, instants and look-back windows, and writes that were stopped midway."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tickerpulse.functions.text import extract_tickers
from tickerpulse.functions.time import epoch_to_timestamp
from tickerpulse.jobs import common, ingest
from tickerpulse.operators.scoring import window_start
from tickerpulse.plans.ingest import RunStore
from tickerpulse.streaming.feed import ScoreState


def test_tickers_are_whole_words(spark):
    # U+1D400 and U+20000 are letters of two code units; the rocket is not a letter.
    cases = {"\U0001d400AMD": [], "\U00020000AMD": [], "🚀AMD🚀": ["AMD"], "$GME,GME TSLAQQ A_B": ["GME"], "É AB²": [], "": []}
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r[0]: r[1] for r in rows.select("text", extract_tickers(F.col("text"))).collect()} == cases


def test_fractional_epochs_round_exactly(spark):
    chance = random.Random(4)
    epochs = [chance.uniform(1.6e9, 1.9e9) for _ in range(2000)] + [0.0, -0.25, 1772366400.0]
    rows = spark.createDataFrame([(e,) for e in epochs], "e double")
    got = {r[0]: r[1] for r in rows.select("e", F.unix_micros(epoch_to_timestamp(F.col("e")))).collect()}
    assert got == {e: round(Fraction(e) * 1_000_000) for e in epochs}


def test_window_is_whole_days_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        as_of = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc).timestamp())))
        seconds = spark.range(1).select(F.unix_micros(as_of) - F.unix_micros(window_start(as_of, 14))).first()[0] / 1e6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 14 * 86400


def test_a_run_stopped_inside_its_commit_is_applied_again(spark, small_dir):
    state = common.output_dir(spark, "test-unfinished")
    first = min(r[0] for r in common.raw_feed(spark, small_dir)[0].select("batch_id").distinct().collect())
    # What a stop inside the commit leaves behind: the folder, but no finished file.
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/commits/_temporary")
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    store = RunStore(spark, state)
    assert store.committed_runs() == []
    store.apply_runs([first], *common.raw_feed(spark, small_dir))
    assert store.committed_runs() == [first]
    assert store.tables().posts.count() > 0


def test_unfinished_scores_are_ignored(spark):
    state = common.output_dir(spark, "test-scores")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/posts/epoch-0-a/_temporary")
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    assert ScoreState(spark, state).rows("posts") is None


def test_requested_communities_get_one_row_each(spark, small_dir):
    rows = ingest.upsert_communities(spark, small_dir, ["stocks", "never_listed", "stocks"]).collect()
    assert sorted(r["community"] for r in rows) == ["never_listed", "stocks"]
    assert len({r["community_id"] for r in rows}) == 2
