"""Landed directory files and run-by-run restarts from partial state."""

from compare import diff, spark_rows

from tickerpulse import schemas, storage
from tickerpulse.jobs import common
from tickerpulse.operators import directory
from tickerpulse.operators.ingest import merge_posts, post_observations
from tickerpulse.operators import feed
from tickerpulse.plans.ingest import RunStore, ingest_feed, ingest_run_by_run, run_ids
from tickerpulse.sources.directory import read_directory_files

# Invented directory files; the second uses CR LF line ends and a different header.
NASDAQ = "Symbol|Security Name|ETF\nAAPL|Plain|N\nQQQ|Fund|Y\nFile Creation Time: 0101202400:00||\n"
OTHER = "ACT Symbol|Security Name|ETF\r\nIBM|Plain|N\r\nFile Creation Time: 0101202400:00||\r\n"


def test_read_directory_files(spark, tmp_path):
    (tmp_path / "nasdaqlisted.txt").write_text(NASDAQ, encoding="utf-8")
    (tmp_path / "otherlisted.txt").write_text(OTHER, encoding="utf-8")
    lines = read_directory_files(
        spark, {"nasdaqlisted": str(tmp_path / "nasdaqlisted.txt"), "otherlisted": str(tmp_path / "otherlisted.txt")}
    )
    got = {(r["file"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got[("otherlisted", 2)] == "IBM|Plain|N" and got[("nasdaqlisted", 4)].startswith("File Creation Time:")
    parsed = directory.scan_directory(lines)
    symbols = directory.distinct_symbols(directory.valid_symbols(parsed, ("Symbol", "ACT Symbol")))
    assert sorted(r["symbol"] for r in symbols.collect()) == ["AAPL", "IBM"]


def test_resume_after_a_run_stopped_before_its_commit(spark, odd_dir):
    posts, comments = common.raw_feed(spark, odd_dir)
    runs = run_ids(posts, comments)
    assert len(runs) >= 2
    state = common.output_dir(spark, "test-runs")
    ingest_run_by_run(spark, posts, comments, state, stop_after=1)
    # A run that wrote part of its delta and stopped before committing.
    partial = merge_posts(None, post_observations(feed.kept_posts(posts.where(posts.batch_id == runs[1])))).limit(1)
    storage.write_table(partial, f"{state}/deltas/stopped/posts")
    store = RunStore(spark, state)
    assert store.committed_runs() == runs[:1]
    store = ingest_run_by_run(spark, posts, comments, state)
    assert store.committed_runs() == runs
    once = common.stored(spark, odd_dir).tables.posts.select(schemas.POSTS_COLUMNS)
    assert diff(spark_rows(store.tables().posts.select(schemas.POSTS_COLUMNS)), spark_rows(once)) is None
    # Applying a committed run again changes nothing.
    store.apply_runs(runs[:1], posts, comments)
    assert diff(spark_rows(store.tables().posts.select(schemas.POSTS_COLUMNS)), spark_rows(once)) is None


def test_runs_applied_together_and_replaced_equal_one_ingest(spark, odd_dir):
    posts, comments = common.raw_feed(spark, odd_dir)
    runs = run_ids(posts, comments)
    store = RunStore(spark, common.output_dir(spark, "test-together"))
    # The last run arrives in two parts: first without half of its rows, then whole.
    half = (posts.batch_id != runs[-1]) | (posts.seq % 2 == 0)
    store.apply_runs(runs, posts.where(half), comments, version=0)
    store.apply_runs(runs[-1:], posts, comments, version=1)
    assert store.committed_runs() == runs
    once = common.stored(spark, odd_dir).tables
    assert diff(spark_rows(store.tables().posts), spark_rows(once.posts)) is None
    assert diff(spark_rows(store.tables().comments), spark_rows(once.comments)) is None


def test_a_backlog_is_derived_in_few_passes_and_committed_run_by_run(spark):
    # Invented feed: one post seen again in each of seven runs, with a new comment each time.
    posts = spark.createDataFrame(
        [(run, 0, "stocks", "p1", None, "ann", f"GME {run}", None, None, None, run, run, 1704110400.0) for run in range(1, 8)],
        schemas.RAW_POSTS,
    )
    comments = spark.createDataFrame(
        [(run, 0, "comment", f"c{run}", "p1", "t3_p1", "bob", "AMC", run, 1704114000.0) for run in range(1, 8)],
        schemas.RAW_COMMENTS,
    )
    once = ingest_feed(spark, posts, comments).tables
    for runs_per_pass, passes in ((50, 2), (3, 3)):
        state = common.output_dir(spark, "test-backlog")
        assert ingest_run_by_run(spark, posts, comments, state, stop_after=1).committed_runs() == [1]
        store = ingest_run_by_run(spark, posts, comments, state, runs_per_pass=runs_per_pass)
        assert store.committed_runs() == list(range(1, 8))
        assert len(storage.list_dirs(spark, f"{state}/deltas")) == passes
        assert diff(spark_rows(store.tables().posts), spark_rows(once.posts)) is None
        assert diff(spark_rows(store.tables().comments), spark_rows(once.comments)) is None


def test_each_run_has_a_commit_of_its_own_in_order(spark, small_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    store.apply_runs([3, 1, 2], *common.raw_feed(spark, small_dir))
    commits = sorted(str(p) for p in (tmp_path / "commits").glob("part-*"))
    assert [[r["run"] for r in spark.read.parquet(path).collect()] for path in commits] == [[1], [2], [3]]
