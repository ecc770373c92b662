"""Ingest: landed feed snapshots into the seven keyed tables.

Steps: validate (quarantine what cannot be stored) -> target listings ->
first ``limit`` posts per run and listing -> comments of kept post rows ->
keyed merges (first content, latest counters, growing links) -> dimensions.

Run-by-run ingest keeps a log-structured store: the kept observations of
one or more runs, already collapsed to one row per item and run, are written
once as a delta and then committed.  The current tables are
the merge of every committed delta; because the merge is associative and
idempotent, that equals one ingest over all runs, whatever the order in
which runs were applied, and a run applied twice changes nothing.  A run
costs one write of its own rows, never a rewrite of the whole table.

What a run adds depends on its own rows alone, so the deltas of many runs are
derived in one pass; each run then joins the tables by a commit of its own, in
ascending order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import storage
from tickerpulse.functions.text import author_username, dimension_id
from tickerpulse.operators import feed
from tickerpulse.operators.ingest import (
    STORED_COMMENTS_COLUMNS,
    STORED_POSTS_COLUMNS,
    IngestTables,
    comment_observations,
    merge_comments,
    merge_ingest,
    merge_posts,
    post_observations,
    with_dimensions,
)

#: Runs whose deltas are derived in one pass, and so the most that a restart derives again.
RUNS_PER_PASS = 50

TABLE_NAMES = ("posts", "comments", "authors", "communities", "tickers", "post_tickers", "comment_tickers")


@dataclass
class IngestResult:
    tables: IngestTables
    quarantine: DataFrame
    kept_posts: DataFrame
    kept_comments: DataFrame


def ingest_feed(
    spark: SparkSession,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    current: IngestTables | None = None,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
) -> IngestResult:
    """Merge the feed into ``current`` (or an empty state).  Lazy: nothing
    runs until a table is used or written."""
    posts_kept = feed.kept_posts(raw_posts, targets, limit)
    comments_kept = feed.kept_comments(raw_comments, posts_kept)
    tables = merge_ingest(spark, current, posts_kept, comments_kept, targets)
    return IngestResult(tables, feed.quarantine(raw_posts, raw_comments), posts_kept, comments_kept)


def resolve_dimension_ids(kept_posts: DataFrame, kept_comments: DataFrame) -> DataFrame:
    """``source, batch_id, seq, community_id, author_id, post_id`` per kept
    observation.  A comment takes the community of the post observation it
    was listed under (the first one of its run, should there be two)."""
    posts = kept_posts.dropDuplicates(["batch_id", "seq"])
    listing_of = posts.groupBy("batch_id", F.col("id").alias("post_id")).agg(
        F.min_by("listing", "seq").alias("listing")
    )
    post_rows = posts.select(
        F.lit("post").alias("source"),
        "batch_id",
        "seq",
        dimension_id(F.col("listing")).alias("community_id"),
        dimension_id(author_username(F.col("author"))).alias("author_id"),
        F.col("id").alias("post_id"),
    )
    comment_rows = (
        kept_comments.dropDuplicates(["batch_id", "seq"])
        .join(listing_of, ["batch_id", "post_id"])
        .select(
            F.lit("comment").alias("source"),
            "batch_id",
            "seq",
            dimension_id(F.col("listing")).alias("community_id"),
            dimension_id(author_username(F.col("author"))).alias("author_id"),
            "post_id",
        )
    )
    return post_rows.unionByName(comment_rows)


def write_tables(tables: IngestTables, folder: str) -> dict[str, int]:
    """Write the seven tables below ``folder``; return rows per table.

    Posts and comments are written first; when the dimensions were derived
    from a merge they are derived again from the written items, so the
    merge itself runs once."""
    spark = tables.posts.sparkSession
    counts = {
        "posts": storage.write_table(tables.posts, f"{folder}/posts"),
        "comments": storage.write_table(tables.comments, f"{folder}/comments"),
    }
    posts = storage.read_table(spark, f"{folder}/posts")
    comments = storage.read_table(spark, f"{folder}/comments")
    if tables.targets is not None:
        tables = with_dimensions(spark, tables.base, posts, comments, tables.targets)
    else:
        tables = IngestTables(posts, comments, tables.authors, tables.communities, tables.tickers)
    for name in ("authors", "communities", "tickers"):
        counts[name] = storage.write_table(getattr(tables, name), f"{folder}/{name}")
    counts["post_tickers"] = storage.write_table(tables.post_tickers, f"{folder}/post_tickers")
    counts["comment_tickers"] = storage.write_table(tables.comment_tickers, f"{folder}/comment_tickers")
    return counts


def read_tables(spark: SparkSession, folder: str) -> IngestTables:
    def read(name: str) -> DataFrame:
        return storage.read_table(spark, f"{folder}/{name}")

    return IngestTables(read("posts"), read("comments"), read("authors"), read("communities"), read("tickers"))


def run_ids(raw_posts: DataFrame, raw_comments: DataFrame) -> list[int]:
    """The distinct collection runs in the feed, ascending (one value per
    run reaches the driver)."""
    ids = raw_posts.select("batch_id").unionByName(raw_comments.select("batch_id")).distinct()
    return sorted(int(r[0]) for r in ids.collect() if r[0] is not None)


# --- the run store -------------------------------------------------------------

_COMMIT = "run long, attempt string, version long"


class RunStore:
    """Deltas of the ingest tables below ``root``.

    Runs are applied in attempts.  ``root/deltas/<attempt>/{posts,comments}``
    holds the rows that an attempt produced; only then does ``root/commits``
    get one file per run, in ascending order.  Runs that a stopped attempt has
    not committed are applied again on restart.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest_attempts(self) -> list[tuple[int, str]]:
        """Every committed run with its newest attempt (one pair per run reaches the driver)."""
        folder = f"{self.root}/commits"
        if not storage.path_exists(self.spark, folder):
            return []
        commits = self.spark.read.schema(_COMMIT).parquet(folder)
        newest = commits.groupBy("run").agg(F.max_by("attempt", F.struct("version", "attempt")).alias("attempt"))
        return sorted((r["run"], r["attempt"]) for r in newest.collect())

    def committed_runs(self) -> list[int]:
        return [run for run, _ in self._newest_attempts()]

    def apply_runs(
        self,
        runs: Sequence[int],
        raw_posts: DataFrame,
        raw_comments: DataFrame,
        targets: Sequence[str] = feed.DEFAULT_TARGETS,
        limit: int | None = feed.DEFAULT_LIMIT,
        version: int = 0,
    ) -> dict[str, int]:
        """Write the deltas of ``runs`` from all their rows, in one pass over
        the feed, and commit run after run.

        The delta is the kept observations collapsed to one row per item and
        run (each row keeping every username and symbol of the run).  A later
        commit of a run with a higher ``version`` supersedes earlier ones, as
        when a stream has received more rows of the run."""
        chosen = F.col("batch_id").isin(list(runs))
        kept_posts = feed.kept_posts(raw_posts.where(chosen), targets, limit)
        kept_comments = feed.kept_comments(raw_comments.where(chosen), kept_posts)
        attempt = uuid.uuid4().hex
        rows = {
            "posts": merge_posts(None, post_observations(kept_posts), by_run=True),
            "comments": merge_comments(None, comment_observations(kept_comments), by_run=True),
        }
        counts = {
            name: storage.write_table(df.withColumn("attempt", F.lit(attempt)), f"{self.root}/deltas/{attempt}/{name}")
            for name, df in rows.items()
        }
        # One task writes a file per run, named in this order.
        records = self.spark.createDataFrame([(run, attempt, version) for run in sorted(runs)], _COMMIT).coalesce(1)
        prepared = f"{self.root}/deltas/{attempt}/commits"
        records.sortWithinPartitions("run").write.option("maxRecordsPerFile", 1).parquet(prepared)
        storage.publish_in_order(self.spark, prepared, f"{self.root}/commits")
        return counts

    def tables(self, targets: Sequence[str] = feed.DEFAULT_TARGETS) -> IngestTables:
        """The current tables: the merge of every run's newest delta."""
        newest = self._newest_attempts()
        if not newest:
            raise ValueError(f"no committed run in {self.root}")
        attempts = sorted({attempt for _, attempt in newest})
        # One pair per run, however many rows the runs hold.
        current = F.broadcast(self.spark.createDataFrame(newest, "first_batch_id long, attempt string"))

        def rows(name: str, columns: Sequence[str]) -> DataFrame:
            deltas = self.spark.read.parquet(*[f"{self.root}/deltas/{attempt}/{name}" for attempt in attempts])
            return deltas.join(current, ["first_batch_id", "attempt"], "left_semi").select(*columns)

        posts = merge_posts(None, rows("posts", STORED_POSTS_COLUMNS))
        comments = merge_comments(None, rows("comments", STORED_COMMENTS_COLUMNS))
        return with_dimensions(self.spark, None, posts, comments, targets)


def _by_run(spark: SparkSession, raw: DataFrame, runs: Sequence[int], folder: str) -> DataFrame:
    """The feed rows of ``runs``, written in the order of their runs, so that a
    pass over some runs reads little else."""
    chosen = raw.where(F.col("batch_id").between(min(runs), max(runs)))
    storage.write_table(chosen.repartitionByRange("batch_id", "seq").sortWithinPartitions("batch_id", "seq"), folder)
    return storage.read_table(spark, folder)


def ingest_run_by_run(
    spark: SparkSession,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    state_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    stop_after: int | None = None,
    runs_per_pass: int = RUNS_PER_PASS,
) -> RunStore:
    """Apply the feed run by run, ascending, committing each run.

    Runs already committed in ``state_dir`` are skipped, so calling this
    again after a stop resumes after the last committed run.  ``stop_after``
    ends the call after that many newly applied runs.  The rows of
    ``runs_per_pass`` runs are derived together; with more runs to apply, the
    feed is first sorted by run, so that the passes do not each read all of it.
    """
    store = RunStore(spark, state_dir)
    done = set(store.committed_runs())
    todo = [run for run in run_ids(raw_posts, raw_comments) if run not in done][:stop_after]
    if len(todo) > runs_per_pass:
        landed = f"{store.root}/landed/{uuid.uuid4().hex}"
        raw_posts = _by_run(spark, raw_posts, todo, f"{landed}/posts")
        raw_comments = _by_run(spark, raw_comments, todo, f"{landed}/comments")
    for start in range(0, len(todo), runs_per_pass):
        store.apply_runs(todo[start : start + runs_per_pass], raw_posts, raw_comments, targets, limit)
    return store
