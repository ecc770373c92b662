"""The ingest and the daily refresh driven by Structured Streaming.

Both landed feeds are read as file streams and unioned into one stream of
tagged rows.  Each micro-batch (``foreachBatch``) does three things:

1. lands its rows as a new bronze folder (a replayed micro-batch lands the
   same rows again, which the de-duplication by ``(batch_id, seq)`` makes
   harmless, so a restart from the checkpoint never counts a row twice);
2. re-applies every collection run the micro-batch touched, from all bronze
   rows of that run, as a new version of the run's delta in a
   :class:`~tickerpulse.plans.ingest.RunStore` - the per-run limit and the
   comment-to-post match need the whole run, so a run is recomputed as more
   of it arrives, in whatever order;
3. optionally scores items whose first stored text has no score yet and
   writes the refreshed daily table.

First and latest are decided by ``(batch_id, seq)`` inside the merges, never
by arrival, and nothing is dropped for being late: there is no watermark,
because scores and links of old items keep changing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import schemas, storage
from tickerpulse.operators import feed, scoring
from tickerpulse.plans import refresh
from tickerpulse.plans.ingest import IngestTables, RunStore, write_tables

_SOURCE = "_source"


def feed_stream(spark: SparkSession, posts_path: str, comments_path: str, max_files: int | None = None) -> DataFrame:
    """One stream of raw post and comment rows, tagged by ``_source``."""

    def read(path: str, schema):
        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if storage.is_file(spark, path):
            # A stream watches a folder: watch the file's folder for that name.
            folder, _, name = path.rstrip("/").rpartition("/")
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(path)

    posts = read(posts_path, schemas.RAW_POSTS).withColumn(_SOURCE, F.lit("raw_posts"))
    comments = read(comments_path, schemas.RAW_COMMENTS).withColumn(_SOURCE, F.lit("raw_comments"))
    return posts.unionByName(comments, allowMissingColumns=True)


class FeedState:
    """Bronze rows and the run store below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = RunStore(spark, f"{self.root}/runs")

    def land(self, rows: DataFrame, epoch: int) -> list[int]:
        """Write one micro-batch's rows to bronze; return the runs it touched."""
        attempt = f"epoch-{epoch}-{uuid.uuid4().hex}"
        for name, schema in (("raw_posts", schemas.RAW_POSTS), ("raw_comments", schemas.RAW_COMMENTS)):
            part = rows.where(F.col(_SOURCE) == F.lit(name)).select([f.name for f in schema.fields])
            part.sortWithinPartitions("batch_id", "seq").write.parquet(f"{self.root}/bronze/{name}/{attempt}")
        touched = rows.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().collect()
        return sorted(int(r[0]) for r in touched)

    def bronze(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        path = f"{self.root}/bronze/{name}"
        if not storage.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def apply(self, runs: Sequence[int], epoch: int, targets: Sequence[str], limit: int | None) -> None:
        if runs:
            self.store.apply_runs(runs, self.bronze("raw_posts"), self.bronze("raw_comments"), targets, limit, version=epoch)


def _run_stream(spark, stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    state_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    max_files: int | None = None,
) -> tuple[str, dict[str, int]]:
    """Ingest the streams until they are exhausted, then write the seven
    tables as a new version below ``state_dir/tables``; returns that folder
    and the rows per table.  Calling it again with the same ``state_dir``
    resumes from the checkpoint."""
    state = FeedState(spark, state_dir)

    def handle(rows: DataFrame, epoch: int) -> None:
        state.apply(state.land(rows, epoch), epoch, targets, limit)

    _run_stream(spark, feed_stream(spark, posts_path, comments_path, max_files), f"{state_dir}/checkpoint", handle)
    folder = f"{state_dir}/tables/version-{uuid.uuid4().hex}"
    return folder, write_tables(state.store.tables(targets), folder)


class ScoreState:
    """Lexicon scores computed by the stream, keyed by the item and the
    observation its first stored text came from: if an earlier observation
    arrives late, the first text changes and the item is scored again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def rows(self, table_name: str) -> DataFrame | None:
        folders = [f"{self.root}/{table_name}/{n}" for n in storage.list_dirs(self.spark, f"{self.root}/{table_name}")]
        done = [path for path in folders if storage.is_complete(self.spark, path)]
        return self.spark.read.parquet(*done) if done else None

    def current(self, stored_items: DataFrame, given: DataFrame, table_name: str) -> DataFrame:
        """The score table: the given rows plus stream scores of the items'
        current first texts."""
        key = "post_id" if table_name == "posts" else "comment_id"
        computed = self.rows(table_name)
        if computed is None:
            return given
        matched = computed.join(
            stored_items.select(key, "first_batch_id", "first_seq"), [key, "first_batch_id", "first_seq"], "left_semi"
        ).select(given.columns)
        return given.unionByName(matched.join(given.select(key), key, "left_anti"))

    def score_new(
        self, stored_items: DataFrame, given: DataFrame, lexicon: DataFrame, table_name: str, as_of: Column, epoch: int
    ) -> int:
        key = "post_id" if table_name == "posts" else "comment_id"
        todo = stored_items.join(given.select(key), key, "left_anti")
        computed = self.rows(table_name)
        if computed is not None:
            todo = todo.join(computed.select(key, "first_batch_id", "first_seq"), [key, "first_batch_id", "first_seq"], "left_anti")
        selected = scoring.scan_for_scoring(todo, None, table_name).join(
            todo.select(F.col(key).alias("item_id"), "first_batch_id", "first_seq"), "item_id"
        )
        rows = scoring.stamp(scoring.sentiment_rows(selected, lexicon, None), table_name, as_of).join(
            selected.select(F.col("item_id").alias(key), "first_batch_id", "first_seq"), key
        )
        return storage.write_table(rows, f"{self.root}/{table_name}/epoch-{epoch}-{uuid.uuid4().hex}")


def stream_daily_sentiment(
    spark: SparkSession,
    posts_path: str,
    comments_path: str,
    post_scores: DataFrame,
    comment_scores: DataFrame,
    daily_history: DataFrame | None,
    lexicon: DataFrame,
    as_of: Column,
    state_dir: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    max_files: int | None = None,
) -> str:
    """Ingest the streams, score new items and refresh the daily table per
    micro-batch; returns the folder of the latest daily table."""
    state = FeedState(spark, state_dir)
    scores = ScoreState(spark, f"{state_dir}/scores")
    latest = {"daily": None}

    def handle(rows: DataFrame, epoch: int) -> None:
        state.apply(state.land(rows, epoch), epoch, targets, limit)
        if not state.store.committed_runs():
            return
        # Written once per micro-batch; scores and rollup read the merged items back.
        merged, written = state.store.tables(targets), f"{state_dir}/tables/epoch-{epoch}-{uuid.uuid4().hex}"
        write_tables(merged, written)
        tables = IngestTables(
            storage.read_table(spark, f"{written}/posts"), storage.read_table(spark, f"{written}/comments"),
            merged.authors, merged.communities, merged.tickers,
        )
        scores.score_new(tables.posts, post_scores, lexicon, "posts", as_of, epoch)
        scores.score_new(tables.comments, comment_scores, lexicon, "comments", as_of, epoch)
        daily = refresh.daily_table(
            tables,
            scores.current(tables.posts, post_scores, "posts"),
            scores.current(tables.comments, comment_scores, "comments"),
            daily_history,
        )
        folder = f"{state_dir}/daily/epoch-{epoch}-{uuid.uuid4().hex}"
        storage.write_table(daily, folder)
        latest["daily"] = folder

    _run_stream(spark, feed_stream(spark, posts_path, comments_path, max_files), f"{state_dir}/checkpoint", handle)
    if latest["daily"] is None:
        # Resumed with nothing new: the newest daily table an earlier run wrote.
        done = [
            n for n in storage.list_dirs(spark, f"{state_dir}/daily")
            if n.startswith("epoch-") and storage.is_complete(spark, f"{state_dir}/daily/{n}")
        ]
        if not done:
            raise ValueError("the streams delivered no rows")
        newest = max(done, key=lambda n: int(n.split("-")[1]))
        return f"{state_dir}/daily/{newest}"
    return latest["daily"]
