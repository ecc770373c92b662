"""The whole chain: ingest the feed, score newly stored items with the
lexicon and, if one is given, a model, roll up daily sentiment and merge it
into the daily table.  Either once over a whole feed, or from stored tables
and the runs that are new to them.

Each step writes its tables to a new folder and the next step reads them
back, so a lost executor recomputes from the last written step, and
running the chain again on the same input gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse import storage
from tickerpulse.functions.sentiment import effective_sentiment
from tickerpulse.functions.time import utc_date
from tickerpulse.operators import erasure, feed, rollup, scoring
from tickerpulse.operators.ingest import (
    IngestTables,
    author_rows,
    comment_observations,
    community_rows,
    insert_absent,
    merge_comments,
    merge_posts,
    merge_touched,
    post_observations,
    ticker_rows,
)
from tickerpulse.operators.model import ClassifierFactory, with_model_columns
from tickerpulse.plans.ingest import ingest_feed, read_tables, write_tables
from tickerpulse.plans.stored_tables import StoredTables


@dataclass
class RefreshResult:
    tables: IngestTables
    post_scores: DataFrame
    comment_scores: DataFrame
    daily: DataFrame
    counts: dict[str, int]


def score_and_merge(
    spark: SparkSession,
    stored_items: DataFrame,
    current: DataFrame,
    lexicon: DataFrame,
    table_name: str,
    as_of: Column,
    folder: str,
    rescore: bool = False,
    since_days: int = scoring.DEFAULT_SINCE_DAYS,
    model: ClassifierFactory | None = None,
) -> tuple[DataFrame, int]:
    """Select, score and merge one table; return the next sentiment table
    (written as ``folder/<scores>``, read back) and the rows scored.

    The new rows are written first, their count observed during that write;
    the merge reads them back, so nothing is scored twice."""
    key = "post_id" if table_name == "posts" else "comment_id"
    selected = scoring.scan_for_scoring(stored_items, current, table_name, rescore, since_days, as_of)
    rows = scoring.stamp(scoring.sentiment_rows(selected, lexicon, model), table_name, as_of)
    new_path = f"{folder}/new_{table_name}"
    scored = storage.write_table(rows, new_path)
    new_rows = storage.read_table(spark, new_path)
    merged = scoring.replace_rows(current, new_rows, [key]) if rescore else scoring.add_new_rows(current, new_rows)
    name = "post_scores" if table_name == "posts" else "comment_scores"
    storage.write_table(merged, f"{folder}/{name}")
    return storage.read_table(spark, f"{folder}/{name}"), scored


def daily_table(
    tables: IngestTables, post_scores: DataFrame, comment_scores: DataFrame, daily_history: DataFrame | None
) -> DataFrame:
    """The rollup over all stored items merged into ``daily_history``:
    recomputed keys replaced, every other key kept."""
    fresh = rollup.daily_rollup(
        rollup.union_mentions(
            rollup.mentions(tables.posts, post_scores, "post"),
            rollup.mentions(tables.comments, comment_scores, "comment"),
        )
    )
    if daily_history is None:
        return fresh
    return scoring.replace_rows(daily_history.dropDuplicates(["ticker", "date"]), fresh, ["ticker", "date"])


def full_refresh(
    spark: SparkSession,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    post_scores: DataFrame,
    comment_scores: DataFrame,
    daily_history: DataFrame | None,
    lexicon: DataFrame,
    as_of: Column,
    folder: str,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    model: ClassifierFactory | None = None,
) -> RefreshResult:
    """Ingest, score posts, score comments, roll up; all written below
    ``folder``.  With a ``model``, newly scored items get its scores too, and
    these are what the rollup uses."""
    counts: dict[str, int] = {}
    ingest = ingest_feed(spark, raw_posts, raw_comments, None, targets, limit)
    storage.write_table(ingest.quarantine, f"{folder}/quarantine")
    counts.update(write_tables(ingest.tables, f"{folder}/tables"))
    tables = read_tables(spark, f"{folder}/tables")
    next_posts, counts["posts_scored"] = score_and_merge(
        spark, tables.posts, post_scores, lexicon, "posts", as_of, folder, model=model
    )
    next_comments, counts["comments_scored"] = score_and_merge(
        spark, tables.comments, comment_scores, lexicon, "comments", as_of, folder, model=model
    )
    daily = daily_table(tables, next_posts, next_comments, daily_history)
    counts["daily"] = storage.write_table(daily, f"{folder}/daily_sentiment")
    return RefreshResult(
        tables, next_posts, next_comments, storage.read_table(spark, f"{folder}/daily_sentiment"), counts
    )


def backfill_model_scores(
    spark: SparkSession, stored_items: DataFrame, current: DataFrame, table_name: str, as_of: Column, folder: str, model: ClassifierFactory
) -> tuple[DataFrame, int]:
    """Give score rows of stored items that lack a model score one; their
    lexicon columns stay.  Returns the next score table (written, read back)
    and the rows classified, 0 when none lacked a score."""
    key = scoring.ITEM_KINDS[table_name][1]
    texts = scoring.item_text(stored_items, table_name).withColumnRenamed("item_id", key)
    lacking = current.where("finbert_signed IS NULL").join(texts, key)
    kept = [c for c in current.columns if not c.startswith("finbert_") and c != "scored_at"]
    rows = with_model_columns(lacking.select(*kept, "text"), "text", model).withColumn("scored_at", as_of).drop("text")
    new_path = f"{folder}/classified_{table_name}"
    classified = storage.write_table(rows, new_path)
    next_path = f"{folder}/{table_name[:-1]}_scores"
    storage.write_table(scoring.replace_rows(current, storage.read_table(spark, new_path), [key]), next_path)
    return storage.read_table(spark, next_path), classified


def merge_runs(
    store: StoredTables,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
) -> dict[str, int]:
    """Write the seven ingest tables with the given feed rows merged in.

    Only stored items that these rows observe again are merged; all others
    are copied as they are.  Runs may be merged again: that changes nothing.
    Items in the ``erased`` table keep no content."""
    spark, current, erased = store.spark, store.ingest_tables(), store.read("erased")
    kept_posts = feed.kept_posts(raw_posts, targets, limit)
    new = {
        "posts": merge_posts(None, post_observations(kept_posts)),
        "comments": merge_comments(None, comment_observations(feed.kept_comments(raw_comments, kept_posts))),
    }
    for name, rows in new.items():
        if erased is not None:
            rows = erasure.without_content(rows, erased, name[:-1])
        folder = store.new_folder(f"new_{name}")
        storage.write_table(rows, folder)
        new[name] = storage.read_table(spark, folder)
    dimensions = {
        "authors": (author_rows(new["posts"], new["comments"]), "username"),
        "communities": (community_rows(spark, targets), "community"),
        "tickers": (ticker_rows(new["posts"], new["comments"]), "symbol"),
    }
    counts = {
        "posts": store.put("posts", merge_touched(current.posts if current else None, new["posts"], "post_id", merge_posts)),
        "comments": store.put(
            "comments", merge_touched(current.comments if current else None, new["comments"], "comment_id", merge_comments)
        ),
    }
    for name, (rows, key) in dimensions.items():
        counts[name] = store.put(name, insert_absent(getattr(current, name) if current else None, rows, key))
    tables = store.ingest_tables()
    counts["post_tickers"] = store.put("post_tickers", tables.post_tickers)
    counts["comment_tickers"] = store.put("comment_tickers", tables.comment_tickers)
    return counts


def refresh_stored(
    store: StoredTables,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    lexicon: DataFrame,
    as_of: Column,
    targets: Sequence[str] = feed.DEFAULT_TARGETS,
    limit: int | None = feed.DEFAULT_LIMIT,
    model: ClassifierFactory | None = None,
) -> dict[str, int]:
    """Merge newly collected runs into the stored tables, score stored items
    that have no score row yet, and roll up daily sentiment; then commit.

    The feed rows given need only hold the new runs: earlier ones are never
    read again.  The result is what one pass over all runs would leave.
    Returns rows per written table and rows scored."""
    counts = merge_runs(store, raw_posts, raw_comments, targets, limit)
    tables, erased = store.ingest_tables(), store.read("erased")
    scores = {}
    for kind, items in (("post", tables.posts), ("comment", tables.comments)):
        if erased is not None:
            items = items.join(erasure.keys_of(erased, kind), f"{kind}_id", "left_anti")
        folder = store.new_folder(f"{kind}_scores")
        scores[kind], counts[f"{kind}s_scored"] = score_and_merge(
            store.spark, items, store.read(f"{kind}_scores"), lexicon, f"{kind}s", as_of, folder, model=model
        )
        store.adopt(f"{kind}_scores", f"{folder}/{kind}_scores")
    daily = daily_table(tables, scores["post"], scores["comment"], store.read("daily_sentiment"))
    counts["daily_sentiment"] = store.put("daily_sentiment", daily)
    store.commit()
    return counts


def erase_deleted(store: StoredTables, raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Erase the content of stored items that the feed shows as deleted, and
    commit.  Returns the rows that :func:`erasure.erased_report` gives.

    Score rows and links of the items go, and authors left without any item.
    The daily table is left as it is; the next refresh recomputes it."""
    tables = store.ingest_tables()
    scores = {kind: store.read(f"{kind}_scores") for kind in ("post", "comment")}
    found = erasure.erased_report(
        erasure.deleted_items(raw_posts, raw_comments), tables.posts, tables.comments, scores["post"], scores["comment"]
    )
    folder = store.new_folder("erased_now")
    storage.write_table(found, folder)
    found = storage.read_table(store.spark, folder)
    earlier = store.read("erased")
    store.put("erased", found if earlier is None else scoring.replace_rows(earlier, found, ["item_kind", "item_id"]))
    for kind, items in (("post", tables.posts), ("comment", tables.comments)):
        store.put(f"{kind}s", erasure.without_content(items, found, kind))
        store.put(f"{kind}_scores", scores[kind].join(erasure.keys_of(found, kind), f"{kind}_id", "left_anti"))
    tables = store.ingest_tables()
    store.put("post_tickers", tables.post_tickers)
    store.put("comment_tickers", tables.comment_tickers)
    store.put("authors", tables.authors.join(author_rows(tables.posts, tables.comments).select("username"), "username", "left_semi"))
    store.commit()
    return found


def effective_scores(stored_items: DataFrame, current: DataFrame, lexicon: DataFrame, table_name: str, as_of: Column):
    """The score table a full refresh would leave, without writing it: the
    given rows plus lexicon rows for items that have none."""
    selected = scoring.scan_for_scoring(stored_items, current, table_name, False, scoring.DEFAULT_SINCE_DAYS, as_of)
    rows = scoring.stamp(scoring.sentiment_rows(selected, lexicon, None), table_name, as_of)
    return scoring.add_new_rows(current, rows)


def item_facts(stored_items: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """``key, date, s`` per stored item with a score row."""
    return stored_items.select(key, "created_utc").join(scores.select(key, "finbert_signed", "vader_compound"), key).select(
        key,
        utc_date(F.col("created_utc")).alias("date"),
        effective_sentiment(F.col("finbert_signed"), F.col("vader_compound")).alias("s"),
    )
