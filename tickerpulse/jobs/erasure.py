"""Erasing deleted content from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.jobs.common import log, output_dir, raw_feed, table
from tickerpulse.plans import refresh
from tickerpulse.plans.stored_tables import StoredTables


def erase_deleted_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed into stored tables and erase what its authors or
    moderators have since deleted.  Returns one row per erased item, with the
    links and score row that it lost."""
    posts, comments = raw_feed(spark, tables_dir)
    store = StoredTables(spark, output_dir(spark, "erased"))
    for name in ("post_scores", "comment_scores"):
        store.put(name, table(spark, tables_dir, name))
    refresh.merge_runs(store, posts, comments)
    store.commit()
    erased = refresh.erase_deleted(store, posts, comments)
    log.info("erased content in %s, version %d", store.root, store.version())
    return erased.select("item_kind", "item_id", "marker", "links", "scored")
