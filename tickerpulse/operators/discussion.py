"""Who discusses which tickers, which are discussed together, and how their
symbols are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import TICKER_PATTERN, WHITESPACE_CLASS, WORD_PATTERN, extract_tickers


def author_activity(links: DataFrame) -> DataFrame:
    """``username, ticker, mentions, author_share, ticker_share`` from
    ``username, ticker`` links.

    Both totals come from the counts per author and ticker, not from the
    links.  A username that holds a large part of all links, as that of
    deleted users does, has one count per ticker by then."""
    counts = links.groupBy("username", "ticker").agg(F.count("*").alias("mentions"))
    by_author = counts.groupBy("username").agg(F.sum("mentions").alias("of_author"))
    by_ticker = counts.groupBy("ticker").agg(F.sum("mentions").alias("of_ticker"))
    return counts.join(by_author, "username").join(by_ticker, "ticker").select(
        "username",
        "ticker",
        "mentions",
        (F.col("mentions") / F.col("of_author")).alias("author_share"),
        (F.col("mentions") / F.col("of_ticker")).alias("ticker_share"),
    )


def co_mentions(tickers_of_items: DataFrame) -> DataFrame:
    """``ticker_a, ticker_b, items, overlap`` from one array ``tickers`` of
    distinct symbols per item.

    Pairs are made inside each item, one symbol at a time, and counted
    map-side.  ``overlap`` is the share of both symbols' items that name both."""
    ordered = tickers_of_items.select(F.array_sort("tickers").alias("tickers"))
    first = ordered.select("tickers", F.posexplode("tickers").alias("at", "ticker_a"))
    later = F.slice("tickers", F.col("at") + 2, F.size("tickers"))
    pairs = first.select("ticker_a", F.explode(later).alias("ticker_b")).groupBy("ticker_a", "ticker_b").agg(F.count("*").alias("items"))
    totals = ordered.select(F.explode("tickers").alias("ticker")).groupBy("ticker").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("ticker").alias(f"ticker_{side}"), F.col("n").alias(f"n_{side}")), f"ticker_{side}")
    either = F.col("n_a") + F.col("n_b") - F.col("items")
    return pairs.select("ticker_a", "ticker_b", "items", (F.col("items") / either).alias("overlap"))


def one_spaced(text: Column) -> Column:
    """``text`` with every run of white space as one space, and none at its ends."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_CLASS}+", " "))


def copied_texts(items: DataFrame, least_authors: int = 2) -> DataFrame:
    """``text, tickers, items, authors, first_created, last_created`` of texts
    that name a symbol and that several usernames posted word for word.

    ``items`` has ``item_kind, item_id, username, created_utc, text``.  Texts are
    grouped by digest, so that only the few that were copied are ever moved."""
    texts = items.withColumn("text", one_spaced(F.col("text"))).where(F.size(extract_tickers(F.col("text"))) > 0)
    digest = F.sha2("text", 256).alias("digest")
    per_author = texts.groupBy(digest, "username").agg(
        F.count("*").alias("items"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
        F.min(F.struct("item_kind", "item_id")).alias("one"),
    )
    copied = per_author.groupBy("digest").agg(
        F.sum("items").alias("items"),
        F.count("*").alias("authors"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.min("one").alias("one"),
    ).where(F.col("authors") >= least_authors)
    measures = copied.select("one.*", "items", "authors", "first_created", "last_created")
    return texts.select("item_kind", "item_id", "text").join(measures, ["item_kind", "item_id"]).select(
        "text", F.array_sort(extract_tickers(F.col("text"))).alias("tickers"), "items", "authors", "first_created", "last_created"
    )


def symbol_usage(texts: DataFrame) -> DataFrame:
    """``symbol, items, cashtag_items``: texts that have a symbol, and those in
    which it stands directly after a '$' at least once."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(rf"\$?{WORD_PATTERN}"), F.lit(0)))
    marked = F.transform(words, lambda w: F.struct(F.ltrim(w, F.lit("$")).alias("symbol"), w.startswith("$").alias("cashtag")))
    symbols = F.filter(marked, lambda w: w["symbol"].rlike(TICKER_PATTERN))
    # '$GME' and 'GME' in one text are one item: the plain one counts only where there is no cashtag.
    cashtags = F.transform(F.filter(symbols, lambda w: w["cashtag"]), lambda w: w["symbol"])
    plain = F.array_except(F.transform(symbols, lambda w: w["symbol"]), cashtags)
    used = F.concat(
        F.transform(cashtags, lambda s: F.struct(s.alias("symbol"), F.lit(1).alias("cashtag"))),
        F.transform(plain, lambda s: F.struct(s.alias("symbol"), F.lit(0).alias("cashtag"))),
    )
    rows = texts.select(F.inline(used))
    return rows.groupBy("symbol").agg(F.count("*").alias("items"), F.sum("cashtag").alias("cashtag_items"))
