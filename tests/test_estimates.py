"""The estimated reports stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from tickerpulse.jobs import rollup


def test_distinct_authors_estimate(spark, small_dir):
    exact = rollup.ticker_daily_mentions(spark, small_dir).select("ticker", "date", "authors")
    est = rollup.approx_daily_distinct_authors(spark, small_dir)
    rows = exact.join(est, ["ticker", "date"], "full").collect()
    assert rows
    for r in rows:
        assert r["authors"] is not None and r["authors_estimate"] is not None
        if r["authors"] <= 100:
            assert r["authors_estimate"] == r["authors"]
        else:
            assert abs(r["authors_estimate"] - r["authors"]) <= 0.05 * r["authors"]


def test_heavy_tickers(spark, small_dir):
    exact = rollup.ticker_daily_mentions(spark, small_dir).groupBy("ticker").agg(
        F.sum(F.col("post_mentions") + F.col("comment_mentions")).alias("n")
    )
    counts = {r["ticker"]: r["n"] for r in exact.collect()}
    total = sum(counts.values())
    got = {r["ticker"]: r["mentions_estimate"] for r in rollup.approx_ticker_mentions(spark, small_dir).collect()}
    for ticker, n in counts.items():
        if n >= 0.001 * total:
            assert ticker in got
        if n < 0.0005 * total:
            assert ticker not in got
    for ticker, value in got.items():
        assert abs(value - counts[ticker]) <= 0.0001 * total


def test_quantiles_by_rank(spark, small_dir):
    mentions = rollup.union_mentions(spark, small_dir)
    groups = mentions.groupBy("ticker", "date").agg(F.sort_array(F.collect_list("s")).alias("values"))
    est = rollup.approx_sentiment_quantiles(spark, small_dir)
    rows = groups.join(est, ["ticker", "date"]).collect()
    assert rows
    for r in rows:
        values, n = r["values"], len(r["values"])
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
