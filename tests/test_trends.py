"""Forecasts: what they may not look at, and how far off they may be."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickerpulse.jobs import reports
from tickerpulse.operators import trends


def daily_rows(spark):
    """An invented series: a common mood with noise, and one ticker that is new on the last day."""
    rng = random.Random(2)
    start = dt.date(2026, 1, 1)
    rows = [
        (f"T{t}", start + dt.timedelta(days=d), round(max(-1.0, min(1.0, rng.gauss(0.1, 0.4))), 3), 1, 1)
        for t in range(12)
        for d in range(60)
        if rng.random() < 0.6 or d == 59
    ]
    return spark.createDataFrame(rows + [("NEW", start + dt.timedelta(days=59), 0.5, 1, 1)], "ticker string, date date, sentiment double, count long, weight_sum long")


def test_forecast_ignores_the_day_itself_and_later_ones(spark):
    daily = daily_rows(spark).cache()
    cut = dt.date(2026, 2, 20)
    changed = daily.withColumn("sentiment", F.when(F.col("date") >= F.lit(cut), -F.col("sentiment")).otherwise(F.col("sentiment")))
    before, after = (
        {(r["date"], r["ticker"]): r["predicted"] for r in trends.sentiment_forecast(rows).collect()} for rows in (daily, changed)
    )
    assert before.keys() == after.keys() and max(day for day, _ in before) == dt.date(2026, 3, 2)
    up_to = [key for key in before if key[0] <= cut]
    assert up_to and all(before[key] == after[key] for key in up_to)
    assert any(before[key] != after[key] for key in before)
    assert (dt.date(2026, 3, 2), "NEW") in before and (dt.date(2026, 3, 1), "NEW") not in before


def test_forecast_error(spark, small_dir):
    rows = [r for r in reports.forecast_ticker_sentiment(spark, small_dir).collect() if r["sentiment"] is not None]
    first = min(r["date"] for r in rows)
    daily = reports._daily_table(spark, small_dir)
    plain = daily.where(F.col("date") < F.lit(first)).agg(F.avg("sentiment")).first()[0]

    def error(guess):
        return sum((r["sentiment"] - guess(r)) ** 2 for r in rows) / len(rows)

    assert error(lambda r: r["predicted"]) <= 1.1 * min(error(lambda r: r["last_known"]), error(lambda r: plain))
    assert all(-1 <= r["predicted"] <= 1 for r in rows)
