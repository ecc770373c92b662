"""Daily series against their own recent past: trailing sentiment, its
shifts, and surges of mentions.

Windows range over calendar days, not rows, so days without a row add
nothing and never stretch a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Decimals that reported means and ratios are rounded to.
DECIMALS = 10


def days_before(first: int, last: int) -> WindowSpec:
    """A ticker's rows dated ``first`` to ``last`` calendar days before its own."""
    return Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-first, -last)


def _weight() -> Column:
    return F.when(F.col("sentiment").isNotNull(), F.col("weight_sum"))


def _weighted_mean(window: WindowSpec) -> Column:
    """Mean sentiment over a window by weight; NULL when the weights sum to 0."""
    weight = F.sum(_weight()).over(window)
    return F.when(weight != 0, F.sum(F.col("sentiment") * F.col("weight_sum")).over(window) / weight)


def trailing_sentiment(daily: DataFrame, days: int = 7) -> DataFrame:
    """``ticker, date, sentiment_7d, count_7d, weight_sum_7d``: each row of the
    daily table with its last ``days`` days, its own included."""
    window = days_before(days - 1, 0)
    return daily.select(
        "ticker",
        "date",
        F.round(_weighted_mean(window), DECIMALS).alias("sentiment_7d"),
        F.sum("count").over(window).alias("count_7d"),
        F.coalesce(F.sum(_weight()).over(window), F.lit(0)).cast("long").alias("weight_sum_7d"),
    )


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with their place among those of the same date, from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)).cast("long"))


def sentiment_shift(daily: DataFrame, days: int = 7) -> DataFrame:
    """``date, rank, ticker, sentiment, trailing, shift``: how far each day's
    sentiment is from the mean of the ``days`` days before it.  Days without
    such a mean are left out."""
    known = daily.where(F.col("sentiment").isNotNull())
    moved = known.withColumn("trailing", _weighted_mean(days_before(days, 1))).where(F.col("trailing").isNotNull())
    rounded = moved.select(
        "date",
        "ticker",
        "sentiment",
        F.round("trailing", DECIMALS).alias("trailing"),
        F.round(F.col("sentiment") - F.col("trailing"), DECIMALS).alias("shift"),
    )
    return _ranked(rounded, F.abs("shift").desc(), F.col("ticker")).select(
        "date", "rank", "ticker", "sentiment", "trailing", "shift"
    )


def mention_surge(daily_mentions: DataFrame, days: int = 7) -> DataFrame:
    """``date, rank, ticker, mentions, usual, surge``: each day's mentions
    against the ticker's mean over the ``days`` days before.  A mean below 1
    counts as 1, so that a first mention is no surge."""
    counted = daily_mentions.select(
        "date", "ticker", (F.col("post_mentions") + F.col("comment_mentions")).cast("long").alias("mentions")
    )
    usual = F.coalesce(F.sum("mentions").over(days_before(days, 1)), F.lit(0)) / F.lit(days)
    surged = counted.withColumn("usual", usual).withColumn(
        "surge", F.round(F.col("mentions") / F.greatest(F.col("usual"), F.lit(1.0)), DECIMALS)
    )
    return _ranked(surged, F.col("surge").desc(), F.col("mentions").desc(), F.col("ticker")).select(
        "date", "rank", "ticker", "mentions", "usual", "surge"
    )


def sentiment_forecast(daily: DataFrame, test_days: int = 14, prior_days: float = 20.0) -> DataFrame:
    """``date, ticker, sentiment, last_known, predicted`` on the last
    ``test_days`` days, and for every ticker on the day after them.

    A day of one ticker is noisy, so the forecast is the mean of the ticker's
    earlier days, drawn towards that of all tickers' earlier days as if it had
    ``prior_days`` more days at that mean.  Nothing dated on or after a row's
    date enters its forecast.  Tickers without an earlier day are left out."""
    known = daily.where(F.col("sentiment").isNotNull()).select("ticker", "date", "sentiment")
    last = known.agg(F.max("date")).first()[0]
    tomorrow = F.date_add(F.lit(last).cast("date"), 1)
    rows = known.unionByName(
        known.select("ticker").distinct().select("ticker", tomorrow.alias("date"), F.lit(None).cast("double").alias("sentiment"))
    )
    earlier_days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    of_all = rows.groupBy("date").agg(F.sum("sentiment").alias("total"), F.count("sentiment").alias("n")).select(
        "date", (F.sum("total").over(earlier_days) / F.sum("n").over(earlier_days)).alias("common")
    )
    earlier = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    own = rows.select(
        "*",
        F.last("sentiment").over(earlier).alias("last_known"),
        F.sum("sentiment").over(earlier).alias("total"),
        F.count("sentiment").over(earlier).alias("n"),
    ).where((F.col("n") > 0) & (F.col("date") > F.date_sub(F.lit(last).cast("date"), test_days)))
    predicted = (F.col("total") + F.lit(prior_days) * F.col("common")) / (F.col("n") + prior_days)
    return own.join(of_all, "date").select(
        "date",
        "ticker",
        F.round("sentiment", DECIMALS).alias("sentiment"),
        F.round("last_known", DECIMALS).alias("last_known"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), predicted)).alias("predicted"),
    )
