"""Sentiment value expressions used by scoring and the rollup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_sentiment(label: Column, conf: Column) -> Column:
    """Confidence times +1 for positive, -1 for negative, 0 for any other
    label (neutral included); the label's case does not matter."""
    lowered = F.lower(label)
    sign = (
        F.when(lowered == F.lit("positive"), F.lit(1.0))
        .when(lowered == F.lit("negative"), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )
    return sign * conf


def effective_sentiment(finbert_signed: Column, vader_compound: Column) -> Column:
    """The model score when present, else the lexicon compound.  A model
    score of 0.0 is a value, not a gap, and wins."""
    return F.coalesce(finbert_signed, vader_compound)


def vote_weight(score: Column) -> Column:
    """Vote score floored at zero; a missing score weighs nothing."""
    return F.greatest(F.coalesce(score, F.lit(0)).cast("long"), F.lit(0).cast("long"))
