"""Model sentiment: a caller-supplied three-class classifier over text.

The caller passes a *factory*: called once per Python task with the input
limit (``max_length`` tokens), it returns ``classify(texts) -> (labels,
confidences)`` over a list of strings.  Loading happens in the factory, so a
model is loaded once per task, not once per row, and texts reach it in
Arrow batches.  The signed score is then computed on the JVM side
(:func:`tickerpulse.functions.sentiment.signed_sentiment`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickerpulse.functions.sentiment import signed_sentiment

#: Longest model input, in tokens.
MAX_TOKENS = 256

Classifier = Callable[[Sequence[str]], tuple[Sequence[str], Sequence[float]]]
ClassifierFactory = Callable[[int], Classifier]

_RESULT = "label string, conf double"


def model_scores(text: Column, factory: ClassifierFactory, max_length: int = MAX_TOKENS) -> Column:
    """Struct ``(label, conf, signed)`` from the model for each text.

    ``label`` is lower-cased; NULL text is classified as ''.
    """

    @pandas_udf(_RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory(max_length)
        for texts in batches:
            labels, confs = model(texts.fillna("").tolist())
            yield pd.DataFrame({"label": list(labels), "conf": [float(c) for c in confs]})

    raw = classify(F.coalesce(text, F.lit("")))
    label = F.lower(raw["label"])
    conf = raw["conf"]
    return F.struct(label.alias("label"), conf.alias("conf"), signed_sentiment(label, conf).alias("signed"))


def punctuation_classifier_factory(max_length: int) -> Classifier:
    """A stand-in for a trained model that needs no vocabulary: texts with more
    '!' than '?' are positive, those with fewer negative, all with confidence 1.
    It reads whole texts, however long."""

    def classify(texts: Sequence[str]) -> tuple[list[str], list[float]]:
        leans = [text.count("!") - text.count("?") for text in texts]
        return ["positive" if n > 0 else "negative" if n < 0 else "neutral" for n in leans], [1.0] * len(leans)

    return classify


def with_model_columns(items: DataFrame, text_col: str, factory: ClassifierFactory | None) -> DataFrame:
    """``items`` plus ``finbert_label, finbert_conf, finbert_signed``: the
    model's scores, or NULLs of their types when ``factory`` is None."""
    if factory is None:
        return items.select(
            "*",
            F.lit(None).cast("string").alias("finbert_label"),
            F.lit(None).cast("double").alias("finbert_conf"),
            F.lit(None).cast("double").alias("finbert_signed"),
        )
    scored = items.withColumn("_model", model_scores(F.col(text_col), factory))
    return scored.select(
        *items.columns,
        F.col("_model.label").alias("finbert_label"),
        F.col("_model.conf").alias("finbert_conf"),
        F.col("_model.signed").alias("finbert_signed"),
    )
