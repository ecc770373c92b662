"""Model scoring runs a caller's classifier in Arrow batches and signs its
labels on the JVM side."""

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickerpulse.functions.sentiment import signed_sentiment
from tickerpulse.operators.model import model_scores

# Python workers cannot import this test module, so ship its functions whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stub_factory(max_length):
    """A deterministic stand-in model: label by the first token, confidence
    by the number of tokens it was allowed to read."""

    def classify(texts):
        labels, confs = [], []
        for text in texts:
            tokens = text.split()[:max_length]
            first = tokens[0] if tokens else "neutral"
            labels.append(first if first in ("Positive", "negative", "neutral") else "other")
            confs.append(len(tokens) / 1000.0)
        return labels, confs

    return classify


def test_model_scores(spark):
    texts = ["Positive a b", "negative " + "x " * 400, "neutral", "whatever", None]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    got = {r["id"]: r for r in df.select("id", model_scores(F.col("text"), stub_factory).alias("m")).select("id", "m.*").collect()}
    assert got["0"]["label"] == "positive" and got["0"]["signed"] == pytest.approx(0.003)
    assert got["1"]["conf"] == pytest.approx(0.256) and got["1"]["signed"] == pytest.approx(-0.256)
    assert got["2"]["signed"] == 0.0 and got["3"]["signed"] == 0.0 and got["4"]["label"] == "neutral"


@pytest.mark.parametrize(
    "label, expected", [("Positive", 0.8), ("negative", -0.8), ("neutral", 0.0), ("other", 0.0)]
)
def test_signed_sentiment(spark, label, expected):
    row = spark.createDataFrame([(label, 0.8)], "label string, conf double").select(
        signed_sentiment(F.col("label"), F.col("conf")).alias("s")
    ).first()
    assert row["s"] == pytest.approx(expected)
