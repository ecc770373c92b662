"""Character n-grams against a plain count, and languages that are rare or share a script."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import language

# Invented sentences.
RUSSIAN = "мы живём в большом городе и каждый день ездим на работу на автобусе"
UKRAINIAN = "ми живемо у великому місті та щодня їздимо на роботу автобусом"
FINNISH = "me asumme suuressa kaupungissa ja ajamme joka päivä töihin bussilla"


@pytest.mark.parametrize("piece", [1, 7, 1 << 19])
def test_ngrams_equal_a_plain_count(monkeypatch, piece):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", piece)
    texts = ["", "a", None, "añb🚀c", "ab", "", RUSSIAN, "é", "aab" * 20]
    got = Counter()
    for row, bucket in language.ngram_buckets(pa.array(texts)):
        assert (np.diff(row) >= 0).all()
        got.update(zip(row.tolist(), bucket.tolist(), strict=True))

    def bucket(gram):
        code = 0
        for c in gram:
            code = (code + int.from_bytes(c.encode(), "big") + 1) * 2654435761 % (1 << 32)
        return code >> 16

    assert got == Counter(
        (row, bucket(text[i : i + n])) for row, text in enumerate(texts) if text for n in (1, 2, 3) for i in range(len(text) - n + 1)
    )


def test_rare_languages_and_shared_scripts_are_learned(spark):
    rows = [(i, (RUSSIAN, UKRAINIAN)[i % 2][i % 5 :], ("ru", "uk")[i % 2]) for i in range(400)]
    rows += [(1000 + i, FINNISH, "fi") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("step", F.lit("mine"))
    model = language.fit(docs, F.lit(True), most=20)
    assert model.languages == ("fi", "ru", "uk")
    asked = spark.createDataFrame(
        [(1, "КАЖДЫЙ ДЕНЬ В ГОРОДЕ"), (2, "щодня у місті"), (3, "joka päivä kaupungissa"), (4, "каждый день " * 100_000)], "doc_id long, text string"
    )
    assert [r["lang_pred"] for r in language.identify(asked, model).orderBy("doc_id").collect()] == ["ru", "uk", "fi", "ru"]
