"""Toxicity scores from compression lengths.

Two zstandard dictionaries are trained on labelled texts: one on ordinary
words, one on the words that toxic texts use far more often.  A window of a
text that becomes shorter once the toxic dictionary stands beside the ordinary
one resembles toxic text.  The bytes saved per window, averaged over the text,
are compared with a threshold that is calibrated on the training texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import documents

#: Labelled texts of each class that training reads at most, taken in the order of a hash of their ids.
TRAINING_TEXTS = 3000
WINDOW_WORDS = 12
#: Level at which zstandard finds matches of three bytes.
LEVEL = 13
#: The score at and above which a text is called toxic.
DECISION = 0.7

_SIGNS = re.compile(rb"[^\w\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return _SIGNS.sub(b" ", (text or "").encode("utf-8", "replace").lower()).split()


def _trained(samples: list[bytes], size: int) -> bytes:
    """The content of a dictionary trained on the samples; the samples themselves where they are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()[-size * 15 // 16 :]
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


@dataclass
class CompressionClassifier:
    """Two dictionaries and the calibrated threshold; picklable."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 1.0
    _compressors: tuple = field(default=(), repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "threshold": self.threshold, "_compressors": ()}

    def _open(self) -> tuple:
        if not self._compressors:
            def compressor(content: bytes) -> zstandard.ZstdCompressor:
                data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)

            self._compressors = (
                compressor(self.ordinary), compressor(self.toxic + self.ordinary), frozenset(self.toxic.split())
            )
        return self._compressors

    def saved_bytes(self, text: str | None) -> float:
        """Bytes that the toxic dictionary saves per window of the whole text.

        A window without any word of the toxic dictionary has nothing to save and is not compressed."""
        plain, both, known = self._open()
        words, total = words_of(text), 0
        for first in range(0, len(words), WINDOW_WORDS):
            window = words[first : first + WINDOW_WORDS]
            if not known.isdisjoint(window):
                joined = b" " + b" ".join(window) + b" "
                total += max(0, len(plain.compress(joined)) - len(both.compress(joined)))
        return total / max(1.0, len(words) / WINDOW_WORDS)

    def score(self, text: str | None) -> float:
        """Rises with the saving; equals the decision value at the threshold."""
        odds = DECISION / (1 - DECISION) * ((self.saved_bytes(text) + 1e-3) / (self.threshold + 1e-3)) ** 2
        return odds / (1 + odds)


def train(toxic: Iterable[str], ordinary: Iterable[str]) -> CompressionClassifier:
    """Fit both dictionaries and the threshold on labelled texts."""
    toxic, ordinary = [words_of(t) for t in toxic], [words_of(t) for t in ordinary]
    in_toxic, in_ordinary = (Counter(w for words in texts for w in set(words)) for texts in (toxic, ordinary))
    least = max(3, len(toxic) // 50)
    typical = {
        w for w, n in in_toxic.items()
        if n >= least and n * max(1, len(ordinary)) > 8 * (in_ordinary[w] + 1) * len(toxic)
    }
    marked = [b" " + b" ".join(w for w in words if w in typical) + b" " for words in toxic if typical.intersection(words)]
    dictionary = _trained(marked * 4, 4096)
    # Training favours long repeated passages; rarer typical words are appended.
    left_out = sorted(typical.difference(dictionary.split()), key=in_toxic.get)
    model = CompressionClassifier(
        ordinary=_trained([b" ".join(w for w in words if w not in typical) for words in ordinary], 8192),
        toxic=b" ".join([dictionary, *left_out, b""]),
    )
    savings = np.array([model.saved_bytes(b" ".join(w).decode("utf-8", "replace")) for w in toxic + ordinary])
    labels = np.arange(len(savings)) < len(toxic)
    order = np.argsort(-savings, kind="stable")
    if len(order):
        # The cut with the most texts on the right side, both classes weighing the same.
        gain = np.cumsum(np.where(labels[order], 1 / max(1, labels.sum()), -1 / max(1, (~labels).sum())))
        gain[np.append(savings[order][1:] == savings[order][:-1], False)] = -1
        cut = int(np.argmax(gain))
        below = savings[order[cut + 1]] if cut + 1 < len(order) else 0.0
        model.threshold = max(1e-2, (savings[order[cut]] + below) / 2)
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAINING_TEXTS) -> CompressionClassifier:
    """Train on at most ``most`` texts of each class among the rows that ``usable`` admits."""
    texts = {}
    for value in (1, 0):
        chosen = (
            labels.where(usable & (F.col("toxic") == value) & F.col("doc_id").isNotNull())
            .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        )
        # At most ``most`` ids of eight bytes, so this side can be broadcast at any input size.
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
        texts[value] = [r["text"] for r in rows.orderBy("doc_id").limit(most).toLocalIterator()]
    return train(texts[1], texts[0])


def score(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 (null and empty texts score lowest)
    and ``predicted``.  Columns with these names are replaced; rows are scored
    one by one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype("float64")

    scored = docs.withColumn("score", scores(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out of training."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
