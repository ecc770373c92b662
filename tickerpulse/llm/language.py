"""Language identification with multinomial naive Bayes over hashed character
n-grams.

Each text is the bag of the n-grams (one to three characters) of its lower-cased
form, hashed into a fixed number of buckets.  Training sums the buckets per
language; scoring looks up the broadcast matrix of log probabilities for all
n-grams of a batch at once and adds them per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import documents
from tickerpulse.llm.text import utf8

BUCKETS = 1 << 16
LONGEST = 3
SMOOTHING = 0.5
#: A language with over twice as many labelled texts is thinned to about this many; a hash of the id decides which.
TEXTS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
#: Bytes of text whose n-grams are looked up at a time.
_BYTES_AT_ONCE = 1 << 19


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every UTF-8 character that begins in ``data``, and its bytes as one number."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.append(first, len(data)))
    code = data[first].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(size > more)
        code[longer] = code[longer] << np.uint32(8) | data[first[longer] + more]
    return first, code


def ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and the bucket of every n-gram, one length at a time.  Rows ascend.

    The column is read in pieces of equal size, whatever the length of its
    texts.  An n-gram belongs to the piece in which it begins."""
    data, offsets = utf8(column)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        piece = data[start : start + _BYTES_AT_ONCE + 4 * LONGEST]
        first, characters = _characters(piece)
        own = np.searchsorted(first, _BYTES_AT_ONCE)
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, start + len(piece))
        row = np.repeat(np.arange(low, high), np.diff(np.searchsorted(first, offsets[low : high + 1] - start)))
        code = np.zeros(len(characters), np.uint32)
        for length in range(1, LONGEST + 1):
            code = (code[: len(characters) - length + 1] + characters[length - 1 :] + np.uint32(1)) * np.uint32(2654435761)
            within = np.flatnonzero(row[: len(code)][:own] == row[length - 1 :][:own])
            yield row[within], code[within] >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Log probability of each bucket (rows) in each language (columns).
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language number of each text and its posterior probability."""
        totals = np.tile(self.prior.astype(np.float64), (len(column), 1))
        for row, bucket in ngram_buckets(column):
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            if len(begin):
                totals[row[begin]] += np.add.reduceat(self.weights[bucket], begin, axis=0, dtype=np.float64)
        best = totals.argmax(axis=1) if len(totals) else np.zeros(0, int)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True)) if len(totals) else totals
        return best, 1 / odds.sum(axis=1) if len(totals) else np.zeros(0)


def count_ngrams(column: pa.Array) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for _, bucket in ngram_buckets(column):
        counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def fit(docs: DataFrame, usable: Column, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on the rows with text and language that ``usable`` admits.

    Languages with over twice ``most`` rows are thinned to about ``most``; rarer ones are read whole."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "lang", F.lower("text").alias("text")
    )
    # One row per language, as the model has one column for each.
    sizes = labelled.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.count("*") / most)).alias("step"))
    sample = labelled.join(F.broadcast(sizes), "lang").where("pmod(xxhash64(doc_id), step) = 0").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                sums[lang] = sums.get(lang, 0) + count_ngrams(texts)
        for lang, counts in sums.items():
            buckets = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(counts[buckets])], ["lang", "bucket", "n"]
            )

    # One number per language and bucket: bounded by the model, not by the corpus.
    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")
    ).toArrow()
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    sums = np.full((BUCKETS, len(languages)), SMOOTHING)
    sums[counts["bucket"].to_numpy(), np.searchsorted(languages, counts["lang"].to_pylist())] += counts["n"].to_numpy()
    weights = np.log(sums / sums.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, weights, np.full(len(languages), -np.log(len(languages))))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row.

    Texts that are null or have no letter are ``und`` with score 0.  Repeated
    rows are scored one by one and other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = shared.value.predict(batch["text"])
            known = batch["lettered"].to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(shared.value.languages, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a quarter of the ids is held out of training."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
