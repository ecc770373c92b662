"""The corpus as reference blocks, and an exchange that tells every block which
of its keys other blocks hold too.

A block is a few megabytes of whole documents in one row.  Operators that look
for repeated passages send hashes from each block, grouped by hash range.  The
task of a range sees each key at most once per block, however often it occurs,
and answers each block with the keys that are repeated.  So a passage that a
third of all documents share costs as little as a rare one.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.store import saved
from tickerpulse.llm.text import RangeHash, utf8

BLOCK_BYTES = 1 << 20
#: Keys that one range task reads on average.
KEYS_PER_RANGE = 500_000
NO_ID = np.iinfo(np.int64).max


@dataclass
class Block:
    number: int
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def _packed(number: int, ids: list[np.ndarray], sizes: list[np.ndarray], texts: list[np.ndarray]) -> dict:
    return {
        "block": number, "ids": np.concatenate(ids).tobytes(), "sizes": np.concatenate(sizes).tobytes(),
        "text": zstandard.compress(np.concatenate(texts).tobytes(), 1),
    }


def unpacked(row: dict) -> Block:
    sizes = np.frombuffer(row["sizes"], np.int64)
    data = np.frombuffer(zstandard.decompress(row["text"]), np.uint8) if sizes.sum() else np.zeros(0, np.uint8)
    return Block(row["block"], np.frombuffer(row["ids"], np.int64), np.concatenate([[0], np.cumsum(sizes)]), data)


def to_blocks(docs: DataFrame) -> DataFrame:
    """All documents (null texts as empty ones) as a written table of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, sizes, texts = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys = batch["doc_id"].fill_null(NO_ID).to_numpy()
            first = 0
            while first < len(keys):
                last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES - held, "right")) - 1
                last = min(len(keys), max(last, first + 1))
                ids.append(keys[first:last])
                sizes.append(np.diff(offsets[first : last + 1]))
                texts.append(data[offsets[first] : offsets[last]])
                held += int(sizes[-1].sum())
                first = last
                if held >= BLOCK_BYTES or first < len(keys):
                    yield pa.RecordBatch.from_pylist([_packed(number, ids, sizes, texts)], schema)
                    number, held, ids, sizes, texts = number + 1, 0, [], [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_packed(number, ids, sizes, texts)], schema)

    schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("text", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block long, ids binary, sizes binary, text binary")
    return saved(rows, "blocks")


def ranges_for(keys: float) -> int:
    """A power of two of hash ranges for about so many keys."""
    return 1 << max(6, int(np.ceil(np.log2(max(1.0, keys / KEYS_PER_RANGE)))))


def by_range(block: int, keys: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row per hash range with the sorted, distinct 64-bit keys that fall in it."""
    cuts = np.searchsorted(keys, (np.arange(1, ranges, dtype=np.uint64)) * np.uint64((1 << 64) // ranges))
    parts = np.split(keys, cuts)
    full = [i for i, p in enumerate(parts) if len(p)]
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(full), pa.int64()), pa.array(full, pa.int32()),
         pa.array([parts[i].tobytes() for i in full], pa.binary())], ["block", "range", "keys"],
    )


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The keys of each row that another row holds too."""
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    every = np.sort(np.concatenate(keys))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    found = [k[np.isin(k, repeated, assume_unique=True)] for k in keys]
    return pd.DataFrame({"block": rows["block"], "keys": [f.tobytes() for f in found]})[[len(f) > 0 for f in found]]


def with_shared_keys(
    blocks: DataFrame, answered: DataFrame, keys_of: Callable[[dict], np.ndarray], ranges: int
) -> DataFrame:
    """``blocks`` with a column ``shared``: the keys of the block that other blocks hold too.

    ``keys_of`` gives the sorted distinct keys of a row of ``answered``, which
    is ``blocks`` or the result of an earlier exchange."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield by_range(row["block"], keys_of(row), ranges)

    # No name may hold the plan that has run, or its shuffle files stay.
    answers = saved(
        answered.mapInArrow(ask, "block long, range int, keys binary")
        .groupBy("range").applyInPandas(_shared, "block long, keys binary"),
        "shared-keys",
    )
    release_shuffles(blocks)
    answers = answers.groupBy("block").agg(F.collect_list("keys").alias("shared"))
    return blocks.join(answers, "block", "left")


def shared_keys(row: dict) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(row["shared"] or []), np.uint64))


def release_shuffles(df: DataFrame) -> None:
    """Let Spark delete the shuffle files of finished steps now: it does so when their plans are collected as garbage."""
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()


def anchors(symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``window`` symbols within one row: its start, and the
    position and hash of its smallest ``gram`` (the first of equal ones).

    Equal windows have equal anchors at the same place, and neighbouring
    windows mostly share theirs (winnowing, Schleimer et al., 2003)."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(symbols)) + window <= ends)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    grams = RangeHash(symbols).windows(gram)
    best, width, span = np.arange(len(grams), dtype=np.int32), 1, window - gram + 1
    while width < span:
        step = min(width, span - width)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(grams[left] <= grams[right], left, right)
        width += step
    return starts, best[starts], grams[best[starts]]
