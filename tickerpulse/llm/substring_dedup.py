"""Removal of repeated passages by relative Lempel-Ziv parsing.

All documents are indexed as reference blocks.  Each document is then factored
greedily: a factor is the longest run of words that the reference also holds
elsewhere, and it grows word by word for as long as the window at its end does.
Factors of at least the window's length become duplicate spans.  Where one
factor ends, the window that starts at the next word is looked up again, so
spans that lie across a factor boundary are found too.

Windows in a row that share their anchor, its smallest few words, form a run.  Two
exchanges between blocks keep the index small.  The first sends one pair of hashes for
each run, of its anchor and of its content.  That settles all runs of an anchor that has
only one content.  The second sends single windows, but only where runs with the same
anchor differ, as they do at the edges of a shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.blocks import (
    NO_ID,
    anchors,
    ranges_for,
    release_shuffles,
    shared_keys,
    to_blocks,
    unpacked,
    with_shared_keys,
)
from tickerpulse.llm.store import documents, saved
from tickerpulse.llm.text import RangeHash, word_spans

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Used only to choose the number of hash ranges.
_BYTES_PER_WORD = 6


class Words:
    """The words of a block with their windows and runs."""

    def __init__(self, row: dict, window: int):
        self.block = unpacked(row)
        self.starts, self.ends, self.rows = word_spans(self.block.data, self.block.offsets)
        hashes = RangeHash(self.block.data)(self.starts, self.ends)
        self.windows, at, anchor = anchors(hashes, self.rows, window, min(ANCHOR_WORDS, window))
        self.hashes = RangeHash(hashes).windows(window)[self.windows] if len(self.windows) else anchor
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(self.windows) != 1) | (np.diff(at) != 0)
        first = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1  # of each window
        self.anchor = anchor[first]
        content = RangeHash(hashes)(self.windows[first], self.windows[np.append(first, len(at))[1:] - 1] + window) if len(first) else self.anchor
        # Distinct pairs of anchor and content, in that order.
        order = np.lexsort((content, self.anchor))
        pairs = np.stack([self.anchor, content])[:, order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(pairs) != 0).any(axis=0)
        self.pairs = pairs[:, new]
        self.pair = np.empty(len(order), np.int64)  # of each run
        self.pair[order] = np.cumsum(new) - 1
        self.twice = np.bincount(self.pair, minlength=self.pairs.shape[1]) > 1

    def settled(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """For each window: whether its run occurs elsewhere as a whole, and whether other runs have its anchor too."""
        answers = sorted(row["runs"] or [], key=lambda answer: answer["range"])
        found = np.frombuffer(b"".join(answer["found"] for answer in answers), np.uint8)
        per_run = found[self.pair][self.run]
        return (per_run & 1 > 0) | self.twice[self.pair][self.run], per_run & 2 > 0


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block's pairs of anchor and content in one hash range: 1 if another
    block has the pair too, plus 2 if the anchor has several contents."""
    parts = [np.frombuffer(pairs, np.uint64).reshape(2, -1) for pairs in rows["pairs"]]
    every = np.concatenate(parts, axis=1)
    order = np.lexsort(every[::-1])
    step = np.diff(every[:, order]) != 0
    new_anchor, new = np.append(True, step[0]), np.append(True, step.any(axis=0))
    pair, anchor = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    found = np.empty(len(order), np.uint8)
    found[order] = (np.bincount(pair) > 1)[pair] + 2 * (np.bincount(anchor, new) > 1)[anchor]
    cuts = np.cumsum([part.shape[1] for part in parts])[:-1]
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "found": [f.tobytes() for f in np.split(found, cuts)]})


def _with_settled_runs(blocks: DataFrame, window: int, ranges: int) -> DataFrame:
    """``blocks`` with a column ``runs``: what the first exchange found for each block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                pairs = Words(row, window).pairs
                cuts = np.searchsorted(pairs[0], np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
                parts = [(at, part.tobytes()) for at, part in enumerate(np.split(pairs, cuts, axis=1)) if part.size]
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "range": at, "pairs": part} for at, part in parts], asked)

    asked = pa.schema([("block", pa.int64()), ("range", pa.int32()), ("pairs", pa.binary())])
    answers = saved(
        blocks.mapInArrow(ask, "block long, range int, pairs binary")
        .groupBy("range").applyInPandas(_settle, "block long, range int, found binary"),
        "settled-runs",
    )
    release_shuffles(blocks)
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("range", "found")).alias("runs")), "block", "left")


def _repeated(keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which keys occur twice in the block or are shared with another."""
    distinct, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return ((counts > 1) | np.isin(distinct, shared, assume_unique=True))[back]


def factors(found: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end word of every factor, greedily as long as possible.

    ``found`` are the starts of the windows that the reference holds elsewhere."""
    row = np.searchsorted(rows, found, "right")
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) != 1) | (np.diff(row) != 0)
    first = np.flatnonzero(new)
    return found[first], found[np.append(first, len(found))[1:] - 1] + window


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, factors, kept`` for every row: the word ranges that
    other places repeat, and the other words joined by one space.

    Null and empty texts have no words.  Repeated rows repeat each other's
    passages, so both lose them.  Other columns are ignored."""
    blocks = to_blocks(docs)
    words = blocks.agg(F.sum(F.expr(f"length(text) * 2 / {_BYTES_PER_WORD}"))).first()[0] or 1

    def window_keys(row: dict) -> np.ndarray:
        parsed = Words(row, window)
        return np.unique(parsed.hashes[parsed.settled(row)[1]])

    def repeated_windows(row: dict, parsed: Words) -> np.ndarray:
        repeated, open_ = parsed.settled(row)
        repeated = repeated.copy()
        repeated[open_] = _repeated(parsed.hashes[open_], shared_keys(row))
        return parsed.windows[repeated]

    settled = _with_settled_runs(blocks, window, ranges_for(words / 6))
    parsed = with_shared_keys(settled, settled, window_keys, ranges_for(words / 12))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                words = Words(row, window)
                begin, end = factors(repeated_windows(row, words), words.rows, window)
                depth = np.bincount(begin, minlength=len(words.starts) + 1) - np.bincount(end, minlength=len(words.starts) + 1)
                kept = np.cumsum(depth)[:-1] == 0
                text, out = words.block.data.tobytes(), []
                owner = np.searchsorted(words.rows, begin, "right") - 1
                cuts = np.searchsorted(owner, np.arange(len(words.block.ids) + 1))
                for d, doc_id in enumerate(words.block.ids.tolist()):
                    a, b = int(words.rows[d]), int(words.rows[d + 1])
                    chosen = np.flatnonzero(kept[a:b]) + a
                    out.append({
                        "doc_id": None if doc_id == NO_ID else doc_id, "n_words": b - a,
                        "factors": [{"start": int(x) - a, "stop": int(y) - a}
                                    for x, y in zip(begin[cuts[d] : cuts[d + 1]], end[cuts[d] : cuts[d + 1]], strict=True)],
                        "n_removed": b - a - len(chosen),
                        "kept": b" ".join([text[x:y] for x, y in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist(), strict=True)]).decode(),
                    })
                for first in range(0, len(out), 200):
                    yield pa.RecordBatch.from_pylist(out[first : first + 200], schema)

    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("factors", pa.list_(span)), ("n_removed", pa.int64()), ("kept", pa.string())])
    return parsed.mapInArrow(cut, "doc_id long, n_words long, factors array<struct<start:long,stop:long>>, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that lie in no repeated window of 35 words, as a checksum."""
    return remove_repeated(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
