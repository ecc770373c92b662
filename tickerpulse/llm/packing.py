"""Sequence packing that keeps the sources in proportion.

Each source is a queue of tokens.  A window is a batch of consecutive
sequences, and deficit round-robin fills it: every source earns credit in
proportion to its target (by default its share of the corpus), spends it on
whole tokens, and carries what is left into the next window.  The queues are first split into shares of
a few million tokens that hold every source in the same proportion, so any
number of tasks can fill windows at once; the fraction of a token that a share
still owes a source is carried into the next share as starting credit.

Documents are cut where a window or a sequence ends.  What is left at the end
of a share becomes sequences whose lengths are powers of two, so that no
sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import documents, saved

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 32
SHARE_TOKENS = 1 << 22
END_OF_DOCUMENT = 1

#: The pieces that the byte-level vocabulary never merges across: contractions, then letters, digits or
#: other signs with one space before them, then white space.
PIECES = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that Python may class unlike the tokenizer: separators, numerals that are not decimal digits,
#: and everything beyond the Latin, Greek and Cyrillic blocks.  Texts with one are encoded whole.
UNUSUAL = re.compile("[\x1c-\x1f\x85\u00b2\u00b3\u00b9\u00bc-\u00be\u0300-\u036f\u0483-\u0489\u0591-\U0010ffff]")
_CACHED_PIECES = 1_000_000


class TokenCache(dict):
    """Token ids of text pieces as 16-bit binary, computed on first use."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.whole(piece)
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, equal to the tokenizer's own."""
        if len(self) > _CACHED_PIECES:
            self.clear()
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


_caches: dict[str, TokenCache] = {}


def _cache(path: str) -> TokenCache:
    if path not in _caches:
        _caches[path] = TokenCache(path)
    return _caches[path]


TOKENIZED = "part int, row long, doc_id long, source string, queued long, tokens long, ids binary"


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document with its ids (16-bit) and the end id.

    ``queued`` counts the tokens of the same source that the same task has
    seen before; ``part`` and ``row`` name the document within the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, row, queued = _cache(tokenizer_path), TaskContext.get().partitionId(), 0, {}
        end = np.array([END_OF_DOCUMENT], "<u2").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 1000):
                piece = batch.slice(first, 1000)
                sources = piece["source"].to_pylist()
                ids = [cache.encode(t or "") + end for t in piece["text"].to_pylist()]
                counts, before = [len(x) // 2 for x in ids], []
                for source, n in zip(sources, counts, strict=True):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + n
                rows = pa.array(range(row, row + len(ids)), pa.int64())
                row += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), rows, piece["doc_id"], pa.array(sources, pa.string()),
                     pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "row", "doc_id", "source", "queued", "tokens", "ids"],
                )

    source = F.coalesce(F.col("source"), F.lit("")) if "source" in docs.columns else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), "text", source.alias("source")).mapInArrow(run, TOKENIZED)


def round_robin(left: np.ndarray, share: np.ndarray, credit: np.ndarray, window: int) -> np.ndarray:
    """Tokens that each source gives to each window (windows x sources).

    ``left`` are the queue lengths, ``share`` the target proportions and
    ``credit`` what each source is owed at the start.  Once a source has run
    out, the others keep their proportions to each other."""
    left, rows = left.copy(), []
    while (total := int(left.sum())) > 0:
        room = min(window, total)
        able = left > 0
        credit = np.where(able, credit - credit[able].mean(), 0)
        weight = np.where(able, share, 0)
        weight = weight if weight.any() else left
        credit += room * weight / weight.sum()
        take = np.clip(np.floor(credit).astype(np.int64), 0, left)
        while gap := room - int(take.sum()):
            able = np.flatnonzero(take < left if gap > 0 else take > 0)
            able = able[np.argsort((take - credit)[able] * np.sign(gap), kind="stable")][: abs(gap)]
            most = max(1, abs(gap) // len(able))
            take[able] += np.minimum(most, left[able] - take[able]) if gap > 0 else -np.minimum(most, take[able])
        credit -= take
        left -= take
        rows.append(take)
    return np.array(rows, np.int64).reshape(-1, len(share))


def sequence_starts(total: int, size: int) -> np.ndarray:
    """Starts of full sequences, then of ones whose lengths are powers of two."""
    lengths = [size] * (total // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1) if (total % size) >> b & 1]
    return np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64) if lengths else np.zeros(0, np.int64)


def fill_share(rows: pd.DataFrame, sequence: int, window: int) -> pd.DataFrame:
    """The pieces of one share: rows are document parts in their source's queue."""
    rows = rows.sort_values(["source", "queue_start"], kind="stable")
    code, names = pd.factorize(rows["source"])
    first = np.unique(code, return_index=True)[1]
    lengths = rows["length"].to_numpy()
    queues = np.bincount(code, lengths, len(names)).astype(np.int64)
    take = round_robin(queues, rows["target"].to_numpy()[first], rows["owed"].to_numpy()[first], window)
    # A run is what one source gives to one window; it has a place in the queue and one in the stream.
    taken_before = np.cumsum(take, axis=0) - take
    in_queue = (taken_before + (np.cumsum(queues) - queues)).ravel()
    size = take.ravel()
    in_stream = np.cumsum(size) - size
    in_queue, in_stream = in_queue[size > 0], in_stream[size > 0]
    starts = sequence_starts(int(queues.sum()), sequence)
    run = np.searchsorted(in_stream, starts, "right") - 1
    documents_at = np.cumsum(lengths) - lengths
    cuts = np.unique(np.concatenate([documents_at, in_queue, in_queue[run] + starts - in_stream[run]]))
    order = np.argsort(in_queue)
    run = order[np.searchsorted(in_queue[order], cuts, "right") - 1]
    stream = in_stream[run] + cuts - in_queue[run]
    document = np.searchsorted(documents_at, cuts, "right") - 1
    number = np.searchsorted(starts, stream, "right") - 1
    return pd.DataFrame({
        "part": rows["part"].to_numpy()[document],
        "row": rows["row"].to_numpy()[document],
        "start": rows["start"].to_numpy()[document] + cuts - documents_at[document],
        "length": np.diff(np.append(cuts, lengths.sum())),
        "sequence_id": (int(rows["share"].iloc[0]) << 32) + number,
        "offset": stream - starts[number],
    })


def _plan(tokenized: DataFrame, sequence: int, window: int, share_tokens: int, targets: dict[str, float]) -> DataFrame:
    """Where every piece of every document goes, from the token counts alone."""
    counts = tokenized.select("part", "row", "source", "queued", "tokens")
    by_part = saved(counts.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")), "packing-counts")
    named = F.col("source").isin(list(targets))
    total, others = (n or 0 for n in by_part.agg(F.sum("tokens"), F.sum(F.when(~named, F.col("tokens")))).first())
    target = F.col("queue") * F.lit((1 - sum(targets.values())) / max(others, 1))
    for source, wanted in targets.items():
        target = F.when(F.col("source") == source, F.lit(float(wanted))).otherwise(target)
    shares = max(1, -(-total // share_tokens))
    queues = by_part.groupBy("source").agg(F.sum("tokens").alias("queue"))
    starts = by_part.select(
        "part", "source", F.expr("sum(tokens) OVER (PARTITION BY source ORDER BY part) - tokens AS part_start")
    ).join(queues, "source")
    # Share i of a queue of q tokens starts at floor(i * q / shares), computed without leaving 64 bits.
    bound = "({0} * (queue div {1}) + ({0} * (queue % {1})) div {1})"
    placed = (
        counts.join(starts, ["part", "source"])
        .withColumn("first", F.expr("part_start + queued"))
        .withColumn("guess", F.expr(f"cast(first * ({shares} / queue) as long)"))
        .withColumn("guess_end", F.expr(f"cast((first + tokens) * ({shares} / queue) as long)"))
        .withColumn("share", F.expr(f"explode(sequence(greatest(0, guess - 1), least({shares - 1}, guess_end + 1)))"))
        .withColumn("queue_start", F.expr(f"greatest(first, {bound.format('share', shares)})"))
        .withColumn("queue_end", F.expr(f"least(first + tokens, {bound.format('(share + 1)', shares)})"))
        .where("queue_end > queue_start")
        .withColumn("target", target)
        .selectExpr(
            "share", "part", "row", "source", "queue_start", "queue_start - first AS start",
            "queue_end - queue_start AS length", "target",
            f"((share * (queue % {shares})) % {shares}) / {shares}D AS owed",
        )
    )
    return placed.groupBy("share").applyInPandas(
        lambda rows: fill_share(rows, sequence, window),
        "part int, row long, start long, length long, sequence_id long, offset long",
    )


PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
    share_tokens: int = SHARE_TOKENS,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """All documents cut into pieces that fill sequences.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``;
    ids are little-endian 32-bit.  Every document ends with the end id, so a
    null or empty text is one piece of one token.  Rows with the same or no
    doc_id are packed one by one; null sources share a queue with empty ones;
    other columns are ignored.  An empty table gives no pieces.

    ``targets`` names the part of every window's tokens that a source should
    fill, from 0 to 1 and at most 1 in all.  The other sources divide the rest
    by their sizes.  As every document is packed, the targets of a share hold
    until one of its sources runs out.
    """
    targets = targets or {}
    if min(targets.values(), default=0) < 0 or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("targets must be parts of one whole")
    tokenized = saved(tokenize(docs, tokenizer_path), "packing-ids")
    plan = _plan(tokenized, sequence_tokens, sequence_tokens * window_sequences, share_tokens, targets)
    pieces = plan.groupBy("part", "row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )
    placed = tokenized.select("part", "row", "doc_id", "tokens", "ids").join(pieces, ["part", "row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                for doc in batch.slice(first, 500).to_pylist():
                    ids = np.frombuffer(doc["ids"], "<u2").astype("<u4")
                    rows += [
                        {**p, "doc_id": doc["doc_id"], "doc_tokens": doc["tokens"],
                         "ids": ids[p["start"] : p["start"] + p["length"]].tobytes()}
                        for p in doc["pieces"]
                    ]
                yield pa.RecordBatch.from_pylist(rows, packed_schema)

    packed_schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in
                               ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])
    return placed.select("doc_id", "tokens", "ids", "pieces").mapInArrow(cut, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of the documents table with the checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(documents(spark, tables_dir, "doc_id", "text", "source"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
