"""Near-duplicate groups by SimHash, joined through binary tries.

A fingerprint has one bit per hash bit, set where most word shingles set it.
Distinct fingerprints form a binary trie.  Pairs of its nodes are followed down
together; each step adds the bits in which they differ, and a pair is dropped
once that exceeds the budget.

Two fingerprints within a budget of k bits agree in at least one of k + 1
blocks.  So each fingerprint enters k + 1 tries, each starting with another
block, and only node pairs that agree on that block are followed.  Subtrees
below the block can then be searched by separate tasks.  They hold distinct
fingerprints only, so copies of a document add nothing, and each reports a
spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerpulse.llm.components import connected
from tickerpulse.llm.store import documents, saved

BITS = 64
SEED = 42
#: Fingerprints that one trie task holds on average.
FINGERPRINTS_PER_TASK = 20_000
#: Node pairs that are expanded at a time.
_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), ">u8")
    votes = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        some = hashes[first : first + (1 << 16)]
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair in place; a group's label is its smallest member."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels[:] = jumped


def trie_groups(keys: np.ndarray, agreed: int, budget: int) -> np.ndarray:
    """Labels that connect all ``keys`` (sorted, distinct) that share their
    first ``agreed`` bits and differ in at most ``budget`` bits."""
    labels = np.arange(len(keys))
    roots = np.flatnonzero(np.diff(keys >> np.uint64(BITS - agreed), prepend=~keys[:1] >> np.uint64(BITS - agreed)))
    ends = np.append(roots[1:], len(keys))
    wide = ends - roots > 1
    zero = np.zeros(int(wide.sum()), np.int64)
    # A node is a range of keys with a common prefix; a row is a pair of nodes and the bits in which they differ.
    stack = [(agreed, np.stack([roots[wide], ends[wide], roots[wide], ends[wide], zero]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        merge(labels, a[near], b[near])
        a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a) or depth == BITS:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        split = [np.searchsorted(keys, (keys[x] & ~(bit | (bit - np.uint64(1)))) | bit) for x in (a, b)]
        same = a == b
        children = []
        for left, right in ((0, 0), (1, 1), (0, 1), (1, 0)):
            keep = ~same if (left, right) == (1, 0) else np.ones(len(a), bool)
            lo = (a, split[0])[left], (b, split[1])[right]
            hi = (split[0], a_end)[left], (split[1], b_end)[right]
            cost = differ + (left != right)
            keep &= (hi[0] > lo[0]) & (hi[1] > lo[1]) & (cost <= budget)
            keep &= ~((lo[0] == lo[1]) & (hi[0] - lo[0] == 1))
            children.append(np.stack([lo[0], hi[0], lo[1], hi[1], cost])[:, keep])
        stack.append((depth + 1, np.concatenate(children, axis=1)))
    return labels


def links(distinct: DataFrame, budget: int) -> DataFrame:
    """Edges ``a, b`` between the ``doc_id`` of distinct fingerprints that
    connect every pair within ``budget`` bits."""
    width = BITS // (budget + 1)
    tasks = max(1, min(1 << width, distinct.count() // FINGERPRINTS_PER_TASK))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        turn = int(rows["trie"].iloc[0]) * width
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        if turn:
            values = (values << np.uint64(turn)) | (values >> np.uint64(BITS - turn))
        order = np.argsort(values)
        docs, labels = rows["doc_id"].to_numpy()[order], trie_groups(values[order], width, budget)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": docs[linked], "b": docs[labels[linked]]})

    tries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("trie"), F.pmod(F.xxhash64(
            F.lit(i), F.shiftrightunsigned("fingerprint", BITS - width * (i + 1)).bitwiseAND((1 << width) - 1)
        ), F.lit(tasks)).alias("subtree")) for i in range(budget + 1)
    ]))
    return distinct.select("doc_id", "fingerprint", tries.alias("at")).select("doc_id", "fingerprint", "at.*").groupBy(
        "trie", "subtree"
    ).applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row: rows are linked
    when their fingerprints differ in at most ``bits`` bits, and a component
    is named after its smallest doc_id.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows without a doc_id are linked only to rows with the same fingerprint.
    Other columns are ignored."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    components = connected(links(distinct.where("doc_id IS NOT NULL"), bits))
    named = distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the documents, three-word shingles, three bits."""
    found = near_duplicates(documents(spark, tables_dir, "doc_id", "text"), 3, 3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
