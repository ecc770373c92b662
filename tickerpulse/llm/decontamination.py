"""Benchmark decontamination by latent semantic retrieval.

Passages are TF-IDF vectors over hashed words.  A randomised SVD of the
benchmark's passages, computed by Spark tasks that each add up their rows'
products, gives the latent spaces: one for every group of items that is small
enough for each item to keep its full length.  Every passage of every document
is compared with all benchmark items by cosine there.  A candidate counts as a leak when
the longest common subsequence of words covers most of the item, and also
covers its end, which holds the answer.

Long items are compared piece by piece, since a passage holds only part of them; any
piece makes the whole item a candidate.  A few words have no direction of their own, so
short items are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import documents
from tickerpulse.llm.text import RangeHash, slices, utf8, word_spans

TERMS = 1 << 16
#: Dimensions of a latent space, and so the most items that share one.
RANK = 200
PASSAGE_WORDS = 32
STRIDE = 16
#: Longest piece of an item that one passage is still near enough to.
PIECE_WORDS = 128
#: Items with fewer words must occur word for word.
SHORT_WORDS = 8
#: Items with fewer words are no more than common phrases, and are not looked for.
LEAST_WORDS = 3
#: Cosine from which a passage is a candidate; a 15-word item inside a passage reaches about 0.6.
LEAST_COSINE = 0.4
#: Shares of the item's words, and of its last words, that the common subsequence must cover.
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5
_BYTES_AT_ONCE = 1 << 20

#: Words are runs of letters and digits; all other ASCII characters separate them.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each slice of rows: its first row, the hashes of its lower-cased words, and where each row's words start."""
    data, offsets = utf8(column)
    for first, last in slices(offsets, _BYTES_AT_ONCE):
        part = _lower[data[offsets[first] : offsets[last]]]
        starts, ends, rows = word_spans(part, offsets[first : last + 1] - offsets[first], SEPARATORS)
        yield first, RangeHash(part)(starts, ends), rows


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency weight of every term, from the counts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS, np.int64)
        for batch in batches:
            for _, words, _ in word_hashes(batch["text"]):
                counts += np.bincount((words % TERMS).astype(np.int64), minlength=TERMS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    # One row per term: bounded by the number of hash buckets.
    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(TERMS)
    counts[table["term"].to_numpy()] += table["n"].to_numpy()
    return np.log(max(2.0, counts.sum()) / counts).astype(np.float32)


def passage_matrix(words: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms that occur, and one unit-length TF-IDF row over them per passage."""
    terms = [(w % TERMS).astype(np.int64) for w in words]
    used = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]))
    rows = np.zeros((len(terms), len(used)), np.float32)
    for row, t in zip(rows, terms, strict=True):
        np.add.at(row, np.searchsorted(used, t), weights[t])
    return used, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_spaces(items: DataFrame, weights: np.ndarray, spaces: int, rank: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each ``space`` from 0, the terms that span it and their right singular vectors (terms x rank).

    Each of the two rounds multiplies the passage matrix of every space and
    its transpose with the current basis; tasks return sums per term."""
    spark = items.sparkSession
    bases = [(np.arange(TERMS), np.random.default_rng(7).standard_normal((TERMS, rank), np.float32))] * spaces
    for _ in range(2):
        shared = spark.sparkContext.broadcast((bases, weights))

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            bases, weights = shared.value
            for batch in batches:
                space_of = batch["space"].to_numpy()
                passages = [np.frombuffer(words, np.uint64) for words in batch["words"].to_pylist()]
                for space in np.unique(space_of):
                    used, basis = bases[space]
                    terms, matrix = passage_matrix([passages[i] for i in np.flatnonzero(space_of == space)], weights)
                    product = matrix.T @ (matrix @ basis[np.searchsorted(used, terms)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(terms), space)), pa.array(terms), pa.array([row.tobytes() for row in product], pa.binary())],
                        ["space", "term", "sums"],
                    )

        # The sums have at most one row per space, term and slice of the benchmark, which few tasks read.
        table = items.coalesce(4).mapInArrow(multiply, "space long, term long, sums binary").toArrow()
        space_of, bases = table["space"].to_numpy(), []
        for space in range(spaces):
            part = table.filter(pa.array(space_of == space))
            found, where = np.unique(part["term"].to_numpy(), return_inverse=True)
            product = np.zeros((len(found), rank), np.float32)
            np.add.at(product, where, np.frombuffer(b"".join(part["sums"].to_pylist()), np.float32).reshape(len(where), -1))
            bases.append((found, np.linalg.qr(product)[0].astype(np.float32)))
    return bases


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; one machine word holds many cells of the table (Hyyro, 2004)."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & every
    return len(a) - row.bit_count()


@dataclass(frozen=True)
class Space:
    """A latent space with pieces of items; ``owners`` has the item of each."""

    owners: np.ndarray
    place: np.ndarray  # term -> row of basis, or -1
    basis: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class Index:
    """The benchmark items in their latent spaces; picklable and grows with the benchmark."""

    weights: np.ndarray
    spaces: list[Space]
    item_ids: list
    item_words: list[list[int]]
    #: By length, the short items that have each hash.
    short: dict[int, dict[int, list[int]]]

    def candidates(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, first word, item, cosine) of every passage that is near an item."""
        if not len(words):
            return
        terms = (words % TERMS).astype(np.int64)
        weight = self.weights[terms]
        energy = np.concatenate([[0.0], np.cumsum(weight.astype(np.float64) ** 2)])
        counts = np.diff(rows)
        passages = np.where(counts > 0, np.maximum(1, -(-(counts - STRIDE) // STRIDE)), 0)
        row = np.repeat(np.arange(len(counts)), passages)
        start = rows[row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * STRIDE
        end = np.minimum(start + PASSAGE_WORDS, rows[row + 1])
        whole = energy[end] - energy[start]
        for space in self.spaces:
            at = space.place[terms]
            inside = np.concatenate([[0.0], np.cumsum(np.where(at >= 0, weight, 0).astype(np.float64) ** 2)])
            # The cosine is at most the share of the passage that lies in the terms of the space.
            chosen = np.flatnonzero(inside[end] - inside[start] >= LEAST_COSINE**2 * whole)
            for some in np.array_split(chosen, -(-len(chosen) // 256) or 1):
                spread = start[some, None] + np.arange(PASSAGE_WORDS)
                real = spread < end[some, None]
                spread = np.minimum(spread, len(words) - 1)
                gains = np.where(real & (at[spread] >= 0), weight[spread], 0)
                latent = np.einsum("pw,pwr->pr", gains, space.basis[at[spread]])
                cosine = latent @ space.items.T / np.sqrt(np.maximum(whole[some], 1e-9))[:, None]
                for p, item in zip(*np.nonzero(cosine >= LEAST_COSINE), strict=True):
                    yield int(row[some[p]]), int(start[some[p]]), int(space.owners[item]), float(cosine[p, item])

    def word_for_word(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item) of every short item that occurs as it is."""
        for size, items in self.short.items():
            found = RangeHash(words).windows(size)
            for at in np.flatnonzero(np.isin(found, np.array(list(items), np.uint64))).tolist():
                row = int(np.searchsorted(rows, at, "right")) - 1
                if at + size <= rows[row + 1]:
                    yield from ((row, item) for item in items[int(found[at])])

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """(row, item, cosine, common share) for every leaked item of every row, best passage first."""
        for first, words, rows in word_hashes(column):
            best = {key: (1.0, 1.0) for key in self.word_for_word(words, rows)}
            for row, start, item, cosine in self.candidates(words, rows):
                if best.get((row, item), (0.0,))[0] == 1:
                    continue
                wanted = self.item_words[item]
                region = words[max(rows[row], start - len(wanted)) : min(rows[row + 1], start + PASSAGE_WORDS + len(wanted))].tolist()
                # No common subsequence is longer than the number of the item's words that occur here at all.
                present = set(region)
                if sum(w in present for w in wanted) < LEAST_COMMON * len(wanted):
                    continue
                common = common_subsequence(wanted, region) / len(wanted)
                answer = wanted[-max(3, len(wanted) // 5) :]
                if common >= LEAST_COMMON and common_subsequence(answer, region) >= LEAST_ANSWER * len(answer):
                    best[row, item] = max(best.get((row, item), (0.0, 0.0)), (common, cosine))
            for (row, item), (common, cosine) in best.items():
                yield first + row, item, cosine, common


def build_index(docs: DataFrame, benchmark: DataFrame) -> Index:
    weights = term_weights(docs)
    table = benchmark.select("item_id", "text").toArrow()
    words = [w for _, hashes, rows in word_hashes(table["text"].combine_chunks()) for w in np.split(hashes, rows[1:-1])] if len(table) else []
    short: dict[int, dict[int, list[int]]] = {}
    pieces, owners = [], []
    for item, found in enumerate(words):
        if LEAST_WORDS <= len(found) < SHORT_WORDS:
            (key,) = RangeHash(found).windows(len(found)).tolist()
            short.setdefault(len(found), {}).setdefault(key, []).append(item)
        elif len(found) >= SHORT_WORDS:
            parts = np.array_split(found, -(-len(found) // PIECE_WORDS))
            pieces += parts
            owners += [item] * len(parts)
    spaces = []
    if pieces:
        groups = np.array_split(np.arange(len(pieces)), -(-len(pieces) // RANK))
        rows = [(number, pieces[i].tobytes()) for number, group in enumerate(groups) for i in group]
        items = docs.sparkSession.createDataFrame(rows, "space long, words binary")
        for group, (used, basis) in zip(groups, latent_spaces(items, weights, len(groups), len(groups[0])), strict=True):
            place = np.full(TERMS, -1, np.int32)
            place[used] = np.arange(len(used))
            terms, matrix = passage_matrix([pieces[i] for i in group], weights)
            spaces.append(Space(np.array(owners)[group], place, basis, matrix @ basis[place[terms]]))
    return Index(weights, spaces, table["item_id"].to_pylist(), [w.tolist() for w in words], short)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, common`` for every benchmark item found in a document.

    Clean documents have no row.  Null, empty and wordless texts match
    nothing, nor do items of one or two words; repeated rows are reported for each row; other columns are
    ignored.  The benchmark is broadcast, so it must fit in memory."""
    shared = docs.sparkSession.sparkContext.broadcast(build_index(docs, benchmark))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = list(index.leaks(batch["text"])) if index.item_ids else []
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64())),
                 pa.array([index.item_ids[f[1]] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64())],
                ["doc_id", "item_id", "cosine", "common"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, cosine double, common double"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item.  Each row is judged by its own text, so ids play no part."""
    shared = docs.sparkSession.sparkContext.broadcast(build_index(docs, benchmark))

    @F.arrow_udf("boolean")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            kept = np.ones(len(texts), bool)
            kept[[row for row, *_ in shared.value.leaks(texts)]] = False
            yield pa.array(kept)

    return docs.where(clean(F.col("text")))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(documents(spark, tables_dir, "doc_id", "text"), benchmark)
