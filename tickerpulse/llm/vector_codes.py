"""Compression of vectors to one short code per part, by product quantization.

Components are scaled to integers and each vector is cut into equal parts.  Every
part position has a codebook, fitted by rounds of assigning parts to their nearest
entry and averaging them.  Whole numbers make sums and ties exact, so the codes do
not depend on how rows are spread over tasks.

Most entries are far from most parts.  Each part falls in a cell of a coarse grid.
An entry is dominated there if even its least distance to the cell's box exceeds the
greatest distance of another one.  Which entries are not dominated is worked out once
per cell and remembered; only these are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.store import saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Largest magnitude of a scaled component whose squared distances, summed over a vector, fit in 64 bits.
_LARGEST = 1 << 24
#: Cells remembered per part position; a power of two.
_MEMO = 1 << 14
_ROWS_AT_ONCE = 1 << 12


class GridMemo:
    """Which entries of one codebook can be nearest in a cell, kept in a table of fixed size.

    A cell's slot comes from its hash; a slot that holds another cell is overwritten."""

    def __init__(self, codebook: np.ndarray, spread: float):
        self.codebook = codebook
        #: Cells are about one standard deviation wide; a power of two.
        self.shift = max(0, round(np.log2(max(spread, 1.0))))
        self.cells = np.zeros((_MEMO, codebook.shape[1]), np.int64)
        self.open = np.zeros((_MEMO, len(codebook)), bool)  # no entry: an empty slot
        self.mix = np.random.default_rng(1).integers(1, 1 << 62, codebook.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Entries (columns) that can be nearest to some part in each cell (rows)."""
        slots = (cells.astype(np.uint64) * self.mix).sum(axis=1, dtype=np.uint64) >> np.uint64(50)
        known = (self.cells[slots] == cells).all(axis=1) & self.open[slots].any(axis=1)
        found = self.open[slots]
        if not known.all():
            new, at = np.unique(slots[~known], return_index=True)
            self.cells[new] = cells[~known][at]
            self.open[new] = self._compare(cells[~known][at])
            found = self.open[slots]
            clash = ~(self.cells[slots] == cells).all(axis=1)
            found[clash] = self._compare(cells[clash])
        return found

    def _compare(self, cells: np.ndarray) -> np.ndarray:
        low = (cells << self.shift)[:, None, :]
        high = low + ((1 << self.shift) - 1)
        below, above = low - self.codebook, self.codebook - high
        least = np.maximum(np.maximum(below, above), 0)
        most = np.maximum(self.codebook - low, high - self.codebook)
        return (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, the lower one of equals, and its squared distance."""
        row, entry = np.nonzero(self.not_dominated(parts >> self.shift))
        distance = np.full((len(parts), len(self.codebook)), np.iinfo(np.int64).max)
        distance[row, entry] = ((parts[row] - self.codebook[entry]) ** 2).sum(axis=1)
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(parts)), best]


def _usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector is not null, has finite components in range, and the given length."""
    in_range = F.forall(vector, lambda x: F.coalesce(F.abs(x) * SCALE < _LARGEST, F.lit(False)))
    fits = F.size(vector) == size if size is not None else F.size(vector) > 0
    return F.coalesce(vector.isNotNull() & fits & in_range, F.lit(False))


def _scaled(column: pa.Array, size: int) -> np.ndarray:
    """The integer components of a column of equally long vectors."""
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, size)


def _batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(rows), _ROWS_AT_ONCE):
        yield rows.slice(first, _ROWS_AT_ONCE)


def _sums(vectors: DataFrame, size: int, codebooks: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry is nearest to, and their summed components.

    Tasks send one row per entry, which Spark adds up; the driver gets those totals alone."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book, spread) for book in codebooks]
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for some in _batches(batch):
                values = _scaled(some["vector"], size).reshape(len(some), parts, width)
                for part, memo in enumerate(memos):
                    best, _ = memo.nearest(values[:, part])
                    np.add.at(count[part], best, 1)
                    np.add.at(total[part], best, values[:, part])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    sent = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, total array<long>")
    summed = sent.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
    )
    count, total = np.zeros((parts, entries), object), np.zeros((parts, entries, width), object)
    for part, entry, n, *components in summed.collect():
        count[part, entry], total[part, entry] = n, [int(c) for c in components]
    return count, total


def fitted_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[np.ndarray, float] | None:
    """Codebooks (part, entry, component) of usable ``vec_id, vector`` rows, and the
    spread of their components; None without rows.

    They start as the parts of the vectors with the smallest ``vec_id``.  An entry that
    no part is nearest to stays as it is."""
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return None
    start = np.floor(np.array([row["vector"] for row in first], np.float64) * SCALE).astype(np.int64)
    size = start.shape[1]
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, size // parts).transpose(1, 0, 2))
    spread = float(start.std())
    for _ in range(rounds):
        count, total = _sums(vectors, size, codebooks, spread)
        used = count > 0
        codebooks[used] = (total[used] // count[used][:, None]).astype(np.int64)
    return codebooks, spread


def compressed(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable row, and the codebooks.

    ``embeddings`` has ``vec_id, embedding, label``; other columns are ignored.  ``code``
    has two hex digits per part and ``error`` the squared distance to the entries named,
    in squared steps of 1/4096.  Rows are left out if their vector is null or empty, holds
    a null, NaN or infinite component or one beyond 4096, or has another length than the
    vector with the smallest id.  The length must be a multiple of ``parts``, and there
    may be 256 entries at most.  Without usable rows the result is empty."""
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so there can be 1 to 256 entries")
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    first = vectors.where(_usable(F.col("vector"))).orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        return embeddings.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    size = first[0]
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    vectors = vectors.where(_usable(F.col("vector"), size))
    codebooks, spread = fitted_codebooks(vectors, parts, entries, rounds)
    digits = np.array([f"{i:02x}" for i in range(256)], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [GridMemo(book, spread) for book in codebooks]
        for batch in batches:
            for some in _batches(batch):
                values = _scaled(some["vector"], size).reshape(len(some), parts, -1)
                code, error = np.full(len(some), "", object), np.zeros(len(some), np.int64)
                for part, memo in enumerate(memos):
                    best, distance = memo.nearest(values[:, part])
                    code, error = code + digits[best], error + distance
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], some["label"], pa.array(code, pa.string()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    return vectors.select(F.col("vec_id").cast("long"), "vector", "label").mapInArrow(run, schema), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label."""
    codes, codebooks = compressed(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    codes = saved(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
