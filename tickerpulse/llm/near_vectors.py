"""Groups of vectors with nearly the same direction, by a subspace pigeonhole join.

Unit vectors of cosine c lie at squared distance 2 - 2c.  They are rotated and cut into
blocks of a few dimensions.  If two vectors are near, then in at least one block their
squared distance is within that block's share of the total.  So each block is joined on
its own: a grid divides its space into cells, and a vector goes to its own cell and to
the later cells that a near one could lie in.  Where a block brings two vectors together
their cosine is checked exactly, and the pair counts in the first block that finds it.
The grid gets finer as a label has more vectors.

A crowd of near copies would still mean all pairs among them.  So dense spots are looked
for first: all vectors within half the distance of a spot's centre, its ball, are linked
to each other without being compared.  Only vectors from outside that come close enough
to reach into a ball are compared with its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.components import connected
from tickerpulse.llm.simhash import merge
from tickerpulse.llm.store import saved

#: Dimensions of a block.
WIDTH = 8
#: Vectors that a cell should hold on average, and most that are home in one task's cell.
CELL_ROWS = 4096
#: The grid of a block has at most 2 to this power cells.
MOST_BITS = 12
#: A label gets a grid centre of its own, and a spot is dense, from this share of all vectors: at most 1,000 of each.
SHARE = 0.001
#: Vectors in a spot that is worth a ball.
LEAST_IN_BALL = 64
_SPOT_BITS = 16
_ROUNDING = 1e-9
_PAIRS_AT_ONCE = 1 << 16


def _sum(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, whose length is a power of two.  Halves are added element by
    element, so that a row's sum does not depend on the rows around it."""
    while values.shape[-1] > 1:
        half = values.shape[-1] // 2
        values = values[..., :half] + values[..., half:]
    return values[..., 0]


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors along ``vectors``, turned by random signs and Hadamard transforms and
    padded to a power of two.  Equal vectors give equal results in every task."""
    size = max(WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    out /= np.sqrt(_sum(out**2))[:, None]
    for seed in (1, 2):
        out = out * np.random.default_rng(seed).choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of a batch whose vectors are equally long, with these rotated."""
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        some = batch.filter(pa.array(sizes == size))
        for first in range(0, len(some), CELL_ROWS):
            part = some.slice(first, CELL_ROWS)
            yield part, rotated(_matrix(part["vector"]))


def _means(rows: DataFrame, keys: dict[tuple, int], by_spot: bool) -> dict[int, np.ndarray]:
    """The mean rotated vector of every key: (label, size) or (label, size, spot), by its number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts = dict.fromkeys(keys.values(), 0)
        for batch in batches:
            for some, vectors in _by_size(batch):
                found = [some["label"].to_pylist(), some["size"].to_pylist()]
                if by_spot:
                    found.append(_spots(vectors).tolist())
                numbers = np.array([keys.get(key, -1) for key in zip(*found)])
                for number in np.unique(numbers[numbers >= 0]).tolist():
                    mine = vectors[numbers == number]
                    sums[number], counts[number] = sums.get(number, 0) + mine.sum(axis=0), counts[number] + len(mine)
        totals = [np.append(total, counts[key]) for key, total in sums.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array(totals, pa.list_(pa.float64()))], ["key", "total"]
        )

    parts = rows.select("label", "size", "vector").mapInArrow(run, "key long, total array<double>")
    totals = parts.select("key", F.posexplode("total")).groupBy("key", "pos").agg(F.sum("col").alias("total"))
    found: dict[int, dict[int, float]] = {}
    for key, at, total in totals.collect():
        found.setdefault(key, {})[at] = total
    sums = {key: np.array([values[i] for i in range(len(values))]) for key, values in found.items()}
    return {key: values[:-1] / values[-1] for key, values in sums.items()}


def _spots(vectors: np.ndarray) -> np.ndarray:
    """A number made of the signs of the first dimensions."""
    return (vectors[:, :_SPOT_BITS] > 0) @ (1 << np.arange(min(_SPOT_BITS, vectors.shape[1])))


def _balls(rows: DataFrame, least: int, reach: float) -> list[tuple[object, int, np.ndarray]]:
    """Label, size and centre of the densest spots, largest first.  At least ``least`` vectors
    are in each, so that their number is bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, vectors in _by_size(batch):
                yield pa.RecordBatch.from_arrays([some["label"], some["size"], pa.array(_spots(vectors))], ["label", "size", "spot"])

    kind = rows.schema["label"].dataType.simpleString()
    spots = rows.select("label", "size", "vector").mapInArrow(run, f"label {kind}, size int, spot long")
    dense = spots.groupBy("label", "size", "spot").count().where(F.col("count") >= least).collect()
    dense.sort(key=lambda row: (-row["count"], str(row["label"]), row["size"], row["spot"]))
    if not dense:
        return []
    means = _means(rows, {tuple(row)[:3]: i for i, row in enumerate(dense)}, True)
    found: list[tuple[object, int, np.ndarray]] = []
    for i, (label, size, *_) in enumerate(dense):
        length = float(np.linalg.norm(means[i]))
        centre = means[i] / length if length else means[i]
        if not any((label, size) == ball[:2] and np.linalg.norm(centre - ball[2]) < reach / 4 for ball in found):
            found.append((label, size, centre))
    return found


def _placed(rows: DataFrame, balls: list[tuple[object, int, np.ndarray]], reach: float) -> DataFrame:
    """Rows with ``ball``, the first one that they lie in, and ``near``, the balls they may reach
    into.  Of two balls, the members of the later one look for those of the earlier one."""
    of: dict[tuple, list[int]] = {}
    for i, (label, size, _) in enumerate(balls):
        of.setdefault((label, size), []).append(i)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ball, near = [None] * len(batch), [[]] * len(batch)
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            for key in set(keys) & set(of):
                at = np.array([i for i, k in enumerate(keys) if k == key])
                numbers = np.array(of[key])
                vectors = rotated(_matrix(batch["vector"].take(pa.array(at))))
                centres = np.array([balls[i][2] for i in numbers])
                distance = np.sqrt(np.maximum((vectors**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * vectors @ centres.T, 0))
                inside = distance <= reach / 2 - 1e-6
                close = distance <= reach * 1.5 + 1e-6
                for i, row in enumerate(at):
                    mine = numbers[inside[i].argmax()] if inside[i].any() else len(balls)
                    ball[row] = int(mine) if mine < len(balls) else None
                    near[row] = [int(n) for n in numbers[close[i]] if n < mine]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ball, pa.int64()), pa.array(near, pa.list_(pa.int64()))],
                [*batch.schema.names, "ball", "near"],
            )

    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{columns}, ball long, near array<long>")


class Grid:
    """The cells of one block: each dimension is cut at normal quantiles, the first ones more finely."""

    def __init__(self, bits: int, centre: np.ndarray, spread: float):
        self.cuts = []
        for i, middle in enumerate(centre):
            parts = 1 << (bits // WIDTH + (i < bits % WIDTH))
            self.cuts.append(middle + spread * np.array([NormalDist().inv_cdf(j / parts) for j in range(1, parts)]))

    def homes(self, values: np.ndarray) -> np.ndarray:
        home = np.zeros(len(values), np.int64)
        for cuts, x in zip(self.cuts, values.T):
            home = home * (len(cuts) + 1) + np.searchsorted(cuts, x, "right")
        return home

    def visits(self, values: np.ndarray, budget: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every later cell that holds points within ``budget`` squared distance."""
        far = np.zeros((len(values), 1))
        for cuts, x in zip(self.cuts, values.T):
            below = np.append(cuts, np.inf) - x[:, None]
            above = x[:, None] - np.append(-np.inf, cuts)
            gap = np.maximum(np.maximum(-below, -above), 0)
            far = (far[:, :, None] + (gap**2)[:, None, :]).reshape(len(values), -1)
        return np.nonzero((far <= budget) & (np.arange(far.shape[1]) > self.homes(values)[:, None]))


def _cells(placed: DataFrame, centres: dict[tuple, np.ndarray], total: float, homes_only: bool) -> DataFrame:
    """Where each vector goes: ``block``, ``cell`` and whether it only visits there."""
    kept = ["label", "size"] if homes_only else ["vec_id", "vector", "label", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids: dict[tuple, list[Grid]] = {}
        for batch in batches:
            for some, vectors in _by_size(batch):
                blocks = vectors.shape[1] // WIDTH
                budget = total / blocks * (1 + _ROUNDING)
                keys = list(zip(some["label"].to_pylist(), some["size"].to_pylist(), some["bits"].to_pylist()))
                for key in set(keys):
                    rows = np.array([i for i, k in enumerate(keys) if k == key])
                    name = key if key[:2] in centres else key[1:]
                    if name not in grids:
                        centre = centres.get(key[:2], np.zeros(vectors.shape[1]))
                        spread = float(np.sqrt(max(1 - centre @ centre, 1e-12) / len(centre)))
                        grids[name] = [Grid(key[2], c, spread) for c in centre.reshape(blocks, WIDTH)]
                    for first in range(0, len(rows), step := max(1, 1 << (22 - key[2]))):
                        at = rows[first : first + step]
                        for block, grid in enumerate(grids[name]):
                            values = vectors[at, block * WIDTH : (block + 1) * WIDTH]
                            row, cell, visitor = np.arange(len(at)), grid.homes(values), np.zeros(len(at), bool)
                            if not homes_only:
                                visiting, there = grid.visits(values, budget)
                                row, cell = np.append(row, visiting), np.append(cell, there)
                                visitor = np.append(visitor, np.ones(len(there), bool))
                            out = some.select(kept).take(pa.array(at[row]))
                            yield pa.RecordBatch.from_arrays(
                                [*out.columns, pa.array(np.full(len(row), block)), pa.array(cell), pa.array(visitor)],
                                [*kept, "block", "cell", "visitor"],
                            )

    columns = ", ".join(f"{name} {dict(placed.dtypes)[name]}" for name in kept)
    loose = placed.where("ball IS NULL").select("vec_id", "vector", "label", "size", "bits")
    return loose.mapInArrow(run, f"{columns}, block long, cell long, visitor boolean")


def _ball_cells(placed: DataFrame) -> DataFrame:
    """The members of each ball that others may reach into, and these others as visitors."""
    visited = placed.select(F.explode("near").alias("ball")).distinct()
    kept = ["vec_id", "vector", "label", "size", F.lit(-1).cast("long").alias("block")]
    members = placed.join(visited, "ball", "left_semi").select(*kept, F.col("ball").alias("cell"), F.lit(False).alias("visitor"))
    return members.unionByName(placed.select(*kept, F.explode("near").alias("cell"), F.lit(True).alias("visitor")))


class Cell:
    """The vectors at home in one cell; finds their links with each other and with visitors.

    Block -1 is a ball, whose members are known to be linked with each other."""

    def __init__(self, block: int, total: float, least: float):
        self.block, self.total, self.least = block, total, least
        self.ids: list[np.ndarray] = []
        self.parts: list[np.ndarray] = []
        self.open = True

    def _linked(self, a: np.ndarray, b: np.ndarray, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of near pairs that this block is the first to bring together."""
        here = slice(None) if self.block < 0 else slice(self.block * WIDTH, (self.block + 1) * WIDTH)
        budget = self.total if self.block < 0 else self.total / (a.shape[1] // WIDTH) * (1 + _ROUNDING)
        x, y = a[:, here].astype(np.float32), b[:, here].astype(np.float32)
        x_size, y_size = (x**2).sum(axis=1), (y**2).sum(axis=1)
        for first in range(0, len(y), 512):
            far = x_size[:, None] + y_size[first : first + 512] - 2 * (x @ y[first : first + 512].T)
            left, right = np.nonzero(far <= budget + 1e-5)
            right += first
            if within:
                left, right = left[left < right], right[left < right]
            for at in range(0, len(left), _PAIRS_AT_ONCE):
                i, j = left[at : at + _PAIRS_AT_ONCE], right[at : at + _PAIRS_AT_ONCE]
                near = _sum(a[i] * b[j]) >= self.least
                i, j = i[near], j[near]
                if self.block >= 0:
                    blocks = _sum(((a[i] - b[j]) ** 2).reshape(len(i), a.shape[1] // WIDTH, WIDTH)) <= budget
                    first_found = blocks.any(axis=1) & (blocks.argmax(axis=1) == self.block)
                    i, j = i[first_found], j[first_found]
                yield i, j

    def close(self) -> None:
        """Compare the vectors at home, once all have come."""
        self.open = False
        self.id = np.concatenate([np.zeros(0, np.int64), *self.ids])
        self.vectors = np.concatenate(self.parts) if self.parts else np.zeros((0, WIDTH))
        self.labels, self.links = np.arange(len(self.id)), np.zeros(len(self.id), np.int64)
        if self.block >= 0 and len(self.id):
            for i, j in self._linked(self.vectors, self.vectors, True):
                self.links += np.bincount(np.append(i, j), minlength=len(self.id))
                merge(self.labels, i, j)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        if self.open:
            self.close()
        if not len(self.id):
            return
        home, links = len(self.id), np.zeros(len(ids), np.int64)
        labels = np.append(self.labels, home + np.arange(len(ids)))
        for i, j in self._linked(self.vectors, vectors, False):
            self.links += np.bincount(i, minlength=home)
            links += np.bincount(j, minlength=len(ids))
            merge(labels, i, home + j)
        self.labels = labels[:home]
        found = links > 0
        yield ids[found], links[found], self.id[labels[home:][found]]

    def finish(self) -> Iterator[tuple[np.ndarray, ...]]:
        if self.open:
            self.close()
        found = self.links > 0
        yield self.id[found], self.links[found], self.id[self.labels[found]]


def _searched(cells: DataFrame, total: float, least: float) -> DataFrame:
    """``vec_id, links, root`` from every cell: links found there, and a vector that leads to
    all others linked there.  Vectors at home come first; visitors stream past them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, cell = None, None

        def sent(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            for columns in found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "links", "root"])

        for batch in batches:
            if not len(batch):
                continue
            names = np.array(batch["name"].to_pylist(), object)
            visitor = batch["visitor"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (visitor[1:] != visitor[:-1])) + 1
            for first, last in zip(np.append(0, cuts), np.append(cuts, len(batch))):
                part = batch.slice(first, last - first)
                if names[first] != name:
                    if cell:
                        yield from sent(cell.finish())
                    name, cell = names[first], Cell(part["block"][0].as_py(), total, least)
                ids, vectors = part["vec_id"].to_numpy(), rotated(_matrix(part["vector"]))
                if visitor[first]:
                    yield from sent(cell.visit(ids, vectors))
                else:
                    cell.ids.append(ids)
                    cell.parts.append(vectors)
        if cell:
            yield from sent(cell.finish())

    ordered = cells.repartition("name").sortWithinPartitions("name", "visitor")
    return ordered.select("name", "visitor", "block", "vec_id", "vector").mapInArrow(run, "vec_id long, links long, root long")


def _tiled(cells: DataFrame, homes: DataFrame) -> DataFrame:
    """Cells named, and those with too many vectors at home cut into tiles.  A vector at home
    in one tile visits the later ones, and a visitor visits all."""
    keys = ["label", "size", "block", "cell"]
    large = saved(
        homes.groupBy(*keys).count().where(F.col("count") > 2 * CELL_ROWS)
        .select(*keys, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("tiles")),
        "large-cells",
    )
    tiles = F.coalesce("tiles", F.lit(1))
    own = F.when(F.col("visitor"), 0).otherwise(F.pmod(F.xxhash64("vec_id"), tiles).cast("int"))
    return (
        cells.join(large, keys, "left")
        .withColumn("own", own)
        .withColumn("tile", F.explode(F.sequence("own", F.when(F.col("visitor") | (F.col("block") >= 0), tiles - 1).otherwise(F.col("own")))))
        .select(
            F.to_json(F.struct(*keys, "tile")).alias("name"),
            (F.col("visitor") | (F.col("tile") > F.col("own"))).alias("visitor"),
            "block", "vec_id", "vector",
        )
    )


def near_duplicates(embeddings: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` for every ``vec_id`` of ``vec_id, embedding, label``.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``min_cosine``, which must be above 0.  ``n_links`` counts the others linked to a vector,
    and ``component_id`` is the smallest id reachable by links.  Vectors that are null, empty
    or zero, or hold a null, NaN or infinite component, and those without a label or id, have
    no links.  Vectors of unequal length are never linked.  Of rows that share a ``vec_id``
    the least one counts.  Other columns are ignored; an empty table gives no rows."""
    total = 2 - 2 * min_cosine
    reach = float(np.sqrt(total))
    one = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("embedding").alias("vector"), "label")).alias("row")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = saved(
        one.select("vec_id", "row.*").where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
        .where(finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    counts = saved(rows.groupBy("label", "size").count(), "vectors-per-label")
    number = counts.agg(F.sum("count")).first()[0] or 0
    large = counts.where(F.col("count") >= max(SHARE * number, CELL_ROWS)).select("label", "size").collect()
    means = _means(rows, {tuple(key): i for i, key in enumerate(large)}, False) if large else {}
    balls = _balls(rows, max(LEAST_IN_BALL, int(SHARE * number)), reach)

    bits = F.greatest(F.lit(0), F.least(F.lit(MOST_BITS), F.ceil(F.log2(F.col("count") / CELL_ROWS)))).cast("int")
    placed = saved(_placed(rows.join(counts.withColumn("bits", bits), ["label", "size"]), balls, reach), "placed-vectors")
    centres = {tuple(large[i]): mean for i, mean in means.items()}
    crowded = placed.where(F.col("count") > 2 * CELL_ROWS)  # no other label can have a cell as large
    members = placed.where("ball IS NOT NULL").select("vec_id", "label", "size", "ball")
    homes = _cells(crowded, centres, total, True).drop("visitor").unionByName(
        members.select("label", "size", F.lit(-1).cast("long").alias("block"), F.col("ball").alias("cell"))
    )
    cells = _cells(placed, centres, total, False).unionByName(_ball_cells(placed))
    found = _searched(_tiled(cells, homes), total, min_cosine)
    balls_sizes = members.groupBy("ball").agg(F.count("*").alias("n"), F.min("vec_id").alias("root"))
    in_balls = members.join(balls_sizes, "ball").select("vec_id", (F.col("n") - 1).alias("links"), "root")
    found = saved(found.unionByName(in_balls), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
        .join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
