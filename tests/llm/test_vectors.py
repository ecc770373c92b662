"""Vector codes and near-duplicate vectors against plain versions over all pairs."""

import numpy as np
import pytest

from tickerpulse.llm import near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def made_up(count, size, seed=0):
    """Invented vectors in a few tight bunches, with copies and rows that cannot be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [centres[i % 6] + rng.normal(size=size) * (0.05 if i % 3 else 1) for i in range(count)]
    rows = [(i, [float(np.float32(x)) for x in row], None if i % 11 == 0 else i % 2, "mine", "mine") for i, row in enumerate(rows)]
    rows += [(count + i, rows[i][1], 1, "", "") for i in range(20)]
    bad = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0] * (size + 1), [0.0] * size]
    return rows + [(count + 100 + i, row, 1, "", "") for i, row in enumerate(bad)]


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry."""
    values = np.array([np.floor(np.array(v) * 4096) for _, v, *_ in rows]).astype(int)
    values = values.reshape(len(rows), parts, -1)
    codes, errors, books = [], np.zeros(len(rows), int), []
    for part in range(parts):
        x = values[:, part]
        book = x[:entries].copy()
        for last in range(rounds + 1):
            far = ((x[:, None] - book[None]) ** 2).sum(axis=2)
            best = far.argmin(axis=1)
            if last < rounds:
                for e in set(best):
                    book[e] = x[best == e].sum(axis=0) // (best == e).sum()
        codes.append(best)
        errors += far.min(axis=1)
        books.append(book)
    return ["".join(f"{e:02x}" for e in code) for code in zip(*codes)], errors, np.array(books)


@pytest.mark.parametrize("parts,entries", [(4, 16), (2, 5)])
def test_codes_equal_full_comparison(spark, parts, entries):
    rows = made_up(600, 16)
    found, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(5), parts, entries, 3)
    usable = [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all()]
    codes, errors, expected = plain_codes(usable, parts, entries, 3)
    got = {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in found.collect()}
    assert got == {r[0]: (code, error, r[2]) for r, code, error in zip(usable, codes, errors)}
    assert (books == expected).all()


def test_codes_without_usable_rows(spark):
    for rows in ([], [(1, None, None, "", "")]):
        found, _ = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA))
        assert found.collect() == []


def plain_links(rows, least):
    """Links and components from all pairs."""
    links, leads = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    usable = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and r[2] is not None]

    def root(i):
        while leads[i] != i:
            i = leads[i]
        return i

    for size, label in {(len(r[1]), r[2]) for r in usable}:
        some = [r for r in usable if (len(r[1]), r[2]) == (size, label)]
        unit = np.array([r[1] for r in some])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= least, 1))):
            a, b = some[i][0], some[j][0]
            links[a], links[b] = links[a] + 1, links[b] + 1
            a, b = sorted((root(a), root(b)))
            leads[b] = a
    return {i: (links[i], root(i)) for i in links}


@pytest.mark.parametrize("cell_rows,least_in_ball", [(4096, 1000), (40, 1000), (40, 16), (7, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, cell_rows, least_in_ball):
    """With one cell, many cells, tiles of large cells, and balls around dense spots."""
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_vectors, "LEAST_IN_BALL", least_in_ball)
    rows = made_up(700, 16) + [(-1, [0.5] * 5, 1, "", ""), (-2, [1.0] * 5, 1, "", "")]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), 0.93)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == plain_links(rows, 0.93)


def test_links_of_repeated_and_missing_ids(spark):
    rows = [(3, [1.0, 0.0], 1, "", ""), (3, [1.0, 0.0], 1, "", ""), (4, [1.0, 0.1], 1, "", ""), (None, [1.0, 0.0], 1, "", "")]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == [(3, 1, 3), (4, 1, 3), (None, 0, None)]
    assert near_vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
