"""Passage removal and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest

from tickerpulse.llm import simhash, substring_dedup


def corpus(seed: int, n: int = 60) -> list[tuple[int, str]]:
    """Random texts with shared passages, copies and edits."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcde", k=chance.randint(1, 5))) for _ in range(80)]
    passages = [" ".join(chance.choices(words, k=chance.randint(5, 30))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [" ".join(chance.choices(words, k=chance.randint(0, 20))) for _ in range(chance.randint(0, 4))]
        parts += chance.sample(passages, chance.randint(0, 2))
        chance.shuffle(parts)
        texts.append(chance.choice([" ", "\n", "  "]).join(parts))
    texts[7] = texts[3]
    texts[9] = texts[3] + " tail"
    return list(enumerate(texts))


def test_repeated_words_are_removed_everywhere(spark):
    size, rows = 10, corpus(1)
    places = {}
    for doc, text in rows:
        words = text.split()
        for i in range(len(words) - size + 1):
            places.setdefault(tuple(words[i : i + size]), []).append((doc, i))
    gone = {(d, i + k) for found in places.values() if len(found) > 1 for d, i in found for k in range(size)}
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()}
    for doc, text in rows:
        assert got[doc]["kept"] == " ".join(w for i, w in enumerate(text.split()) if (doc, i) not in gone)
        assert got[doc]["n_words"] == len(text.split())


def test_trie_finds_every_near_pair():
    chance = np.random.default_rng(3)
    keys = chance.integers(0, 1 << 63, 200, dtype=np.uint64)
    near = keys[:100] ^ (np.uint64(1) << chance.integers(0, 48, 100, dtype=np.uint64)) ^ np.uint64(4)
    keys = np.unique(np.concatenate([keys, near]))
    labels = simhash.trie_groups(keys, 16, 3)
    for i in range(len(keys)):
        for j in range(i):
            if int(keys[i] ^ keys[j]).bit_count() <= 3 and keys[i] >> np.uint64(48) == keys[j] >> np.uint64(48):
                assert labels[i] == labels[j]


def test_near_duplicates_form_components(spark):
    words = [f"word{i}" for i in range(300)]
    rows = [(4, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (9, "something else entirely here"), (8, " ".join(words).upper())]
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {4: 2, 2: 2, 8: 2, 9: 9}


@pytest.mark.parametrize("operator", [substring_dedup.remove_repeated, simhash.near_duplicates])
def test_odd_and_empty_tables(operator, odd, empty):
    assert operator(odd).count() == odd.count()
    assert operator(empty).count() == 0
