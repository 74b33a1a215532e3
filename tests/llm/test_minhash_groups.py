"""Groups of near copies against all pairs, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from loanlytics.llm import minhash_groups

DOCS = "doc_id bigint, text string, component_id string, n bigint"


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = [f"w{i}é" for i in range(400)]
    base = rng.choices(words, k=150)
    copies = []
    for i in range(60):  # from exact copies to texts that are not similar any more
        copy = list(base)
        for at in rng.sample(range(len(copy)), i % 12):
            copy[at] = f"new{i}.{at}"
        copies.append(" ".join(copy))
    chain = [" ".join(words[i:i + 100]) for i in range(0, 60, 6)]  # each similar to the next one only
    return [None, "", " \n\t", "a", "A", "a b", "a\x0bB", "a b c", "a\x85b", *copies, *chain,
            " ".join(rng.choices(words, k=30_000)), *[" ".join(rng.choices(words, k=80)) for _ in range(40)]]


def components_of_all_pairs(rows: list[tuple]) -> list[tuple]:
    def shingles(text: str | None) -> frozenset:
        words = (text or "").encode().lower().split()
        return frozenset(tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))) if words else frozenset()

    sets = [shingles(row[1]) for row in rows]
    names = [row[0] for row in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and names[i] != names[j]:
                    names[i] = names[j] = min(names[i], names[j])
                    changed = True
    return sorted((row[0], len(s), name) for row, s, name in zip(rows, sets, names))


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(i, text, "clash", -1) for i, text in enumerate(made_up_texts())]
    rows.append(rows[20])
    found = minhash_groups.group_by_minhash(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(tuple(r) for r in found) == components_of_all_pairs(rows)


def test_a_row_without_id_joins_but_names_no_group(spark):
    rows = [(None, "a b c", "", 0), (7, "a b c", "", 0), (None, "x y", "", 0), (None, None, "", 0)]
    found = minhash_groups.group_by_minhash(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=str)


def test_empty_table_gives_an_empty_result(spark):
    assert minhash_groups.group_by_minhash(spark.createDataFrame([], DOCS)).collect() == []


def test_bins_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(3)
    for size in (5, 40, 1000):
        agreement = []
        for _ in range(200):
            tokens = np.unique(rng.integers(0, 2 ** 63, size * 5 // 4, dtype=np.uint64))
            agreement.append(np.mean(minhash_groups.sketch(tokens[:size]) == minhash_groups.sketch(tokens)))
        assert abs(np.mean(agreement) - size / len(tokens)) < 0.04
