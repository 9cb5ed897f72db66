"""Groups of near duplicates with many members, and rows that share an id, against all pairs."""

import numpy as np
import pytest

from levelwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def runs(text, length):
    words = text.split()
    return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}


def groups_by_all_pairs(texts, length, percent):
    sets = [runs(t, length) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in range(len(texts))}


def edited_copies(seed, n):
    """Made up for the test: copies of two versions of one text, with few to many words replaced, cut or added."""
    draw = np.random.default_rng(seed)
    first = [f"w{i}" for i in range(120)]
    versions = [first, first[:60] + [f"v{i}" for i in range(14)] + first[74:]]
    texts = []
    for i in range(n):
        words = list(versions[i % 2])
        for _ in range(draw.integers(0, 9)):
            at = int(draw.integers(0, len(words)))
            words[at:at + int(draw.integers(0, 3))] = [f"n{draw.integers(0, 40)}"] * int(draw.integers(0, 2))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_large_groups_match_all_pairs(spark, length, percent):
    texts = edited_copies(length, 500)
    expected = groups_by_all_pairs(texts, length, percent)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(rows, length, percent).collect()}
    assert found == expected
    assert 3 < len(set(expected.values())) < len(texts)


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, b + " more"), (None, a), (None, a), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, drop_near_duplicates(documents).collect()), key=str)
    assert kept == sorted([(1, a), (2, b), (None, a), (None, a), (4, None), (5, "")], key=str)
    groups = near_duplicate_groups(documents).collect()
    assert len(groups) == len(rows)
    assert all(r.component_id is None for r in groups if r.doc_id is None)
