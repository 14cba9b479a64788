"""Repeats and near copies against brute force, over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ordermill.llm.components import components
from ordermill.llm import byte_repeats, near_copies, passages
from ordermill.llm.suffixes import repeated_windows

SCHEMA = "doc_id long, text string, grp string, keys int"


def _texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(90)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "one two"), (5, "ONE  two"), (6, "a " * 400), (6, "a " * 400)]
    for i in range(7, 40):
        words = [word() for _ in range(rng.randint(1, 60))]
        if i % 3 == 0:
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(90)] = word()
        elif i % 3 == 1:
            words[10:10] = base[20:70]
        rows.append((i, " ".join(words)))
    return [(i, t, "clash", 1) for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts(5)


def _covered(items, repeated, window):
    gone = [False] * len(items)
    for i in range(len(items) - window + 1):
        if repeated[tuple(items[i:i + window])] > 1:
            gone[i:i + window] = [True] * window
    return gone


@pytest.mark.parametrize("group_bytes", [1 << 20, 500])
def test_passages_equal_brute_force(spark, rows, group_bytes):
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    counts = Counter(tuple(w[j:j + 35]) for _, w in words for j in range(len(w) - 34))
    expected = sorted((i, len(w), b" ".join(x for x, g in zip(w, _covered(w, counts, 35)) if not g).decode()) for i, w in words)
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), group_bytes=group_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.kept_text) for r in got) == expected
    assert all(r.n_words - r.n_removed == len(r.kept_text.split()) for r in got)


@pytest.mark.parametrize("most_runs", [1024, 1])
def test_byte_repeats_equal_brute_force(spark, rows, most_runs):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    counts = Counter(tuple(t[j:j + 100]) for _, t in texts for j in range(len(t) - 99))
    expected = sorted((i, bytes(x for x, g in zip(t, _covered(t, counts, 100)) if not g)) for i, t in texts)
    got = byte_repeats.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), 100, 2000, most_runs).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == expected


def test_suffix_order_finds_repeated_windows():
    rng = random.Random(3)
    for _ in range(100):
        pieces = [bytes(rng.choice(b"abab\0c") for _ in range(rng.randint(0, 60))) for _ in range(5)] + [b"a" * 40]
        window = rng.choice([8, 9, 12, 16])
        counts = Counter(p[i:i + window] for p in pieces for i in range(len(p) - window + 1))
        expected = [[i for i in range(len(p) - window + 1) if counts[p[i:i + window]] > 1] for p in pieces]
        assert [found.tolist() for found in repeated_windows(pieces, window)] == expected


@pytest.mark.parametrize("crowd", [32, 1])
def test_near_copies_equal_brute_force(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    sets = []
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets.append((i, {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()))
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a][1] & sets[b][1])
            if common and 100 * common >= 80 * len(sets[a][1] | sets[b][1]):
                label = [label[b] if x == label[a] else x for x in label]
    smallest = {x: min(sets[i][0] for i, y in enumerate(label) if x == y) for x in label}
    expected = sorted((i, len(s), smallest[x]) for (i, s), x in zip(sets, label))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_copies.link_near_copies(docs).collect())) == expected
    if crowd == 32:
        kept = near_copies.keep_one_of_each(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted({x for _, _, x in expected})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(empty).count() == 0
    assert byte_repeats.remove_repeated_bytes(empty).count() == 0
    assert near_copies.link_near_copies(empty).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60 + i, 60) for i in range(9)] + [(80, 80), (91, 90), (91, 90)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    wanted = {i: 0 for i in range(1, 41)} | {60 + i: 60 for i in range(1, 9)} | {91: 90}
    assert sorted(map(tuple, found)) == sorted(wanted.items())
