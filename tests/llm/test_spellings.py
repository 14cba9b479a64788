"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from ordermill.llm import spellings


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def _words(rng: random.Random) -> list[str]:
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(250)}
    return sorted(words | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "×" * 6, "b" * 300, "b" * 299 + "a"})


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    n = {w: 5 ** rng.randint(1, 6) + rng.randint(0, 1) for w in _words(rng)}
    got = spellings.group_spellings(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == _expected(n) and len(got) == len(n)
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    words = [w + e for w in _words(rng)[:60] for e in ("", "ing")]
    rows = [(i, rng.choice(" ,-\n1").join(rng.choice((str.upper, str.title, str))(rng.choice(words)) for _ in range(400)), "x") for i in range(60)]
    rows += [(7, None, "x"), (8, "", "x"), (None, "mistyped " * 5, "x")]
    expected: Counter[str] = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            expected[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    got = spellings.count_words(spark.createDataFrame(rows, "doc_id long, text string, n string")).collect()
    assert {r.word: r.n for r in got} == {w: k for w, k in expected.items() if len(w) >= 6 and k >= 5}


def test_words_are_not_sent_through_the_driver(spark):
    words = spark.createDataFrame([("letter", 9), ("lettre", 1), ("better", 5)], "word string, n long")
    plan = spellings.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
