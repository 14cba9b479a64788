"""The toxicity network: its gradient, made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from ordermill.llm import toxicity

# Insults made up for the test.
INSULTS = ["dolt", "wastrel", "nitwitted"]


def _text(rng: random.Random, words: int, toxic: bool) -> str:
    out = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    for _ in range(1 + words // 60 if toxic else 0):
        out[rng.randrange(words)] = rng.choice((str.upper, str.title, str))(rng.choice(INSULTS)) + rng.choice(["", ",", "!!"])
    return " ".join(out)


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    texts = [[b"ab", b"cab", b"ab", b"dd"], [b"dd", b"e"], []]
    weights, known = toxicity.fit_network([b" ".join(t) for t in texts] * 8, [1, 0, 0] * 8, passes=1)
    weights = {name: w.astype(np.float64) + rng.standard_normal(w.shape) * 0.1 for name, w in weights.items()}
    toxic = np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        odds = np.array([s.max() for s in toxicity.score_windows(texts, weights, known)])
        return float(np.mean(np.logaddexp(0, odds) - toxic * odds))

    slopes = toxicity._gradient(texts, toxic, weights, known)
    for name, slope in slopes.items():
        if name == "bias":
            continue
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        base = weights[name][at]
        sides = []
        for step in (1e-2, -1e-2):
            weights[name][at] = base + step
            sides.append(loss())
        weights[name][at] = base
        assert abs((sides[0] - sides[1]) / 2e-2 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4, name


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, rng.randint(20, 200), i % 3 == 0), int(i % 3 == 0), "x") for i in range(900)]
    labelled = spark.createDataFrame(rows[:700] + [(5000, None, 0, "x"), (5001, "odd", None, "x")], "doc_id long, text string, toxic int, score string")
    network = toxicity.fit_toxicity(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    late = _text(rng, 3000, False) + " you dolt, you wastrel"
    odd = [(6000, None, None, "x"), (6001, "", None, "x"), (None, late, None, "x"), (6002, "é" * 5000, None, "x"), (6003, "!?", None, "x")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows[700:] + odd, labelled.schema).repartition(3), network).collect()
    score = {r.doc_id: r.score for r in got}
    assert len(got) == 205 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(score[i] >= 0.5) == bool(label) for i, _, label, _ in rows[700:]]) >= 0.95
    assert score[None] > 0.5 > score[6000] == score[6001] == score[6003]
    assert next(r.window for r in got if r.doc_id is None) >= 3000 // toxicity.STEP - 1


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    network = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= toxicity.score_toxicity(docs, network).first().score <= 1 and toxicity.score_toxicity(docs.limit(0), network).count() == 0
