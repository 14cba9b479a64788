"""Scoring texts for toxicity by a small recurrent network.

A bidirectional gated recurrent network reads windows of words; each word
comes in as its own vector and as the mean of its letter triples. Attention
pools the states of a window into one score, and a text is as toxic as its most
toxic window. The network is fitted on the driver to a bounded sample of
labelled texts; windows of all texts are scored by the executors.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import documents, slices

# Words in a window; a new one begins every STEP words, so they overlap.
WINDOW = 64
STEP = 48

# Most texts of each label that the network is fitted to, and bytes of such a text.
FIT_TEXTS = 1000
FIT_BYTES = 1 << 15

PASSES = 8
SEED = 5

_STATES = 12  # of the network in each direction
_WIDTH = 12  # of a word's own vector, and of its letters'
_TRIPLES = 4096
_KNOWN_IN = 8  # texts of the sample that a word with its own vector is in
_WINDOWS = 512  # scored at a time; products of this size stay on one core

# ASCII characters other than letters and digits part words.
_BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

Weights = dict[str, np.ndarray]


def split_words(text: bytes) -> list[bytes]:
    """Words of a text in UTF-8, A to Z lower-cased, without ASCII punctuation."""
    return text.lower().translate(_BREAKS).split()


def _windows(sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every window, for texts of ``sizes`` words one after another; an empty text has one."""
    first, length, before = [], [], 0
    for size in sizes:
        starts = np.arange(0, max(size - WINDOW + STEP, 1), STEP)
        first.append(before + starts)
        length.append(np.minimum(size - starts, WINDOW))
        before += size
    return np.concatenate(first), np.concatenate(length)


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all words, ends included, and where each word's begin and end."""
    letters = np.frombuffer(b"\0" + b"\0".join(words) + b"\0\0", np.uint8).astype(np.uint32)
    hashed = (letters[:-2] * 7919 + letters[1:-1] * 104729 + letters[2:] * 1299709) >> 3
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    return hashed % _TRIPLES, np.column_stack([starts, starts + sizes]).ravel()


class _Words:
    """The words of some texts: ``ids`` in order, and the ``vectors`` of the distinct ones.

    A vector holds the word's own row of the table and the mean of its letter triples.
    """

    def __init__(self, texts: list[list[bytes]], weights: Weights, known: dict[bytes, int]):
        number: dict[bytes, int] = {}
        self.ids = np.array([number.setdefault(word, len(number)) for words in texts for word in words], np.int32)
        words = list(number) or [b"-"]
        self.own = np.fromiter((known.get(word, 0) for word in words), np.int32, len(words))
        self.triples, edges = _triples(words)
        self.sizes = np.diff(edges)[::2]
        spelled = np.add.reduceat(weights["letters"][self.triples], edges)[::2] / self.sizes[:, None]
        self.vectors = np.column_stack([weights["words"][self.own], spelled])
        self.projected = self.vectors @ weights["in"] + weights["shift"][:, None]


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(projected: np.ndarray, places: np.ndarray, inside: np.ndarray, weights: Weights, keep: bool = False):
    """States of both directions after each word of the windows, and what the gradient needs if ``keep``.

    ``places`` (word, window) are rows of ``projected``, a table for each direction; ``inside`` is 0 past a window's end.
    """
    span, count = places.shape
    state, turn = np.zeros((2, count, _STATES), np.float32), weights["turn"]
    states, kept = np.empty((2, span, count, _STATES), np.float32), []
    for t in range(span):
        rows = np.stack([projected[0].take(places[t], axis=0), projected[1].take(places[-1 - t], axis=0)])
        here = np.stack([inside[t], inside[-1 - t]])[..., None]
        recurrent = state @ turn
        gates = _squash(rows[..., :2 * _STATES] + recurrent[..., :2 * _STATES])
        update, reset = gates[..., :_STATES], gates[..., _STATES:]
        fresh = np.tanh(rows[..., 2 * _STATES:] + reset * recurrent[..., 2 * _STATES:])
        after = state + here * update * (fresh - state)
        if keep:
            kept.append((state, update, reset, fresh, recurrent[..., 2 * _STATES:], here))
        state = after
        states[0, t], states[1, span - 1 - t] = state
    return states, kept


def _pooled(states: np.ndarray, inside: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both directions' states side by side, the attention on each word, and the windows' scores (as log odds)."""
    both = np.concatenate(list(states), axis=2)
    focus = np.exp(np.clip(both @ weights["focus"], -30, 30)) * inside
    focus /= np.maximum(focus.sum(axis=0), 1e-9)
    return both, focus, (both * focus[..., None]).sum(axis=0) @ weights["out"] + weights["bias"]


def _arranged(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' words as columns, and which of them are inside."""
    at = np.arange(max(1, length.max(initial=0)))[:, None]
    inside = at < length
    return np.append(ids, 0)[np.where(inside, first + at, len(ids))], inside.astype(np.float32)


def score_windows(texts: list[list[bytes]], weights: Weights, known: dict[bytes, int]) -> list[np.ndarray]:
    """The log odds of each window of each text."""
    words = _Words(texts, weights, known)
    sizes = [len(t) for t in texts]
    first, length = _windows(sizes)
    scores = []
    for start in range(0, len(first), _WINDOWS):
        places, inside = _arranged(words.ids, first[start:start + _WINDOWS], length[start:start + _WINDOWS])
        scores.append(_pooled(_read(words.projected, places, inside, weights)[0], inside, weights)[2])
    counts = [max(1, -(-(size - WINDOW) // STEP) + 1) for size in sizes]
    return np.split(np.concatenate(scores), np.cumsum(counts)[:-1])


def _gradient(texts: list[list[bytes]], toxic: np.ndarray, weights: Weights, known: dict[bytes, int]) -> Weights:
    """Gradient of the mean log loss over texts of one window each."""
    words = _Words(texts, weights, known)
    sizes = np.array([len(t) for t in texts])
    places, inside = _arranged(words.ids, np.cumsum(sizes) - sizes, sizes)
    states, kept = _read(words.projected, places, inside, weights, keep=True)
    both, focus, scores = _pooled(states, inside, weights)

    miss = (_squash(scores) - toxic) / len(texts)
    pooled = (both * focus[..., None]).sum(axis=0)
    out = {"out": pooled.T @ miss, "bias": miss.sum()}
    through = miss[:, None] * weights["out"]
    on_focus = focus * ((both - pooled) * through).sum(axis=2)
    out["focus"] = np.einsum("tbs,tb->s", both, on_focus)
    on_both = focus[..., None] * through + on_focus[..., None] * weights["focus"]

    span, turn, on_rows = len(places), weights["turn"], np.zeros_like(words.projected)
    out["turn"], carried = np.zeros_like(turn), np.zeros_like(kept[0][0])
    for t in range(span - 1, -1, -1):
        before, update, reset, fresh, recurrent, here = kept[t]
        carried = carried + np.stack([on_both[t, :, :_STATES], on_both[span - 1 - t, :, _STATES:]])
        on_fresh = carried * here * update * (1 - fresh ** 2)
        on_update = carried * here * (fresh - before) * update * (1 - update)
        on_reset = on_fresh * recurrent * reset * (1 - reset)
        on_recurrent = np.concatenate([on_update, on_reset, on_fresh * reset], axis=2)
        out["turn"] += before.transpose(0, 2, 1) @ on_recurrent
        rows = np.concatenate([on_update, on_reset, on_fresh], axis=2)
        np.add.at(on_rows[0], places[t], rows[0])
        np.add.at(on_rows[1], places[span - 1 - t], rows[1])
        carried = carried * (1 - here * update) + on_recurrent @ turn.transpose(0, 2, 1)

    out["in"], out["shift"] = words.vectors.T @ on_rows, on_rows.sum(axis=1)
    on_vectors = (on_rows @ weights["in"].transpose(0, 2, 1)).sum(axis=0)
    out["words"], out["letters"] = np.zeros_like(weights["words"]), np.zeros_like(weights["letters"])
    np.add.at(out["words"], words.own, on_vectors[:, :_WIDTH])
    word = np.repeat(np.arange(len(words.sizes)), words.sizes)
    triples = words.triples[np.arange(len(word)) + word]  # one triple between words is no word's
    np.add.at(out["letters"], triples, on_vectors[word, _WIDTH:] / words.sizes[word, None])
    return out


def fit_network(texts: list[bytes], toxic: list[int], passes: int = PASSES, seed: int = SEED) -> tuple[Weights, dict[bytes, int]]:
    """Weights fitted to labelled texts, and the rows of the words that have their own vector.

    Each pass learns from one window of every text: at first any, then the
    one that seemed most toxic when last looked at, in every second pass.
    """
    rng = np.random.default_rng(seed)
    split, label = [split_words(t) for t in texts], np.array(toxic, np.float32)
    held = Counter(word for words in split for word in set(words))
    known = {word: i + 1 for i, word in enumerate(sorted(word for word, n in held.items() if n >= _KNOWN_IN))}
    drawn = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
    weights = {
        "words": drawn(1, len(known) + 1, _WIDTH)[0] * 0, "letters": drawn(_WIDTH, _TRIPLES, _WIDTH)[0] * 30,
        "in": drawn(2, 2 * _WIDTH, 3 * _STATES), "shift": np.zeros((2, 3 * _STATES), np.float32), "turn": drawn(2, _STATES, 3 * _STATES),
        "focus": np.zeros(2 * _STATES, np.float32), "out": drawn(2 * _STATES, 1)[:, 0], "bias": np.float32(0)}
    means = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in weights.items()}
    step = 0
    for turn in range(passes if texts else 0):
        if turn % 2:
            best = [int(scores.argmax()) for start in range(0, len(split), 128)
                    for scores in score_windows(split[start:start + 128], weights, known)]
        elif not turn:
            best = [int(rng.integers(max(1, -(-(len(words) - WINDOW) // STEP) + 1))) for words in split]
        shown = [words[b * STEP:b * STEP + WINDOW] for b, words in zip(best, split)]
        order = rng.permutation(len(split))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            for name, slope in _gradient([shown[i] for i in rows], label[rows], weights, known).items():
                mean, square = means[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                rate = 0.01 * (1 - turn / passes) / (1 - 0.9 ** step) * np.sqrt(1 - 0.99 ** step)
                weights[name] = (weights[name] - rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    return weights, known


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_texts: int = FIT_TEXTS, most_bytes: int = FIT_BYTES, passes: int = PASSES,
) -> tuple[Weights, dict[bytes, int]]:
    """The network fitted to a bounded sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    A hash of the id chooses up to ``most_texts`` labels of each kind. Of
    their texts those of up to ``most_bytes`` are learnt from, so the driver
    holds no more than that. Labels other than 0 and 1 are left out. Without
    any, every text scores 0.5 or so.
    """
    order = F.xxhash64("doc_id")
    kinds = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(order, "doc_id").limit(most_texts) for kind in (0, 1)]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes).select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = short.join(chosen, "doc_id").limit(2 * most_texts).collect()
    rows.sort(key=lambda row: (row["doc_id"], bytes(row["text"] or b"")))
    return fit_network([bytes(row["text"] or b"") for row in rows], [row["toxic"] for row in rows], passes)


def score_toxicity(docs: DataFrame, network: tuple[Weights, dict[bytes, int]]) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``window``, the place of the most toxic window, for each row of ``docs``.

    Whole texts are read, in overlapping windows; other columns than
    ``doc_id`` and ``text`` are ignored. A NULL or empty text is one window
    without words. The network is broadcast; its size is bounded by the
    sample's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        weights, known = shared.value
        for batch in slices(batches):
            found = score_windows([split_words(t.as_py() or b"") for t in batch["text"]], weights, known)
            best = np.array([scores.max() for scores in found], np.float64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(1 / (1 + np.exp(-best))), pa.array([int(scores.argmax()) for scores in found], pa.int32())],
                ["doc_id", "score", "window"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, score double, window int")


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones.

    The last fifth, told by a checksum of the id, is held out for measuring.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "window")
