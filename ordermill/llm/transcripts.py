"""Recovering the turns of written-out conversations.

A hidden Markov model reads a transcript line by line. Its states are who
speaks and whether a line opens a turn; what it sees of a line is its speaker
marker and a few features. The most likely path (Viterbi) gives the turns,
which are then written in one canonical form. The probabilities are counted
over labelled transcripts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.text import slices

ROLES = ("system", "user", "assistant")

# Words that name a speaker at the start of a line.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a"),
}
_ROLE_OF = {word: role for role, words in SPEAKERS.items() for word in words}

_MARKER = re.compile(r"^\s*(?:#{1,4}\s*|<\|?|\[|\*\*|>\s*)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")(?:\|?>|\]|\*\*:?|\s*[:>-]|(?=\s*$))\s*(?:\*\*)?\s*", re.IGNORECASE)

# A line's marker (none or one of the roles), whether it is long, a question, or follows a blank line.
_FEATURES = (len(ROLES) + 1) * 2 * 2 * 2
_LONG = 120
_STATES = [(role, opens) for role in ROLES for opens in (True, False)]
_START = len(_STATES)


def _observed(lines: list[str]) -> list[int]:
    seen, blank = [], True
    for line in lines:
        marker = _MARKER.match(line)
        role = ROLES.index(_ROLE_OF[marker[1].lower()]) + 1 if marker else 0
        seen.append(((role * 2 + (len(line) > _LONG)) * 2 + line.rstrip().endswith("?")) * 2 + blank)
        blank = not line.strip()
    return seen


def fit_speaker_model(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of the model, counted over all labelled transcripts.

    ``labelled`` has ``text`` and ``states``, for each line of the text the
    role and whether it opens a turn (array of struct ``role``, ``opens``).
    Rows with a NULL in either are left out, as are lines without one of the
    known roles, but not the lines around them. Without rows all paths are
    equally likely. The driver receives one number per pair of states and
    per state and feature.
    """
    number = {state: i for i, state in enumerate(_STATES)}

    def count(batches):
        steps = np.zeros((_START + 1, _START), np.int64)
        shown = np.zeros((_START, _FEATURES), np.int64)
        for batch in slices(batches):
            for text, states in zip(batch["text"].to_pylist(), batch["states"].to_pylist()):
                path = [number.get((s["role"], s["opens"])) for s in states]
                for before, state, feature in zip([_START, *path], path, _observed(text.split("\n"))):
                    if state is not None:
                        shown[state, feature] += 1
                        if before is not None:
                            steps[before, state] += 1
        for kind, table in (("steps", steps), ("shown", shown)):
            a, b = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(table[a, b])], ["kind", "a", "b", "n"])

    counts = (labelled.where("text IS NOT NULL AND states IS NOT NULL").select("text", "states")
              .mapInArrow(count, "kind string, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")))
    tables = {"steps": np.full((_START + 1, _START), 0.5), "shown": np.full((_START, _FEATURES), 0.5)}
    for row in counts.collect():
        tables[row["kind"]][row["a"], row["b"]] += row["n"]
    return {kind: np.log(table / table.sum(axis=1, keepdims=True)) for kind, table in tables.items()}


def _path(seen: list[int], model: dict[str, np.ndarray]) -> list[int]:
    """The most likely states."""
    steps, shown = model["steps"][:_START], model["shown"]
    score, back = model["steps"][_START] + shown[:, seen[0]], []
    for feature in seen[1:]:
        through = score[:, None] + steps
        back.append(through.argmax(axis=0))
        score = through.max(axis=0) + shown[:, feature]
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def _turns(text: str, model: dict[str, np.ndarray]) -> list[dict[str, str]]:
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, _path(_observed(lines), model)):
        role, opens = _STATES[state]
        if opens or not turns or turns[-1][0] != role:
            turns.append((role, []))
            line = _MARKER.sub("", line, count=1)
        turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def parse_transcripts(transcripts: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The turns of each transcript and their canonical rendering.

    ``transcripts`` has ``conv_id``, ``part`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``part``, ``turns`` (array of ``role`` and
    ``text`` without its marker) and ``rendered``, each turn as
    ``<|role|>``, a line break and its text. One row per input row; a NULL or
    blank text has no turns and an empty rendering.
    """
    schema = "conv_id long, part long, turns array<struct<role: string, text: string>>, rendered string"
    kinds = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches):
        for batch in slices(batches):
            turns = [_turns(t, model) if t and t.strip() else [] for t in batch["text"].to_pylist()]
            rendered = ["\n".join(f"<|{t['role']}|>\n{t['text']}" for t in own) for own in turns]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(turns, kinds), pa.array(rendered, pa.string())],
                                             ["conv_id", "part", "turns", "rendered"])

    return transcripts.selectExpr("cast(conv_id AS long) AS conv_id", "cast(part AS long) AS part", "text").mapInArrow(parse, schema)
