"""Byte-pair encoding by backtracking over longest matches, and decoding.

The encoder takes the longest token at each place, found in a trie of all
tokens, and steps back where two neighbours could not both come out of the
merges. Only then does it look at the token's shorter beginnings. Whether two
tokens can be neighbours is read from a table of pairs, filled as pairs turn
up. Each place is left at most once, so the time is linear in the word's
length. Decoding copies slices of one string of all tokens, found by their
offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.text import documents, slices

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies cut text into words before merging.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Encoded words that a worker remembers before it forgets those of the time before; longer words are encoded anew.
_REMEMBERED = 1 << 17
_REMEMBERED_LENGTH = 64


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _EncodedWords(dict):
    """Token ids by word, encoded when first asked for; words not met for long are forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.former = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.former.get(word) or self.encode(word)
        if len(word) <= _REMEMBERED_LENGTH:
            if len(self) >= _REMEMBERED:
                self.former = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Turns text into the token ids of a byte-level vocabulary, given by its JSON definition."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        byte_of, ids = _printable_bytes(), model["model"]["vocab"]
        text = lambda token: bytes(byte_of[c] for c in token)
        # Ranks: 0 to 255 are single bytes, then merges in order.
        self.parts = [(b, b) for b in range(256)]
        rank_of = {text(c): b for c, b in byte_of.items()}
        stored = lambda token: np.int32(ids[token]).tobytes()
        self.id_of = [b""] * 256
        for c, b in byte_of.items():
            self.id_of[b] = stored(c)
        for merge in model["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            rank_of[text(left + right)] = len(self.parts)
            self.parts.append((rank_of[text(left)], rank_of[text(right)]))
            self.id_of.append(stored(left + right))
        self.merged = {pair: rank for rank, pair in enumerate(self.parts) if rank > 255}
        self.length = [0] * len(self.parts)
        # The longest token that each beginning of a token starts with, and
        # for each token the longest shorter one that it starts with, or None.
        self.longest: dict[str, int] = {}
        self.shorter: list[int | None] = [None] * len(self.parts)
        self.beginnings = ahocorasick.Automaton()
        ranks = {token.decode("latin-1"): rank for token, rank in rank_of.items()}
        for token, rank in ranks.items():
            self.beginnings.add_word(token, rank)
            self.length[rank], found = len(token), None
            for end in range(1, len(token)):
                found = self.longest[token[:end]] = ranks.get(token[:end], found)
            self.longest[token], self.shorter[rank] = rank, found
        self.reach = max(self.length)
        self.compatible: dict[int, bool] = {}
        self.known = _EncodedWords(self._encode_word)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges can leave ``left`` and ``right`` side by side.

        Undoes the latest merge of either side again and again; the pair is
        impossible if at the seam an earlier merge would have applied.
        """
        a, b, latest, fits = left, right, len(self.parts), True
        while True:
            if self.merged.get((a, b), latest) < latest:
                fits = False
                break
            if a < 256 and b < 256:
                break
            if a > b:
                latest, a = a, self.parts[a][1]
            else:
                # An equal or later merge on the right comes after one at the seam.
                latest, b = b + 1, self.parts[b][0]
        if len(self.compatible) >= 4 * _REMEMBERED:
            self.compatible.clear()
        self.compatible[left << 32 | right] = fits
        return fits

    def _encode_word(self, word: str) -> bytes:
        text = word.encode("utf-8", "replace").decode("latin-1")
        length, shorter, compatible = self.length, self.shorter, self.compatible
        taken, at, left_for_good = [], 0, set()
        while at < len(text):
            ahead = text[at:at + self.reach]
            rank = self.longest[ahead[:self.beginnings.longest_prefix(ahead)]]
            while True:
                if at + length[rank] not in left_for_good:
                    if not taken:
                        break
                    fits = compatible.get(taken[-1] << 32 | rank)
                    if fits or fits is None and self._fits(taken[-1], rank):
                        break
                rank = shorter[rank]
                while rank is None:  # nothing fits here: leave this place for good and try a shorter token before it
                    left_for_good.add(at)
                    before = taken.pop()
                    at -= length[before]
                    rank = shorter[before]
            taken.append(rank)
            at += length[rank]
        return b"".join([self.id_of[rank] for rank in taken])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written in it are recognized."""
        out = []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                out.append(np.int32(self.special[piece]).tobytes())
                continue
            out.extend(map(self.known.__getitem__, _WORDS.findall(piece)))
        return np.frombuffer(b"".join(out), np.int32)


class Decoder:
    """Turns token ids back into text by one string of all tokens and their offsets in it."""

    def __init__(self, definition: str):
        model, byte_of = json.loads(definition), _printable_bytes()
        pieces = {i: bytes(byte_of[c] for c in t) for t, i in model["model"]["vocab"].items() if all(c in byte_of for c in t)}
        pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.tokens = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(sizes))), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        first, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(size)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)
        return self.tokens[places].tobytes().decode("utf-8", "replace")


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The JSON definition in file ``name`` of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _prepared(shared: dict, kind: type):
    """The encoder or decoder of a broadcast vocabulary, built once per worker and kept in it."""
    if kind not in shared:
        shared[kind] = kind(shared["definition"])
    return shared[kind]


def _id_lists(found: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32),
                                    np.concatenate([np.empty(0, np.int32), *found]))


def encode_texts(docs: DataFrame, vocabulary: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, one row per input row.

    A NULL or empty text has no ids. Other columns are ignored. The
    vocabulary is broadcast; its size does not depend on the data. With
    ``decode`` the ids are turned back at once and ``text`` is added, as
    :func:`decode_ids` would, without a second Python worker per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": vocabulary})

    def encode(batches):
        encoder = _prepared(shared.value, Encoder)
        decoder = _prepared(shared.value, Decoder) if decode else None
        for rows in slices(batches):
            found = [encoder.encode(t.as_py() or "") for t in rows["text"]]
            columns = {"doc_id": rows["doc_id"], "ids": _id_lists(found)}
            if decoder:
                columns["text"] = pa.array(map(decoder.decode, found), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>" + (", text string" if decode else ""))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, the decoded ids; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast({"definition": vocabulary})

    def decode(batches):
        decoder = _prepared(shared.value, Decoder)
        for rows in slices(batches, "ids"):
            texts = [decoder.decode(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)) for ids in rows["ids"]]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return encode_texts(documents(spark, folder), load_vocabulary(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
