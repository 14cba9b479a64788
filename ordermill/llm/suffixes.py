"""Suffix order by two-stage sorting, and windows that repeat in it."""

from __future__ import annotations

import numpy as np


def _eights(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes at each place as one number, followed by ``beyond`` zeros."""
    out = np.concatenate([text, np.zeros(beyond + 8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def _hashes(eights: np.ndarray, depth: int) -> np.ndarray:
    """A hash of the ``depth`` bytes at each place."""
    out, span = eights, 8
    while span < depth:
        step = min(span, depth - span)
        out = out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:]
        out ^= out >> np.uint64(32)
        span += step
    return out


def _sort_directly(starts: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes that follow each.

    Ties are sorted on by the next eight bytes; those equal to the full depth
    are told by their hashes and left as they are.
    """
    whole = _hashes(eights, depth)
    order = starts[np.argsort(eights[starts], kind="stable")]
    keys = eights[order]
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(order) else keys.astype(np.int64)
    tied = np.arange(len(order))
    for offset in range(8, depth, 8):
        hashes = whole[order[tied]]
        mixed = np.zeros(len(tied) and group[-1] + 1, bool)
        mixed[group[1:][(hashes[1:] != hashes[:-1]) & (group[1:] == group[:-1])]] = True
        left = mixed[group]
        tied, group = tied[left], group[left]
        if not len(tied):
            break
        keys = eights[order[tied] + offset]
        parting = np.zeros(group[-1] + 1, bool)
        parting[group[1:][(keys[1:] != keys[:-1]) & (group[1:] == group[:-1])]] = True
        moved = np.flatnonzero(parting[group])  # all others share these bytes
        new = moved[np.lexsort((keys[moved], group[moved]))]
        order[tied[moved]], keys[moved] = order[tied[new]], keys[new]  # groups stay where they are
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])]))
    return order


def suffix_order(text: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of their suffixes, exact for ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. A scan
    over the buckets of first bytes, in order, puts all others behind: each
    suffix it passes places its predecessor at the end of that one's bucket.
    """
    size = len(text)
    ends = np.flatnonzero(text[1:] != text[:-1])
    small = np.repeat(np.append(text[ends] < text[ends + 1], False), np.diff(np.concatenate([[-1], ends, [size - 1]])))
    direct = _sort_directly(np.flatnonzero(small), eights, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1]))
    out = []

    def place_predecessors(passed: np.ndarray) -> None:
        out.append(passed)
        before = passed[passed > 0] - 1
        before = before[~small[before]]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)

    for byte in range(256):
        for part in waiting[byte]:  # grows while equal bytes follow each other
            place_predecessors(part)
        place_predecessors(direct[bounds[byte]:bounds[byte + 1]])
    return np.concatenate(out)


def repeated_windows(pieces: list[bytes], window: int) -> list[np.ndarray]:
    """For each piece, the starts of windows of ``window`` bytes found more than once in the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces])
    firsts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    eights = _eights(text, window)
    whole = np.zeros(len(text), bool)
    for first, size in zip(firsts.tolist(), sizes.tolist()):
        whole[first:first + max(0, size - window)] = True
    order = suffix_order(text, eights, window)
    order = order[whole[order]]
    same = np.arange(len(order) - 1)
    for offset in [*range(0, window - 8, 8), window - 8]:
        same = same[eights[order[same] + offset] == eights[order[same + 1] + offset]]
    found = np.unique(np.concatenate([order[same], order[same + 1]]))
    owner = np.searchsorted(firsts, found, "right") - 1
    cuts = np.searchsorted(owner, np.arange(len(pieces) + 1))
    return [found[a:b] - first for a, b, first in zip(cuts[:-1], cuts[1:], firsts)]
