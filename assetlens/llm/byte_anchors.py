"""Anchors that pick out the same places in equal stretches of bytes.

A stretch of ``length`` bytes is represented by the gram inside it with the smallest
hash. Equal stretches choose the same gram at the same distance, wherever they stand,
and neighbouring stretches mostly share theirs, so a text has about one anchor per
``(length - GRAM) / 2`` bytes.
"""

from __future__ import annotations

import numpy as np

GRAM = 72
_PLACE_BITS = np.uint64(24)
_U = np.uint64


class _Rolling:
    """Polynomial hashes modulo 2**64 of any stretch, from running sums over the data."""

    def __init__(self, data: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        table = rng.integers(0, 2**63, 256, np.uint64) * _U(2) + _U(1)
        base = int(rng.integers(0, 2**61)) * 8 + 5
        self.back = _powers(pow(base, -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _powers(base, len(data)), out=self.sums[1:])

    def __call__(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[last] - self.sums[first]) * self.back[first]
        x ^= x >> _U(32)
        x *= _U(0x9E3779B97F4A7C15)
        return x ^ (x >> _U(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and where each text begins (with the end)."""
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(onward[:n], upto[width - 1 : width - 1 + n])


def anchors(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """For each anchor: text number, gram hash, first start it represents, number of starts,
    distance from there to the gram, and a hash of all bytes the represented stretches cover."""
    data, begins = joined(texts)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return dict.fromkeys(("text", "gram", "first", "n_starts", "shift", "cover"), empty)
    if len(data) >= 1 << int(_PLACE_BITS):
        # A single very long text: overlapping parts, each with the starts up to the next one.
        return _anchors_of_parts(texts, length)
    roll = _Rolling(data, 1)
    grams = roll(slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    keys = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    place = (_smallest_ahead(keys, length - GRAM + 1) & _U((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))[: len(place)]
    inside = np.arange(len(place)) + length <= begins[text + 1]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return dict.fromkeys(("text", "gram", "first", "n_starts", "shift", "cover"), empty)
    new = np.ones(len(starts), bool)
    new[1:] = (place[starts[1:]] != place[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])
    head = np.flatnonzero(new)
    n_starts = np.diff(np.append(head, len(starts)))
    first = starts[head]
    cover = _Rolling(data, 2)(first, first + n_starts - 1 + length)
    return {
        "text": text[first],
        "gram": grams[place[first]].view(np.int64),
        "first": first - begins[text[first]],
        "n_starts": n_starts,
        "shift": place[first] - first,
        "cover": cover.view(np.int64),
    }


def _anchors_of_parts(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    step, found = 1 << 22, []
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), step):
            part = anchors([text[at : at + step + length - 1]], length)
            part["text"] = part["text"] + number
            part["first"] = part["first"] + at
            found.append(part)
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def stretch_hashes(texts: list[bytes], text: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes at each given start of the given text."""
    data, begins = joined(texts)
    at = begins[text] + start
    return _Rolling(data, 3)(at, at + length).view(np.int64)
