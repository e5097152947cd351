"""Encode long texts by the units that a tokenizer can never join.

Words repeat, so each worker remembers the encoding of the units it met and asks
the tokenizer only for new ones, in batches of limited size. The store is limited by
its bytes: units that were not used for long go first, and long units, such as passages
of scripts without spaces, are never kept.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STORE_BYTES = 224 << 20
MAX_KEPT_CHARS = 100
BATCH_BYTES = 1 << 20
GROUP_CHARS = 1 << 20

_BEFORE_WORD = re.compile(r" (?=\S)")
_TWO_SPACES = re.compile(r" (?:\s|\Z)")
_AFTER_WORD = re.compile("(?<=[^ ▁]) (?!\\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def kept_by_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in each Python worker and used again by its later tasks.

    It hangs on ``sys`` because modules that travel with a job are new in every task.
    """
    kept = sys.__dict__.setdefault("_assetlens_kept", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def byte_bpe_units(text: str) -> list[str]:
    """Split where a space precedes a word; each part but the first stands for a space and itself.

    Byte-level BPE with the usual word pattern ties one space to the word after it,
    so no token reaches across these places.
    """
    return _BEFORE_WORD.split(text) if _TWO_SPACES.search(text) else text.split(" ")


def byte_bpe_unit_lists(texts: list[str]) -> pa.ListArray:
    """:func:`byte_bpe_units` of each text. Texts with single spaces only are split without Python strings for each word."""
    if any(map(_TWO_SPACES.search, texts)):
        return pa.array(map(byte_bpe_units, texts), pa.list_(pa.string()))
    return pc.split_pattern(pa.array(texts, pa.string()), " ")


def piece_units(text: str) -> list[str]:
    """Split at the first of any spaces after a word; the tokenizer puts that space back itself.

    Right for SentencePiece models that keep all spaces, start texts with an added
    space and have no piece with a space after another character.
    """
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return _AFTER_WORD.split(text)
    return text.split(" ")


def common_units(text: str) -> list[str]:
    """Split at single spaces between words, where both kinds of tokenizer begin a new token; none for empty texts."""
    if "▁" in text or text[:1] == " " or _TWO_SPACES.search(text):
        return _BETWEEN_WORDS.split(text)
    return text.split(" ") if text else []


class UnitStore:
    """Encoding of each unit met lately.

    Once half of ``max_bytes`` is filled, all units become old, and the old ones not used
    since the last such moment are dropped. ``size`` gives the bytes of an encoding.
    """

    def __init__(self, encode: Callable[[list[str]], list], size: Callable[[Any], int] = len, max_bytes: int = STORE_BYTES):
        self.encode, self.size, self.max_bytes = encode, size, max_bytes
        self.recent: dict[str, Any] = {}
        self.old: dict[str, Any] = {}
        self.held = 0

    def encoded(self, texts: list[list[str]]) -> list[list]:
        """Encodings of the units of each text; unknown ones are encoded first, in batches of limited size."""
        units = [unit for text in texts for unit in text]
        found = list(map(self.recent.get, units))
        places = [i for i, known in enumerate(found) if known is None]
        if places:
            missing = {units[i] for i in places}
            self._add(missing)
            for i in places:
                found[i] = self.recent[units[i]]
            self._make_room(missing)
        ends = list(accumulate(map(len, texts), initial=0))
        return [found[a:b] for a, b in zip(ends, ends[1:])]

    def _add(self, units: set[str]) -> None:
        known = self.old.keys() & units
        self.recent.update((unit, self.old[unit]) for unit in known)
        batch, held = [], 0
        for unit in units - known:
            batch.append(unit)
            held += len(unit)
            if held >= BATCH_BYTES:
                self.recent.update(zip(batch, self.encode(batch)))
                batch, held = [], 0
        if batch:
            self.recent.update(zip(batch, self.encode(batch)))

    def _make_room(self, added: set[str]) -> None:
        for unit in [unit for unit in added if len(unit) > MAX_KEPT_CHARS]:
            added.remove(unit)
            del self.recent[unit]
        # An entry costs about 200 bytes besides its unit and encoding.
        self.held += sum(200 + len(unit) + self.size(self.recent[unit]) for unit in added)
        if self.held > self.max_bytes // 2:
            self.old, self.recent, self.held = self.recent, {}, 0


class TokenTable:
    """Token ids of the units met lately, as Arrow arrays.

    An entry takes some ten bytes besides its unit and ids, where Python objects take 200. The
    units used last come first; those beyond ``max_bytes`` are dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_bytes: int):
        self.encode, self.max_bytes = encode, max_bytes
        self.units, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def ids_of(self, units: pa.StringArray) -> pa.ListArray:
        """Ids of each of ``units``, which must differ from each other."""
        found = pc.index_in(units, value_set=self.units)
        is_new = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        unused = np.ones(len(self.units), bool)
        unused[places[~is_new]] = False
        places[is_new] = len(self.units) + np.arange(is_new.sum())
        ids = pa.concat_arrays([self.ids, *self._encoded(units.filter(pa.array(is_new)))]).take(pa.array(places))
        self._keep(pa.concat_arrays([units, self.units.filter(pa.array(unused))]), pa.concat_arrays([ids, self.ids.filter(pa.array(unused))]))
        return ids

    def _encoded(self, units: pa.StringArray) -> Iterator[pa.ListArray]:
        """Ids of new units, encoded in batches of limited size."""
        batch_of = np.cumsum(pc.binary_length(units).to_numpy()) // BATCH_BYTES
        edges = [0, *np.flatnonzero(np.diff(batch_of)) + 1, len(units)]
        for start, end in zip(edges, edges[1:]):
            yield id_lists(self.encode(units[start:end].to_numpy(zero_copy_only=False).tolist()))

    def _keep(self, units: pa.StringArray, ids: pa.ListArray) -> None:
        lengths = pc.binary_length(units).to_numpy()
        short = lengths <= MAX_KEPT_CHARS
        sizes = np.where(short, 8 + lengths + 4 * pc.list_value_length(ids).to_numpy(), 0)
        kept = pa.array(short & (np.cumsum(sizes, dtype=np.int64) <= self.max_bytes))
        self.units, self.ids = units.filter(kept), ids.filter(kept)


def id_lists(encodings: list[bytes]) -> pa.ListArray:
    """Ids given as 32-bit integers, as one list for each encoding."""
    ends = np.cumsum(np.fromiter(map(len, encodings), np.int64, len(encodings)) // 4)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.frombuffer(b"".join(encodings), "<i4")))


def grouped_by_size(texts: pa.Array, group_chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about equal size; NULL becomes empty."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= group_chars:
            yield group
            group, held = [], 0
    if group:
        yield group
