"""Word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from assetlens.llm.byte_anchors import _Rolling, joined

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: list[str], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, all texts in one array, and where each begins.

    A to Z count as lower case; words are runs of other characters than ASCII white
    space. A text of fewer words than ``n_words`` has one shingle, the whole of it; a
    text without words has none.
    """
    # A blank after each text keeps its last word apart from the next text's first.
    data, begins = joined([t.encode().translate(_LOWER) + b" " for t in texts])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank]).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    word = _Rolling(data, 5)(first, last)
    text = np.searchsorted(begins, first, "right") - 1
    per_text = np.bincount(text, minlength=len(texts))
    word_begin = np.concatenate([[0], np.cumsum(per_text)])
    padded = np.concatenate([word, np.zeros(n_words, np.uint64)])
    position = np.arange(len(word)) - word_begin[text]
    left = per_text[text] - position
    value = np.zeros(len(word), np.uint64)
    for i in range(n_words):
        # Words beyond a short text's end are left out.
        value = (value + np.where(left > i, padded[i : i + len(word)], 0) * _MIX[i % len(_MIX)]) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(31)
    keep = (left >= n_words) | (position == 0)
    value, text = value[keep], text[keep]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int64)
