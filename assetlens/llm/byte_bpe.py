"""Encode single words by a byte-level BPE tokenizer of the tokenizers library."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import cache
from string import punctuation

# Byte-level BPE writes each byte as one printable character: printable Latin-1
# characters stand for themselves, the others for the characters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = sorted(set(range(256)) - set(_PRINTABLE))
CHAR_OF_BYTE = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_OTHERS)}
BYTE_OF_CHAR = {char: byte for byte, char in CHAR_OF_BYTE.items()}
SPACE = CHAR_OF_BYTE[0x20]
LINE_BREAK = CHAR_OF_BYTE[0x0A]
# Holds each kind of boundary that ``encode_words`` relies on.
PROBE = "one.\nTwo!?\nthree"


def encode_texts(library, texts: list[str]) -> list[bytes]:
    """Ids of each text as 32-bit integers."""
    return [array("i", e.ids).tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]


def encode_words(library, units: list[str]) -> list[bytes]:
    """Ids, as 32-bit integers, of each unit with a space before it.

    The usual word pattern keeps letters with the space before them together, and apart from
    punctuation and from a line break after them. Units made of these go straight to the
    model, at half the cost; the others take the whole way through the library. So do all
    units if a probe shows that the tokenizer splits differently.
    """
    by_model = _word_encoder(library)
    if by_model(PROBE) != encode_texts(library, [" " + PROBE])[0]:
        return encode_texts(library, [" " + unit for unit in units])
    found = [by_model(unit) for unit in units]
    others = [i for i, ids in enumerate(found) if ids is None]
    for i, ids in zip(others, encode_texts(library, [" " + units[i] for i in others])):
        found[i] = ids
    return found


def _word_encoder(library) -> Callable[[str], bytes | None]:
    """Encodes a unit of letters, each line's last ones followed by any punctuation; None for other units."""
    merge = library.model.tokenize

    def ids(spelled: str) -> bytes:
        return array("i", [token.id for token in merge(spelled)]).tobytes()

    mark_ids = cache(ids)

    def line(text: str, before: str) -> bytes | None:
        word = text.rstrip(punctuation)
        if not word.isalpha():
            return None
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(CHAR_OF_BYTE)
        found = ids(before + spelled)
        return found if len(word) == len(text) else found + mark_ids(text[len(word) :])

    def encode(unit: str) -> bytes | None:
        if "\n" not in unit:
            return line(unit, SPACE)
        lines = [line(text, "" if i else SPACE) for i, text in enumerate(unit.split("\n"))]
        return None if None in lines else mark_ids(LINE_BREAK).join(lines)

    return encode
