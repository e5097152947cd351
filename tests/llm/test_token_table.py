"""Known words and their token ids, with an encoding made up for these tests: one id for each character."""

from __future__ import annotations

from array import array

import pyarrow as pa

from assetlens.llm.units import TokenTable, byte_bpe_unit_lists, byte_bpe_units


def ids(unit: str) -> list[int]:
    return [ord(char) for char in unit]


def table_and_log(max_bytes: int) -> tuple[TokenTable, list[str]]:
    asked = []
    return TokenTable(lambda units: asked.extend(units) or [array("i", ids(u)).tobytes() for u in units], max_bytes), asked


def test_many_known_words_take_little_memory():
    table, asked = table_and_log(max_bytes=8_000_000)
    words = [f"w{i}" for i in range(100_000)]
    assert table.ids_of(pa.array(words)).to_pylist() == list(map(ids, words))
    assert table.ids_of(pa.array(words[::-1])).to_pylist() == list(map(ids, words[::-1]))
    assert asked == words
    assert table.units.nbytes + table.ids.nbytes < 50 * len(words)


def test_words_not_used_for_long_are_dropped_first():
    table, asked = table_and_log(max_bytes=5_000)
    for i in range(0, 1000, 10):
        group = ["often", "é" * 101, *[f"w{k}" for k in range(i, i + 10)]]
        assert table.ids_of(pa.array(group)).to_pylist() == list(map(ids, group))
    assert asked.count("often") == 1
    assert asked.count("é" * 101) == 100  # long units are never kept
    assert table.units.nbytes + table.ids.nbytes < 6_000
    table.ids_of(pa.array(["w999", "w0"]))
    assert (asked.count("w999"), asked.count("w0")) == (1, 2)


def test_texts_are_split_alike_with_and_without_repeated_spaces():
    plain = ["", "a", "a b\nc", "über é"]
    for texts in (plain, [*plain, " ", "a  b ", "a  b"]):
        assert byte_bpe_unit_lists(texts).to_pylist() == list(map(byte_bpe_units, texts))
