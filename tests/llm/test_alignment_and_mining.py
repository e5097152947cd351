"""Token alignment and hard negatives against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetlens.llm import hard_negatives, piece_transducer, token_alignment
from assetlens.llm.units import UnitStore
from tests.llm import brute_force
from tests.llm.test_corpus_operators import collected, sample_rows, tokenizer

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
ODD_TEXTS = [
    "  two  spaces ", "tab\t and\n line", "\n start", "naïve café 東京都に行く", "don't we'll it's", "a▁b ▁c", "x1y2 3.14, (ok)",
    "é Å  nbsp", "\0 nul", "<unk> <0x41> <|endoftext|>", "👍🏽 ok", "Ünder. Straße,", "a" * 3000, " ", "word.. word,, .",
]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_alignment_equals_comparing_all_tokens(spark, max_broadcast_pairs):
    rows = [(i, t if t is None else t[:2000]) for i, t in sample_rows()]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here"), (7, "an id used twice")]
    files = [tokenizer(name) for name in FILES]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int").repartition(4)
    found = token_alignment.align_tokens(docs, *files, max_broadcast_pairs=max_broadcast_pairs)
    expected = sorted(brute_force.align_tokens(rows, *files), key=lambda r: [(x is not None, x) for x in r])
    assert collected(found, *found.columns) == expected


def test_alignment_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *[tokenizer(name) for name in FILES]).count() == 0


def test_gallop_finds_the_first_place_not_smaller():
    rng = np.random.default_rng(3)
    within = np.cumsum(rng.integers(1, 5, 5000))
    ends = np.unique(rng.integers(1, within[-1] + 1, 700))
    true = np.searchsorted(within, ends)
    for start in (np.zeros_like(true), true, np.maximum(true - 9, 0)):
        assert (token_alignment.gallop(ends, within, start) == true).all()


def test_unit_store_stays_within_its_bytes():
    asked = []
    store = UnitStore(lambda units: asked.extend(units) or [u.encode() for u in units], max_bytes=50_000)
    words = [f"w{i % 300}" for i in range(3000)] + ["没有空格的长文" * 100]
    for at in range(0, len(words), 50):
        part = words[at : at + 50]
        assert store.encoded([part, [], part[:2]]) == [[u.encode() for u in part], [], [u.encode() for u in part[:2]]]
        assert 200 * (len(store.recent) + len(store.old)) <= 50_000 + 200 * 50
        assert all(len(unit) < 200 for unit in store.recent)


def embedded_rows() -> list[tuple]:
    """Groups of near vectors, copies, ties, and rows that take no part."""
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.4) for _ in range(8)] for _ in range(5)]
    near = lambda c, spread: [x + rng.gauss(0, spread) for x in c]
    rows = [(i, near(centres[i % 5], rng.choice([0.01, 0.3])), rng.randint(0, 2)) for i in range(260)]
    rows += [(300 + i, centres[0], i % 3) for i in range(40)]
    rows += [(400, None, 1), (401, [None] * 8, 1), (402, [float("nan")] * 8, 1), (403, [float("inf")] * 8, 1), (404, centres[1], None)]
    return rows + [(None, centres[1], 1), (405, [], 1), (406, [0.5, 0.5], 1), (407, [0.0] * 8, 0), (408, [-3.0] * 8, 77)]


def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    # Small groups, so that several tasks and trees share the work.
    for name, value in {"ANCHORS_PER_TASK": 24, "ANCHORS_PER_TREE": 10, "MIN_ROWS_PER_TASK": 50}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = embedded_rows()
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame(rows, schema)
    as_stored = [tuple(r) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table.unionByName(table.limit(50)), F.col("vec_id") % 3 == 0)
    assert collected(found, *found.columns) == sorted(brute_force.hard_negatives(as_stored, lambda i: i % 3 == 0))
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_tree_bounds_rule_out_rows_but_lose_none():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * np.concatenate([rng.normal(size=(1, 16)) + rng.normal(size=(30, 16)) * 0.01, rng.normal(size=(5, 16))]))
    rows = np.floor(256 * rng.normal(size=(400, 16)))
    windows = np.tile([100_000.0, 200_000.0], (len(vectors), 1, 1))
    tree = hard_negatives.AnchorTree(np.arange(len(vectors)), np.zeros(len(vectors)), vectors, windows, 3)
    scores = tree._scores(rows, windows[:, 0, 0], windows[:, 0, 1])
    full, known = vectors @ rows.T, np.isfinite(scores)
    assert (scores[known] == full[known]).all() and not ((full >= 100_000) & (full <= 200_000) & ~known).any()
    assert known.mean() < 0.6


def test_unigram_pieces_take_the_cheapest_path(tmp_path):
    """A small unigram model written by hand, against the library of its format."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pb.TrainerSpec.UNIGRAM, True
    rules = model.normalizer_spec
    rules.name, rules.add_dummy_prefix, rules.escape_whitespaces, rules.remove_extra_whitespaces = "identity", True, True, False
    kinds = pb.ModelProto.SentencePiece
    for piece, kind in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=piece, score=0, type=kind)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    rng = random.Random(1)
    for piece in ["▁", *"abcd", "▁a", "ab", "abc", "bcd", "cd", "▁ab", "da", "abcd"]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 9), type=kinds.NORMAL)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    machine, library = piece_transducer.PieceTransducer(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    words = ["".join(rng.choices("aabbccdd" + "é", k=rng.randint(1, 14))) for _ in range(400)]
    assert [np.frombuffer(machine.encode_unit(w), "<i4").tolist() for w in words] == library.encode(words)
