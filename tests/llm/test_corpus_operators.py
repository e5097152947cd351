"""Corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from assetlens.llm import (
    chat,
    decontaminate,
    jaccard_join,
    line_dedup,
    piece_transducer,
    quality_crf,
    quality_rules,
    substring_dedup,
    token_counts,
    token_files,
)
from tests.llm import brute_force

RNG = random.Random(5)
VOCABULARY = ["river", "Stone", "light,", "über", "paper.", "nine", "9", "walks", "green", "às", "slow", "tree", "#tag", "of", "the"]


def prose(n_words: int) -> str:
    return "".join(w + RNG.choice("      \n") for w in RNG.choices(VOCABULARY, k=n_words)).strip()


def sample_rows() -> list[tuple]:
    """Copies, near copies, shared passages, blank and very long texts."""
    base = [prose(RNG.randint(1, 160)) for _ in range(40)]
    shared = prose(60)
    near = [" ".join("changed" if RNG.random() < 0.02 else w for w in base[3].split(" ")) for _ in range(12)]
    mixed = [f"{prose(20)}\n{shared}\n{prose(20)}" for _ in range(6)]
    odd = ["", " ", "\n\n", "a", "a  b ", "x " * 400, prose(9000), "▁ ▁a", "<|endoftext|> <s>"]
    return list(enumerate([*base, *base[:8], *near, *mixed, *odd, None]))


@pytest.fixture(scope="module")
def rows():
    return sample_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use inside."""
    extra = [(i, t, "en", i, "k") for i, t in rows]
    return spark.createDataFrame(extra, "doc_id long, text string, lang string, row long, text_key string").repartition(5)


def collected(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(x is not None, x) for x in r])


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_rule_measures_match_plain_version(docs, rows):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = collected(quality_rules.with_measures(docs), "row.doc_id", *[f"measures.{n}" for n in names])
    assert got == [(i, *brute_force.rule_measures(t)) for i, t in rows]


def test_binomial_tail_is_exact(spark):
    from math import comb

    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(3), F.lit(90), 0.05)).first()[0]
    assert got == pytest.approx(sum(comb(90, k) * 0.05**k * 0.95 ** (90 - k) for k in range(4)), rel=1e-9)


def test_cutoffs_need_enough_labels(spark):
    many = [("a", 0.1, True)] * 200 + [("a", 9.0, False)] * 20 + [(None, 0.1, True)] * 10 + [(None, 9.0, False)]
    measured = spark.createDataFrame(many, "stratum string, junk double, good boolean")
    assert [r["stratum"] for r in quality_rules.safe_cutoffs(measured).collect()] == ["a"]


@pytest.mark.parametrize("n_words, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_match_all_pairs(docs, rows, n_words, percent):
    got = collected(jaccard_join.jaccard_groups(docs, n_words, percent), "doc_id", "n_shingles", "component_id")
    assert got == brute_force.jaccard_groups(rows, n_words, percent)


def test_repeated_stretches_match_plain_version(docs, rows):
    cleaned = substring_dedup.removal_digests(substring_dedup.remove_repeated_stretches(docs))
    assert collected(cleaned, "*") == brute_force.cut_repeats(rows, 200)


def test_crowded_anchor_groups_give_the_same(docs, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP", 1)
    cleaned = substring_dedup.removal_digests(substring_dedup.remove_repeated_stretches(docs))
    assert collected(cleaned, "*") == brute_force.cut_repeats(rows, 200)


def test_line_dedup_matches_plain_version(docs, rows):
    got = dict(collected(line_dedup.dedup_lines(docs), "doc_id", "text"))
    null_id = rows[-1][0]
    assert got.pop(null_id) is None
    assert got == brute_force.dedup_lines(rows[:-1])


def test_decontamination_tolerates_replaced_words(spark):
    passage = [f"word{i}" for i in range(30)]
    changed = [w if i % 11 else "other" for i, w in enumerate(passage)]
    texts = [" ".join(["start", *passage]), "Then: " + ", ".join(changed).upper(), " ".join(passage[:6]), prose(300), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    assert collected(decontaminate.benchmark_overlaps(docs, items), "doc_id", "item_id") == [(0, 7), (1, 7)]
    in_blocks = decontaminate.benchmark_overlaps(docs, items, block_seeds=10)
    assert {r["doc_id"] for r in in_blocks.collect()} == {0, 1}
    assert collected(decontaminate.without_benchmark(docs, items), "doc_id") == [(2,), (3,), (4,), (5,)]


def test_a_large_benchmark_is_sent_block_by_block(spark):
    passages = [" ".join(f"word{i}" for i in range(start, start + 30)) for start in (0, 100)]
    docs = spark.createDataFrame([(1, "so " + passages[0]), (2, " ".join(passages))], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    in_blocks = decontaminate.benchmark_overlaps(docs, items, block_seeds=30)
    assert "Broadcast" not in in_blocks._jdf.queryExecution().executedPlan().toString()
    assert collected(in_blocks, "*") == collected(decontaminate.benchmark_overlaps(docs, items), "*")


def test_token_counts_match_library(docs, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = collected(token_counts.token_counts(docs, tokenizer("piece_bpe_32k.model")), "doc_id", "n_bytes", "n_tokens")
    assert got == [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows]


def test_piece_transducer_matches_library_and_decodes(docs, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    encoded = piece_transducer.encode_pieces(docs, tokenizer("piece_bpe_32k.model"))
    assert encoded.columns == [*docs.columns, "token_ids", "restored"]
    got = collected(encoded, "doc_id", "token_ids", "restored")
    assert got == [(i, library.encode(t or ""), True) for i, t in rows]


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"))
    expected, start = [], 0
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert collected(token_files.read_token_files(spark, path), "doc_id", "start", "n_tokens", "tokens") == expected


def test_classifier_learns_and_scores_blank_texts(spark):
    good = [prose(60) for _ in range(80)]
    bad = [" | ".join(t.upper().split()) for t in good]
    rows = [(i, t) for i, t in enumerate([*good, *bad])]
    labels = spark.createDataFrame([(i, int(i < 80)) for i, _ in rows], "doc_id long, quality int")
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in quality_crf.quality_scores(docs, labels).collect()}
    unseen = [i for i, _ in rows if scored[i]["held_out"]]
    assert len(unseen) > 20 and all(scored[i]["predicted"] == int(i < 80) for i in unseen)
    assert 0 <= scored[900]["score"] == scored[901]["score"] <= 1


def test_chats_read_back_exactly(spark):
    # Made-up turns, some posing as control strings.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "a\\b<\\|c", None, "", "<|im_sep|>", "<<||"]
    roles = ["user", "assistant", "assistant", None, "odd\nrole<|", "assistant"]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(None, None, "user", "x"), (2, 0, "user", "y"), (2, 0, "user", "y")]
    formatted = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r["conv_id"]: r for r in chat.read_chats(formatted).collect()}
    assert [(t["role"], t["text"]) for t in read[1]["turns"]] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert read[1]["loss_texts"] == ["a\\b<\\|c", "", "<<||"]
    assert len(read[2]["turns"]) == 2 and len(read[None]["turns"]) == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.jaccard_groups(none).count() == 0
    assert substring_dedup.remove_repeated_stretches(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert token_counts.token_counts(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert quality_rules.with_measures(none).count() == 0


def test_repeated_ids_and_rows(spark):
    text = prose(120)
    rows = [(1, text), (1, text), (1, prose(80)), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = collected(jaccard_join.jaccard_groups(docs), "doc_id", "component_id")
    assert groups.count((1, 1)) == 3 and (None, 1) in groups
    assert line_dedup.dedup_lines(docs).count() == 5
    removed = collected(substring_dedup.removal_digests(substring_dedup.remove_repeated_stretches(docs)), "n_bytes", "n_removed")
    assert removed.count((len(text.encode()),) * 2) == 3
