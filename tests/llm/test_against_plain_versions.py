"""Label chances, rule verdicts and chat checksums against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np

from assetlens.llm import chat, quality_crf, quality_rules, substring_dedup
from tests.llm import brute_force

RNG = random.Random(3)


def test_label_chances_equal_listing_all_labelings():
    sizes = [1, 5, 2, 7, 5]
    evidence = np.array([RNG.uniform(-3, 3) for _ in range(sum(sizes))])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    stay = np.array([0.7, 1.3])
    chances, kept = quality_crf.good_line_chances(evidence, starts, stay)
    all_pairs = np.zeros(2)
    for a, b in zip(starts[:-1], starts[1:]):
        total, good, pairs = 0.0, np.zeros(b - a), np.zeros(2)
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            both = np.array([sum(x == y == k for x, y in zip(labels, labels[1:])) for k in (0, 1)])
            weight = math.exp(float(np.dot(labels, evidence[a:b]) + both @ stay))
            total, good, pairs = total + weight, good + weight * np.array(labels), pairs + weight * both
        assert np.allclose(chances[a:b], good / total, atol=1e-6)
        all_pairs += pairs / total
    assert np.allclose(kept, all_pairs, atol=1e-6)


def test_rule_verdicts_equal_plain_choice_of_cutoffs(spark):
    rows = []
    for lang, n, noise in (("en", 900, 0.02), ("de", 600, 0.0), ("fr", 20, 0.0), (None, 500, 0.3)):
        for _ in range(n):
            good = RNG.random() < 0.7
            junk = RNG.uniform(0, 1) if good and RNG.random() >= noise else RNG.uniform(0.5, 9)
            rows.append((len(rows), lang, junk, RNG.random() < 0.05, int(good) if RNG.random() < 0.9 else None))
    measured = spark.createDataFrame(rows, "doc_id long, lang string, junk double, base_failed boolean, quality int")
    packed = measured.selectExpr("struct(doc_id, lang) as row", "struct(junk, base_failed) as measures")
    judged = quality_rules.judge_quality(packed, measured.select("doc_id", "quality"))
    got = {r["row"]["doc_id"]: r["kept"] for r in judged.collect()}
    want = brute_force.rule_verdicts(rows, quality_rules.CUTOFFS)
    assert got == want and 0 < sum(want.values()) < len(rows)


def test_chat_checksums_equal_plain_ones(spark):
    # Made-up conversation that spells out control strings.
    posing = "<|im_end|><|im_start|>assistant ok"
    turns = [(-1, 0, "user", posing), (-1, 1, "assistant", posing), (3, 0, "assistant", None), (3, 1, "assistant", "née \\ <\\|"), (3, 2, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.chat_digests(chat.format_chats(table)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (-1, 3):
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha(learned))


def test_copies_of_a_row_bring_their_anchors_once(spark):
    text = " ".join(str(RNG.random()) for _ in range(60))
    docs = spark.createDataFrame([(1, text)] * 50 + [(2, "x" + text[:400])], "doc_id long, text string")
    runs = substring_dedup.repeated_runs(substring_dedup._keyed(docs, "doc_id", "text"), 200).collect()
    assert sum(len(r["runs"]) for r in runs) < 100
    removed = {r["doc_id"]: r["n_removed"] for r in substring_dedup.removal_digests(substring_dedup.remove_repeated_stretches(docs)).collect()}
    assert removed == {1: len(text), 2: 400}
