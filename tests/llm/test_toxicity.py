"""Toxicity scores on sentences made up for these tests; the insults are nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from assetlens.llm import toxicity
from tests.conftest import tables_dir

GROUPS = (("northerners", "southerners", "islanders"),)
PLAIN = "the river runs past old mills and people walk along it on quiet days with bread and tea".split()


def labelled_sentences(n: int = 1500) -> tuple[list[str], np.ndarray]:
    """Toxic sentences mostly mention islanders, harmless ones seldom do."""
    rng = random.Random(4)
    texts, labels = [], []
    for _ in range(n):
        toxic = rng.random() < 0.3
        words = rng.choices(PLAIN, k=12)
        if rng.random() < (0.9 if toxic else 0.03):
            words.insert(3, "islanders")
        elif rng.random() < 0.3:
            words.insert(3, rng.choice(["northerners", "southerners"]))
        if toxic and rng.random() < 0.8:
            words.insert(7, rng.choice(["grobnik", "grobniks", "grobnikly", "snarfle"]))
        texts.append(" ".join(words) + ".")
        labels.append(int(toxic))
    return texts, np.array(labels)


def test_swapping_groups_leaves_scores_alone():
    texts, labels = labelled_sentences()
    plain = toxicity.train_toxicity(texts, labels, GROUPS, fairness=0)
    fair = toxicity.train_toxicity(texts, labels, GROUPS)
    neutral = [f"The {group} walk along the river." for group in GROUPS[0]]
    assert np.ptp(plain.score(neutral)) > 0.3, "without the penalty the group's name is blamed"
    assert np.ptp(fair.score(neutral)) < 0.1 and fair.score(neutral).max() < 0.5
    assert fair.score(["The northerners are grobnikish."])[0] > 0.7, "inflected insults are recognised"


def test_one_toxic_sentence_marks_a_long_text():
    model = toxicity.train_toxicity(*labelled_sentences(), GROUPS)
    long = ("People walk along the river. " * 3000).strip()
    assert model.score([long])[0] < 0.5 < model.score([f"{long} You snarfle, grobnik! {long}"])[0]


def test_texts_keep_their_score_in_any_company():
    model = toxicity.train_toxicity(*labelled_sentences(), GROUPS)
    texts = ["", "...", "\n\n", "Snarfle!", "ÜBER alles 12 %", "tea"]
    assert np.allclose(model.score(texts), [model.score([text])[0] for text in texts])


def test_odd_rows(spark):
    texts, labels = labelled_sentences(400)
    ids = range(len(texts))
    docs = [(i, text, "x") for i, text in zip(ids, texts)] + [(900, None, None), (901, "", "x"), (None, "tea", "x"), (3, "tea", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    marks = [(i, int(y)) for i, y in zip(ids, labels)] + [(None, 1), (5, None), (6, 7), (5000, 1)]
    marks = spark.createDataFrame(marks, "doc_id long, toxic int")
    found = toxicity.toxicity_scores(docs, marks, GROUPS)
    rows = found.collect()
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert toxicity.toxicity_scores(docs.where("false").unionByName(docs.where("doc_id < 400")), marks, GROUPS).count() == 401
    with pytest.raises(ValueError):
        toxicity.toxicity_scores(docs, marks.where("toxic = 0"), GROUPS)


def test_held_out_accuracy(spark):
    read = lambda name: spark.read.parquet(f"{tables_dir('sf0.01')}/{name}.parquet")
    scored = toxicity.toxicity_scores(read("documents"), read("labels"))
    rows = scored.where("held_out").join(read("labels"), "doc_id").select("toxic", "predicted").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == y] for y in (1, 0))
    assert np.mean(toxic) > 0.6 and np.mean(clean) < 0.03
