"""The pipeline's stages on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(11)
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "sa", "ne") for b in ("ran", "dil", "mos", "pek", "tur", "val", "sin", "gor")]
SCHEMA = "doc_id long, text string, lang string, n_chars long, `row.id` long, Token_IDs string, n_removed_lines long"


def lines(n: int) -> str:
    return "\n".join(" ".join(RNG.choices(WORDS, k=12)) for _ in range(n))


def write_tables(spark, folder: str, texts: list[tuple]) -> str:
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), 7, "x", 3) for i, t in texts], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


BENCHMARK = " ".join(RNG.choices(WORDS, k=40))


@pytest.fixture
def encoded(spark, tmp_path):
    # Each on one line, so that line dedup leaves them to the search for near copies.
    copied, unnamed, near = (lines(n).replace("\n", " ") for n in (10, 10, 20))
    changed = near.replace(near.split()[100], "altered", 1)
    texts = [
        (5, copied), (5, copied), (9, copied), (None, copied),
        (None, unnamed), (None, unnamed),
        (20, near), (21, changed),
        (30, lines(5) + "\n" + BENCHMARK),
        (40, lines(8)), (41, lines(300)),
        (50, "too short"), (51, ""), (52, None), (52, None),
    ]
    return corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), texts)).collect()


def test_one_row_stays_of_each_group_of_copies(encoded):
    ids = sorted((r["doc_id"] for r in encoded), key=lambda i: (i is not None, i))
    assert ids == [None, 5, 20, 40, 41]


def test_last_stage_adds_token_ids(encoded):
    assert all(r["token_ids"] and r["restored"] and r["row.id"] == 7 for r in encoded)


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, str(tmp_path), [])).count() == 0


def test_documents_without_words_all_stay_among_near_copies(spark):
    docs = spark.createDataFrame([(1, ""), (1, ""), (2, " "), (3, None), (3, None), (4, "a b"), (4, "a b")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 1, 2, 3, 3, 4]
