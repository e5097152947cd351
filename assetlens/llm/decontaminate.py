"""Find documents that contain benchmark passages, tolerating replaced words.

Seeds are spaced: a mask over nine consecutive tokens says which of them count,
so a replaced word under a gap does not break the seed. Benchmark and corpus
seeds meet in a join on their hashes; around every hit the benchmark tokens are
laid over the document and the equal ones counted.

Texts are compared by lower-cased letters and digits only. Benchmark items with
fewer than nine tokens are too short to tell from chance and match nothing.
NULL and empty texts match nothing. Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import stored, text_key, text_of

# 1: the token must be equal; 0: it is ignored.
MASKS = ("110110111", "111011011")
SPAN = 9
# Seeds sent to every executor at once; a larger benchmark is searched in blocks of this size.
BLOCK_SEEDS = 300_000


def tokens(text: Column) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds(array: str, at: str) -> Column:
    """One hash for each mask, of the tokens it selects from ``at`` on."""
    hashes = []
    for number, mask in enumerate(MASKS):
        picked = ", ".join(f"get({array}, {at} + {i})" for i, bit in enumerate(mask) if bit == "1")
        hashes.append(f"xxhash64({number}, {picked})")
    return F.expr(f"array({', '.join(hashes)})")


def _starts(array: str) -> Column:
    return F.explode_outer(F.expr(f"if(size({array}) >= {SPAN}, sequence(0, size({array}) - {SPAN}), null)"))


def benchmark_seeds(benchmark: DataFrame, window: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(seed, item_id, shift, expected): the item's tokens around each seed and where they start from it."""
    items = benchmark.select(F.col(item_col).alias("item_id"), tokens(text_of(text_col)).alias("item"))
    placed = items.select("item_id", "item", _starts("item").alias("at")).where("at is not null")
    start = F.expr(f"greatest(0, least(at + {SPAN // 2} - {window // 2}, size(item) - {window}))")
    return placed.withColumn("start", start).select(
        F.explode(_seeds("item", "at")).alias("seed"),
        "item_id",
        F.expr("start - at").alias("shift"),
        F.expr(f"slice(item, start + 1, {window})").alias("expected"),
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 16,
    min_equal: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """One row per document text and benchmark item that it contains.

    A hit counts when at least ``min_equal`` of the ``window`` item tokens around
    it stand in the document at the same distances. Columns: doc_id, text_key,
    item_id, first_token (where the earliest hit starts), n_hits, equal_share.
    """
    seeds = benchmark_seeds(benchmark, window)
    blocks = max(1, -(-seeds.count() // block_seeds))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        text_key(text_of(text_col)).alias("text_key"),
        tokens(text_of(text_col)).alias("words"),
    )
    placed = texts.select("*", _starts("words").alias("at")).select("*", F.explode_outer(_seeds("words", "at")).alias("seed"))
    equal = "size(filter(sequence(0, size(expected) - 1), k -> get(words, at + shift + k) = get(expected, k)))"

    # The test on the share follows the grouping. Before it, Spark would move the test into the
    # join, which then could not be compiled together with the explode that feeds it.
    good = F.col("share") >= min_equal
    item = ("doc_id", "text_key", "item_id")

    def search(part: DataFrame) -> DataFrame:
        return (
            placed.where("at is not null")
            .join(F.broadcast(part), "seed")
            .select(*item, "at", F.expr(f"{equal} / size(expected)").alias("share"))
            .groupBy(*item)
            .agg(F.min(F.when(good, F.col("at"))).alias("first_token"), F.count_if(good).alias("n_hits"), F.max("share").alias("equal_share"))
            .where("n_hits > 0")
        )

    if blocks == 1:
        return search(seeds)
    # Each block's finds are stored before the next one is sent, so executors need room for one block only.
    block_of = F.pmod(F.col("seed"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [stored(search(seeds.where(block_of == b)), "benchmark-hits") for b in range(blocks)])
    return found.groupBy(*item).agg(
        F.min("first_token").alias("first_token"), F.sum("n_hits").alias("n_hits"), F.max("equal_share").alias("equal_share")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, less those that contain a benchmark passage."""
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, text_col=text_col).select("doc_id", "text_key").distinct()
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        text_key(text_of(text_col)).alias("key"),
    )
    kept = packed.join(found, packed["id"].eqNullSafe(found["doc_id"]) & (packed["key"] == found["text_key"]), "left_anti")
    return kept.select("row.*")
