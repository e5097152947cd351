"""Align the tokens that two tokenizers make of the same texts.

Both encode a text with a space in front. Where a token of either ends at the same
byte, the text is cut: each group between two cuts holds the fewest tokens of both that
cover the same bytes. Tokens whose bytes overlap are linked, and the links of the whole
corpus are counted by pair of ids. They tell which token of one vocabulary best stands
for a token of the other, as for carrying over embeddings or teacher probabilities.

Common ends are found by a galloping search: each end of the shorter list looks for its
place in the longer one with doubling, then halving steps. The places also give, as
differences of ranks, which tokens overlap.

NULL and empty texts have no tokens. Neither have texts that one of the tokenizers does
not keep byte for byte, such as those with a literal U+2581. Repeated rows are aligned
and counted each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.llm.byte_bpe import BYTE_OF_CHAR, encode_words
from assetlens.llm.common import stored
from assetlens.llm.units import UnitStore, common_units, grouped_by_size, kept_by_worker

# Pairs of ids whose counts are sent to all executors; each takes about 30 bytes there.
MAX_BROADCAST_PAIRS = 4_000_000
# Known words of a worker; less than elsewhere, as two tokenizers are loaded.
STORE_BYTES = 96 << 20
# Lists of linked pairs repeat few values; a large dictionary keeps them small on disk.
WRITE_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20), "compression": "zstd"}


def gallop(ends: np.ndarray, within: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``ends`` the first place in ``within`` that is not smaller; both ascend.

    Search ``i`` begins at ``start[i]``, which must not lie behind the place sought.
    All searches advance together.
    """
    low, high = start - 1, start.copy()
    active, step = np.arange(len(ends)), 1
    while len(active):
        active = active[within[high[active]] < ends[active]]
        low[active] = high[active]
        high[active] = np.minimum(high[active] + step, len(within) - 1)
        step *= 2
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = within[middle] < ends[active]
        low[active[below]], high[active[~below]] = middle[below], middle[~below]
        active = active[high[active] - low[active] > 1]
    return high


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] of them), then the same for first[1], and so on."""
    before = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(first - before, count)


class Vocabulary:
    """Bytes of each token, and its number as text before each separator."""

    def __init__(self, pieces: list[bytes], inner: str, last: str):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces])
        self.printed = np.array([[f"{i}{inner}", f"{i}{last}"] for i in range(len(pieces))], "S12")


class Aligner:
    """Two loaded tokenizers and what they make of a unit of text."""

    def __init__(self, byte_bpe: str, piece_model: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_bpe)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        size = self.first.get_vocab_size()
        tokens = [self.first.id_to_token(i) or "" for i in range(size)]
        spelled = [bytes(map(BYTE_OF_CHAR.__getitem__, t)) if BYTE_OF_CHAR.keys() >= set(t) else t.encode() for t in tokens]
        self.a = Vocabulary(spelled, ",", "|")
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = Vocabulary(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            ",",
            ";",
        )

    def align(self, units: list[str]) -> list[tuple[bytes, bytes, bytes] | tuple]:
        """For each unit its numbers of tokens and groups, its links and its groups as text; () if it is not kept."""
        a_ids = [np.frombuffer(ids, "<i4") for ids in encode_words(self.first, units)]
        b_ids = self.second.encode(units, num_threads=1)
        whole = [f" {unit}".encode() for unit in units]
        kept = [
            i
            for i, text in enumerate(whole)
            if b"".join(map(self.a.pieces.__getitem__, a_ids[i])) == text == b"".join(map(self.b.pieces.__getitem__, b_ids[i]))
        ]
        results: list[tuple] = [()] * len(units)
        if not kept:
            return results
        a_count, b_count = np.array([len(a_ids[i]) for i in kept]), np.array([len(b_ids[i]) for i in kept])
        a = np.concatenate([a_ids[i] for i in kept]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids[i] for i in kept), np.int64, b_count.sum())
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count

        swap = len(a) > len(b)
        short, long = (b_ends, a_ends) if swap else (a_ends, b_ends)
        starts = np.repeat(a_first, b_count) if swap else np.repeat(b_first, a_count)
        place = gallop(short, long, starts)
        common = long[place] == short
        overlap_from = np.concatenate([[0], (place + common)[:-1]])
        overlaps = place - overlap_from + 1
        short_token, long_token = np.repeat(np.arange(len(short)), overlaps), _ranges(overlap_from, overlaps)
        a_token, b_token = (long_token, short_token) if swap else (short_token, long_token)
        links = (a[a_token] << 32 | b[b_token]).astype("<i8")
        link_ends = np.cumsum(np.add.reduceat(overlaps, b_first if swap else a_first)) * 8

        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        (b_last if swap else a_last)[common] = True
        (a_last if swap else b_last)[place[common]] = True
        a_groups, b_groups = np.diff(np.flatnonzero(a_last), prepend=-1), np.diff(np.flatnonzero(b_last), prepend=-1)
        groups = np.add.reduceat(a_last, a_first, dtype=np.int64)
        printed = np.empty(len(a) + len(b), "S12")
        group_start = np.cumsum(a_groups + b_groups) - a_groups - b_groups
        printed[_ranges(group_start, a_groups)] = self.a.printed[a, a_last.astype(int)]
        printed[_ranges(group_start + a_groups, b_groups)] = self.b.printed[b, b_last.astype(int)]
        text, text_ends = printed.tobytes(), np.cumsum(a_count + b_count) * 12

        data, numbers = links.tobytes(), np.column_stack([a_count, b_count, groups]).astype("<i8").tobytes()
        link_ends, text_ends = [0, *link_ends.tolist()], [0, *text_ends.tolist()]
        for k, i in enumerate(kept):
            results[i] = (
                numbers[24 * k : 24 * k + 24],
                data[link_ends[k] : link_ends[k + 1]],
                text[text_ends[k] : text_ends[k + 1]].replace(b"\0", b""),
            )
        return results


def _aligned(docs: DataFrame, byte_bpe: str, piece_model: str, id_col: str, text_col: str) -> DataFrame:
    """Numbers and digest of each text's groups, and its ``links`` as first id * 2^32 + second id."""

    def make_store() -> UnitStore:
        return UnitStore(Aligner(byte_bpe, piece_model).align, lambda found: 200 + sum(map(len, found)), STORE_BYTES)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_by_worker(("alignment", byte_bpe, piece_model), make_store)
        for batch in batches:
            at = 0
            for texts in grouped_by_size(batch.column(1)):
                numbers, links, digests = [], [], []
                for found in known.encoded([common_units(text) for text in texts]):
                    if found and all(found):
                        counted, linked, printed = map(b"".join, zip(*found))
                        numbers.append(np.frombuffer(counted, "<i8").reshape(-1, 3).sum(axis=0))
                        links.append(linked)
                        digests.append(hashlib.sha256(memoryview(printed)[:-1]).hexdigest())
                    else:
                        numbers.append(np.zeros(3, np.int64))
                        links.append(b"")
                        digests.append("")
                counts = np.array([len(x) // 8 for x in links])
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        *map(pa.array, np.array(numbers).T.copy()),
                        pa.array(counts),
                        pa.array(digests),
                        pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(links), "<i8"))),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )
                at += len(texts)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>"
    return texts.mapInArrow(align, f"doc_id {id_type}, {numbers}")


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, count, is_best): how often each pair of ids is linked, and whether its second id has no more frequent partner."""
    counts = links.select(F.explode("links").alias("pair")).groupBy("pair").count()
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("is_best", F.col("count") == highest)


def align_tokens(
    docs: DataFrame,
    byte_bpe: str,
    piece_model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each text.

    ``byte_bpe`` is a byte-level BPE file of the tokenizers library, ``piece_model`` a
    SentencePiece model. ``n_best`` counts the links whose pair is the most frequent one of
    its second id, ``count_sum`` adds up the corpus-wide counts over the links. The digest
    covers the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    found = _aligned(docs, byte_bpe, piece_model, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    texts = stored(found, "alignment", WRITE_OPTIONS)
    counts = stored(pair_counts(texts), "pair-counts")
    linked = texts.select("row", F.explode("links").alias("pair"))
    if counts.count() <= max_broadcast_pairs:
        counts, times = F.broadcast(counts), F.lit(1)
    else:
        linked, times = linked.groupBy("row", "pair").agg(F.count("*").alias("times")), F.col("times")
    sums = linked.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), times).otherwise(0)).alias("n_best"), F.sum(F.col("count") * times).alias("count_sum")
    )
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
