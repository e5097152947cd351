"""Mine hard negatives: rows that score close to an anchor's positives but carry another label.

Scores are inner products of vectors whose components are rounded down to whole
numbers, so they are exact and equal on every machine. Anchors and candidates are
dealt out as a grid of tasks: a task holds one group of anchors and streams one group
of candidates past it.

Within a task a spanning tree joins each anchor to a near one. A candidate's score at an
anchor differs from its score at the anchor's parent by at most the length of the edge
times the candidate's length. Only candidates whose bounds reach into the wanted
window are scored again. The root is the origin, where every score is zero.

Rows with a NULL id or label, a NULL vector, or a NULL or non-finite component take no
part. Shorter vectors count as filled up with zeros. Of rows that share an id the
smallest label and vector counts. Equal scores go to the smaller id. Without anchors,
positives or negatives there is no result row.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.llm.common import stored

ANCHORS_PER_TASK = 1 << 16
ANCHORS_PER_TREE = 512
MIN_ROWS_PER_TASK = 2048
ROWS_AT_ONCE = 2048


def spanning_tree(vectors: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order from the root outwards, parent (-1: the origin) and edge length of each vector."""
    squares = (vectors * vectors).sum(axis=1)
    edge, parent = np.sqrt(squares), np.full(len(vectors), -1)
    outside, order = np.ones(len(vectors), bool), []
    for _ in range(len(vectors)):
        nearest = int(np.argmin(np.where(outside, edge, np.inf)))
        order.append(nearest)
        outside[nearest] = False
        apart = np.sqrt(np.maximum(squares + squares[nearest] - 2 * (vectors @ vectors[nearest]), 0))
        closer = outside & (apart < edge)
        edge[closer], parent[closer] = apart[closer], nearest
    return order, parent, edge


class AnchorTree:
    """Anchors joined by a spanning tree, with the best partners found so far in each of their windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray, keep: int):
        self.ids, self.labels, self.vectors, self.keep = ids, labels, vectors, keep
        order, self.parent, self.edge = spanning_tree(vectors)
        self.top = np.flatnonzero(self.parent < 0)
        self.inner = [i for i in order if self.parent[i] >= 0]
        self.n_windows = windows.shape[1]
        self.low, self.high = windows[:, :, 0].ravel(), windows[:, :, 1].ravel()
        # A later candidate must beat this score: it has the larger id.
        self.beat = self.low - 1
        self.found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))

    def _scores(self, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Scores (anchor by row); minus infinity where the bounds rule the window out."""
        shared = min(rows.shape[1], self.vectors.shape[1])
        own, theirs = self.vectors[:, :shared], rows[:, :shared]
        scores = np.full((len(own), len(rows)), -np.inf, rows.dtype)
        scores[self.top] = own[self.top] @ theirs.T
        if self.inner:
            lengths = np.sqrt((rows * rows).sum(axis=1))
            lower, upper = scores.copy(), scores.copy()
            for i in self.inner:
                reach = self.edge[i] * lengths + 1  # one more for rounding
                lower[i], upper[i] = lower[self.parent[i]] - reach, upper[self.parent[i]] + reach
                near = np.flatnonzero((upper[i] >= least[i]) & (lower[i] <= most[i]))
                scores[i, near] = lower[i, near] = upper[i, near] = theirs[near] @ own[i]
        return scores

    def see(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same_label: bool) -> None:
        """Take in candidates; their ids must ascend from call to call."""
        shape = (len(self.ids), self.n_windows)
        least, most = self.beat.reshape(shape).min(axis=1), self.high.reshape(shape).max(axis=1)
        least, most = least.astype(rows.dtype), most.astype(rows.dtype)
        self.vectors = self.vectors.astype(rows.dtype, copy=False)
        scores = self._scores(rows, least, most)
        wanted = (scores > least[:, None]) & (scores <= most[:, None])
        wanted &= (self.labels[:, None] == labels) == same_label
        anchor, row = np.nonzero(wanted)
        other = self.ids[anchor] != ids[row]
        anchor, row = anchor[other], row[other]
        score = scores[anchor, row].astype(np.float64)
        slots, found_scores, found_ids = [self.found[0]], [self.found[1]], [self.found[2]]
        for window in range(self.n_windows):
            slot = anchor * self.n_windows + window
            fits = (score > self.beat[slot]) & (score <= self.high[slot])
            slots.append(slot[fits])
            found_scores.append(score[fits])
            found_ids.append(ids[row[fits]])
        slot, score, ids = map(np.concatenate, (slots, found_scores, found_ids))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = place < self.keep
        self.found = slot[best], score[best], ids[best]
        last = place == self.keep - 1
        self.beat[slot[last]] = score[last]


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _exact_type(first: np.ndarray, second: np.ndarray) -> type:
    """The smallest float type in which all inner products of the two sets are exact."""
    limit = np.prod([np.sqrt((v * v).sum(axis=1).max(initial=0)) for v in (first, second)])
    if limit >= 2**53:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")
    return np.float32 if limit < 2**24 else np.float64


def _planted(anchors: pa.Table, keep: int) -> list[AnchorTree]:
    """Trees of at most ``ANCHORS_PER_TREE`` anchors; those nearest to the same guide stand together."""
    ids, labels = (anchors.column(name).to_numpy() for name in ("id", "label"))
    vectors = _matrix(anchors.column("vector").combine_chunks())
    windows = anchors.column("windows").combine_chunks().flatten().flatten().to_numpy().reshape(len(ids), -1, 2)
    guides = vectors[:: len(ids) // 64 + 1]
    order = np.argsort(np.argmax(vectors @ guides.T, axis=1), kind="stable")
    parts = np.array_split(order, ceil(len(order) / ANCHORS_PER_TREE))
    return [AnchorTree(ids[part], labels[part], vectors[part], windows[part].astype(np.float64), keep) for part in parts]


def best_in_windows(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """(anchor_id, slot, partner_id, score): each task's ``keep`` best partners in each window of each anchor.

    ``rows`` has id, label and vector, ``anchors`` also ``windows``: a list of lowest and
    highest allowed scores, equally many for all anchors.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        trees: list[AnchorTree] = []
        at_once = ROWS_AT_ONCE // 8  # few at first, as nothing is to beat yet
        for batch in batches:
            n_held = batch.column("held").true_count
            if n_held:
                held.append(batch.slice(0, n_held))
                batch = batch.slice(n_held)
            if not held or not len(batch):
                continue
            trees = trees or _planted(pa.Table.from_batches(held), keep)
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors, start = _matrix(batch.column("vector")), 0
            vectors = vectors.astype(max((_exact_type(tree.vectors, vectors) for tree in trees), key=lambda t: t().itemsize))
            while start < len(ids):
                part = slice(start, start + at_once)
                for tree in trees:
                    tree.see(ids[part], labels[part], vectors[part], same_label)
                start, at_once = start + at_once, ROWS_AT_ONCE
        for tree in trees:
            slot, score, partner = tree.found
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tree.ids[slot // tree.n_windows]),
                    pa.array((slot % tree.n_windows).astype(np.int32)),
                    pa.array(partner),
                    pa.array(score.astype(np.int64)),
                ],
                ["anchor_id", "slot", "partner_id", "score"],
            )

    n_rows, n_anchors = rows.count(), anchors.count()
    anchor_groups = max(1, ceil(n_anchors / ANCHORS_PER_TASK))
    row_groups = max(1, ceil(n_rows / max(MIN_ROWS_PER_TASK, 4 * ceil(n_anchors / anchor_groups))))
    group = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = anchors.select("id", "label", "vector", "windows", group(anchor_groups).alias("a"), each(row_groups).alias("r"))
    streamed = rows.select(
        "id", "label", "vector", F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"),
        group(row_groups).alias("r"), each(anchor_groups).alias("a"),
    )
    cells = held.withColumn("held", F.lit(True)).unionByName(streamed.withColumn("held", F.lit(False)))
    dealt = cells.repartitionById(anchor_groups * row_groups, (F.col("a") * row_groups + F.col("r")).cast("int"))
    sorted_cells = dealt.sortWithinPartitions(F.desc("held"), "id").select("held", "id", "label", "vector", "windows")
    return sorted_cells.mapInArrow(search, "anchor_id long, slot int, partner_id long, score long")


def _best(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best partners of each anchor and slot over all tasks, with their place from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Positives are an anchor's best rows of the same label. For each, the best rows of other
    labels count that score between ``low_percent`` and ``high_percent`` of it.
    ``is_anchor`` is a condition on the columns of ``rows``; ids and labels are whole numbers.
    """
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
    parts = F.struct(
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    single = usable.select(F.col(id_col).cast("long").alias("id"), parts.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    clean = stored(single.select("id", "row.*"), "vectors")
    anchors = clean.where("is_anchor").drop("is_anchor")

    everything = F.array(F.array(F.lit(-(2**53)), F.lit(2**53)))
    found = best_in_windows(anchors.withColumn("windows", everything), clean, n_positives, same_label=True)
    positives = stored(_best(found, n_positives), "positives")

    # Scores below zero leave no room between the two percentages.
    window = F.array(
        F.expr(f"({low_percent} * score + 99) div 100"), F.expr(f"({high_percent} * score) div 100")
    )
    nothing = F.array(F.lit(1).cast("long"), F.lit(0).cast("long"))
    by_place = F.map_from_entries(F.collect_list(F.struct("place", window)))
    windows = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(by_place.alias("by_place")).select(
        "id", F.array(*[F.coalesce(F.col("by_place")[i], nothing) for i in range(1, n_positives + 1)]).alias("windows")
    )
    found = best_in_windows(anchors.join(windows, "id"), clean, n_negatives, same_label=False)
    negatives = _best(found, n_negatives).select(
        "anchor_id", (F.col("slot") + 1).alias("positive_place"), F.col("place").alias("rank"),
        F.col("partner_id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    known = positives.select(
        "anchor_id", F.col("place").alias("positive_place"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(known, ["anchor_id", "positive_place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
