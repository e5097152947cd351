"""Link documents whose word shingles overlap, and find the groups that links connect.

Shingles are hashed into groups and a document becomes a point: how many of its
shingles fall into each group. Two points share at most the sum of the smaller of
their coordinates, which bounds the overlap of the documents without looking at them.

Points are indexed in two levels of boxes. The outer boxes are those where one given
shingle is present; a document need only be looked for in the boxes of its first few
shingles, because two documents that share none of these cannot overlap enough.
Frequent shingles come last in that order, so boxes stay small. Inside a box, points
of similar size are packed together under their largest coordinates, and pairs of
packs whose bound is too low are skipped whole. What survives is verified on the
complete shingle sets.

Documents with equal sets are one point throughout. Points that may be linked are
brought together once per connected group rather than once per pair, so a large group
of near copies yields as many rows as it has members, not as many as it has pairs.
Boxes and groups beyond ``MAX_MEMBERS`` are compared block against block in separate tasks.

NULL and blank texts have no shingles and link with nothing. Rows that repeat an id or
a text keep their row each. NULL ids are ignored when a group takes its smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.llm.common import stored, text_key, text_of
from assetlens.llm.components import connected_components
from assetlens.llm.shingles import shingle_sets
from assetlens.llm.units import grouped_by_size

MAX_MEMBERS = 1024
PACK = 32
# Frequent shingles are learned from about this many documents; they only order the search.
SAMPLE_DOCS = 20_000


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The document's point: shingles per group, with about eight in each of a power of two groups."""
    groups = 1 << max(4, int(len(shingles) // 8).bit_length())
    return np.bincount((shingles >> np.uint64(20)) & np.uint64(groups - 1), minlength=groups).astype(np.uint16)


def possible_links(points: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of pairs whose bound on the overlap reaches ``percent`` of the union.

    Sets that overlap by half or more differ at most by a factor of two in size, and so in
    their number of groups; the finer point of such a pair is folded to the coarser one's groups.
    """
    near = np.zeros((len(sizes), len(sizes)), bool)
    n_groups = np.array([len(p) for p in points])
    for groups in np.unique(n_groups):
        own = np.flatnonzero((n_groups == groups) | (n_groups == 2 * groups))
        folded = np.stack([points[i].reshape(-1, groups).sum(axis=0, dtype=np.int64) for i in own])
        coarse = n_groups[own] == groups
        near[np.ix_(own, own)] |= _bounded(folded, sizes[own], percent) & (coarse[:, None] | coarse)
    return near


def _bounded(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    order = np.argsort(sizes, kind="stable")
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(sizes), PACK)
    corner = np.maximum.reduceat(points, starts)
    smallest = sizes[starts]
    near = np.zeros((len(sizes), len(sizes)), bool)
    for i, at in enumerate(starts):
        # overlap >= p * union means (100 + p) * overlap >= p * (sum of sizes)
        bound = np.minimum(corner[i], corner[i:]).sum(axis=1)
        packs = np.flatnonzero((100 + percent) * bound >= percent * (smallest[i] + smallest[i:])) + i
        if not len(packs):
            continue
        columns = np.concatenate([np.arange(starts[p], min(starts[p] + PACK, len(sizes))) for p in packs])
        for row in range(at, min(at + PACK, len(sizes))):
            overlap = np.minimum(points[row], points[columns]).sum(axis=1)
            near[row, columns] = (100 + percent) * overlap >= percent * (sizes[row] + sizes[columns])
    near |= near.T
    back = np.argsort(order)
    return near[np.ix_(back, back)]


def true_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of pairs whose shingle sets overlap by at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(sets)), sizes)
    kept = count[code] > 1
    bits = np.zeros((len(sets), -(-int((count > 1).sum()) // 64) * 8), np.uint8)
    column = shared[code[kept]]
    np.bitwise_or.at(bits, (row[kept], column >> 3), (1 << (column & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    near = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets)):
        overlap = np.bitwise_count(bits[i] & bits).sum(axis=1, dtype=np.int64)
        near[i] = (100 + percent) * overlap >= percent * (sizes[i] + sizes)
    return near


def spanning_links(near: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each connected part of the matrix, links from its first member to the others."""
    left = np.ones(len(nodes), bool)
    for start in range(len(nodes)):
        if not left[start]:
            continue
        left[start] = False
        edge = np.array([start])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & left)
            left[edge] = False
            yield from ((int(nodes[start]), int(x)) for x in nodes[edge])


def _per_group(compare: Callable[[pa.Table], Iterator[tuple[int, int]]]):
    """Apply ``compare`` to each run of equal (grp, block) in sorted rows; groups may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            begin = _group_starts(rows)
            yield _links(compare, rows, begin)
            waiting = rows.slice(int(begin[-1])) if len(begin) else None
        if waiting is not None:
            yield _links(compare, waiting, np.append(_group_starts(waiting), waiting.num_rows))

    return run


def _group_starts(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows["grp"].to_numpy(), rows["block"].to_numpy()])
    new = np.ones(rows.num_rows, bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(new)


def _links(compare, rows: pa.Table, begin: np.ndarray) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    found = [link for a, b in zip(begin[:-1], begin[1:]) if b - a > 1 for link in compare(rows.slice(a, b - a))]
    a, b = zip(*found) if found else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _in_blocks(rows: DataFrame, members: str) -> DataFrame:
    """Give each row its block, or one row for every pair of blocks if its group is too large for one."""
    blocks = F.ceil(F.col(members) / MAX_MEMBERS).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        rows.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .drop("blocks", "own", "other", members)
    )


def _compare_in_tasks(rows: DataFrame, compare) -> DataFrame:
    dealt = rows.repartition("grp", "block").sortWithinPartitions("grp", "block")
    return dealt.mapInArrow(_per_group(compare), "a long, b long")


def frequent_shingles(docs: DataFrame, n_words: int, n_docs: int, text_col: str = "text") -> np.ndarray:
    """Sorted shingles that several documents of a random sample share."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in grouped_by_size(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(texts, n_words)[0].view(np.int64))], ["shingle"])

    sample = docs.select(text_of(text_col).alias("text")).sample(min(1.0, SAMPLE_DOCS / max(1, n_docs)), seed=7)
    common = sample.mapInArrow(find, "shingle long").groupBy("shingle").count().where("count >= 4")
    top = common.orderBy(F.desc("count"), "shingle").limit(200_000).toPandas()["shingle"]
    return np.sort(top.to_numpy(np.int64).view(np.uint64))


def jaccard_groups(
    docs: DataFrame, n_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, leads) for every row.

    Two documents link when their sets of ``n_words``-word shingles have at least
    ``percent`` per cent of their union in common; ``component_id`` is the smallest id
    that links reach. ``leads`` marks the document that stands for its group: the one with
    the smallest id, a NULL id only where there is no other. Verbatim copies of it lead too.
    """
    frequent = frequent_shingles(docs, n_words, docs.count(), text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in grouped_by_size(batch.column(2)):
                values, begins = shingle_sets(texts, n_words)
                usual = np.isin(values, frequent)
                mixed = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                rows: list[list] = [[], [], [], [], []]
                for a, b in zip(begins[:-1], begins[1:]):
                    own, n = values[a:b], int(b - a)
                    search = n - -(-percent * n // 100) + 1 if n else 0
                    first = np.concatenate([own[~usual[a:b]][:search], own[usual[a:b]]])[:search]
                    sums = (int(own.sum(dtype=np.uint64)), int(mixed[a:b].sum(dtype=np.uint64)))
                    for column, value in zip(rows, (n, *sums, first.view(np.int64), group_counts(own).tobytes() if n else b"")):
                        column.append(value)
                n_column, sum1, sum2, first, points = rows
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i).slice(at, len(texts)) for i in (0, 1)],
                        pa.array(n_column, pa.int64()),
                        pa.array(np.array(sum1, np.uint64).view(np.int64)),
                        pa.array(np.array(sum2, np.uint64).view(np.int64)),
                        pa.array(first, pa.list_(pa.int64())),
                        pa.array(points, pa.binary()),
                    ],
                    ["doc_id", "text_key", "n", "sum1", "sum2", "boxes", "point"],
                )
                at += len(texts)

    texts = docs.select(F.col(id_col).alias("doc_id"), text_key(text_of(text_col)).alias("text_key"), text_of(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = stored(
        texts.mapInArrow(
            describe, f"doc_id {id_type}, text_key long, n long, sum1 long, sum2 long, boxes array<long>, point binary"
        ),
        "described",
    )
    same_set = ["n", "sum1", "sum2"]
    classes = stored(
        described.where("n > 0")
        .groupBy(*same_set)
        .agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("shown_by"),
            F.first("boxes").alias("boxes"),
            F.first("point").alias("point"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )

    # Boxes with the same members are one box: xor of member hashes tells them apart.
    inside = classes.select("node", F.explode("boxes").alias("box"))
    in_box = Window.partitionBy("box")
    members = inside.withColumn("members", F.count("*").over(in_box)).where("members > 1")
    shared = members.withColumn("grp", F.expr("bit_xor(xxhash64(node))").over(in_box)).select("grp", "members", "node").distinct()
    points = _in_blocks(shared, "members").join(classes.select("node", "n", "point"), "node")

    def by_points(rows: pa.Table) -> Iterator[tuple[int, int]]:
        found = [np.frombuffer(p, np.uint16) for p in rows["point"].to_pylist()]
        return spanning_links(possible_links(found, rows["n"].to_numpy(), percent), rows["node"].to_numpy())

    candidates = stored(connected_components(_compare_in_tasks(points, by_points)), "candidates")

    def by_sets(rows: pa.Table) -> Iterator[tuple[int, int]]:
        values, begins = shingle_sets(rows["text"].to_pylist(), n_words)
        sets = [values[a:b] for a, b in zip(begins[:-1], begins[1:])]
        return spanning_links(true_links(sets, percent), rows["node"].to_numpy())

    sizes = candidates.groupBy("root").agg(F.count("*").alias("members"))
    to_verify = candidates.join(sizes, "root").join(classes.select("node", "shown_by"), "node").select(
        "node", F.col("root").alias("grp"), "members", F.col("shown_by.doc_id").alias("id"), F.col("shown_by.text_key").alias("key")
    )
    with_text = to_verify.join(texts, to_verify["id"].eqNullSafe(texts["doc_id"]) & (to_verify["key"] == texts["text_key"]))
    verified = connected_components(
        _compare_in_tasks(_in_blocks(with_text.select("node", "grp", "members", "text"), "members"), by_sets)
    )

    grouped = classes.select(*same_set, "node", "smallest", "shown_by").join(verified, "node", "left")
    smallest = (
        grouped.where("root is not null")
        .groupBy("root")
        .agg(F.min("smallest").alias("component"), F.min("shown_by").alias("leader"))
    )
    named = grouped.join(smallest, "root", "left").select(
        *same_set, F.coalesce("component", "smallest").alias("component_id"), F.coalesce("leader", "shown_by").alias("leader")
    )
    leads = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("text_key") == F.col("leader.text_key"))
    return described.select("doc_id", "text_key", *same_set).join(named, same_set, "left").select(
        "doc_id",
        "text_key",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("leader").isNull() | leads).alias("leads"),
    )
