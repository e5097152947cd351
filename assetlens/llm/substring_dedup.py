"""Remove every byte covered by a stretch of ``length`` bytes that occurs elsewhere too.

Comparing all suffixes of a corpus would sort one record per byte. Here one anchor
per few dozen bytes stands for the stretches around it (see ``byte_anchors``):

1. Texts that occur more than once are found by checksum; all their bytes are
   repeated, and one copy stands for them in the next steps.
2. Anchors meet by the hash of their gram. Where two anchors agree on all bytes they
   cover, everything they represent is repeated. Those whose surroundings differ, at
   the ends of a repeated passage, are looked at byte by byte.
3. The repeated stretches return to their documents, merge, and are cut out.

Stretches never cross documents and are judged on the input, not on what is left.
Texts count as UTF-8; NULL is empty. Texts shorter than ``length`` stay whole. Rows that
repeat a document id with another text are documents of their own; verbatim copies of a
row are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.llm.byte_anchors import anchors, stretch_hashes
from assetlens.llm.common import text_of
from assetlens.llm.units import grouped_by_size

# Larger groups of anchors are spread over tasks by stretch instead of compared in one.
MAX_GROUP = 20_000


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, text, copied, stands, rows): whether the text occurs again, whether this document stands for
    its copies, and how many rows the document has."""
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    # The fields may be NULL in the type, as in rows that come back from Python; else joins with
    # those would cast the key and shuffle the texts once more.
    key_type = f"struct<doc_id: {texts.schema['doc_id'].dataType.simpleString()}, check: bigint>"
    marked = texts.select(F.struct("doc_id", F.xxhash64("text").alias("check")).cast(key_type).alias("key"), "text")
    copies = (
        texts.select("doc_id", F.xxhash64("text").alias("check"), F.xxhash64(F.lit(1), "text").alias("h"), F.octet_length("text").alias("n"))
        .groupBy("check", "h", "n")
        .agg(F.count("*").alias("rows"), F.min(F.struct("doc_id")).alias("first"))
        .where("rows > 1")
    )
    members = texts.select("doc_id", F.xxhash64("text").alias("check"), F.xxhash64(F.lit(1), "text").alias("h"), F.octet_length("text").alias("n"))
    flags = (
        members.groupBy(*members.columns)
        .agg(F.count("*").alias("own_rows"))
        .join(copies, ["check", "h", "n"])
        .select(F.struct("doc_id", "check").cast(key_type).alias("key"), (F.struct("doc_id").eqNullSafe(F.col("first"))).alias("stands"), "own_rows")
    )
    return marked.join(flags, "key", "left").select(
        "key",
        "text",
        F.col("stands").isNotNull().alias("copied"),
        F.coalesce("stands", F.lit(True)).alias("stands"),
        F.coalesce("own_rows", F.lit(1)).alias("rows"),
    )


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in grouped_by_size(batch.column(1)):
                found = anchors([t.encode() for t in texts], length)
                keys = batch.column(0).slice(at, len(texts)).take(pa.array(found["text"]))
                numbers = [pa.array(found[c], t) for c, t in _ANCHOR_TYPES.items()]
                yield pa.RecordBatch.from_arrays([keys, *numbers], ["key", *_ANCHOR_TYPES])
                at += len(texts)

    return find


_ANCHOR_TYPES = {"gram": pa.int64(), "cover": pa.int64(), "first": pa.int32(), "n_starts": pa.int16(), "shift": pa.int16()}


def _lay_out(length: int):
    """From texts and their anchors: settled runs of starts, and what is to be compared further."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, lists = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            columns: list[list] = [[], [], [], [], []]
            for row, found in enumerate(lists):
                data = texts[row].as_py().encode()
                for a in found:
                    first, last = a["first"], a["first"] + a["n_starts"] - 1
                    if a["settled"]:
                        _add(columns, row, first, first, last, None)
                    if a["open"] and not a["crowded"]:
                        _add(columns, row, a["gram"], first, last, data[first : last + length])
                    elif a["open"]:
                        starts = np.arange(first, last + 1)
                        part = data[first : last + length]
                        for start, found_hash in zip(starts, stretch_hashes([part], starts * 0, starts - first, length)):
                            _add(columns, row, int(found_hash), int(start), int(start), b"")
                if len(columns[0]) > 20_000:
                    yield _rows(keys, columns)
                    columns = [[], [], [], [], []]
            yield _rows(keys, columns)

    return lay_out


def _add(columns: list[list], *values) -> None:
    for column, value in zip(columns, values):
        column.append(value)


def _rows(keys: pa.Array, columns: list[list]) -> pa.RecordBatch:
    row, group, first, last, around = columns
    return pa.RecordBatch.from_arrays(
        [
            keys.take(pa.array(row, pa.int32())),
            pa.array(group, pa.int64()),
            pa.array(first, pa.int32()),
            pa.array(last, pa.int32()),
            pa.array(around, pa.binary()),
        ],
        ["key", "grp", "first", "last", "around"],
    )


def _compare(length: int):
    """Runs of repeated starts. Rows come sorted by group; a group is taken when it is complete.

    Rows without surroundings are settled. Rows with empty ones come from crowded groups: a
    group is then one stretch, repeated if it has two rows, so at most one row waits.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column(4)))
            yield settled.select(["key", "first", "last"])
            rows = pa.Table.from_batches([batch.filter(pc.is_valid(batch.column(4)))])
            if waiting is not None:
                rows = pa.concat_tables([waiting, rows])
            if not rows.num_rows:
                continue
            group = rows["grp"].to_numpy()
            begin = int(np.searchsorted(group, group[-1], "left"))
            yield from _repeated(rows.slice(0, begin), length)
            waiting = rows.slice(begin)
            if waiting.num_rows > 2 and waiting["around"][0].as_py() == b"":
                yield from _repeated(waiting, length)
                waiting = waiting.slice(0, 2)
        if waiting is not None:
            yield from _repeated(waiting, length)

    return compare


def _repeated(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    if rows.num_rows < 2:
        return
    first, last = rows["first"].to_numpy(), rows["last"].to_numpy()
    group = rows["grp"].to_numpy()
    row = np.repeat(np.arange(len(first)), last - first + 1)
    start = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
    around = rows["around"].to_pylist()
    crowded = np.array([not x for x in around])[row]
    content = np.zeros(len(row), np.int64)
    if not crowded.all():
        content[~crowded] = stretch_hashes(around, row[~crowded], start[~crowded], length)
    frame = pd.DataFrame({"group": group[row], "crowded": crowded, "content": content})
    again = np.flatnonzero(frame.duplicated(keep=False).to_numpy())
    if not len(again):
        return
    # Neighbouring starts of one row make one run.
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) > 1) | (np.diff(row[again]) > 0)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(again)) - 1
    table = pa.table(
        {
            "key": rows["key"].take(pa.array(row[again[head]])),
            "first": pa.array(first[row[again[head]]] + start[again[head]], pa.int32()),
            "last": pa.array(first[row[again[head]]] + start[again[tail]], pa.int32()),
        }
    )
    yield from table.combine_chunks().to_batches()


def repeated_runs(keyed: DataFrame, length: int) -> DataFrame:
    """(key, runs): first and last start of repeated stretches, for texts without a full copy and those that stand for one."""
    id_type = keyed.schema["key"].dataType.simpleString()
    # Of verbatim copies of a row only one goes on; each would bring the anchors of all.
    sources = keyed.where("stands and rows = 1").select("key", "text").union(
        keyed.where("stands and rows > 1").groupBy("key").agg(F.first("text").alias("text"))
    )
    found = sources.select("key", "text").mapInArrow(
        _find_anchors(length), f"key {id_type}, gram long, cover long, first int, n_starts short, shift short"
    )
    group = Window.partitionBy("gram")
    ordered = group.orderBy("cover", "n_starts", "shift")
    same = F.struct("cover", "n_starts", "shift")
    judged = (
        found.withColumn("before", F.lag(same).over(ordered))
        .withColumn("after", F.lead(same).over(ordered))
        .withColumn("members", F.count("*").over(group))
        .withColumn("mixed", F.min(same).over(group) < F.max(same).over(group))
        .where("members > 1")
        .withColumn("leads", F.col("before").isNull() | (F.col("before") != same))
        .withColumn("settled", ~F.col("leads") | F.coalesce(F.col("after") == same, F.lit(False)))
        .withColumn("open", F.col("mixed") & F.col("leads"))
        .where("settled or open")
    )
    lists = judged.groupBy("key").agg(
        F.collect_list(
            F.struct("gram", "first", "n_starts", "settled", "open", (F.col("members") > MAX_GROUP).alias("crowded"))
        ).alias("anchors")
    )
    laid_out = (
        sources.join(lists, "key")
        .select("key", "text", "anchors")
        .mapInArrow(_lay_out(length), f"key {id_type}, grp long, first int, last int, around binary")
    )
    runs = (
        laid_out.repartition("grp")
        .sortWithinPartitions("grp")
        .mapInArrow(_compare(length), f"key {id_type}, first int, last int")
    )
    return runs.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def remove_repeated_stretches(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): removed stretches as start and length in bytes, and the bytes that stay."""
    keyed = _keyed(docs, id_col, text_col)
    joined = keyed.join(repeated_runs(keyed, length), "key", "left").select("key.doc_id", "text", "copied", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            copied, runs = batch.column(2).to_pylist(), batch.column(3)
            for row, whole in enumerate(copied):
                data = np.frombuffer(batch.column(1)[row].as_py().encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if whole and len(data) >= length:
                    edge[[0, -1]] = 1, -1
                elif runs[row].is_valid:
                    spans = runs[row].values
                    np.add.at(edge, spans.field("first").to_numpy(), 1)
                    np.add.at(edge, spans.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                change = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
                sizes.append(len(data))
                removed.append([{"start": a, "length": b - a} for a, b in zip(change[::2], change[1::2])])
                kept.append(data[~gone].tobytes())
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    id_type = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    )


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of cleaned documents."""
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
