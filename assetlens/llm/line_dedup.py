"""Remove passages of three or more lines that an earlier place already has.

Every three consecutive lines form a window. A window that occurs more than once
in the corpus keeps its first occurrence, by document id and then position; the
lines of later ones go, and overlapping windows merge into one removed stretch.

Lines without a word do not count in a window and go only when they lie inside a
removed stretch. Documents with fewer than three lines that hold words stay as
they are. NULL ids sort first. Rows that repeat both id and text count as one
document and are treated alike. NULL texts stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import HAS_WORD, columns_besides, text_key, text_of


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, stretches): first and last line of each window to remove, in order."""
    lines = docs.select(
        F.col(id_col).alias("doc_id"),
        text_key(text_of(text_col)).alias("text_key"),
        F.split(text_of(text_col), "\n").alias("lines"),
    ).select(
        "doc_id",
        "text_key",
        F.filter(
            F.transform("lines", lambda line, i: F.struct(line.alias("line"), i.alias("at"))),
            lambda x: x["line"].rlike(HAS_WORD),
        ).alias("l"),
    )
    # Two hashes: one of 64 bits would meet by chance in a corpus of billions of lines.
    windows = """transform(sequence(0, size(l) - 3), i -> struct(
        xxhash64(l[i].line, l[i + 1].line, l[i + 2].line) as h1,
        xxhash64(1, l[i + 2].line, l[i].line, l[i + 1].line) as h2,
        l[i].at as first, l[i + 2].at as last))"""
    found = lines.select("doc_id", "text_key", F.explode_outer(F.expr(f"if(size(l) >= 3, {windows}, null)")).alias("w"))
    placed = found.where("w is not null").select(
        "w.h1", "w.h2", F.struct("doc_id", "text_key", F.col("w.first"), F.col("w.last")).alias("place")
    )
    # Distinct places, so that verbatim copies of a row count once.
    earliest = (
        placed.groupBy("h1", "h2")
        .agg(F.min("place").alias("kept"), F.max("place").alias("latest"))
        .where("kept < latest")
        .drop("latest")
    )
    later = placed.join(earliest, ["h1", "h2"]).where("place > kept").select("place.*")
    return later.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("stretches")
    )


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages taken out of the text, and ``n_removed_lines``.

    All other columns stay as they are; one of that name is replaced.
    """
    spans = repeated_stretches(docs, id_col, text_col)
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        text_key(text_of(text_col)).alias("key"),
        F.col(text_col).alias("text"),
    )
    joined = packed.join(
        spans, packed["id"].eqNullSafe(spans["doc_id"]) & (packed["key"] == spans["text_key"]), "left"
    ).select("row", "text", "stretches", F.when(F.col("stretches").isNotNull(), F.split("text", "\n")).alias("lines"))
    # What stays are the gaps between stretches; both ends of the stretches ascend.
    gap_start = "coalesce(get(stretches, j - 1).last + 1, 0)"
    gaps = f"""concat(
        flatten(transform(stretches, (s, j) -> slice(lines, {gap_start} + 1, greatest(0, s.first - {gap_start})))),
        slice(lines, element_at(stretches, -1).last + 2, size(lines)))"""
    kept = joined.select("row", "text", "lines", F.expr(f"if(stretches is null, null, {gaps})").alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns_besides(docs, "n_removed_lines")]
    return kept.select(*columns, removed.cast("long").alias("n_removed_lines"))
