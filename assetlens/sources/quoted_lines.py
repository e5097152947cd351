"""Read large CSV files with line breaks inside quotes by many tasks.

Such a file cannot simply be cut at line breaks: whether one ends a record depends on all
quotes before it. One pass counts the quotes of each piece of a file. Their running parity
tells for every piece whether it begins inside quotes, and with that each task finds the
records of its piece. Only records that reach over the edge of a piece are put together
afterwards, at most two parts for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE = ("file", "start", "length")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of each file with the piece they belong to, in order within a piece."""
    lines = spark.read.option("lineSep", "\n").text(path)
    place = [F.col(f"_metadata.{name}").alias(alias) for name, alias in zip(("file_path", "file_block_start", "file_block_length"), PIECE)]
    return lines.select("value", *place)


WHOLE, CONTINUED, BEGUN = 0, 1, 2


def _records_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record.

    ``part`` tells whether a record is whole, goes on from an earlier piece or is not
    finished in its own. ``is_header`` marks the first record of a file.
    """
    piece, is_open, begins, held, out = None, False, WHOLE, [], []

    def finish(part: int) -> None:
        nonlocal begins, held
        header = begins == WHOLE and piece[1] == 0 and piece[2]
        out.append(("\n".join(held), part, piece[0], piece[1], header))
        piece[2], begins, held = False, WHOLE, []

    for batch in batches:
        odd = pc.equal(pc.bit_wise_and(pc.count_substring(batch.column("value"), '"'), 1), 1).to_pylist()
        columns = [batch.column(name).to_pylist() for name in ("value", "file", "start", "begins_inside")]
        for value, file, start, begins_inside, flips in zip(*columns, odd):
            if piece is None or piece[0] != file or piece[1] != start:
                if held:
                    finish(begins or BEGUN)
                # The third entry: no record of the piece was finished so far.
                piece, is_open, begins = [file, start, True], begins_inside, CONTINUED if begins_inside else WHOLE
            held.append(value)
            is_open ^= flips
            if not is_open:
                finish(begins)
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["record", "part", "file", "start", "is_header"])
            out = []
    if held:
        finish(begins or BEGUN)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["record", "part", "file", "start", "is_header"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, is_header): the text of each record and whether it is the first of its file."""
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy(*PIECE).agg(F.sum(quotes).alias("quotes")).select(
        *PIECE, (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("begins_inside")
    )
    # One short row for each piece of some hundred megabytes. Files are cut anew whenever they are
    # read; should the cluster change in between, the lookup fails instead of misreading.
    cut_anew = F.raise_error(F.lit("files were cut differently in the second pass; read them again")).cast("boolean")
    placed = lines.join(F.broadcast(pieces), list(PIECE), "left").select(
        "value", "file", "start", F.coalesce("begins_inside", cut_anew).alias("begins_inside")
    )
    found = placed.mapInArrow(_records_of_pieces, "record string, part long, file string, start long, is_header boolean")
    in_file = Window.partitionBy("file").orderBy("start", "part")
    cut = found.where(F.col("part") != WHOLE).withColumn("number", F.count_if(F.col("part") == BEGUN).over(in_file))
    joined = (
        cut.groupBy("file", "number")
        .agg(F.sort_array(F.collect_list(F.struct("start", "part", "record"))).alias("parts"), F.bool_or("is_header").alias("is_header"))
        .select(F.array_join("parts.record", "\n").alias("record"), "is_header")
    )
    return found.where(F.col("part") == WHOLE).select("record", "is_header").unionByName(joined)


def csv_fields(spark: SparkSession, path: str, names: list[str], options: dict[str, object]) -> DataFrame:
    """All fields of header CSV files as text, under ``names`` in the order of the columns."""
    text = F.regexp_replace("record", "\r$", "")
    records = csv_records(spark, path).where(~F.col("is_header") & (F.trim(text) != ""))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = records.select(F.from_csv(text, schema, {k: str(v) for k, v in options.items()}).alias("row"))
    return parsed.select("row.*").toDF(*names)
