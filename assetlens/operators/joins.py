"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When one serial or one
owner id holds a third of a table, that task does a third of the work, and
adaptive execution cannot split skew for full outer joins. ``skew_safe_join``
therefore lays the pairs of a heavy key out as a grid of tasks: left rows are
dealt over its rows, right rows over its columns, and each row is copied along
the other direction, so every pair meets in exactly one cell. NULL keys that can
match nothing are simply spread out.

It stays one join, so each input is computed once, and it emits exactly the rows
of the plain join; only the layout differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_HOT_ROWS = 2_000_000
DEFAULT_ROWS_PER_TASK = 1_000_000
DEFAULT_SAMPLE_FRACTION = 0.01
# Keys dealt out singly. Any other key causes at most this fraction of all work.
MAX_HOT_KEYS = 10_000
NULL_SPREAD = 1 << 20
# A smaller right side may be broadcast, as Spark decides.
HASHED_ROWS = 500_000
_IN_LEFT = "_in_left"
_IN_RIGHT = "_in_right"


def heavy_keys(
    left: DataFrame,
    lkey: str,
    right: DataFrame,
    rkey: str,
    null_equal: bool = False,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 17,
) -> list:
    """(key, left parts, right parts) of keys that read or produce ``min_hot_rows`` rows or more.

    Rows are estimated from a sample of the key columns, in one job. A side is
    split only if the sample holds the key there, so the key certainly exists on it.
    """

    def sampled(df: DataFrame, key: str, is_left: int) -> DataFrame:
        keys = df.select(F.col(key).alias("_key"))
        if not null_equal:
            keys = keys.where(F.col("_key").isNotNull())
        if sample_fraction < 1.0:
            keys = keys.where(F.rand(seed) < F.lit(sample_fraction))
        return keys.select("_key", F.lit(is_left).alias("_l"), F.lit(1 - is_left).alias("_r"))

    scale = 1.0 / min(sample_fraction, 1.0)
    counts = (
        sampled(left, lkey, 1)
        .union(sampled(right, rkey, 0))
        .groupBy("_key")
        .agg((F.sum("_l") * F.lit(scale)).alias("_l"), (F.sum("_r") * F.lit(scale)).alias("_r"))
        .withColumn("_work", F.greatest(F.col("_l"), F.col("_r"), F.col("_l") * F.col("_r")))
        .where(F.col("_work") >= F.lit(min_hot_rows))
        .orderBy(F.desc("_work"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return [(r["_key"], *_grid(r["_l"], r["_r"], r["_work"] / rows_per_task)) for r in counts]


def _grid(left_rows: float, right_rows: float, cells: float) -> tuple[int, int]:
    """Parts of each side so that their product reaches ``cells`` with few copies."""
    if not left_rows or not right_rows:
        parts = max(1, round(cells))
        return (parts, 1) if left_rows else (1, parts)
    left_parts = min(max(1.0, (cells * left_rows / right_rows) ** 0.5), left_rows, max(1.0, cells))
    right_parts = min(max(1.0, cells / left_parts), right_rows)
    return round(left_parts), round(right_parts)


def _dealt(df: DataFrame, parts: Column) -> Column:
    """Part of a row. It hangs on the row's values alone, so a task that runs again deals its rows out alike."""
    return F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), parts).cast("int")


def _placed(df: DataFrame, key: str, heavy: DataFrame, own: str, other: str, null_equal: bool) -> DataFrame:
    """``df`` with its place in the grid, and whether its rows are copied (``{own}_copied``)."""
    looked_up = df.join(F.broadcast(heavy), df[key].eqNullSafe(heavy["_heavy"]), "left")
    at = F.when(F.col(own) > 1, _dealt(df, F.col(own)))
    if not null_equal:
        at = at.when(F.col(key).isNull(), _dealt(df, F.lit(NULL_SPREAD)))
    return looked_up.select(
        *df.columns,
        at.otherwise(0).alias(f"{own}_at"),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)).alias(f"{other}_at"),
        F.coalesce(F.col(other) > 1, F.lit(False)).alias(f"{own}_copied"),
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    lkey: str,
    rkey: str,
    how: str,
    null_equal: bool = False,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    left_profile: DataFrame | None = None,
    hash_right: bool = False,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``left[lkey] == right[rkey]``.

    ``how`` is 'full', 'left' or 'inner'. Column names of the two sides must be
    distinct. The result has the left columns, the right columns and, for
    'full' and 'left', boolean ``_in_left`` / ``_in_right`` presence flags.
    With ``null_equal`` a NULL key matches a NULL key.

    For a 'left' join whose left side is costly to compute (itself a join),
    ``left_profile`` may stand in for it when finding heavy keys: any frame with
    a column ``lkey`` distributed about like the left keys (the base table the
    keys come from). Only the layout depends on it.

    ``hash_right`` suits a right side of few rows per key, such as a roster: once it
    holds over ``HASHED_ROWS`` rows, each task keeps its part in a hash table and lets
    the left rows pass by instead of sorting them, so its memory hangs on the right side alone.
    """
    if how not in ("full", "left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}")
    profiled = left_profile if left_profile is not None and how == "left" else left
    found = heavy_keys(profiled, lkey, right, rkey, null_equal, min_hot_rows, rows_per_task, sample_fraction)
    split = any(l_parts > 1 or r_parts > 1 for _, l_parts, r_parts in found)
    l_side, r_side, places = left, right, []
    if split:
        key_type = left.schema[lkey].dataType.simpleString()
        heavy = left.sparkSession.createDataFrame(found, f"_heavy {key_type}, _l int, _r int")
        l_side = _placed(left, lkey, heavy, "_l", "_r", null_equal)
        r_side = _placed(right, rkey, heavy, "_r", "_l", null_equal)
        places = ["_l_at", "_r_at"]
    elif not null_equal and how != "inner":
        l_side, r_side = (
            df.withColumn("_at", F.when(F.col(key).isNull(), _dealt(df, F.lit(NULL_SPREAD))).otherwise(0))
            for df, key in ((left, lkey), (right, rkey))
        )
        places = ["_at"]
    l_side = l_side.withColumn(_IN_LEFT, F.lit(True))
    r_side = r_side.withColumn(_IN_RIGHT, F.lit(True))
    if hash_right and right.select(rkey).count() > HASHED_ROWS:
        r_side = r_side.hint("shuffle_hash")
    same = l_side[lkey].eqNullSafe(r_side[rkey]) if null_equal else l_side[lkey] == r_side[rkey]
    for place in places:
        same = same & (l_side[place] == r_side[place])
    joined = l_side.join(r_side, same, how)
    columns = [*left.columns, *right.columns]
    if how == "inner":
        return joined.select(*columns)
    in_left, in_right = (F.coalesce(F.col(c), F.lit(False)) for c in (_IN_LEFT, _IN_RIGHT))
    if split:
        # A copied row has a partner for certain, so a copy that met none is no result.
        joined = joined.where((in_left | ~F.col("_r_copied")) & (in_right | ~F.col("_l_copied")))
    return joined.select(*columns, in_left.alias(_IN_LEFT), in_right.alias(_IN_RIGHT))
