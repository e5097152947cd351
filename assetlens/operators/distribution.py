"""Distribution statistics of one numeric column: histogram, kernel density,
box-plot quartiles and whiskers, outliers, and approximate variants.

Every statistic is an aggregate over the cluster. Only scalars (count, min,
max, standard deviation, quartiles) and bounded bin summaries reach the driver:
exact quartiles come from a sketch and the counts around it, never from holding
all values in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIST_BINS = 30
DENSITY_POINTS = 200
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def numeric_values(df: DataFrame, col: str) -> DataFrame:
    """The column's non-NULL, non-NaN values as a single column ``v``."""
    return df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def value_stats(values: DataFrame) -> dict:
    """n, min, max and sample standard deviation of ``v`` in one pass."""
    r = values.agg(
        F.count("v").alias("n"), F.min("v").alias("m"), F.max("v").alias("M"), F.stddev_samp("v").alias("s")
    ).first()
    return {"n": int(r["n"]), "m": r["m"], "M": r["M"], "s": r["s"]}


def _hist_range(stats: dict) -> tuple[float, float]:
    m, M = stats["m"], stats["M"]
    if m == M:
        return m - 0.5, M + 0.5
    return m, M


def histogram(values: DataFrame, bins: int = HIST_BINS, stats: dict | None = None) -> DataFrame:
    """Equal-width histogram: (bin, lo, hi, count), empty bins included.

    Bin b covers [m + b*w, m + (b+1)*w) and the last bin also holds the maximum.
    A constant column is widened to [v - 0.5, v + 0.5]. No rows without values.
    """
    spark = values.sparkSession
    schema = "bin int, lo double, hi double, count bigint"
    stats = stats or value_stats(values)
    if stats["n"] == 0:
        return spark.createDataFrame([], schema)
    m, M = _hist_range(stats)
    w = (M - m) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("v") - F.lit(m)) / F.lit(w)), F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(m) + F.col("bin") * F.lit(w)).alias("lo"),
        (F.lit(m) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def _grid(stats: dict, points: int) -> tuple[float, float]:
    m, M = stats["m"], stats["M"]
    return m, (M - m) / (points - 1)


def _bandwidth(stats: dict) -> float:
    return stats["s"] * stats["n"] ** (-1.0 / 5.0)


# Width of a cell in bandwidths, terms of its series, and how many bandwidths away it still counts:
# beyond that a Gaussian is zero in double precision. The series is then right to twelve digits.
CELL_WIDTH = 0.125
SERIES_TERMS = 22
REACH = 39.0


def density_curve(values: DataFrame, points: int = DENSITY_POINTS, bins: int = HIST_BINS, stats: dict | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, right to nine digits or more.

    Bandwidth h = s * n^(-1/5) (Scott). density(x) = 1/(n h) * sum phi((x - v)/h);
    scaled = density * n * w with w the histogram bin width. No rows when n < 2 or s = 0.

    The values of a narrow cell act on any point through a few sums (a fast Gauss
    transform): with t and u the distances of value and point from the cell's centre in
    bandwidths, exp(-(u - t)^2 / 2) = exp(-u^2 / 2) * sum over k of u^k / k! * t^k * exp(-t^2 / 2).
    One aggregate collects these sums for all cells; the curve then costs cells, not values.
    """
    spark = values.sparkSession
    stats = stats or value_stats(values)
    n, s = stats["n"], stats["s"]
    if n < 2 or not s:
        return spark.createDataFrame([], "point int, x double, density double, scaled double")
    h = _bandwidth(stats)
    start, step = _grid(stats, points)
    hm, hM = _hist_range(stats)
    w = (hM - hm) / bins

    centre = F.lit(start) + (F.col("cell") + 0.5) * F.lit(h * CELL_WIDTH)
    in_cells = values.select("v", F.floor((F.col("v") - F.lit(start)) / F.lit(h * CELL_WIDTH)).alias("cell"))
    placed = in_cells.select("cell", ((F.col("v") - centre) / F.lit(h)).alias("t")).select("cell", "t", F.exp(-0.5 * F.col("t") * F.col("t")).alias("e"))
    moments = placed.groupBy("cell").agg(
        *[F.sum(F.col("e") * F.pow("t", F.lit(float(k))) / F.lit(float(math.factorial(k)))).alias(f"m{k}") for k in range(SERIES_TERMS)]
    )
    first = F.greatest(F.ceil((centre - F.lit(REACH * h + start)) / F.lit(step)), F.lit(0))
    last = F.least(F.floor((centre + F.lit(REACH * h - start)) / F.lit(step)), F.lit(points - 1))
    x = F.lit(start) + F.col("point") * F.lit(step)
    reached = moments.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("point")).withColumn("u", (x - centre) / F.lit(h))
    series = F.col(f"m{SERIES_TERMS - 1}")
    for k in reversed(range(SERIES_TERMS - 1)):
        series = series * F.col("u") + F.col(f"m{k}")
    sums = reached.groupBy("point").agg(F.sum(F.exp(-0.5 * F.col("u") * F.col("u")) * series).alias("k"))
    density = F.coalesce("k", F.lit(0.0)) * F.lit(_INV_SQRT_2PI / (n * h))
    grid = spark.range(points).select(F.col("id").alias("point"))
    return grid.join(F.broadcast(sums), "point", "left").select(
        F.col("point").cast("int").alias("point"), x.alias("x"), density.alias("density"), (density * F.lit(n * w)).alias("scaled")
    )


def binned_density(
    values: DataFrame,
    points: int = DENSITY_POINTS,
    bins: int = HIST_BINS,
    rel_error: float = 0.01,
    start_bins: int = 2048,
    max_bins: int = 1 << 20,
    stats: dict | None = None,
) -> DataFrame:
    """Approximate kernel density from per-bin summaries, within ``rel_error``.

    Values are summarised into equal-width bins (count, mean, spread) in one
    aggregate; each bin acts as its count of values at its mean. Because the
    mean cancels the first-order term, the error at any point is at most
    E = 0.2 / (n h^3) * (sum over bins of count * variance). The grid is refined
    until E <= rel_error * (max density - E), which guarantees
    |density - exact| <= rel_error * max exact density; if even ``max_bins``
    bins do not suffice the exact curve is computed.
    """
    spark = values.sparkSession
    schema = "point int, x double, density double, scaled double"
    stats = stats or value_stats(values)
    n, s = stats["n"], stats["s"]
    if n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = _bandwidth(stats)
    m, M = stats["m"], stats["M"]
    start, step = _grid(stats, points)
    hm, hM = _hist_range(stats)
    w_hist = (hM - hm) / bins
    g = start_bins
    while g <= max_bins:
        width = (M - m) / g
        summary = values.groupBy(
            F.least(F.floor((F.col("v") - F.lit(m)) / F.lit(width)), F.lit(g - 1)).alias("b")
        ).agg(F.count(F.lit(1)).alias("c"), F.avg("v").alias("mu"), F.var_pop("v").alias("var"))
        summary = summary.cache()
        spread = summary.agg(F.sum(F.col("c") * F.col("var"))).first()[0] or 0.0
        bound = 0.5 * _INV_SQRT_2PI * spread / (n * h**3)
        x = F.lit(start) + F.col("point") * F.lit(step)
        curve = (
            summary.select("c", "mu", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .groupBy("point")
            .agg(F.sum(F.col("c") * F.exp(F.lit(-0.5) * F.pow((x - F.col("mu")) / F.lit(h), F.lit(2.0)))).alias("k"))
            .select(F.col("point").cast("int").alias("point"), x.alias("x"), (F.col("k") * F.lit(_INV_SQRT_2PI / (n * h))).alias("density"))
        )
        rows = curve.collect()
        summary.unpersist()
        peak = max(r["density"] for r in rows)
        if bound <= rel_error * (peak - bound):
            return spark.createDataFrame(
                [(r["point"], r["x"], r["density"], r["density"] * n * w_hist) for r in rows], schema
            )
        g *= 16
    return density_curve(values, points, bins, stats)


def _bin_expr(lo: float, width: float, g: int) -> Column:
    raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(g - 1))


def order_statistics(values: DataFrame, ranks: list[int], n: int, m: float, M: float, grid: int = 8192, fetch_limit: int = 50_000) -> dict:
    """Exact values at 0-based ranks of the ascending sort of ``v``.

    Each rank starts with the bracket [min, max]. While a bracket holds more
    than ``fetch_limit`` values it is split into ``grid`` equal-width bins in
    one aggregate (all ranks together), and the bin holding the rank becomes the
    new bracket, its exact min and max the new range. A small bracket is
    fetched and sorted. Every pass moves at most len(ranks) * grid summary rows.
    """
    state = {r: {"cond": F.lit(True), "base": 0, "cnt": n, "lo": m, "hi": M} for r in set(ranks)}
    result: dict = {}
    while len(result) < len(state):
        pending = [r for r in state if r not in result]
        to_fetch = []
        to_split = []
        for r in pending:
            st = state[r]
            if st["lo"] == st["hi"]:
                result[r] = st["lo"]
            elif st["cnt"] <= fetch_limit:
                to_fetch.append(r)
            else:
                to_split.append(r)
        for r in to_fetch:
            st = state[r]
            vals = sorted(row[0] for row in values.where(st["cond"]).select("v").collect())
            result[r] = vals[r - st["base"]]
        if not to_split:
            continue
        tagged = values.select(
            "v",
            F.explode(
                F.filter(
                    F.array(
                        *[
                            F.when(
                                state[r]["cond"],
                                F.struct(
                                    F.lit(r).cast("bigint").alias("t"),
                                    _bin_expr(state[r]["lo"], (state[r]["hi"] - state[r]["lo"]) / grid, grid).alias("b"),
                                ),
                            )
                            for r in to_split
                        ]
                    ),
                    lambda e: e.isNotNull(),
                )
            ).alias("e"),
        )
        summary = tagged.groupBy("e.t", "e.b").agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")
        ).collect()
        by_target: dict = {}
        for row in summary:
            by_target.setdefault(row["t"], []).append(row)
        for r in to_split:
            st = state[r]
            width = (st["hi"] - st["lo"]) / grid
            below = st["base"]
            for row in sorted(by_target[r], key=lambda x: x["b"]):
                if r < below + row["c"]:
                    state[r] = {
                        "cond": st["cond"] & (_bin_expr(st["lo"], width, grid) == F.lit(row["b"])),
                        "base": below,
                        "cnt": row["c"],
                        "lo": row["lo"],
                        "hi": row["hi"],
                    }
                    break
                below += row["c"]
    return result


SKETCH_ACCURACY = 10_000
FETCH_LIMIT = 100_000


def _values_at(ranks: set[int], values: DataFrame, brackets: list[tuple[float, float]]) -> dict[int, float] | None:
    """Values at 0-based ranks that lie within ``brackets``, from one pass; None if these hold too many different ones.

    Values in a bracket are counted one by one, those between two brackets together.
    """
    v = F.col("v")
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in brackets])
    above = reduce(Column.__add__, [(v > high).cast("int") for _, high in brackets])
    counts = values.groupBy(above.alias("above"), F.when(inside, v).alias("v")).count().limit(FETCH_LIMIT + 1).collect()
    if len(counts) > FETCH_LIMIT:
        return None
    found, below, wanted = {}, 0, sorted(ranks)
    for _, _, value, count in sorted((r["above"], r["v"] is not None, r["v"] or 0.0, r["count"]) for r in counts):
        below += count
        while wanted and wanted[0] < below:
            found[wanted.pop(0)] = value
    return found


def exact_quantiles(values: DataFrame, probs) -> dict:
    """Linearly interpolated quantiles at zero-based position (n - 1) * p, from two passes.

    A mergeable sketch gives two values that enclose each quantile for certain; the second
    pass counts what lies between them. Should that be too many different values, repeated
    histograms narrow the brackets further.
    """
    # A value from the sketch is off by n / SKETCH_ACCURACY ranks at most.
    margin = 3 / SKETCH_ACCURACY
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    r = values.agg(
        F.count("v").alias("n"), F.min("v").alias("m"), F.max("v").alias("M"), F.percentile_approx("v", edges, SKETCH_ACCURACY).alias("q")
    ).first()
    n = r["n"]
    if n == 0:
        return {p: None for p in probs}
    places = {p: ((n - 1) * p, math.floor((n - 1) * p)) for p in probs}
    ranks = {min(low + i, n - 1) for _, low in places.values() for i in (0, 1)}
    brackets = [(r["m"], r["M"])]
    if n > FETCH_LIMIT:
        brackets = []
        for low, high in sorted(zip(r["q"][::2], r["q"][1::2])):
            if brackets and low <= brackets[-1][1]:
                before = brackets.pop()
                low, high = before[0], max(high, before[1])
            brackets.append((low, high))
    found = _values_at(ranks, values, brackets) or order_statistics(values, sorted(ranks), n, r["m"], r["M"])
    at = {p: (found[low], found[min(low + 1, n - 1)], place - low) for p, (place, low) in places.items()}
    return {p: low + (high - low) * part if part else low for p, (low, high, part) in at.items()}


def box_stats(values: DataFrame) -> dict:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier count, from three passes."""
    q1, median, q3 = exact_quantiles(values, [0.25, 0.5, 0.75]).values()
    if q1 is None:
        return {"n": 0, "q1": None, "median": None, "q3": None, "whisker_lo": None, "whisker_hi": None, "outliers": 0}
    v, low, high = F.col("v"), F.lit(q1 - 1.5 * (q3 - q1)), F.lit(q3 + 1.5 * (q3 - q1))
    r = values.agg(
        F.count("v").alias("n"),
        F.min(F.when(v >= low, v)).alias("whisker_lo"),
        F.max(F.when(v <= high, v)).alias("whisker_hi"),
        F.count_if((v < low) | (v > high)).alias("outliers"),
    ).first()
    return {"q1": q1, "median": median, "q3": q3, **r.asDict()}


def box_stats_frame(spark, stats: dict) -> DataFrame:
    """One-row DataFrame of :func:`box_stats`."""
    keys = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"]
    return spark.createDataFrame(
        [tuple(stats[k] for k in keys)],
        "n bigint, q1 double, median double, q3 double, whisker_lo double, whisker_hi double, outliers bigint",
    )


def outlier_rows(df: DataFrame, col: str, whisker_lo, whisker_hi) -> DataFrame:
    """Rows whose value lies outside the whiskers; NULL and NaN never qualify."""
    if whisker_lo is None:
        return df.where(F.lit(False))
    v = F.col(col)
    return df.where(v.isNotNull() & ~F.isnan(v) & ((v < F.lit(whisker_lo)) | (v > F.lit(whisker_hi))))


def approx_quartiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(quantile, p, value) for q1, median and q3 from a mergeable sketch.

    The value is one of the data values and its rank is within n / accuracy of
    the exact rank. No rows without values.
    """
    spark = values.sparkSession
    probs = [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]
    approx = values.agg(F.percentile_approx("v", [p for _, p in probs], accuracy).alias("q"), F.count("v").alias("n"))
    rows = approx.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(name) for name, _ in probs]).alias("quantile"),
                F.array(*[F.lit(p) for _, p in probs]).alias("p"),
                F.col("q").alias("value"),
            )
        ).alias("z"),
        "n",
    ).where(F.col("n") > 0)
    return rows.select(F.col("z.quantile").alias("quantile"), F.col("z.p").alias("p"), F.col("z.value").alias("value"))
