"""Exact, repeatable sampling and fault injection over any table.

Random draws are hashes of (seed, salt, row key), so results do not depend on
partitioning. A row key is either given (columns unique per row) or derived
from the row's content plus a copy number: verbatim repeats are separate rows
that may be drawn independently, and since repeats are identical it does not
matter which copy gets which number.

Exact sample sizes come from :func:`rank_cut`. Rows are ordered by their draw;
the 64-bit draw's top 16 bits name one of 65,536 buckets, bucket counts give
each bucket's first rank, and only the few buckets a cut falls into are ranked
row by row. No global sort and no single-partition window over the data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions import draw_bits, uniform
from assetlens.operators.joins import skew_safe_join
from assetlens.session import shared_dir
from assetlens.schemas import (
    ACTIVE_STATUSES,
    ENROLLMENT_PROFILE_COLUMNS,
    MANAGED_CATEGORIES,
    STG_ENROLLMENT_SCHEMA,
    UNKNOWN_USER_SENTINEL,
)

ROW_KEY = "_rk"
COPY = "_copy"
GROUP = "_group"
BUCKET_BITS = 16
STRATIFIED_BUCKET_BITS = 12
MAX_BROADCAST_BUCKETS = 1 << 18
COPY_CHUNK = 100_000
BROADCAST_DOMAIN_ROWS = 1_000_000


def with_copy_index(df: DataFrame, chunk_rows: int = COPY_CHUNK) -> DataFrame:
    """Add ``_copy``: 0..c-1 over each group of c verbatim-identical rows.

    The rows are counted per distinct content (map-side combined), then expanded
    again. A group larger than ``chunk_rows`` is expanded in chunks spread over
    the cluster, so a group holding a third of the table does not land in one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(F.col("_copies") <= chunk_rows).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)).alias(COPY)
    )
    chunks = counted.where(F.col("_copies") > chunk_rows).select(
        *cols,
        "_copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk_rows))).alias("_chunk"),
    )
    chunks = chunks.repartition(F.xxhash64("_chunk", *cols))
    big = chunks.select(
        *cols,
        F.explode(
            F.sequence(
                F.col("_chunk") * chunk_rows,
                F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk_rows) - 1,
            )
        ).alias(COPY),
    )
    return small.unionByName(big)


def _null_flags(cols):
    return [F.col(c).isNull() for c in cols]


def with_row_key(df: DataFrame, key_cols=None) -> tuple[DataFrame, list[str]]:
    """Add a 64-bit row key ``_rk``; return the frame and its tie-break columns.

    With ``key_cols`` (unique per row) the key hashes them. Otherwise the key
    hashes the whole row and its copy number. Ties between equal keys are broken
    by the returned columns, so ranks are total and repeatable.
    """
    if ROW_KEY in df.columns:
        return df, [ROW_KEY]
    if key_cols:
        keyed = df.withColumn(ROW_KEY, F.xxhash64(*key_cols, *_null_flags(key_cols)))
        return keyed, [ROW_KEY, *key_cols]
    cols = df.columns
    keyed = with_copy_index(df).withColumn(ROW_KEY, F.xxhash64(*cols, *_null_flags(cols), F.col(COPY)))
    return keyed, [ROW_KEY, *cols, COPY]


def rank_cut(
    df: DataFrame,
    seed: int,
    salt: str,
    cuts,
    tie_cols: list[str],
    strata: list[str] | None = None,
    strata_bound: int | None = None,
) -> DataFrame:
    """Assign ``_group`` by the row's rank in draw order within its stratum.

    ``cuts`` is a function of the stratum row count (a Column) returning
    nondecreasing rank bounds c_0 <= c_1 <= ...; a row of 0-based rank r gets
    group g = number of bounds <= r. So group 0 holds the first c_0 rows in draw
    order, group 1 the next c_1 - c_0, and the last group the rest.
    ``df`` must carry ``_rk``. The per-bucket count table is broadcast when its
    size is bounded: without strata (65,536 buckets) or with ``strata_bound``
    strata of 4,096 buckets each; otherwise it is joined by a shuffle.
    """
    strata = list(strata or [])
    bits = BUCKET_BITS if not strata else STRATIFIED_BUCKET_BITS
    draw = draw_bits(seed, salt, F.col(ROW_KEY))
    bucket = F.shiftrightunsigned(draw, 64 - bits)
    drawn = df.withColumn("_draw", draw).withColumn("_bucket", bucket)
    counts = drawn.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    part = Window.partitionBy(*[F.col(s) for s in strata]) if strata else Window.partitionBy(F.lit(0))
    counts = counts.withColumn(
        "_start",
        F.coalesce(F.sum("_cnt").over(part.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_cnt").over(part))
    bounds = cuts(F.col("_n"))
    counts = counts.withColumn("_cuts", F.array(*[b.cast("bigint") for b in bounds])).withColumn(
        "_boundary",
        F.exists("_cuts", lambda c: (c > F.col("_start")) & (c < F.col("_start") + F.col("_cnt"))),
    ).select(*strata, "_bucket", "_start", "_cuts", "_boundary")
    bounded = not strata or (strata_bound is not None and strata_bound * (1 << bits) <= MAX_BROADCAST_BUCKETS)
    counts = F.broadcast(counts) if bounded else counts
    joined = drawn.join(counts, [*strata, "_bucket"])
    whole = joined.where(~F.col("_boundary")).withColumn(
        GROUP, F.size(F.filter("_cuts", lambda c: c <= F.col("_start")))
    )
    order = Window.partitionBy(*strata, "_bucket").orderBy("_draw", *tie_cols)
    edge = (
        joined.where(F.col("_boundary"))
        .withColumn("_rank", F.col("_start") + F.row_number().over(order) - 1)
        .withColumn(GROUP, F.size(F.filter("_cuts", lambda c: c <= F.col("_rank"))))
        .drop("_rank")
    )
    return whole.unionByName(edge).drop("_draw", "_bucket", "_start", "_cuts", "_boundary")


def _bround_count(frac: float, n: Column) -> Column:
    return F.bround(F.lit(float(frac)) * n, 0)


def sample_exact(df: DataFrame, frac: float, seed: int, key_cols=None, salt: str = "sample") -> DataFrame:
    """Exactly ``bround(frac * n)`` rows (half to even), without replacement."""
    keyed, tie = with_row_key(df, key_cols)
    cut = rank_cut(keyed, seed, salt, lambda n: [_bround_count(frac, n)], tie)
    return cut.where(F.col(GROUP) == 0).select(*df.columns)


def split_disjoint(
    df: DataFrame,
    frac: float,
    seed: int,
    groups=(("swap", 10), ("unknown", 2)),
    key_cols=None,
    salt: str = "split",
) -> DataFrame:
    """Draw ``k = bround(frac * n)`` rows and cut them, in draw order, into groups.

    ``groups`` are (name, share) pairs; the first group gets floor(k * share /
    total shares) rows, the next ones likewise cumulatively, the last the rest
    of k. Undrawn rows are dropped. Adds a ``group`` column.
    """
    keyed, tie = with_row_key(df, key_cols)
    total = sum(s for _, s in groups)

    def bounds(n: Column):
        k = _bround_count(frac, n)
        out, acc = [], 0
        for _, share in groups[:-1]:
            acc += share
            out.append(F.floor(k * F.lit(acc) / F.lit(total)))
        out.append(k)
        return out

    cut = rank_cut(keyed, seed, salt, bounds, tie)
    names = F.array(*[F.lit(g) for g, _ in groups])
    return (
        cut.where(F.col(GROUP) < len(groups))
        .withColumn("group", F.element_at(names, F.col(GROUP) + 1))
        .select(*df.columns, "group")
    )


def dense_index(df: DataFrame, col: str, index_col: str = "_idx", buckets: int = 4096) -> DataFrame:
    """Number the rows 0..m-1 (ordered by hash bucket, then ``col``).

    Bucket counts give each bucket's offset, and rows are numbered within their
    bucket, so the numbering is spread over many tasks.
    """
    b = F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))
    with_b = df.withColumn("_ib", b)
    counts = with_b.groupBy("_ib").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_c").over(Window.partitionBy(F.lit(0)).orderBy("_ib").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_ib", "_off")
    joined = with_b.join(F.broadcast(offsets), "_ib")
    return joined.withColumn(
        index_col, F.col("_off") + F.row_number().over(Window.partitionBy("_ib").orderBy(col)) - 1
    ).drop("_ib", "_off")


def key_domain(domain: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL values of ``col`` numbered 0..m-1, and m."""
    distinct = domain.select(F.col(col).alias("_domain_key")).where(F.col("_domain_key").isNotNull()).distinct()
    indexed = dense_index(distinct, "_domain_key", "_domain_idx")
    return indexed, distinct.count()


def _lookup_domain(rows: DataFrame, indexed: DataFrame, m: int, idx_col: str) -> DataFrame:
    """Left-join the domain key of index ``idx_col``; a small domain is broadcast."""
    right = F.broadcast(indexed) if m <= BROADCAST_DOMAIN_ROWS else indexed
    return rows.join(right, rows[idx_col] == right["_domain_idx"], "left").drop("_domain_idx")


def assign_key(
    df: DataFrame,
    mask: Column,
    domain: DataFrame,
    domain_col: str,
    out_col: str,
    seed: int,
    key_cols=None,
    salt: str = "assign",
) -> DataFrame:
    """Set ``out_col`` to a key drawn uniformly, with replacement, from the domain
    where ``mask`` holds; NULL elsewhere (a NULL mask counts as false)."""
    indexed, m = key_domain(domain, domain_col)
    keyed, _ = with_row_key(df, key_cols)
    cols = [c for c in df.columns if c != out_col]
    pick = F.when(F.coalesce(mask, F.lit(False)) & F.lit(m > 0), F.floor(uniform(seed, salt, F.col(ROW_KEY)) * F.lit(m)))
    picked = _lookup_domain(keyed.withColumn("_pick", pick), indexed, m, "_pick")
    result = picked.withColumn(out_col, F.col("_domain_key"))
    ordered = [c if c != out_col else out_col for c in df.columns] if out_col in df.columns else [*cols, out_col]
    return result.select(*ordered)


def choice_column(u: Column, choices, weights=None) -> Column:
    """A value from ``choices`` for a uniform draw ``u``: uniform, or by weights."""
    if weights is None:
        arr = F.array(*[F.lit(c) for c in choices])
        return F.element_at(arr, F.least(F.floor(u * F.lit(len(choices))) + 1, F.lit(len(choices))).cast("int"))
    total = float(sum(weights))
    expr = F.lit(choices[-1])
    acc = 0.0
    bounds = []
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    for value, bound in reversed(list(zip(choices[:-1], bounds))):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr


def date_in_range(u: Column, first: str, last: str) -> Column:
    """A date drawn uniformly from ``first`` to ``last``, both included."""
    span = F.datediff(F.to_date(F.lit(last)), F.to_date(F.lit(first))) + 1
    return F.date_add(F.to_date(F.lit(first)), F.floor(u * span).cast("int"))


def fill_columns(df: DataFrame, specs: list[tuple], seed: int, key_cols=None) -> DataFrame:
    """Fill columns independently per row.

    ``specs`` holds (name, 'choice', choices, weights or None) or
    (name, 'date', first, last). Each column uses its own salt.
    """
    keyed, _ = with_row_key(df, key_cols)
    out = keyed
    for spec in specs:
        name, kind = spec[0], spec[1]
        u = uniform(seed, f"fill:{name}", F.col(ROW_KEY))
        if kind == "choice":
            out = out.withColumn(name, choice_column(u, spec[2], spec[3]))
        elif kind == "date":
            out = out.withColumn(name, date_in_range(u, spec[2], spec[3]))
        else:
            raise ValueError(f"unknown fill kind {kind!r}")
    names = [s[0] for s in specs]
    return out.select(*[c for c in df.columns if c not in names], *names)


def corrupt_key(
    df: DataFrame,
    group_col: str,
    key_col: str,
    domain: DataFrame,
    domain_col: str,
    seed: int,
    swap_group: str = "swap",
    unknown_group: str = "unknown",
    sentinel: str = UNKNOWN_USER_SENTINEL,
    original_col: str = "original_user",
    salt: str = "corrupt",
) -> DataFrame:
    """Plant wrong keys.

    Rows of ``swap_group`` get a domain key different from their current one,
    uniform over the other m - 1 keys (over all m when the current key is NULL
    or not in the domain); rows of ``unknown_group`` get ``sentinel``. The input
    key is kept in ``original_col``. Requires ``_rk`` or derives it.
    """
    indexed, m = key_domain(domain, domain_col)
    keyed, _ = with_row_key(df, None)
    keyed = keyed.withColumn(original_col, F.col(key_col))
    current = indexed.select(F.col("_domain_key").alias("_cur_key"), F.col("_domain_idx").alias("_cur_idx"))
    with_cur = skew_safe_join(keyed, current, original_col, "_cur_key", "left").drop("_in_left", "_in_right", "_cur_key")
    u = uniform(seed, salt, F.col(ROW_KEY))
    other = F.pmod(F.col("_cur_idx") + 1 + F.floor(u * F.lit(max(m - 1, 0))), F.lit(max(m, 1)))
    fresh = F.floor(u * F.lit(m))
    pick = F.when(
        (F.col(group_col) == F.lit(swap_group)) & F.lit(m > 0),
        F.when(F.col("_cur_idx").isNull(), fresh).when(F.lit(m > 1), other),
    )
    picked = _lookup_domain(with_cur.withColumn("_pick", pick), indexed, m, "_pick")
    new_key = (
        F.when(F.col(group_col) == F.lit(unknown_group), F.lit(sentinel))
        .when(F.col(group_col) == F.lit(swap_group), F.col("_domain_key"))
        .otherwise(F.col(key_col))
    )
    out_cols = [c for c in keyed.columns if c not in (COPY,)]
    return picked.withColumn(key_col, new_key).select(*out_cols)


def allocate_quota(df: DataFrame, profiles, columns, seed: int, n: int | None = None, salt: str = "quota") -> DataFrame:
    """Spread weighted profiles over rows by fixed quota, then top up.

    ``profiles`` is a list of (weight, values tuple) for ``columns``. Profile p
    gets floor(n * w_p) slots; the remaining slots draw a profile with
    replacement from the allocated slots (by weight when none exist). Slots go
    to rows in random order. Existing columns of those names are replaced.
    """
    keyed, tie = with_row_key(df, None)
    if n is None:
        n = keyed.count()
    weights = [float(w) for w, _ in profiles]
    # Exact fractions: 49 * (1 / 49) in floating point falls short of 1. A float counts as the decimal it prints as.
    quotas = [int(n * Fraction(str(w))) for w, _ in profiles]
    cum, acc = [], 0
    for q in quotas:
        acc += q
        cum.append(min(acc, n))
    allocated = cum[-1] if cum else 0
    cut = rank_cut(keyed, seed, salt, lambda _n: [F.lit(c) for c in cum], tie)
    u = uniform(seed, f"{salt}:topup", F.col(ROW_KEY))
    if allocated > 0:
        top_bounds = F.array(*[F.lit(float(c)) for c in cum])
        top_pick = F.size(F.filter(top_bounds, lambda c: c <= u * F.lit(float(allocated))))
    else:
        total_w = sum(weights)
        cw, a = [], 0.0
        for w in weights:
            a += w / total_w
            cw.append(a)
        top_pick = F.size(F.filter(F.array(*[F.lit(c) for c in cw]), lambda c: c <= u))
    k = len(profiles)
    idx = F.when(F.col(GROUP) < k, F.col(GROUP)).otherwise(F.least(top_pick, F.lit(k - 1)))
    types = {f.name: f.dataType for f in STG_ENROLLMENT_SCHEMA.fields}
    table = F.array(
        *[
            F.struct(*[F.lit(v).cast(types.get(c, T.StringType())).alias(c) for v, c in zip(values, columns)])
            for _, values in profiles
        ]
    )
    picked = cut.withColumn("_profile", F.element_at(table, (idx + 1).cast("int")))
    keep = [c for c in df.columns if c not in columns]
    return picked.select(*keep, *[F.col(f"_profile.{c}").alias(c) for c in columns])


def observed_profiles(df: DataFrame, columns, max_profiles: int = 1000) -> list[tuple[Fraction, tuple]]:
    """(share of the rows, values) of each distinct value tuple of ``columns``, most frequent first.

    For columns with few values each; more than ``max_profiles`` tuples are an error.
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.orderBy(F.desc("_rows"), *columns).limit(max_profiles + 1).collect()
    if len(found) > max_profiles:
        raise ValueError(f"{list(columns)} hold more than {max_profiles} different profiles")
    n = sum(row["_rows"] for row in found)
    return [(Fraction(row["_rows"], n), tuple(row[c] for c in columns)) for row in found]


def spread_evenly(df: DataFrame, columns, seed: int, salt: str = "spread") -> DataFrame:
    """Deal the distinct value tuples of ``columns`` evenly over the rows, in random order.

    With n rows and k tuples each tuple goes to floor(n / k) rows; the rows left
    over draw one uniformly. Both numberings are spread over many tasks, so
    neither n nor k is limited.
    """
    indexed, k = key_domain(df.select(F.struct(*columns).alias("_tuple")), "_tuple")
    keyed, _ = with_row_key(df, None)
    quota = F.lit(max(keyed.count() // max(k, 1), 1))
    drawn = keyed.withColumn("_order", draw_bits(seed, salt, F.col(ROW_KEY)))
    ranked = dense_index(drawn, "_order", "_rank", buckets=1 << BUCKET_BITS)
    by_quota = F.floor(F.col("_rank") / quota)
    by_draw = F.floor(uniform(seed, f"{salt}:rest", F.col(ROW_KEY)) * F.lit(k))
    picked = _lookup_domain(ranked.withColumn("_pick", F.when(by_quota < k, by_quota).otherwise(by_draw)), indexed, k, "_pick")
    keep = [c for c in df.columns if c not in columns]
    return picked.select(*keep, *[F.col(f"_domain_key.{c}").alias(c) for c in columns])


POOL_COLUMNS = ["asset_id", "serial_number", "device_category", "asset_status", "Assigned_To_ID"]


def enrollment_pools(assets_clean: DataFrame) -> DataFrame:
    """Managed devices split into an 'active' and a 'not_active' pool.

    Managed means category exactly Laptop or Desktop; active means status
    exactly In_Use or Under_Maintenance. NULL and misspelled statuses are not active.
    """
    managed = assets_clean.where(F.col("device_category").isin(*MANAGED_CATEGORIES))
    pool = F.when(F.col("asset_status").isin(*ACTIVE_STATUSES), F.lit("active")).otherwise(F.lit("not_active"))
    return managed.select(*POOL_COLUMNS, pool.alias("pool"))


def union_pools(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both inputs, columns matched by name in the first's order."""
    return first.unionByName(second)


def inject_faults(
    assets_clean: DataFrame,
    domain: DataFrame,
    domain_col: str,
    seed: int,
    profiles,
    active_frac: float = 0.97,
    inactive_frac: float = 0.05,
    error_frac: float = 0.12,
    error_groups=(("swap", 10), ("unknown", 2)),
    sentinel: str = UNKNOWN_USER_SENTINEL,
    checkpoint: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Derive an enrollment feed with planted faults from an asset register.

    The feed holds an exact ``active_frac`` of managed active assets and an
    exact ``inactive_frac`` of managed not-active ones (ghosts), each with
    Primary_User = Assigned_To_ID. An exact ``error_frac`` of feed rows is drawn:
    the first share gets another domain key, the rest ``sentinel``. MDM
    attributes are spread by quota over ``profiles``.

    Returns (feed with the seven enrollment columns, planted record with
    asset_id, serial_number and fault in 'missing', 'ghost', 'swapped_user',
    'unknown_user'). Intermediate results are checkpointed to the session's
    checkpoint folder so retries re-read them instead of recomputing the chain.
    """
    if checkpoint:
        shared_dir(assets_clean.sparkSession)
    pools = enrollment_pools(assets_clean)
    keyed, tie = with_row_key(pools, None)
    fracs = F.when(F.col("pool") == F.lit("active"), F.lit(float(active_frac))).otherwise(F.lit(float(inactive_frac)))
    drawn = rank_cut(keyed, seed, "feed", lambda n: [F.bround(fracs * n, 0)], tie, strata=["pool"], strata_bound=2)
    if checkpoint:
        drawn = drawn.checkpoint()
    missing = drawn.where((F.col("pool") == "active") & (F.col(GROUP) == 1)).select(
        "asset_id", "serial_number", F.lit("missing").alias("fault")
    )
    ghosts = drawn.where((F.col("pool") == "not_active") & (F.col(GROUP) == 0)).select(
        "asset_id", "serial_number", F.lit("ghost").alias("fault")
    )
    feed = drawn.where(F.col(GROUP) == 0).select(
        "asset_id", "serial_number", F.col("Assigned_To_ID").alias("Primary_User"), ROW_KEY, COPY
    )
    feed_tie = [ROW_KEY, "asset_id", "serial_number", "Primary_User", COPY]
    total = sum(s for _, s in error_groups)

    def bounds(n: Column):
        k = F.bround(F.lit(float(error_frac)) * n, 0)
        out, acc = [], 0
        for _, share in error_groups[:-1]:
            acc += share
            out.append(F.floor(k * F.lit(acc) / F.lit(total)))
        out.append(k)
        return out

    split = rank_cut(feed, seed, "errors", bounds, feed_tie)
    names = F.array(*[F.lit(g) for g, _ in error_groups], F.lit(None).cast("string"))
    split = split.withColumn("group", F.element_at(names, F.col(GROUP) + 1)).drop(GROUP)
    corrupted = corrupt_key(
        split.select("asset_id", "serial_number", "Primary_User", "group", ROW_KEY),
        "group", "Primary_User", domain, domain_col, seed,
        swap_group=error_groups[0][0], unknown_group=error_groups[-1][0], sentinel=sentinel,
    )
    if checkpoint:
        corrupted = corrupted.checkpoint()
    fault_names = F.when(F.col("group") == F.lit(error_groups[0][0]), F.lit("swapped_user")).when(
        F.col("group") == F.lit(error_groups[-1][0]), F.lit("unknown_user")
    )
    errors = corrupted.where(F.col("group").isNotNull()).select("asset_id", "serial_number", fault_names.alias("fault"))
    allocated = allocate_quota(
        corrupted.select("serial_number", "Primary_User", ROW_KEY), profiles, list(ENROLLMENT_PROFILE_COLUMNS), seed
    )
    feed_out = allocated.select("serial_number", "Primary_User", *ENROLLMENT_PROFILE_COLUMNS)
    planted = missing.unionByName(ghosts).unionByName(errors)
    return feed_out, planted


def audit_findings_sample(
    audit: DataFrame, frac: float, seed: int, stratum: str = "audit_status", strata_bound: int | None = 7
) -> DataFrame:
    """Exactly bround(frac * c) rows of each stratum of c rows, without replacement.

    ``strata_bound`` is the most strata the column can hold (seven audit labels
    by default); pass None when it is not known in advance.
    """
    keyed, tie = with_row_key(audit, None)
    cut = rank_cut(
        keyed, seed, "findings", lambda n: [_bround_count(frac, n)], tie, strata=[stratum], strata_bound=strata_bound
    )
    return cut.where(F.col(GROUP) == 0).select(*audit.columns)
