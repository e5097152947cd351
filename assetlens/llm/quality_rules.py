"""Rule-based quality filter whose cutoff is proved safe on labelled documents.

Each text is measured: words, symbols, repeated lines and repeated phrases. The
measures combine into one ``junk`` level, the largest share of a limit that any of
them reaches. The cutoff on that level is chosen for each stratum (language) from
labelled documents: a cutoff is admissible when an exact binomial test shows, with
the given confidence, that it rejects at most ``max_false_rejection`` of the good
documents. Strata share the error probability equally (Bonferroni). Within a
stratum lower cutoffs only reject more, so testing from the highest down needs no
further correction. Of the admissible cutoffs the one that separates the labels
best is used; a stratum with too few labels to prove anything rejects nothing.

NULL texts are empty and fail the base rules. NULL strata form a stratum of their
own. Labels for one document that disagree count as good. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.llm.common import HAS_WORD, text_of, words

# Junk level 1 means a document reaches one of these shares.
LIMITS = {
    "n_symbols / greatest(1, word_chars)": 0.1,
    "n_shouted / greatest(1, word_chars)": 0.3,
    "n_dup_lines / greatest(1, n_lines)": 0.5,
    "n_repeat_words / greatest(1, n_words)": 0.5,
}
# Levels that are tested, from lenient to strict.
CUTOFFS = (8.0, 6.0, 5.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2)


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append a struct column ``measures`` to the packed rows: (row, measures)."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    base = docs.select(row, text_of(text_col).alias("text")).select(
        "row",
        "text",
        words(F.col("text")).alias("w"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"),
    )
    joined = base.select(
        "row",
        "w",
        "lines",
        F.array_join("w", "").alias("solid"),
        F.expr("if(size(w) >= 3, transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])), array())").alias("h"),
    )
    # Three-word windows side by side with their equals: those are found twice or more.
    ordered = joined.withColumn(
        "s",
        F.expr("if(size(array_distinct(h)) < size(h), array_sort(transform(h, (x, i) -> struct(x as x, i as i))), null)"),
    )
    repeated = ordered.withColumn(
        "p",
        F.expr(
            """array_sort(filter(transform(s, (e, j) ->
                if(coalesce(get(s, j - 1).x = e.x, false) or coalesce(get(s, j + 1).x = e.x, false), e.i, null)),
                v -> v is not null))"""
        ),
    )
    covered = """coalesce(aggregate(p, struct(0L as n, -3 as last),
        (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n), 0L)"""
    counted = repeated.select(
        "row",
        F.struct(
            F.size("w").cast("long").alias("n_words"),
            F.length("solid").cast("long").alias("word_chars"),
            F.length(F.regexp_replace("solid", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(covered).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.length(F.regexp_replace("solid", r"[^A-Z!]+", "")).cast("long").alias("n_shouted"),
        ).alias("m"),
    )
    junk = F.greatest(*[F.expr(_of_measures(rule)) / limit for rule, limit in LIMITS.items()])
    failed = "m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words"
    return counted.select("row", F.struct("m.*", junk.alias("junk"), F.expr(failed).alias("base_failed")).alias("measures"))


def _of_measures(rule: str) -> str:
    for name in ("n_symbols", "word_chars", "n_shouted", "n_dup_lines", "n_lines", "n_repeat_words", "n_words"):
        rule = rule.replace(name, f"m.{name}")
    return rule


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), summed exactly in logarithms."""
    odds = rate / (1 - rate)
    # acc: log of the current term, largest log so far, sum scaled by it.
    return F.aggregate(
        F.sequence(F.lit(0), successes.cast("int")),
        F.struct(
            (trials * F.log1p(F.lit(-rate))).alias("term"), F.lit(float("-inf")).alias("top"), F.lit(0.0).alias("total")
        ),
        lambda acc, j: _add_term(acc, j, trials, odds),
        lambda acc: F.least(F.lit(1.0), F.exp(acc["top"]) * acc["total"]),
    )


def _add_term(acc: Column, j: Column, trials: Column, odds: float) -> Column:
    term = F.when(j == 0, acc["term"]).otherwise(acc["term"] + F.log((trials - j + 1) / j * odds))
    top = F.greatest(acc["top"], term)
    total = acc["total"] * F.exp(acc["top"] - top) + F.exp(term - top)
    return F.struct(term.alias("term"), top.alias("top"), total.alias("total"))


def safe_cutoffs(
    measured: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """(stratum, cutoff) from labelled rows (stratum, junk, good), a row per stratum with an admissible cutoff."""
    counts = (
        measured.select("stratum", "good", "junk", F.explode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            F.count_if(F.col("good")).alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
            F.count_if(F.col("good") & (F.col("junk") > F.col("cutoff"))).alias("good_rejected"),
            F.count_if(~F.col("good") & (F.col("junk") > F.col("cutoff"))).alias("bad_rejected"),
        )
        # One row per stratum and cutoff, so a window over all of them is small.
        .withColumn("n_strata", F.count("*").over(Window.partitionBy()) / len(CUTOFFS))
        # Above the allowed share the test cannot pass; leaving those out keeps the sums short.
        .where((F.col("n_good") > 0) & (F.col("good_rejected") <= F.col("n_good") * max_false_rejection))
    )
    tested = counts.where(
        binomial_tail(F.col("good_rejected"), F.col("n_good"), max_false_rejection) <= (1 - confidence) / F.col("n_strata")
    )
    gain = F.col("bad_rejected") / F.greatest(F.lit(1), F.col("n_bad")) - F.col("good_rejected") / F.col("n_good")
    return tested.groupBy("stratum").agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))


def judge_quality(
    measured: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``kept`` to rows of (row, measures); ``labels`` has the id and ``quality`` (1 good, 0 bad).

    ``measured`` is read twice, so it should come from storage.
    """
    known = labels.where("quality is not null").groupBy(F.col(id_col).alias("id")).agg((F.max("quality") == 1).alias("good"))
    rows = measured.where("not measures.base_failed").select(
        F.col("row").getField(id_col).alias("id"),
        F.col("row").getField(stratum_col).cast("string").alias("stratum"),
        F.col("measures.junk").alias("junk"),
    )
    cutoffs = safe_cutoffs(rows.join(known, "id").drop("id"), max_false_rejection, confidence)
    # An admissible cutoff takes dozens of good labels, so there are far fewer rows than labels.
    limit = measured.join(
        F.broadcast(cutoffs), F.col("row").getField(stratum_col).cast("string").eqNullSafe(cutoffs["stratum"]), "left"
    )
    passed = ~F.col("measures.base_failed") & (F.col("cutoff").isNull() | (F.col("measures.junk") <= F.col("cutoff")))
    return limit.select("row", "measures", passed.alias("kept"))
