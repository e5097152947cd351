"""Score document quality with a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, how its neighbours look and what
they are labelled decide together; the chance of each line being good comes from a
forward and a backward pass, and their mean, weighted by line length, is the
document's evidence. A logistic curve fitted on the training documents turns it into
a score between 0 and 1.

Labels exist for whole documents, so each line is trained with its document's label.
Training uses a bounded sample (``max_training_docs`` of at most ``MAX_TRAINING_BYTES``
each); scoring reads every whole text. NULL and empty texts are one empty line.
Repeated rows are scored each. Without labels of both kinds training raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import text_of
from assetlens.llm.units import grouped_by_size

MAX_TRAINING_BYTES = 20_000
# Characters counted per line, as shares of its length or number of words.
PATTERNS = {"symbols": r"[#*$%&<>]", "bars": r"\|", "shouts": "!", "capitals": "[A-Z]", "digits": "[0-9]", "stops": "[.,;:]"}


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and where each text's lines begin (with the end)."""
    split = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
    starts = split.offsets.to_numpy().astype(np.int64)
    lines = split.values
    count = lambda pattern: pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False).astype(np.float32)
    length = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.float32)
    n_words = count(r"[^\x20\x09-\x0D]+")
    per_char, per_word = 1 / np.maximum(length, 1), 1 / np.maximum(n_words, 1)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(starts))
    code = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    _, first = np.unique(text_of_line * (code.max(initial=0) + 1) + code, return_index=True)
    repeated = np.ones(len(code), np.float32)
    repeated[first] = 0
    words = pc.split_pattern(lines, " ")
    same = np.zeros(len(words.values), np.float32)
    same[1:] = pc.equal(words.values[1:], words.values[:-1]).to_numpy(zero_copy_only=False)
    word_starts = words.offsets.to_numpy().astype(np.int64)
    same[word_starts[:-1]] = 0
    stuck = np.add.reduceat(same, word_starts[:-1]) * per_word
    shares = [count(p) * (per_char if k in ("capitals", "digits") else per_word) for k, p in PATTERNS.items()]
    own = np.column_stack([*shares, repeated, stuck])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[starts[:-1]] = 0
    after[starts[1:] - 1] = 0
    shape = np.column_stack([length * per_word / 10, np.log1p(n_words) / 5, n_words == 0, np.ones(len(length))])
    return np.minimum(np.column_stack([own, before, after, shape]), 4).astype(np.float32), length, starts


def good_line_chances(evidence: np.ndarray, starts: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal chance that each line is good, and per text the expected number of kept labels (bad, good).

    ``evidence`` is the log odds of good by a line's own features, ``stay`` the weight
    of two neighbours being both bad and both good. All texts advance together.
    """
    n = np.diff(starts)
    order = np.argsort(-n, kind="stable")
    begin, n = starts[:-1][order], n[order]
    alive = [int(np.searchsorted(-n, -t, "left")) for t in range(int(n[0]) + 1)]
    forward = np.zeros((len(evidence), 2))
    backward = np.zeros((len(evidence), 2))
    forward[:, 1] = evidence
    own = forward.copy()
    for t in range(1, int(n[0])):
        at = begin[: alive[t]] + t
        bad, good = forward[at - 1, 0], forward[at - 1, 1]
        forward[at, 0] += np.logaddexp(bad + stay[0], good)
        forward[at, 1] += np.logaddexp(bad, good + stay[1])
    for t in range(int(n[0]) - 2, -1, -1):
        at = begin[: alive[t + 1]] + t
        bad, good = (backward[at + 1] + own[at + 1]).T
        backward[at, 0] = np.logaddexp(bad + stay[0], good)
        backward[at, 1] = np.logaddexp(bad, good + stay[1])
    total = forward + backward
    log_z = np.logaddexp(total[:, 0], total[:, 1])
    inner = np.ones(len(evidence), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1] + stay + own[at] + backward[at] - log_z[at, None]
    return np.exp(total[:, 1] - log_z), np.exp(pairs).sum(axis=0)


def _evidence_of_text(chances: np.ndarray, length: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean chance."""
    weight = np.maximum(length, 1).astype(np.float64)
    mean = np.add.reduceat(chances * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


@dataclass(frozen=True)
class LineField:
    """A trained field: weights of line features, of kept labels, and of the final curve."""

    weights: np.ndarray
    stay: np.ndarray
    curve: tuple[float, float]

    def score(self, texts: list[str]) -> np.ndarray:
        features, length, starts = line_features(texts)
        chances, _ = good_line_chances(features @ self.weights, starts, self.stay)
        slope, shift = self.curve
        return 1 / (1 + np.exp(-(slope * _evidence_of_text(chances, length, starts) + shift)))


def train_line_field(texts: list[str], labels: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the likelihood of all lines carrying their text's label."""
    if not 0 < labels.sum() < len(labels):
        raise ValueError("training needs labelled documents of both kinds")
    features, length, starts = line_features(texts)
    n = np.diff(starts)
    line_label = np.repeat(labels, n).astype(np.float64)
    kept = np.array([(n - 1)[labels == 0].sum(), (n - 1)[labels == 1].sum()], np.float64)
    size = features.shape[1]
    theta, mean, square = np.zeros(size + 2), np.zeros(size + 2), np.zeros(size + 2)
    for step in range(1, steps + 1):
        chances, expected = good_line_chances(features @ theta[:size], starts, theta[size:])
        slope = np.concatenate([(line_label - chances) @ features, kept - expected]) / len(line_label) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    chances, _ = good_line_chances(features @ theta[:size], starts, theta[size:])
    x = np.column_stack([_evidence_of_text(chances, length, starts), np.ones(len(texts))])
    curve = np.array([1.0, 0.0])
    for _ in range(30):  # Newton's method with a slight pull towards the plain curve
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (labels - p) - 0.1 * (curve - [1, 0])
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return LineField(theta[:size], theta[size:], (float(curve[0]), float(curve[1])))


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 4000,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, held_out, score, predicted); ``labels`` has the id and ``quality`` (1 good, 0 bad)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    sample = (
        labels.select(F.col(id_col).alias("doc_id"), "quality")
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_training_docs)
    )
    known = (
        rows.where(F.octet_length("text") <= MAX_TRAINING_BYTES)
        .join(F.broadcast(sample), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "text")
        .limit(max_training_docs)
        .select("text", "quality")
        .toPandas()
    )
    field = train_line_field(known["text"].tolist(), known["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.score(texts) for texts in grouped_by_size(batch.column(1))]
            found = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
