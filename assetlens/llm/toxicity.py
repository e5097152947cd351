"""Score toxicity with a classifier that does not react to which group a sentence names.

A word counts by itself and by how it begins, so that inflected insults are recognised.
Words only ever add evidence. What the sentences of a text add to its odds is summed up, so
one toxic sentence is enough in a text of any length, and harmless ones add nothing.

Labelled data often mention some groups mostly in toxic texts, and a plain classifier then
blames their names. In training, each labelled sentence that names a group is therefore
compared with its copies naming other groups, and differences in evidence are penalised.

Training uses a bounded sample of labelled documents (``max_training_docs`` of at most
``max_training_bytes`` each); scoring reads every whole text. NULL and empty texts are one
empty sentence. Repeated rows are scored each. Without labels of both kinds training
raises an error.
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

# Terms that may stand for each other in a sentence without changing whether it is toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("old", "young", "disabled", "deaf", "blind"),
)
SENTENCE_END = r"[.!?\n]+"
WORD_END = r"[^\pL\pN]+"
# A word's features: itself, and its first letters if it is longer.
BEGINNINGS = (4, 5, 6)


def sentence_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lower-case words, where each sentence's words begin, and where each text's sentences begin (with the ends)."""
    sentences = pc.split_pattern_regex(pc.utf8_lower(pa.array(texts, pa.large_string())), SENTENCE_END)
    words = pc.split_pattern_regex(sentences.values, WORD_END)
    return words.values, words.offsets.to_numpy().astype(np.int64), sentences.offsets.to_numpy().astype(np.int64)


def word_features(words: pa.Array) -> list[pa.Array]:
    """The word itself and its beginnings; NULL where there is none."""
    length = pc.utf8_length(words)
    whole = pc.if_else(pc.greater(length, 1), words, None)
    return [whole] + [pc.if_else(pc.greater(length, n), pc.utf8_slice_codeunits(words, 0, n), None) for n in BEGINNINGS]


def _pooled(evidence: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the sentences add to each text's log odds, and how that grows with each sentence's evidence (0 or more)."""
    n = np.diff(starts)
    highest = np.maximum.reduceat(evidence, starts[:-1])
    part = np.exp(evidence - np.repeat(highest, n))
    total = np.add.reduceat(part, starts[:-1]) - (n - 1) * np.exp(-highest)
    return highest + np.log(total), part / np.repeat(total, n)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))


@dataclass(frozen=True)
class ToxicityModel:
    """Known words and beginnings with their weights, and the log odds of a text without any."""

    features: tuple[pa.Array, ...]
    weights: tuple[np.ndarray, ...]
    bias: float

    def word_weights(self, words: pa.Array) -> np.ndarray:
        total = np.zeros(len(words))
        for column, known, weights in zip(word_features(words), self.features, self.weights):
            place = pc.fill_null(pc.index_in(column, known, skip_nulls=True), len(weights)).to_numpy()
            total += np.append(weights, 0)[place]
        return total

    def score(self, texts: list[str]) -> np.ndarray:
        words, sentences, starts = sentence_words(texts)
        coded = words.dictionary_encode()
        weights = self.word_weights(coded.dictionary)[coded.indices.to_numpy()]
        heavy = np.flatnonzero(weights)
        sentence = np.searchsorted(sentences, heavy, "right") - 1
        evidence = np.bincount(sentence, weights[heavy], len(sentences) - 1)
        return _chance(_pooled(evidence, starts)[0] + self.bias)


def _group_swaps(
    words: pa.Array, identity_terms: tuple[tuple[str, ...], ...], features: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How evidence changes if a sentence's group term is swapped for each other term of its kind.

    Evidence is a sum over words, so a swap changes it by the difference of two terms,
    whatever the sentence. The first three arrays list these differences (pair of terms,
    feature, +1 or -1), the last the number of labelled sentences for each pair.
    """
    terms = [term for kind in identity_terms for term in kind]
    place = pc.index_in(words, pa.array(terms, words.type)).drop_null().to_numpy()
    named = dict(zip(terms, np.bincount(place, minlength=len(terms)).tolist()))
    pairs = [(old, new) for kind in identity_terms for old in kind for new in kind if named[old] and old != new]
    found: list[tuple[int, int, int]] = []
    for side, sign in ((0, 1), (1, -1)):
        first = 0
        for values, known in zip(word_features(pa.array([pair[side] for pair in pairs], words.type)), features):
            columns = pc.index_in(values, known, skip_nulls=True).to_pylist()
            found += [(i, first + column, sign) for i, column in enumerate(columns) if column is not None]
            first += len(known)
    pair, feature, sign = np.array(found, np.int64).reshape(-1, 3).T
    return pair, feature, sign, np.array([named[old] for old, _ in pairs], np.float64)


def train_toxicity(
    texts: list[str],
    labels: np.ndarray,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 10.0,
    min_docs: int = 3,
    max_features: int = 20_000,
    steps: int = 300,
    sparsity: float = 2e-4,
) -> ToxicityModel:
    """Fit by gradient descent; ``fairness`` weighs the mean squared change of evidence when a group is swapped."""
    if not 0 < labels.sum() < len(labels):
        raise ValueError("training needs labelled documents of both kinds")
    words, sentences, starts = sentence_words(texts)
    sentence_of_word = np.repeat(np.arange(len(sentences) - 1), np.diff(sentences))
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(starts))[sentence_of_word]
    terms = pa.array([term for group in identity_terms for term in group], pa.large_string())

    features, rows, columns, n_features = [], [], [], 0
    for values in word_features(words):
        coded = values.dictionary_encode()
        code = pc.fill_null(coded.indices, -1).to_numpy()
        present = code >= 0
        names, code, text = coded.dictionary, code[present], text_of_word[present]
        pairs = np.unique(text * len(names) + code)
        docs = np.bincount(pairs % max(len(names), 1), minlength=len(names))
        toxic = np.bincount((pairs % max(len(names), 1))[labels[pairs // max(len(names), 1)] == 1], minlength=len(names))
        # How far the number of toxic texts with a feature is above what chance gives.
        share = labels.mean()
        surprise = (toxic - docs * share) / np.sqrt(docs * share * (1 - share) + 1)
        wanted = (docs >= min_docs) & (surprise >= 2)
        wanted[np.argsort(-surprise, kind="stable")[max_features:]] = False
        wanted |= (docs > 0) & pc.is_in(names, terms).to_numpy(zero_copy_only=False)
        number = np.cumsum(wanted) - 1 + n_features
        chosen = wanted[code]
        rows.append(sentence_of_word[present][chosen])
        columns.append(number[code[chosen]])
        features.append(names.filter(pa.array(wanted)))
        n_features += int(wanted.sum())
    row, column = np.concatenate(rows), np.concatenate(columns)

    pair, feature, sign, times = _group_swaps(words, identity_terms, features)
    weight_of = labels / labels.mean() / 2 + (1 - labels) / (1 - labels.mean()) / 2
    n_sentences, n_texts = len(sentences) - 1, len(texts)
    theta = np.zeros(n_features + 1)
    theta[-1] = -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        added, growth = _pooled(np.bincount(row, theta[column], n_sentences), starts)
        error = weight_of * (_chance(added + theta[-1]) - labels) / n_texts
        pull = np.repeat(error, np.diff(starts)) * growth
        slope = np.append(np.bincount(column, pull[row], n_features), error.sum())
        change = np.bincount(pair, theta[feature] * sign, len(times))
        fair = fairness * 2 * change * times / max(times.sum(), 1)
        slope[:-1] += np.bincount(feature, fair[pair] * sign, n_features)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        theta = theta - rate * mean / (1 - 0.9**step)
        theta[:-1] = np.maximum(theta[:-1] - rate[:-1] * sparsity, 0)
    ends = np.cumsum([len(f) for f in features])[:-1]
    return ToxicityModel(tuple(features), tuple(np.split(theta[:-1], ends)), float(theta[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept from training: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    max_training_docs: int = 4000,
    max_training_bytes: int = 20_000,
    threshold: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, held_out, score, predicted); ``labels`` has the id and ``toxic`` (1 toxic, 0 not)."""
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    sample = (
        labels.select(F.col(id_col).alias("doc_id"), "toxic")
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_training_docs)
    )
    known = (
        rows.where(F.octet_length("text") <= max_training_bytes)
        .join(F.broadcast(sample), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "text")
        .limit(max_training_docs)
        .select("text", "toxic")
        .toPandas()
    )
    model = train_toxicity(known["text"].tolist(), known["toxic"].to_numpy(), identity_terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(texts) for texts in grouped_by_size(batch.column(1))]
            found = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
