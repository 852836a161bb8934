"""A quality classifier learned without labelled documents.

Simple labellers look at one trait each - symbols, capitals, stray separators,
exclamation marks, repeated phrases, repeated lines, odd words - and vote bad,
good or nothing.  Expectation-maximisation over the vote patterns of the whole corpus
estimates how reliable each labeller is.  The resulting probabilities are the
targets of a linear scorer over hashed word shapes, which also judges documents
on which the labellers disagree or say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.llm.repetition import measure, repeated_words
from vendora.llm.words import TextSlice, mix, released, text_slices

#: Each labeller votes bad where its share is above this.
BAD_ABOVE = {
    "symbols": 0.05,
    "capitals": 0.5,
    "separators": 0.15,
    "exclamations": 0.2,
    "repeated_phrases": 0.5,
    "repeated_lines": 0.3,
    "odd_words": 0.5,
}
#: The last labeller votes good where few words are odd and few phrases repeat.
GOOD_BELOW = {"odd_words": 0.15, "repeated_phrases": 0.3}
FEATURES = 4096
#: The scorer is fitted on a repeatable sample of about so many documents.
SAMPLE_DOCUMENTS = 4000
EM_STEPS = 100
GRADIENT_STEPS = 400

_KINDS = np.arange(256)
_KINDS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")
_HAS_CONTENT = np.isin(_KINDS, [ord("a"), ord("A"), ord("0")])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, the bias, and each labeller's estimated accuracy."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]


def vote_patterns(part: TextSlice) -> np.ndarray:
    """Each text's votes as one number with a base-3 digit (0 none, 1 good, 2 bad) for each labeller."""
    counts = measure(part, ())
    words, sizes = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    in_text = lambda flags: np.diff(sums(flags)[part.bounds])
    of_words = lambda flags: np.diff(sums(flags)[part.word_bounds]) / words
    kinds = _KINDS[part.data]
    capitals, lower = sums(kinds == ord("A")), sums(kinds == ord("a"))
    content = sums(_HAS_CONTENT[part.data])
    in_word = lambda totals: totals[part.ends] - totals[part.starts]
    # an ordinary word has at most one capital and one other sign
    plain = (in_word(capitals) <= 1) & (in_word(capitals) + in_word(lower) >= np.maximum(part.ends - part.starts - 1, 1))
    shares = {
        "symbols": counts["n_symbols"] / sizes,
        "capitals": np.diff(capitals[part.bounds]) / np.maximum(np.diff((capitals + lower)[part.bounds]), 1),
        "separators": of_words(in_word(content) == 0),
        "exclamations": in_text(part.data == ord("!")) / words,
        "repeated_phrases": counts["n_repeat_words"] / words,
        "repeated_lines": counts["line_chars"] / np.maximum(counts["all_chars"], 1),
        "odd_words": of_words(~plain),
    }
    pattern = np.zeros(part.texts, np.int64)
    for name, limit in BAD_ABOVE.items():
        pattern = pattern * 3 + 2 * (shares[name] > limit)
    return pattern + np.all([shares[name] < limit for name, limit in GOOD_BELOW.items()], axis=0)


def shape_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word shapes: for each distinct pair the text, the feature and its square-rooted share.

    A shape is the kind of a word's first two and last two characters, its
    rough length, whether it repeats the word before, and whether it lies in a
    repeated phrase.
    """
    text, hashes, kinds = part.word_texts, part.hashes(), _KINDS[part.data]
    starts, ends = part.starts, part.ends
    shape = np.log2(ends - starts).astype(np.int64)
    for place in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shape = shape * 256 + kinds[place]
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    shape = shape * 4 + echo * 2 + repeated_words(part, hashes, 3)
    feature = (mix(shape.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    pairs, counts = np.unique(text * FEATURES + feature, return_counts=True)
    text = pairs // FEATURES
    return text, pairs % FEATURES, np.sqrt(counts / np.diff(part.word_bounds)[text])


def estimate_labels(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, float]]:
    """Each pattern's probability of bad text, and each labeller's accuracy, by expectation-maximisation.

    A labeller's votes are right with one unknown probability, independently of
    the others; texts on which it doesn't vote say nothing about it.  Both labels
    are equally likely before any vote, and every labeller starts at 0.9.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(BAD_ABOVE))[::-1] % 3
    says_bad, given = votes == 2, votes > 0
    accuracy = np.full(len(BAD_ABOVE), 0.9)
    for _ in range(EM_STEPS):
        trust = np.log(accuracy / (1 - accuracy))
        bad = 1 / (1 + np.exp(-np.clip(np.where(says_bad, trust, -trust * given).sum(1), -30, 30)))
        right = np.where(says_bad, bad[:, None], 1 - bad[:, None]) * given * counts[:, None]
        # ten more votes, nine of them right, stand for what is believed at the start
        accuracy = np.clip((right.sum(0) + 9) / ((given * counts[:, None]).sum(0) + 10), 0.51, 0.999)
    return bad, dict(zip(BAD_ABOVE, accuracy.tolist(), strict=True))


def fit_linear(matrix: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by gradient steps with momentum."""
    weights, bias, pace, bias_pace = np.zeros(matrix.shape[1], np.float32), 0.0, 0.0, 0.0
    for _ in range(GRADIENT_STEPS):
        error = 1 / (1 + np.exp(-np.clip(matrix @ weights + bias, -30, 30))) - targets
        pace = 0.9 * pace - 0.5 * (matrix.T @ error / len(matrix) + 1e-4 * weights)
        bias_pace = 0.9 * bias_pace - 0.5 * error.mean()
        weights, bias = weights + pace, bias + bias_pace
    return weights, float(bias)


def train_quality_model(documents: DataFrame) -> QualityModel:
    """Learn from the ``text`` of all documents; the linear scorer from a bounded sample of them.

    ``documents`` also has doc_id, which only decides what is in the sample.
    Texts without words take no part.
    """
    documents = documents.select("doc_id", "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in text_slices(batch["text"]):
                found, counts = np.unique(vote_patterns(part)[np.diff(part.word_bounds) > 0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"pattern": found, "texts": counts.astype(np.int64)})

    rows = documents.mapInArrow(vote, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts")).collect()
    if not rows:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, {})
    patterns, counts = np.array(sorted(map(tuple, rows)), np.int64).T
    bad, accuracies = estimate_labels(patterns, counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in text_slices(batch["text"]):
                text, feature, value = shape_features(part)
                bounds = np.searchsorted(text, np.arange(part.texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "pattern": vote_patterns(part),
                    "features": pa.ListArray.from_arrays(bounds, pa.array(feature)),
                    "shares": pa.ListArray.from_arrays(bounds, pa.array(value)),
                })

    share = min(1.0, SAMPLE_DOCUMENTS / counts.sum())
    sample = documents.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))
    found = [r for r in sample.mapInArrow(describe, "pattern long, features array<long>, shares array<double>").collect() if r.features]
    weights = np.zeros(FEATURES, np.float32)
    if not found:
        return QualityModel(weights, float(np.log((bad @ counts + 1) / ((1 - bad) @ counts + 1))), accuracies)
    used, column = np.unique(np.concatenate([r.features for r in found]), return_inverse=True)
    matrix = np.zeros((len(found), len(used)), np.float32)
    matrix[np.repeat(np.arange(len(found)), [len(r.features) for r in found]), column] = np.concatenate([r.shares for r in found])
    weights[used], bias = fit_linear(matrix, bad[np.searchsorted(patterns, [r.pattern for r in found])])
    return QualityModel(weights, bias, accuracies)


def score_quality(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add ``quality``, from 0 (bad) to 1, and ``kept``, whether it is at least ``least``.

    NULL texts and texts without words have quality 0.  Other columns pass
    through; ones named like an added column are replaced.
    """
    documents = documents.drop("quality", "kept")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in text_slices(batch["text"]):
                text, feature, value = shape_features(part)
                total = np.bincount(text, value * model.weights[feature], part.texts) + model.bias
                quality = np.where(np.diff(part.word_bounds) > 0, 1 / (1 + np.exp(np.clip(total, -30, 30))), 0.0)
                own = batch.slice(part.first, part.texts)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(quality)], [*own.schema.names, "quality"])

    scored = documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField("quality", T.DoubleType())]))
    return scored.withColumn("kept", F.col("quality") >= least)
