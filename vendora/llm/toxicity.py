"""Toxicity scores from gradient-boosted trees with isotonic calibration.

A few dense features describe each text: how densely words of two learned
lexicons occur, how many of those stand near a word that addresses the reader,
and the rates of capitals, exclamation marks, other punctuation and signs put
inside words.  The lexicons hold words that occur far more often in toxic
training texts than in others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.llm.words import TextSlice, released, span_hashes, text_slices
from vendora.scratch import materialize

#: Training uses a repeatable sample of about so many labelled texts.
SAMPLE_TEXTS = 20_000
LEXICON_WORDS = 2000
#: Smallest logarithm of how much more often toxic texts hold a word, for the wide and the narrow lexicon.
WIDE, NARROW = 1.5, 3.0
#: Words to either side in which an address counts as near.
NEAR = 5
#: Words that address the reader, in English, German, French and Spanish.
ADDRESSES = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)

FEATURES = ("narrow_density", "wide_density", "narrow_hits", "near_address", "capitals", "exclamations", "punctuation", "obfuscation", "length")

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_BLANK = np.array([b in b" \t\n\v\f\r" for b in range(256)])
_CAPITAL = np.array([ord("A") <= b <= ord("Z") for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Both lexicons, the trees and the calibration curve."""

    wide: list[str]
    narrow: list[str]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    #: The score of every text where one label was given only.
    share: float = 0.0


def _word_hashes(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, raw)])
    return np.sort(span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends[:-1], ends[1:], fold_case=True))


def _within(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def measure(part: TextSlice, wide: np.ndarray, narrow: np.ndarray, addresses: np.ndarray) -> np.ndarray:
    """The dense features of each text, one row each; ``part`` holds runs of letters as words."""
    hashes = part.hashes(fold_case=True)
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    of_words = lambda flags: np.diff(sums(flags)[part.word_bounds])
    of_bytes = lambda flags: np.diff(sums(flags)[part.bounds])
    words = np.maximum(np.diff(part.word_bounds), 1)
    hits, strong = _within(hashes, wide), _within(hashes, narrow)
    address, text = sums(_within(hashes, addresses)), part.word_texts
    at = np.arange(len(hashes))
    low, high = np.maximum(at - NEAR, part.word_bounds[text]), np.minimum(at + NEAR + 1, part.word_bounds[text + 1])
    near = hits & (address[high] > address[low])
    letter, blank = _LETTER[part.data], _BLANK[part.data]
    inner = np.zeros(len(part.data), bool)
    inner[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & ~blank[1:-1]
    letters = np.maximum(of_bytes(letter), 1)
    return np.stack([
        of_words(strong) / words,
        of_words(hits) / words,
        np.log1p(of_words(strong)),
        of_words(near) / words,
        of_bytes(_CAPITAL[part.data]) / letters,
        of_bytes(part.data == ord("!")) / words,
        of_bytes(~letter & ~blank) / words,
        of_bytes(inner) / words,
        np.log1p(words),
    ], 1)


def learn_lexicons(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words, in lower case, that toxic texts hold more often; ``texts`` has text and toxic.

    A word must occur in at least three toxic texts.  The number of words is bounded.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            toxic = np.asarray(batch["toxic"]).astype(np.int64)
            for part in text_slices(batch["text"], letters_only=True):
                hashes, raw = part.hashes(fold_case=True), part.data.tobytes()
                _, first = np.unique(hashes ^ part.word_texts.astype(np.uint64) << np.uint64(40), return_index=True)
                _, shown, which = np.unique(hashes[first], return_index=True, return_inverse=True)
                label = toxic[part.first + part.word_texts[first]]
                yield pa.RecordBatch.from_pydict({
                    "word": [raw[part.starts[i] : part.ends[i]].decode() for i in first[shown]],
                    "toxic": np.bincount(which, label, len(shown)).astype(np.int64),
                    "other": np.bincount(which, 1 - label, len(shown)).astype(np.int64),
                })

    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, other = totals[0] or 0, totals[1] - (totals[0] or 0)
    counted = texts.select("text", "toxic").mapInArrow(count, "word string, toxic long, other long")
    # only A-Z change case, as in the hashes
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = counted.groupBy(lower.alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    more = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    found = counted.filter("toxic >= 3").select("word", "toxic", more.alias("more")).filter(F.col("more") > WIDE)
    rows = found.orderBy(F.desc(F.col("more") * F.sqrt("toxic")), "word").limit(LEXICON_WORDS).collect()
    return sorted(r.word for r in rows), sorted(r.word for r in rows if r.more > NARROW)


def add_features(texts: DataFrame, wide: list[str], narrow: list[str]) -> DataFrame:
    """Add ``features``, an array of the dense features of ``text``."""
    texts = texts.drop("features")
    tables = [_word_hashes(words) for words in (wide, narrow, list(ADDRESSES))]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in text_slices(batch["text"], letters_only=True):
                own = batch.slice(part.first, part.texts).drop_columns(["text"])
                values = measure(part, *tables)
                bounds = pa.array(np.arange(part.texts + 1, dtype=np.int32) * len(FEATURES))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.ListArray.from_arrays(bounds, values.ravel())], [*own.schema.names, "features"])

    others = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*others, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return texts.select(*(f.name for f in others), "text").mapInArrow(describe, schema)


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Train on ``labelled`` (doc_id, text, toxic 0 or 1), at most about ``SAMPLE_TEXTS`` rows of it.

    The lexicons that describe one half of the texts come from the other half,
    so that words found by chance don't look reliable to the trees.  The trees
    learn from four fifths and the calibration from the rest.  doc_id only deals
    texts to these parts.  Rows without a label take no part.  With texts of one
    label only, all scores are that label's share.
    """
    rows = materialize(labelled.filter("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int")), "labelled")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    wide, narrow = learn_lexicons(rows)
    described = add_features(rows.filter(half), *learn_lexicons(rows.filter(~half))).unionByName(
        add_features(rows.filter(~half), *learn_lexicons(rows.filter(half)))
    )
    examples = described.select("doc_id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    examples = materialize(examples, "toxicity-examples").cache()
    fifth = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0
    if examples.filter(~fifth).select("label").distinct().count() < 2:
        share = examples.agg(F.avg("label")).first()[0] or 0.0
        examples.unpersist()
        return ToxicityModel(wide, narrow, None, None, share)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(examples.filter(~fifth).coalesce(4))
    held = trees.transform(examples.filter(fifth)).select("label", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw").fit(held) if held.head(1) else None
    examples.unpersist()
    return ToxicityModel(wide, narrow, trees, curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, the estimated probability from 0 to 1 that the text is toxic.

    NULL counts as an empty text.  Other columns pass through; ones named like
    a column that the steps add are replaced.
    """
    documents = documents.drop("features", "raw", "score", "rawPrediction", "probability", "prediction")
    others = [c for c in documents.columns if c != "text"]
    described = add_features(documents, model.wide, model.narrow)
    if model.trees is None:
        return described.select(*others, F.lit(model.share).alias("score"))
    scored = model.trees.transform(described.withColumn("features", array_to_vector("features")))
    scored = scored.select(*others, vector_to_array("probability")[1].alias("raw"))
    if model.curve is None:
        return scored.withColumnRenamed("raw", "score")
    # the curve has steps; a small part of the raw score keeps the order inside a step
    calibrated = model.curve.transform(scored)
    return calibrated.select(*others, (0.95 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")) + 0.05 * F.col("raw")).alias("score"))
