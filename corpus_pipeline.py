"""From raw documents to training data, in five stages.

Low-quality documents go, then those full of repetition, then all but one of
each group of near-duplicates.  What is left is mixed by source into the order
of training and encoded.  Each stage's result is stored before the next reads
it, so a failed stage starts again from the last stored result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import mixing, near_duplicates, pieces, quality_model, repetition
from vendora.scratch import scratch_path

#: Being short is no repetition, so the rules here have no least length.
LIMITS = repetition.RepetitionLimits(least_words=1)


def _columns_apart(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """Rename the columns that a stage doesn't use, so that none clashes with one that it adds."""
    return docs.select(*used, *[F.col(f"`{c}`").alias(f"input_{i}") for i, c in enumerate(docs.columns) if c not in used])


def _columns_as_in(docs: DataFrame, rows: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """The columns of ``docs``, from rows made of ``_columns_apart``."""
    return rows.select(*[F.col(c if c in used else f"input_{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier rejects."""
    model = quality_model.train_quality_model(docs)
    scored = quality_model.score_quality(_columns_apart(docs, ("doc_id", "text")), model)
    return _columns_as_in(docs, scored.filter("kept"), ("doc_id", "text"))


def drop_repetitive_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that mostly repeat themselves."""
    checked = repetition.repetition_rules(_columns_apart(docs, ("doc_id", "text")), LIMITS)
    return _columns_as_in(docs, checked.filter("kept"), ("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight, repeats included, in the order of training."""
    used = ("doc_id", "text", "source")
    planned = mixing.plan_mixture(_columns_apart(docs, used).withColumn("size", mixing.word_count("text")))
    return _columns_as_in(docs, mixing.training_order(planned), used)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its piece ids and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_ids(pieces.encode_texts(docs, model), model)


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", drop_repetitive_text),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
