"""The operators with production parameters over the tables of a folder.

Each function takes a Spark session and a folder that holds the tables as
``<name>.parquet`` and returns its full result.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import (
    hard_negatives, lexical, mixing, near_duplicates, pieces, quality_model, repeats, repetition, sharding, token_files, top_k, toxicity, warc,
)
from vendora.scratch import materialize, scratch_path

SHARDS = 24
CAPTURE_DATE = "2024-01-01T00:00:00Z"
TOXIC_FROM = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 24 with nearly equal bytes, and its place in the shard.

    Documents with equal texts share a shard; a missing text is an empty one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    records = _table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce("text", F.lit("")).alias("content"),
    ).withColumn("virtual_slot", sharding.slot_of(["content"])).drop("content")
    records = materialize(records, "record-sizes")
    maps = scratch_path(spark, "slot-map")
    sharding.save_slot_map(sharding.rebalance(sharding.slot_sizes(records, "size"), SHARDS), maps, version=1)
    placed = sharding.assign_shards(records, sharding.load_slot_map(spark, maps, version=1), ["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids and decoded text, as counts and digests."""
    model = _tokenizer("piece_bpe_32k.model")
    texts = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = pieces.decode_ids(pieces.encode_texts(texts, model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, written to compressed files and read back, as counts and checksums."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model trained on three quarters of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    labels = labels.filter(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = toxicity.SAMPLE_TEXTS / max(1, labels.count())
    # at most about SAMPLE_TEXTS rows of two numbers
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    model = toxicity.train_toxicity(documents.join(F.broadcast(sample), "doc_id"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a web archive record, written and read back."""
    archives = scratch_path(spark, "archives")
    listing = warc.write_archives(_table(spark, folder, "pages"), archives, CAPTURE_DATE)
    records = warc.read_archives(spark, archives, listing, payloads=False)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = top_k.integer_vectors(_table(spark, folder, "embeddings"))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by the weakly supervised classifier, and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(documents, quality_model.train_quality_model(documents))
    return scored.select("doc_id", "quality", "kept")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict by the repetition rules."""
    checked = repetition.repetition_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    return checked.drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mixture takes, in the order of training."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    planned = mixing.plan_mixture(materialize(documents, "document-sizes"))
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(2.0))
    ordered = planned.withColumn("first_position", first).orderBy("first_position", "doc_id")
    return ordered.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "positions")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates at a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical.search_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its passages of 200 bytes that also occur elsewhere, as counts and a digest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    return cut.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five positives of every hundredth vector, each with its five hardest negatives.

    Every seventh vector counts under the next label, so that near neighbours with another label exist.
    """
    vectors = _table(spark, folder, "embeddings").filter("label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = top_k.integer_vectors(vectors.withColumn("label", label), scale=256, keep=["label"])
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
