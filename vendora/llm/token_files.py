"""Token ids in compressed binary files with access to single documents.

Each document is one zstandard frame holding its ids as little-endian unsigned
16-bit integers, or 32-bit ones for larger vocabularies.  Frames of short
documents compress badly alone, so all share a dictionary trained on id arrays.
An index, a Parquet table beside the files, names each document's file, byte
offset and dictionary hash, so one document is read without its neighbours.

A folder holds ``dictionary-<hash>``, ``ids/part-*`` and ``index``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendora.llm.files import new_file_name, open_folder
from vendora.llm.word_ids import WordIds
from vendora.llm.words import released, text_slices

#: The dictionary is trained on at most so many documents of at most so many bytes.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 1 << 16
DICTIONARY_BYTES = 1 << 16

#: A sign with one id of its own that hardly any text holds.
MARK = "\x01"

_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])

INDEX_SCHEMA = "doc_id long, file string, part int, offset long, bytes long, n_tokens long, before long, width int, dictionary string"


class WordTokenizer:
    """Ids of texts from a tokenizer file of the tokenizers library whose tokens never hold white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        (self.mark_id,) = self.library.encode(MARK, add_special_tokens=False).ids
        self.folds_case = self.library.encode("Ab").ids == self.library.encode("aB").ids
        self.words = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words in one text, with a mark after each that no word holds; its id parts them."""
        marked = np.array([MARK in word for word in words])
        if marked.any():
            alone = [self.library.encode(words[i], add_special_tokens=False).ids for i in np.flatnonzero(marked)]
            ids, counts = self._encode_words([word for word in words if MARK not in word])
            all_counts = np.zeros(len(words), np.int64)
            all_counts[~marked], all_counts[marked] = counts, [len(i) for i in alone]
            all_ids, is_marked = np.zeros(int(all_counts.sum()), np.int64), np.repeat(marked, all_counts)
            all_ids[~is_marked], all_ids[is_marked] = ids, np.concatenate(alone)
            return all_ids, all_counts
        text = f" {MARK} ".join([*words, ""])
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ends = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids and then ``end_id``; NULL counts as an empty text."""
        for part in text_slices(texts, size=1 << 19):
            # a full stop or comma after a letter is a word of its own to the tokenizer; apart, fewer words are new
            sign = np.isin(part.data[part.ends - 1], [ord("."), ord(",")]) & _ASCII_LETTER[part.data[part.ends - 2]]
            sign &= part.ends - part.starts > 1
            starts = np.sort(np.concatenate([part.starts, part.ends[sign] - 1]))
            ends = np.sort(np.concatenate([part.ends - sign, part.ends[sign]]))
            # the tokenizer ignores case, but for the names of its special tokens
            plain = self.folds_case and b"<|" not in part.data.tobytes()
            ids, counts = self.words(part.data, starts, ends, fold_case=plain)
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, part.bounds[1:])]
            ids = np.insert(ids, ends, end_id)
            yield from np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, loaded once in each worker."""
    return WordTokenizer(path)


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample; empty if there is too little text.

    The dictionary changes the size of the files, never what is read from them.
    """
    short = documents.filter(F.octet_length("text") <= SAMPLE_BYTES).select("text").limit(SAMPLE_DOCUMENTS)
    texts = pa.array([r.text for r in short.collect()], pa.string())
    encoder = word_tokenizer(tokenizer)
    arrays = [ids.astype(f"<u{encoder.width}").tobytes() for ids in encoder.encode(texts, end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``documents`` (doc_id, text) and store their ids in ascending order of doc_id.

    Every document gets its whole text's ids and then ``end_id``; NULL and
    empty texts get the end id alone.  Rows with the same doc_id are all kept,
    by text.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(documents, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest() if dictionary else ""
    system, root = open_folder(folder)
    system.create_dir(f"{root}/ids", recursive=True)
    if dictionary:
        with system.open_output_stream(f"{root}/dictionary-{name}") as out:
            out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        own_system, own_root = open_folder(folder)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_dict_id=False)
        file = new_file_name(".ids")
        part, offset, before = int(file[5:11]), 0, 0
        with own_system.open_output_stream(f"{own_root}/ids/{file}") as out:
            for batch in released(batches):
                sizes, counts = [], []
                for ids in encoder.encode(batch["text"], end_id):
                    frame = compressor.compress(ids.astype(f"<u{encoder.width}").tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(ids))
                ends, totals = offset + np.cumsum(sizes, dtype=np.int64), before + np.cumsum(counts, dtype=np.int64)
                rows = len(sizes)
                if rows:
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch["doc_id"],
                        "file": pa.array([file] * rows),
                        "part": pa.array([part] * rows, pa.int32()),
                        "offset": ends - sizes,
                        "bytes": np.array(sizes, np.int64),
                        "n_tokens": np.array(counts, np.int64),
                        "before": totals - counts,
                        "width": pa.array([encoder.width] * rows, pa.int32()),
                        "dictionary": pa.array([name] * rows),
                    })
                    offset, before = int(ends[-1]), int(totals[-1])

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, where: str | None = None) -> DataFrame:
    """Read documents back: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one.  ``ids`` is
    binary, little-endian unsigned 32-bit integers.  ``where`` is a condition
    on the index, such as ``doc_id = 7``; only matching documents are read.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("files_before"))
    # the index is placed before it is read from, so that ids are never shuffled
    wanted = (index.filter(where) if where else index).join(starts, "part").sortWithinPartitions("part", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        decompressors: dict[str, zstandard.ZstdDecompressor] = {}
        name, source = "", None
        for batch in released(batches):
            out, places = [], batch.select(["file", "offset", "bytes", "width", "dictionary"]).to_pydict()
            for file, offset, size, width, dictionary in zip(*places.values(), strict=True):
                if dictionary not in decompressors:
                    shared = None
                    if dictionary:
                        with system.open_input_stream(f"{root}/dictionary-{dictionary}") as stream:
                            raw = stream.read()
                        if hashlib.sha256(raw).hexdigest() != dictionary:
                            raise ValueError(f"dictionary {dictionary} of {folder} is damaged")
                        shared = zstandard.ZstdCompressionDict(raw)
                    decompressors[dictionary] = zstandard.ZstdDecompressor(dict_data=shared)
                if file != name:
                    name, source = file, pa.BufferedInputStream(system.open_input_file(f"{root}/ids/{file}"), 1 << 20)
                    at = 0
                if offset < at:
                    source, at = pa.BufferedInputStream(system.open_input_file(f"{root}/ids/{file}"), 1 << 20), 0
                if offset > at:
                    source = system.open_input_file(f"{root}/ids/{file}")
                    source.seek(offset)
                    source = pa.BufferedInputStream(source, 1 << 20)
                frame, at = source.read(size), offset + size
                ids = np.frombuffer(decompressors[dictionary].decompress(frame), f"<u{width}")
                out.append(ids.astype("<u4").tobytes())
            start = pa.compute.add(batch["files_before"], batch["before"])
            columns = [batch["doc_id"], start, batch["n_tokens"], pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return wanted.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
