"""SentencePiece encoding and decoding with a byte-pair model.

Texts are normalised as the model says and cut into words, each with its
leading blanks.  All distinct words of a batch lie in one flat array of
symbols.  In each round every word finds the best pair of neighbouring symbols
it can merge, and all words merge theirs at once, in all places where the
sentencepiece library would merge it before it looks for another pair.  Words
without a pair to merge leave the array.  The ids are the library's, for words
of any length.

Decoding gathers the bytes of all pieces of a batch at once.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vendora.llm.word_ids import WordIds, spread
from vendora.llm.words import released

BLANK = "▁"
#: Texts handled at once inside a batch, by characters.
SLICE_CHARACTERS = 1 << 19

_BLANK_BYTES = BLANK.encode()
_NEVER = np.iinfo(np.int32).max

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Merge and byte tables of a sentencepiece BPE model file."""

    def __init__(self, path: str):
        self.library = model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(pieces) if not (special[i] or model.is_byte(i) or model.is_unused(i))}
        self.end_id = model.eos_id()
        self.unknown_id = model.unk_id()
        self.byte_ids = np.full(256, self.unknown_id, np.int32)
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i

        # characters that only occur inside longer pieces get symbols after the last id
        self.inner = sorted({c for p in plain for c in p} - plain.keys())
        symbols = plain | {c: size + i for i, c in enumerate(self.inner)}
        self.pieces = size
        self.characters = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.characters[ord(text)] = i
        scores = np.array([model.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        joins = [
            (symbols[p[:k]] << 32 | symbols[p[k:]], i)
            for p, i in plain.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        ]
        table = np.array(sorted(joins), np.int64).reshape(-1, 2)
        self.pairs, self.joined = np.append(table[:, 0], np.iinfo(np.int64).max), np.append(table[:, 1], 0)
        self.ranks = np.append(ranks[table[:, 1]], _NEVER).astype(np.int32)

        #: Symbols further apart than this never end up in one piece with what lies between.
        self.reach = 2 * max(map(len, plain), default=1)
        surfaces = [b"" if s else p.replace(BLANK, " ").encode() for p, s in zip(pieces, special, strict=True)]
        surfaces[self.unknown_id] = " ⁇ ".encode()
        for byte, i in enumerate(self.byte_ids):
            if i != self.unknown_id:
                surfaces[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.opens_blank = np.array([p.startswith(BLANK) for p in pieces])
        self.words = WordIds(self.encode_words)

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair of symbols in the merge table; the last row stands for none."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), at, len(self.pairs) - 1).astype(np.int32)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words; return what remains and each word's count of it.

        Characters without a symbol are negative and never merge.
        """
        results, order = [], []
        none = len(self.pairs) - 1
        words, symbols = np.arange(len(sizes)), symbols.copy()
        found = np.full(len(symbols), none, np.int32)
        found[:-1] = self.find_pairs(symbols[:-1], symbols[1:])
        found[np.cumsum(sizes) - 1] = none
        while len(words):
            ranks = self.ranks[found]
            best = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            going = best != _NEVER
            if not going.all():
                kept = np.repeat(going, sizes)
                results.append(symbols[~kept])
                order.append((words[~going], sizes[~going]))
                symbols, found, ranks = symbols[kept], found[kept], ranks[kept]
                words, sizes, best = words[going], sizes[going], best[going]
                if not len(words):
                    break
            ends = np.cumsum(sizes)
            left = self._merged_at_once(np.flatnonzero(ranks == np.repeat(best, sizes)), symbols, found, ends)
            symbols[left] = self.joined[found[left]]
            remains = np.ones(len(symbols), bool)
            remains[left + 1] = False
            sizes = sizes - np.bincount(np.searchsorted(ends, left, "right"), minlength=len(sizes))
            symbols, found = symbols[remains], found[remains]
            left = left - np.arange(len(left))
            new = np.concatenate([left, left[left > 0] - 1])
            new = new[new < len(symbols) - 1]
            found[new] = self.find_pairs(symbols[new], symbols[new + 1])
            found[np.cumsum(sizes) - 1] = none
        numbers = np.concatenate([n for n, _ in order])
        counts = np.concatenate([c for _, c in order])
        flat, starts = np.concatenate(results), np.cumsum(counts) - counts
        back = np.argsort(numbers)
        return flat[spread(starts[back], counts[back])], counts[back]

    def _merged_at_once(self, hits: np.ndarray, symbols: np.ndarray, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of all places of their words' best pairs, those that can merge in one round.

        The library merges the leftmost place first and looks again.  The next one
        follows, unless the first merge made a pair that goes before it.  Such a
        pair can only grow a piece, so it matters to places near by, not to others.
        """
        step = np.diff(hits, prepend=-2)
        run = np.maximum.accumulate(np.where(step != 1, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run) % 2 == 0]  # of overlapping places every other one
        joined, rank = self.joined[found[hits]], self.ranks[found[hits]]
        word = np.searchsorted(ends, hits, "right")
        after = np.minimum(hits + 2, len(symbols) - 1)
        right = np.where(hits + 2 < ends[word], symbols[after], -1)
        follows = np.append(False, hits[1:] == hits[:-1] + 2) & (np.append(-1, word[:-1]) == word)
        before = np.where(follows, np.append(0, joined[:-1]), symbols[np.maximum(hits - 1, 0)])
        before = np.where(hits > np.append(0, ends)[word], before, -1)
        sooner = (self.ranks[self.find_pairs(joined, right)] <= rank) | (self.ranks[self.find_pairs(before, joined)] <= rank)
        apart = np.append(True, (np.diff(hits) > self.reach) | (np.diff(word) > 0))
        earlier = np.cumsum(sooner) - sooner
        return hits[earlier == earlier[np.maximum.accumulate(np.where(apart, np.arange(len(hits)), 0))]]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and each word's count; characters the model lacks become their bytes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        known = self.characters[points].astype(np.int64)
        symbols = np.where(known >= 0, known, -1 - points)
        symbols, sizes = self.merge(symbols, sizes)
        lacking = (symbols < 0) | (symbols >= self.pieces)
        if not lacking.any():
            return symbols, sizes
        out, word_of = [], np.repeat(np.arange(len(words)), sizes)
        counts = np.bincount(word_of[~lacking], minlength=len(words))
        done = 0
        for i in np.flatnonzero(lacking):
            symbol = int(symbols[i])
            code = chr(-1 - symbol if symbol < 0 else ord(self.inner[symbol - self.pieces])).encode()
            ids = self.byte_ids[list(code)]
            ids = ids if (ids != self.unknown_id).all() else ids[:1]
            out += [symbols[done:i], ids]
            counts[word_of[i]] += len(ids)
            done = i + 1
        return np.concatenate([*out, symbols[done:]]), counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, without an end id, and each text's count.

        Words start at a blank that follows another character, or with a text.
        """
        texts = [t.encode() for t in self.library.normalize(texts)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        starts = np.zeros(len(data) + 4, bool)
        first, second, third = _BLANK_BYTES
        starts[: max(0, len(data) - 2)] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        starts[3:] &= ~starts[:-3]
        starts[bounds] = True
        starts = np.flatnonzero(starts[: len(data)])
        ids, counts = self.words(data, starts, np.append(starts[1:], len(data)))
        totals = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(totals[np.searchsorted(starts, bounds)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that the ids stand for; the blank that encoding puts first is left out."""
        starts = np.cumsum(counts) - counts
        sizes, places = self.surface_sizes[ids], self.surface_starts[ids].copy()
        visible = np.flatnonzero(sizes)
        first = np.searchsorted(visible, starts)
        held = first < len(visible)
        first = visible[first[held]]
        first = first[first < (starts + counts)[held]]
        first = first[self.opens_blank[ids[first]]]
        places[first] += 1
        sizes[first] -= 1
        data = self.surface[spread(places, sizes)]
        offsets = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        raw = data.tobytes()
        try:
            raw.decode()
            if not (data[offsets[:-1][offsets[:-1] < len(data)]] & 0xC0 == 0x80).any():
                return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw))
        except UnicodeDecodeError:
            pass
        bounds = offsets.tolist()
        return pa.array([raw[a:b].decode(errors="replace_each_byte") for a, b in zip(bounds, bounds[1:], strict=False)], pa.large_string())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once in each worker."""
    return PieceModel(path)


def _slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + most, "right")))
        yield slice(first, last)
        first = last


def encode_texts(texts: DataFrame, model: str, column: str = "text") -> DataFrame:
    """Replace ``column`` by ``ids``, the text's piece ids and then the end id.

    The whole text is encoded; NULL and an empty text give the end id alone.
    Other columns pass through; one named ``ids`` is replaced.  ``model`` is
    the path of a sentencepiece BPE model that every executor can read.
    """
    others = [c for c in texts.columns if c not in (column, "ids")]
    rows = texts.select(*others, column)
    fields = [f for f in rows.schema.fields if f.name != column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in released(batches):
            sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0))
            for part in _slices(sizes, SLICE_CHARACTERS):
                own = batch.slice(part.start, part.stop - part.start)
                ids, counts = pieces.encode([t or "" for t in own[column].to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), pieces.end_id)
                bounds = np.concatenate([[0], np.cumsum(counts + 1)]).astype(np.int32)
                out = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*(own[c] for c in others), out], [*others, "ids"])

    return rows.mapInArrow(encode, T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(rows: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the array column ``ids`` stands for.

    NULL and an empty array give an empty text.  Other columns pass through;
    one named ``decoded`` is replaced.
    """
    rows = rows.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in released(batches):
            counts = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(batch["ids"]), 0)).astype(np.int64)
            for part in _slices(counts, SLICE_CHARACTERS // 2):
                own = batch.slice(part.start, part.stop - part.start)
                text = pieces.decode(np.asarray(own["ids"].flatten()), counts[part]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*own.columns, text], [*own.schema.names, "decoded"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
