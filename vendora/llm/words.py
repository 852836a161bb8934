"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  All of these are single
bytes in UTF-8, so words are found and hashed on the bytes of a whole Arrow
column, without a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 18
#: Bytes hashed at once.
PART_BYTES = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])
#: Every ASCII character but letters and digits parts words.
NO_LETTER_OR_DIGIT = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


#: The C library's call that gives freed memory back to the system, where it has one.
_GIVE_BACK = getattr(ctypes.CDLL(None), "malloc_trim", None)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on batches and give freed memory back to the system after each.

    Spark keeps Python workers for later tasks; without this an idle one holds
    on to about as much as its largest batch needed.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if _GIVE_BACK is not None:
            _GIVE_BACK(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; ``fold_case`` reads A-Z as a-z.

    Spans are in order and do not overlap.  Every byte is mixed with its place in
    the span before the span's bytes are added up, so no pattern of repeated or
    exchanged bytes cancels out.  Memory is bounded, however long a span is.
    """
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    totals = (ends - starts).astype(np.uint64) * _MULTIPLIER
    at = int(starts[0]) if len(starts) else 0
    while len(starts) and at < ends[-1]:
        to = min(at + PART_BYTES, int(ends[-1]))
        one, other = np.searchsorted(ends, at, "right"), np.searchsorted(starts, to, "left")
        if one == other:
            at = to
            continue
        begins = np.maximum(starts[one:other], at)
        at = int(begins[0])
        first_byte = np.repeat(starts[one:other], np.diff(np.append(begins, to)))
        mixed = codes[data[at:to]] + (np.arange(at, to) - first_byte).astype(np.uint64) * _PLACE
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(mixed ^ (mixed >> np.uint64(29)), out=sums[1:])
        totals[one:other] += sums[np.minimum(ends[one:other], to) - at] - sums[begins - at]
        at = to
    return mix(totals)


@dataclass(frozen=True)
class TextSlice:
    """Some consecutive texts: their bytes, text bounds, and the words in them.

    ``bounds`` has one entry more than there are texts.  ``starts`` and
    ``ends`` are byte positions of words; the words of text ``i`` are those
    from ``word_bounds[i]`` up to ``word_bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def word_texts(self) -> np.ndarray:
        """For each word, the index of its text within this slice."""
        return np.repeat(np.arange(self.texts), np.diff(self.word_bounds))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, fold_case)


def text_slices(
    column: pa.Array | pa.ChunkedArray, letters_only: bool = False, size: int = SLICE_BYTES, apart: np.ndarray | None = None
) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``size`` bytes; NULL counts as an empty text.

    With ``letters_only`` the words are runs of letters: every ASCII character
    that is no letter parts them.  ``apart`` says for each of the 256 bytes
    whether it parts words, instead.
    """
    if apart is None:
        apart = _NO_LETTER if letters_only else _SPACE
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        own = everything[offsets[first] : offsets[last]]
        inside = ~apart[own]
        before, after = np.zeros(len(own) + 1, bool), np.zeros(len(own) + 1, bool)
        before[1:], after[:-1] = inside, inside
        before[bounds] = False
        after[bounds] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield TextSlice(first, own, bounds, starts, ends, np.searchsorted(starts, bounds))
        first = last


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; windows may cross texts."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _MULTIPLIER + mix(hashes[i : i + count] + np.uint64(i))
    return mix(total)
