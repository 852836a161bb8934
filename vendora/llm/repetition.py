"""Quality rules for repeated text.

Windows of several word lengths are hashed over whole texts.  The share of a
text's characters that lie inside repeated windows, and inside lines that
repeat an earlier line, tells running text from loops, menus and templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.llm.words import TextSlice, mix, released, span_hashes, text_slices, window_hashes

SYMBOLS = b"#*$%&|<>"
LINE_END = 0x0A


@dataclass(frozen=True)
class RepetitionLimits:
    """A text is kept while it has enough words and no share exceeds its limit.

    ``repeat_words`` limits words inside repeated three-word windows.
    ``windows`` maps a window length to the largest share of characters inside
    windows of that many words that occur twice or more in the text, and
    ``lines`` limits the share inside lines that repeat an earlier one.
    """

    least_words: int = 50
    repeat_words: float = 0.5
    windows: tuple[tuple[int, float], ...] = ((5, 0.4), (10, 0.4))
    lines: float = 0.4


LIMITS = RepetitionLimits()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _of_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(values ^ mix(text.astype(np.uint64)))


def repeated_words(part: TextSlice, hashes: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether it lies in a window of ``length`` words that its text holds twice or more."""
    text = part.word_texts
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= length:
        inside = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
        windows = _of_text(window_hashes(hashes, length)[inside], text[inside])
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = inside[counts[which] > 1]
        np.add.at(covered, starts, 1)
        np.subtract.at(covered, starts + length, 1)
    return np.cumsum(covered)[:-1] > 0


def measure(part: TextSlice, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts of each text, and its characters inside repeated windows and lines."""
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    per_text = lambda totals, bounds: np.diff(totals[bounds])
    characters = sums(part.data & 0xC0 != 0x80)
    word_sizes = characters[part.ends] - characters[part.starts]
    hashes, of_words = part.hashes(), part.word_bounds
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    breaks = np.flatnonzero(part.data == LINE_END)
    starts = np.unique(np.concatenate([part.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends = ends - ((ends > starts) & (part.data[ends - 1] == LINE_END))
    filled = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(part.bounds, starts, "right") - 1
    again = np.ones(len(starts), bool)
    again[np.unique(_of_text(span_hashes(part.data, starts, ends), text), return_index=True)[1]] = False
    line_sizes = np.where(again, characters[ends] - characters[starts], 0)

    out = {
        "n_words": np.diff(of_words),
        "word_chars": per_text(sums(word_sizes), of_words),
        "n_symbols": per_text(sums(is_symbol[part.data]), part.bounds),
        "n_dup_lines": np.bincount(text[again], minlength=part.texts),
        "n_repeat_words": per_text(sums(repeated_words(part, hashes, 3)), of_words),
        "all_chars": per_text(characters, part.bounds),
        "line_chars": np.bincount(text, line_sizes, part.texts).astype(np.int64),
    }
    for length in lengths:
        out[f"window_{length}_chars"] = per_text(sums(np.where(repeated_words(part, hashes, length), word_sizes, 0)), of_words)
    return {k: v.astype(np.int64) for k, v in out.items()}


def repetition_rules(documents: DataFrame, limits: RepetitionLimits = LIMITS) -> DataFrame:
    """Add counts and a verdict to each document.

    Added are n_words, word_chars (code points in words), n_symbols (characters
    of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in three-word windows found twice or more),
    repeated_lines and repeated_<n>_words (shares of characters), base_failed
    (too short or mostly three-word repeats) and kept.  A NULL text counts as
    empty and fails.  Other columns pass through; ones named like an added
    column are replaced.
    """
    lengths = tuple(n for n, _ in limits.windows)
    sizes = [*COUNTS, "all_chars", "line_chars", *(f"window_{n}_chars" for n in lengths)]
    shares = {"repeated_lines": ("line_chars", "all_chars", limits.lines)}
    shares |= {f"repeated_{n}_words": (f"window_{n}_chars", "word_chars", most) for n, most in limits.windows}
    documents = documents.drop(*sizes, *shares, "base_failed", "kept")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in text_slices(batch["text"]):
                own = batch.slice(part.first, part.texts)
                found = measure(part, lengths)
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(found[k]) for k in sizes)], [*own.schema.names, *sizes])

    schema = T.StructType([*documents.schema.fields, *(T.StructField(k, T.LongType()) for k in sizes)])
    counted = documents.mapInArrow(count, schema)
    counted = counted.withColumns({k: F.col(a) / F.greatest(F.col(b), F.lit(1)) for k, (a, b, _) in shares.items()})
    failed = (F.col("n_words") < limits.least_words) | (F.col("n_repeat_words") > limits.repeat_words * F.col("n_words"))
    kept = ~F.col("base_failed")
    for name, (_, _, most) in shares.items():
        kept = kept & (F.col(name) <= most)
    return counted.withColumn("base_failed", failed).withColumn("kept", kept).drop(*sizes[len(COUNTS) :])
