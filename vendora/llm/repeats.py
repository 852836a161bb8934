"""Removal of long passages that occur more than once, byte for byte.

Every string of ``length`` bytes that starts in two places is a repeat, wherever the
places are.  The work follows the distributed difference-cover construction of a
suffix array, cut short where order no longer matters: sort sampled strings, name
them, name longer strings, merge the positions between samples, and compare
neighbours.  Only equality counts here, so names are 64-bit fingerprints, and
sorting by name puts equal strings side by side.

1.  Sampling.  Of the short strings inside a window of ``length`` bytes, the one with
    the smallest fingerprint is the window's sample.  Equal windows have equal
    samples in equal places, which is what a difference cover guarantees; but this
    samples 1 position in 76 instead of 1 in 11.  Neighbouring windows share their
    sample, so a text falls into ranges of windows.
2.  Sampled strings are sorted by name.  A range whose sample occurs once has no
    repeat, and is done.
3.  Longer names.  The string that a whole range spans gets a name too.  Ranges with
    equal names are repeats in full, and are done.
4.  Merging.  What is left lies at the edges of repeats.  Each different range string
    with a common sample is sent to its equals once, and all its windows are
    compared.  Very common samples are dealt over several groups, whose unmatched
    windows are compared by fingerprint afterwards.

Nothing collects the ranges of a common passage in one task, and texts are read in
pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.operators.likely import mark_likely
from vendora.llm.word_ids import spread
from vendora.llm.words import mix, released
from vendora.scratch import materialize

#: Bytes of the strings that are sampled.
SAMPLE_BYTES = 50
#: Bytes of text handled at once.  Places in a piece must fit into ``_PLACE_BITS``.
PIECE_BYTES = 1 << 17
#: Different range strings with the same sample that are compared in one group.
GROUP_RANGES = 8192

_PLACE_BITS = np.uint64(20)
_PLACE_MASK = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64)

_RANGES = "name long, body long, doc long, twin int, start long, windows int"


class Fingerprints:
    """Fingerprints of any string inside some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.powers = np.full(len(data) + 1, _BASE, np.uint64)
        self.inverse = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        for steps in (self.powers, self.inverse):
            steps[0] = 1
            np.cumprod(steps, out=steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * self.powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def window_ranges(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of ``length`` bytes inside some texts into ranges with one sample each.

    ``bounds`` are the texts' bounds in ``data``.  Returns for each range its first
    window's start, its number of windows, the sample's name and the name of the
    whole string that the windows span.
    """
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    starts = spread(bounds[:-1], sizes)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    fingerprint = Fingerprints(data)
    short = min(SAMPLE_BYTES, length)
    names = fingerprint(slice(None, len(data) - short + 1), slice(short, None))
    least = names & ~_PLACE_MASK | np.arange(len(names), dtype=np.uint64)
    width, wanted = 1, length - short + 1
    while width * 2 <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    rest = wanted - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    sample = (least & _PLACE_MASK).astype(np.int64)[starts]
    first = np.flatnonzero(np.append(True, sample[1:] != sample[:-1]))
    windows = np.diff(np.append(first, len(starts)))
    begins, sample = starts[first], sample[first]
    body = fingerprint(begins, begins + windows + length - 1)
    # the sample's place and the number of windows are part of the name
    body = mix(body + mix(((sample - begins) << 20 | windows).astype(np.uint64)))
    return begins, windows, names[sample], body


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in pieces: number of the first text, where the piece starts in it, bytes and text bounds.

    A long text is a piece of its own, or several that overlap so that each window lies in one.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        if last > first:
            yield first, 0, everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        else:
            last = first + 1
            for at in range(0, int(offsets[last] - offsets[first]), PIECE_BYTES):
                piece = everything[offsets[first] + at : min(offsets[last], offsets[first] + at + PIECE_BYTES + length - 1)]
                yield first, at, piece, np.array([0, len(piece)])
        first = last


def _ranges(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for first, at, data, bounds in _pieces(batch["text"], length):
                begins, windows, names, bodies = window_ranges(data, bounds, length)
                text = np.searchsorted(bounds, begins, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "name": names.view(np.int64), "body": bodies.view(np.int64),
                    "doc": batch["doc"].take(pa.array(first + text)), "twin": batch["twin"].take(pa.array(first + text)),
                    "start": begins - bounds[text] + at, "windows": windows.astype(np.int32),
                })

    return cut


def _compare(length: int):
    """Compares the windows of range strings; rows arrive sorted by group."""

    def repeated(rows: pa.Table) -> pa.RecordBatch:
        strings = rows["string"].combine_chunks().cast(pa.large_binary())
        data = np.frombuffer(b"".join(strings.to_pylist()), np.uint8)
        sizes = np.asarray(pa.compute.binary_length(strings))
        windows = np.asarray(rows["windows"]).astype(np.int64)
        places = spread(np.cumsum(sizes) - sizes, windows)
        row = np.repeat(np.arange(len(rows)), windows)
        start = np.asarray(rows["start"])[row] + spread(np.zeros(len(rows), np.int64), windows)
        prints = Fingerprints(data)(places, places + length)
        _, which, counts = np.unique(prints, return_inverse=True, return_counts=True)
        again, alone, shared = counts[which] > 1, np.asarray(rows["copies"])[row] == 1, np.asarray(rows["groups"])[row] > 1
        # repeats of ranges with copies are known; other groups need to hear of all windows, and answer those without a match
        told = shared | again & alone
        row, start, prints, again, alone, shared = (x[told] for x in (row, start, prints, again, alone, shared))
        return pa.RecordBatch.from_pydict({
            "doc": rows["doc"].combine_chunks().take(pa.array(row)), "twin": rows["twin"].combine_chunks().take(pa.array(row)),
            "start": start, "found": again | ~alone, "print": pa.array(prints.view(np.int64), mask=~shared),
        })

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in released(batches):
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            names, group = np.asarray(rows["name"]), np.asarray(rows["group"])
            last = int(np.argmax((names == names[-1]) & (group == group[-1]))) if len(rows) else 0
            if last:
                yield repeated(rows.slice(0, last))
            held = rows.slice(last)
        if held is not None and len(held):
            yield repeated(held)

    return compare


def repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: runs of starts by doc and twin.

    ``documents`` has doc, twin and text.  Returns doc, twin, start and windows (starts in the run).
    """
    ranges = documents.mapInArrow(_ranges(length), _RANGES)
    common = ranges.groupBy("name").count().filter("count > 1").select("name")
    open_ranges = materialize(ranges.join(common, "name"), "common-ranges")
    one = F.min(F.struct("doc", "twin", "start", "windows")).alias("one")
    strings = materialize(open_ranges.groupBy("name", "body").agg(F.count("*").alias("copies"), one), "range-strings")
    settled = open_ranges.join(strings.filter("copies > 1").select("body"), "body", "left_semi").select("doc", "twin", "start", "windows")

    names = strings.groupBy("name").agg(F.count("*").alias("strings"), F.min("copies").alias("least"))
    names = names.filter("strings > 1 and least = 1").select("name", F.ceil(F.col("strings") / GROUP_RANGES).cast("int").alias("groups"))
    edges = strings.join(names, "name").select("name", "groups", "copies", F.pmod("body", "groups").cast("int").alias("group"), "one.*")
    edges = materialize(edges, "edges")
    texts = mark_likely(documents, edges, ["doc", "twin"]).filter("likely").select("doc", "twin", F.col("text").cast("binary").alias("text"))
    string = F.substring("text", (F.col("start") + 1).cast("int"), F.col("windows") + (length - 1))
    edges = texts.join(edges, ["doc", "twin"]).select(*edges.columns, string.alias("string"))
    edges = edges.repartition("name", "group").sortWithinPartitions("name", "group")
    compared = materialize(edges.mapInArrow(_compare(length), "doc long, twin int, start long, found boolean, print long"), "compared")
    elsewhere = compared.filter("print is not null").groupBy("print").count().filter("count > 1").select("print")
    late = compared.filter("not found").join(elsewhere, "print", "left_semi")
    found = compared.filter("found").unionByName(late).select("doc", "twin", "start", F.lit(1).alias("windows"))
    return settled.unionByName(found)


def _cut_out(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            kept, removed, spans = [], [], []
            runs = batch["runs"]
            values, bounds = runs.flatten(), np.append(0, np.cumsum(np.asarray(runs.value_lengths().fill_null(0))))
            starts, windows = np.asarray(values.field("start")), np.asarray(values.field("windows"))
            for i, text in enumerate(batch["text"]):
                text = (text.as_py() or "").encode()
                own = slice(bounds[i], bounds[i + 1])
                order = np.argsort(starts[own], kind="stable")
                begins, ends = starts[own][order], np.maximum.accumulate((starts[own] + windows[own] + (length - 1))[order])
                new = np.append(True, begins[1:] > ends[:-1])[: len(begins)]
                begins, ends = begins[new], ends[np.append(new[1:], True)[: len(ends)]]
                edges = [0, *np.stack([begins, ends], axis=1).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(begins))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["doc_id", "kept", "n_removed", "n_spans"],
            )

    return cut


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Each document without the bytes that lie in a repeated string of ``length`` bytes.

    ``documents`` has doc_id and text; other columns are ignored.  A string counts
    as repeated if it starts anywhere else in any text, the same one included; it may
    overlap itself.  All of its places go.  Strings are judged on the texts as given.
    NULL and short texts stay as they are.  Rows may share an id or have none.

    Returns doc_id, kept (the remaining bytes joined up, which may cut characters),
    n_removed (bytes) and n_spans (runs of removed bytes).
    """
    documents = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.hash("text").alias("twin"), "text"
    )
    runs = repeated_windows(documents.select("doc", "twin", "text"), length)
    runs = materialize(runs.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "windows")).alias("runs")), "repeats")
    marked = mark_likely(documents, runs, ["doc", "twin"])
    none = F.lit(0).cast("long")
    whole = marked.filter("not likely").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans")
    )
    cut = marked.filter("likely").join(runs, ["doc", "twin"], "left").select("doc_id", "text", "runs")
    return whole.unionByName(cut.mapInArrow(_cut_out(length), "doc_id long, kept binary, n_removed long, n_spans long"))
