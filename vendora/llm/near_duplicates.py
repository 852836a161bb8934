"""Near-duplicate documents by SuperMinHash signatures.

Two documents are linked when the sets of their five-word shingles are similar
enough; a component is all that links connect.  The steps are:

1.  Documents with the same shingle set are one from here on.
2.  A SuperMinHash signature is made of each set.  Every shingle gives each
    place of the signature a rank, and its ranks over all places are a
    permutation plus a fraction.  These correlated ranks lower the variance
    compared with independent ones, and a set is done as soon as no later rank
    can be the smallest anywhere.
3.  Sets that agree in a whole band of their signatures meet in a bucket.
    Buckets with the same members are looked at once.
4.  Buckets are cut into blocks of bounded size.  Inside a block all
    similarities come from products of 0/1 matrices over the full sets, and a
    block hands on a tree of links, never all pairs.
5.  Links are joined into components.  The copies of one text share many
    buckets, each cut in its own way, so this mostly connects them all.
6.  What a large bucket holds outside its largest component is compared with
    the whole bucket, in tiles of two blocks.  Together with the steps before,
    every pair of a bucket is compared or already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.llm.components import connected_components
from vendora.operators.likely import mark_likely
from vendora.llm.words import mix, released, text_slices, window_hashes
from vendora.scratch import materialize

SHINGLE_WORDS = 5
#: Two sets with a similarity of 0.8 miss each other in all bands once in 70,000 times, with 0.85 once in 10 million.
BANDS, BAND_ROWS = 28, 5
PLACES = BANDS * BAND_ROWS
#: Sets and shingles of a tile come from two blocks of at most about this size.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000
#: Signatures are made for sets of about so many shingles at once.
DESCRIBED_SHINGLES = 100_000
#: Columns of a 0/1 matrix held at once.
MATRIX_COLUMNS = 4096

_LATER = np.uint64(32)
_STEP_SALTS = np.arange(1, PLACES + 1, dtype=np.uint64) * np.array([0xD1B54A32D192ED03], np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, with A-Z read as a-z.

    A text of fewer words is a single shingle; one without words has none.
    """
    for part in text_slices(texts):
        words = part.hashes(fold_case=True)
        windows = window_hashes(words, SHINGLE_WORDS)
        for a, b in zip(part.word_bounds.tolist(), part.word_bounds[1:].tolist(), strict=False):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """A signature of ``PLACES`` values for each non-empty set."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    signature = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(elements), 1))
    rows = np.arange(len(elements))
    for step in range(PLACES):
        drawn = mix(elements + _STEP_SALTS[step])
        pick = step + ((drawn >> _LATER) * np.uint64(PLACES - step) >> _LATER).astype(np.int64)
        place = order[rows, pick]
        order[rows, pick] = order[rows, step]
        rank = np.uint64(step) << _LATER | drawn & np.uint64(0xFFFFFFFF)
        np.minimum.at(signature.reshape(-1), owner * PLACES + place, rank)
        open_sets = signature.max(axis=1) >= np.uint64(step + 1) << _LATER
        if not open_sets.any():
            break
        going = open_sets[owner]
        if not going.all():
            elements, owner, rows = elements[going], owner[going], rows[going]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each signature."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + mix(bands[:, :, i] + np.uint64(1)))
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        first, held, total = 0, [], 0
        for i, shingles in enumerate(shingle_sets(batch["text"]), 1):
            held.append(shingles)
            total += len(shingles)
            if total < DESCRIBED_SHINGLES and i < len(batch):
                continue
            sizes = np.fromiter(map(len, held), np.int64, len(held))
            keys = np.zeros((len(held), BANDS), np.int64)
            if total:
                keys[sizes > 0] = band_keys(super_minhash([s for s in held if len(s)]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(first, len(held)),
                "n_shingles": sizes,
                "same": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in held], pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1, dtype=np.int32) * BANDS), keys.ravel()),
            })
            first, held, total = first + len(held), [], 0


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])


def link_tree(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, first member) that connect what similar sets connect.

    Sets are similar when ``100 * intersection >= percent * union``.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner, shared = np.repeat(np.arange(len(sets)), sizes), counts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.diag(sizes).astype(np.float64)
    np.fill_diagonal(common, 0)
    for first in range(0, int(shared.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        matrix = np.zeros((len(sets), min(MATRIX_COLUMNS, int(shared.sum()) - first)), np.float32)
        matrix[owner[a:b], column[a:b] - first] = 1
        common += matrix @ matrix.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], front = False, [root]
        while front:
            reached = np.flatnonzero(similar[front.pop()] & waiting)
            waiting[reached] = False
            front += reached.tolist()
            links += [(int(ids[i]), int(ids[root])) for i in reached]
    return links


def _blocks(sets: Column, shingles: Column) -> Column:
    """Into how many blocks so many sets with so many shingles are cut."""
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _left_open(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks to compare for the pairs of large buckets that ``found`` does not connect.

    Members of a bucket's largest component meet only the other members, and
    those meet everyone.  Buckets within one component are done.
    """
    large = members.filter("blocks > 1").join(found, F.col("doc_id") == F.col("vertex"), "left")
    large = materialize(large.select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "large-buckets")
    sizes = large.groupBy("bucket", "component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("sets", "shingles", "component")).alias("main"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles")
    ).filter("sets > main.sets")
    buckets = buckets.select(
        "bucket",
        F.col("main.component").alias("main"),
        _blocks(F.col("main.sets"), F.col("main.shingles")).alias("main_blocks"),
        _blocks(F.col("sets") - F.col("main.sets"), F.col("shingles") - F.col("main.shingles")).alias("other_blocks"),
    )
    in_main, place = F.col("component") == F.col("main"), F.xxhash64("doc_id", "bucket")
    own = F.when(in_main, F.pmod(place, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(place, "other_blocks"))
    first = F.when(in_main, F.col("main_blocks")).otherwise(0)
    met = F.sequence(first, F.col("main_blocks") + F.col("other_blocks") - 1)
    return large.join(buckets, "bucket").select("bucket", "doc_id", own.cast("int").alias("own"), met.alias("met"))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """For each document its number of shingles, its component and whether it is kept.

    ``documents`` has doc_id and text; other columns are ignored.  Documents are
    linked when ``100 * intersection >= percent * union`` of their shingle
    sets, for ``percent`` from 80.  Returns doc_id, n_shingles, component_id
    (the smallest doc_id that links reach, itself included) and kept (it is that
    document).  Documents without words or with a NULL text are linked with
    nothing.  Rows with the same doc_id are one document of the graph.  A row
    without an id belongs to the group of documents with the same shingles, never
    stands for it, and is kept if there is none.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = documents.mapInArrow(_describe, "doc_id long, n_shingles long, same binary, bands array<long>")
    described = materialize(described, "signatures")
    sets = described.filter("n_shingles > 0 and doc_id is not null").groupBy("same").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
    sets = materialize(sets.select("same", "one.*"), "distinct-sets")

    met = sets.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    member = F.xxhash64("doc_id").cast("decimal(20,0)")
    buckets = met.groupBy("bucket").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.sum(member).alias("identity")
    )
    different = buckets.filter("members > 1").groupBy("members", "shingles", "identity").agg(F.min("bucket").alias("bucket"))
    different = materialize(different.select("bucket", _blocks(F.col("members"), F.col("shingles")).alias("blocks")), "buckets")
    members = materialize(met.join(different, "bucket").select("bucket", "blocks", "doc_id", "n_shingles"), "bucket-members")

    wanted = materialize(members.select("doc_id").distinct(), "compared-documents")
    texts = mark_likely(documents, wanted, ["doc_id"]).filter("likely").select("doc_id", "text")
    # sort-merge joins at every size: texts and sets are far too large to be met by a broadcast when the input grows
    full = materialize(texts.join(wanted.hint("merge"), "doc_id").mapInArrow(_full_sets, "doc_id long, shingles binary"), "full-sets")

    def compare(tile: pa.Table) -> pa.Table:
        raw = tile["shingles"].to_pylist()
        links = link_tree(np.asarray(tile["doc_id"]), [np.frombuffer(s, np.uint64) for s in raw], percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def links_of(blocks: DataFrame) -> DataFrame:
        tiles = blocks.join(full.hint("merge"), "doc_id").select("bucket", "doc_id", "shingles", "own", F.explode("met").alias("other"))
        return tiles.groupBy("bucket", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(compare, "a long, b long")

    own = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("blocks")).cast("int")
    found = connected_components(links_of(members.select("bucket", "doc_id", own.alias("own"), F.array(own).alias("met"))))
    if not different.filter("blocks > 1").isEmpty():
        known = found.select(F.col("vertex").alias("a"), F.col("component").alias("b"))
        found = connected_components(known.unionByName(links_of(_left_open(members, found))))
    component = F.coalesce("component", "doc_id").alias("component_id")
    of_set = materialize(sets.join(found, sets.doc_id == found.vertex, "left").select("same", component), "set-components")
    # documents without shingles have a key of their own kind that no set has
    joined = described.drop("bands").join(of_set, "same", "left")
    joined = joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each_group(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller doc_id.

    Columns are unchanged.  Of rows with the same doc_id one stays, the first by
    text.  Rows without a doc_id all stay.
    """
    dropped = near_duplicates(documents, percent).filter(~F.col("kept")).select("doc_id").distinct()
    remaining = documents.join(materialize(dropped, "dropped"), "doc_id", "left_anti").select(documents.columns)
    repeated = documents.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated = materialize(repeated, "repeated-ids")
    if repeated.isEmpty():
        return remaining
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    again = remaining.join(repeated, "doc_id", "left_semi").select(F.struct(*documents.columns).alias("row"), place.alias("place"))
    return remaining.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(
        again.filter("place = 1").select("row.*")
    )
