"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

An anchor's positives are its nearest rows of the same label.  A hard negative has
another label and scores almost as high as the positive, but not higher.

Candidates are dealt into shards and anchors into blocks.  Every shard is indexed
where it lies: the vectors are cut into two halves, each half has a small codebook,
and a cell holds the rows with one pair of codewords.  An anchor's score in a cell
is at most the sum of two half-scores, each of the codeword plus the anchor's
length times the codeword's radius.  The cells of a shard are visited by falling
bound with the multi-sequence heap.  A search ends once all rows that it still
wants are certified: nothing in the cells to come can score as high.

Codebooks only steer the order of the visits, so results do not depend on them.
The short lists of all shards are merged for each anchor.  Memory of a task is
bounded by a block and a shard, whatever the number of rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.llm.top_k import inner_products
from vendora.scratch import materialize

ANCHOR_BLOCK = 4096
SHARD_ROWS = 16_384
CODEWORDS = 16
#: Rows of a shard that its codebooks are fitted on, and the rounds of fitting.
FITTED_ROWS, FITTING_ROUNDS = 2048, 4
#: Rows scored together; cells are gathered until there are so many.
SCORED_ROWS = 512


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of some half vectors by k-means, and each half vector's nearest one."""
    sample = half[:: max(1, -(-len(half) // FITTED_ROWS))]
    words = sample[np.linspace(0, len(sample) - 1, min(CODEWORDS, len(sample))).astype(int)]
    nearest = lambda rows: ((words**2).sum(axis=1) - 2 * rows @ words.T).argmin(axis=1)
    for _ in range(FITTING_ROUNDS):
        own = nearest(sample)
        sums = np.zeros_like(words)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=len(words))[:, None]
        words = np.where(sizes > 0, sums / np.maximum(sizes, 1), words)
    return words, nearest(half)


class MultiIndex:
    """The rows of one shard in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.cut = vectors.shape[1] // 2
        halves, owners, self.words, self.radii = (vectors[:, : self.cut], vectors[:, self.cut :]), [], [], []
        for half in halves:
            words, own = _codebook(half)
            radii = np.zeros(len(words))
            np.maximum.at(radii, own, np.sqrt(((half - words[own]) ** 2).sum(axis=1)))
            owners.append(own)
            self.words.append(words)
            self.radii.append(radii)
        cell = owners[0] * len(self.words[1]) + owners[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bounds = np.searchsorted(cell[order], np.arange(len(self.words[0]) * len(self.words[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells by falling bound: what their rows can score at most, and their first and last place."""
        sides = []
        for half, words, radii in zip((anchor[: self.cut], anchor[self.cut :]), self.words, self.radii, strict=True):
            most = words @ half + np.sqrt(half @ half) * radii
            order = np.argsort(-most)
            # a little more than the exact bound, for rounding
            sides.append(((most[order] + np.abs(most[order]) * 1e-9 + 1e-6).tolist(), order.tolist()))
        (first, one), (second, other) = sides
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = one[i] * len(second) + other[j]
            a, b = int(self.bounds[cell]), int(self.bounds[cell + 1])
            if a < b:
                yield -bound, a, b

    def search(self, anchor: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[tuple[int, int]], k: int):
        """For each window of scores (least, most) the ``k`` best wanted rows inside, by score and then by id.

        ``wanted`` says for places of the index whether their rows count.
        Yields (window, places, scores).
        """
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        gathered, size = [], 0
        cells = self.cells(anchor)
        cell = next(cells, None)
        open_windows, found = dict(enumerate(windows)), {}
        while open_windows:
            if cell is not None:
                gathered.append(np.arange(cell[1], cell[2]))
                size += cell[2] - cell[1]
                cell = next(cells, None)
            if cell is not None and size < SCORED_ROWS:
                continue
            if gathered:
                new = np.concatenate(gathered)
                new = new[wanted(new)]
                places = np.concatenate([places, new])
                scores = np.concatenate([scores, inner_products(anchor[None, :], self.vectors[new])[0]])
                gathered, size = [], 0
            for number, (least, most) in list(open_windows.items()):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                best = inside[np.lexsort((self.ids[places[inside]], -scores[inside]))[:k]]
                needed = int(scores[best[-1]]) if len(best) == k else least
                if cell is None or cell[0] < needed:
                    found[number] = places[best], scores[best]
                    del open_windows[number]
        for number in range(len(windows)):
            yield number, *found[number]


_ANY = (-(2**63), 2**63 - 1)
_FOUND = "anchor_id long, window long, row_id long, score long"


def _search_tile(tile: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows of a shard for each anchor of a block and each of its windows."""
    is_anchor = np.asarray(tile["is_anchor"])
    ids, labels = np.asarray(tile["vec_id"]), np.asarray(tile["label"])
    vectors = np.asarray(tile["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
    out = []
    if not is_anchor.all():
        index = MultiIndex(ids[~is_anchor], labels[~is_anchor], vectors[~is_anchor])
        limits = tile["limits"].take(np.flatnonzero(is_anchor)).to_pylist()
        for anchor, label, vector, tops in zip(ids[is_anchor], labels[is_anchor], vectors[is_anchor], limits, strict=True):
            if same_label:
                wanted = lambda at: (index.labels[at] == label) & (index.ids[at] != anchor)
            else:
                wanted = lambda at: (index.labels[at] != label) & (index.ids[at] != anchor)
            windows = [_ANY] if same_label else [(w["least"], w["most"]) for w in tops]
            for number, places, scores in index.search(vector, wanted, windows, k):
                window = np.full(len(places), windows[number][1], np.int64)
                out.append((np.full(len(places), anchor, np.int64), window, index.ids[places], scores))
    columns = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)) if out else [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "window", "row_id", "score"), columns, strict=True)))


def _search_shards(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each anchor and window, with their rank from 1."""
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = ("vec_id", "label", "vector", F.size("vector").alias("length"))
    one = anchors.select(*columns, "limits", F.lit(True).alias("is_anchor"), dealt(blocks).alias("block"), every(shards).alias("shard"))
    none = F.lit(None).cast(anchors.schema["limits"].dataType).alias("limits")
    other = rows.select(*columns, none, F.lit(False).alias("is_anchor"), dealt(shards).alias("shard"), every(blocks).alias("block"))
    tiles = one.unionByName(other).groupBy("length", "block", "shard")
    found = tiles.applyInArrow(lambda tile: _search_tile(tile, k, same_label), _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Each anchor's positives, and for each of them its hardest negatives.

    ``rows`` has vec_id, label and ``vector`` (whole numbers held as doubles);
    ``is_anchor`` picks the anchors.  Scores are inner products.  An anchor's
    positives are its best other rows of the same label.  A positive's negatives
    are the best rows of another label that score no more than the positive and
    at least ``least_percent`` of it; a positive scoring below 0 has none.

    Equal scores rank by the smaller vec_id.  Rows with a NULL take no part, and
    vectors of different lengths never meet.  An anchor given twice is used once,
    as its smallest row; any other row given twice is two rows.  Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score.
    """
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    rows = materialize(rows, "candidate-rows")
    anchors = rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one")).select("vec_id", "one.*")
    no_limits = F.array().cast("array<struct<least:bigint,most:bigint>>")
    near = materialize(_search_shards(anchors.withColumn("limits", no_limits), rows, positives, same_label=True), "positives")
    # exact in whole numbers: the least score with 100 * score >= percent * positive score
    least = -F.expr(f"(-{least_percent} * score - pmod(-{least_percent} * score, 100)) div 100")
    window = F.struct(least.alias("least"), F.col("score").alias("most"))
    limits = near.filter("score >= 0").groupBy("anchor_id").agg(F.collect_set(window).alias("limits"))
    limited = anchors.join(limits, anchors.vec_id == limits.anchor_id).drop("anchor_id")
    far = _search_shards(limited, rows, negatives, same_label=False)
    far = far.select("anchor_id", F.col("window").alias("positive_score"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
