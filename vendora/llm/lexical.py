"""Ranked search of whole texts by their words, exact to the last place.

A document scores higher the more often it has an item's terms, the rarer they
are and the shorter it is (see ``impacts``).  The work has two parts.

1.  Every text is read once.  What the items' terms need of it, a few numbers, is
    stored as the index, and the counts over all documents come from the index.
2.  Each task searches its part of the index with the Best Position Algorithm.
    Every term has a list of documents by falling impact.  An item's lists are read
    from the top; each document met is looked up in the item's other lists at once,
    and the places found there count as seen too.  A list's best position ends its
    unbroken run of seen places.  What lies behind the best positions bounds every
    document not met yet.  The search stops when that bound is strictly below the
    last of the best documents, so ties are never cut.

The best documents of all tasks are then merged.  A task holds a bounded number of
postings, and nothing but the items and their terms' counts reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendora.llm.word_ids import spread
from vendora.llm.words import NO_LETTER_OR_DIGIT, released, text_slices
from vendora.scratch import materialize

#: Postings that a task searches at once.
CHUNK_POSTINGS = 4_000_000
#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 20_000
#: Places read from each list in the first step; every later step reads twice as many.
FIRST_STEP = 16


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all terms of some texts, and how many each text has.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z read as a-z.
    """
    for part in text_slices(texts, apart=NO_LETTER_OR_DIGIT):
        yield part.hashes(fold_case=True), np.diff(part.word_bounds)


def impacts(tf: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term's occurrences add to a document's score, before the term's weight.

    ``length`` is the document's number of terms, ``documents`` and ``terms`` those of the whole corpus.
    """
    damping = 10 + (90 * length * documents) // max(terms, 1)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * damping)


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def index_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which terms of the sorted ``vocabulary`` it has how often."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            first = 0
            for hashes, lengths in term_hashes(batch["text"]):
                at = np.searchsorted(vocabulary, hashes)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == hashes
                text = np.repeat(np.arange(len(lengths)), lengths)[known]
                pairs, counts = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(first, len(lengths)),
                    "length": lengths.astype(np.int64),
                    "terms": pa.ListArray.from_arrays(ends, (pairs % len(vocabulary)).astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(ends, counts.astype(np.int64)),
                })
                first += len(lengths)

    return documents.mapInArrow(read, "doc_id long, length long, terms array<int>, counts array<long>")


class ImpactLists:
    """For each term its documents by falling score, and each document's place in its terms' lists."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray, terms: int):
        self.ids = ids
        self.keys = term * len(ids) + doc
        order = np.argsort(self.keys)
        self.keys, doc, term, score = self.keys[order], doc[order], term[order], score[order]
        self.score = score
        by_score = np.lexsort((-score, term))
        self.docs, self.falling = doc[by_score], score[by_score]
        self.bounds = np.searchsorted(term, np.arange(terms + 1))
        self.place = np.empty(len(doc), np.int64)
        self.place[by_score] = np.arange(len(doc))

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of ``docs`` over all ``terms``, and the places that hold them."""
        wanted = (terms[:, None] * len(self.ids) + docs[None, :]).ravel()
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        found = self.keys[at] == wanted
        scores = np.where(found, self.score[at], 0).reshape(len(terms), len(docs)).sum(axis=0)
        return scores, self.place[at[found]]

    def search(self, terms: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents over ``terms`` and their scores, by score and then by id.

        Documents that score less than ``least``, or nothing, may be left out.
        """
        ends = self.bounds[terms + 1]
        best = self.bounds[terms].copy()  # the first place of each list not seen yet
        read, step = best.copy(), FIRST_STEP
        seen, met = np.zeros(len(self.docs) + 1, bool), np.zeros(len(self.ids), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while (read < ends).any():
            counts = np.minimum(step, ends - read)
            new = np.unique(self.docs[spread(read, counts)])
            read, step = read + counts, step * 2
            new = new[~met[new]]
            met[new] = True
            added, places = self.look_up(terms, new)
            seen[places] = True
            for i, (a, b) in enumerate(zip(best.tolist(), ends.tolist(), strict=True)):
                gap = seen[a:b].argmin() if a < b else 0
                best[i] = b if a < b and seen[a + gap] else a + gap
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, added])
            order = np.lexsort((self.ids[docs], -scores))[:k]
            docs, scores = docs[order], scores[order]
            behind = int(np.where(best < ends, self.falling[np.minimum(best, len(self.docs) - 1)], 0).sum())
            if behind < max(least, 1, int(scores[-1]) if len(scores) == k else 0):
                break
        return self.ids[docs[scores > 0]], scores[scores > 0]


def _best_of_part(items: dict, weights: np.ndarray, totals: tuple[int, int], k: int):
    """A function that searches a stream of the index's rows for all items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in items}
        held, postings = [], 0

        def use(table: pa.Table) -> None:
            ids, length = np.asarray(table["doc_id"]), np.asarray(table["length"])
            sizes = np.asarray(pa.compute.list_value_length(table["terms"]))
            doc = np.repeat(np.arange(len(ids)), sizes)
            term = np.asarray(table["terms"].combine_chunks().flatten()).astype(np.int64)
            tf = np.asarray(table["counts"].combine_chunks().flatten())
            lists = ImpactLists(ids, doc, term, weights[term] * impacts(tf, length[doc], *totals), len(weights))
            for item, terms in items.items():
                old_ids, old_scores = best[item]
                found, scores = lists.search(terms, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                found, scores = np.concatenate([old_ids, found]), np.concatenate([old_scores, scores])
                order = np.lexsort((found, -scores))[:k]
                best[item] = found[order], scores[order]

        for batch in released(batches):
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= CHUNK_POSTINGS:
                use(pa.Table.from_batches(held))
                held, postings = [], 0
        if postings:
            use(pa.Table.from_batches(held))
        numbers = np.repeat(np.fromiter(best, np.int32, len(best)), [len(s) for _, s in best.values()])
        docs, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best.values(), strict=True))
        yield pa.RecordBatch.from_pydict({"item": numbers, "doc_id": docs, "score": scores})

    return search


def search_texts(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each item its ``k`` highest-scoring documents with a score above 0 (all, if fewer).

    ``documents`` has doc_id and text, ``items`` has item_id and text; other
    columns are ignored.  Equal scores rank by the smaller doc_id.  NULL and empty
    texts have no terms: such an item finds nothing.  Rows without an id take no
    part.  Items of one id are one item with all their terms; a document row
    given twice is two documents.  Returns item_id, rank from 1, doc_id and score.
    """
    documents = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.filter("item_id is not null and text is not null").select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    results = None
    for part in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()  # about ITEMS_AT_ONCE rows
        found = _search_at_once(documents, own, items.schema["item_id"].dataType.simpleString(), k)
        results = found if results is None else results.unionByName(found)
    return results


def _search_at_once(documents: DataFrame, items: list, id_type: str, k: int) -> DataFrame:
    terms: dict = {}
    for row, hashes in zip(items, (h for row in items for h, _ in term_hashes(pa.array([row.text]))), strict=True):
        terms[row.item_id] = np.union1d(terms.get(row.item_id, hashes), hashes)
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *terms.values()]))
    index = materialize(index_terms(documents, vocabulary), "term-index")
    totals = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # one row for each term of the items
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = weight(totals[0], holding)
    ids = list(terms)
    numbered = {i: np.searchsorted(vocabulary, terms[item]) for i, item in enumerate(ids) if len(terms[item])}
    found = index.mapInArrow(_best_of_part(numbered, weights, tuple(totals), k), "item int, doc_id long, score long") if numbered else (
        index.select(F.lit(0).alias("item"), "doc_id", F.lit(0).cast("long").alias("score")).limit(0)
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = documents.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {id_type}")
    best = found.withColumn("rank", place).filter(F.col("rank") <= k)
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
