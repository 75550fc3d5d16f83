"""Ranked search: the best documents of a corpus for each of many queries, by shared words.

A document scores by how often it holds each term of a query, how rare the term is
and how long the document is. Tasks index the documents they read, some at a time,
and keep the best of each query. Most documents are skipped without being scored:
the terms of a query are taken in pairs, and for each pair an index knows the most
that both add to any one document. That is less than the sum of what each adds at
most, since few documents are best for both. Pairs whose bounds together can't lift
a document among the best are only looked up for documents that other pairs have
found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.llm.tables import stored

BEST = 50
# Terms, counted for each query, that are searched at once; more make several searches.
QUERY_TERMS = 1 << 20
# Terms of documents that are in one index.
INDEXED_TERMS = 1 << 21
SLICE_BYTES = 1 << 20
# Stands for a missing id, which comes after all others.
NO_ID = np.iinfo(np.int64).max
COUNTS = "doc_id long, size long, terms binary, counts binary"

# ASCII letters count as lower-case ones; all ASCII signs and white space part words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, a slice at a time."""
    data = (text or "").encode().translate(_LETTERS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted({w for words in _words(t.as_py()) for w in words}) for t in batch["text"]]
        sizes = pa.array([len(t) for t in terms], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["item_id"], pa.array(terms, pa.list_(pa.binary())), sizes], ["item_id", "terms", "size"]
        )


def _count_terms(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many terms each document has, and how often it holds those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found: Counter[bytes] = Counter()
                for words in _words(text.as_py()):
                    found.update(words)
                known = [(places[w], n) for w, n in found.items() if w in places]
                pairs = np.array(known, "<i8").reshape(-1, 2)
                sizes.append(found.total())
                terms.append(pairs[:, 0].astype("<i4").tobytes())
                counts.append(pairs[:, 1].astype("<i4").tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    return run


def _holders(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents of a task hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch["terms"].to_pylist()), "<i4")
            held += np.bincount(terms, minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "documents"])

    return run


@dataclass
class Corpus:
    """Counts over all documents, and the queries as lists of term pairs."""

    documents: int
    terms: int
    weights: np.ndarray
    queries: list[list[tuple[int, ...]]]


def _pairs(terms: list[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """Pair terms of similar weight; frequent words then meet in the same pairs in many queries."""
    ranked = sorted(terms, key=lambda t: (weights[t], t))
    return [tuple(ranked[k : k + 2]) for k in range(0, len(ranked), 2)]


class Index:
    """What each term adds to each of some documents, with bounds for pairs of terms."""

    def __init__(self, corpus: Corpus, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, held: np.ndarray):
        self.ids = ids
        if 50 * int(sizes.max(initial=0)) * corpus.documents >= 2**63:
            sizes = sizes.astype(object)
        length = (50 + 50 * sizes * corpus.documents // corpus.terms).astype(np.int64)
        documents = np.repeat(np.arange(len(ids)), held)
        counts = counts.astype(np.int64)
        added = corpus.weights[terms] * (10**9 * counts // (1000 * counts + 20 * length[documents]))
        order = np.argsort(terms, kind="stable")
        self.documents, self.added = documents[order], added[order].astype(float)
        self.first = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))
        self.bounds: dict[tuple[int, ...], tuple[float, float]] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term + 1])
        return self.documents[part], self.added[part]

    def bound(self, pair: tuple[int, ...]) -> tuple[float, float]:
        """The most that a pair adds to a document, and what it adds at least to ``BEST`` of them."""
        if pair not in self.bounds:
            documents, joint = self.of(pair[0])
            if len(pair) > 1:
                others, added = self.of(pair[1])
                both = np.zeros(len(self.ids))
                both[documents] = joint
                both[others] += added
                joint = both[both > 0]
            sure = np.partition(joint, -BEST)[-BEST] if len(joint) >= BEST else 0.0
            self.bounds[pair] = joint.max(initial=0.0), sure
        return self.bounds[pair]

    def best(self, pairs: list[tuple[int, ...]], least: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that may be among the best, all of those with ``least`` or more.

        Sums are whole numbers below 2**53, so they are exact.
        """
        bounds = np.array([self.bound(p) for p in pairs])
        order = np.argsort(bounds[:, 0], kind="stable")
        least = max(least, bounds[:, 1].max(), 1.0)
        reach = np.cumsum(bounds[order, 0])
        skipped = int(np.searchsorted(reach, least))
        lists = [self.of(t) for k in order[skipped:] for t in pairs[k]]
        if not lists:
            return np.zeros(0), np.zeros(0, np.int64)
        scores = np.bincount(np.concatenate([d for d, _ in lists]), np.concatenate([a for _, a in lists]), len(self.ids))
        if len(scores) > BEST:
            least = max(least, np.partition(scores, -BEST)[-BEST])
        found = np.flatnonzero(scores + (reach[skipped - 1] if skipped else 0.0) >= least)
        scores = scores[found]
        for k in range(skipped - 1, -1, -1):
            for term in pairs[order[k]]:
                documents, added = self.of(term)
                if len(documents):
                    place = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                    scores += np.where(documents[place] == found, added[place], 0.0)
            keep = scores + (reach[k - 1] if k else 0.0) >= least
            found, scores = found[keep], scores[keep]
        return scores, self.ids[found]


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a task for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus: Corpus = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in corpus.queries]

        def search(rows: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(rows)
            terms, counts = (np.frombuffer(b"".join(table[c].to_pylist()), "<i4") for c in ("terms", "counts"))
            held = np.array([len(t) // 4 for t in table["terms"].to_pylist()])
            ids = table["doc_id"].fill_null(NO_ID).to_numpy()
            index = Index(corpus, ids, table["size"].to_numpy(), terms, counts, held)
            for number, pairs in enumerate(corpus.queries):
                scores, found = best[number]
                more, others = index.best(pairs, scores[-1] if len(scores) == BEST else 0.0)
                scores, found = np.append(scores, more), np.append(found, others)
                order = np.lexsort((found, -scores))[:BEST]
                best[number] = scores[order], found[order]

        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                waiting.append(part)
                size += part["terms"].nbytes // 4
                if size >= INDEXED_TERMS:
                    search(waiting)
                    waiting, size = [], 0
        if size:
            search(waiting)
        for number, (scores, found) in enumerate(best):
            columns = [pa.array(np.full(len(found), number, np.int32)), pa.array(found, mask=found == NO_ID), pa.array(scores.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def _search_once(docs: DataFrame, items: list) -> DataFrame:
    """The best documents of every task for some queries, as ``query`` (a place in ``items``), ``doc_id`` and ``score``."""
    context = docs.sparkSession.sparkContext
    names = sorted({t for _, terms in items for t in terms})
    places = {t: k for k, t in enumerate(names)}
    counts = stored(docs.select("doc_id", "text").mapInArrow(_count_terms(context.broadcast(places)), COUNTS), "term-counts")
    documents, terms = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = counts.select("terms").mapInArrow(_holders(len(names)), "term long, documents long")
    held = held.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    holders = np.zeros(len(names), np.int64)
    holders[held["term"].to_numpy()] = held["documents"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    queries = [_pairs([places[t] for t in found], weights) for _, found in items]
    corpus = context.broadcast(Corpus(documents, max(terms, 1), weights, queries))
    return counts.mapInArrow(_search(corpus), "query int, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEST`` documents for each query, best first.

    Takes documents with ``doc_id`` and ``text``, and queries with ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters, digits and
    signs beyond ASCII. Null and empty texts have none: such documents are never
    found and such queries find nothing. Repeated words of a query count once, and rows with the
    same ``item_id`` are one query. Documents with the same ``doc_id`` are ranked
    each on its own. A missing ``doc_id`` comes last among equal scores.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).
    """
    terms = queries.select("item_id", "text").mapInArrow(
        _query_terms, f"item_id {queries.schema['item_id'].dataType.simpleString()}, terms array<binary>, size long"
    )
    terms = stored(terms.where("size > 0"), "query-terms")
    parts = -(-(terms.agg(F.sum("size")).first()[0] or 0) // QUERY_TERMS)
    found = []
    for part in range(max(parts, 1)):
        # Each part is collected alone, so the driver and the tasks hold a bounded number of terms.
        chosen = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1))) == part)
        merged: dict = {}
        for row in chosen.select("item_id", "terms").toLocalIterator():
            merged.setdefault(row["item_id"], set()).update(map(bytes, row["terms"]))
        items = list(merged.items())
        if items:
            names = docs.sparkSession.createDataFrame(
                [(k, item) for k, (item, _) in enumerate(items)], f"query int, item_id {terms.schema['item_id'].dataType.simpleString()}"
            )
            found.append(stored(_search_once(docs, items).join(F.broadcast(names), "query"), "search-hits"))
    if not found:
        return terms.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    # First among some of the hits of a query, so that no task gets those of all tasks.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return hits.select("item_id", "rank", "doc_id", "score")
