"""Packing of whole corpora into training sequences of related documents.

Documents are dealt over shards by a sketch of their tokens, rare ones first, so
that similar documents meet however many there are. Each shard keeps a BM25 index of the documents not used yet: a seed
document asks for its neighbours, which fill the rest of its window in order.
The last neighbour is cut to fit, and its rest stays in the index.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderflow.llm.tables import stored
from tenderflow.llm.worker_memory import kept_by_worker

SEQUENCE_TOKENS = 4096
END_ID = 2
SHARD_TOKENS = 1 << 20
# Numbers in the sketch of a document; each parts those that agree in all before it.
SKETCH = 8
# A token in more than this share of all documents hardly tells them apart.
FREQUENT = 0.05
# Documents looked at for each partition to find out where the sketches of all are to be parted.
PARTITION_SAMPLE = 100
CACHED_WORDS = 1_000_000
K1, B = 1.2, 0.75
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 10 else c for c in range(256))
# Tokenizers of this kind always part a letter from the signs after it.
_SIGNS_AFTER_LETTER = re.compile(rb"(.*[a-z])([!-&(-/:-@\[-`{-~]+)", re.S)


class _Encoder(dict):
    """Token ids of words as bytes, kept for words seen before.

    Valid for tokenizers that drop white space and ignore the case of A-Z.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.plain = self._leaves_letters("word")

    def _leaves_letters(self, word: str) -> bool:
        """Whether all steps before the model leave a word of the letters a-z as it is."""
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        word_there = normal.normalize_str(word) if normal else word
        return parts is not None and [part for part, _ in parts.pre_tokenize_str(word_there)] == [word]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        ends = _SIGNS_AFTER_LETTER.fullmatch(word)
        if ends:
            ids = self[ends[1]] + self[ends[2]]
        elif self.plain and word.isalpha():  # only a-z count as letters in bytes
            ids = np.array([token.id for token in self.model.tokenize(word.decode())], "<u4").tobytes()
        else:
            ids = self.whole(word.decode())
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # may hold a special token, whose case matters
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.encode().translate(_LOWER).split(b" ")))


def _encoder(definition: str) -> _Encoder:
    """The encoder of this worker process, with the words known from earlier tasks."""
    return kept_by_worker(definition, lambda: _Encoder(definition))


def _tokenize(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [encoder.encode(t.as_py() or "") + end for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _holders(vocabulary: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts[np.frombuffer(ids.as_buffer(), "<u4")] += 1  # once for repeated ids
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "documents"])

    return run


def document_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """For each token of the vocabulary, how many documents hold it."""
    found = tokens.select("ids").mapInArrow(_holders(vocabulary), "token long, documents long")
    found = found.groupBy("token").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[found["token"].to_numpy()] = found["documents"].to_numpy()
    return counts


def token_orders(counts: np.ndarray) -> np.ndarray:
    """Random orders of the vocabulary, one for each number of a sketch.

    Frequent tokens come last, so they only count in documents without others.
    Every document holds the end id, whose count is that of all documents.
    """
    random = np.random.default_rng(5)
    frequent = counts > FREQUENT * counts[END_ID]
    orders = [np.lexsort((random.random(len(counts)), frequent)) for _ in range(SKETCH)]
    return np.argsort(orders, axis=1).astype(np.uint32)


def _sketches(batch: pa.RecordBatch, orders: np.ndarray) -> list[bytes]:
    """The first token of each document in every order, then its ``number``; sketches compare as bytes."""
    documents = batch["ids"].to_pylist()
    ids = np.frombuffer(b"".join(documents), "<u4")
    starts = np.cumsum([0, *(len(d) // 4 for d in documents[:-1])])
    firsts = np.column_stack([np.minimum.reduceat(places.take(ids), starts) for places in orders])
    numbers = batch["number"].to_numpy().astype(">i8").tobytes()
    return [f.tobytes() + numbers[8 * k : 8 * k + 8] for k, f in enumerate(firsts.astype(">u4"))]


def _sketch(orders) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_sketches(batch, orders.value), pa.binary())], ["sketch"])

    return run


def _deal(orders, borders) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the sketch of each document and the part between two borders that it lies in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = _sketches(batch, orders.value)
                parts = pa.array([bisect_right(borders.value, s) for s in sketches], pa.int32())
                columns = [batch["doc_id"], batch["ids"], pa.array(sketches, pa.binary()), parts]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "sketch", "part"])

    return run


def dealt(tokens: DataFrame, counts: np.ndarray) -> DataFrame:
    """Documents in the order of their sketches, over as many partitions as they are stored in.

    The borders of the partitions come from a sample of the documents, so that only
    these are sketched twice.
    """
    context = tokens.sparkSession.sparkContext
    orders = context.broadcast(token_orders(counts))
    rows = tokens.select("doc_id", "ids", F.xxhash64("doc_id").alias("number"))
    partitions = tokens.rdd.getNumPartitions()
    share = min(1.0, PARTITION_SAMPLE * partitions / max(int(counts[END_ID]), 1))
    sample = rows.sample(share, seed=5).mapInArrow(_sketch(orders), "sketch binary").toArrow()
    known = sorted(sample["sketch"].to_pylist())
    borders = context.broadcast([known[k * len(known) // partitions] for k in range(1, partitions)] if known else [])
    parts = rows.mapInArrow(_deal(orders, borders), "doc_id long, ids binary, sketch binary, part int")
    return parts.repartitionById(partitions, "part").sortWithinPartitions("sketch", "doc_id").select("doc_id", "ids")


@dataclass
class Piece:
    """Tokens of a document from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens)
        return Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens), rest


class Neighbours:
    """A BM25 index over the pieces of one shard.

    Tokens of more than half of the pieces weigh nothing and are left out.
    """

    def __init__(self, pieces: list[Piece]):
        self.count = len(pieces)
        sizes = np.array([len(p.ids) for p in pieces])
        owner = np.repeat(np.arange(self.count), sizes).astype(np.int64)
        pairs, times = np.unique(np.concatenate([p.ids for p in pieces]).astype(np.int64) * self.count + owner, return_counts=True)
        tokens, self.owners = np.divmod(pairs, self.count)
        starts = np.flatnonzero(np.diff(tokens, prepend=-1))
        spread = np.diff(np.append(starts, len(tokens)))
        rarity = np.repeat(np.log((self.count - spread + 0.5) / (spread + 0.5)), spread)
        weights = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * (sizes / sizes.mean())[self.owners]))
        keep = rarity > 0
        tokens, self.owners, self.weights = tokens[keep], self.owners[keep], weights[keep]
        starts = np.flatnonzero(np.diff(tokens, prepend=-1))
        spread = np.diff(np.append(starts, len(tokens)))
        term = np.repeat(np.arange(len(starts)), spread)
        self.starts, self.spread = starts, spread
        order = np.argsort(self.owners, kind="stable")
        self.terms = np.split(term[order], np.searchsorted(self.owners[order], np.arange(1, self.count)))

    def ranked(self, seed: int) -> np.ndarray:
        """All pieces, best match of the seed first."""
        terms = self.terms[seed]
        spread = self.spread[terms]
        shift = np.repeat(self.starts[terms] - np.cumsum(spread) + spread, spread)
        postings = shift + np.arange(len(shift))
        return np.argsort(-np.bincount(self.owners[postings], self.weights[postings], self.count), kind="stable")


def fill_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Full sequences from the pieces of one shard, then one list with what is left."""
    short = []
    for piece in pieces:
        while len(piece.ids) >= SEQUENCE_TOKENS:
            full, piece = piece.cut(SEQUENCE_TOKENS)
            yield [full]
        if len(piece.ids):
            short.append(piece)
    left: list[Piece | None] = list(short)
    unused = np.ones(len(short), bool)
    index = Neighbours(short) if short else None
    for seed in range(len(short)):
        if not unused[seed]:
            continue
        unused[seed] = False
        sequence, room = [left[seed]], SEQUENCE_TOKENS - len(left[seed].ids)
        ranked = index.ranked(seed)
        for k in ranked[unused[ranked]]:
            piece = left[k]
            if len(piece.ids) > room:
                piece, left[k] = piece.cut(room)
            else:
                unused[k] = False
            sequence.append(piece)
            room -= len(piece.ids)
            if not room:
                break
        yield sequence
    if not short:
        yield []


def in_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut what is left at the end into sequences whose sizes are powers of two."""
    pieces = pieces[::-1]
    total = sum(len(p.ids) for p in pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            sequence.append(piece)
            room -= len(piece.ids)
        yield sequence


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32

    def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
        nonlocal number
        out = []
        for sequence in sequences:
            offset = 0
            for p in sequence:
                out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                offset += len(p.ids)
            number += 1
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PACKED.split(", ")])

    waiting: list[Piece] = []
    held = 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
            tokens = np.frombuffer(ids.as_buffer(), "<u4")
            waiting.append(Piece(doc_id, 0, tokens, len(tokens)))
            held += len(tokens)
            if held >= SHARD_TOKENS:
                *full, waiting = fill_sequences(waiting)
                held = sum(len(p.ids) for p in waiting)
                yield rows(full)
    if waiting:
        *full, rest = fill_sequences(waiting)
        if sequences := full + list(in_powers_of_two(rest)):
            yield rows(sequences)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens without padding.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids and an end id; a null or empty text is the end id alone. Returns
    one row per piece: ``doc_id``, ``start`` (in its document), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    (in its sequence). Each token is in one piece. What is left at the end of a
    partition makes sequences of 2048, 1024 and so on. Repeated rows are packed
    as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenize(definition), "doc_id long, ids binary")
    # Stored, since counting and dealing both read them.
    tokens = stored(tokens, "document-tokens")
    vocabulary = max(Tokenizer.from_str(definition.value).get_vocab().values()) + 1
    return dealt(tokens, document_counts(tokens, vocabulary)).mapInArrow(_pack, PACKED)
