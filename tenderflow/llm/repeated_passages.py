"""Removal of passages of 35 words or more that occur more than once in a corpus.

A filter first finds the windows that may repeat, and only those are compared as
a whole. It knows the word runs that occur more than once, of one run per window,
the one with the smallest hash: equal windows have equal runs, so no repeated
window is lost, and overlapping windows share a run, so there are few of them.
Only repeated runs take room in the filter, which every worker holds.

Texts are packed into blocks that every pass reads alike. For each slice of
the hash range a block sends its distinct candidate windows and gets back one
bit for each, so a passage found in every document costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.tables import stored
from tenderflow.llm.words import Words, chunks, mix

WINDOW_WORDS = 35
RUN_WORDS = 8
BLOCK_BYTES = 3 << 19
SLICE_WORDS = 2_000_000
# The filter has a bit for each word of the corpus. It stops growing at 2**28 bits, which
# take 32 MB; from there on, ever more windows go through to the exact pass.
SLICE_BITS = 21
MOST_BITS = 28

Batches = Iterator[pa.RecordBatch]


def _pack(batches: Batches) -> Batches:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in chunks(batch, size=BLOCK_BYTES):
            ends = pa.array([0, part.num_rows], pa.int32())
            columns = [pa.ListArray.from_arrays(ends, part[name]) for name in ("doc_id", "text")]
            words = int(len(Words(part["text"]).starts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *columns, pa.array([words])], ["block", "doc_ids", "texts", "n_words"]
            )
            number += 1


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - size + width], values[size - width :]) if size > width else values


def slice_bits(slices: int) -> int:
    """The size of the filter of one slice, as a power of two."""
    return max(min(SLICE_BITS, MOST_BITS - (slices - 1).bit_length()), 3)


def _slices(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _bits(runs: np.ndarray, bits: int) -> list[np.ndarray]:
    """The two bits of each run in the filter of its slice."""
    mask = np.uint64((1 << bits) - 1)
    return [runs & mask, (runs >> np.uint64(SLICE_BITS)) & mask]


def _least_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All run hashes, the smallest in each window, and which windows lie in one text."""
    runs = words.windows(RUN_WORDS)
    fits = words.window_fits(WINDOW_WORDS)
    span = WINDOW_WORDS - RUN_WORDS + 1
    return runs, _sliding(runs, span, np.minimum) if len(fits) else runs[:0], fits


def _count(count: int) -> Callable[[Batches], Batches]:
    """For each slice of the hash range, the runs that stand for the windows of a block, twice if they recur."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in batch["texts"]:
                runs, least, fits = _least_runs(Words(texts.values))
                if not fits.any():
                    continue
                span = WINDOW_WORDS - RUN_WORDS + 1
                edge = np.zeros(span - 1, np.uint64)
                reach = _sliding(np.concatenate([edge, np.where(fits, least, 0), edge]), span, np.maximum)
                # Mixed, since the smallest hashes would crowd the first slices.
                counted, times = np.unique(mix(runs[reach == runs]), return_counts=True)
                counted = np.repeat(counted, np.minimum(times, 2))
                part = _slices(counted, count)
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                parts = [x.tobytes() for x in np.split(counted, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(parts)], ["slice", "runs"])

    return run


def _filter(bits: int) -> Callable[[pa.Table], pa.Table]:
    """The filter of one slice, with the bits of all runs that occur more than once in the corpus."""

    def run(table: pa.Table) -> pa.Table:
        runs = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["runs"]])
        runs.sort()
        repeated = runs[1:][runs[1:] == runs[:-1]]
        held = np.zeros(1 << bits, bool)
        for places in _bits(repeated, bits):
            held[places] = True
        packed = np.packbits(held, bitorder="little").tobytes()
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([packed])})

    return run


def _candidates(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that the filter takes for repeated.

    Returns their places, the distinct hashes in order, the number of each
    window's hash among these, and the place of one window for each hash.
    """
    _, least, fits = _least_runs(words)
    places = np.flatnonzero(fits)
    runs = mix(least[places])
    part = _slices(runs, len(known))
    hit = np.ones(len(places), bool)
    for bits in _bits(runs, known.shape[1].bit_length() + 2):
        hit &= (known[part, bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    places = places[hit]
    hashes, one, number = np.unique(words.windows(WINDOW_WORDS)[places], return_index=True, return_inverse=True)
    return places, hashes, number, places[one]


def _ask(known, count: int) -> Callable[[Batches], Batches]:
    """For each slice of the hash range, a block's distinct candidates as 128-bit hashes."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"], strict=True):
                words = Words(texts.values)
                _, hashes, number, one = _candidates(words, known.value)
                if not len(hashes):
                    continue
                again = words.windows(WINDOW_WORDS, seed=35)[one]
                twice = np.bincount(number) > 1
                part = _slices(hashes, count)
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                pairs = np.column_stack([hashes, again])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[cuts]),
                        pa.array(np.full(len(cuts), block)),
                        pa.array([x.tobytes() for x in np.split(pairs, cuts[1:])]),
                        pa.array([np.packbits(x).tobytes() for x in np.split(twice, cuts[1:])]),
                    ],
                    ["slice", "block", "hashes", "twice"],
                )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Which candidates of one slice start more than once in the corpus, for each block."""
    lists = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in table["hashes"].to_pylist()]
    sizes = [len(x) for x in lists]
    twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table["twice"].to_pylist(), sizes, strict=True)]
    pairs, repeated = np.concatenate(lists), np.concatenate(twice).astype(bool)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    same = (pairs[order[1:]] == pairs[order[:-1]]).all(1)
    group = np.concatenate([[0], np.cumsum(~same)])
    repeated[order] = (np.bincount(group) + np.bincount(group, repeated[order]) > 1)[group]
    bits = [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum(sizes)[:-1])]
    return pa.table(
        {"block": table["block"], "slice": table["slice"], "size": pa.array(sizes, pa.int32()), "bits": pa.array(bits)}
    )


def _clean(known) -> Callable[[Batches], Batches]:
    """Texts without the words that repeated windows cover."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for ids, texts, answers in zip(batch["doc_ids"], batch["texts"], batch["answers"].to_pylist(), strict=True):
                words = Words(texts.values)
                covered = np.zeros(len(words.starts) + 1, np.int64)
                if answers:
                    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["size"]) for a in answers]
                    places, _, number, _ = _candidates(words, known.value)
                    places = places[np.concatenate(bits).astype(bool)[number]]
                    np.add.at(covered, places, 1)
                    np.add.at(covered, places + WINDOW_WORDS, -1)
                stay = np.cumsum(covered)[:-1] == 0
                kept, removed = [], []
                for text, start, end in zip(texts.values, words.first[:-1], words.first[1:], strict=True):
                    own = stay[start:end]
                    removed.append(int(end - start - own.sum()))
                    parts = text.cast(pa.binary()).as_py().split() if text.is_valid else []
                    kept.append(b" ".join(compress(parts, own) if removed[-1] else parts))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(np.diff(words.first)),
                        pa.array(removed, pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a 35-word window that also starts elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by white space and compared as written. All windows are judged on
    the given texts, so each copy of a passage goes, as do repeats within one
    document and repeated rows. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    Null texts have no words and give an empty text; shorter texts stay whole.
    """
    packed = docs.select("doc_id", "text").mapInArrow(
        _pack, "block long, doc_ids array<long>, texts array<string>, n_words long"
    )
    blocks = stored(packed, "text-blocks")
    session = docs.sparkSession
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    slices = 1 + total // SLICE_WORDS
    bits = slice_bits(slices)
    runs = blocks.select("texts").mapInArrow(_count(slices), "slice long, runs binary")
    filters = runs.groupBy("slice").applyInArrow(_filter(bits), "slice long, bits binary").toArrow()
    known = np.zeros((slices, 1 << (bits - 3)), np.uint8)
    for number, held in zip(filters["slice"].to_pylist(), filters["bits"], strict=True):
        known[number] = np.frombuffer(held.as_buffer(), np.uint8)
    shared = session.sparkContext.broadcast(known)

    asked = blocks.select("block", "texts").mapInArrow(
        _ask(shared, slices), "slice long, block long, hashes binary, twice binary"
    )
    answers = asked.groupBy("slice").applyInArrow(_answer, "block long, slice long, size int, bits binary")
    by_block = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "size", "bits"))).alias("answers"))
    return (
        blocks.join(by_block, "block", "left")
        .select("doc_ids", "texts", "answers")
        .mapInArrow(_clean(shared), "doc_id long, n_words long, n_removed long, text string")
    )
