"""Benchmark passages in a corpus, found with an Aho-Corasick automaton.

All windows of the benchmark texts go into one automaton over normalised
words, and each document is scanned once. Word positions are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.words import chunks

WINDOW_WORDS = 10
# Benchmark text per automaton; its nodes take about 100 times as much memory.
AUTOMATON_CHARS = 4_000_000

_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FOUND = "n_words long, hit_words array<struct<start: int, end: int>>, item_ids array<long>"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lowered and every ASCII sign but letters and digits a space."""
    return (text or "").encode().translate(_TABLE)


def benchmark_windows(items: list[tuple[int | None, str | None]]) -> dict[bytes, set[int]]:
    """The 10-word windows of all items and the ids of the items they occur in."""
    windows: dict[bytes, set[int]] = {}
    for item_id, text in items:
        words = normalised(text).split()
        for k in range(max(len(words) - WINDOW_WORDS, 0) + 1 if words else 0):
            ids = windows.setdefault(b" ".join(words[k : k + WINDOW_WORDS]), set())
            if item_id is not None:
                ids.add(item_id)
    return windows


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for window, ids in windows.value.items():
            automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, ids))
        automaton.make_automaton()
        for batch in batches:
            for part in chunks(batch, "_text"):
                found = {"n_words": [], "hit_words": [], "item_ids": []}
                for text, spans, ids in zip(*(part[c].to_pylist() for c in ("_text", "hit_words", "item_ids")), strict=True):
                    words = normalised(text).split()
                    line = b" ".join([b"", *words, b""])
                    hits = list(automaton.iter(line.decode("latin-1"))) if words and len(automaton) else []
                    if hits:
                        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                        ends = np.searchsorted(gaps, [end for end, _ in hits]).tolist()
                        old = [(s["start"], s["end"]) for s in spans]
                        spans = _merged(old + [(end - size, end) for end, (_, (size, _)) in zip(ends, hits, strict=True)])
                        spans = [{"start": start, "end": end} for start, end in spans]
                        ids = sorted(set(ids).union(*(own for _, (_, own) in hits)))
                    for name, value in zip(found, (len(words), spans, ids), strict=True):
                        found[name].append(value)
                for name, values in found.items():
                    place = part.schema.get_field_index(name)
                    part = part.set_column(place, name, pa.array(values, part.schema.field(name).type))
                yield part

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark passages in each document.

    Takes documents with a ``text`` and a benchmark with ``item_id`` and
    ``text``. A passage is any 10 consecutive words of an item, or the whole of
    a shorter one; letters A-Z count as a-z, and punctuation separates words.

    Returns the documents with a column ``benchmark`` added (one of that name is
    replaced): ``n_words``, ``hit_words`` (merged word ranges inside passages)
    and ``item_ids``. Null texts have no words. Items without words match
    nothing; an item without an id marks words but adds no id.

    A large benchmark is split over several automata, which scan in turn.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // AUTOMATON_CHARS
    kept = [c for c in docs.columns if c != "benchmark"]
    empty = F.from_json(F.lit("{}"), FOUND)
    rows = docs.select(
        F.struct(*kept).alias("_row"),
        F.col("text").alias("_text"),
        F.lit(0).cast("long").alias("n_words"),
        F.coalesce(empty["hit_words"], F.array().cast("array<struct<start: int, end: int>>")).alias("hit_words"),
        F.array().cast("array<long>").alias("item_ids"),
    )
    for group in range(groups):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        windows = benchmark_windows([tuple(r) for r in part.select("item_id", "text").toLocalIterator()])
        rows = rows.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(windows)), rows.schema)
    return rows.select("_row.*", F.struct("n_words", "hit_words", "item_ids").alias("benchmark"))


def passage_offsets(text: str, hit_words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges of the original text for word ranges of ``benchmark_hits``."""
    raw = np.frombuffer(text.encode(), np.uint8)
    word = np.frombuffer(normalised(text), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [(int(chars[edges[2 * start]]), int(chars[edges[2 * end - 1]])) for start, end in hit_words]
