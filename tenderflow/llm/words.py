"""Words and word windows of whole Arrow text columns, computed with numpy.

The functions work on the flat byte buffer of a column, so a batch of many
short texts and one very long text cost the same per byte. Hashes are 64 bits
wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderflow.llm.worker_memory import kept_by_worker

CHUNK_BYTES = 1 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[_WHITE] = 0
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all input bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    tables = []
    for base in (int(_STEP), pow(int(_STEP), -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[:1] = 1
        tables.append(np.cumprod(powers, dtype=np.uint64, out=powers))
    return tables


def _powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers. A longer table, for a very long text, is not kept."""
    if size > 2 * CHUNK_BYTES:
        return _power_tables(size)
    return kept_by_worker("powers", lambda: _power_tables(2 * CHUNK_BYTES))


def chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with about ``size`` bytes of text."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    block = (np.cumsum(sizes) - sizes) // size
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and the ``n + 1`` offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """White-space separated words of a text column.

    ``starts`` and ``ends`` are byte positions; the words of text ``i`` are
    ``first[i]`` to ``first[i + 1]``. ``hashes`` has one number per word; with
    ``lower`` the letters A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, offsets = text_bytes(texts)
        white = _WHITE[self.data]
        borders = offsets[(offsets > 0) & (offsets < len(self.data))]
        edge = np.ones(len(white) + 1, bool)
        edge[1:] = np.append(white[1:], True) if len(white) else True
        before = np.ones(len(white), bool)
        before[1:] = white[:-1]
        before[borders] = True
        after = edge[1:]
        after[borders - 1] = True
        self.starts = np.flatnonzero(before & ~white)
        self.ends = np.flatnonzero(after & ~white) + 1
        self.first = np.searchsorted(self.starts, offsets)
        up, self._down = _powers(len(self.data))
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWERED if lower else _BYTES)[self.data] * up[: len(self.data)], out=self._sums[1:])
        self.hashes = self._hash(self.ends)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        sizes = (ends - self.starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts] + sizes * _STEP)

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes of each word, or of the whole of a shorter one."""
        return self._hash(np.minimum(self.starts + size, self.ends))

    def windows(self, size: int, seed: int = 0) -> np.ndarray:
        """A hash of the ``size`` words from each word on, across text borders."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        up, down = _powers(len(self.hashes))
        hashes = mix(self.hashes ^ np.uint64(seed)) if seed else self.hashes
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * down[:count])

    def window_fits(self, size: int) -> np.ndarray:
        """For each window that ``windows`` gives, whether it lies in one text."""
        count = max(0, len(self.hashes) - size + 1)
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(count) + size <= ends[:count]
