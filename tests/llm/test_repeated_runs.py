"""The filter of repeated word runs: complete, selective and small for any corpus. Its runs are random numbers."""

import numpy as np
import pyarrow as pa

from tenderflow.llm import repeated_passages as rp


def test_filter_holds_repeated_runs_and_few_others():
    runs = np.random.default_rng(1).integers(0, 2**63, 140_000, dtype=np.uint64)
    repeated, single = runs[:30_000], runs[30_000:]
    blocks = [np.sort(np.concatenate([repeated, single])), np.sort(repeated)]
    bits = rp.slice_bits(1)
    table = pa.table({"slice": [0, 0], "runs": pa.array([b.tobytes() for b in blocks])})
    held = np.unpackbits(np.frombuffer(rp._filter(bits)(table)["bits"][0].as_py(), np.uint8), bitorder="little")
    found = [np.logical_and(*(held[places] for places in rp._bits(part, bits))) for part in (repeated, single)]
    assert found[0].all() and found[1].mean() < 0.01


def test_filter_stays_small_for_billions_of_words():
    for words in (10**6, 10**8, 2 * 10**9, 10**11):
        slices = 1 + words // rp.SLICE_WORDS
        assert slices << rp.slice_bits(slices) <= 32 << 23
