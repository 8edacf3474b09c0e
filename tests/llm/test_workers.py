from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from sieve.llm import packing
from sieve.llm.workers import tidy


def resident() -> int:
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_a_finished_task_leaves_no_freed_memory_with_its_worker():
    kept = []

    def task(batches):
        for batch in batches:
            # Small enough for the allocator's own heap, where what is kept after them holds them in place.
            arrays = [np.ones(10_000) for _ in range(2_000)]
            kept.append(np.ones(1_000))
            yield batch.slice(0, len(arrays))

    batch = pa.record_batch({"id": [1, 2]})
    before = resident()
    assert [b.to_pydict() for b in tidy(task)(iter([batch]))] == [{"id": [1, 2]}]
    assert resident() - before < 40_000_000


def test_laying_out_token_ids_takes_little_more_than_the_ids():
    tokenizer = packing.WordTokenizer(packing.tokenizer_path())
    texts = pa.array(["a b c d " * 250] * 1_000)
    tracemalloc.start()
    try:
        ids, ends = tokenizer.encode(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == ends[-1] == 1_001_000
    assert most < 40 * len(ids)
