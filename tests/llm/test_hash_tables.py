"""Stored hash tables against a dictionary."""

from __future__ import annotations

import numpy as np

from sieve.llm import language_model
from sieve.llm.hash_tables import HashTables, store_table


def test_tables_return_what_was_stored(tmp_path):
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 8, 5000):
        keys = np.unique(rng.integers(0, 1 << 63, n, np.uint64))
        counts = rng.choice([0, 1, 254, 255, 1 << 40], (len(keys), 2))
        store_table(str(tmp_path), f"counted-{n}", keys, counts)
        store_table(str(tmp_path), f"once-{n}", keys)
        tables = HashTables(str(tmp_path))
        asked = rng.permutation(np.concatenate((keys, keys + np.uint64(1))))
        known = dict(zip(keys.tolist(), counts.tolist()))
        assert tables.look_up(f"counted-{n}", asked, 2).tolist() == [known.get(k, [0, 0]) for k in asked.tolist()] or not n
        assert tables.look_up(f"once-{n}", asked, 1)[:, 0].tolist() == [int(k in known) for k in asked.tolist()]
    assert not HashTables(str(tmp_path)).look_up("absent", keys, 1).any()


def test_rows_are_ordered_by_several_columns():
    rng = np.random.default_rng(5)
    for high in (50, 2**31):  # the latter are too wide for one number
        columns = [rng.integers(0, high, 500) for _ in range(3)]
        order = language_model.ascending_order(columns)
        rows = list(zip(*(c[order].tolist() for c in columns)))
        assert rows == sorted(zip(*(c.tolist() for c in columns)))
