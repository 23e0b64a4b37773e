"""Index lists against all pairs, on postings made for the test."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.llm import jaccard_join


@pytest.mark.parametrize("block", [2, 5, jaccard_join.BLOCK])
def test_postings_with_a_possible_partner_are_kept(monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    r = np.random.default_rng(7)
    for _ in range(40):
        rows = np.zeros(150, dtype=jaccard_join._POSTING)
        rows["token"], rows["set"], rows["size"] = r.integers(0, 6, 150), r.integers(0, 90, 150), 0
        rows["size"] = 4 + rows["set"] * 7 % 40
        rows["pos"] = r.integers(0, 4, 150) * (rows["size"] // 8)
        _, first = np.unique(rows[["token", "set"]], return_index=True)
        rows = rows[first]
        kept, _ = jaccard_join.live_postings(rows, 75)
        expected = set()
        for a in rows:
            for b in rows:
                if a["token"] == b["token"] and (a["size"], a["set"]) < (b["size"], b["set"]):
                    need = -(-75 * int(a["size"] + b["size"]) // 175)
                    early = a["pos"] <= a["size"] - -(-150 * int(a["size"]) // 175)
                    if early and 100 * a["size"] >= 75 * b["size"] and min(a["size"] - a["pos"], b["size"] - b["pos"]) >= need:
                        expected |= {tuple(a), tuple(b)}
        assert {tuple(k) for k in kept} == expected


def test_a_long_list_of_near_copies_takes_few_steps():
    rows = np.zeros(400_000, dtype=jaccard_join._POSTING)
    rows["set"], rows["size"] = np.arange(len(rows)), 100
    kept, lists = jaccard_join.live_postings(rows, 75)
    assert len(kept) == len(rows) and set(lists) == {0}
