"""Merkle proofs against a plain tree, on rows made for the test."""

from __future__ import annotations

import hashlib

import pytest

from fraudscope.llm import merkle

SCHEMA = "doc_id long, lang string, text string, n int, n_got int, tree string, digest string, root string"


def _digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, i):
    out = []
    for level in levels[:-1]:
        out.append((i % 2, level[i ^ 1] if i ^ 1 < len(level) else None))
        i //= 2
    return out


def _expected(rows):
    by_id = lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:4]))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), by_id(r))):
        groups.setdefault(r[1], []).append(r)
    trees = {k: _tree([_leaf(*r[:4]) for r in g]) for k, g in groups.items()}
    top = _tree([t[-1][0] for t in trees.values()])
    out = []
    for at, (key, group) in enumerate(groups.items()):
        for i, r in enumerate(group):
            path = _siblings(trees[key], i) + _siblings(top, at)
            digest = _leaf(*r[:3], r[4])
            for left, other in path:
                digest = _digest([digest] if other is None else [other, digest] if left else [digest, other])
            out.append((r[0], trees[key][0][i], trees[key][-1][0], top[-1][0], _digest(s for _, s in path if s), digest, digest == top[-1][0]))
    return out


@pytest.mark.parametrize("height", [merkle.HEIGHT, 3, 1])
@pytest.mark.parametrize("sizes", [{"en": 70, "de": 1, None: 9, "": 2, "日本": 8}, {"en": 17}, {None: 1}])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, height, sizes):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    langs = [k for k, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 101, lang, None if i % 5 == 1 else "" if i % 5 == 2 else f"é {i}" * (1 + i % 3 * 4000), i if i % 4 else None, (i + (i % 6 == 3)) if i % 4 else None, "t", "d", "r") for i, lang in enumerate(langs)]
    rows += [(None, *rows[0][1:]), rows[-1]] if len(rows) > 20 else []
    got = merkle.merkle_proofs(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text", "n"], {"n": "n_got"})
    key = lambda r: (str(r[0]), r[4], r[5])
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(_expected(rows), key=key)


def test_no_rows(spark):
    assert merkle.merkle_proofs(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0


def test_places_split_the_levels_in_halves():
    assert [p.tolist() for p in merkle.places(3)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for height in range(12):
        assert sorted(i for p in merkle.places(height) for i in p) == list(range((2 << height) - 1))
