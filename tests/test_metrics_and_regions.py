"""Metrics against worked values and MLlib; regions against a breadth-first search."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import regions


def bfs_regions(cells):
    seen, count = set(), 0
    for start in cells:
        if start in seen:
            continue
        count += 1
        queue = deque([start])
        seen.add(start)
        while queue:
            r, c = queue.popleft()
            for nb in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if nb in cells and nb not in seen:
                    seen.add(nb)
                    queue.append(nb)
    return count


def spiral(n):
    """A one-cell-wide square spiral drawn as one connected walk."""
    grid = [[0] * n for _ in range(n)]
    lengths = [n - 1, n - 1, n - 1]
    k = n - 3
    while k > 0:
        lengths += [k, k]
        k -= 2
    r = c = 0
    grid[0][0] = 1
    moves = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    for i, length in enumerate(lengths):
        dr, dc = moves[i % 4]
        for _ in range(length):
            r, c = r + dr, c + dc
            grid[r][c] = 1
    return grid


def test_region_count_examples_and_random(spark):
    grids = {1: [[1]], 2: [[1, 1], [1, 0]], 3: [[0, 1], [1, 0]], 4: [[0, 0]], 5: spiral(15)}
    rng = random.Random(5)
    for g in range(6, 12):
        grids[g] = [[int(rng.random() < 0.45) for _ in range(9)] for _ in range(7)]
    rows = [(g, r, c, "F" if v else "O") for g, grid in grids.items() for r, row in enumerate(grid) for c, v in enumerate(row)]
    cells = spark.createDataFrame(rows, "g long, r int, c int, status string")
    got = {x["g"]: x["regions"] for x in regions.region_count(cells, "g", "r", "c", F.col("status") == "F").collect()}
    for g, grid in grids.items():
        land = {(r, c) for r, row in enumerate(grid) for c, v in enumerate(row) if v}
        assert got[g] == bfs_regions(land), g
    assert got[1] == 1 and got[2] == 1 and got[3] == 2 and got[4] == 0 and got[5] == 1


def test_region_fill_example(spark):
    image = [[1, 1, 1], [1, 1, 0], [1, 0, 1]]
    rows = [(1, r, c, str(v)) for r, row in enumerate(image) for c, v in enumerate(row)]
    cells = spark.createDataFrame(rows, "g long, r int, c int, color string")
    seeds = spark.createDataFrame([(1, 1, 1)], "g long, r int, c int")
    out = {(x["r"], x["c"]): x["color"] for x in regions.region_fill(cells, seeds, "g", "r", "c", "color", "X").collect()}
    assert [[out[(r, c)] for c in range(3)] for r in range(3)] == [["X", "X", "X"], ["X", "X", "0"], ["X", "0", "1"]]
