"""Hard negatives against a plain comparison of every anchor with every row."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kauri.llm import negatives


def plain_negatives(rows, step, positives=5, wanted=3):
    """Result rows for (vec_id, label, whole vector) rows, anchors being those whose id ``step`` divides."""
    out = []
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, kind) for vec_id, kind, other in rows
                        if (vec_id, kind, other) != (anchor, label, vector) and len(other) == len(vector))
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            below = [s for s in scored if s[2] != label and 50 * -best <= 100 * -s[0] <= 95 * -best][:wanted]
            out += [(anchor, positive, rank, vec_id, -best, -score) for rank, (score, vec_id, _) in enumerate(below, 1)]
    return Counter(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_embedding_negatives(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = []
    for r in pq.read_table(os.path.join(root, "embeddings.parquet")).to_pylist():
        if r["label"] is not None and r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"]):
            rows.append((r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"], [math.floor(256 * x) for x in r["embedding"]]))
    assert Counter(map(tuple, negatives.embedding_negatives(spark, root).collect())) == plain_negatives(rows, 50)


def test_odd_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, int(i % 3), random.integers(-9, 90, 4).tolist()) for i in range(60)]
    rows += [(100 + i, 1, [50, 50, 0, 0]) for i in range(30)] + [(200 + i, 2, [40, 40, 0, 0]) for i in range(30)]
    rows += [(240, 1, [0, 0, 0, 0]), (250, 1, [-5, -5, -5, -5]), (260, 7, [3, 3, 3, 3]), (270, 1, [1, 2]), (280, 1, [2, 1]), (281, 2, [1, 1])]
    unusable = [(300, None, [1, 1, 1, 1]), (None, 1, [1, 1, 1, 1]), (310, 1, None), (320, 1, []), (330, 1, [1, None, 1, 1]), (340, 1, [1 << 40, 0, 0, 0])]
    frame = spark.createDataFrame([(*r, 1.0) for r in [*rows, *unusable, *rows[:40]]], "vec_id long, label int, vector array<long>, node double")
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert Counter(map(tuple, got)) == plain_negatives(rows, 10)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []


def test_pruned_candidates_lose_nothing():
    random = np.random.default_rng(9)
    directions = random.normal(0, 1, (2000, 6))
    vectors = np.floor(directions / np.linalg.norm(directions, axis=1, keepdims=True) * random.uniform(90, 110, (2000, 1)))
    lists, pruned = negatives.CoordinateLists(vectors), 0
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1.0]):
            found = np.arange(2000)[lists.candidates(anchor, float(least))]
            assert set(np.flatnonzero(scores >= least)) <= set(found.tolist())
            pruned += 2000 - len(found)
    assert pruned > 50_000
