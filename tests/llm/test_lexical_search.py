"""Ranked lexical search against a plain ranking of every document."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from kauri.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, best=50):
    """(item_id, rank, doc_id, score) for (id, text) rows; ids may be null."""
    held = [(doc_id, Counter(found)) for doc_id, text in docs if (found := terms(text))]
    count, total = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in held:
            longer = 50 + 50 * c.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * longer))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return Counter(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_benchmark_matches(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    docs, items = (list(zip(*(pq.read_table(os.path.join(root, f"{name}.parquet"), columns=[key, "text"]).to_pydict().values())))
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, lexical.benchmark_matches(spark, root).collect())) == plain_ranking(docs, items)


def test_odd_rows_in_several_passes(spark):
    docs = [(i, f"common word{i % 7} Word{i % 3} été {'long ' * (i % 5)}") for i in range(200)]
    docs += [(None, "common word1"), (7, "common word1"), (7, "common word1"), (300, None), (301, ""), (302, "?! ,"), (303, "rare " * 100_000)]
    items = [(1, "Common word1, word2!"), (1, "Common word1, word2!"), (2, None), (3, "..."), (4, "ÉTÉ été rare"), (5, "nowhere"), (None, "long")]
    frames = (spark.createDataFrame([(*row, 0) for row in rows], f"{key} long, text string, {extra} int")
              for rows, key, extra in ((docs, "doc_id", "score"), (items, "item_id", "rank")))
    got = lexical.search(*frames, best=20, pass_terms=3).collect()
    assert Counter(map(tuple, got)) == plain_ranking(docs, [i for i in items if i[1]], best=20)


def test_nothing_to_search(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical.search(none, items).collect() == []
    assert lexical.search(some, items.limit(0)).collect() == []


def test_skipped_blocks_lose_nothing():
    random = np.random.default_rng(3)
    topic = random.integers(0, 20, 3000)
    impact = np.where(random.random((3000, 80)) < np.where(np.arange(80)[None, :] // 4 == topic[:, None], 0.7, 0.05),
                      random.integers(1, 1_000_000, (3000, 80)), 0).astype(np.int32)
    weights = random.integers(0, 9000, 80)
    items = [np.unique(random.integers(4 * t, 4 * t + 12, 9) % 80) for t in range(20)]
    index = lexical.ShardIndex(impact, weights, items, best=10)
    for item, (docs, scores) in enumerate(index.search(np.zeros(20, dtype=np.int64))):
        every = impact[:, items[item]].astype(np.int64) @ weights[items[item]]
        order = np.lexsort((np.arange(3000), -every))[:10]
        assert sorted(zip(-scores, docs)) == sorted(zip(-every[order], order))
