"""The corpus queries on the test tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash

from kauri.llm import bpe, embeddings, language, mixing, pii, quality, sharding, simhash, wordpiece

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def documents(root):
    return pq.read_table(os.path.join(root, "documents.parquet")).to_pylist()


def closure(nodes, links):
    """Smallest member of each node's group, by repeated lowering."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    bits = Counter(b for s in shingles for h in (xxhash.xxh64_intdigest(s.encode(), 42),) for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def test_near_duplicate_documents(spark, root, documents):
    got = simhash.near_duplicate_documents(spark, root).collect()
    prints = [(d["doc_id"], plain_fingerprint(d["text"])) for d in documents]
    distinct = sorted({p for _, p in prints})
    groups = closure(distinct, [(a, b) for i, a in enumerate(distinct) for b in distinct[i + 1:] if (a ^ b).bit_count() <= 3])
    lowest = {}
    for doc_id, p in prints:
        if doc_id is not None:
            lowest[groups[p]] = min(doc_id, lowest.get(groups[p], doc_id))
    want = Counter((i, f"{p:016x}", lowest.get(groups[p])) for i, p in prints)
    assert Counter(map(tuple, got)) == want


def test_kept_documents(spark, root, documents):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    groups = simhash.near_duplicate_documents(spark, root).collect()
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()]
    want = {r["component_id"] for r in groups if r["doc_id"] is not None}
    assert sorted(i for i in kept if i is not None) == sorted(want)


def test_tokens(spark, root, documents):
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for d in documents:
        ids = library.encode_ordinary(d["text"] or "")
        want[d["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256((d["text"] or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe.document_tokens(spark, root).collect())) == want


def test_token_counts(spark, root, documents):
    ranks = bpe.read_ranks(bpe.default_ranks_path())

    def pieces(word):
        n = 0
        while word:
            word, n = word[max(i for i in range(1, len(word) + 1) if word[:i] in ranks):], n + 1
        return n

    got = Counter(map(tuple, wordpiece.document_token_counts(spark, root).collect()))
    want = Counter()
    for d in documents:
        words = re.findall(WORD, d["text"] or "")
        want[d["doc_id"], len(words), sum(pieces(b" " + w.encode()) for w in words)] += 1
    assert got == want


def test_shards(spark, root, documents):
    got = sharding.document_shards(spark, root).collect()
    assert len(got) == len(documents)
    assert Counter(r["doc_id"] for r in got) == Counter(d["doc_id"] for d in documents)
    of = defaultdict(set)
    for r in got:
        if r["doc_id"] is not None:
            of[r["doc_id"]].add(r["shard"])
    assert all(len(s) == 1 for s in of.values())


def test_languages(spark, root, documents):
    got = language.document_languages(spark, root).collect()
    assert len(got) == len(documents)
    lang = {d["doc_id"]: d["lang"] for d in documents if d["doc_id"] is not None and d["text"] and re.search(r"[^\W\d_]", d["text"])}
    held = [(r["lang_pred"], lang[r["doc_id"]]) for r in got if r["held_out"] and lang.get(r["doc_id"])]
    assert len(held) > 100 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got)


def plain_counts(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality(spark, root, documents):
    got = quality.document_quality(spark, root).collect()
    want = Counter((d["doc_id"], *plain_counts(d["text"])) for d in documents)
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got)
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(os.path.join(root, "labels.parquet")).to_pylist()}
    judged = [(r["probability"] >= 0.5, bool(labels[r["doc_id"]])) for r in got if labels.get(r["doc_id"]) is not None]
    assert sum(a == b for a, b in judged) >= 0.95 * len(judged)


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    spans = []
    for place, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), place, m.end(), kind))
    return sorted(spans)


def test_personal_data(spark, root, documents):
    got = pii.document_personal_data(spark, root).collect()
    want = Counter()
    for d in documents:
        spans = plain_spans(d["text"])
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        want[d["doc_id"], *(sum(s[3] == kind for s in spans) for kind in BASE), hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:6] for r in got) == want


def test_near_duplicate_embeddings(spark, root):
    rows = pq.read_table(os.path.join(root, "embeddings.parquet")).to_pylist()
    got = embeddings.near_duplicate_embeddings(spark, root).collect()

    def unit(v):
        if v is None or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v) / np.linalg.norm(v)

    usable = [(i, r["vec_id"], r["label"], u) for i, r in enumerate(rows) for u in (unit(r["embedding"]),) if u is not None and r["label"] is not None]
    matrix = np.stack([u for *_, u in usable])
    near = (matrix @ matrix.T >= 0.98) & (np.array([x[2] for x in usable])[:, None] == np.array([x[2] for x in usable]))
    np.fill_diagonal(near, False)
    links = Counter({usable[a][0]: int(n) for a, n in enumerate(near.sum(axis=1))})
    groups = closure(range(len(rows)), [(usable[a][0], usable[b][0]) for a, b in zip(*np.nonzero(near))])
    lowest = {}
    for i, r in enumerate(rows):
        if r["vec_id"] is not None:
            lowest[groups[i]] = min(r["vec_id"], lowest.get(groups[i], r["vec_id"]))
    want = Counter((r["vec_id"], links[i], lowest.get(groups[i]), r["vec_id"] is not None and r["vec_id"] == lowest.get(groups[i]))
                   for i, r in enumerate(rows))
    assert Counter(map(tuple, got)) == want


def test_mix(spark, root, documents):
    got = mixing.document_mix(spark, root).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((d["doc_id"], len(re.findall(WORD, d["text"] or ""))) for d in documents)
    sizes, source_of = Counter(), {}
    for d in documents:
        sizes[d["source"]] += len(re.findall(WORD, d["text"] or ""))
        source_of[d["doc_id"]] = d["source"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, rest, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        rest -= sum(2 * sizes[s] for s in full)
        open_ -= full
    taken = Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        if r["doc_id"] is not None:
            assert r["target"] == pytest.approx(target[source_of[r["doc_id"]]])
            assert r["source_size"] == sizes[source_of[r["doc_id"]]]
        taken[r["target"], r["source_size"]] += r["taken"]
    for (wanted, _), words in taken.items():
        assert words == pytest.approx(wanted, rel=0.02, abs=64)


def test_mixed_texts(spark, root, documents):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    mixed, words = Counter(), {}
    for r in mixing.mixed_documents(docs).select("doc_id", "text").collect():
        mixed[r["doc_id"]] += len(re.findall(WORD, r["text"]))
    for r in mixing.document_mix(spark, root).collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + r["taken"]
    assert {k: v for k, v in words.items() if v} == dict(mixed)
