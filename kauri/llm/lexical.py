"""Ranked lexical search: posting lists cut into blocks of similar documents, with exact bounds on each block's scores."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kauri.llm.groups import settle
from kauri.sources.tables import read_table

#: Documents returned for an item.
BEST = 50

#: Items are searched for in groups of about this many terms; every group takes one pass over the texts.
PASS_TERMS = 16_384

#: Cells (documents by terms) of one shard's index, and documents of a block.
SHARD_CELLS = 1 << 25
BLOCK_DOCS = 32

#: Documents that are searched first, to know which scores are too low for a place among the best.
FIRST_DOCS = 2048

#: Stands for a null doc_id where documents are ordered by it: after all others.
NO_ID = np.iinfo(np.int64).max

#: Lower-cases A-Z and blanks every other ASCII character but digits and small letters; bytes beyond ASCII stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold; the rarer, the higher."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ShardIndex:
    """The posting lists of some documents, searched for a fixed set of items.

    ``impact`` has a row per document and a column per term: what the term,
    times its weight, adds to the document's score. Items are arrays of terms.
    """

    def __init__(self, impact: np.ndarray, weights: np.ndarray, items: list[np.ndarray], best: int) -> None:
        self.impact, self.weights, self.items, self.best = impact, weights, items, best
        self.most = impact.max(axis=0, initial=0).astype(np.int64) * weights

    def _scores(self, docs: np.ndarray, item: int) -> np.ndarray:
        terms = self.items[item]
        return self.impact[np.ix_(docs, terms)].astype(np.int64) @ self.weights[terms]

    def blocks(self, docs: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut a posting list into blocks of similar documents.

        Evenly spaced documents of the list are the blocks' centres; each
        document goes to the centre with the highest inner product over
        ``terms``. Returns the documents block by block, where blocks begin, and
        each block's summary: for every term, the most it adds to any score there.
        """
        vectors = self.impact[np.ix_(docs, terms)].astype(np.float64) * self.weights[terms]
        if len(docs) <= BLOCK_DOCS:
            return docs, np.zeros(1, dtype=np.int64), vectors.max(axis=0, keepdims=True)
        centres = vectors[::BLOCK_DOCS]
        lengths = np.linalg.norm(centres, axis=1, keepdims=True)
        block = np.argmax(vectors @ (centres / np.maximum(lengths, 1)).T, axis=1)
        order = np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        return docs[order], starts, np.maximum.reduceat(vectors[order], starts)

    def search(self, floors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each item's best documents here and their scores; those below the item's floor may be left out.

        Only lists that a document at the floor must stand in are read: the
        terms of least effect, whose bounds add up to less than the floor, are
        not enough for it. In the other lists, a block is skipped when the
        bound that its summary gives is below the floor. The floor rises to the
        lowest of the best documents found so far.
        """
        floors = np.maximum(floors, 1)
        asked: dict[int, list[int]] = {}
        for item, terms in enumerate(self.items):
            by_effect = terms[np.argsort(self.most[terms], kind="stable")]
            for term in by_effect[np.cumsum(self.most[by_effect]) >= floors[item]].tolist():
                asked.setdefault(term, []).append(item)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.items)
        for term in sorted(asked, key=lambda t: -self.weights[t]):
            docs = np.flatnonzero(self.impact[:, term])
            if not len(docs):
                continue
            columns = np.unique(np.concatenate([self.items[i] for i in asked[term]]))
            docs, starts, summaries = self.blocks(docs, columns)
            sizes = np.diff(starts, append=len(docs))
            for item in asked[term]:
                bounds = summaries[:, np.searchsorted(columns, self.items[item])].sum(axis=1)
                some = docs[np.repeat(bounds >= floors[item], sizes)]
                if not len(some):
                    continue
                scores = self._scores(some, item)
                good = scores >= floors[item]
                known, known_scores = found[item]
                both, first = np.unique(np.concatenate([known, some[good]]), return_index=True)
                scores = np.concatenate([known_scores, scores[good]])[first]
                if len(both) > self.best:
                    order = np.lexsort((both, -scores))[:self.best]
                    both, scores = both[order], scores[order]
                    floors[item] = max(floors[item], scores[-1])
                found[item] = both, scores
        return found


def _postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document with a term: its number of terms, and how often it has which of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    found = terms_of(text)
                    if found:
                        held = Counter(filter(None.__ne__, map(number.get, found)))
                        rows.append((doc_id, len(found), list(held.keys()), list(held.values())))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["doc_id", "size", "term", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, size long, term array<int>, times array<int>")


def _search_shards(postings: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, total: int,
                   best: int, floors: np.ndarray) -> DataFrame:
    """The best documents of every partition for each item, indexed shard by shard."""
    shared = postings.sparkSession.sparkContext.broadcast((items, weights, floors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, floors = shared.value
        floors = floors.copy()
        shard_docs = max(64, SHARD_CELLS // len(weights))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)

        def index(shard: pa.Table) -> None:
            # In order of doc_id, so that equal scores are told apart by it.
            shard = shard.set_column(0, "doc_id", pc.fill_null(shard.column("doc_id"), NO_ID)).sort_by("doc_id")
            size, ids = shard.column("size").to_numpy(), shard.column("doc_id").to_numpy()
            term = shard.column("term").combine_chunks()
            row, times = term.value_parent_indices().to_numpy(), shard.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            longer = 50 + 50 * size * documents // total
            impact = np.zeros((len(size), len(weights)), dtype=np.int32, order="F")
            impact[row, term.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 20 * longer[row])
            for i, (rows, scores) in enumerate(ShardIndex(impact, weights, [terms for _, terms in items], best).search(floors)):
                docs, all_scores = np.concatenate([found[i][0], ids[rows]]), np.concatenate([found[i][1], scores])
                chosen = np.lexsort((docs, -all_scores))[:best]
                found[i] = docs[chosen], all_scores[chosen]
                if len(chosen) == best:
                    floors[i] = max(floors[i], found[i][1][-1])

        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, shard_docs):
                held.append(batch.slice(at, shard_docs))
                rows += held[-1].num_rows
                if rows >= shard_docs:
                    table = pa.Table.from_batches(held)
                    index(table.slice(0, shard_docs))
                    held = table.slice(shard_docs).to_batches()
                    rows -= shard_docs
        if rows:
            index(pa.Table.from_batches(held))
        docs, scores = (np.concatenate([f[part] for f in found]) for part in (0, 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(items)), [len(f[0]) for f in found])),
            pa.array(docs, mask=docs == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    found = postings.mapInArrow(run, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = BEST, pass_terms: int = PASS_TERMS) -> DataFrame:
    """Rank all documents for each item and return its ``best`` ones with a score above 0.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    equal scores stand in order of doc_id, null last. A document scores for
    every term of the item that it holds: more for rare terms, for repeats and
    for short documents. All figures are whole numbers, so results don't depend
    on partitions.

    Null texts and texts without a term match nothing. Repeated documents are
    ranked each; items repeated with the same text count once. Rows of one
    item_id with different texts are ranked apart.

    The index is cut by documents: every task indexes the ones it reads, in
    shards of bounded size, and hands on its best. Only the terms of the items
    are indexed. Many items are searched for in several passes of bounded size.
    """
    spark = docs.sparkSession
    items = settle(items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct())
    size = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    passes = -(-size // pass_terms)
    results = []
    for number in range(passes):
        asked = [(row["item_id"], set(terms_of(row["text"]))) for row in
                 items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toLocalIterator()]
        terms = sorted(set().union(*(held for _, held in asked)))
        if not terms:
            continue
        position = {term: i for i, term in enumerate(terms)}
        numbered = [(item_id, np.array(sorted(map(position.get, held)), dtype=np.int64)) for item_id, held in asked if held]
        postings = settle(_postings(docs, terms))
        documents, total = postings.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not documents:
            continue
        holding = dict(postings.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(terms))], dtype=np.int64)
        floors = np.zeros(len(numbered), dtype=np.int64)
        # The best of a few documents give a floor that the best of all can't fall below.
        few = _search_shards(postings.limit(FIRST_DOCS), numbered, weights, documents, total, best, floors)
        for item, score in few.where(F.col("rank") == best).select("item", "score").collect():
            floors[item] = score
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(numbered)], "item long, item_id long")
        found = _search_shards(postings, numbered, weights, documents, total, best, floors)
        results.append(settle(found.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
