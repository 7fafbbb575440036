"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm.components import components
from kauri.llm.groups import block_pairs, map_groups, own_columns, settle
from kauri.sources.tables import read_table

#: Words per shingle and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 3

#: Members of one comparison block; larger cells are compared block by block.
BLOCK_ROWS = 2048

#: Shingle hashes counted at a time, so a very long text needs no more memory than a short one.
_HASHES_AT_ONCE = 1 << 16

#: Below this many pairs of leaves, two trie nodes are compared leaf by leaf.
_FEW_PAIRS = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if over half of its shingles' hashes have it.

    Letters A-Z are lowered and words are cut at ASCII white space. A text of
    fewer words than a shingle is one shingle; null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    total, counts = 0, np.zeros(64, dtype=np.int64)
    hashes: list[int] = []

    def count() -> None:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts.__iadd__(bits.sum(axis=0, dtype=np.int64))

    for shingle in shingles:
        hashes.append(digest(b" ".join(shingle), 42))
        if len(hashes) == _HASHES_AT_ONCE:
            count()
            total += len(hashes)
            hashes.clear()
    if hashes:
        count()
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``doc_id`` and ``fp``, the fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], ["doc_id", "fp"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fp long"))


class TrieJoin:
    """Self-join of one group of fingerprints over their binary trie.

    A trie node is a range of the sorted fingerprints. Node pairs are
    descended together; each level at which their branches part costs one bit
    of the budget, and a pair that has spent it is dropped. Only what connects
    the group is kept: two nodes whose leaves are all connected already need
    no further look, so a dense group costs no pass over all its pairs.
    """

    def __init__(self, prints: list[int], max_bits: int) -> None:
        self.prints = sorted(prints)
        self.max_bits = max_bits
        self.parent = list(range(len(prints)))
        self.whole: dict[tuple[int, int], int] = {}

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def links(self) -> list[tuple[int, int]]:
        """(member, lowest connected member) for all members that have a link."""
        self._within(0, len(self.prints), 63)
        roots = ((i, self.find(i)) for i in range(len(self.prints)))
        return [(self.prints[i], self.prints[root]) for i, root in roots if i != root]

    def _cut(self, low: int, high: int, bit: int) -> int:
        """Where the branch of ones begins in a node whose leaves agree above ``bit``."""
        prints, mask = self.prints, 1 << bit
        while low < high:
            middle = (low + high) // 2
            if prints[middle] & mask:
                high = middle
            else:
                low = middle + 1
        return low

    def _join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def _within(self, low: int, high: int, bit: int) -> None:
        if high - low < 2:
            return
        bit = min(bit, (self.prints[low] ^ self.prints[high - 1]).bit_length() - 1)
        if bit < 0:
            return
        cut = self._cut(low, high, bit)
        self._within(low, cut, bit - 1)
        self._within(cut, high, bit - 1)
        self._between((low, cut), (cut, high), bit - 1, 1)
        root = self.find(low)
        if all(self.find(i) == root for i in range(low + 1, high)):
            self.whole[low, high] = root

    def _connected(self, left: tuple[int, int], right: tuple[int, int]) -> bool:
        a = left[0] if left[1] - left[0] == 1 else self.whole.get(left)
        b = right[0] if right[1] - right[0] == 1 else self.whole.get(right)
        return a is not None and b is not None and self.find(a) == self.find(b)

    def _between(self, left: tuple[int, int], right: tuple[int, int], bit: int, spent: int) -> None:
        if spent > self.max_bits or left[0] == left[1] or right[0] == right[1] or self._connected(left, right):
            return
        if bit < 0 or (left[1] - left[0]) * (right[1] - right[0]) <= _FEW_PAIRS:
            for i in range(*left):
                for j in range(*right):
                    if (self.prints[i] ^ self.prints[j]).bit_count() <= self.max_bits:
                        self._join(i, j)
            return
        a, b = self._cut(*left, bit), self._cut(*right, bit)
        zeros, ones = ((left[0], a), (right[0], b)), ((a, left[1]), (b, right[1]))
        self._between(*zeros, bit - 1, spent)
        self._between(*ones, bit - 1, spent)
        self._between(zeros[0], ones[1], bit - 1, spent + 1)
        self._between(ones[0], zeros[1], bit - 1, spent + 1)


def _masks(max_bits: int) -> list[int]:
    """Pairs of bit blocks of which any two linked fingerprints agree in at least one.

    With ``max_bits + 2`` blocks, differing bits leave two blocks untouched.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints ``fp`` differing in at most ``max_bits`` bits.

    The tries to join are those below a shared pair of bit blocks; each pair
    of close fingerprints shares one. A trie with very many leaves is joined
    block by block in several tasks.
    """
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_masks(max_bits))))
    rows = prints.select("fp", F.explode(cells).alias("cell"))

    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        values = table.column("fp").to_numpy().view(np.uint64).tolist()
        found: list[tuple[int, int]] = []
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(values)]):
            found += TrieJoin(values[low:high], max_bits).links()
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = block_pairs(rows, ["cell"], "fp", block_rows).select("cell", "block_a", "block_b", "fp")
    return map_groups(dealt, ["cell", "block_a", "block_b"], "a long, b long", work)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id`` and ``fp`` of every document with the ``root`` and ``component_id`` of its group."""
    prints = settle(fingerprints(docs, shingle_words))
    distinct = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id of the group. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name. Null and wordless
    texts share fingerprint 0 and thus a group. A null doc_id keeps its row and
    takes part, but names a group only if the group has no other id; repeated
    rows are returned as often as they come. An empty table gives no rows.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


@own_columns("_fp", "_kept", "_kept_id")
def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of every group of near duplicates: the one with the smallest doc_id.

    Different texts with the same doc_id are documents of their own. Documents
    without an id can't be told apart from their copies and are kept.
    """
    @F.pandas_udf("long")
    def print_of(texts):
        import pandas as pd

        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64).view(np.int64))

    found = _grouped(docs, shingle_words, max_bits).where("doc_id is not null")
    kept = found.groupBy("root").agg(F.min(F.struct("doc_id", "fp")).alias("_kept")).select("_kept")
    ids = kept.select(F.col("_kept.doc_id").alias("_kept_id")).distinct()
    known = docs.join(ids, docs["doc_id"] == ids["_kept_id"], "left_semi").withColumn("_fp", print_of(F.col("text").cast("string")))
    known = (known.join(kept, (known["doc_id"] == kept["_kept.doc_id"]) & (known["_fp"] == kept["_kept.fp"]), "left_semi")
             .dropDuplicates(["doc_id", "_fp"]).drop("_fp"))
    return known.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, root, "documents"))
