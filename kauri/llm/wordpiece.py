"""Token counts of greedy longest-match word pieces by a linear-time automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm.bpe import default_ranks_path, read_ranks
from kauri.sources.tables import read_table

#: Words whose count a task remembers; the memory starts anew when it is full.
REMEMBERED = 500_000


class LongestMatchCounter:
    """Counts the pieces of greedy longest-match splitting without building them.

    The vocabulary is a trie. Where a node has no edge for the next byte, its
    failure link names the node for what is left after the longest pieces have
    been cut off the front, and ``popped`` says how many pieces that were. Each
    byte is read once. The vocabulary must hold every single byte, so that all
    text can be split.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        ends: list[bool] = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                node = self.edges[node][byte]
            ends[node] = node > 0
        if not all(b in self.edges[0] and ends[self.edges[0][b]] for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.fail = [0] * len(self.edges)
        self.popped = [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.edges[parent].items():
                if ends[node]:
                    self.popped[node] = 1
                else:
                    at, count = self.fail[parent], self.popped[parent]
                    while byte not in self.edges[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.edges[at][byte], count
                waiting.append(node)

    def count(self, word: bytes) -> int:
        """Number of pieces of one word."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (following := edges[node].get(byte)) is None:
                total += popped[node]
                node = fail[node]
            node = following
        while node:
            total += popped[node]
            node = fail[node]
        return total


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Columns ``doc_id``, ``n_words`` and ``n_tokens`` for every whole text.

    Words are cut at ASCII white space and split with a space before each, as
    in vocabularies whose word-initial pieces begin with one. Null and wordless
    texts have no words and no tokens. Only ``doc_id`` and ``text`` are read;
    repeated rows are counted each. ``pieces`` are broadcast to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = LongestMatchCounter(shared.value), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                split, total = (text.as_py() or "").encode("utf-8").split(), 0
                for word in split:
                    count = known.get(word)
                    if count is None:
                        count = counter.count(b" " + word)
                        if len(word) <= 64:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[word] = count
                    total += count
                words.append(len(split))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece counts of every row of ``documents``, by the pieces of the public byte-level vocabulary."""
    return count_tokens(read_table(spark, root, "documents"), read_ranks(default_ranks_path()))
