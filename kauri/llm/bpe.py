"""Byte-level BPE encoding and decoding with a rank queue that suits very long pre-tokens."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.sources.tables import read_table

#: How the vocabulary's authors split texts before merging. ``\p{White_Space}`` is what ``\s`` means there.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: A word with its leading space, or white space: no pre-token reaches from one such part into the next.
PARTS = r" ?\P{White_Space}++|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: Parts whose ids a task remembers; the memory starts anew when it is full.
REMEMBERED = 1_500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions by merge rank; the lowest rank is found through a hierarchy of bitmaps.

    A word of 256 bits says which of 256 ranks have positions, and the top
    word which of those words are not zero, so the lowest rank takes two
    find-first-sets. A bucket is a heap that gives its leftmost position first.
    """

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0

    def add(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self.words[word] |= 1 << (rank & 255)
        self.top |= 1 << word

    def add_all(self, ranks: list[int | None]) -> None:
        """Add every position that has a rank to an empty queue."""
        buckets, words, top = self.buckets, self.words, 0
        for position, rank in enumerate(ranks):
            if rank is None:
                continue
            if rank in buckets:
                buckets[rank].append(position)
            else:
                buckets[rank] = [position]
                words[rank >> 8] |= 1 << (rank & 255)
                top |= 1 << (rank >> 8)
        self.top = top

    def take(self) -> tuple[int, int]:
        """Remove the leftmost position of the lowest rank; the queue must not be empty."""
        top = self.top
        word = (top & -top).bit_length() - 1
        bits = self.words[word]
        bit = bits & -bits
        rank = (word << 8) | (bit.bit_length() - 1)
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits = bits ^ bit
        if not bits:
            self.top = top ^ (1 << word)
        return rank, bucket[0]


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings with ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        #: All tokens' bytes in one array, and where each rank's begin.
        by_rank = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.letters = np.frombuffer(b"".join(by_rank.values()), dtype=np.uint8)
        self.lengths = np.zeros(max(by_rank) + 1, dtype=np.int64)
        self.lengths[list(by_rank)] = [len(token) for token in by_rank.values()]
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: Rank of the token that two neighbouring tokens merge into.
        self.pairs: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left, right] = rank
        self.queue = RankQueue(len(self.lengths))
        self.split = regex.compile(SPLIT)
        self.parts = regex.compile(PARTS)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: merge the pair of lowest rank, leftmost first, until none is left.

        The tokens are a linked list. Positions whose pair has changed since
        they were queued are stale and skipped, so a pre-token of
        n bytes takes about n steps, however long it is.
        """
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        pairs, queue = self.pairs, self.queue
        ids = [self.bytes[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue.add_all(list(map(pairs.get, zip(ids, ids[1:]))))
        while queue.top:
            rank, i = queue.take()
            j = after[i]
            if j >= end or ids[i] < 0 or pairs.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = right = after[j]
            if right < end:
                before[right] = i
                new = pairs.get((rank, ids[right]))
                if new is not None:
                    queue.add(new, i)
            left = before[i]
            if left >= 0:
                new = pairs.get((ids[left], rank))
                if new is not None:
                    queue.add(new, left)
        return [i for i in ids if i >= 0]

    def _part(self, part: str) -> bytes:
        pieces = self.split.findall(part)
        if len(pieces) > 1:
            return b"".join(map(self.remembered, pieces))
        return np.array(self.merge(part.encode("utf-8")), dtype="<u4").tobytes()

    def remembered(self, part: str) -> bytes:
        """Ids of a part of a text, from memory if it came before."""
        ids = self.known.get(part)
        if ids is None:
            ids = self._part(part)
            if len(part) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self.remembered, self.parts.findall(text))), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.letters[np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + lengths, lengths)].tobytes()


#: The vocabulary that this Python process has used last, with the parts of texts it remembers.
_LOADED: dict[str, ByteBpe] = {}


def _loaded(ranks: Broadcast, digest: str) -> ByteBpe:
    if digest not in _LOADED:
        _LOADED.clear()
        _LOADED[digest] = ByteBpe(ranks.value)
    return _LOADED[digest]


def encode_documents(docs: DataFrame, ranks_path: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers), ``decoded_sha256`` (of the decoded bytes)
    and, if asked for, the ``ids``. A null text counts as empty: no ids.
    Repeated rows are encoded each. Only ``doc_id`` and ``text`` are read. The
    rank file is read once by the driver and broadcast; its size is that of the
    vocabulary.
    """
    ranks = read_ranks(ranks_path)
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(shared, digest)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids_hash, bytes_hash, all_ids = [], [], [], []
                for text in part.column("text"):
                    ids = bpe.encode(text.as_py() or "")
                    counts.append(len(ids))
                    ids_hash.append(hashlib.sha256(ids).hexdigest())
                    bytes_hash.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                    if with_ids:
                        all_ids.append(ids.astype(np.int32))
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(bytes_hash, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def default_ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every row of ``documents``."""
    return encode_documents(read_table(spark, root, "documents"), default_ranks_path(), with_ids=False)
