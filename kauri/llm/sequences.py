"""Token ids as equal-length sequences in Arrow files, which are read by position without copying.

A folder holds Arrow files with one row per sequence:

==========  ===========================  ==========================================
``ids``     fixed-size list of uint16    token ids; zeros pad a file's last sequence
``mask``    fixed-size list of bool      true for tokens, false for padding
``doc_id``  list of int64                documents that end in this sequence
``end``     list of int32                where in the sequence each of them ends
==========  ===========================  ==========================================

Documents follow one another without a gap, may run through many sequences, and
never cross from one file into the next.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kauri.session import lake_root, new_run_id
from kauri.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

#: The id put after every document.
END_ID = 2

#: Tokens of a sequence, sequences of a record batch, and tokens after which a file is closed.
LENGTH = 2048
BATCH_SEQUENCES = 256
FILE_TOKENS = 4_000_000

#: Words whose ids a task remembers; the memory starts anew when it is full.
REMEMBERED = 700_000

#: Finds combining marks from U+0300 to U+036F, and what could be a special token, in UTF-8 text.
_CASE_MATTERS = re.compile(rb"\xcc|\xcd[\x80-\xaf]|<\|").search

#: Every Arrow file ends with this mark. Spark's text writer puts it after each row, and so closes the file.
CLOSING_MARK = b"ARROW1"


class WordEncoder:
    """Encodes texts by a tokenizer that ignores case and never joins characters across white space.

    Words of plain letters, with full stops or commas behind, go straight to the
    tokenizer's merges; all others take its whole path.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.plain = re.compile(rb"([a-z]+)([.,]*)").fullmatch
        self.known: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        plain = self.plain(word)
        if not plain:
            return array("H", self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids).tobytes()
        letters, marks = plain.groups()
        return array("H", [t.id for text in (letters, marks) if text for t in self.merge(text.decode("ascii"))]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as unsigned 16-bit integers; none for null."""
        letters = (text or "").encode("utf-8")
        if not _CASE_MATTERS(letters):
            # Elsewhere A-Z can be put in lower case first, so that fewer words are new.
            letters = letters.lower()
        words, known = letters.split(), self.known
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) > REMEMBERED:
                known.clear()
            for i, word in enumerate(words):
                if ids[i] is None:
                    ids[i] = known.get(word) or known.setdefault(word, self._word(word))
        return b"".join(ids)


def sequence_file(doc_ids: list[int | None], texts: list[bytes], length: int, notes: dict[str, int]) -> pa.Buffer:
    """One Arrow file with the ids of whole documents, cut into sequences of ``length``."""
    tokens = np.frombuffer(b"".join(texts), dtype=np.uint16)
    rows = -(-len(tokens) // length)
    ids = np.zeros(rows * length, dtype=np.uint16)
    ids[:len(tokens)] = tokens
    last = np.cumsum([len(t) // 2 for t in texts]) - 1
    offsets = pa.array(np.searchsorted(last, np.arange(rows + 1) * length), pa.int32())
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < len(tokens)), length),
        "doc_id": pa.ListArray.from_arrays(offsets, pa.array(doc_ids, pa.int64())),
        "end": pa.ListArray.from_arrays(offsets, pa.array(last % length + 1, pa.int32())),
    }
    table = pa.table(columns).replace_schema_metadata({"notes": json.dumps(notes)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue()


class SequenceReader:
    """Sequences of one file by position. The arrays returned are views of the file's own bytes."""

    def __init__(self, source: str | bytes | pa.Buffer) -> None:
        self.file = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source)
        self.notes = json.loads(self.file.schema.metadata[b"notes"])

    def __len__(self) -> int:
        batches = self.file.num_record_batches
        return (batches - 1) * BATCH_SEQUENCES + self.file.get_batch(batches - 1).num_rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        batch, row = self.file.get_batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, place in the file and token ids, in file order."""
        table = self.file.read_all()
        length = table.schema.field("ids").type.list_size
        tokens = table.column("ids").combine_chunks().flatten().to_numpy()
        ends = table.column("end").combine_chunks()
        ends = ends.value_parent_indices().to_numpy() * length + ends.flatten().to_numpy()
        start = 0
        for doc_id, end in zip(table.column("doc_id").combine_chunks().flatten().to_pylist(), ends.tolist()):
            yield doc_id, start, tokens[start:end]
            start = end


#: The encoder that this Python process has used last, with the words it remembers.
_LOADED: dict[int, WordEncoder] = {}


def _loaded(definition: Broadcast, key: int) -> WordEncoder:
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordEncoder(definition.value)
    return _LOADED[key]


def write_sequences(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, length: int = LENGTH,
                    file_tokens: int = FILE_TOKENS) -> None:
    """Encode every whole text, add ``end_id``, and write all ids to the new folder ``path`` in order of ``doc_id``.

    Reads ``doc_id`` and ``text``. Null and empty texts are documents of one id,
    the end. Null doc_ids come first, and rows with equal ids stand in an order
    of their own that depends on the text only. An empty table gives a folder
    without sequences. The vocabulary must have at most 65,536 ids.

    Texts are dealt out by ranges of ``doc_id``, so files follow one another in
    that order and each task encodes and writes its own range. Spark's writer
    stores the files, on any file system it knows: a lost task leaves nothing behind.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
        raise ValueError("the vocabulary has more than 65,536 ids")
    shared, key = docs.sparkSession.sparkContext.broadcast(definition), zlib.crc32(definition.encode())
    end = array("H", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, texts, held, number = _loaded(shared, key), [], [], 0, 0
        part = TaskContext.get().partitionId()

        def close() -> pa.RecordBatch:
            file = sequence_file(doc_ids, texts, length, {"part": part, "number": number, "tokens": held})
            return pa.RecordBatch.from_arrays([pa.array([file.slice(0, file.size - len(CLOSING_MARK)).to_pybytes()], pa.binary())], ["file"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py()) + end)
                held += len(texts[-1]) // 2
                if held >= file_tokens:
                    yield close()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield close()

    order = ["doc_id", "text_hash", "row"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"),
                 F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(run, "file binary").select(F.col("file").cast("string"))
     .write.option("lineSep", CLOSING_MARK.decode()).option("maxRecordsPerFile", 1).text(path))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents in a folder of sequences, from its files alone.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end), ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, the ``ids``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                reader = SequenceReader(content.as_buffer())
                doc_ids, starts, texts = zip(*reader.documents())
                columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                           pa.array([zlib.crc32(t.astype("<u4")) for t in texts], pa.int64()),
                           *(pa.array([reader.notes[name]] * len(texts), pa.int64()) for name in ("part", "number"))]
                names = ["doc_id", "start", "n_tokens", "ids_crc32", "part", "number"]
                if with_ids:
                    columns.append(pa.array([t.astype(np.int32) for t in texts], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            notes = [SequenceReader(content.as_buffer()).notes for content in batch.column("content")]
            yield pa.RecordBatch.from_pydict({name: [n[name] for n in notes] for name in ("part", "number", "tokens")})

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, part long, number long" + ", ids array<int>" * with_ids
    sizes = files.mapInArrow(places, "part long, number long, tokens long")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select("part", "number", (
        F.col("part_start") + F.coalesce(F.sum("tokens").over(before.partitionBy("part").orderBy("number")), F.lit(0))).alias("file_start"))
    return files.mapInArrow(run, schema).join(starts, ["part", "number"]).select(
        "doc_id", (F.col("file_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write the token sequences of the whole ``documents`` table to the lake and return what its files hold."""
    path = f"{lake_root(spark)}/token_sequences/{new_run_id()}"
    write_sequences(read_table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(spark, path, with_ids=False)
