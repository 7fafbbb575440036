"""Token sequences in Arrow files, against the tokenizer library over the same texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kauri.llm import sequences


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sequences.TOKENIZER_FILE)


def plain_documents(path, rows):
    """What the library gives for (doc_id, text) rows, in order."""
    tokenizer, start, out = Tokenizer.from_file(path), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()), ids))
        start += len(ids)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_read_back(spark, data_dir, tables, tokenizer_path):
    root = os.path.join(data_dir, tables)
    rows = [(r["doc_id"], r["text"]) for r in pq.read_table(os.path.join(root, "documents.parquet")).to_pylist()]
    rows.sort(key=lambda row: row[0])
    got = sorted(map(tuple, sequences.document_sequences(spark, root).collect()), key=lambda r: r[1])
    assert got == [row[:4] for row in plain_documents(tokenizer_path, rows)]


def test_odd_texts_in_short_sequences(spark, tmp_path, tokenizer_path):
    texts = [None, "", " \t\n", "a\x0bb\x1cc\x85d e f", "é ́x", "İstanbul ΣΑΣ don't we'LL", "12 345 ½", "word " * 5000, "x" * 3000,
             "<|endoftext|> <|startoftext|>a", "<|ENDOFTEXT|> A", "T̈ H̱ Ẅ", "\U0001f600‍\U0001f469", "same", "same"]
    rows = [(None, "no id"), *((i, t) for i, t in enumerate(texts))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in reversed(rows)], "doc_id long, text string, ids int").repartition(3)
    path = str(tmp_path / "out")
    sequences.write_sequences(docs, path, tokenizer_path, length=16, file_tokens=100)
    got = sorted(map(tuple, sequences.read_documents(spark, path).collect()), key=lambda r: r[1])
    assert got == plain_documents(tokenizer_path, rows)


def test_sequences_by_position(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([(i, f"text number {i} " * i) for i in range(300)], "doc_id long, text string").coalesce(1)
    path = str(tmp_path / "out")
    sequences.write_sequences(docs, path, tokenizer_path, length=8)
    tokens = np.concatenate([row[4] for row in plain_documents(tokenizer_path, [(i, f"text number {i} " * i) for i in range(300)])])
    seen = {}
    for name in os.listdir(path):
        if name.startswith("part-"):
            reader = sequences.SequenceReader(os.path.join(path, name))
            seen[reader.notes["part"], reader.notes["number"]] = reader
    got = []
    for _, reader in sorted(seen.items()):
        for number in range(len(reader)):
            ids, mask = reader[number]
            assert len(ids) == len(mask) == 8 and not ids.flags.owndata
            got.append(ids[np.array(mask.to_pylist())])
    assert np.array_equal(np.concatenate(got), tokens)


def test_no_documents(spark, tmp_path, tokenizer_path):
    path = str(tmp_path / "out")
    sequences.write_sequences(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path)
    assert sequences.read_documents(spark, path).collect() == []
