"""Empty tables, nulls and columns with clashing names give defined results."""

from __future__ import annotations

import pytest

from kauri.llm import embeddings, language, mixing, pii, simhash

SCHEMA = "doc_id long, text string, lang string, source string, fp long, node long, score string, size int, row int"


def test_no_vectors(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int, cell int")).collect() == []


def test_texts_without_language_labels_are_kept(spark):
    rows = [(1, "Guten Tag", None), (2, "ça va", None), (3, "12 + 3", None), (4, None, None), (5, "", None), (None, "hello", None)]
    kept = language.known_language_only(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["text"] for r in kept} == {"Guten Tag", "ça va", "hello"}


def test_long_secrets_are_redacted(spark):
    made_up = "eyJ" + "a1B2c3" * 60  # no real token: made up for the test
    rows = [(i, f"token: {made_up[:length]} end") for i, length in enumerate((40, 200, 201, 363))]
    texts = [r["text"] for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert texts == ["token: <secret> end"] * 4


def test_different_texts_with_one_id_are_kept(spark):
    words = [" ".join(f"{kind}{i}" for i in range(50)) for kind in "abc"]
    rows = [(1, words[0]), (1, words[1]), (1, words[1]), (2, words[0]), (3, words[2]), (None, words[2])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, words[2]), (1, words[0]), (1, words[1]), (3, words[2])]


def test_vectors_with_null_components_link_with_nothing(spark):
    rows = [(1, [0.6, 0.8], 1), (2, [0.6, None, 0.8], 1), (3, [0.6, 0.8], 1), (4, [0.0, 0.0], 1), (5, [float("nan"), 0.8], 1), (6, None, 1), (7, [0.6, 0.8], None)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        1: (1, 1), 2: (0, 2), 3: (1, 1), 4: (0, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


@pytest.mark.parametrize("stage", [language.known_language_only, simhash.keep_one_of_each, pii.redact, mixing.mixed_documents])
def test_columns_with_clashing_names_stay_as_they_are(spark, stage):
    names = ["_fp", "_kept", "_kept_id", "_At", "_place", "_size", "_words", "repeats", "first_words", "_found", "_language", "_column_0"]
    rows = [(i, f"Call {word} on +64 21 555 0{100 + i} please " * 3, "en", "web", *[i * 100 + n for n in range(len(names))])
            for i, word in enumerate(("Anna", "the office", "nobody"), 1)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    got = stage(docs)
    assert got.columns == docs.columns
    found = got.select("doc_id", *names).distinct().collect()
    assert found and all(list(r)[1:] == [r["doc_id"] * 100 + n for n in range(len(names))] for r in found)
