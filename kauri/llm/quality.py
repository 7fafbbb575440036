"""Text quality: fixed base rules, then a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.sources.tables import read_table

#: Base rules: least words, and the largest percentage of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"

#: Least calibrated probability of good quality for a text to be kept.
MIN_PROBABILITY = 0.5

#: Labelled texts of each quality that the classifier is fitted on at most. All texts are scored.
FIT_ROWS = 2_500

#: Lengths of the hashed word and character n-gram parts of a feature vector.
WORD_WIDTH = 2048
LETTER_WIDTH = 2048
_BYTES_AT_ONCE = 1 << 20


def _word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter(map(digest, words), dtype=np.uint64, count=len(words))


def base_counts(text: str, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated windows of a text.

    A line counts as repeated if it has a word and equals an earlier line. A
    word counts once however many repeated windows it stands in.
    """
    word_chars = len(text) - sum(map(text.count, _SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.encode("utf-8").split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > WINDOW_WORDS:
        windows = hashes[:len(hashes) - WINDOW_WORDS + 1].copy()
        for i in range(1, WINDOW_WORDS):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - WINDOW_WORDS + 1 + i]
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        starts = np.zeros(len(words), dtype=bool)
        starts[order[1:][same]] = starts[order[:-1][same]] = True
        covered = starts.copy()
        for i in range(1, WINDOW_WORDS):
            covered[i:] |= starts[:-i]
        repeated = int(covered.sum())
    return word_chars, symbols, len(lines) - len(set(lines)), repeated


def features(text: str, hashes: np.ndarray) -> np.ndarray:
    """Hashed counts of words and word pairs, and of 1- to 3-grams of bytes, each part of unit length."""
    counts = np.zeros(WORD_WIDTH + LETTER_WIDTH)
    shift = np.uint64(64 - 11)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] + hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    for grams in (mixed, pairs):
        counts[:WORD_WIDTH] += np.bincount((grams >> shift).astype(np.int64), minlength=WORD_WIDTH)
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    for at in range(0, len(data), _BYTES_AT_ONCE):
        part = data[at:at + _BYTES_AT_ONCE + 2].astype(np.uint32)
        grams = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, min(3, len(part)) + 1):
            grams = grams[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            hashed = (grams * np.uint32(0x9E3779B1)) >> np.uint32(21)
            counts[WORD_WIDTH:] += np.bincount(hashed[:_BYTES_AT_ONCE], minlength=LETTER_WIDTH)
    counts = np.sqrt(counts)
    for part in (counts[:WORD_WIDTH], counts[WORD_WIDTH:]):
        part /= max(np.linalg.norm(part), 1e-12)
    return counts.astype(np.float32)


@dataclass
class QualityModel:
    """Logistic regression weights, and the slope and offset that calibrate its margin."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margin = self.slope * (rows @ self.weights[:-1] + self.weights[-1]) + self.offset
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rate: float, rounds: int) -> np.ndarray:
    """Weights, the bias last, by accelerated gradient descent.

    Products are taken in the precision of ``x``, so that it is not copied in every step.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead.astype(x.dtype), -40, 40))) - y
        following = ahead - rate * (x.T @ error / len(x) + penalty * ahead)
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


def fit_model(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the last fifth."""
    good = good.astype(np.float64)
    last = np.arange(len(rows)) % 5 == 4
    if len(set(good[last])) < 2 or len(set(good[~last])) < 2:
        last = np.zeros(len(rows), dtype=bool)
    weights = _fit_logistic(rows[~last], good[~last], 1e-5, 1.0, 400).astype(np.float32)
    if not last.any():
        return QualityModel(weights, 1.0, 0.0)
    margin = (rows[last] @ weights[:-1] + weights[-1])[:, None].astype(np.float64)
    scale = max(float(np.abs(margin).max()), 1e-9)
    slope, offset = _fit_logistic(margin / scale, good[last], 1e-4, 1.0, 500)
    return QualityModel(weights, float(slope) / scale, float(offset)) if slope > 0 else QualityModel(weights, 1.0, 0.0)


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on labelled ``docs``: for each ``quality`` (0 or 1), the ``fit_rows`` ids of lowest hash.

    The bounded list of ids is broadcast to find their texts; only feature
    vectors reach the driver. Returns None unless both qualities occur.
    """
    order = F.xxhash64(F.lit(5), "doc_id")
    chosen = None
    for quality in (0, 1):
        ids = (labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull()).groupBy("doc_id")
               .agg(F.lit(quality).alias("quality")).orderBy(order, "doc_id").limit(fit_rows))
        chosen = ids if chosen is None else chosen.union(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py(), _word_hashes(text.as_py().encode("utf-8").split())).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["doc_id", "quality", "vector"])

    sample = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
              .mapInArrow(run, "doc_id long, quality int, vector binary").toArrow())
    good = sample.column("quality").to_numpy()
    if len(set(good)) < 2:
        return None
    ids = sample.column("doc_id").to_numpy()
    rows = np.frombuffer(b"".join(sample.column("vector").to_pylist()), dtype=np.float32).reshape(len(good), -1)
    order = np.lexsort((good, ids * np.int64(-7046029254386353131)))
    return fit_model(rows[order], good[order])


def score(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Measure and judge every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words or too
    many of them in repeated windows), ``kept`` and ``probability`` of good
    quality. A text is kept if it passes the base rules and its probability is
    at least ``min_probability``; without a model the base rules decide. A null
    text has no words and fails. Only ``doc_id`` and ``text`` are read;
    repeated rows are judged each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts, vectors = [], []
                for value in part.column("text"):
                    text = value.as_py() or ""
                    words = text.encode("utf-8").split()
                    hashes = _word_hashes(words)
                    counts.append((len(words), *base_counts(text, words, hashes)))
                    vectors.append(features(text, hashes))
                table = np.array(counts, dtype=np.int64)
                failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEATED_PERCENT * table[:, 0])
                probability = model.probability(np.stack(vectors)).astype(np.float64) if model else np.ones(len(table))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, table.T.copy()), pa.array(failed),
                     pa.array(~failed & (probability >= min_probability)), pa.array(probability)],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
             " base_failed boolean, kept boolean, probability double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``, learned from ``labels``."""
    docs = read_table(spark, root, "documents")
    return score(docs, fit_quality(docs, read_table(spark, root, "labels")))
