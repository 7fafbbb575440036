"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm.groups import own_columns
from kauri.sources.tables import read_table

#: Families of ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "nb", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

UNKNOWN = "und"

#: Labelled texts per language that the models are fitted on, about. All texts are predicted.
FIT_ROWS = 1_000

#: Length of the vector of hashed byte n-grams, and the bytes hashed at a time.
WIDTH = 4096
_BYTES_AT_ONCE = 1 << 20


def features(text: str) -> np.ndarray:
    """Unit vector of the hashed 1- to 4-grams of the bytes of a lower-case text, counts dampened."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8"), dtype=np.uint8)
    counts = np.zeros(WIDTH)
    for at in range(0, len(data), _BYTES_AT_ONCE):
        part = data[at:at + _BYTES_AT_ONCE + 3].astype(np.uint32)
        grams = np.zeros(len(part), dtype=np.uint32)
        for n in range(1, 5):
            if len(part) < n:
                break
            grams = grams[:len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            hashed = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
            counts += np.bincount(hashed[:_BYTES_AT_ONCE], minlength=WIDTH)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


def fit_svm(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss; classes weigh the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1] + 1, dtype=np.float32)
    for step in range(rounds):
        pull = share * y * np.maximum(0, 1 - y * (rows @ ahead[:-1] + ahead[-1]))
        slope = penalty * ahead - 2 * np.append(pull @ rows, pull.sum())
        following = ahead - 0.25 * slope
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass
class LanguageModel:
    """One family model against the rest each, and one machine for each two languages of a family."""

    families: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each feature vector."""
        x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
        margins = x @ self.family_weights.T
        chosen = np.argmax(margins, axis=1)
        score = 1 / (1 + np.exp(-3 * margins[np.arange(len(x)), chosen]))
        found = np.empty(len(x), dtype=object)
        for i, languages in enumerate(self.families.values()):
            at = np.flatnonzero(chosen == i)
            votes, support = np.zeros((len(at), len(languages))), np.zeros((len(at), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                margin = x[at] @ self.pair_weights[languages[a], languages[b]]
                votes[:, a] += margin >= 0
                votes[:, b] += margin < 0
                support[:, a] += np.clip(margin, -1, 1)
                support[:, b] -= np.clip(margin, -1, 1)
            best = np.argmax(votes + support / (2 * len(languages)), axis=1)
            found[at] = np.array(languages, dtype=object)[best]
            if len(languages) > 1:
                score[at] *= 1 / (1 + np.exp(-3 * support[np.arange(len(at)), best] / (len(languages) - 1)))
        return found.tolist(), score


def _families(languages: list[str]) -> dict[str, list[str]]:
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    found: dict[str, list[str]] = {}
    for language in sorted(languages):
        found.setdefault(family_of.get(language.lower().split("-")[0], f"only {language}"), []).append(language)
    return found


def fit_languages(docs: DataFrame, learn: Column, fit_rows: int = FIT_ROWS) -> LanguageModel | None:
    """Fit on a seeded sample of about ``fit_rows`` texts for each ``lang`` among rows where ``learn`` is true.

    Returns None if there is nothing to learn from. Only feature vectors of
    fixed length reach the driver.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_rows / n))))
    draw = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "vector"])

    sample = (labelled.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
              .mapInArrow(run, "lang string, vector binary").toArrow())
    languages = np.array(sample.column("lang").to_pylist(), dtype=object)
    rows = np.empty((len(languages), WIDTH), dtype=np.float32)
    for i, vector in enumerate(sample.column("vector")):
        rows[i] = np.frombuffer(vector.as_buffer(), dtype=np.float16)
    del sample
    families = _families(sorted(set(languages)))
    model = LanguageModel(families, np.stack([fit_svm(rows, np.isin(languages, names)) for names in families.values()]))
    for names in families.values():
        for a, b in combinations(names, 2):
            both = np.isin(languages, [a, b])
            model.pair_weights[a, b] = fit_svm(rows[both], languages[both] == a)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), predicted from the whole ``text`` alone.

    The prediction is ``und`` with score 0 if the text is null, has no letter,
    or no model could be fitted.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        known = np.array([model is not None and text is not None and any(map(str.isalpha, text)) for text in texts], dtype=bool)
        languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for at in np.array_split(np.flatnonzero(known), max(1, known.sum() // 512)):
            if len(at):
                languages[at], scores[at] = model.predict(np.stack([features(texts.iloc[i]) for i in at]))
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.withColumn("_language", predict("text"))


def held_out() -> Column:
    """Whether a document takes no part in fitting: a fixed quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Predict the language of every document, with models fitted on those not held out.

    Adds the column ``_language`` with fields ``lang_pred`` and ``score``;
    columns of ``docs`` may have any other name. Rows with a null doc_id or lang
    are predicted but not learned from; repeated rows are predicted each; an
    empty table stays empty.
    """
    return predict_languages(docs, _fit_known(docs, fit_rows))


def _fit_known(docs: DataFrame, fit_rows: int) -> LanguageModel | None:
    return fit_languages(docs, ~held_out() & F.col("doc_id").isNotNull(), fit_rows)


@own_columns("_language")
def known_language_only(docs: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` without the documents whose language can't be told: null texts and texts without a letter.

    If there are no labels to learn from, all other texts are kept.
    """
    model = _fit_known(docs, fit_rows)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict_languages(docs, model).where(F.col("_language.lang_pred") != UNKNOWN).select(docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``."""
    found = identify(read_table(spark, root, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "_language.lang_pred", "_language.score")
