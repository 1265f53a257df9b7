"""Language identification in two steps: the family, then the language within it.

Texts become hashed counts of their character trigrams.  Linear support vector
machines tell each two families apart, and within a family each two languages;
so close languages are separated by what differs between them alone.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.tables import sampled_texts, table, whole_rows

UNDETERMINED = "und"
FAMILIES = {  # ISO 639-1 codes; a language that isn't listed is a family of its own
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he"),
}
_LETTER = re.compile(r"[^\W\d_]")  # and a few numbers, such as fractions


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def features(text: str, size: int) -> np.ndarray:
    """Unit vector of square-rooted trigram counts of the whole text, hashed to ``size`` places."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    grams = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    counts = np.sqrt(np.bincount((grams >> np.uint32(8)) % np.uint32(size), minlength=size))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, c: float = 10.0, epochs: int = 30) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by dual coordinate descent; y is -1 or 1.

    Classes weigh the same however many rows they have.
    """
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    diagonal = np.where(y > 0, (y > 0).mean(), (y < 0).mean()) / c
    norms = np.einsum("ij,ij->i", x, x) + diagonal
    random = np.random.default_rng(7)
    for _ in range(epochs):
        for i in random.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + diagonal[i] * alpha[i]
            new = max(alpha[i] - gradient / norms[i], 0.0)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


class OneVersusOne:
    """A linear SVM for each two classes; the class that wins most duels is predicted."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        rows = [np.isin(labels, [self.classes[a], self.classes[b]]) for a, b in self.pairs]
        self.weights = np.array(
            [linear_svm(x[own], np.where(labels[own] == self.classes[a], 1.0, -1.0)) for own, (a, b) in zip(rows, self.pairs)]
        ).reshape(len(self.pairs), x.shape[1])

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class, and how surely it won its closest duel (from 0 to 1)."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ x
        wins, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for margin, (a, b) in zip(margins, self.pairs):
            wins[a if margin > 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(range(len(wins)), key=lambda k: (wins[k], least[k]))
        return self.classes[best], float(1 / (1 + np.exp(-2 * least[best])))


class LanguageModel:
    """Predicts a family, then a language within it."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([family_of(lang) for lang in langs], dtype=object)
        self.size = x.shape[1]
        self.families = OneVersusOne(x, families)
        self.languages = {f: OneVersusOne(x[families == f], langs[families == f]) for f in self.families.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        x = features(text, self.size)
        family, sure = self.families.predict(x)
        lang, surer = self.languages[family].predict(x)
        return lang, sure * surer


def train(labelled: DataFrame, size: int = 4096, sample: int = 500) -> LanguageModel | None:
    """Fits the model to (text, lang) rows; None if there are none with a letter.

    Training takes up to ``sample`` different texts of each language, chosen by a
    hash; the vectors of that sample, not texts, come to one machine.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = sampled_texts(labelled, "lang", "text", sample)

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text, size).tobytes())

    rows = chosen.select("lang", vector("text").alias("x")).toPandas().sort_values(["lang", "x"])
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), size)
    return LanguageModel(x, rows["lang"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> Column:
    """Struct column (lang_pred, score) for the texts of ``docs``.

    The language is ``und`` with score 0 for texts that are null or have no
    letter, and for all texts if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(text) if shared.value else (UNDETERMINED, 0.0) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is set aside for testing: a quarter of all, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()).select("text", "lang"))
    return docs.select("doc_id", held_out().alias("held_out"), identify(docs, model).alias("found")).select("doc_id", "held_out", "found.*")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) without rows whose text has no language.

    Languages are learned from the table's own labels.  Rows with a null text go, rows
    with a null id or label are judged like any other, and so is each repeated row.
    """
    model = train(docs.where(~held_out()).select("text", "lang"))
    if model is None:  # without labels nothing is learned, and nothing rejected
        return docs
    return whole_rows(docs, found=identify(docs, model)).where(F.col("found.lang_pred") != UNDETERMINED).select("row.*")
