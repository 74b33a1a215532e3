"""Language identification that allows for texts in several languages.

A language is a distribution over character trigrams. A text is taken as a
mixture of languages: expectation-maximisation estimates each one's share of
the text's trigrams. Languages then leave the mixture, smallest share first,
while the likelihood loses less than the penalty for one more language, so a
text in one language ends with one. The prediction is the language with the
largest share. A text is in a known language unless clearly less than half of
its trigrams are more frequent in the languages found than by chance.

Defined results: a null text or one without a letter is ``und`` with score 0;
equal texts get equal results; rows without a language teach nothing; with no
labelled row at all every text is ``und``; an empty table gives an empty
result. Other columns of the input play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus

UNKNOWN = "und"

# Trigrams are hashed into this many cells; a model has one count per cell and language.
CELLS = 1 << 15
SMOOTHING = 0.5
ROUNDS = 12

_NO_LETTERS = re.compile(r"[\W\d_]+")


def trigram_cells(text: str) -> np.ndarray:
    """The cell of each character trigram of a text, letters only, words set apart by a space."""
    letters = f" {_NO_LETTERS.sub(' ', text.lower())} "
    c = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype=np.uint32)
    return (((c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA6B)) ^ (c[2:] * np.uint32(0xC2B2AE35)))
            >> np.uint32(17)).astype(np.int64)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, cell, count) over all rows of (lang, text); a task sends at most CELLS rows per language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in totals:
                    totals[lang] = np.zeros(CELLS, dtype=np.int64)
                totals[lang] += np.bincount(trigram_cells(text), minlength=CELLS)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": cells, "count": total[cells]})

    counted = labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, cell bigint, count bigint")
    return counted.groupBy("lang", "cell").agg(F.sum("count").alias("count"))


class LanguageModel:
    """Trigram probabilities of each language, with the mixture inference over them."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + SMOOTHING
        self.chances = smoothed / smoothed.sum(axis=1, keepdims=True)

    def infer(self, text: str) -> tuple[dict[str, float], bool]:
        """Share of each language that the text is found to be written in, and whether they explain the text."""
        cells, counts = np.unique(trigram_cells(text), return_counts=True)
        chances, total = self.chances[:, cells], counts.sum()
        chosen = list(range(len(self.languages)))
        mixture, likelihood = _fit_mixture(chances, counts)
        while len(chosen) > 1:
            fewer = np.delete(np.arange(len(chosen)), np.argmin(mixture))
            next_mixture, next_likelihood = _fit_mixture(chances[[chosen[i] for i in fewer]], counts)
            if likelihood - next_likelihood > np.log(total):
                break
            chosen, mixture, likelihood = [chosen[i] for i in fewer], next_mixture, next_likelihood
        explained = counts[mixture @ chances[chosen] > 1 / CELLS].sum()
        # the square root of a count is two standard deviations of a fair coin's heads
        is_known = explained >= total / 2 - np.sqrt(total)
        return {self.languages[i]: float(share) for i, share in zip(chosen, mixture)}, bool(is_known)

    def predict(self, text: str | None) -> tuple[str, float, dict[str, float], bool]:
        """The main language of a text, its share, all shares, and whether these languages explain the text."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, {}, False
        shares, is_known = self.infer(text)
        best = max(sorted(shares), key=shares.get)
        return best, min(1.0, shares[best]), shares, is_known


def _fit_mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages and the log-likelihood, by expectation-maximisation."""
    mixture = np.full(len(chances), 1 / len(chances))
    if len(chances) > 1:
        for _ in range(ROUNDS):
            mixture = mixture * (chances @ (counts / (mixture @ chances))) / counts.sum()
    return mixture, float(counts @ np.log(mixture @ chances))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Model of the languages of (lang, text); CELLS numbers per language reach the driver."""
    rows = count_trigrams(labelled).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[[languages.index(x) for x in rows["lang"]], rows["cell"].astype("int64")] = rows["count"]
    return LanguageModel(languages, counts)


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Column struct(lang_pred, score, shares, is_known) of each text, as ``LanguageModel.predict`` returns them."""
    shared = spark.sparkContext.broadcast((model.languages, model.chances))

    @F.pandas_udf("lang_pred string, score double, shares map<string, double>, is_known boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel.__new__(LanguageModel)
        known.languages, known.chances = shared.value
        for batch in batches:
            yield pd.DataFrame([known.predict(x) for x in batch], columns=["lang_pred", "score", "shares", "is_known"])

    return predict(text)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def is_held_out() -> Column:
    """Documents kept from training, a quarter of all, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out, and all its languages' shares."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"),
                       predict_language(F.col("text"), model, spark).alias("p")).select("doc_id", "held_out", "p.*")
