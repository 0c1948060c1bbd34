"""Language identification by known words, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. An unseen word is
judged by its longest character n-grams that are known, from four characters down to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.sampling import training_sample
from quayside.llm.staging import staged

_LETTERS = r"\p{L}+"
_WORD = regex.compile(_LETTERS)
_LONGEST = 4
_MEMORY = 500_000


@dataclass
class LanguageModel:
    """Log frequencies of words and of n-grams per language, relative to their mean."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        # Row 0 stands for words of which nothing is known.
        self._table = np.array([np.zeros(len(self.languages)), *self.words.values(), *self.grams.values()])
        self._word_row = {x: i for i, x in enumerate(self.words, 1)}
        self._gram_row = {x: i for i, x in enumerate(self.grams, 1 + len(self.words))}
        self._forget()

    def _forget(self) -> None:
        self._recall: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)))

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.languages, self.words, self.grams)

    def _evidence(self, word: str) -> list[int]:
        """Rows of the table that speak for a word: its own, or those of its longest known n-grams."""
        if known := self._word_row.get(word):
            return [known]
        word, row = f"^{word}$", self._gram_row.get
        for n in range(_LONGEST, 0, -1):
            if found := [x for i in range(len(word) - n + 1) if (x := row(word[i:i + n]))]:
                return found
        return [0]

    def _word_scores(self, words: list[str]) -> np.ndarray:
        """Mean of the evidence of each word."""
        rows = [self._evidence(x) for x in words]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        every = np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum())
        return np.add.reduceat(self._table[every], np.cumsum(sizes) - sizes) / sizes[:, None]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` with 0 for text without letters."""
        words = Counter(_WORD.findall((text or "").lower()))
        if not words or not self.languages:
            return "und", 0.0
        if new := [x for x in words if x not in self._recall]:
            if len(self._recall) + len(new) > _MEMORY:
                self._forget()
                new = list(words)
            before = len(self._recall)
            self._recall.update(zip(new, range(before, before + len(new))))
            while len(self._scores) < len(self._recall):
                self._scores = np.concatenate([self._scores, np.zeros((len(self._scores) + 1000, len(self.languages)))])
            self._scores[before:len(self._recall)] = self._word_scores(new)
        at = np.fromiter(map(self._recall.__getitem__, words), np.int64, len(words))
        # Neighbouring words depend on each other, so evidence grows with the root of their number.
        times = np.fromiter(words.values(), np.int64, len(words))
        total = times @ self._scores[at] / np.sqrt(times.sum())
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _relative_logs(counts: DataFrame, unit: str, most: int, smooth: float) -> tuple[list[str], dict]:
    """Log frequency in each language, less the mean, of the ``most`` commonest units of any language."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), unit))
    common = (counts.withColumn("place", place).groupBy(unit)
              .agg(F.sum("n").alias("all"), F.min("place").alias("place"),
                   F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
              .where((F.col("all") >= 3) & (F.col("place") <= most)))
    # What was never seen is equally rare in all languages, however little of a language was read.
    unseen = smooth / max(totals.values(), default=1)
    out = {}
    for row in common.collect():
        logs = np.log([row["by"].get(x, 0) / totals[x] + unseen for x in languages])
        out[row[unit]] = logs - logs.mean()
    return languages, out


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = 3000, most_words: int = 8000, most_grams: int = 16_000) -> LanguageModel:
    """Fit a model on about ``sample`` labelled rows of each language, whatever the size of the table.

    Rows without text or language are left out. The model keeps the commonest ``most_words``
    words and ``most_grams`` n-grams of each language, so that rare languages are known as
    well as common ones and the model can be sent to every worker.
    """
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    words = staged(training_sample(rows, sample, "text", "lang")
                   .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0))).alias("word"))
                   .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "language-words")
    # Letters are read from an array: finding each n-gram in the word itself takes ever longer in long words.
    letters = F.array(F.split(F.concat(F.lit("^"), "word", F.lit("$")), ""))

    def runs(n: int) -> Column:
        def at(x: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.greatest(F.size(x) - n, F.lit(0))),
                               lambda i: F.concat(*(F.get(x, i + k) for k in range(n))))
        return F.filter(F.transform(letters, at)[0], lambda gram: gram.isNotNull())

    grams = [words.select("lang", F.explode(runs(n)).alias("gram")) for n in range(1, _LONGEST + 1)]
    every = grams[0]
    for more in grams[1:]:
        every = every.unionByName(more)
    languages, known = _relative_logs(words, "word", most_words, 0.5)
    counts = staged(every.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")), "language-grams")
    return LanguageModel(languages, known, _relative_logs(counts, "gram", most_grams, 0.5)[1])


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` of every row, from its whole text alone.

    Null text and text without letters give ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sent.value.predict(x) for x in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    key = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(predict, f"id {key}, lang_pred string, score double").withColumnRenamed("id", id_col))
