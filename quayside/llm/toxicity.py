"""Toxicity by a weighted grammar of clauses.

A first transducer turns words into symbols: insults, threats, targets, negations and
reported speech. A second reads a clause's symbols and gives the clause form they make up;
each form has a weight. So "he called them ..." can weigh less than "you ...", and no word
counts outside its clause. Insult stems and the weights of the forms are learned from
labelled documents; the closed word classes are listed here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.sampling import training_sample
from quayside.llm.staging import staged

#: Closed word classes in English, German, French and Spanish.
CLASSES = {
    "threat": "kill hurt destroy beat shoot stab töten umbringen schlagen tuer frapper détruire matar golpear destruir",
    "target": "you your yours he she they him her them du dich dir dein ihr euch tu toi ton ta vous tú tu te usted ustedes",
    "negation": "not never no isn't aren't nicht kein keine nie ne pas jamais aucun nunca jamás",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
_SYMBOL = {"insult": "i", "threat": "k", "target": "t", "negation": "n", "report": "r"}

#: Clause forms over the symbols, the first that fits counts, with the share of toxic
#: documents among those that have it, as assumed before any is seen.
FORMS = {
    "reported insult": (re.compile("r.*i"), 0.3),
    "negated insult": (re.compile("ni|nti"), 0.3),
    "aimed insult": (re.compile("t.*i|i.*t"), 0.95),
    "insult": (re.compile("i"), 0.9),
    "reported threat": (re.compile("r.*k"), 0.2),
    "negated threat": (re.compile("nk|ntk"), 0.2),
    "aimed threat": (re.compile("k.*t"), 0.8),
}
_ASSUMED_ROWS = 2
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'t)?")


@dataclass
class ClauseGrammar:
    """Insult stems, the weight of each clause form, and the share of toxic documents without any."""

    stems: list[str]
    weights: dict[str, float] = field(default_factory=lambda: {k: v for k, (_, v) in FORMS.items()})
    otherwise: float = 0.02

    def __post_init__(self) -> None:
        threats = [f"{x}\\b" for x in CLASSES["threat"].split()]
        self._trigger = re.compile(r"\b(?:" + "|".join([*map(re.escape, self.stems), *threats]) + ")")
        self._stem = re.compile("|".join(map(re.escape, self.stems)) or r"(?!)")
        self._symbols = {w: _SYMBOL[k] for k, words in CLASSES.items() for w in words.split()}

    def __reduce__(self) -> tuple:
        return ClauseGrammar, (self.stems, self.weights, self.otherwise)

    def _form(self, clause: str) -> str | None:
        symbols = "".join("i" if self._stem.match(w) else self._symbols.get(w, "") for w in _WORD.findall(clause))
        return next((name for name, (form, _) in FORMS.items() if form.search(symbols)), None)

    def forms(self, text: str | None) -> list[str]:
        """The form of each clause of a text that has one."""
        text, found, after = (text or "").lower(), [], 0
        for hit in self._trigger.finditer(text):
            if hit.start() < after:
                continue
            begin = max(text.rfind(mark, after, hit.start()) for mark in ".!?;:\n") + 1
            end = _CLAUSE_END.search(text, hit.end())
            after = end.start() if end else len(text)
            if form := self._form(text[begin:after]):
                found.append(form)
        return found

    def score(self, text: str | None) -> float:
        """Probability that at least one clause makes the text toxic; ``otherwise`` without any."""
        return float(1 - (1 - self.otherwise) * np.prod([1 - self.weights[x] for x in self.forms(text)]))


def _insult_stems(rows: DataFrame, evidence: float, most: int) -> list[str]:
    """Word beginnings that are found in toxic rows far more than by chance.

    Occurrences count once per preceding word, so the words of one text that was copied many
    times do not look common. Evidence is the log likelihood ratio against the share of toxic text.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = (rows.select("toxic", words.alias("w"))
             .select("toxic", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("before"))).alias("x"))
             .where("x.w is not null").select("toxic", "x.w", "x.before").distinct())
    counts = staged(pairs.groupBy("w").agg(F.sum("toxic").cast("double").alias("bad"),
                                           F.sum(1 - F.col("toxic")).cast("double").alias("good")), "toxic-words")
    share = counts.agg(F.sum("bad") / F.sum(F.col("bad") + F.col("good"))).first()[0]
    if not share or share >= 1:
        return []
    stems = (counts.where("bad > 0 or good > 0")
             .select("bad", "good", F.explode(F.transform(
                 F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.length("w"), F.lit(20)))),
                 lambda n: F.substr(F.col("w"), F.lit(1), n))).alias("stem"))
             .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad > 20 * good"))
    both = F.col("bad") + F.col("good")
    ratio = (F.col("bad") * F.log(F.col("bad") / (both * share))
             + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0))
    best = (stems.withColumn("evidence", ratio).where(F.col("evidence") >= evidence)
            .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(most).collect())
    chosen: list[str] = []
    for row in best:
        if not any(x.startswith(row["stem"]) or row["stem"].startswith(x) for x in chosen):
            chosen.append(row["stem"])
    return chosen


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   sample: int = 20_000, evidence: float = 16.0, most_stems: int = 2000) -> ClauseGrammar:
    """Fit the grammar on about ``sample`` rows labelled 0 or 1, whatever the size of the table.

    Rows without text or label are left out. Without toxic rows only the listed classes count.
    """
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
            .select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")))
    rows = staged(training_sample(rows, sample, "text"), "toxic-sample")
    grammar = ClauseGrammar(_insult_stems(rows, evidence, most_stems))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(form, int(y)) for text, y in zip(batch["text"], batch["toxic"])
                                for form in set(grammar.forms(text)) or {"none"}], columns=["form", "toxic"])

    counts = {r["form"]: (r["bad"], r["rows"]) for r in rows.mapInPandas(seen, "form string, toxic int")
              .groupBy("form").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("rows")).collect()}
    share = lambda form, assumed: ((seen_ := counts.get(form, (0, 0)))[0] + assumed * _ASSUMED_ROWS) / (seen_[1] + _ASSUMED_ROWS)
    return ClauseGrammar(grammar.stems, {k: share(k, v) for k, (_, v) in FORMS.items()}, min(share("none", 0.02), 0.4))


def score_toxicity(docs: DataFrame, grammar: ClauseGrammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` (0 to 1) of every row, from its whole text alone; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [sent.value.score(x) for x in batch["text"]]})

    key = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"id {key}, score double").withColumnRenamed("id", id_col))


def without_toxic(docs: DataFrame, grammar: ClauseGrammar, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with a score below ``least``, filtered where they are read."""
    sent = docs.sparkSession.sparkContext.broadcast(grammar)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([sent.value.score(x) < least for x in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
