"""Removing passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks triggers from the text alone, and triggers cut documents into phrases
that overlap by one byte less than a match, so every match lies in one phrase. Repetitive
text has few distinct phrases: the dictionary. In corpus order, all but the first
occurrence of a dictionary phrase repeat as a whole. Only distinct phrases with a common
trigger can still share a match; for these, the prefixes of their suffixes are ordered by
hash and place. All other text is settled without looking at its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.hashing import mixed
from quayside.llm.staging import staged

_BASE = 0x5851F42D4C957F2D
_BYTES = mixed(np.arange(256), 11)
#: Phrases compared within a task before they are sent on.
_TOGETHER = 2_000_000


class RollingHash:
    """Hash of any substring of a text in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes) -> None:
        codes = _BYTES[np.frombuffer(text, np.uint8)]
        if len(codes) >= len(self._powers):
            size = 2 * len(codes) + 1
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(RollingHash, name, np.cumprod(factors))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self._powers[:len(codes)])])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        at = self._inverse[:len(self._sums)][starts]
        return mixed((self._sums[ends] - self._sums[starts]) * at, 3)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size, low = 1, values
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    return low if size == width else np.minimum(low[:len(values) - width + 1], low[width - size:])


def parse_phrases(text: bytes, match: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Phrases of a text: ``trigger, phrase`` hashes, ``start``, number of matches that start in each,
    and whether a match may occur twice within the phrase."""
    count = len(text) - match + 1
    if count < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    rolled = RollingHash(text)
    grams = rolled.of(slice(0, len(text) - trigger + 1), slice(trigger, None))
    reach = match - trigger + 1
    lowest = _lowest(grams, reach)
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    sizes = np.diff(np.append(starts, count))
    phrases = rolled.of(starts, starts + sizes + match - 1) ^ mixed(sizes, 5)
    place = np.arange(count)
    first = np.minimum.reduceat(np.where(grams[:count] == lowest, place, count + match), starts)
    last = np.maximum.reduceat(np.where(grams[reach - 1:] == lowest, place + reach - 1, -1), starts)
    return lowest[starts], phrases, starts, sizes, last > first


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      match: int = 100, trigger: int = 32) -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept_text`` (binary) of every row.

    A byte goes when a string of ``match`` bytes over it also starts earlier: in a document with a
    smaller id, or before in the same one. Strings are judged on the texts as given and never
    cross documents. Null texts are empty. Rows with the same id count as one document and
    must be equal; rows without id are left as they are.
    """
    key = docs.schema[id_col].dataType.simpleString()
    text = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def told(parts: list) -> pd.DataFrame:
            ids, *columns = (np.concatenate(x) for x in zip(*parts))
            rows = pd.DataFrame(dict(zip(("trigger", "phrase", "start", "size", "again"), columns)))
            rows["id"] = ids
            rows = rows.sort_values(["phrase", "id", "start"], ignore_index=True)
            same = np.append(False, rows["phrase"].to_numpy()[1:] == rows["phrase"].to_numpy()[:-1])
            # What repeats here is settled; a key of its own spreads it over the tasks.
            own = mixed(rows["start"].to_numpy(), 1) ^ mixed(rows["id"].to_numpy().astype(np.int64), 2)
            return pd.DataFrame({"id": rows["id"], "trigger": np.where(same, own, rows["trigger"]).view(np.int64),
                                 "phrase": rows["phrase"].to_numpy().view(np.int64), "start": rows["start"],
                                 "size": rows["size"], "again": rows["again"] & ~same, "repeats": same})

        parts, held = [], 0
        for batch in batches:
            for doc, raw in zip(batch["id"], batch["text"]):
                found = parse_phrases(raw, match, trigger)
                parts.append((np.full(len(found[0]), doc), *found))
                held += len(found[0])
            if held > _TOGETHER:
                yield told(parts)
                parts, held = [], 0
        if held:
            yield told(parts)

    phrases = text.where("id is not null").mapInPandas(
        parse, f"id {key}, trigger long, phrase long, start int, size int, again boolean, repeats boolean")
    common = Window.partitionBy("trigger")
    judged = phrases.select(
        "id", "start", "size", "again", "repeats",
        (F.min("phrase").over(common) != F.max("phrase").over(common)).alias("varied"),
        F.lag("phrase").over(common.orderBy("phrase", "id", "start")).eqNullSafe(F.col("phrase")).alias("later"))
    open_ = F.col("varied") | F.col("again")
    kinds = staged(judged.where(F.col("repeats") | F.col("later") | open_)
                   .select("id", "start", "size", (F.col("repeats") | F.col("later")).alias("settled")), "phrases")

    def with_text(ranges: DataFrame, how: str) -> DataFrame:
        return text.join(ranges.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("at")), "id", how)

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, raw, at in zip(batch["id"], batch["text"], batch["at"]):
                starts = np.concatenate([np.arange(x["start"], x["start"] + x["size"]) for x in at])
                yield pd.DataFrame({"id": doc, "start": starts,
                                    "suffix": RollingHash(raw).of(starts, starts + match).view(np.int64)})

    prefixes = (with_text(kinds.where("not settled"), "inner")
                .mapInPandas(suffixes, f"id {key}, start int, suffix long"))
    place = F.row_number().over(Window.partitionBy("suffix").orderBy("id", "start"))
    later = staged(prefixes.withColumn("place", place).where("place > 1").select("id", "start", F.lit(1).alias("size")),
                   "later-suffixes")
    repeats = kinds.where("settled").select("id", "start", "size").unionByName(later)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, raw, at in zip(batch["id"], batch["text"], batch["at"]):
                change = np.zeros(len(raw) + 1, np.int64)
                if at is not None:
                    np.add.at(change, [x["start"] for x in at], 1)
                    np.add.at(change, [x["start"] + x["size"] + match - 1 for x in at], -1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((doc, len(raw), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()),
                            np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return (with_text(repeats, "left").mapInPandas(
        cut, f"id {key}, n_bytes long, n_removed long, n_spans long, kept_text binary").withColumnRenamed("id", id_col))
