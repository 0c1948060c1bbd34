"""Ranked search for the documents that share the rarest words with a query.

Documents are indexed in segments. In a segment every term has a posting list, cut into blocks
of similar documents, and each block a summary: the highest impact that any of its documents
has for each term. A query visits the lists of its weightiest terms and skips a block only if
its summary proves that no document in it can reach the best ones found. So results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.hashing import mixed
from quayside.llm.staging import staged

#: Bytes of query text that are answered together; their terms are sent to every executor.
_SENT = 32_000_000
#: Documents per block on average, and numbers in the sketch by which they are compared.
_BLOCK, _SKETCH = 32, 16
#: Blocks opened one after the other, best first, before the rest of a list is opened at once.
_STEPS = (2, 8)
#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with A to Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and which range each is from."""
    sizes = ends - begins
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes), owner


class Segment:
    """Blocked posting lists of some documents.

    ``docs, terms, impacts`` name each document's terms, ordered by document. Documents are
    numbered in the order in which equal scores rank.
    """

    def __init__(self, count: int, vocabulary: int, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        self.count, self.vocabulary, self.terms, self.impacts = count, vocabulary, terms, impacts
        self.begins = np.searchsorted(docs, np.arange(count + 1))
        order = np.argsort(terms, kind="stable")
        self.listed, self.lists = docs[order], np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.peaks = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.peaks, terms, impacts)
        signs = mixed(np.arange(vocabulary), 5)[:, None] >> np.arange(_SKETCH, dtype=np.uint64) & np.uint64(1)
        sketch = np.stack([np.bincount(docs, impacts * (2.0 * sign - 1)[terms], count) for sign in signs.T], axis=1)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents of a posting list by block, where blocks begin, and the summaries' keys and values.

        The list is clustered around every 32nd of its documents when a query first visits it.
        """
        if term not in self._blocks:
            docs = self.listed[self.lists[term]:self.lists[term + 1]]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[docs[::_BLOCK]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, (_, begins, block) = docs[order], np.unique(nearest[order], return_index=True, return_inverse=True)
            at, owner = _ranges(self.begins[docs], self.begins[docs + 1])
            keys = block[owner] * self.vocabulary + self.terms[at]
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            highest = np.maximum.reduceat(self.impacts[at][order], first)
            self._blocks[term] = docs, np.append(begins, len(docs)), keys, highest
        return self._blocks[term]

    def _bounds(self, term: int, query: np.ndarray) -> np.ndarray:
        """For each block of a list, the score that its summary allows."""
        _, begins, keys, highest = self.blocks(term)
        wanted = np.arange(len(begins) - 1)[:, None] * self.vocabulary + query
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, highest[at], 0).sum(axis=1)

    def best(self, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents with the highest scores above 0, and the scores, best first."""
        query = query[np.argsort(-self.peaks[query], kind="stable")]
        asked = np.zeros(self.vocabulary, bool)
        asked[query] = True
        # What documents can still reach that are in none of the lists visited so far.
        left = np.cumsum(self.peaks[query][::-1])[::-1]
        unseen = np.ones(self.count, bool)
        docs, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        for term, most in zip(query, left):
            if most < least:
                break
            listed, begins, _, _ = self.blocks(term)
            bounds = self._bounds(term, query)
            order = np.argsort(-bounds, kind="stable")
            for some in np.split(order, np.cumsum(_STEPS)):
                some = some[bounds[some] >= least]
                new = listed[_ranges(begins[some], begins[some + 1])[0]]
                new = new[unseen[new]]
                if not len(new):
                    continue
                unseen[new] = False
                at, owner = _ranges(self.begins[new], self.begins[new + 1])
                on = asked[self.terms[at]]
                exact = np.zeros(len(new), np.int64)
                np.add.at(exact, owner[on], self.impacts[at[on]])
                docs, scores = np.append(docs, new), np.append(scores, exact)
                kept = np.lexsort((docs, -scores))[:top]
                docs, scores = docs[kept], scores[kept]
                if len(docs) == top:
                    least = max(int(scores[-1]), 1)
        return docs[scores > 0], scores[scores > 0]


def _answer(docs: DataFrame, queries: dict[object, set[bytes]], key: str, named: str, top: int) -> DataFrame:
    """Best documents of each segment for ``queries``, given as their terms."""
    number = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    asked = [(item, np.array(sorted(map(number.__getitem__, terms)), np.int64)) for item, terms in queries.items()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                known = np.fromiter(map(number.get, terms, repeat(-1)), np.int64, len(terms))
                sizes.append(len(terms))
                found.append(np.unique(known[known >= 0], return_counts=True))
            offsets = pa.array(np.append(0, np.cumsum([len(x) for x, _ in found])), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "size", "terms", "times"])

    counted = staged(docs.mapInArrow(count, f"id {key}, size long, terms array<int>, times array<int>"), "term-counts")
    documents, words = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    # One row per term of the queries, whatever the number of documents.
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("id")))
            size, lists = batch.column("size").to_pylist(), batch.column("terms")
            terms = lists.flatten().to_numpy().astype(np.int64)
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            length = np.array([10 + 90 * n * documents // max(words, 1) for n in size], np.int64)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[rows]))
            segment = Segment(len(batch), len(number), rows, terms, impacts)
            found = [segment.best(query, top) for _, query in asked]
            at = np.concatenate([x for x, _ in found]).astype(np.int64)
            items = [item for (item, _), (x, _) in zip(asked, found) for _ in x]
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string() if named == "string" else pa.int64()), batch.column("id").take(pa.array(at)),
                 pa.array(np.concatenate([x for _, x in found]), pa.int64())], ["item", "id", "score"])

    return staged(counted.mapInArrow(search, f"item {named}, id {key}, score long"), "segment-answers")


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", top: int = 10) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``top`` documents for each item, best first.

    A document scores for each distinct term that it shares with the item: more for terms that
    few documents hold and for terms that it repeats, less the longer it is. Equal scores rank
    by id. Documents that share no term with an item are never ranked for it, so items and
    documents without terms, nulls too, do not appear. Rows under one item id are one item;
    every row of ``docs`` is a document of its own, with repeated or null ids too.
    """
    key, item_key = (rows.schema[name].dataType.simpleString() for rows, name in ((docs, id_col), (items, item_col)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    named = "string" if item_key == "string" else "long"
    asked = items.select(F.col(item_col).cast(named).alias("item"), F.col(item_text_col).cast("string").alias("text")).where(
        "item is not null and text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // _SENT + 1
    found = []
    for portion in range(portions):
        queries: dict[object, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(portions)) == portion).collect():
            queries.setdefault(item, set()).update(terms_of(text))
        if queries:
            found.append(_answer(texts, queries, key, named, top))
    if not found:
        found = [items.sparkSession.createDataFrame([], f"item {named}, id {key}, score long")]
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= top)
            .select(F.col("item").cast(item_key).alias(item_col), "rank", F.col("id").alias(id_col), "score"))
