"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of word shingles. Every shingle throws darts, placed by its
hash, into the region that its weight spans; a dart has a rank and one of the signature's
coordinates, and each coordinate keeps the shingle of its earliest dart. Two documents agree
on a coordinate with a probability of their weighted Jaccard similarity. Only darts of low
rank are looked at, so the work grows with the length of the text plus that of the
signature, not with their product.

Documents that agree on a whole band of coordinates form a group and are compared exactly,
first with the leaders of their groups. Where a group still falls apart, each document
outside its largest part is compared with all others: pair by pair in small groups, in
blocks spread over the tasks in large ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.components import components
from quayside.llm.hashing import mixed
from quayside.llm.staging import staged

_WORD = re.compile(r"\w+")
_UNIT = 2.0 ** -64
#: Distinct texts in a group up to which all its parts are compared with each other.
_SMALL_GROUP = 50
#: Texts on each side of a block of comparisons, and shingles looked at together there.
_BLOCK, _COLUMNS = 400, 4096
#: Ids of documents in groups up to which they are sent to every executor (about 100 MB).
_SENT = 3_000_000
#: Shingles whose darts are thrown together.
_TOGETHER = 100_000


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(text: str | None, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the runs of ``words`` lower-cased words.

    A text with fewer words is one shingle, one without any has none.
    """
    return _runs(_words(text), words)


def _runs(found: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    run = min(words, len(found))
    joined = np.zeros(len(found) - run + 1, np.uint64)
    for i in range(run):
        joined = mixed(joined ^ hashes[i:len(hashes) - run + 1 + i], i)
    return np.unique(joined, return_counts=True)


def _units(text: str | None, words: int, weighted: bool) -> np.ndarray:
    """Distinct hashes whose overlap is that of the shingles; a weight of n makes n of them."""
    elements, counts = shingles(text, words)
    if not weighted:
        return elements
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(elements, counts) ^ np.where(nth > 0, mixed(nth, 7), np.uint64(0))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes.astype(np.float64) + 0.5) * _UNIT


def dart_signatures(texts: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Per text, given as elements and weights, and coordinate: the element whose dart came earliest.

    The region of an element is cut into layers [0, 1), [1, 2), [2, 4), ...; each has a
    Poisson process of its own, in which a dart's place within the layer decides whether the
    element's weight reaches it. So darts do not depend on the rest of the document.
    """
    signatures = np.zeros((len(texts), size), np.uint64)
    open_ = np.arange(len(texts))
    latest = size * (np.log(size) + 2) / np.array([w.sum() for _, w in texts])
    while len(open_):
        element = np.concatenate([texts[i][0] for i in open_])
        weight = np.concatenate([texts[i][1] for i in open_])
        row = np.repeat(np.arange(len(open_)), [len(texts[i][0]) for i in open_])
        ranks, spots, owners = [], [], []
        low, width, layer = 0.0, 1.0, 0
        while len(element):
            owner, reach, at, seeds = element, weight, row, mixed(element, layer)
            time, until, throw = np.zeros(len(owner)), latest[open_][row], 0
            while len(owner):
                dart = mixed(seeds, 1000 + throw)
                time = time - np.log(_uniform(dart)) / width
                on = np.flatnonzero(time < until)
                owner, seeds, time, until, reach, at, dart = (
                    x[on] for x in (owner, seeds, time, until, reach, at, dart))
                inside = np.flatnonzero(low + width * _uniform(mixed(dart, 1)) < reach)
                ranks.append(time[inside])
                spots.append(at[inside] * size + (mixed(dart[inside], 2) % np.uint64(size)).astype(np.int64))
                owners.append(owner[inside])
                throw += 1
            low, width, layer = low + width, max(low + width, 1.0), layer + 1
            more = weight > low
            element, weight, row = element[more], weight[more], row[more]
        rank, spot, owner = np.concatenate(ranks), np.concatenate(spots), np.concatenate(owners)
        earliest = np.full(len(open_) * size, np.inf)
        np.minimum.at(earliest, spot, rank)
        won = rank == earliest[spot]
        found = np.zeros(len(earliest), np.uint64)
        found[spot[won]] = owner[won]
        signatures[open_] = found.reshape(-1, size)
        # A text with a coordinate that no dart has hit yet throws again, for longer.
        open_ = open_[np.isinf(earliest).reshape(-1, size).any(axis=1)]
        latest[open_] *= 2
    return signatures


def band_keys(texts: list[list[str]], bands: int, rows: int, words: int, weighted: bool) -> list[np.ndarray | None]:
    """For each text, given as its words, one key per band of its signature; None without words."""
    out: list[np.ndarray | None] = [None] * len(texts)
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sign() -> None:
        signatures = dart_signatures(list(held.values()), bands * rows).reshape(len(held), bands, rows)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(held), 1))
        for i in range(rows):
            keys = mixed(keys ^ signatures[:, :, i], i)
        for text, key in zip(held, keys.view(np.int64)):
            out[text] = key
        held.clear()

    size = 0
    for i, found in enumerate(texts):
        if found:
            elements, counts = _runs(found, words)
            held[i] = elements, counts.astype(np.float64) if weighted else np.ones(len(counts))
            size += len(elements) + bands * rows
        if size > _TOGETHER:
            sign()
            size = 0
    if held:
        sign()
    return out


def similarity(one: str | None, other: str | None, words: int = 5, weighted: bool = False) -> float:
    """Jaccard similarity of two texts' shingles, by their counts if ``weighted``."""
    return _overlap(_units(one, words, weighted), _units(other, words, weighted))


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def similarities(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of each set of ``ones`` (rows) with each of ``others`` (columns)."""
    shared = np.intersect1d(np.concatenate(ones), np.concatenate(others))
    common = np.zeros((len(ones), len(others)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        known = np.isin(values, shared)
        column = np.searchsorted(shared, values[known])
        order = np.argsort(column, kind="stable")
        return row[known][order], column[order]

    (i, a), (j, b) = places(ones), places(others)
    for low in range(0, len(shared), _COLUMNS):
        has = []
        for row, column, count in ((i, a, len(ones)), (j, b, len(others))):
            part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
            has.append(np.zeros((count, _COLUMNS), np.float32))
            has[-1][row[part], column[part] - low] = 1
        common += has[0] @ has[1].T
    sizes = np.add.outer([len(x) for x in ones], [len(x) for x in others])
    return common / np.maximum(sizes - common.astype(np.float64), 1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                    words: int = 5, bands: int = 24, rows: int = 6, weighted: bool = False) -> DataFrame:
    """``id_col, class_id`` of every row: documents linked by near copies share a class.

    Two texts are linked when the similarity of their shingles is at least ``least``; the class
    is named by its smallest id. With the given bands, texts at 0.8 share one with a probability
    of 0.999. Texts with the same words are one class whatever their number. Texts
    without words, nulls too, are classes of their own, as are rows without id. Rows that
    share an id are taken for one document, so different texts under one id join their classes.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low:low + 500]
                found = [_words(x) for x in part["text"]]
                yield pd.DataFrame({"id": part["id"],
                                    "words": [hashlib.md5(" ".join(x).encode()).digest() for x in found],
                                    "bands": band_keys(found, bands, rows, words, weighted)})

    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = staged(text.mapInPandas(sign, f"id {key}, words binary, bands array<long>"), "signatures")
    # One document stands for all with the same words, so copies never meet in a band.
    copies = staged(signed.where("bands is not null and id is not null").groupBy("words")
                    .agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "distinct-words")
    banded = copies.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "key"))
    # One leader of a group follows one of four orders, so that members meet a few, not one per
    # band. The other agrees with the most documents: it is closest to what they were copied from.
    sizes = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = staged(banded.join(sizes, ["band", "key"]), "bands")
    central = sized.groupBy("id").agg(F.sum("n").alias("central"))
    sized = sized.join(central, "id")
    groups = sized.groupBy("band", "key").agg(
        F.min_by("id", F.xxhash64("id", F.col("band") % 4)).alias("varied"),
        F.max_by("id", F.struct("central", "id")).alias("central"))
    shared = staged(sized.drop("central").join(groups, ["band", "key"]), "groups")
    met = staged(shared.select("id").distinct(), "group-members")
    # Texts are filtered where they are read, unless too many are wanted.
    near = text.join(F.broadcast(met) if met.count() <= _SENT else met, "id", "left_semi")
    if not signed.join(met, "id", "left_semi").groupBy("id").count().where("count > 1").isEmpty():
        near = near.dropDuplicates(["id"])
    near = staged(near, "near-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = dict(zip(batch["a"], batch["one"])) | dict(zip(batch["b"], batch["other"]))
                units = {x: _units(text, words, weighted) for x, text in texts.items()}
                yield batch.loc[[_overlap(units[x], units[y]) >= least for x, y in zip(batch["a"], batch["b"])], ["a", "b"]]

        one, other = near.toDF("a", "one"), near.toDF("b", "other")
        return staged(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
                      .mapInPandas(compare, f"a {key}, b {key}"), "links")

    first = (shared.select("id", F.explode(F.array("varied", "central")).alias("leader")).where("id != leader")
             .select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
    links = linked(first)
    # Groups that their leaders did not join: each document outside the largest part meets all others.
    part = components(links).withColumnsRenamed({"node": "id", "component": "part"})
    parted = shared.join(part, "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = parted.groupBy("band", "key", "part").agg(F.count(F.lit(1)).alias("members"))
    largest = (parts.groupBy("band", "key").agg(F.max_by("part", F.struct("members", "part")).alias("main"),
                                                F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    groups_left = staged(parted.join(largest, ["band", "key"]), "open-groups")
    open_ = groups_left.where(F.col("n") <= _SMALL_GROUP)
    strays = open_.where("part != main").select("band", "key", F.col("id").alias("a"), F.col("part").alias("_part"))
    rest = (strays.join(open_.select("band", "key", F.col("id").alias("b"), "part"), ["band", "key"])
            .where("part != _part").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    compared = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = linked(rest.join(compared, ["a", "b"], "left_anti"))

    def compare_blocks(strays: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if strays.empty or members.empty:
            return pd.DataFrame({"a": [], "b": []})
        alike = similarities(*([_units(x, words, weighted) for x in side["text"]] for side in (strays, members))) >= least
        i, j = np.nonzero(alike & (strays["part"].to_numpy()[:, None] != members["part"].to_numpy()))
        found = pd.DataFrame({"a": strays["id"].to_numpy()[i], "b": members["id"].to_numpy()[j],
                              "part": members["part"].to_numpy()[j]})
        # One link to a part joins all of it.
        return found.drop_duplicates(["a", "part"])[["a", "b"]]

    # Large groups of one family differ little from band to band, so they are compared as one.
    wide = staged(groups_left.where(F.col("n") > _SMALL_GROUP).select("main", "id", "part").distinct(), "large-groups")
    stray = F.col("part") != F.col("main")
    blocks = wide.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("all"),
                                      F.ceil(F.count_if(stray) / _BLOCK).alias("strays"))
    texts = wide.join(blocks, "main").join(near, "id")

    def spread(rows_: DataFrame, own: str, other: str) -> DataFrame:
        return rows_.select("main", "id", "part", "text", F.pmod(F.xxhash64("id"), own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).toDF(
            "main", "id", "part", "text", f"{own}_block", f"{other}_block")

    keys = ["main", "strays_block", "all_block"]
    far = staged(spread(texts.where(stray), "strays", "all").groupBy(*keys)
                 .cogroup(spread(texts, "all", "strays").groupBy(*keys))
                 .applyInPandas(compare_blocks, f"a {key}, b {key}"), "links")
    classes = components(links.unionByName(more).unionByName(far)).withColumnsRenamed({"node": "first", "component": "class"})
    named = copies.select("words", "first").join(classes, "first", "left").select(
        "words", F.coalesce("class", "first").alias("class"))
    return (signed.join(named, "words", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("bands").isNotNull() & F.col("id").isNotNull(), F.col("class"))
                    .otherwise(F.col("id")).alias("class_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each class."""
    gone = near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id")).select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
