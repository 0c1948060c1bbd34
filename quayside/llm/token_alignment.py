"""Aligning the tokens of two tokenizers over the same text.

Each tokenizer cuts a text's bytes in its own places. A dictionary per tokenizer leads from
the byte where a token ends to the token; the ends found in both, in order, cut the two lists
of ids into groups that cover the same bytes. The last tokens of a group end together and are
linked. How often a link occurs in the whole corpus tells which tokens stand for each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import staged
from quayside.llm.tokens import tokenizer_file

#: Characters of text that a worker encodes together.
_TOGETHER = 400_000
#: Words that a worker remembers (about 120 MB), and letters up to which it does.
_REMEMBERED, _LONGEST = 250_000, 40
#: Distinct links up to which their counts are sent to every executor (about 50 MB).
_SENT = 1_000_000
#: Neither tokenizer joins a space to what stands before it.
_BEFORE_WORD = re.compile(r"(?<=\S) (?!\Z)")


#: Numbers of tokens, groups as ``a1,a2|b1;a3|b2,b3``, and links as ``a << 32 | b``.
_Aligned = tuple[int, int, str, Iterable[int]]


class _Vocabulary:
    """The bytes of every id of a tokenizer."""

    def __init__(self, entries: list[bytes]) -> None:
        self.entries = entries
        self.sizes = list(map(len, entries))

    def ends(self, ids: list[int]) -> dict[int, int]:
        """How many tokens there are up to each byte at which one ends."""
        return dict(zip(accumulate(map(self.sizes.__getitem__, ids)), range(1, len(ids) + 1)))

    def spells(self, ids: list[int], raw: bytes) -> bool:
        return b"".join(map(self.entries.__getitem__, ids)) == raw


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    return {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}


class TokenAligner:
    """Groups and links of a byte-level tokenizer and a piece tokenizer, given by their files."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(byte_level)
        self._first.encode_special_tokens = True
        letters = _byte_letters()
        words = {i: w for w, i in self._first.get_vocab().items()}
        self.first = _Vocabulary([bytes(letters[c] for c in words.get(i, "")) for i in range(max(words) + 1)])
        self._second = SentencePieceProcessor(model_file=pieces)
        self.second = _Vocabulary([
            bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._second.id_to_piece, range(self._second.get_piece_size())))])

        # With such entries a token could reach from one word into the next.
        whole = any("▁" in self._second.id_to_piece(i).lstrip("▁") for i in range(self._second.get_piece_size()))
        self._split = (lambda text: [text]) if whole else _BEFORE_WORD.split
        self._known: dict[str, _Aligned | None] = {}

    def align(self, texts: list[str | None]) -> Iterator[_Aligned]:
        """What the tokenizers make of each text.

        Both end a token before every word, so each word is aligned by itself, and once only.
        """
        words = [self._split(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self._known))
        found = dict(zip(new, self._aligned(new)))
        for parts in words:
            of_parts = [found[x] if x in found else self._known[x] for x in parts]
            if not parts or None in of_parts:
                yield 0, 0, "", ()
            else:
                n_a, n_b, groups, links = zip(*of_parts)
                yield sum(n_a), sum(n_b), ";".join(groups), chain.from_iterable(links)
        # The usual words come early; later ones are mostly rare.
        if len(self._known) < _REMEMBERED:
            self._known.update((x, y) for x, y in found.items() if len(x) <= _LONGEST)

    def _aligned(self, texts: list[str]) -> Iterator[_Aligned | None]:
        """Each text after a space; None if one of the tokenizers cannot spell it."""
        ones = self._first.encode_batch_fast([f" {x}" for x in texts], add_special_tokens=False)
        for text, one, b in zip(texts, ones, self._second.encode(texts, num_threads=1)):
            a, raw = one.ids, f" {text}".encode()
            yield self._groups(a, b) if self.first.spells(a, raw) and self.second.spells(b, raw) else None

    def _groups(self, a: list[int], b: list[int]) -> _Aligned:
        ends_a, ends_b = self.first.ends(a), self.second.ends(b)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end], ends_b[end]
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            links.append(a[k - 1] << 32 | b[m - 1])
            i, j = k, m
        return len(a), len(b), ";".join(groups), tuple(links)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> TokenAligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenAligner(byte_level, pieces)


def _portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that have about ``_TOGETHER`` characters, or are one long text."""
    low = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _TOGETHER:
            yield low, i + 1
            low, size = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id_col, n_a, n_b, n_groups, groups, links`` of every row of ``docs``.

    The byte-level tokenizer (a) reads a space and the text, the piece tokenizer (b) the text,
    before which it puts a space itself. ``groups`` writes the ids of each group, those of a
    before ``|`` and those of b behind it; ``links`` holds the distinct pairs ``a << 32 | b``
    of tokens that end together, each with how often it occurs. Texts that are null or empty,
    or that one of the tokenizers cannot spell byte for byte, have no tokens. Names of special
    tokens are plain text. ``row`` tells repeated ids apart.
    """
    paths = byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model")
    link = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(*paths), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in _portions(texts):
                n_a, n_b, groups, links = zip(*aligner.align(texts[low:high]))
                links = [np.fromiter(x, np.int64) for x in links]
                pairs, times = zip(*(np.unique(x, return_counts=True) for x in links))
                offsets = np.append(0, np.cumsum([len(x) for x in pairs])).astype(np.int32)
                held = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))],
                                                  fields=list(link.value_type))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + high - low), pa.int64()), batch.column("id").slice(low, high - low),
                     pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array([len(x) for x in links], pa.int64()),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, held)],
                    ["row", id_col, "n_a", "n_b", "n_groups", "groups", "links"])
                row += high - low

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        align, f"row long, `{id_col}` {key}, n_a long, n_b long, n_groups long, groups string, "
               "links array<struct<pair: long, times: long>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, count, best`` of every distinct link of the corpus.

    ``best`` tells whether no other token of a is linked to the pair's token of b more often.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link.pair")
              .agg(F.sum("link.times").alias("count")))
    token = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    return counts.join(highest, token == F.col("token")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum``: its links, those that are the best of
    their token of b, and the sum of their counts in the corpus.

    ``aligned`` should be stored: it is read for the counts and again for the sums.
    """
    counts = staged(count_links(aligned), "link-counts")
    if counts.count() <= _SENT:
        counts = F.broadcast(counts)
    times = F.col("link.times")
    sums = (aligned.select("row", F.explode("links").alias("link"))
            .join(counts, F.col("link.pair") == F.col("pair"))
            .groupBy("row").agg(F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times)).alias("n_best"),
                                F.sum(times * F.col("count")).alias("count_sum")))
    return aligned.join(sums, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
