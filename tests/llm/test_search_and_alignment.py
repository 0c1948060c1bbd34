"""Lexical search, vector search and token alignment against brute force, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import lexical_search, token_alignment, vector_search
from quayside.llm.tokens import tokenizer_file

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})


def _prose(seed: int, count: int, vocabulary: int = 300) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{int(vocabulary * pick.random() ** 3)}" for _ in range(count))


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs: list, items: list, top: int = 10) -> set:
    counted = [(i, Counter(_terms(text))) for i, text in docs]
    documents, words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    out = set()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) for t in set(_terms(text))}
        found = []
        for i, c in counted:
            length = 10 + 90 * sum(c.values()) * documents // words
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights.items() if c[t])
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)}
    return out


def test_search_ranks_as_scoring_every_document_does(spark):
    docs = [(i, _prose(i, 5 + 7 * (i % 40))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " .,- "), (603, "Ünter É w1É"), (604, "W1 W1_w2"), (605, _prose(5, 40)),
             (606, _prose(5, 40)), (607, _prose(9, 30_000))]
    items = [(i, _prose(1000 + i, 3 + i)) for i in range(30)]
    items += [(30, None), (31, "unknown"), (32, "É ünter w1é"), (33, "w1 w1 w1"), (34, _prose(5, 40))]
    found = lexical_search.search_documents(
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item long, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, id int"))
    assert {tuple(r) for r in found.collect()} == _ranked(docs, items)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "two")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two"), ("a", "two")], "item_id string, text string")
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []
    assert lexical_search.search_documents(docs.limit(0), items).collect() == []
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search_documents(docs, items).orderBy("rank").collect()
            ] == [("a", 1, None), ("a", 2, 1), ("a", 3, 1)]


def test_blocks_are_skipped_only_when_they_cannot_matter():
    pick = np.random.default_rng(3)
    dense = np.where(pick.random((500, 40)) < 0.2, pick.integers(1, 1000, (500, 40)), 0)
    docs, terms = np.nonzero(dense)
    segment = lexical_search.Segment(500, 40, docs, terms, dense[docs, terms])
    for _ in range(50):
        query = pick.choice(40, 6, replace=False)
        scores = dense[:, query].sum(axis=1)
        want = np.lexsort((np.arange(500), -scores))[:10]
        found, got = segment.best(query, 10)
        assert found.tolist() == want.tolist() and got.tolist() == scores[want].tolist()


def _vectors(count: int, size: int = 16) -> np.ndarray:
    pick = np.random.default_rng(7)
    return pick.normal(size=(count, size)).round(4) * pick.uniform(0.5, 1.5, (count, 1)).round(4)


def test_nearest_vectors_are_mostly_those_of_brute_force(spark):
    x = _vectors(3000)
    x[2000:] = x[0]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0]), (None, x[1].tolist())]
    rows = [(i, v, "q", 1) for i, v in [*enumerate(x.tolist()), *odd, (20, x[20].tolist())]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query string, node int")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]), abs=1e-9)
        lists.setdefault(r.query_id, []).append(r.vec_id)
    assert lists.keys() == set(range(0, 3000, 20))
    hits = 0
    for query, near in lists.items():
        scores = np.round(x @ x[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert len(near) == len(set(near)) == 20 and query not in near
        hits += len(set(near) & set(best.tolist()))
    assert hits / (20 * len(lists)) >= 0.9


def test_nearest_vectors_of_very_unequal_length(spark):
    pick = np.random.default_rng(11)
    x = pick.normal(size=(5000, 16)) * np.exp(pick.normal(size=(5000, 1)))
    x[7] *= 1000
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    scores = x[::50] @ x.T
    scores[np.arange(100), np.arange(0, 5000, 50)] = -np.inf
    best = {(query * 50, near) for query, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for near in row}
    assert len(found) == 2000
    assert len(best & {(r.query_id, r.vec_id) for r in found}) / 2000 >= 0.9


def test_few_vectors_find_all_others(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)]
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).collect() == []
    assert vector_search.nearest_vectors(table.limit(1), F.lit(True)).collect() == []


TEXTS = ["Hello world, don't panic!", " two  spaces\n\n and\ttabs ", "Größe ½ 中文 ▁ end", "中文字 ﬁn", "<|endoftext|> </s> <unk>", "x",
         "", None, "  ", "a" * 3000, "Hello world", _prose(3, 3000), "\x1c odd \x00 bytes 　", "Hello world"]


def _aligned(text: str | None) -> tuple[list, list, list]:
    """Ids of both tokenizers and groups, found by comparing all byte offsets of the whole text."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = {v: k for k, v in token_alignment._byte_letters().items()}
    if not text:
        return [], [], []
    raw, a, b = f" {text}".encode(), first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(x) for x in b]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
    if "".join(map(first.id_to_token, a)) != "".join(letters[x] for x in raw) or b"".join(bytes_b) != raw:
        return [], [], []
    ends_a = np.cumsum([len(first.id_to_token(x)) for x in a]).tolist()
    ends_b = np.cumsum([len(x) for x in bytes_b]).tolist()
    groups, i, j = [], 0, 0
    for k, end in enumerate(ends_a):
        if end in ends_b:
            m = ends_b.index(end)
            groups.append((a[i:k + 1], b[j:m + 1]))
            i, j = k + 1, m + 1
    return a, b, groups


def test_tokens_are_aligned_as_all_offsets_say(spark):
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, links string, row int")
    aligned = token_alignment.align_tokens(rows)
    found = {r.doc_id: r for r in token_alignment.weigh_links(aligned).collect()}
    want = [_aligned(t) for t in TEXTS]
    counts = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    highest = {token: max(n for (_, b), n in counts.items() if b == token) for _, token in counts}
    assert sum(bool(a) for a, _, _ in want) >= 8
    for i, (a, b, groups) in enumerate(want):
        row, links = found[i], [(x[-1], y[-1]) for x, y in groups]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(groups))
        assert row.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in links)


def test_rows_with_one_id_are_aligned_apart(spark):
    rows = spark.createDataFrame([(1, "one"), (1, "one two"), (None, "one")], "doc_id long, text string")
    found = token_alignment.weigh_links(token_alignment.align_tokens(rows)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 1, 3), (1, 1, 3), (1, 2, 4)]
    assert token_alignment.weigh_links(token_alignment.align_tokens(rows.limit(0))).collect() == []
