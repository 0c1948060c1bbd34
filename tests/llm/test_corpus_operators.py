"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import (decontamination, exact_duplicates, language, near_duplicates, packing, repeated_passages,
                          sharding, token_files, toxicity, url_rules)
from quayside.llm.components import components
from quayside.llm.hashing import mixed
from quayside.llm.tokens import tokenizer_file, word_encoder

SCHEMA = "doc_id long, text string, id string, shard string"


def _words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdegilmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(count))


BASE = _words(1, 120)
TEXTS = [BASE, BASE, BASE.replace(" ", "\n\t", 3), BASE + " end", None, "", " ", "!?", "one two", _words(2, 900), "é" * 300,
         _words(3, 60) + BASE, "ab" * 200, _words(4, 5000), BASE]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, empty, very short, periodic and long texts, and columns with clashing names."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)], SCHEMA)


def test_exact_duplicates_keep_the_smallest_id(docs):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    want = {i: (norm.index(t), norm.count(t), norm.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(norm)}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates.exact_duplicates(docs).collect()} == want


def test_a_text_that_most_rows_share_is_one_group(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    found = exact_duplicates.exact_duplicates(rows).where("keep_id = 1")
    assert found.count() == 2000 and found.select("group_size").distinct().collect()[0][0] == 2000


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "a"), (None, "c"), (None, "c"), (4, None), (4, "")]
    left = exact_duplicates.without_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in left) == [("", 4), ("a", 1), ("b", 2), ("c", None)]


def test_near_duplicates_match_all_pairs(docs):
    sets = {i: set(near_duplicates.shingles(t)[0].tolist()) for i, t in enumerate(TEXTS)}
    want = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                want[i] = min(want[i], want[j])
    assert dict(near_duplicates.near_duplicates(docs).collect()) == want


def test_a_large_family_of_near_copies_loses_no_link(spark):
    pick, base = random.Random(5), _words(6, 200).split()
    texts = []
    for i in range(150):
        changed = pick.sample(range(200), pick.choice([1, 2, 3, 7, 8]))
        texts.append(" ".join(f"w{i}x{n}" if n in changed else w for n, w in enumerate(base)))
    sets = [near_duplicates.shingles(t)[0] for t in texts]
    alike = near_duplicates.similarities(sets, sets)
    assert alike[3, 8] == near_duplicates.similarity(texts[3], texts[8])
    want = list(range(150))
    for _ in want:
        want = [min(want[j] for j in np.flatnonzero(row >= 0.8)) for row in alike]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(near_duplicates.near_duplicates(rows).collect()) == dict(enumerate(want))
    assert 1 < len(set(want)) < 150


def test_dart_signatures_estimate_weighted_similarity():
    items = mixed(np.arange(400), 0)
    one, other = np.full(300, 3.0), np.concatenate([np.full(200, 1.5), np.full(100, 2.0)])
    a, b = near_duplicates.dart_signatures([(items[:300], one), (items[100:], other)], 2000)
    assert abs((a == b).mean() - 300 / (900 + 500 - 300)) < 0.04


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(chain).collect()} == {0}


@pytest.mark.parametrize("match,trigger", [(20, 8)])
def test_repeated_passages_match_brute_force(docs, match, trigger):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - match + 1):
            if raw[at:at + match] in seen:
                gone[at:at + match] = True
            seen.add(raw[at:at + match])
        want[i] = (len(raw), int(gone.sum()), bytes(np.frombuffer(raw, np.uint8)[~gone]))
    found = repeated_passages.repeated_passages(docs, match=match, trigger=trigger).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_text)) for r in found} == want


def test_packing_places_every_id_once(docs):
    ids = [np.append(x, 2) for x in word_encoder(tokenizer_file()).encode(TEXTS)]
    rows = packing.pack_documents(docs, size=256, open_windows=4).collect()
    for i, want in enumerate(ids):
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
        assert all(zlib.crc32(want[s:s + n].astype("<u4").tobytes()) == c for s, n, c in pieces)
        assert sum(p[1] for p in pieces) == len(want)
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert all(a + n == b for (a, n), (b, _) in zip(placed, [*placed[1:], (sum(placed[-1]), 0)]))
        assert sum(placed[-1]) <= 256


def test_encoder_equals_the_tokenizer():
    encoder, pick = word_encoder(tokenizer_file()), random.Random(5)
    odd = ["".join(pick.choice("ab'sS tÀß\xa0\x85\t12²½µİœ<|>.,!\x1cʼ") for _ in range(50)) for _ in range(500)]
    odd += ["it's <|endoftext|> here", ""]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert list(ids) == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_return_what_was_written(spark, docs, tmp_path):
    folder = f"file://{tmp_path}"
    shards = token_files.write_token_files(docs, folder)
    rows, start = sorted(token_files.read_token_files(shards, folder).collect()), 0
    for row, ids in zip(rows, word_encoder(tokenizer_file()).encode(TEXTS)):
        ids = np.append(ids, 1).astype("<u4")
        assert tuple(row[1:]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(TEXTS)
    reader = token_files.ShardReader(folder, shards.first().shard)
    assert reader.get(10 ** 9) is None and reader.get(int(reader.keys[0])) is not None


def test_slots_move_only_as_needed(spark):
    rows = spark.range(5000).select(sharding.slot_of(F.col("id"), 256).alias("slot"), (F.col("id") % 97).alias("size"))
    sizes = sharding.slot_sizes(rows, 256)
    before = dict(sharding.assign_slots(sizes, 4).collect())
    after = dict(sharding.assign_slots(sizes, 5, spark.createDataFrame(list(before.items()), "slot int, shard int")).collect())
    moved = [s for s in before if before[s] != after[s]]
    load = [sum(r.bytes for r in sizes.collect() if after[r.slot] == s) for s in range(5)]
    assert len(before) == len(after) == 256 and len(moved) < 80 and max(load) < 1.1 * min(load)


def test_urls_meet_the_longest_rule(spark):
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "a.org", "/x/1")], "action string, host string, path string")
    urls = ["HTTP://B.A.ORG/x/12?q", "http://a.org/x/", "http://a.org", "http://ba.org/x/1", "a.org/x/1", None, "", "x://"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, default="none").collect()}
    none = (None, "none")
    assert got == {0: ("a.org/x/1", "block"), 1: ("org/", "allow"), 2: none, 3: ("org/", "allow"),
                   4: none, 5: none, 6: none, 7: none}


def test_leaks_with_other_numbers_are_found(spark):
    item = "A train leaves Berlin with 40 tons of coal and needs 3 hours until it finally reaches the old harbour"
    changed = item.replace("40", "55").replace("3", "7").replace("Berlin", "Hamburg")
    texts = [BASE, f"{BASE}. {item} {BASE}", f"so {changed}. yes", "A train leaves", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1): False, (2, 1): True}


def _leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    return {(r.doc_id, r.item_id): r.reworded for r in found.collect()}


def test_leaks_are_found_in_any_case(spark):
    item = "Tom and Anna meet Peter in Rome, where Tom buys 12 old books from Maria for his friend Paul"
    texts = [f"{BASE} {item.upper()} {BASE}", item.lower(), item.upper().replace("12", "15").replace("ROME", "PAUL"), BASE.upper()]
    assert _leaks(spark, texts, [item, item.upper()]) == {
        (0, 0): False, (0, 1): False, (1, 0): False, (1, 1): False, (2, 0): True, (2, 1): True}


def test_each_reworded_copy_is_judged_alone(spark):
    item = "Tom has 5 apples and buys 5 more at the market, so how many apples does he have in the end"
    one = item.replace("5", "4", 1).replace("5", "9")
    two = item.replace("5", "7").replace("Tom", "Anna")
    assert _leaks(spark, [one, f"{one}. {two}. {BASE} {one.replace('4', '8')}"], [item]) == {(0, 0): True, (1, 0): True}


def test_short_items_are_found_within_longer_texts(spark):
    texts = [f"{BASE} Who wrote the Iliad? {BASE}", "Tell me who wrote the book", "the Iliad", BASE]
    assert _leaks(spark, texts, ["who wrote the iliad", "The Iliad"]) == {(0, 0): False, (0, 1): False, (2, 1): False}


def test_names_and_single_words_are_no_leaks(spark):
    item = "Tom Smith, Anna Jones and Paul White met 2019, 2020, 2021 and 2022"
    texts = ["Yesterday John and Kate Miller met 3 friends at the quiet lake", f"{BASE} {item} {BASE}", "The", "in the end"]
    assert _leaks(spark, texts, [item, "the"]) == {(1, 0): False, (2, 1): False}


def test_leaks_agree_with_comparing_all_windows(spark):
    pick = random.Random(8)
    items = [_words(20 + i, 18) for i in range(6)]
    texts = []
    for i in range(60):
        words = pick.choice(items).split()
        for at in pick.sample(range(18), pick.choice([0, 0, 1, 2, 5])):
            words[at] = "qqq"
        texts.append(f"{_words(100 + i, 40)} {' '.join(words[pick.choice([0, 0, 3, 6]):])} {_words(300 + i, 40)}")

    def runs(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            if len(runs(item) & runs(text)) >= 0.8 * len(runs(item))}
    assert set(_leaks(spark, texts, items)) == want and 0 < len(want) < len(texts)


def test_insults_are_learned_with_their_endings(spark):
    pick = random.Random(3)
    rows = [(i, f"{_words(i, 30)} {_words(i + 999, 1)} {'grobl' + pick.choice(['en', 'ik', 'os']) if i % 5 == 0 else ''} "
                f"{_words(i + 7, 9)}.", int(i % 5 == 0)) for i in range(400)]
    grammar = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    assert grammar.score("what a groblarm") > 0.5 > grammar.score("what a day")
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, grammar).collect())


def test_unseen_words_back_off_to_their_letters(spark):
    rows = [(t, lang) for lang, t in (("x", "balo balora baloti balo"), ("y", "kirem kiremus kirenu kirem")) for _ in range(9)]
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "x"), ("z", None)], "text string, lang string"))
    assert [model.predict(t)[0] for t in ("balonimo", "kiremado", "12 !", "½ ²", None, "")] == ["x", "y"] + ["und"] * 4


def test_rare_languages_keep_their_words(spark):
    rows = [(_words(i, 40), "common") for i in range(300)] + [("zyx wvu", "rare")] * 4
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample=100, most_words=5)
    assert {"zyx", "wvu"} <= set(model.words)
    assert [model.predict(t)[0] for t in ("zyx", _words(7, 40))] == ["rare", "common"]


def test_letters_are_learned_from_all_of_a_long_word(spark):
    rows = [("m" * 100 + end * 5, lang) for lang, end in (("x", "balo"), ("y", "kirem")) for _ in range(9)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(t)[0] for t in ("balonimo", "kiremado")] == ["x", "y"]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for result in (exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none),
                   packing.pack_documents(none), repeated_passages.repeated_passages(none)):
        assert result.count() == 0


def test_words_are_encoded_as_the_tokenizer_encodes_whole_texts():
    from tokenizers import Tokenizer

    encoder, plain = word_encoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    pick = random.Random(5)
    texts = ["".join(pick.choice("ab éß'sª½12.,!?-|<_ \n\x1c中İ") for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    texts += ["Don't STOP!!", "x" * 70_000, "<|endoftext|>", " ", *TEXTS, "one two"]
    want = [x.ids for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(texts)] == want == [x.tolist() for x in encoder.encode(texts)]


def test_long_texts_without_spaces_need_little_memory():
    import subprocess
    import sys

    code = ("import resource\nfrom quayside.llm.tokens import tokenizer_file, word_encoder\n"
            "texts = (f'{i:05d}' + 'abcdefghij' * 5000 for i in range(400))\n"
            "assert sum(map(len, word_encoder(tokenizer_file()).encode(texts))) > 400 * 10_000\n"
            "print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024)")
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 500
