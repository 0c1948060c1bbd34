"""Finding benchmark items in documents, also when their numbers and names were changed.

Texts are read in three forms: as templates, where numbers, units and capitalised words turn
into typed placeholders; as templates that ignore case, where only names known from the
benchmark do; and word for word. Windows of each form meet in a hash join. A document leaks
an item when it has most of the item's windows in one form. Windows with placeholders must
also belong together: they stand in one place, or each is filled in one way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.staging import staged

#: Units of measure, as written after numbers.
UNITS = ("kg mg km cm mm ml mph kmh kwh hz khz mhz ghz kb mb gb tb inch inches foot feet yard yards mile miles "
         "metre metres meter meters gram grams litre litres liter liters second seconds minute minutes hour hours "
         "day days week weeks month months year years degree degrees percent dollar dollars euro euros pound pounds").split()
_TOKEN = r"\p{N}+(?:[.,:/]\p{N}+)*|[\p{L}\p{M}]+"
_SLOTS = ("<number>", "<unit>", "<name>")
#: Plain words that a template needs, so that runs of placeholders do not match each other.
_PLAIN = 2
#: Share of an item's windows that must have them, or the item is only found word for word.
_TELLING = 0.5
#: Windows up to which the benchmark is sent to every executor (about 100 MB).
_SENT = 1_000_000
#: The form without placeholders, by its place among the three.
_WORDS = 2


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; passing it through a function's parameter evaluates ``value`` only once."""
    return F.transform(F.array(value), use)[0]


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))


def template_windows(text: Column, words: int, names: list[str], slots: bool = False) -> Column:
    """Array of ``at, forms`` for each run of ``words`` tokens; shorter texts have none.

    ``forms`` are the hashes of the run as template, as template that ignores case, with the
    lower-cased ``names`` as its only names, and word for word. With ``slots``, an array of
    that name counts the placeholders of each.
    """
    def typed(word: Column) -> Column:
        # Most words start with a to z, which spares them the pattern.
        number = ((word < "a") | (word >= "{")) & word.rlike(r"^\p{N}")
        return F.when(number, "<number>").when(word.isin(UNITS), "<unit>").otherwise(word)

    def cased(token: Column, kind: Column) -> Column:
        return F.when((token != kind) & (kind != "<unit>") & token.rlike(r"^\p{Lu}"), "<name>").otherwise(kind)

    def caseless(kind: Column) -> Column:
        return F.when(kind.isin(names), "<name>").otherwise(kind) if names else kind

    def windows(forms: Column) -> Column:
        def at(i: Column) -> Column:
            # Single elements are read faster than slices are made.
            runs = [[F.get(forms[f"f{n}"], i + k) for k in range(words)] for n in range(3)]
            out = [i.alias("at"), F.array(*(F.xxhash64(*run) for run in runs)).alias("forms")]
            if slots:
                out.append(F.array(*(F.size(F.filter(F.array(*run), lambda kind: kind.isin(*_SLOTS)))
                                     for run in runs)).alias("slots"))
            return F.struct(*out)
        count = F.size(forms["f2"])
        return F.transform(F.when(count >= words, F.sequence(F.lit(0), count - words)), at)

    return _once(_tokens(text), lambda tokens: _once(F.transform(tokens, F.lower), lambda lower: _once(
        F.transform(lower, typed), lambda kinds: _once(F.struct(
            F.zip_with(tokens, kinds, cased).alias("f0"), F.transform(kinds, caseless).alias("f1"),
            lower.alias("f2")), windows))))


def known_names(benchmark: DataFrame, text_col: str = "text") -> list[str]:
    """Lower-cased words that the benchmark only writes with a capital first letter."""
    word = benchmark.select(F.explode(_tokens(F.col(text_col))).alias("word")).distinct()
    rows = (word.groupBy(F.lower("word").alias("name"))
            .agg(F.bool_or(F.col("word").rlike(r"^\p{Lu}.*\p{Ll}")).alias("capital"),
                 F.bool_or(F.col("word") == F.lower("word")).alias("small"))
            .where(F.col("capital") & ~F.col("small") & ~F.col("name").isin(UNITS)))
    return sorted(r["name"] for r in rows.select("name").collect())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", words: int = 5,
                    least: float = 0.8) -> DataFrame:
    """``id_col, item_col, similarity, reworded`` for each document that holds an item.

    ``similarity`` is the share of the item's distinct windows found in the document, in the
    form that has most; ``reworded`` tells that placeholders were filled with other values.
    Case is ignored, but a name that the benchmark does not know is only seen as one where it
    has a capital letter among small ones. Items and documents without words, nulls too, match
    nothing. An item of fewer than ``words`` words is one window of its own length; a single
    word is no evidence in a longer text, so such an item is only found as a whole document.
    An item that mostly consists of names and numbers is found word for word, but not reworded.
    Repeated rows count once.
    """
    names = known_names(benchmark, item_text_col)
    length = F.least(F.size(_tokens(F.col(item_text_col))), F.lit(words))
    lengths = [r[0] for r in benchmark.select(length).distinct().collect() if r[0]] or [words]

    def windows(rows: DataFrame, key: str, text: str, name: str, run: int, slots: bool = False) -> DataFrame:
        found = rows.select(F.col(key).alias(name), F.explode(
            template_windows(F.col(text), run, names, slots)).alias("w"))
        every = found.select(name, F.col("w.at").alias(f"{name}_at"), F.col("w.forms")[_WORDS].alias(f"{name}_words"),
                             *(["w.slots"] if slots else []), F.posexplode("w.forms").alias("form", "hash"))
        return every.withColumn("plain", F.col("slots")[F.col("form")] <= max(run - _PLAIN, 0)).drop("slots") if slots else every

    # A window that an item repeats counts where it comes first: every copy has it there too.
    items = (reduce(DataFrame.unionByName, [
        windows(benchmark.where(length == n), item_col, item_text_col, "item", n, True) for n in lengths])
        .groupBy("item", "form", "hash").agg(F.min("item_at").alias("item_at"), F.first("plain").alias("plain"),
                                             F.min_by("item_words", "item_at").alias("item_words")))
    each_form = Window.partitionBy("item", "form")
    items = (items.withColumn("size", F.count_if("plain").over(each_form))
             .withColumn("telling", F.col("size") >= _TELLING * F.count(F.lit(1)).over(each_form)))
    items = staged(items.where(F.col("plain") & F.col("telling")).drop("plain", "telling"), "benchmark")
    if items.count() <= _SENT:
        items = F.broadcast(items)
    one_word = F.size(_tokens(F.col(text_col))) == 1
    found = reduce(DataFrame.unionByName, [
        windows(docs.where(one_word) if n == 1 else docs, id_col, text_col, "doc", n) for n in lengths])
    # Copies with a few words more or less have their windows at nearby offsets. Stretches of
    # offsets overlap, so that one of them holds all of a copy; null stands for the whole document.
    near = F.floor((F.col("doc_at") - F.col("item_at")) / F.ceil(F.col("size") / 2))
    whole = F.lit(None).cast("long")
    places = F.when(F.col("form") == _WORDS, F.array(whole)).otherwise(F.array(whole, near, near - 1))
    each = (found.join(items, ["form", "hash"])
            .select("doc", "item", "form", "size", "hash", "doc_words", "item_words", F.explode(places).alias("place"))
            .groupBy("doc", "item", "form", "size", "place", "hash")
            .agg((F.min("doc_words") == F.max("doc_words")).alias("one_way"),
                 F.bool_or(F.col("doc_words") == F.col("item_words")).alias("same")))
    held = (each.groupBy("doc", "item", "form", "size", "place")
            .agg(F.count(F.lit(1)).alias("found"), F.count_if("one_way").alias("one_way"), F.every("same").alias("same"))
            .where((F.col("found") >= least * F.col("size")) & (
                (F.col("form") == _WORDS) | F.col("place").isNotNull() | (F.col("one_way") >= least * F.col("found")))))
    best = F.max(F.struct((F.col("found") / F.col("size")).alias("similarity"), "same"))
    return (held.groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.similarity",
                    (~F.col("best.same")).alias("reworded")))
