"""Allowing and blocking URLs by host and path rules.

A rule names a host and the start of a path. Every URL is expanded into the
expressions that could match it: each suffix of its host joined to each prefix of
its path that has the length of some rule's path. Expressions meet rules in an
equi-join on the first four bytes of their SHA-256 digests; the full digests then
confirm the match, and the longest matching rule decides. The rule list can grow to
millions of entries without any pattern being tried against a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty for null or text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null or text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _digest(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, 8).alias("_short"), digest.alias("_digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``action`` (``allow`` or ``block``), ``host`` and ``path``; a rule fits
    its host and all subdomains where the URL's path starts with the rule's. The longest
    fitting rule wins; of equal rules with different actions, ``block`` wins. Pages that
    no rule fits get ``default``. Null, empty and malformed URLs have an empty host and
    path, so only the default applies. Columns of ``pages`` named like a result column
    are replaced. Repeated pages are each judged.
    """
    rule = F.concat(F.translate("host", _UPPER, _LOWER), F.col("path"))
    listed = (rules.where("action is not null and host is not null and path is not null")
              .select(rule.alias("_rule"), "action", F.length("path").alias("_length"))
              .groupBy("_rule", "_length").agg(F.max("action").alias("_action")))
    # One small integer per distinct path length, whatever the number of rules.
    lengths = sorted(r[0] for r in listed.select("_length").distinct().collect())
    plain = pages.drop("host", "path", "rule", "verdict")
    judged = plain.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    expressions = (judged.select("host", "path").where("host != ''").distinct()
                   .withColumn("_suffix", F.explode(suffixes))
                   .withColumn("_n", F.explode(prefixes))
                   .select("host", "path",
                           F.concat("_suffix", F.expr("substring(path, 1, _n)")).alias("_expression"))
                   .select("host", "path", *_digest(F.col("_expression"))))
    known = listed.select("_rule", "_action", *_digest(F.col("_rule")))
    best = (expressions.join(known.withColumnRenamed("_digest", "_full"), "_short")
            .where(F.col("_digest") == F.col("_full"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("_rule"), "_rule", "_action")).alias("_best")))
    return (judged.join(best, ["host", "path"], "left")
            .select(*[F.col(c) for c in plain.columns], "host", "path",
                    F.col("_best._rule").alias("rule"),
                    F.coalesce("_best._action", F.lit(default)).alias("verdict")))
