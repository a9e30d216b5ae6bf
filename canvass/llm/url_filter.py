"""Which pages to fetch or keep, judged by their address alone.

Rules for hosts and paths come first. For the rest, names in the host are split
into words by the most likely path through a unigram model (Viterbi), and a
multinomial naive Bayes model scores the words of host and path. The word model
counts the words of all pages. No page is labelled, so naive Bayes learns from
addresses that contain one of a few telling words, and carries their judgement
over to the words that occur beside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from canvass.llm.common import read_table
from canvass.sources.storage import stage

# (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Words that mark addresses of spam, gambling, adult and advertising sites.
TELLING_WORDS = (
    "adult", "ads", "bets", "bet", "casino", "cheap", "dating", "farm", "gambling", "loans", "lottery",
    "pills", "poker", "porn", "sex", "spam", "track", "tracker", "viagra", "win", "xxx",
)
# Words of addresses that texts rarely hold.
HOST_WORDS = ("blog", "com", "example", "free", "mail", "net", "news", "online", "org", "shop", "site", "web", "www")
# No part of a host name may be longer.
LONGEST_WORD = 63
LETTERS = re.compile(r"[a-z]+")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``(rule, verdict)`` of the longest rule for the host or a domain above it whose path begins the url's; else NULL."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def split_name(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The most likely words of a name without blanks; ``cost`` is minus the log of each word's share.

    A stretch that is no word costs ``unknown``, and log 10 for each letter more.
    """
    best, last = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = (
            (best[start] + cost.get(name[start:end], unknown + log(10) * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        )
        total, start = min(options)
        best.append(total)
        last.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[last[end] : end])
        end = last[end]
    return words[::-1]


def word_counts(pages: DataFrame, extra: tuple[str, ...] = TELLING_WORDS) -> DataFrame:
    """``(word, n)``: how often each word occurs in all pages' texts.

    Usual host words and the telling words count as often as the average word
    at least. Addresses are not counted: their names without blanks would pass
    for words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["html"]:
                found.update(LETTERS.findall((text or "").lower()))
            if found:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = pages.select("html").mapInPandas(count, "word string, n long").where(F.length("word").between(2, LONGEST_WORD))
    counts = stage(counts.groupBy("word").agg(F.sum("n").alias("n")), "page_words")
    usual = counts.agg(F.ceil(F.avg("n"))).first()[0] or 1
    known = pages.sparkSession.createDataFrame([(w, usual) for w in dict.fromkeys((*HOST_WORDS, *extra))], "word string, n long")
    return stage(counts.unionByName(known).groupBy("word").agg(F.max("n").alias("n")), "page_words")


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(host, words)``: the names in each distinct host, split into words.

    All words of the pages may be part of a name. Each name's stretches of
    letters are looked up in the counts by a join, so a task only gets the
    words that can occur in its names.
    """
    names = hosts.distinct().select("host", F.posexplode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("place", "name"))
    names = stage(names, "host_names")
    starts = names.select("name").distinct().select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    most = F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)
    sizes = starts.where(most >= 2).select("name", "start", F.explode(F.sequence(F.lit(2), most)).alias("size"))
    stretches = sizes.select("name", F.substr("name", F.col("start"), F.col("size")).alias("word")).distinct()
    inside = stretches.join(counts, "word").groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1

    @F.pandas_udf(ArrayType(StringType()))
    def split(name: pd.Series, known: pd.Series, n: pd.Series) -> pd.Series:
        def words(name: str, known: list[str] | None, n: list[int] | None) -> list[str]:
            cost = {} if known is None else {w: log(total / k) for w, k in zip(known, n, strict=True)}
            return split_name(name, cost, log(total))

        return pd.Series([words(*row) for row in zip(name, known, n, strict=True)])

    parts = names.select("name").distinct().join(inside, "name", "left").select("name", split("name", "known", "n").alias("words"))
    parts = names.join(stage(parts, "host_names"), "name").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "words"))).alias("parts"))
    return parts.select("host", F.flatten("parts.words").alias("words"))


def judged_urls(pages: DataFrame, rules=RULES, telling: tuple[str, ...] = TELLING_WORDS) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score, words)``, one row for each row of ``pages``.

    ``rule`` is the rule that decided, if any. Otherwise ``verdict`` is block
    where naive Bayes finds that likelier than not; ``score`` is its estimate
    for every page and ``words`` what it looked at. Addresses that are NULL or
    have no ``://`` have an empty host and path and are allowed.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Written first, so that the join has a shuffle of its own, in which a very common host is split.
    hosts = stage(host_words(split.select("host"), word_counts(pages, telling)), "url_words").withColumnRenamed("words", "in_host")
    in_path = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    split = split.join(hosts, "host", "left").withColumn("words", F.concat(F.coalesce("in_host", F.array().cast("array<string>")), in_path))
    split = stage(split.drop("in_host"), "url_words")
    marked = F.arrays_overlap("words", F.array(*[F.lit(w) for w in telling]))
    counts = split.select(F.coalesce(marked, F.lit(False)).alias("bad"), F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    counts = stage(counts, "url_words")
    totals = counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    bad, good, kinds = totals[0] or 0, totals[1] or 0, totals[2]
    pages_bad, pages_all = split.agg(F.count_if(marked), F.count(F.lit(1))).first()
    prior = log((pages_bad + 1) / (pages_all - pages_bad + 1))
    weight = F.log((F.col("bad") + 1) / (bad + kinds)) - F.log((F.col("good") + 1) / (good + kinds))
    # Distinct addresses' words are scored once each; word counts may be many, so Spark picks the join.
    kinds_of = split.select("words").distinct()
    scores = kinds_of.select("words", F.explode("words").alias("word")).join(counts.select("word", weight.alias("weight")), "word")
    scores = scores.groupBy("words").agg((1 / (1 + F.exp(-(F.sum("weight") + prior)))).alias("score"))
    # Written first, so that the join has a shuffle of its own, in which a very common address is split.
    judged = split.join(stage(scores, "url_words"), "words", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    judged = judged.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", own).alias("verdict"), "score", "words")


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judged_urls(read_table(spark, data_dir, "pages"))
