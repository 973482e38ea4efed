"""Judging URLs by rules and, where no rule fits, by a character language model.

URLs that the rules allow and URLs that they block train two Markov models of
variable order: the chance of a character is estimated after the four
characters before it, smoothed by the estimate after the last three, and so on
down to none. A URL's score is the mean over its characters of the log of the
ratio of the two chances. The score that best separates a held-out part of the
judged URLs is the threshold for the others.

The model is a table with one row per distinct run of five characters, made
from counts, so texts are never gathered.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stage, text_of

#: Characters that a chance depends on, at most.
CONTEXT = 4
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 2.0
#: Chance of a character about which nothing is known.
ANY_CHARACTER = 1 / 128
START = "\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty if the URL is null or has no ``://``."""
    found = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(found > 0, F.substring(F.col(url), found + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: Sequence[Rule], host: str, path: str) -> Column:
    """The longest rule that fits, as a struct, or null."""
    fitting = [F.when(((F.col(host) == rule.host) | F.endswith(host, F.lit("." + rule.host)))
                      & F.startswith(path, F.lit(rule.path)),
                      F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
               for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _runs(text: Column) -> Column:
    """For each character, itself and the ``CONTEXT`` characters before it."""
    padded = F.concat(F.lit(START * CONTEXT), text)
    return F.when(F.length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1))))


def train(judged: DataFrame, text: str, accepted: str, asked: DataFrame) -> DataFrame:
    """``(run, ratio)`` for each distinct run of the texts in ``asked``.

    ``ratio`` is the log of the last character's chance in accepted texts over
    its chance in rejected ones, given the characters before it.
    """
    counts = (judged.select(F.explode(_runs(F.col(text))).alias("run"), F.col(accepted).cast("int").alias("yes"))
              .groupBy("run").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")))
    lengths = F.explode(F.sequence(F.lit(1), F.lit(CONTEXT + 1))).alias("n")
    ending = F.expr("right(run, n)").alias("gram")
    grams = stage(counts.select("run", "yes", "no", lengths).groupBy(ending).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")), "url-grams")
    before = F.expr("left(gram, length(gram) - 1)").alias("before")
    contexts = grams.groupBy(before).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    runs = asked.select(F.explode(_runs(F.col(text))).alias("run")).distinct()
    asked_grams = runs.select("run", lengths).select("run", "n", ending).withColumn("before", before)
    # Every run ends in a character without context, which would meet under one key. There is
    # one such row per character of Unicode at most, so that part is broadcast.
    single = asked_grams.filter("n = 1").join(F.broadcast(grams.filter("length(gram) = 1")), "gram", "left").join(
        F.broadcast(contexts.filter("before = ''")), "before", "left")
    longer = asked_grams.filter("n > 1").join(grams, "gram", "left").join(contexts, "before", "left")
    levels = (longer.unionByName(single).na.fill(0, ["yes", "no", "all_yes", "all_no"])
              .groupBy("run").agg(F.sort_array(F.collect_list(F.struct("n", "yes", "no", "all_yes", "all_no"))).alias("levels")))

    def chance(count: str, total: str) -> Column:  # from the shortest context to the longest
        return F.aggregate("levels", F.lit(ANY_CHARACTER), lambda shorter, level: (
            (level[count] + shorter * SMOOTHING) / (level[total] + SMOOTHING)))

    return levels.select("run", F.log(chance("yes", "all_yes") / chance("no", "all_no")).alias("ratio"))


def score(texts: DataFrame, text: str, model: DataFrame) -> DataFrame:
    """``(text, score)`` for each distinct text; the empty text scores 0."""
    return (texts.select(text).distinct().select(text, F.explode_outer(_runs(F.col(text))).alias("run"))
            .join(model, "run", "left").groupBy(text).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score")))


def best_threshold(scored: DataFrame, accepted: str) -> float:
    """The score from which on texts should be accepted: the mean of both classes' hit rates is highest."""
    steps = scored.groupBy(F.round(F.greatest(F.lit(-9), F.least(F.lit(9), F.col("score"))), 2).alias("at")).agg(
        F.sum(F.col(accepted).cast("int")).alias("yes"), F.sum(1 - F.col(accepted).cast("int")).alias("no"))
    everything, below = Window.partitionBy(), Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)  # 1801 rows at most
    hits = (F.coalesce(F.try_divide(F.sum("no").over(below), F.sum("no").over(everything)), F.lit(0.0))
            - F.coalesce(F.try_divide(F.sum("yes").over(below), F.sum("yes").over(everything)), F.lit(0.0)))
    best = steps.withColumn("hits", hits).orderBy(F.desc("hits"), F.abs("at")).first()
    return float(best["at"]) if best else 0.0


def judge_urls(df: DataFrame, url: str, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is that of the longest rule that fits. Without one, ``rule`` is
    null, and the language model allows or blocks by ``score``, which the whole
    URL decides, its query and fragment included. If the rules judge no URL at
    all, every score is 0 and allowed. A null URL is judged like an empty one,
    with score 0. Columns of the input with a new name are replaced.
    """
    host, path = host_and_path(url)
    named = df.withColumns({"__host": host, "__path": path})
    ruled = named.withColumns({"__rule": fitting_rule(rules, "__host", "__path"), "__text": text_of(url)})
    texts = stage(ruled.groupBy("__text").agg(F.first("__rule").alias("__rule"))
                  .select("__text", (F.col("__rule.verdict") == "allow").alias("__accepted"),
                          (F.pmod(F.xxhash64("__text"), F.lit(5)) == 0).alias("__held")), "url-texts")
    judged, asked = texts.filter("__accepted IS NOT NULL"), texts.filter("__accepted IS NULL OR __held")
    model = stage(train(judged.filter("NOT __held"), "__text", "__accepted", asked), "url-model")
    scores = stage(score(asked, "__text", model), "url-scores")
    threshold = best_threshold(scores.join(judged.filter("__held"), "__text"), "__accepted")
    allowed = F.when(F.col("__score") >= threshold, "allow").otherwise("block")
    return (ruled.drop("host", "path", "rule", "verdict", "score")
            .join(scores.withColumnRenamed("score", "__score"), "__text", "left")
            .withColumns({"host": F.col("__host"), "path": F.col("__path"), "rule": F.col("__rule.rule"),
                          "verdict": F.coalesce("__rule.verdict", allowed),
                          "score": F.when(F.col("__rule").isNull(), F.col("__score"))})
            .drop("__host", "__path", "__rule", "__text", "__score"))
