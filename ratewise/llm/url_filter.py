"""Blocks or allows pages by their URL: by rules for sites and paths first, by how the URL is spelled otherwise.

Two Markov models predict a URL's next character from the three before it,
one learned from accepted URLs and one from rejected ones.  Where three
characters were seen too rarely, two, one or none decide (Witten-Bell
smoothing).  A URL is blocked when the rejected model explains it better than
the accepted one by more than a margin per character.  The margin is
calibrated on sites that the models haven't seen.

There are 32 kinds of characters, so a model has at most 32^4 counts, however
many URLs it learns from, and fits in the driver and in every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import ascii_lower, table

# Sites and paths that are settled: what, and the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words in a site's name that make its URLs examples of what to reject.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "sex",
            "slots", "spam", "viagra", "xxx")

KINDS = 32                  # an end, 26 letters, a digit, "-", ".", "/" and any other byte
KIND_OF = np.full(256, 31, np.uint8)
KIND_OF[[*b"\0", *b"abcdefghijklmnopqrstuvwxyz"]] = range(27)
KIND_OF[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = range(1, 27)
KIND_OF[[*b"0123456789"]] = 27
KIND_OF[[*b"-./"]] = range(28, 31)
GRAMS = KINDS ** 4
STEP = 0.005                # precision of the calibrated margin
STEPS = 4000                # and its largest distance from 0, in steps


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; and the path after it."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return ascii_lower(part(r"(?s)^.*?://([^/?#]*)")), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host or a domain above it, and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every character of every text and its end: the number of the four kinds up to it; and where each text starts."""
    data = "\0\0\0".join(["", *texts.to_pylist(), ""]).encode()
    kinds = KIND_OF[np.frombuffer(data, np.uint8)].astype(np.int64)
    found = ((kinds[:-3] * KINDS + kinds[1:-2]) * KINDS + kinds[2:-1]) * KINDS + kinds[3:]
    sizes = np.array([len(text.encode()) + 1 for text in texts.to_pylist()])
    starts = np.concatenate([[0], np.cumsum(sizes + 2)[:-1]])
    inside = np.ones(len(found), bool)
    inside[(starts[1:, None] - [1, 2]).ravel()] = False
    return found[inside][:sizes.sum()], np.concatenate([[0], np.cumsum(sizes)[:-1]])


@dataclass
class UrlModel:
    """The log-likelihood difference that each character adds, for the characters before it, and the margin."""

    differences: np.ndarray
    margin: float

    def score(self, text: Column) -> Column:
        """Per character, how much better the accepted URLs' model explains ``text`` than the rejected ones'."""
        shared = SparkSession.active().sparkContext.broadcast(self.differences)

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            found, starts = grams(pa.array(texts))
            return pd.Series(np.add.reduceat(shared.value[found], starts) / np.diff(np.append(starts, len(found))))

        return score(text)


def log_chances(counts: np.ndarray) -> np.ndarray:
    """The log probability of each kind after each three, from counts of four in a row."""
    chance = np.full(KINDS, 1 / KINDS)
    for known in range(4):
        seen = counts.reshape(-1, *[KINDS] * (known + 1)).sum(axis=0)
        total, distinct = seen.sum(axis=-1, keepdims=True), np.count_nonzero(seen, axis=-1, keepdims=True)
        chance = np.where(total > 0, (seen + distinct * chance) / np.maximum(total + distinct, 1), chance)
    return np.log(chance).ravel()


def learn(urls: DataFrame) -> UrlModel:
    """A model from rows of ``url`` (text), ``rejected`` (boolean) and ``held_out`` (boolean, for calibrating the margin).

    Characters that repeat within a URL count once, so that no long URL outweighs many others.
    Without both kinds of URLs among the held-out ones the margin is 0.
    """
    def count(batches):
        totals = np.zeros((4, GRAMS), np.int64)
        for batch in batches:
            part = 2 * batch.column("held_out").to_numpy(False).astype(int) + batch.column("rejected").to_numpy(False)
            for k in np.unique(part):
                found, starts = grams(batch.column("url").filter(pa.array(part == k)))
                url = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
                totals[k] += np.bincount(np.unique(url * GRAMS + found) % GRAMS, minlength=GRAMS)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])], ["gram", *names])

    names = ["accepted", "rejected", "accepted_held_out", "rejected_held_out"]
    rows = (urls.mapInArrow(count, "gram bigint, " + ", ".join(f"{n} bigint" for n in names))
            .groupBy("gram").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    counts = np.zeros((4, GRAMS))
    counts[:, rows["gram"]] = rows[names].to_numpy().T
    trial = UrlModel(log_chances(counts[0]) - log_chances(counts[1]), 0.0)
    step = F.greatest(F.least(F.round(trial.score(F.col("url")) / STEP), F.lit(STEPS)), F.lit(-STEPS)).cast("int")
    scores = urls.where("held_out").groupBy(step.alias("step"), "rejected").count().toPandas()
    return UrlModel(log_chances(counts[0] + counts[2]) - log_chances(counts[1] + counts[3]), calibrated(scores))


def calibrated(scores: pd.DataFrame) -> float:
    """The score below which to block, so that the shares of accepted URLs blocked and rejected ones missed are least in sum."""
    held = np.zeros((2, 2 * STEPS + 1))
    held[scores["rejected"].astype(int), scores["step"] + STEPS] = scores["count"]
    if not held.any(axis=1).all():
        return 0.0
    below = np.cumsum(held, axis=1) / held.sum(axis=1, keepdims=True)
    error = below[0] + 1 - below[1]
    best = np.flatnonzero(error <= error.min() + 1e-12)
    first_run = best[:np.argmax(np.append(np.diff(best) > 1, True)) + 1]
    return float((first_run.mean() + 0.5 - STEPS) * STEP)


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, unwanted: tuple[str, ...] = UNWANTED,
                url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else null), ``url_score`` and ``verdict``.

    The rule's verdict counts; without one, the models'.  They learn from all
    URLs: those of sites with an ``unwanted`` word in their name are the
    rejected ones.  Rules settle single sites and are no examples.  A fifth of
    the sites, by hash, calibrates the margin.

    A null URL or one without ``://`` has an empty host and path; as nothing
    speaks against it, it is allowed.  So is every URL without a rule if no
    site's name is unwanted.  Repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    words = "|".join(unwanted)
    urls = pages.select(host.alias("host"), F.concat(host, path).alias("url")).where("url != ''").select(
        "url", F.col("host").rlike(rf"(^|[.-])({words})([.-]|$)").alias("rejected"),
        (F.pmod(F.xxhash64("host"), F.lit(5)) == 0).alias("held_out"))
    model = learn(urls) if unwanted and not urls.where("rejected").isEmpty() else UrlModel(np.zeros(GRAMS), -1.0)
    judged = pages.drop("host", "path", "rule", "url_score", "verdict").withColumns({"host": host, "path": path})
    judged = judged.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules),
                                 "url_score": model.score(F.concat("host", "path"))})
    verdict = F.when((F.col("url_score") < model.margin) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    return judged.withColumn("verdict", verdict)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URL alone."""
    return filter_urls(table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
