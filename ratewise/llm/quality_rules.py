"""Quality rules: a cascade that rejects unfit documents and stops at the first rule that does.

A document is kept when no rule rejects it, whatever the order of the rules.
The order only decides how much work is done, so it is measured: on a small
sample each rule is timed and its rejections counted, and the rules that
reject most per second come first.  Everything is made of DataFrame functions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import table

GAP = "[ \\t-\\r]+"
NO_SYMBOL = "[^#*$%&|<>]+"
SAMPLE_ROWS = 500

# Thresholds of the rules.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.25
MAX_REPEATED_LINES = 0.5
WORD_LENGTHS = (2.0, 16.0)
MAX_CAPITALS = 0.5


def sorted_windows(words: Column, n_words: Column, size: int = 3) -> Column:
    """The ``size``-word windows of ``words`` as structs of ``key``, a 64-bit hash, and ``at``, the position.

    They are sorted, which puts equal windows side by side.
    """
    key = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])
    return F.when(n_words > size, F.sort_array(F.transform(
        F.sequence(F.lit(0), n_words - size), lambda i: F.struct(key(i).alias("key"), i.alias("at")))))


def profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts the rules read, one row per document.

    Beside ``row`` (all of the document's own columns), ``id`` and ``text``: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words inside 3-word windows that occur at least twice).
    """
    df = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.select("*", F.array_remove(F.split("text", GAP), "").alias("words"),
                   F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"))
    df = df.select("*", F.size("words").alias("size"))
    df = df.select("*", sorted_windows(F.col("words"), F.col("size")).alias("windows"))
    same = lambda x, other: F.coalesce(x["key"] == other["key"], F.lit(False))
    twice = F.filter("windows", lambda x, i: same(x, F.get("windows", i + 1)) | same(x, F.get("windows", i - 1)))
    df = df.select("*", F.sort_array(F.transform(twice, lambda x: x["at"])).alias("at"))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("bigint"), lambda total, n: total + n)
    return df.select(
        "row", "id", "text", F.col("size").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", NO_SYMBOL, "")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or mostly repeated word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def rules() -> dict[str, Column]:
    """Each rule's rejection, over the columns of ``profile``."""
    per_word = F.try_divide(F.col("word_chars"), F.col("n_words"))
    letters = F.length(F.regexp_replace("text", "[^\\p{L}]+", ""))
    capitals = F.length(F.regexp_replace("text", "[^\\p{Lu}]+", ""))
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"),
        "symbols": F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"),
        "word_length": F.coalesce(~per_word.between(*WORD_LENGTHS), F.lit(False)),
        "capitals": capitals > MAX_CAPITALS * letters,
    }


def measured_order(sample: DataFrame, rejects: dict[str, Column], id_col: str, text_col: str) -> list[str]:
    """Names of the rules, most rejections per second first, as timed on the documents ``sample``.

    Each rule is timed from the text on, with the counts that it needs.  The
    time of a run that only counts rows is taken off, so that what remains is
    the rule's own; a rule that rejects nothing comes last.
    """
    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = profile(sample, id_col, text_col).agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    timed(F.lit(True))
    idle = timed(F.lit(True))[0]
    worth = {}
    for name, condition in rejects.items():
        seconds, hits = timed(condition)
        worth[name] = hits / max(seconds - idle, 1e-3)
    return sorted(rejects, key=lambda name: -worth[name])


def cheapest_first(docs: DataFrame, rejects: dict[str, Column], id_col: str, text_col: str, sample_rows: int) -> list[str]:
    """The order of the rules as measured on at most ``sample_rows`` documents."""
    sample = docs.select(*{id_col: 0, text_col: 0}).limit(sample_rows).persist()
    try:
        return measured_order(sample, rejects, id_col, text_col)
    finally:
        sample.unpersist()


def verdict(docs: DataFrame, id_col: str, text_col: str, sample_rows: int) -> Column:
    """The name of the first rule that rejects a row of ``profile``, or null."""
    rejects = rules()
    order = cheapest_first(docs, rejects, id_col, text_col, sample_rows)
    cascade = F.when(rejects[order[0]], F.lit(order[0]))
    for name in order[1:]:
        cascade = cascade.when(rejects[name], F.lit(name))
    return cascade


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: id, the counts, ``base_failed``, ``kept`` and ``rejected_by``.

    A null text counts as empty; an empty text has no words and is rejected.
    ``rejected_by`` names the first rule of the measured order that rejects
    the document, so it can differ between runs; ``kept`` cannot.  Null and
    repeated ids are passed through row by row, and an empty table gives an
    empty result.  Only the id and the text of ``docs`` are read.  The order
    of the rules is measured on at most ``sample_rows`` rows; every row is
    then judged by all the rules it reaches.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (profile(docs, id_col, text_col)
            .select(F.col("id").alias(id_col), *counts, base_failed().alias("base_failed"),
                    verdict(docs, id_col, text_col, sample_rows).alias("rejected_by"))
            .withColumn("kept", F.col("rejected_by").isNull()))


def drop_unfit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` without the rows that a rule rejects, all columns kept.

    The rules follow each other, and each one makes only the counts that it
    reads, for the documents that are left.  Null and empty texts are
    rejected.  Null and repeated ids don't matter; repeated rows share their
    fate.  An empty table stays empty.
    """
    rejects = rules()
    for name in cheapest_first(docs, rejects, id_col, text_col, sample_rows):
        judged = profile(docs, id_col, text_col).select("row", rejects[name].alias("rejected"), F.monotonically_increasing_id().alias("n"))
        # A filter on row numbers stays above the counts; below, they would be made anew at each use.
        docs = judged.where("not rejected and n >= 0").select("row.*")
    return docs


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return apply_rules(table(spark, data_dir, "documents")).drop("rejected_by")
