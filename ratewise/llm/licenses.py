"""Finds licence notices in documents, with DataFrame functions alone.

A notice and a text are compared as 5-word shingles.  Each notice has one
MinHash value per hash function; the shingle behind it is the notice's anchor
for that function.  A text window as long as the notice can share the value
only if it holds the anchor, so windows are cut around anchors alone, and
texts without any anchor are done after one look.  Every function is a band of
its own: a window that holds at least 0.8 of a notice's shingles, and so has a
similarity of at least 0.66, shares one of 16 values with a probability above
0.9999999.  The shingles themselves then decide.  A notice of fewer than five
words is one shingle of its own length.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import stored, table

SHINGLE = 5
FUNCTIONS = 16
CONTAINED = 0.8

# Short notices by which texts name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "All-Rights-Reserved": "All rights reserved.",
}
TEXTS = Path(__file__).with_name("license_texts")  # full licence texts, one file per licence


def known_notices() -> list[tuple[str, str]]:
    """(license, text) of the short notices and the full licence texts."""
    return [*NOTICES.items(), *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))]


def word_list(text: Column) -> Column:
    """The words of a text: letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def shingle_hashes(size: int = SHINGLE) -> Column:
    """The hashes of all ``size``-word shingles of the column ``words``, in order."""
    last = F.size("words") - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(size)]))).otherwise(F.array().cast("array<bigint>"))


def notice_shingles(notices: DataFrame) -> DataFrame:
    """One row per distinct notice with a word: notice (a number), license, size (words a shingle), shingles, distinct."""
    hashes = F.when(F.size("words") >= SHINGLE, shingle_hashes())
    for size in range(1, SHINGLE):
        hashes = hashes.when(F.size("words") == size, shingle_hashes(size))
    return (notices.select("license", word_list(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
            .select(F.xxhash64("license", "words").alias("notice"), "license",
                    F.least(F.size("words"), F.lit(SHINGLE)).alias("size"), hashes.alias("shingles"))
            .withColumn("distinct", F.size(F.array_distinct("shingles"))))


def notice_families(notices: DataFrame) -> dict[int, int]:
    """Each notice's family: those that share a third of their shingles, such as two versions of a licence."""
    family = {row[0]: row[0] for row in notices.select("notice").collect()}
    one = notices.select("notice", F.col("distinct").alias("n"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    other = one.select(F.col("notice").alias("other"), F.col("n").alias("m"), "shingle")
    pairs = (one.join(other, "shingle").where("notice < other").groupBy("notice", "other", "n", "m").count()
             .where("3 * count >= greatest(n, m)"))
    for a, b in pairs.select("notice", "other").collect():
        old, new = family[a], family[b]
        family = {notice: new if f == old else f for notice, f in family.items()}
    return family


def notice_bands(notices: DataFrame) -> DataFrame:
    """The notices once per hash function, with the function, its least value, the anchor and its place."""
    value = F.struct(F.xxhash64("function", "anchor").alias("least"), "anchor", "place")
    least = (notices.select("notice", F.posexplode("shingles").alias("place", "anchor"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(FUNCTIONS))).alias("function"))
            .groupBy("notice", "function").agg(F.min(value).alias("v")).select("notice", "function", "v.*"))
    return notices.join(least, "notice")


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per notice found: document id, ``license``, ``at_word`` and ``contained``.

    ``notices`` (license, text) is a short list, at most a few thousand rows,
    of short notices and full texts alike.  ``at_word`` is the window's first
    word, and ``contained`` the share of the notice's shingles in it.  Where
    windows of one notice, or of notices that are mostly alike, overlap, the
    fullest is reported, else the longest notice, else the first window.  A
    short notice inside a full text has a row of its own.  Texts without
    words, null texts and empty tables give no rows; repeated rows and null
    ids are treated like any other row, but equal findings of one id are
    reported once.
    """
    spark = docs.sparkSession
    notices = notices if notices is not None else spark.createDataFrame(known_notices(), "license string, text string")
    notices = stored(notice_shingles(notices), "notices")  # a later filter would make the hashes anew at each use
    families = spark.createDataFrame(list(notice_families(notices).items()), "notice bigint, family bigint")
    bands = notice_bands(notices.join(families, "notice"))
    anchors = {SHINGLE: []}
    for size, anchor in bands.select("size", "anchor").distinct().collect():
        anchors.setdefault(size, []).append(anchor)
    anchors = {size: F.lit(values).cast("array<bigint>") for size, values in anchors.items()}
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .select("id", word_list(F.col("text")).alias("words"))
             # A filter on row numbers stays above the hashes; below, they would be made anew at each use.
             .select("id", *[shingle_hashes(size).alias(f"hashes_{size}") for size in anchors],
                     F.monotonically_increasing_id().alias("row"))
             .where(reduce(or_, [F.arrays_overlap(f"hashes_{size}", values) for size, values in anchors.items()])
                    & (F.col("row") >= 0)))
    near = F.concat(*[
        F.filter(F.transform(f"hashes_{size}", lambda h, i: F.struct(i.alias("i"), h.alias("anchor"), F.lit(size).alias("size"))),
                 lambda s: F.array_contains(values, s["anchor"])) for size, values in anchors.items()])
    start = F.greatest(F.col("hit.i") - F.col("place"), F.lit(0))
    window = F.when(F.col("size") < SHINGLE, F.array("anchor")).otherwise(
        F.slice(f"hashes_{SHINGLE}", start + 1, F.size("shingles")))
    windows = (texts.select("id", f"hashes_{SHINGLE}", F.explode(near).alias("hit"))
               .join(F.broadcast(bands), (F.col("hit.anchor") == F.col("anchor")) & (F.col("hit.size") == F.col("size")))
               .select("id", "license", "notice", "family", "shingles", "distinct", "function", "least", start.alias("at_word"),
                       window.alias("window")))
    least = F.array_min(F.transform("window", lambda h: F.xxhash64("function", h)))
    share = F.size(F.array_intersect("shingles", "window")) / F.col("distinct")
    found = (windows.where(least == F.col("least")).withColumn("contained", share).where(F.col("contained") >= CONTAINED)
             .groupBy("id", "license", "notice", "family", "at_word")
             .agg(F.max("contained").alias("contained"), F.first(F.size("shingles")).alias("n")))
    # Windows of one place start within 0.4 of a notice's length of each other, those of the next place further on.
    in_order = Window.partitionBy("id", "family").orderBy("at_word", "notice")
    apart = F.col("at_word") - F.lag("at_word").over(in_order) > F.greatest("n", F.lag("n").over(in_order)) / 2
    found = found.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    best = found.withColumn("part", F.sum("apart").over(in_order)).groupBy("id", "family", "part").agg(
        F.max(F.struct("contained", "n", (-F.col("at_word")).alias("minus"), "license")).alias("best"))
    return best.select(F.col("id").alias(id_col), "best.license", (-F.col("best.minus")).cast("int").alias("at_word"),
                       F.col("best.contained").alias("contained"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(table(spark, data_dir, "documents"))
