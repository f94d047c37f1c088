"""How differently the sources of a language use its words: per pair of sources, and the words each overuses.

Every source is a column of word rates over the language's vocabulary.  Most
words are rare, so most columns repeat a few values.  The vocabulary is
reordered until equal counts stand together, each column is kept as runs of
one value, and two columns are compared run by run: where a run of each
overlaps, the difference counts as often as the overlap is long.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.language_model import small_parts
from ratewise.llm.tables import stored, table
from ratewise.llm.terms import term_table

MIN_DOCS = 30          # documents of the language that must hold a word for it to count
TOP_TERMS = 50         # overused words reported per source
BLOCK_SOURCES = 64     # sources on either side of one task's comparisons, about
BLOCK_CELLS = 1 << 22  # words times sources in one task, about
FLUSH_TERMS = 200_000  # distinct words that a task counts before it passes them on


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each word, and the documents that hold it."""
    letters = term_table()
    types = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "docs": pa.int64()}

    def rows_of(counts, holders):
        term, n, held = [], [], []
        for group, terms in counts.items():
            term += terms
            n += terms.values()
            held += map(holders[group].__getitem__, terms)
        group = np.repeat(np.arange(len(counts)), [len(terms) for terms in counts.values()])
        lang, source = (pa.array(names, pa.string()).take(pa.array(group)) for names in zip(*counts))
        columns = [lang, source, *(pa.array(c, types[k]) for k, c in (("term", term), ("n", n), ("docs", held)))]
        return pa.RecordBatch.from_arrays(columns, list(types))

    def count(batches):
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in (part for whole in batches for part in small_parts(whole)):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = text.encode().translate(letters).split()
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > FLUSH_TERMS:
                yield rows_of(counts, holders)
                counts, holders = defaultdict(Counter), defaultdict(Counter)
        if any(counts.values()):
            yield rows_of(counts, holders)

    return (docs.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def rate(count: str, total: str) -> Column:
    """A word's rate in billionths, rounded down, plus one; exact for counts of any size."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * cast({count} + 5 as decimal(20, 0))"
                  f" div cast(greatest({total} + 5 * terms, 1) as decimal(20, 0))")


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The end of each run of equal values, and its value."""
    ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, len(column))
    return ends, column[ends - 1]


def compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of absolute differences of two columns given as runs."""
    ends = np.union1d(a[0], b[0])
    gaps = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int(gaps @ np.diff(ends, prepend=0))


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a left and a right source over the words of one block.

    A row without a term introduces a source with the rate of the words that
    it lacks, the others hold the rate of one word.
    """
    heads = rows[rows["term"].isna()].drop_duplicates(["source"]).sort_values("source", ignore_index=True)
    cells = rows[rows["term"].notna()].drop_duplicates(["source", "term"])
    word, words = pd.factorize(cells["term"])
    columns = np.repeat(heads["p"].to_numpy(np.int64)[:, None], len(words), axis=1)
    columns[np.searchsorted(heads["source"], cells["source"]), word] = cells["p"]
    found = []
    if len(words):
        largest_last = np.argsort(columns.sum(axis=1), kind="stable")
        columns = columns[:, np.lexsort(columns[largest_last])]
        packed = [runs(column) for column in columns]
    left, right, lacking = heads["block"] == rows["left"].iloc[0], heads["block"] == rows["right"].iloc[0], heads["p"]
    for a in np.flatnonzero(left):
        for b in np.flatnonzero(right):
            if a < b or heads["block"][a] != heads["block"][b]:
                value = compare_runs(packed[a], packed[b]) if len(words) else 0
                found.append((heads["source"][a], heads["source"][b], value, len(words), abs(int(lacking[a]) - int(lacking[b]))))
    return pd.DataFrame(found, columns=["source", "item", "value", "words", "gap"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """One row per source and other source of its language (part ``pair``), and per overused word (part ``term``).

    The vocabulary of a language is every word in at least ``min_docs`` of its
    documents.  A word's rate in a source is 1 + floor(10^9 * (count + 5) /
    (all counts + 5 * vocabulary size)).  ``value`` is, for a pair, the sum of
    the rates' absolute differences over the vocabulary and, for a word, how
    far its rate exceeds that in the whole language; of these only the
    ``top_terms`` largest are returned.  ``rank`` orders each source's rows of
    a part by falling value, then by item.

    A null text, language or source counts as ''.  A source without words
    takes part with the least rate for every word; a language without a
    vocabulary gives pairs of value 0.  A language with one source has no
    pairs, and an empty table gives no rows.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    docs = docs.select(text(text_col).alias("text"), text(lang_col).alias("lang"), text(source_col).alias("source"))
    counts = stored(count_terms(docs), "source-terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n"))
    counts = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "source-words")

    # Sizes per source and per language; a source without words of the vocabulary has a total of 0.
    groups = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources")).join(
        counts.groupBy("lang").agg(F.count_distinct("term").alias("terms")), "lang", "left").fillna(0, ["terms"])
    groups = stored(groups.join(langs, "lang"), "sources")
    rated = (counts.join(groups, ["lang", "source"])
             .withColumn("p", rate("n", "total")).withColumn("q", rate("lang_n", "lang_total")))

    overused = rated.where("p > q").select("lang", "source", F.lit("term").alias("part"),
                                           F.col("term").cast("string").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = source_pairs(groups, rated)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (overused.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("rank", F.row_number().over(by_value))))


def source_pairs(groups: DataFrame, rated: DataFrame) -> DataFrame:
    """Both directions of every pair of sources of one language, with the sum of differences as ``value``.

    Words are dealt over blocks of bounded size by hash, and sources over
    blocks of about BLOCK_SOURCES; a task compares two blocks of sources over
    one block of words, and the sums are added up.
    """
    side = F.least("sources", F.lit(2 * BLOCK_SOURCES))
    blocks = F.ceil(F.greatest(F.col("terms") * side, F.lit(1)) / BLOCK_CELLS)
    of_source = lambda df: df.withColumn("blocks", F.ceil(F.col("sources") / BLOCK_SOURCES)).withColumn(
        "block", F.pmod(F.xxhash64("source"), "blocks"))
    heads = of_source(groups).select("lang", "source", "block", "blocks", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("part"),
                                     F.lit(None).cast("binary").alias("term"), rate("0", "total").alias("p"))
    cells = of_source(rated).select("lang", "source", "block", "blocks", F.pmod(F.xxhash64("term"), blocks).alias("part"), "term", "p")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    dealt = (heads.unionByName(cells).select("*", other)
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    one_way = (dealt.groupBy("lang", "part", "left", "right")
               .applyInPandas(lambda key, rows: compare_block(rows).assign(lang=key[0]),
                              "source string, item string, value bigint, words bigint, gap bigint, lang string")
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("words").alias("words"), F.max("gap").alias("gap"))
               .join(groups.select("lang", "terms").distinct(), "lang")
               .withColumn("value", F.col("value") + F.col("gap") * (F.col("terms") - F.col("words"))))
    names = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return (one_way.select("lang", "value", names.alias("names"))
            .select("lang", "names.source", F.lit("pair").alias("part"), "names.item", "value"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of the documents use each language alike, and which words each source overuses."""
    return source_divergence(table(spark, data_dir, "documents"))
