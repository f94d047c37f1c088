"""Near-duplicate detection with SetSketch registers, settled on the full shingle sets.

Each document's distinct 5-word shingles are summed up by registers: for each
of many hash functions the smallest value over the set, rounded down on an
exponential grid.  The work then goes from cheap to exact:

1. Documents with the same set become one class, pre-aggregated where they
   are read, so thousands of copies cost one row per task.
2. Bands of registers are compared by equality.  Classes that share a band
   fall into one neighbourhood (a connected component of the band graph).
3. Within a neighbourhood, cut into blocks of bounded size, the likelihood
   of the similarity given both registers and set sizes rules out most
   pairs.  The rest are compared on their full sets, and pairs already
   connected are skipped.
4. The confirmed links are joined into components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.components import components
from ratewise.llm.tables import kept_rows, likely_rows, stored, table
from ratewise.llm.words import shingles

# 28 bands of 5 registers find a pair of similarity 0.8 with probability 0.99998.
BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
BASE = 1.001                     # ratio of neighbouring grid values
TOP = (1 << 16) - 1              # registers are cut off at 0 and here
BLOCK_SHINGLES = 1_000_000       # shingles and documents per block, about
BLOCK_DOCUMENTS = 800
SLACK = 5                        # standard errors by which an estimate may fall short before a pair is ruled out
_random = np.random.default_rng(7)
XORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes; those of a union are the element-wise maximum."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        part = hashes[at:at + 512, None] ^ XORS
        part *= FACTORS
        np.minimum(smallest, part.min(axis=0), out=smallest)
    uniform = (smallest.astype(np.float64) + 1) / 2.0 ** 64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 2.0 ** -53))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype("<u2")


def may_reach(similarity: float, one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Which of ``others`` have their most likely similarity with ``one`` at ``similarity`` or above.

    Given the set sizes, the chances that one register is larger, smaller or
    equal depend on the similarity alone.  The likelihood of the counts seen
    has a single peak, so its slope at ``similarity`` tells the side.
    """
    larger, smaller = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u, v = n_one / (n_one + n_others), n_others / (n_one + n_others)
    x, y = u - v * similarity, v - u * similarity
    possible = (x > 0) & (y > 0)  # else the sizes differ too much
    x, y, step = np.where(possible, x, 0.5), np.where(possible, y, 0.5), (BASE - 1) / BASE
    chance = lambda z: -np.log1p(-z * step) / np.log(BASE)
    rate = lambda z: step / np.log(BASE) / (1 - z * step)
    rest = np.maximum(1 - chance(x) - chance(y), 1e-12)
    slope = (equal * (v * rate(x) + u * rate(y)) / rest
             - larger * v * rate(x) / chance(x) - smaller * u * rate(y) / chance(y))
    return possible & (slope >= 0)


def linked_within(ids: list, sets: list[np.ndarray], registers: np.ndarray, side: np.ndarray,
                  percent: int) -> list[tuple]:
    """(id, smallest id connected with it) inside one block, or across the two sides of a pair of blocks."""
    sizes = np.array([len(s) for s in sets])
    order = np.cumsum(sizes)[:-1]
    values, local = np.unique(np.concatenate(sets), return_inverse=True)
    local, seen = np.split(local, order), np.zeros(len(values), bool)
    group = np.arange(len(ids))
    lowest = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    across = side.min() != side.max()
    for k in range(len(ids) - 1):
        later = k + 1 + np.flatnonzero((group[k + 1:] != group[k]) & ((side[k + 1:] != side[k]) | (not across)))
        if not len(later):
            continue
        later = later[may_reach(lowest, registers[k], sizes[k], registers[later], sizes[later])]
        seen[local[k]] = True
        for other in later:
            if group[other] != group[k]:
                common = np.count_nonzero(seen[local[other]])
                if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                    group[group == group[other]] = group[k]
        seen[local[k]] = False
    smallest = {}
    for number, doc in zip(group, ids):
        smallest[number] = min(doc, smallest.get(number, doc))
    return [(doc, smallest[number]) for number, doc in zip(group, ids) if smallest[number] != doc]


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, set_key (a 128-bit digest of the shingle set) and registers of every document."""
    schema = docs.select(F.col(id_col).alias("id"), F.lit(0).cast("bigint").alias("n_shingles"),
                         F.lit(b"").alias("set_key"), F.lit(b"").alias("registers")).schema

    def summed(batches):
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                ["id", "n_shingles", "set_key", "registers"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(summed, schema)


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """(node, root): classes connected by bands of equal registers."""
    width = 2 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(band), F.substring("registers", 1 + band * width, width)) for band in range(BANDS)])
    bands = classes.select("id", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return components(bands.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))


def confirmed_links(docs: DataFrame, classes: DataFrame, areas: DataFrame, id_col: str, text_col: str,
                    percent: int) -> DataFrame:
    """(a, b) links between classes, enough to connect all whose full sets are similar."""
    areas = areas.unionByName(areas.select(F.col("root").alias("node"), "root").distinct())
    members = classes.join(areas, F.col("id") == F.col("node")).select("id", "n_shingles", "registers", "root")
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = likely_rows(texts, "id", members.select("id"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "root").withColumn("block", block)
             .join(texts, "id").dropDuplicates(["id"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "id", "registers", "text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        registers = np.frombuffer(b"".join(group["registers"]), "<u2").reshape(-1, REGISTERS)
        found = linked_within(list(group["id"]), [shingles(t) for t in group["text"]], registers,
                              group["block"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"])

    kind = docs.schema[id_col].dataType.simpleString()
    return dealt.groupBy("root", "one", "two").applyInPandas(compare, f"a {kind}, b {kind}")


def near_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets share at least
    ``percent`` of their union.  ``component_id`` is the smallest id
    reachable over links, and the document with that id is kept.  A text of
    fewer than five words is one shingle.  A null, empty or blank text has
    none and is linked with nothing.  A row without an id is linked with
    nothing either; its ``component_id`` is null and it is kept.  Ids should
    be unique: rows that share one are taken for the same document.  An empty
    table gives an empty result, and further columns are ignored.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    linkable = signed.where("n_shingles > 0 and id is not null")
    classes = stored(linkable.groupBy("set_key", "n_shingles", "registers").agg(F.min("id").alias("id")), "classes")
    links = confirmed_links(docs, classes, neighbourhoods(classes), id_col, text_col, percent)
    roots = components(links)
    first = (classes.join(roots, F.col("id") == F.col("node"), "left")
             .select("set_key", F.coalesce("root", "id").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (signed.join(first, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near copies, all columns kept.

    That is the row with the smallest id, or one of them if ids are missing or
    repeat.  Texts without a word have no copies and all stay.  An empty table
    stays empty.
    """
    return kept_rows(docs, lambda rows, row: near_dedup(rows, row, text_col, percent), id_col)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies, at a similarity of 0.85."""
    return near_dedup(table(spark, data_dir, "documents"))
