"""Exact de-duplication: documents are grouped by a 128-bit hash of their text, and bytes settle each group.

Two passes.  The first reduces every text to its digests.  The second reads
only the texts whose hash occurs more than once and groups them by hash and
text together, so two texts that merely share a hash are never merged.  That
grouping is pre-aggregated where the rows are read: a text copied millions of
times costs one row per task, whatever its share of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import ascii_lower, kept_rows, likely_rows, stored, table


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                hash_of=F.md5) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text equals an empty one.  Of equal texts the row with the smallest id
    stays, or the largest with ``keep='largest'``.  A null id is never
    preferred to a filled one.  Rows that repeat an id and its text count
    as members of the group and share its outcome.  An empty table gives an
    empty result, and further columns of ``docs`` are ignored.
    ``hash_of`` makes the grouping hash from the text column.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("body"))
    ledger = stored(texts.select("id", F.unhex(hash_of("body")).alias("hash"),
                                 F.unhex(F.sha2("body", 256)).alias("sha256")), "text-digests")

    repeated = ledger.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    suspects = ledger.join(repeated, "hash", "left_semi").select(F.col("id").alias("s_id")).distinct()
    same_bytes = (likely_rows(texts, "id", suspects).join(suspects, F.col("id").eqNullSafe(F.col("s_id")), "left_semi")
                  .withColumn("hash", F.unhex(hash_of("body")))
                  .groupBy("hash", "body")
                  .agg(F.count(F.lit(1)).alias("group_size"), best("id").alias("keep_id"))
                  .select("hash", F.unhex(F.sha2("body", 256)).alias("sha256"), "group_size", "keep_id"))
    keep_id = F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("id"))
    return (ledger.join(same_bytes.where("group_size > 1"), ["hash", "sha256"], "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("sha256")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept.

    That is the row with the smallest id, or one of them if ids are missing or
    repeat.  Null and empty texts are one text.  An empty table stays empty.
    """
    return kept_rows(docs, lambda rows, row: exact_dedup(rows, row, text_col), id_col)


def newest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier text; the copy with the largest id, the newest, stays."""
    return exact_dedup(table(spark, data_dir, "documents"), keep="largest")
