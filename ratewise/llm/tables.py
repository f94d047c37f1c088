"""Reading, storing and filtering document tables, shared by the operators of this package."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    What follows starts from the written files, so it neither repeats the
    work before nor depends on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def likely_rows(docs: DataFrame, id_col: str, ids: DataFrame, slots: int = 1 << 24) -> DataFrame:
    """``docs`` without most rows whose id is not in ``ids`` (one column), so that a join moves fewer texts.

    Ids are marked in a bit table of fixed size: at most ``slots / 64`` rows,
    whatever the number of ids.  Some other rows pass too, so a join follows.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(slots))
    marks = (ids.select(slot(F.col(ids.columns[0])).alias("slot"))
             .select(F.expr("slot div 64").alias("_cell"), F.expr("shiftleft(1L, int(slot % 64))").alias("bit"))
             .groupBy("_cell").agg(F.bit_or("bit").alias("_bits")))
    own = slot(docs[id_col])
    return docs.join(F.broadcast(marks), (F.floor(own / 64) == F.col("_cell"))
                     & (F.getbit("_bits", (own % 64).cast("int")) == 1), "left_semi")


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], id_col: str) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    ``judge`` takes a table and the name of its id column, and returns ids and
    ``kept``.  Where an id is missing or repeats, it can't tell rows apart, so
    the table is stored with a number for each row, which then serves as id.
    """
    row, ids = id_col, docs.groupBy(id_col).count()
    if not ids.where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        row = "_row_number"
        docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    kept = judge(docs, row).where("kept").select(F.col(row).alias("_kept_row"))
    return docs.join(kept, F.col(row) == F.col("_kept_row"), "left_semi").drop("_row_number")
