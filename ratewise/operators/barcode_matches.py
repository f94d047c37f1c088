"""Stored barcodes that a fruitless search probably meant: the same number, or one wrong digit.

Two numbers of equal length differ in one digit exactly when leaving out that
digit makes them equal.  So each number is written once per digit with that
digit blanked, and the join is on equal texts; no pair is compared otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.identifiers import ascii_digits, request_mode


def number_of(digits: Column) -> Column:
    return F.regexp_replace(digits, "^0+", "")


def fruitless_searches(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """(search_key, requests): searched barcodes that equal no stored text, with the number of requests."""
    searched = requests.where(request_mode(F.col("code_raw"), F.col("barcode_raw")) == "barcode").select(
        "request_id", ascii_digits(F.col("barcode_raw")).alias("search_key")).distinct()
    return (searched.groupBy("search_key").agg(F.count_distinct("request_id").alias("requests"))
            .join(stored.select(F.col("barcode").alias("search_key")), "search_key", "left_anti"))


def one_digit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(number, near): numbers of ``left`` and ``right`` (one column each, distinct) that differ in exactly one digit.

    Only lengths that both sides have are written out, which spares pasted
    texts with thousands of digits.
    """
    def blanked(numbers: DataFrame, name: str) -> DataFrame:
        places = F.transform(F.sequence(F.lit(1), F.length(name)),
                             lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.lit("*"), F.substring(F.col(name), i + 1, F.length(name))))
        return numbers.select(name, F.explode(places).alias("blanked"))

    left, right = left.toDF("number").where("number != ''"), right.toDF("near").where("near != ''")
    lengths = right.select(F.length("near").alias("size")).distinct()
    left = left.join(lengths, F.length("number") == F.col("size"), "left_semi")
    return blanked(left, "number").join(blanked(right, "near"), "blanked").where("number != near").select("number", "near")


def barcode_match_suggestions(requests: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Every fruitless search with each stored barcode that it probably meant, and why.

    Leading zeros and anything but digits are left out of the comparison.
    """
    stored = barcodes.where(F.col("barcode").rlike("[0-9]")).select("barcode").distinct()
    searches = fruitless_searches(requests, barcodes.select("barcode").distinct()).withColumn("number", number_of(F.col("search_key")))
    stored = stored.withColumn("near", number_of(ascii_digits(F.col("barcode"))))
    apart = one_digit_apart(searches.select("number").distinct(), stored.select("near").distinct())
    same = searches.join(stored, searches["number"] == stored["near"]).withColumn("reason", F.lit("same_number"))
    near = searches.join(apart, "number").join(stored, "near").withColumn("reason", F.lit("one_digit"))
    columns = ["search_key", "barcode", "reason", "requests"]
    return same.select(*columns).unionByName(near.select(*columns))
