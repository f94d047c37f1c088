"""Typed access to the commission catalog and the lookup log.

Every table is read with its declared schema, so a file whose column types
drift fails at read time instead of producing silently wrong joins.  Nothing
is declared unique or non-null: keys repeat and any column may be NULL, and
the operators downstream are written for that.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("manufacturer_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "assortment": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
    ]),
    "product_tree": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("family_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
    ]),
    "product_names": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "barcodes": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("barcode", T.StringType()),
    ]),
    "role_plans": T.StructType([
        T.StructField("group_id", T.IntegerType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("role_id", T.IntegerType()),
        T.StructField("plan_id", T.IntegerType()),
    ]),
    "job_roles": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("role_id", T.IntegerType()),
        T.StructField("role_name", T.StringType()),
    ]),
    "commission_rules": T.StructType([
        T.StructField("company_id", T.IntegerType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("rate", T.DecimalType(9, 4)),
    ]),
    "rule_versions": T.StructType([
        T.StructField("published_on", T.DateType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("rate", T.DecimalType(9, 4)),
    ]),
    "sold_items": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("sold_on", T.DateType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("role_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]),
    "lookup_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("forwarded_for", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("branch_raw", T.StringType()),
        T.StructField("roles_raw", T.StringType()),
        T.StructField("barcode_raw", T.StringType()),
        T.StructField("code_raw", T.StringType()),
    ]),
}

CATALOG_TABLES = (
    "products", "assortment", "product_tree", "product_names",
    "barcodes", "role_plans", "job_roles", "commission_rules",
)


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a declared column or carries another type."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: {found[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([field.name for field in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, checking its footer schema against the declaration.

    Parquet carries its own schema, so the check compares what is stored with
    what is declared and fails on any difference; only the declared columns
    are kept, which lets column pruning reach the scan.
    """
    return check_schema(spark.read.parquet(table_path(data_dir, name)), name)


@dataclass(frozen=True)
class Catalog:
    """The eight catalog relations as lazily-read DataFrames."""

    products: DataFrame
    assortment: DataFrame
    product_tree: DataFrame
    product_names: DataFrame
    barcodes: DataFrame
    role_plans: DataFrame
    job_roles: DataFrame
    commission_rules: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        return cls(**{name: read_table(spark, data_dir, name) for name in CATALOG_TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Catalog":
        """Build a catalog from DataFrames already in hand (tests, other sources)."""
        return cls(**{name: check_schema(frames[name], name) for name in CATALOG_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lookup log with its declared schema."""
    return read_table(spark, data_dir, "lookup_requests")
