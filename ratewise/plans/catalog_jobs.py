"""Catalog jobs: load and check the catalog, and audit its dirt.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; jobs that also store results write under the shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import fold_accents as fold, match_key
from ratewise.operators import audits
from ratewise.operators.listing import (
    group_role_plans as plan_assignments, listed_products as listings, min_barcode as least_barcode,
)
from ratewise.sources.catalog import CATALOG_TABLES, Catalog, read_table, table_path
from ratewise.sources.store import run_folder

# Key columns per catalog table, for the NULL-key count of the load report.
KEY_COLUMNS = {
    "products": ["company_id", "product_id"],
    "assortment": ["company_id", "branch_id", "product_id"],
    "product_tree": ["company_id", "product_id"],
    "product_names": ["company_id", "product_id"],
    "barcodes": ["company_id", "product_id", "barcode"],
    "role_plans": ["group_id", "company_id", "role_id", "plan_id"],
    "job_roles": ["company_id", "role_id"],
    "commission_rules": ["company_id", "plan_id", "priority", "match_id"],
}
ORPHAN_CHECKED = ("assortment", "product_tree", "product_names", "barcodes", "commission_rules")


def load_report(cat: Catalog) -> DataFrame:
    """Rows, repeated rows, NULL-key rows and orphan rows of each catalog table.

    Each table is grouped on all of its columns once (repeats collapse into a
    count), and orphan rows come from an anti join; the partial counts of all
    tables are stacked and summed per table name.
    """
    known = cat.products.where(F.col("company_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("company_id", "product_id").distinct()
    zero = F.lit(0).cast("bigint")
    parts = []
    for name in CATALOG_TABLES:
        df = getattr(cat, name)
        null_key = F.lit(False)
        for c in KEY_COLUMNS[name]:
            null_key = null_key | F.col(c).isNull()
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.select(
            F.lit(name).alias("table_name"), F.col("_n").alias("row_count"),
            F.lit(1).cast("bigint").alias("distinct_rows"),
            F.when(null_key, F.col("_n")).otherwise(zero).alias("null_key_rows"),
            zero.alias("orphan_rows")))
        if name in ORPHAN_CHECKED:
            keyed = df if name != "commission_rules" else \
                df.where(F.col("priority") == 1).withColumnRenamed("match_id", "product_id")
            parts.append(keyed.where(F.col("company_id").isNotNull() & F.col("product_id").isNotNull())
                         .join(known, ["company_id", "product_id"], "left_anti")
                         .select(F.lit(name).alias("table_name"), zero.alias("row_count"),
                                 zero.alias("distinct_rows"), zero.alias("null_key_rows"),
                                 F.lit(1).cast("bigint").alias("orphan_rows")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    totals = stacked.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in
                                                 ("row_count", "distinct_rows", "null_key_rows", "orphan_rows")])
    return totals.select(
        "table_name", "row_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_key_rows",
        F.when(F.col("table_name").isin(*ORPHAN_CHECKED), F.col("orphan_rows")).alias("orphan_rows"))


def load_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the eight tables with their declared schemas, store typed copies, report dirt.

    Reading fails on any type mismatch.  Copies go to ``out_dir/<table>``;
    the report is computed from the stored copies.
    """
    for name in CATALOG_TABLES:
        read_table(spark, data_dir, name).write.mode("errorifexists").parquet(table_path(out_dir, name))
    return load_report(Catalog.load(spark, out_dir))


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir, run_folder(spark, "catalog"))


def min_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_barcode(read_table(spark, data_dir, "barcodes"))


def group_role_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_assignments(read_table(spark, data_dir, "role_plans"))


def listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(Catalog.load(spark, data_dir))


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.shared_barcodes(read_table(spark, data_dir, "barcodes"))


def barcode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.barcode_quality(read_table(spark, data_dir, "barcodes"))


def products_without_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.products_without_barcode(Catalog.load(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.orphan_rows(Catalog.load(spark, data_dir))


def product_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.product_key_conflicts(read_table(spark, data_dir, "products"))


def hierarchy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.hierarchy_gaps(Catalog.load(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.label_variants(Catalog.load(spark, data_dir))


def rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rule_profile(read_table(spark, data_dir, "commission_rules"))


def unnamed_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unnamed_roles(Catalog.load(spark, data_dir))


def role_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.role_plan_conflicts(read_table(spark, data_dir, "role_plans"))


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.plan_coverage(Catalog.load(spark, data_dir))


def unmatched_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_rules(Catalog.load(spark, data_dir))


def commission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.commission_gaps(Catalog.load(spark, data_dir))


NAME_KEYS = {"manufacturer": "manufacturer_key", "family": "family_key",
             "category": "category_key", "line": "line_key"}


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-free copies of every product_names row's four names."""
    names = read_table(spark, data_dir, "product_names")
    return names.select("company_id", "product_id", *[fold(F.col(c)).alias(c) for c in NAME_KEYS])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys (folded, trimmed, lower case) for every product_names row's four names."""
    names = read_table(spark, data_dir, "product_names")
    return names.select("company_id", "product_id",
                        *[match_key(F.col(c)).alias(key) for c, key in NAME_KEYS.items()])
