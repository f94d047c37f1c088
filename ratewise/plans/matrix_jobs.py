"""Rate jobs: the matrix, lookups, sheets built on it, and rule audits.

Lookup jobs take their parameters as keyword arguments; called with only a
session and a data folder they use the default branch and roles and a
sample key taken from the data (the least listed product, or the least
barcode shared by two products).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.identifiers import DEFAULT_BRANCH, DEFAULT_ROLES
from ratewise.operators import redundancy, reports
from ratewise.operators.audits import catalog_cells
from ratewise.operators.listing import placements, sellable_products
from ratewise.operators.lookup import lookup_by_barcode, lookup_by_code
from ratewise.operators.precedence import (
    MATRIX_COLUMNS, candidate_rules, rate_cells, rate_matrix as matrix_of, rival_candidates,
    rule_candidates as candidates_of,
)
from ratewise.sources.catalog import Catalog
from ratewise.sources.store import current_version, output_root, publish_version


def rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_of(Catalog.load(spark, data_dir))


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates_of(Catalog.load(spark, data_dir))


def branch_rate_sheet(spark: SparkSession, data_dir: str, branch: int = DEFAULT_BRANCH,
                      roles=DEFAULT_ROLES) -> DataFrame:
    return reports.branch_rate_sheet(Catalog.load(spark, data_dir), branch, roles)


def _sample_code(cat: Catalog, branch: int) -> str:
    """The least sellable product listed at ``branch`` (one scalar)."""
    listed = placements(cat.assortment).where(F.col("branch_id") == branch) \
        .join(sellable_products(cat.products), ["company_id", "product_id"], "left_semi")
    row = listed.agg(F.min("product_id")).first()
    return str(row[0] if row and row[0] is not None else 0)


def _sample_barcode(cat: Catalog) -> str:
    """The least all-digit barcode carried by two products, else the least barcode."""
    digits = cat.barcodes.where(reports.all_digits(F.col("barcode")))
    shared = (digits.select("barcode", "company_id", "product_id").distinct()
              .groupBy("barcode").count().where(F.col("count") >= 2)
              .agg(F.min("barcode")).first()[0])
    return shared or digits.agg(F.min("barcode")).first()[0] or "0"


def rate_lookup_by_code(spark: SparkSession, data_dir: str, code: str | None = None,
                        branch: int = DEFAULT_BRANCH, roles=DEFAULT_ROLES) -> DataFrame:
    cat = Catalog.load(spark, data_dir)
    return lookup_by_code(cat, code if code is not None else _sample_code(cat, branch), branch, roles)


def rate_lookup_by_barcode(spark: SparkSession, data_dir: str, barcode: str | None = None,
                           branch: int = DEFAULT_BRANCH, roles=DEFAULT_ROLES) -> DataFrame:
    cat = Catalog.load(spark, data_dir)
    return lookup_by_barcode(cat, barcode if barcode is not None else _sample_barcode(cat), branch, roles)


def rate_matrix_subset(spark: SparkSession, data_dir: str, branches=None, roles=None) -> DataFrame:
    """The matrix for the given branches and roles; an absent list means all."""
    return reports.rate_matrix_subset(Catalog.load(spark, data_dir), branches, roles)


def publish_matrix(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the full matrix as a new snapshot partitioned by branch and publish it atomically.

    Returns the stored snapshot read back, so the result is what readers see.
    """
    path = publish_version(matrix_of(Catalog.load(spark, data_dir)), root, ["branch_id"])
    return spark.read.parquet(path).select(*MATRIX_COLUMNS)


def rate_matrix_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_matrix(spark, data_dir, f"{output_root(spark)}/rate_matrix_snapshot")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The currently published matrix snapshot under ``root``, if any."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def barcode_rate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.barcode_rate_sheet(Catalog.load(spark, data_dir))


def product_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_rate_cards(rate_cells(Catalog.load(spark, data_dir)))


def default_roles_wide_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog.load(spark, data_dir)
    return reports.default_roles_wide_sheet(rate_cells(cat, DEFAULT_ROLES))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_report(rate_matrix(spark, data_dir))


def branch_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_rate_summary(rate_cells(Catalog.load(spark, data_dir)))


def level_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_win_counts(rate_cells(Catalog.load(spark, data_dir)))


def cross_branch_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_branch_rate_spread(rate_cells(Catalog.load(spark, data_dir)))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_rate_quantiles(rate_cells(Catalog.load(spark, data_dir)))


def tie_break_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tie_break_cases(rival_candidates(Catalog.load(spark, data_dir)))


def shadowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shadowed_rules(candidate_rules(Catalog.load(spark, data_dir)))


def null_or_zero_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_or_zero_winners(rule_candidates(spark, data_dir))


def company_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_collisions(rival_candidates(Catalog.load(spark, data_dir)))


def branch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Catalog.load(spark, data_dir)
    return reports.branch_coverage(catalog_cells(cat), rate_cells(cat))


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return redundancy.redundant_rules(Catalog.load(spark, data_dir))


def thinned_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """A leaner rule set under which every rate stays as it is."""
    return redundancy.thinned_rules(Catalog.load(spark, data_dir))
