"""What is sold where: sellable products, their sheet of attributes, and listings.

A *listing* is one product offered at one branch.  Rules of levels 1-6 depend
only on the product, so the product-level *sheet* (keys, hierarchy ids,
display names, representative barcode) is built once and joined to the much
larger assortment only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.catalog import Catalog

K = ["company_id", "product_id"]
SELLABLE_STATUSES = (0, 2)
COUNTING_GROUP = 1

HIERARCHY_IDS = ["family_id", "brand_id", "category_id", "line_id"]
NAME_COLUMNS = ["manufacturer", "family", "category", "line"]

# Product-level columns of a listing, in output order (listing adds branch_id).
SHEET_COLUMNS = [
    "company_id", "product_id", "description", "manufacturer_id",
    *HIERARCHY_IDS, "manufacturer", "brand", "family", "category", "line", "barcode",
]
LISTING_COLUMNS = ["company_id", "branch_id", *SHEET_COLUMNS[1:]]


def known_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose key columns are all non-NULL (a NULL key joins nothing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sellable_products(products: DataFrame, statuses=SELLABLE_STATUSES) -> DataFrame:
    """Products rows with a sellable status, keyed and projected for listing."""
    return (known_keys(products, *K)
            .where(F.col("status").isin(*statuses))
            .select(*K, "description", "manufacturer_id"))


def min_barcode(barcodes: DataFrame) -> DataFrame:
    """One representative barcode per product: the least barcode text.

    Text order is by character code, so '10' sorts before '9'.  Runs as a
    partial (map-side) then final aggregate.
    """
    return (known_keys(barcodes, *K, "barcode")
            .groupBy(*K)
            .agg(F.min("barcode").alias("barcode")))


def group_role_plans(role_plans: DataFrame, group: int = COUNTING_GROUP) -> DataFrame:
    """Distinct (company, role, plan) assignments of the economic group that counts."""
    return (known_keys(role_plans, "company_id", "role_id", "plan_id")
            .where(F.col("group_id") == group)
            .select("company_id", "role_id", "plan_id")
            .distinct())


def product_variants(cat: Catalog, tasks: int | None = None) -> DataFrame:
    """The product sheet without barcodes.

    Each product_tree and product_names row of a key yields its own variant,
    so a product with two differing tree rows has two sheet rows.  All joins
    are on (company_id, product_id), so the inputs are shuffled once and the
    joins and the de-duplication share that partitioning.  ``tasks`` says how
    many tasks share the products; without it their size in bytes decides.
    """
    tree = known_keys(cat.product_tree, *K).select(*K, *HIERARCHY_IDS)
    names = known_keys(cat.product_names, *K).select(*K, *NAME_COLUMNS)
    products = sellable_products(cat.products)
    return ((products.repartition(tasks, *K) if tasks else products)
            .join(tree, K, "left")
            .join(names, K, "left")
            .withColumn("brand", F.lit(None).cast("string"))
            .distinct())


def product_sheet(cat: Catalog, tasks: int | None = None) -> DataFrame:
    """Distinct product-level listing attributes of every sellable product."""
    barcodes = cat.barcodes.repartition(tasks, *K) if tasks else cat.barcodes
    return product_variants(cat, tasks).join(min_barcode(barcodes), K, "left").select(*SHEET_COLUMNS)


def placements(assortment: DataFrame) -> DataFrame:
    """Assortment rows with known keys: (company_id, branch_id, product_id)."""
    return known_keys(assortment, "company_id", "branch_id", "product_id").select(
        "company_id", "branch_id", "product_id")


def listed_products(cat: Catalog) -> DataFrame:
    """Every distinct listing: a branch's sellable product with its sheet row.

    The assortment is de-duplicated before the join, so the join output is
    distinct without a second pass over the wide rows.
    """
    listed = placements(cat.assortment).distinct()
    return listed.join(product_sheet(cat), K, "inner").select(*LISTING_COLUMNS)
