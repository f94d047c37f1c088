"""Catalog and rule audits: dirt in the tables and rules that cannot or do not decide.

Every audit is a handful of aggregates and joins over the catalog; none
collects rows to the driver.  Sets per key (ids, companies, names) are built
with ``collect_set`` after de-duplication, so their size is bounded by the
distinct values of one key, never by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import match_key
from ratewise.operators.listing import (
    HIERARCHY_IDS, K, NAME_COLUMNS, SELLABLE_STATUSES, group_role_plans, known_keys,
    listed_products,
)
from ratewise.operators.precedence import LEVELS, candidate_listings, level_name
from ratewise.session import bounded_broadcast
from ratewise.sources.catalog import Catalog

CELL = ["branch_id", "role_id", "product_id"]


def _sorted_set(c: str) -> Column:
    return F.array_sort(F.collect_set(c))


def shared_barcodes(barcodes: DataFrame) -> DataFrame:
    """Barcodes carried by at least two distinct (company, product) pairs."""
    pairs = known_keys(barcodes, *K, "barcode").select("barcode", *K).distinct()
    return (pairs.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("products"),
                 _sorted_set("product_id").alias("product_ids"),
                 _sorted_set("company_id").alias("companies"))
            .where(F.col("products") >= 2))


def gs1_check_ok(code: Column) -> Column:
    """True when the last digit equals the GS1 check digit of the others.

    Data digits are weighted 3, 1, 3, 1 ... from the rightmost data digit; the
    check digit is (10 - sum mod 10) mod 10.
    """
    data = F.substring(code, 1, F.length(code) - 1)
    digits = F.transform(F.split(F.reverse(data), ""), lambda d: d.cast("int"))
    weighted = F.aggregate(
        F.zip_with(digits, F.sequence(F.lit(0), F.size(digits) - 1), lambda d, i: d * F.when(i % 2 == 0, 3).otherwise(1)),
        F.lit(0), lambda acc, x: acc + x)
    check = (F.lit(10) - weighted % 10) % 10
    return F.substring(code, -1, 1).cast("int") == check


def barcode_quality(barcodes: DataFrame) -> DataFrame:
    """Stored barcodes a scanner can never match or that fail the GS1 check digit."""
    b = F.col("barcode")
    issue = (F.when(b.isNull(), F.lit("null"))
             .when(b.rlike("[^0-9]"), F.lit("non_digit"))
             .when(~F.length(b).isin(8, 12, 13, 14), F.lit("bad_length"))
             .when(~gs1_check_ok(b), F.lit("bad_check")))
    return (barcodes.select("company_id", "product_id", "barcode", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def products_without_barcode(cat: Catalog) -> DataFrame:
    """Sellable products that have no barcode, with the number of branches listing them."""
    sellable = (known_keys(cat.products, *K).where(F.col("status").isin(*SELLABLE_STATUSES))
                .select(*K).distinct())
    with_code = known_keys(cat.barcodes, *K, "barcode").select(*K)
    branches = (known_keys(cat.assortment, *K, "branch_id").groupBy(*K)
                .agg(F.countDistinct("branch_id").alias("listed_branches")))
    return (sellable.join(with_code, K, "left_anti")
            .join(branches, K, "left")
            .select(*K, F.coalesce(F.col("listed_branches"), F.lit(0)).cast("bigint").alias("listed_branches")))


def orphan_rows(cat: Catalog) -> DataFrame:
    """Product keys referenced elsewhere that no products row knows, with their row counts."""
    known = known_keys(cat.products, *K).select(*K).distinct()
    sources = {
        "assortment": cat.assortment.select(*K),
        "product_tree": cat.product_tree.select(*K),
        "product_names": cat.product_names.select(*K),
        "barcodes": cat.barcodes.select(*K),
        "commission_rules": cat.commission_rules.where(F.col("priority") == 1)
        .select("company_id", F.col("match_id").alias("product_id")),
    }
    parts = [known_keys(df, *K).groupBy(*K).agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("table_name", F.lit(name))
             for name, df in sources.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.join(known, K, "left_anti")
            .select("table_name", *K, "row_count"))


def product_key_conflicts(products: DataFrame) -> DataFrame:
    """Product keys with two or more distinct products rows."""
    versions = known_keys(products, *K).distinct()
    return (versions.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("versions"),
                 _sorted_set("status").alias("statuses"),
                 F.max(F.col("status").isin(*SELLABLE_STATUSES)).alias("sellable"))
            .where(F.col("versions") >= 2)
            .withColumn("sellable", F.coalesce(F.col("sellable"), F.lit(False))))


def hierarchy_gaps(cat: Catalog) -> DataFrame:
    """Listed sellable products whose hierarchy is missing, incomplete or ambiguous."""
    sellable = known_keys(cat.products, *K).where(F.col("status").isin(*SELLABLE_STATUSES))
    listed = (known_keys(cat.assortment, *K).select(*K).distinct()
              .join(sellable.select(*K).distinct(), K, "left_semi"))
    tree = (known_keys(cat.product_tree, *K).select(*K, *HIERARCHY_IDS).distinct()
            .groupBy(*K)
            .agg(F.count(F.lit(1)).alias("tree_rows"),
                 *[F.count(c).alias(f"_{c}") for c in HIERARCHY_IDS]))
    manu = (known_keys(cat.products, *K).groupBy(*K)
            .agg(F.count("manufacturer_id").alias("_manufacturer")))
    joined = listed.join(tree, K, "left").join(manu, K, "left")
    names = ["family", "brand", "category", "line"]
    missing = F.array_compact(F.array(
        *[F.when(F.coalesce(F.col(f"_{c}"), F.lit(0)) == 0, F.lit(n)) for c, n in zip(HIERARCHY_IDS, names)],
        F.when(F.coalesce(F.col("_manufacturer"), F.lit(0)) == 0, F.lit("manufacturer")),
    ))
    return (joined.select(*K, F.coalesce(F.col("tree_rows"), F.lit(0)).cast("bigint").alias("tree_rows"),
                          missing.alias("missing"))
            .where((F.size("missing") > 0) | (F.col("tree_rows") > 1)))


def label_variants(cat: Catalog) -> DataFrame:
    """Hierarchy nodes shown under several spellings, with how many match keys they fold to."""
    names = known_keys(cat.product_names, *K)
    tree = known_keys(cat.product_tree, *K)
    manu = known_keys(cat.products, *K).select(*K, F.col("manufacturer_id").alias("node_id")).distinct()
    pairs = [names.select(*K, F.lit("manufacturer").alias("level"), F.col("manufacturer").alias("name"))
             .join(manu, K, "inner")]
    for level, id_col in (("family", "family_id"), ("category", "category_id"), ("line", "line_id")):
        pairs.append(names.select(*K, F.lit(level).alias("level"), F.col(level).alias("name"))
                     .join(tree.select(*K, F.col(id_col).alias("node_id")), K, "inner"))
    stacked = pairs[0]
    for p in pairs[1:]:
        stacked = stacked.unionByName(p)
    spellings = (stacked.where(F.col("node_id").isNotNull() & F.col("name").isNotNull())
                 .select("level", "node_id", "name").distinct()
                 .withColumn("key", match_key(F.col("name"))))
    return (spellings.groupBy("level", "node_id")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.countDistinct("key").alias("name_keys"),
                 _sorted_set("name").alias("names"))
            .where(F.col("spellings") > 1))


def rule_profile(rules: DataFrame) -> DataFrame:
    """Per company, plan and priority: size, repeats, conflicts, NULL and zero rates, range.

    Two aggregation passes, per key and then per plan level, with no join, so
    NULL company, plan or key groups are kept as groups of their own.
    """
    g = ["company_id", "plan_id", "priority"]
    per_key = (rules.groupBy(*g, "match_id")
               .agg(F.count(F.lit(1)).alias("_n"),
                    (F.countDistinct("rate") + F.max(F.col("rate").isNull().cast("int"))).alias("_rates"),
                    F.count(F.when(F.col("rate").isNull(), 1)).alias("_null_rates"),
                    F.count(F.when(F.col("rate") == 0, 1)).alias("_zero_rates"),
                    F.min("rate").alias("_min"), F.max("rate").alias("_max")))
    key_known = F.col("match_id").isNotNull()
    return (per_key.groupBy(*g)
            .agg(F.sum("_n").alias("rules"),
                 F.count("match_id").alias("match_keys"),
                 F.coalesce(F.sum(F.when(~key_known, F.col("_n"))), F.lit(0)).alias("null_keys"),
                 F.count(F.when(key_known & (F.col("_rates") >= 2), 1)).alias("conflicting_keys"),
                 F.sum("_null_rates").alias("null_rates"),
                 F.sum("_zero_rates").alias("zero_rates"),
                 F.min("_min").alias("min_rate"), F.max("_max").alias("max_rate"))
            .select(*g, level_name(F.col("priority")).alias("level"),
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("rules", "match_keys", "null_keys", "conflicting_keys", "null_rates", "zero_rates")],
                    "min_rate", "max_rate"))


def unnamed_roles(cat: Catalog) -> DataFrame:
    """Group-1 roles with no name row, only empty names, or several name rows."""
    roles = group_role_plans(cat.role_plans).select("company_id", "role_id").distinct()
    names = (known_keys(cat.job_roles, "company_id", "role_id").groupBy("company_id", "role_id")
             .agg(F.count(F.lit(1)).alias("names"),
                  F.countDistinct("role_name").alias("distinct_names"),
                  F.count(F.when(F.col("role_name").isNotNull() & (F.col("role_name") != ""), 1)).alias("_named")))
    j = roles.join(names, ["company_id", "role_id"], "left")
    n = F.coalesce(F.col("names"), F.lit(0))
    problem = (F.when(n == 0, F.lit("no_row"))
               .when(F.col("_named") == 0, F.lit("empty"))
               .when(n > 1, F.lit("repeated")))
    return (j.select("company_id", "role_id", n.cast("bigint").alias("names"),
                     F.coalesce(F.col("distinct_names"), F.lit(0)).cast("bigint").alias("distinct_names"),
                     problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def role_plan_conflicts(role_plans: DataFrame) -> DataFrame:
    """Roles holding two or more distinct group-1 plans."""
    return (group_role_plans(role_plans).groupBy("company_id", "role_id")
            .agg(_sorted_set("plan_id").alias("plans"))
            .withColumn("plan_count", F.size("plans"))
            .where(F.col("plan_count") >= 2))


def plan_coverage(cat: Catalog) -> DataFrame:
    """Every plan seen in role_plans or rules: its group-1 roles, its rules and a status."""
    plans = (known_keys(cat.role_plans, "company_id", "plan_id").select("company_id", "plan_id")
             .unionByName(known_keys(cat.commission_rules, "company_id", "plan_id").select("company_id", "plan_id"))
             .distinct())
    roles = (group_role_plans(cat.role_plans).groupBy("company_id", "plan_id")
             .agg(F.countDistinct("role_id").alias("roles")))
    rules = (known_keys(cat.commission_rules, "company_id", "plan_id", "match_id")
             .select("company_id", "plan_id", "priority", "match_id").distinct()
             .groupBy("company_id", "plan_id").agg(F.count(F.lit(1)).alias("rules")))
    j = plans.join(roles, ["company_id", "plan_id"], "left").join(rules, ["company_id", "plan_id"], "left")
    r, n = F.coalesce(F.col("roles"), F.lit(0)), F.coalesce(F.col("rules"), F.lit(0))
    status = F.when(n == 0, F.lit("no_rules")).when(r == 0, F.lit("no_roles")).otherwise(F.lit("ok"))
    return j.select("company_id", "plan_id", r.cast("bigint").alias("roles"), n.cast("bigint").alias("rules"),
                    status.alias("status"))


def unmatched_rules(cat: Catalog) -> DataFrame:
    """Distinct rules that can never apply: NULL key, unknown key, or a plan no group-1 role holds."""
    rules = cat.commission_rules.distinct()
    carried = []
    products = known_keys(cat.products, "company_id")
    tree = known_keys(cat.product_tree, "company_id")
    sources = {1: (products, "product_id"), 2: (tree, "family_id"), 3: (tree, "brand_id"),
               4: (products, "manufacturer_id"), 5: (tree, "category_id"), 6: (tree, "line_id"),
               7: (known_keys(cat.assortment, "company_id"), "branch_id")}
    for number, _, _ in LEVELS:
        df, column = sources[number]
        carried.append(df.select("company_id", F.lit(number).alias("priority"),
                                 F.col(column).cast("bigint").alias("match_id"))
                       .where(F.col("match_id").isNotNull()))
    keys = carried[0]
    for c in carried[1:]:
        keys = keys.unionByName(c)
    keys = keys.distinct().withColumn("_known", F.lit(True))
    held = group_role_plans(cat.role_plans).select("company_id", "plan_id").distinct().withColumn("_held", F.lit(True))
    j = (rules.join(keys, ["company_id", "priority", "match_id"], "left")
         .join(bounded_broadcast(held), ["company_id", "plan_id"], "left"))
    reason = (F.when(F.col("company_id").isNull() | F.col("plan_id").isNull() | F.col("match_id").isNull(),
                     F.lit("null_key"))
              .when(F.col("_known").isNull(), F.lit("unknown_key"))
              .when(F.col("_held").isNull(), F.lit("no_role")))
    return (j.select("company_id", "plan_id", "priority", "match_id", "rate", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def catalog_cells(cat: Catalog) -> DataFrame:
    """Distinct (branch, role, product) cells given by a listing and a group-1 plan of its company,
    with the companies giving each cell."""
    listing = listed_products(cat).select("company_id", "branch_id", "product_id").distinct()
    roles = bounded_broadcast(group_role_plans(cat.role_plans).select("company_id", "role_id").distinct())
    return listing.join(roles, "company_id", "inner").select(*CELL, "company_id").distinct()


def commission_gaps(cat: Catalog) -> DataFrame:
    """Cells where a role with a plan earns nothing: no rule applies at any level.

    Roles stay in arrays, one per listing, until only the gaps are left.
    """
    held = bounded_broadcast(group_role_plans(cat.role_plans).groupBy("company_id").agg(F.collect_set("role_id").alias("held")))
    listings = (candidate_listings(cat, deciding=True).join(held, "company_id")
                .groupBy("branch_id", "product_id")
                .agg(F.collect_list(F.struct("company_id", "held")).alias("givers"),
                     F.flatten(F.collect_list("rules.role_id")).alias("rated")))
    gaps = listings.select("branch_id", "product_id", "givers",
                           F.explode(F.array_except(F.flatten("givers.held"), "rated")).alias("role_id"))
    having = F.filter("givers", lambda g: F.array_contains(g["held"], F.col("role_id")))
    return gaps.select(*CELL, F.array_sort(having["company_id"]).alias("companies"))


__all__ = [
    "shared_barcodes", "barcode_quality", "gs1_check_ok", "products_without_barcode", "orphan_rows",
    "product_key_conflicts", "hierarchy_gaps", "label_variants", "rule_profile", "unnamed_roles",
    "role_plan_conflicts", "plan_coverage", "unmatched_rules", "catalog_cells", "commission_gaps",
    "NAME_COLUMNS",
]
