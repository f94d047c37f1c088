"""Seven-level rule precedence: which commission rule decides a rate.

A rule of a plan applies to a listing when its ``match_id`` equals the
listing's key for the rule's priority.  Per branch, role and product the
applicable rule of lowest priority wins, whatever its rate (NULL and 0
included); companies that reuse a product number compete.  Ties inside a
priority are settled by a fixed order -- company, plan, rate (NULL last), then
the descriptive columns -- so results are reproducible.

The winner is picked with ``min`` over an ordering struct: a hash aggregate
with map-side partial aggregation, not a sort-based window over one group.
Levels 1-6 do not depend on the branch, so they are resolved once per product
sheet row and role; only level 7 (branch) is resolved per listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.listing import (
    K, LISTING_COLUMNS, SHEET_COLUMNS, known_keys, placements, product_sheet,
    group_role_plans, product_variants,
)
from ratewise.session import bounded_broadcast
from ratewise.sources.catalog import Catalog

# Priority, level label and the listing column a rule of that priority matches.
# The labels are the level names the lookup page shows.
LEVELS = (
    (1, "PRODUTO", "product_id"),
    (2, "FAMILIA", "family_id"),
    (3, "MARCA", "brand_id"),
    (4, "FABRICANTE", "manufacturer_id"),
    (5, "CATEGORIA", "category_id"),
    (6, "LINHA", "line_id"),
    (7, "FILIAL", "branch_id"),
)
PRODUCT_LEVELS = [lvl for lvl in LEVELS if lvl[0] <= 6]
BRANCH_PRIORITY = 7
TASK_LISTINGS = 100_000

RESULT_COLUMNS = [
    "role_id", "role_name", "product_id", "description", "barcode", "manufacturer",
    "brand", "family", "category", "line", "rate", "level",
]
MATRIX_COLUMNS = ["branch_id", *RESULT_COLUMNS]
CANDIDATE_COLUMNS = ["branch_id", "company_id", "role_id", "plan_id", "product_id",
                     "priority", "level", "rate"]

# Descriptive columns that finish the tie-break, in this order.
_TIE_TEXT = ["description", "barcode", "manufacturer", "family", "category", "line"]
_ATTRIBUTE_IDS = ["manufacturer_id", "family_id", "brand_id", "category_id", "line_id"]


def level_name(priority: Column) -> Column:
    """The level label of a priority number (NULL for unknown numbers)."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for number, label, _ in LEVELS:
        expr = expr.when(priority == number, F.lit(label))
    return expr


def usable_rules(rules: DataFrame) -> DataFrame:
    """Rules that can match something: company, plan, priority and key known."""
    return known_keys(rules, "company_id", "plan_id", "priority", "match_id")


def rules_by_role(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """Rules attached to the roles holding their plan, split by size class.

    Returns ``(product_rules, attribute_rules)``.  Product rules (priority 1)
    grow with the catalog and are joined by shuffle; rules of priorities 2-7
    form a small fixed set that is broadcast once its size is checked.
    """
    grp = bounded_broadcast(group_role_plans(cat.role_plans))
    rules = usable_rules(cat.commission_rules).join(grp, ["company_id", "plan_id"], "inner")
    cols = ["company_id", "role_id", "plan_id", "priority", "match_id", "rate"]
    product_rules = rules.where(F.col("priority") == 1).select(*cols)
    attribute_rules = rules.where(F.col("priority") != 1).select(*cols)
    return product_rules, attribute_rules


def level_keys(df: DataFrame, levels) -> DataFrame:
    """One row per (input row, level) with ``priority`` and ``match_id``; NULL keys dropped."""
    pairs = F.array(*[
        F.struct(F.lit(number).alias("priority"), F.col(column).cast("bigint").alias("match_id"))
        for number, _, column in levels
    ])
    return (df.withColumn("_key", F.explode(pairs))
            .select("*", "_key.priority", "_key.match_id").drop("_key")
            .where(F.col("match_id").isNotNull()))


def match_rules(keyed: DataFrame, product_rules: DataFrame, attribute_rules: DataFrame) -> DataFrame:
    """Join level keys to the rules they select, on (company_id, priority, match_id).

    The product level joins the large product rules by shuffle; the other
    levels probe the broadcast attribute rules, which also keeps hot keys
    (a category or line shared by much of the catalog) off any single task.
    """
    on = ["company_id", "priority", "match_id"]
    by_product = keyed.where(F.col("priority") == 1).join(product_rules, on, "inner")
    by_attribute = keyed.where(F.col("priority") != 1).join(
        bounded_broadcast(attribute_rules), on, "inner")
    return by_product.unionByName(by_attribute)


def _rule_order() -> Column:
    """What decides between rules of one sheet row and role: priority, plan, then rate (NULL last)."""
    return F.struct("priority", "plan_id", F.col("rate").isNull().alias("rate_null"), "rate")


def number_variants(sheet: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``variant``: the rank of a sheet row among the rows of its product by the descriptive columns."""
    by_description = [F.col(c).asc_nulls_last() for c in (*_TIE_TEXT, *_ATTRIBUTE_IDS)]
    return sheet.select(*scope, *SHEET_COLUMNS).withColumn(
        "variant", F.row_number().over(Window.partitionBy(*scope, *K).orderBy(*by_description)))


def resolve_rates(cat: Catalog, sheet: DataFrame, places: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Winning rule per (scope, branch, role, product) for listings ``places`` ⋈ ``sheet``, with its texts.

    ``sheet`` holds product-level rows (``SHEET_COLUMNS`` plus ``scope``);
    ``places`` holds (``scope``, company_id, branch_id, product_id) rows and
    may repeat.  Returns the matrix columns plus ``company_id``, ``plan_id``,
    ``priority`` and ``scope``, before role names are attached.

    The descriptive text travels once per product, not with each listing or role.
    """
    return winning_rules(cat, number_variants(sheet, scope), places, scope, _TIE_TEXT).drop("variant")


def listing_tasks(cat: Catalog) -> int:
    """How many tasks share the listings: a fixed number of listings each, as every one becomes a row per role.

    Listings are small when they are dealt out, so their size in bytes would
    leave too many to a task.
    """
    return max(cat.assortment.sparkSession.sparkContext.defaultParallelism, -(-cat.assortment.count() // TASK_LISTINGS))


def rules_by_key(rules: DataFrame, key: str, name: str, tasks: int | None = None) -> DataFrame:
    """One row per company and ``key``, the key a rule matches, with ``name``: a map from role to its best rule."""
    return (rules.select("company_id", F.col("match_id").alias(key), "role_id", _rule_order().alias("_rule"))
            .repartition(*([tasks] if tasks else []), "company_id", key).groupBy("company_id", key, "role_id").agg(F.min("_rule").alias("_rule"))
            .groupBy("company_id", key).agg(F.map_from_entries(F.collect_list(F.struct("role_id", "_rule"))).alias(name)))


def product_offers(cat: Catalog, sheet: DataFrame, scope: list[str], texts: list[str], tasks: int) -> DataFrame:
    """One row per (scope, product): ``offers``, its sheet rows in all companies, each with its roles and ``texts``.

    A role comes with its best rule of levels 1-6, or NULL where only a branch
    rule can decide.  Sheet rows are dealt out by product before they meet the
    rules of their attributes, which are looked up in place, a level at a time.
    """
    product_rules, attribute_rules = rules_by_role(cat)
    found = (sheet.select(*scope, *K, "variant", *_ATTRIBUTE_IDS, *texts)
             .join(rules_by_key(product_rules, "product_id", "_level_1", tasks), K, "left").repartition(tasks, *scope, "product_id"))
    for number, _, column in PRODUCT_LEVELS[1:]:
        of_level = rules_by_key(attribute_rules.where(F.col("priority") == number), column, f"_level_{number}")
        found = found.join(bounded_broadcast(of_level), ["company_id", column], "left")
    roles = bounded_broadcast(group_role_plans(cat.role_plans).groupBy("company_id")
                              .agg(F.collect_set("role_id").alias("_held")))
    ruled = F.transform("_held", lambda role: F.struct(role.alias("role_id"), F.coalesce(
        *[F.try_element_at(f"_level_{number}", role) for number, _, _ in PRODUCT_LEVELS]).alias("w16")))
    return (found.join(roles, "company_id")
            .select(*scope, "product_id", F.struct("company_id", "variant", *texts, ruled.alias("roles")).alias("offer"))
            .groupBy(*scope, "product_id").agg(F.collect_list("offer").alias("offers")))


def winning_rules(cat: Catalog, sheet: DataFrame, places: DataFrame, scope: tuple[str, ...] = (),
                  texts: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per (scope, branch, role, product): company_id, variant, plan_id, priority, rate and ``texts``.

    Takes the same tables as ``resolve_rates``, with the sheet's variants
    numbered.  Listings are dealt out by product once, as narrow rows.  They
    meet all that is known of their product there, and roles multiply them
    only after the last exchange.
    """
    scope, texts = list(scope), list(texts)
    product, tasks = [*scope, "product_id"], listing_tasks(cat)
    _, attribute_rules = rules_by_role(cat)

    # Level 7: best branch rule per company, branch and role (a small table).
    best7 = (attribute_rules.where(F.col("priority") == BRANCH_PRIORITY)
             .select(F.col("company_id").alias("b_company"), F.col("match_id").alias("b_branch"),
                     F.col("role_id").alias("b_role"), _rule_order().alias("w"))
             .groupBy("b_company", "b_branch", "b_role")
             .agg(F.min("w").alias("w7")))
    best7 = bounded_broadcast(best7)

    companies = F.count(F.lit(1)).over(Window.partitionBy(*product, "branch_id"))
    listed = (places.select(*product, "branch_id", "company_id").repartition(tasks, *product).distinct()
              .withColumn("_companies", companies)
              .join(product_offers(cat, sheet, scope, texts, tasks), product, "inner")
              .withColumn("_own", F.filter("offers", lambda o: o["company_id"] == F.col("company_id")))
              .withColumn("_alone", (F.col("_companies") == 1) & (F.size("_own") == 1)))

    def decided(listings: DataFrame) -> DataFrame:
        """The best rule of every listing and role that has one."""
        rows = (listings.select(*product, "branch_id", "company_id", F.explode("_own").alias("_offer"))
                .select("*", F.explode("_offer.roles").alias("_role"))
                .select(*product, "branch_id", "company_id", F.col("_role.role_id").alias("role_id"),
                        F.col("_role.w16").alias("w16"), *[F.col(f"_offer.{c}").alias(c) for c in ("variant", *texts)])
                .join(best7, (F.col("company_id") == F.col("b_company"))
                      & (F.col("branch_id").cast("bigint") == F.col("b_branch"))
                      & (F.col("role_id") == F.col("b_role")), "left"))
        chosen = F.coalesce("w16", "w7")
        return rows.where(chosen.isNotNull()).select(
            *cell, "company_id", "variant", chosen.plan_id.alias("plan_id"), chosen.priority.alias("priority"),
            chosen.rate.alias("rate"), *texts)

    # Where a branch has one listing of a product, its rule wins.  Elsewhere
    # companies and sheet variants compete: lowest priority, then the tie-break.
    cell = [*scope, "branch_id", "role_id", "product_id"]
    won = ["company_id", "variant", "plan_id", "priority", "rate", *texts]
    order = F.struct("priority", "company_id", "plan_id", F.col("rate").isNull().alias("rate_null"),
                     "rate", "variant", *texts)
    contested = (decided(listed.where(~F.col("_alone"))).select(*cell, order.alias("o"))
                 .groupBy(*cell).agg(F.min("o").alias("o"))
                 .select(*cell, *[F.col(f"o.{c}").alias(c) for c in won]))
    return decided(listed.where("_alone")).select(*cell, *won).unionByName(contested)


def attach_role_names(winners: DataFrame, cat: Catalog) -> DataFrame:
    """Add role names from the winner's company; each job_roles row repeats the result row."""
    names = known_keys(cat.job_roles, "company_id", "role_id").select("company_id", "role_id", "role_name")
    return (winners.join(bounded_broadcast(names), ["company_id", "role_id"], "left")
            .withColumn("brand", F.lit(None).cast("string"))
            .withColumn("level", level_name(F.col("priority"))))


def rate_matrix(cat: Catalog, branches=None, roles=None) -> DataFrame:
    """Effective rate of every group-1 role on every listed sellable product at every branch.

    ``branches`` and ``roles`` optionally restrict the result; the filters are
    applied to the inputs, which never changes a row, since a branch's rates
    depend only on that branch's listings and a role's only on its plans.
    """
    places = placements(cat.assortment)
    if branches is not None:
        places = places.where(F.col("branch_id").isin(*sorted(set(branches))))
    winners = resolve_rates(restrict_roles(cat, roles), product_sheet(cat, listing_tasks(cat)), places)
    return attach_role_names(winners, cat).select(*MATRIX_COLUMNS)


def rate_cells(cat: Catalog, roles=None) -> DataFrame:
    """The matrix without texts and names: one row per branch, role and product, with rate and level."""
    winners = winning_rules(restrict_roles(cat, roles), number_variants(product_sheet(cat, listing_tasks(cat))), placements(cat.assortment))
    return winners.select("branch_id", "role_id", "product_id", "rate", level_name(F.col("priority")).alias("level"))


def restrict_roles(cat: Catalog, roles) -> Catalog:
    """The catalog with the plans of the given roles only (all when absent)."""
    if roles is None:
        return cat
    wanted = sorted(set(roles))
    tables = cat.tables()
    tables["role_plans"] = cat.role_plans.where(F.col("role_id").isin(*wanted))
    return Catalog(**tables)


def lowest_by_role(found: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rules found per ``keys``, those of every role's lowest priority, each once; ``tied`` if a role has several."""
    lowest = F.filter("_rules", lambda r: r["priority"] == F.col("_lowest"))
    return (found.repartition(*keys).groupBy(*keys, "rule.role_id")
            .agg(F.min("rule.priority").alias("_lowest"), F.collect_set("rule").alias("_rules"))
            .select(*keys, lowest.alias("_rules")).withColumn("tied", F.size("_rules") > 1)
            .select(*keys, F.explode("_rules").alias("rule"), "tied")
            .select(*keys, F.struct("rule.*", "tied").alias("rule")))


def candidate_listings(cat: Catalog, deciding: bool = False) -> DataFrame:
    """Every distinct listing of a sellable product with ``rules``, the applicable rules of its company's roles.

    Rules of levels 1-6 are matched once per product.  Listings are dealt out
    by product number, and so are the rows returned, which spares reports per
    cell another exchange.  With ``deciding``, each role keeps only the
    distinct rules of its lowest priority, marked as ``tied`` if there are several.
    """
    product_rules, attribute_rules = rules_by_role(cat)
    rule = F.struct("role_id", "plan_id", "priority", "match_id", "rate")
    sheet = product_variants(cat).select(*K, *_ATTRIBUTE_IDS)
    found = match_rules(level_keys(sheet, PRODUCT_LEVELS), product_rules, attribute_rules).select(*K, rule.alias("rule"))
    branches = (attribute_rules.where(F.col("priority") == BRANCH_PRIORITY)
                .select("company_id", F.col("match_id").alias("_branch"), rule.alias("rule")))
    if deciding:
        found, branches = lowest_by_role(found, K), lowest_by_role(branches, ["company_id", "_branch"])
    one_each = sheet.select(*K, F.lit(None).cast(found.schema["rule"].dataType).alias("rule"))
    products = (found.unionByName(one_each).groupBy(*K)
                .agg(F.collect_list("rule").alias("rules"), F.count_if(F.col("rule").isNull()).cast("int").alias("variants"))
                .groupBy("product_id").agg(F.collect_list(F.struct("company_id", "rules", "variants", F.col("rules.role_id").alias("roles"))).alias("offers")))
    branches = bounded_broadcast(branches.groupBy("company_id", "_branch").agg(F.collect_list("rule").alias("_own")))

    listed = (placements(cat.assortment).repartition("product_id").distinct().join(products, "product_id")
              .select("branch_id", "product_id", "company_id", F.col("branch_id").cast("bigint").alias("_branch"),
                      F.explode(F.filter("offers", lambda o: o["company_id"] == F.col("company_id"))).alias("offer"))
              .join(branches, ["company_id", "_branch"], "left"))
    own = F.coalesce("_own", F.array().cast(branches.schema["_own"].dataType))
    if deciding:
        by_branch = F.filter(own, lambda r: ~F.array_contains("offer.roles", r["role_id"]))
    else:
        by_branch = F.flatten(F.array_repeat(own, F.col("offer.variants")))
    return listed.select("company_id", "branch_id", "product_id", F.concat("offer.rules", by_branch).alias("rules"))


def candidate_rules(cat: Catalog) -> DataFrame:
    """Every applicable rule for every distinct listing and group-1 role, with its ``match_id``.

    One row per distinct listing, distinct group-1 role plan of its company
    and matching rule; repeated rules give repeated rows.
    """
    return (candidate_listings(cat).select("company_id", "branch_id", "product_id", F.explode("rules").alias("rule"))
            .select("company_id", "branch_id", "product_id", "rule.*")
            .withColumn("level", level_name(F.col("priority"))))


def rule_candidates(cat: Catalog) -> DataFrame:
    """The audit trail behind the matrix: applicable rules per branch, role and product."""
    return candidate_rules(cat).select(*CANDIDATE_COLUMNS)


def rival_candidates(cat: Catalog) -> DataFrame:
    """The rule candidates that others rival: of each company's lowest priority, where companies or rules compete.

    Left out are rules that lose to a lower priority of their company, and a
    role's only such rule where one company lists the product.
    """
    companies = F.count(F.lit(1)).over(Window.partitionBy("product_id", "branch_id"))
    return (candidate_listings(cat, deciding=True).withColumn("_companies", companies)
            .select("company_id", "branch_id", "product_id", "_companies", F.explode("rules").alias("rule"))
            .where((F.col("_companies") > 1) | F.col("rule.tied"))
            .select("company_id", "branch_id", "product_id", "rule.*")
            .withColumn("level", level_name(F.col("priority"))).select(*CANDIDATE_COLUMNS))


__all__ = [
    "LEVELS", "RESULT_COLUMNS", "MATRIX_COLUMNS", "CANDIDATE_COLUMNS", "LISTING_COLUMNS",
    "level_name", "usable_rules", "rules_by_role", "match_rules", "number_variants", "resolve_rates",
    "winning_rules", "attach_role_names", "rate_matrix", "rate_cells", "restrict_roles", "candidate_listings",
    "candidate_rules", "rule_candidates", "rival_candidates",
]
