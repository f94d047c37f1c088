"""What the recorded sales would earn if a role had another commission plan.

A *choice* gives one role one plan in one company.  A plan's best rule for a
product does not depend on who holds the plan, so it is found once per plan;
roles come in only at the cells that were sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.listing import K, group_role_plans, known_keys, placements, sellable_products
from ratewise.operators.payout import commission, each_sale_once
from ratewise.operators.precedence import BRANCH_PRIORITY, usable_rules
from ratewise.operators.rate_history import CELL, candidate, product_matches
from ratewise.sources.catalog import Catalog

CHOICE = ["company_id", "role_id", "plan_id"]


def plan_choices(cat: Catalog) -> DataFrame:
    """Every plan of a company for every role with a counting plan there; ``held`` marks present assignments."""
    held = group_role_plans(cat.role_plans)
    plan = ["company_id", "plan_id"]
    plans = held.select(*plan).union(known_keys(cat.commission_rules, *plan).select(*plan)).distinct()
    return (held.select("company_id", "role_id").distinct().join(plans, "company_id")
            .join(held.withColumn("held", F.lit(True)), CHOICE, "left").withColumn("held", F.coalesce("held", F.lit(False))))


def sold_offers(cat: Catalog, cells: DataFrame, choices: DataFrame) -> DataFrame:
    """Sold ``cells`` with their ``offers``: per company and plan the rule that would decide, and whether it is held."""
    sold = cells.select("product_id").distinct()
    cat = Catalog(**{**cat.tables(), "products": cat.products.join(sold, "product_id", "left_semi")})
    rules = usable_rules(cat.commission_rules).distinct()
    by_product = product_matches(cat, rules).groupBy(*K, "plan_id").agg(F.min(candidate()).alias("win"))
    by_branch = (rules.where(F.col("priority") == BRANCH_PRIORITY)
                 .groupBy("company_id", "plan_id", F.col("match_id").cast("int").alias("branch_id")).agg(F.min(candidate()).alias("branch_win")))
    listed = placements(cat.assortment).distinct().join(sellable_products(cat.products).select(*K).distinct(), K, "left_semi")
    offer = F.struct("company_id", "plan_id", "held", F.coalesce("win", "branch_win").alias("win"))
    return (cells.join(listed, ["branch_id", "product_id"]).join(choices, ["company_id", "role_id"])
            .join(by_product, [*K, "plan_id"], "left").join(by_branch, ["company_id", "plan_id", "branch_id"], "left")
            .groupBy(*CELL, "amount").agg(F.collect_list(offer).alias("offers")))


def best(offers: Column) -> Column:
    return F.array_min(F.transform(offers, lambda o: o["win"]))


def plan_choice_costs(cat: Catalog, sales: DataFrame) -> DataFrame:
    """Commission of all sales of a role under each choice of plan, and as plans stand.

    A choice changes only cells that its company lists; the role's other
    sales keep their commission.
    """
    cells = known_keys(each_sale_once(sales), *CELL).groupBy(*CELL).agg(F.sum("amount").alias("amount"))
    choices = plan_choices(cat)
    offers = F.col("offers")
    now = best(F.filter(offers, lambda o: o["held"]))["rate"]
    chosen = lambda c: F.least(c["win"], best(F.filter(offers, lambda o: o["held"] & (o["company_id"] != c["company_id"]))))["rate"]
    as_it_stands = F.struct(*[F.lit(None).cast("int").alias(c) for c in ("company_id", "plan_id")],
                            F.lit(None).cast("boolean").alias("held"), now.alias("rate"))
    priced = (sold_offers(cat, cells, choices)
              .select("role_id", "amount", now.alias("now"), F.explode(F.concat(F.array(as_it_stands), F.transform(
                  offers, lambda c: F.struct(c["company_id"], c["plan_id"], c["held"], chosen(c).alias("rate"))))).alias("choice"))
              .select("role_id", "choice.*", commission(F.col("amount"), F.col("rate")).alias("then"),
                      commission(F.col("amount"), F.col("now")).alias("now")))
    unsold = choices.select("role_id", "company_id", "plan_id", "held", *[F.lit(None).cast("decimal(38,8)").alias(c) for c in ("rate", "then", "now")])
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,8)").alias(c)  # leaves digits for the differences
    sums = priced.unionByName(unsold).groupBy(*CHOICE, "held").agg(money("then"), money("now"))
    total = F.max(F.when(F.col("company_id").isNull(), F.col("now"))).over(Window.partitionBy("role_id"))
    return (sums.withColumn("total", F.coalesce(total, F.lit(0).cast("decimal(36,8)"))).where(F.col("company_id").isNotNull())
            .select(*CHOICE, "held", (F.col("total") - F.col("now") + F.col("then")).cast("decimal(38,8)").alias("commission"),
                    F.col("total").cast("decimal(38,8)").alias("current_commission")))
