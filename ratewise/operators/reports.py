"""Sheets, cards and summaries shaped from the rate matrix and its candidates.

Sheets with texts start from the matrix.  Cards and summaries start from its
*cells*, one row per branch, role and product with rate and level, and audits
from the rule candidates behind them.  All reduce with aggregates whose
per-key state is small (counts, extremes, a few roles per product).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.identifiers import DEFAULT_ROLES
from ratewise.operators.listing import placements
from ratewise.operators.lookup import barcode_sheet
from ratewise.operators.precedence import (
    RESULT_COLUMNS, attach_role_names, level_name, number_variants, rate_matrix, winning_rules,
)
from ratewise.sources.catalog import Catalog

CELL = ["branch_id", "role_id", "product_id"]
DASH = "—"


def branch_rate_sheet(cat: Catalog, branch: int = 1, roles=DEFAULT_ROLES) -> DataFrame:
    """The default sheet: one branch, the given roles, ordered by role then product."""
    return (rate_matrix(cat, branches=[branch], roles=roles)
            .select(*RESULT_COLUMNS)
            .orderBy("role_id", "product_id"))


def all_digits(text: Column) -> Column:
    return (text != "") & ~text.rlike("[^0-9]")


def barcode_rate_sheet(cat: Catalog) -> DataFrame:
    """Every all-digit stored barcode's answer per branch and role, as a barcode lookup gives it."""
    wanted = (cat.barcodes.where(all_digits(F.col("barcode")))
              .select(F.col("barcode").alias("q_barcode")).distinct())
    sheet, places = barcode_sheet(cat, wanted)
    scope = ("q_barcode",)
    winners = winning_rules(cat, number_variants(sheet, scope), places, scope)
    return winners.select(F.col("q_barcode").alias("barcode"), "branch_id", "role_id", "product_id", "rate",
                          level_name(F.col("priority")).alias("level"))


def product_rate_cards(cells: DataFrame) -> DataFrame:
    """One card per branch and product: every role's rate and level, by role."""
    return (cells.groupBy("branch_id", "product_id")
            .agg(F.array_sort(F.collect_list(F.struct("role_id", "rate", "level"))).alias("rates"))
            .select("branch_id", "product_id", F.size("rates").alias("roles"), "rates"))


def default_roles_wide_sheet(cells: DataFrame, roles=DEFAULT_ROLES) -> DataFrame:
    """One row per branch and product, a rate and a level column per role.

    Conditional aggregation instead of ``pivot`` keeps the column list fixed
    and needs no extra pass to discover pivot values.
    """
    aggs = [F.max(F.when(F.col("role_id") == r, F.col("rate"))).alias(f"rate_{r}") for r in roles]
    aggs += [F.max(F.when(F.col("role_id") == r, F.col("level"))).alias(f"level_{r}") for r in roles]
    return cells.where(F.col("role_id").isin(*roles)).groupBy("branch_id", "product_id").agg(*aggs)


def dash_if_blank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(DASH)).otherwise(c)


def role_label(role_name: Column, role_id: Column) -> Column:
    """The role name, or 'Cargo <id>' when it is NULL or empty (blanks are kept)."""
    return F.when(role_name.isNull() | (role_name == ""),
                  F.concat(F.lit("Cargo "), role_id.cast("string"))).otherwise(role_name)


def rate_text(rate: Column) -> Column:
    """Two-decimal percentage of the rate's double value (ties to even), or a dash."""
    as_text = F.concat(F.call_function("format_number", rate.cast("double"), F.lit("0.00")), F.lit("%"))
    return F.when(rate.isNull(), F.lit(DASH)).otherwise(as_text)


def format_report(matrix: DataFrame) -> DataFrame:
    """Export-ready text of the matrix, as the lookup page prints it."""
    return matrix.select(
        "branch_id", "role_id", role_label(F.col("role_name"), F.col("role_id")).alias("label"),
        "product_id",
        *[dash_if_blank(F.col(c)).alias(c) for c in
          ("barcode", "description", "manufacturer", "family", "category", "line")],
        rate_text(F.col("rate")).alias("rate_text"), "level",
    )


def branch_rate_summary(cells: DataFrame) -> DataFrame:
    """Per branch and role: products earning a rate, NULL rates, rate range and mean."""
    return (cells.groupBy("branch_id", "role_id")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count(F.when(F.col("rate").isNull(), 1)).alias("null_rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.avg(F.col("rate").cast("double")).alias("mean_rate")))


def level_win_counts(cells: DataFrame) -> DataFrame:
    """How often each level decides a cell, with NULL, zero and total winning rates."""
    return (cells.groupBy("level")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count(F.when(F.col("rate").isNull(), 1)).alias("null_rate_cells"),
                 F.count(F.when(F.col("rate") == 0, 1)).alias("zero_rate_cells"),
                 F.sum("rate").cast("decimal(38,4)").alias("rate_sum")))


def cross_branch_rate_spread(cells: DataFrame) -> DataFrame:
    """Role and product pairs whose rate differs between branches; ``cells`` has one row per branch, role and product."""
    return (cells.groupBy("role_id", "product_id")
            .agg(F.count(F.lit(1)).alias("branches"),
                 (F.size(F.collect_set("rate")) + F.max(F.col("rate").isNull().cast("int"))).cast("bigint").alias("rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .where((F.col("branches") >= 2) & (F.col("rates") >= 2)))


def approx_rate_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of winning rates per level.

    ``percentile_approx`` keeps a bounded sketch per level; with the default
    accuracy the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return (cells.where(F.col("rate").isNotNull()).groupBy("level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("level", "n", *[F.col("_q")[i].cast("decimal(9,4)").alias(name)
                                   for i, name in enumerate(("p50", "p90", "p99"))]))


def tie_break_cases(candidates: DataFrame) -> DataFrame:
    """Cells whose lowest priority holds two or more distinct (company, plan, rate) rules."""
    combos = candidates.select(*CELL, "priority", "company_id", "plan_id", "rate").distinct()
    per_level = (combos.groupBy(*CELL, "priority")
                 .agg(F.count(F.lit(1)).alias("candidates"),
                      F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                      F.count("rate").alias("_known")))
    lowest = (per_level.groupBy(*CELL)
              .agg(F.min(F.struct("priority", "candidates", "min_rate", "max_rate", "_known")).alias("w")))
    some_null = F.col("w._known").between(1, F.col("w.candidates") - 1)
    return (lowest.where(F.col("w.candidates") >= 2)
            .select(*CELL, F.col("w.priority").alias("priority"),
                    level_name(F.col("w.priority")).alias("level"),
                    F.col("w.candidates").alias("candidates"),
                    F.col("w.min_rate").alias("min_rate"), F.col("w.max_rate").alias("max_rate"),
                    (some_null | F.coalesce(F.col("w.min_rate") < F.col("w.max_rate"), F.lit(False))).alias("rates_differ")))


def shadowed_rules(candidates_with_keys: DataFrame) -> DataFrame:
    """Rules that apply somewhere but, in every cell they apply to, lose to a lower priority."""
    rule = ["company_id", "plan_id", "priority", "match_id", "rate"]
    lowest = F.min("priority").over(Window.partitionBy(*CELL))
    return (candidates_with_keys.select(*rule, *CELL).distinct().withColumn("_lowest", lowest)
            .groupBy(*rule)
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.min(F.col("_lowest") < F.col("priority")).alias("_shadowed"))
            .where(F.col("_shadowed"))
            .select(*rule, "applications"))


def null_or_zero_winners(candidates: DataFrame) -> DataFrame:
    """Cells where a NULL or zero winning rate hides a positive rate at a later level."""
    per_level = (candidates.groupBy(*CELL, "priority")
                 .agg(F.max(F.coalesce(F.col("rate") > 0, F.lit(False))).alias("positive"),
                      F.max(F.coalesce(F.col("rate") == 0, F.lit(False))).alias("zero"),
                      F.max("rate").alias("top")))
    per_cell = (per_level.groupBy(*CELL)
                .agg(F.min(F.struct("priority", "positive", "zero")).alias("win"),
                     F.min(F.when(F.col("positive"), F.struct("priority", "top"))).alias("hid")))
    return (per_cell.where(~F.col("win.positive") & F.col("hid").isNotNull())
            .select(*CELL, level_name(F.col("win.priority")).alias("level"),
                    F.when(F.col("win.zero"), F.lit(0).cast("decimal(9,4)")).alias("winning_rate"),
                    level_name(F.col("hid.priority")).alias("hidden_level"),
                    F.col("hid.top").alias("hidden_rate")))


def company_collisions(candidates: DataFrame) -> DataFrame:
    """Cells whose candidates come from two or more companies."""
    per_company = candidates.groupBy(*CELL, "company_id").agg(F.min("priority").alias("_p"))
    per_cell = (per_company.groupBy(*CELL)
                .agg(F.array_sort(F.collect_list("company_id")).alias("companies"),
                     F.min("_p").alias("_low"),
                     F.collect_list(F.struct("_p", "company_id")).alias("_pc"))
                .where(F.size("companies") >= 2))
    lowest = F.array_sort(F.transform(F.filter("_pc", lambda s: s["_p"] == F.col("_low")),
                                      lambda s: s["company_id"]))
    return per_cell.select(*CELL, "companies", lowest.alias("lowest_priority_companies"))


def branch_coverage(listed: DataFrame, cells: DataFrame) -> DataFrame:
    """Per branch and role: listed cells, cells with a rate, and gaps."""
    rated = cells.select(*CELL).withColumn("_rated", F.lit(1))
    return (listed.select(*CELL).distinct()
            .join(rated, CELL, "left")
            .groupBy("branch_id", "role_id")
            .agg(F.count(F.lit(1)).alias("cells"), F.count("_rated").alias("rated"))
            .withColumn("gaps", F.col("cells") - F.col("rated"))
            .withColumn("coverage", F.col("rated") / F.col("cells")))


def rate_matrix_subset(cat: Catalog, branches=None, roles=None) -> DataFrame:
    """The matrix for chosen branches and roles (all of either when absent)."""
    return rate_matrix(cat, branches=branches, roles=roles)


__all__ = [
    "branch_rate_sheet", "barcode_rate_sheet", "product_rate_cards", "default_roles_wide_sheet",
    "format_report", "role_label", "rate_text", "dash_if_blank", "branch_rate_summary",
    "level_win_counts", "cross_branch_rate_spread", "approx_rate_quantiles", "tie_break_cases",
    "shadowed_rules", "null_or_zero_winners", "company_collisions", "branch_coverage",
    "rate_matrix_subset", "all_digits", "attach_role_names", "placements",
]
