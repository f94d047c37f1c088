"""Rate lookups: one product code, one barcode, or a whole table of requests.

A lookup restricts the listings first and then runs the same precedence as
the full matrix, so a branch's answer never depends on other branches.  A
code lookup is the matrix of a catalog filtered to one product.  A barcode
lookup restricts the catalog to the (company, product) pairs that carry the
barcode and echoes the barcode.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.identifiers import DEFAULT_BRANCH, DEFAULT_ROLES
from ratewise.operators.listing import K, known_keys, placements, product_sheet, product_variants
from ratewise.operators.precedence import (
    RESULT_COLUMNS, attach_role_names, number_variants, rate_matrix, resolve_rates, restrict_roles, winning_rules,
)
from ratewise.operators.requests import with_parsed
from ratewise.session import materialize
from ratewise.sources.catalog import Catalog

BIGINT_MAX = 2**63 - 1


def _digits(text: str | None) -> str:
    return re.sub(r"[^0-9]+", "", text or "")


def _checked_roles(roles) -> list[int]:
    wanted = sorted({int(r) for r in roles})
    if not wanted:
        raise ValueError("at least one role is required")
    return wanted


def lookup_by_code(cat: Catalog, code: str, branch: int = DEFAULT_BRANCH,
                   roles=DEFAULT_ROLES) -> DataFrame:
    """Effective rate per role for one internal product code at one branch.

    The code is the text's ASCII digits read as BIGINT (leading zeros drop,
    '0' is product 0).  A code without digits or an empty role list raises
    ``ValueError``; a code too large for BIGINT matches nothing.
    """
    digits = _digits(code)
    if not digits:
        raise ValueError("the product code has no digits")
    wanted = _checked_roles(roles)
    return (rate_matrix(only_product(cat, int(digits)), branches=[branch], roles=wanted)
            .select(*RESULT_COLUMNS).orderBy("role_id", "product_id"))


PRODUCT_TABLES = ("products", "assortment", "product_tree", "product_names", "barcodes")


def only_product(cat: Catalog, product_id: int) -> Catalog:
    """The catalog reduced to one product number, by a filter on every scan that holds products."""
    def is_it(column: str):
        return F.col(column) == F.lit(product_id).cast("bigint") if product_id <= BIGINT_MAX else F.lit(False)

    tables = cat.tables()
    for name in PRODUCT_TABLES:
        tables[name] = tables[name].where(is_it("product_id"))
    tables["commission_rules"] = cat.commission_rules.where((F.col("priority") != 1) | is_it("match_id"))
    return Catalog(**tables)


def only_carriers(cat: Catalog, barcode: str) -> Catalog:
    """The catalog reduced to the (company, product) pairs that carry ``barcode``."""
    tables = cat.tables()
    tables["barcodes"] = known_keys(cat.barcodes.where(F.col("barcode") == barcode), *K)
    carriers = tables["barcodes"].select(*K)
    for name in PRODUCT_TABLES[:-1]:
        tables[name] = tables[name].join(carriers, K, "left_semi")
    return Catalog(**tables)


def barcode_sheet(cat: Catalog, wanted_barcodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet rows and placements of products carrying the wanted barcodes.

    ``wanted_barcodes`` has one column, ``q_barcode``.  Stored barcodes must
    equal it exactly (blanks and zeros significant).  Returns the scoped sheet
    (barcode replaced by ``q_barcode``) and the scoped placements.
    """
    carriers = (known_keys(cat.barcodes, *K, "barcode")
                .join(wanted_barcodes.distinct(), F.col("barcode") == F.col("q_barcode"), "left_semi")
                .select(*K, F.col("barcode").alias("q_barcode"))
                .distinct())
    sheet = (product_variants(cat)
             .join(carriers, K, "inner")
             .withColumn("barcode", F.col("q_barcode")))
    places = placements(cat.assortment).join(carriers, K, "inner")
    return sheet, places


def lookup_by_barcode(cat: Catalog, barcode: str, branch: int = DEFAULT_BRANCH,
                      roles=DEFAULT_ROLES) -> DataFrame:
    """Effective rate per role for every product carrying one barcode at one branch.

    The barcode is the text's ASCII digits, leading zeros kept; several
    products may answer, and every row shows the cleaned barcode.
    """
    digits = _digits(barcode)
    if not digits:
        raise ValueError("the barcode has no digits")
    wanted = _checked_roles(roles)
    cat = only_carriers(restrict_roles(cat, wanted), digits)
    sheet = product_variants(cat).withColumn("barcode", F.lit(digits))
    places = placements(cat.assortment).where(F.col("branch_id") == branch)
    return (attach_role_names(resolve_rates(cat, sheet, places), cat)
            .select(*RESULT_COLUMNS)
            .orderBy("role_id", "product_id"))


CODE_SCOPE = ""
TEXT_COLUMNS = ("description", "barcode", "manufacturer", "family", "category", "line")


def request_questions(parsed: DataFrame) -> DataFrame:
    """What each parsed request asks: branch, scope, product (code lookups only) and distinct roles.

    Code lookups share the empty scope, since their listings are the
    matrix's; barcode lookups are scoped by the cleaned barcode, which always
    has digits.  Requests that can match nothing are left out.
    """
    by_code = F.col("mode") == "code"
    return (parsed
            .where((by_code & F.col("code").isNotNull()) | (F.col("mode") == "barcode"))
            .select("request_id", "branch_id", F.when(by_code, CODE_SCOPE).otherwise(F.col("barcode")).alias("q_barcode"),
                    F.col("code").alias("product_id"), F.array_distinct("roles").alias("roles"))
            .where(F.col("branch_id").isNotNull() & (F.size("roles") > 0)))


def asked_listings(cat: Catalog, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet rows and placements that the distinct questions in ``asked`` touch, scoped by ``q_barcode``."""
    code_questions = asked.where(F.col("q_barcode") == CODE_SCOPE).select("branch_id", "product_id").distinct()
    code_sheet = (product_sheet(cat).join(code_questions.select("product_id").distinct(), "product_id", "left_semi")
                  .withColumn("q_barcode", F.lit(CODE_SCOPE)))
    code_places = (placements(cat.assortment).join(code_questions, ["branch_id", "product_id"], "left_semi")
                   .withColumn("q_barcode", F.lit(CODE_SCOPE)))

    barcode_questions = asked.where(F.col("q_barcode") != CODE_SCOPE).select("branch_id", "q_barcode").distinct()
    b_sheet, b_places = barcode_sheet(cat, barcode_questions.select("q_barcode"))
    b_places = b_places.join(barcode_questions, ["branch_id", "q_barcode"], "left_semi")

    sheet = code_sheet.unionByName(b_sheet.select(*code_sheet.columns))
    places = code_places.unionByName(b_places.select(*code_places.columns))
    return sheet, places


def _per_request(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """``answers`` joined back to the requests that asked for them, on product or barcode."""
    by_code = asked.where(F.col("q_barcode") == CODE_SCOPE).join(
        answers.where(F.col("q_barcode") == CODE_SCOPE), ["branch_id", "q_barcode", "product_id"], "inner")
    by_barcode = asked.where(F.col("q_barcode") != CODE_SCOPE).drop("product_id").join(
        answers.where(F.col("q_barcode") != CODE_SCOPE), ["branch_id", "q_barcode"], "inner")
    return by_code.unionByName(by_barcode)


def _answers(cat: Catalog, asked: DataFrame, texts: tuple[str, ...]) -> DataFrame:
    """What each distinct question in ``asked`` is answered: per product its ``texts`` once, and its roles in ``answers``."""
    scope = ("q_barcode",)
    sheet, places = asked_listings(cat, asked)
    return (winning_rules(cat, number_variants(sheet, scope), places, scope, texts)
            .groupBy("branch_id", "q_barcode", "product_id", "company_id", *texts)
            .agg(F.collect_list(F.struct("role_id", "rate", "priority")).alias("answers")))


def _distinct_questions(requests: DataFrame) -> DataFrame:
    return request_questions(with_parsed(requests)).distinct().transform(materialize)


def lookup_batch(cat: Catalog, requests: DataFrame, texts: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Answer every logged lookup at once, without a cooldown.

    Requests are reduced to their distinct questions, which are resolved
    together.  An answer joins its requests with each text once and its roles
    in an array, from which every request takes those it names.  Of the
    descriptive texts, only ``texts`` are looked up and returned.
    """
    asked = _distinct_questions(requests)
    answers = _answers(cat, asked, texts)
    named = F.filter("answers", lambda a: F.array_contains(F.col("roles"), a["role_id"]))
    rows = _per_request(asked, answers).withColumn("answer", F.explode(named)).select("*", "answer.*")
    left_out = set(TEXT_COLUMNS) - set(texts)
    return attach_role_names(rows, cat).select("request_id", *[c for c in RESULT_COLUMNS if c not in left_out])


def first_answers(cat: Catalog, requests: DataFrame) -> DataFrame:
    """The first answer row of each answered request, by role and product: request_id, role_id, product_id and texts.

    All answers to a question are gathered before its requests meet them, so
    that each request takes its first one in place.
    """
    asked = _distinct_questions(requests)
    by_code = F.when(F.col("q_barcode") == CODE_SCOPE, F.col("product_id")).otherwise(F.lit(-1)).alias("_code")
    answers = (_answers(cat, asked, TEXT_COLUMNS)
               .groupBy("branch_id", "q_barcode", by_code)
               .agg(F.collect_list(F.struct("product_id", *TEXT_COLUMNS, F.col("answers.role_id").alias("held"))).alias("products")))
    first = F.array_min(F.filter(F.transform("products", lambda p: F.struct(
        F.array_min(F.array_intersect(p["held"], F.col("roles"))).alias("role_id"), p["product_id"].alias("product_id"),
        *[p[c].alias(c) for c in TEXT_COLUMNS])), lambda row: row["role_id"].isNotNull()))
    return (asked.select("request_id", "branch_id", "q_barcode", by_code, "roles")
            .join(answers, ["branch_id", "q_barcode", "_code"])
            .select("request_id", first.alias("first")).where(F.col("first").isNotNull())
            .select("request_id", "first.*"))


def answered_products(cat: Catalog, parsed: DataFrame) -> DataFrame:
    """How many answer rows each parsed request gets per product: (request_id, product_id, rows).

    The rows are those of ``lookup_batch``, counted without being built.  Each
    question keeps its row count per role (a short array, as roles are few) in
    a checkpointed table, and a request adds up the counts of the roles it names.  Products without
    a row for those roles are left out.
    """
    asked = request_questions(parsed)
    names = (known_keys(cat.job_roles, "company_id", "role_id")
             .groupBy("company_id", "role_id").agg(F.count(F.lit(1)).alias("names")))
    sheet, places = asked_listings(cat, asked)
    sheet = number_variants(sheet, ("q_barcode",)).drop("brand", *TEXT_COLUMNS).transform(materialize)
    per_product = (winning_rules(cat, sheet, places, ("q_barcode",))
                   .select("branch_id", "q_barcode", "product_id", "company_id", "role_id")
                   .join(names, ["company_id", "role_id"], "left")
                   .groupBy("branch_id", "q_barcode", "product_id")
                   .agg(F.collect_list(F.struct("role_id", F.coalesce("names", F.lit(1)).alias("names")))
                        .alias("answers"))
                   .transform(materialize))
    shown = F.filter("answers", lambda a: F.array_contains(F.col("roles"), a["role_id"]))
    rows = F.aggregate(shown, F.lit(0).cast("bigint"), lambda total, a: total + a["names"])
    return (_per_request(asked, per_product).select("request_id", "product_id", rows.alias("rows"))
            .where(F.col("rows") > 0))


__all__ = ["lookup_by_code", "lookup_by_barcode", "lookup_batch", "first_answers", "answered_products",
           "barcode_sheet", "request_questions"]
