"""A small hand-built catalog whose lookup answers were worked out by hand.

Every rule level, NULL and zero rates, repeated rows, a shared barcode, a
second company reusing a product number and a role in the wrong economic
group appear at least once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from ratewise.sources.catalog import SCHEMAS, Catalog

PRODUCTS = [
    (1, 1, "P1", 40, 0), (1, 2, "P2", 40, 0), (1, 3, "P3", 40, 2), (1, 4, "P4", 40, 0), (1, 5, "P5", None, 0),
    (1, 6, "P6", None, 0), (1, 7, "P7", None, 0), (1, 8, "P8", 40, 1), (1, 9, "P9", 40, 0), (1, 10, "P10", 40, 0),
    (1, 11, "P11", None, 0), (2, 11, "P11-B", None, 0),
]
ASSORTMENT = [(c, 1, p) for c, p, *_ in PRODUCTS] + [(1, 1, 1), (1, 2, 7)]
TREE = [
    (1, 1, 20, 30, 50, 60), (1, 2, 20, 30, 50, 60), (1, 3, None, 30, 50, 60), (1, 4, 21, 31, 50, 60),
    (1, 5, None, None, 50, 60), (1, 6, None, None, None, 60), (1, 9, 20, 30, 50, 60), (1, 10, 20, 30, 50, 60),
]
NAMES = [(1, 1, "Fábrica A", "Analgésicos", "Medicação", "Saúde")]
BARCODES = [(1, 1, "9"), (1, 1, "10"), (1, 2, "0022"), (1, 3, "555"), (1, 4, "555")]
ROLE_PLANS = [(1, 1, 1, 100), (1, 1, 1, 100), (1, 1, 5, 100), (1, 1, 5, 200), (2, 1, 7, 100), (1, 1, 22, 300),
              (1, 2, 1, 100)]
ROLES = [(1, 1, "Clerk"), (2, 1, "Clerk B")]
RULES = [
    (1, 100, 1, 1, "1.0"), (1, 100, 1, 8, "1.0"), (1, 100, 1, 9, None), (1, 100, 1, 10, "0.0"),
    (1, 100, 2, 20, "2.0"), (1, 100, 2, None, "99.0"), (1, 100, 3, 30, "3.0"), (1, 100, 4, 40, "4.0"),
    (1, 100, 5, 50, "5.0"), (1, 100, 6, 60, "6.0"), (1, 100, 7, 1, "7.0"), (1, 200, 1, 1, "8.0"),
    (1, 200, 1, 2, "9.0"), (2, 100, 1, 11, "2.675"),
]


def golden_catalog(spark: SparkSession) -> Catalog:
    def frame(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name])

    rules = [(c, p, pr, m, None if r is None else Decimal(r)) for c, p, pr, m, r in RULES]
    return Catalog.from_frames({
        "products": frame(PRODUCTS, "products"),
        "assortment": frame(ASSORTMENT, "assortment"),
        "product_tree": frame(TREE, "product_tree"),
        "product_names": frame(NAMES, "product_names"),
        "barcodes": frame(BARCODES, "barcodes"),
        "role_plans": frame(ROLE_PLANS, "role_plans"),
        "job_roles": frame(ROLES, "job_roles"),
        "commission_rules": frame(rules, "commission_rules"),
    })


# (case, branch, roles, code, barcode, expected rows as (role, product, barcode, rate, level))
CASES = [
    ("G1", 1, [1], "1", None, [(1, 1, "10", "1", "PRODUTO")]),
    ("G2", 1, [1, 5], "2", None, [(1, 2, "0022", "2", "FAMILIA"), (5, 2, "0022", "9", "PRODUTO")]),
    ("G3", 1, [1], "3", None, [(1, 3, "555", "3", "MARCA")]),
    ("G4", 1, [1], "4", None, [(1, 4, "555", "4", "FABRICANTE")]),
    ("G5", 1, [1], "5", None, [(1, 5, None, "5", "CATEGORIA")]),
    ("G6", 1, [1], "6", None, [(1, 6, None, "6", "LINHA")]),
    ("G7", 1, [1], "7", None, [(1, 7, None, "7", "FILIAL")]),
    ("G8", 1, [1], "8", None, []),
    ("G9", 1, [1], "9", None, [(1, 9, None, None, "PRODUTO")]),
    ("G10", 1, [1], "10", None, [(1, 10, None, "0", "PRODUTO")]),
    ("G11", 1, [1], "11", None, [(1, 11, None, "2.675", "PRODUTO")]),
    ("G12", 1, [5], "1", None, [(5, 1, "10", "1", "PRODUTO")]),
    ("G13", 1, [7, 22], "1", None, []),
    ("G14", 2, [1], "1", None, []),
    ("G15", 2, [1], "7", None, []),
    ("G16", 1, [1], None, "9", [(1, 1, "9", "1", "PRODUTO")]),
    ("G17", 1, [1], None, "555", [(1, 3, "555", "3", "MARCA"), (1, 4, "555", "4", "FABRICANTE")]),
    ("G18", 1, [1], None, "22", []),
    ("G19", 1, [1, 1], "0-01", "555", [(1, 1, "10", "1", "PRODUTO")]),
    ("G20", 1, [1], "999", "555", []),
]
