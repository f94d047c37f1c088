"""Rates over time, payouts and redundant rules on a hand-built catalog."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ratewise.operators.barcode_matches import barcode_match_suggestions
from ratewise.operators.precedence import rate_cells
from ratewise.sources.catalog import SCHEMAS
from tests.golden import golden_catalog

JAN, FEB, MAR, APR = (date(2026, m, 1) for m in (1, 2, 3, 4))
# Rules of company 1, plan 100: product 7 has only the rule of branch 1, product 6 a line rule too.
VERSIONS = [
    (JAN, 7, 1, "7"), (FEB, 7, 1, "7"), (MAR, 7, 1, "5"), (APR, 7, 1, "7"),     # changes and returns
    (JAN, 6, 60, "6"), (MAR, 6, 60, None), (MAR, 6, 60, None), (APR, 6, 60, None),  # gone in February, then without a rate
    (JAN, 1, 1, "1"), (FEB, 1, 1, "1"), (FEB, 1, 1, "0.5"), (MAR, 1, 1, "1"), (APR, 2, 20, "1"),  # a lower tie; same rate, other level
]


def dec(value):
    return None if value is None else Decimal(value)


@pytest.fixture(scope="module")
def cat(spark):
    return golden_catalog(spark)


@pytest.fixture(scope="module")
def versions(spark):
    return spark.createDataFrame([(d, 1, 100, p, m, dec(r)) for d, p, m, r in VERSIONS], SCHEMAS["rule_versions"])


def intervals(df, product):
    rows = df.where((F.col("product_id") == product) & (F.col("role_id") == 1) & (F.col("branch_id") == 1)).orderBy("valid_from").collect()
    return [(r.valid_from, r.valid_to, r.rate and float(r.rate), r.level) for r in rows]


SALES = [
    (1, JAN, 1, 1, 7, "10.00"), (1, JAN, 1, 1, 7, "10.00"), (2, date(2026, 3, 31), 1, 1, 7, "-3.33"), (3, date(2025, 12, 31), 1, 1, 7, "5.00"),
    (4, MAR, 1, 1, 6, "8.00"), (5, MAR, None, 1, 7, "1.00"), (6, MAR, 1, None, 7, None), (7, MAR, 1, 1, 999, "2.00"), (8, MAR, 1, 1, 7, None),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame([(*s[:5], dec(s[5])) for s in SALES], SCHEMAS["sold_items"])


def test_searched_barcodes_are_matched_within_one_digit(spark):
    stored = ["0123456", "123456 ", "123457", "99", "x", None, "000", "7" * 14]
    searched = ["123456", "0123456", "123455", "923456", "12345", "98", "00", "0", "1" * 5000, "77-777777777770"]
    requests = spark.createDataFrame([(k, 0, None, None, None, None, b, None) for k, b in enumerate([*searched, "123455"])],
                                     SCHEMAS["lookup_requests"])
    barcodes = spark.createDataFrame([(1, 1, b) for b in stored], SCHEMAS["barcodes"])
    digits = lambda t: "".join(c for c in t if c in "0123456789")
    number = lambda t: digits(t).lstrip("0")
    expected = set()
    for s in {digits(t) for t in searched}:
        for b in {b for b in stored if b and digits(b)}:
            wrong = sum(x != y for x, y in zip(number(s), number(b))) if len(number(s)) == len(number(b)) else 2
            if s not in stored and wrong < 2:
                expected.add((s, b, "one_digit" if wrong else "same_number", 2 if s == "123455" else 1))
    got = barcode_match_suggestions(requests, barcodes)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 5
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
