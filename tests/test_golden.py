"""Lookups, batch answers, cooldown and column jobs on a hand-built catalog."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.functions.identifiers import DEFAULT_ROLES
from ratewise.operators.cooldown import cooldown
from ratewise.operators.lookup import lookup_batch, lookup_by_barcode, lookup_by_code
from ratewise.operators.outcomes import cooldown_decisions
from ratewise.operators.precedence import rate_matrix
from ratewise.operators.requests import client_keys, default_branch, extract_roles
from ratewise.operators.reports import format_report, rate_text, role_label
from ratewise.sources.catalog import SCHEMAS
from tests.golden import CASES, golden_catalog


def _rate(value):
    if value is None:
        return None
    return format(Decimal(value).normalize(), "f")


def _rows(df):
    return [(r.role_id, r.product_id, r.barcode, _rate(r.rate), r.level) for r in df.collect()]


@pytest.fixture(scope="module")
def cat(spark):
    return golden_catalog(spark)


@pytest.mark.parametrize("case,branch,roles,code,barcode,expected", CASES, ids=[c[0] for c in CASES])
def test_single_lookup(cat, case, branch, roles, code, barcode, expected):
    if code is not None:
        got = lookup_by_code(cat, code, branch, roles)
    else:
        got = lookup_by_barcode(cat, barcode, branch, roles)
    assert _rows(got) == [(r, p, b, _rate(x), lvl) for r, p, b, x, lvl in expected]


def test_names_come_from_the_winning_company(cat):
    row = lookup_by_code(cat, "11", 1, [1]).collect()[0]
    assert (row.description, row.role_name) == ("P11-B", "Clerk B")
    first = lookup_by_code(cat, "1", 1, [1]).collect()[0]
    assert (first.manufacturer, first.family, first.brand) == ("Fábrica A", "Analgésicos", None)


def test_lookup_rejects_missing_key_or_roles(cat):
    with pytest.raises(ValueError):
        lookup_by_code(cat, "abc", 1, [1])
    with pytest.raises(ValueError):
        lookup_by_code(cat, "1", 1, [])
    with pytest.raises(ValueError):
        lookup_by_barcode(cat, " - ", 1, [1])


def test_code_too_large_matches_nothing(cat):
    assert lookup_by_code(cat, "9" * 25, 1, [1]).count() == 0


def test_batch_equals_single_lookups(spark, cat):
    rows = []
    for i, (_, branch, roles, code, barcode, _) in enumerate(CASES):
        rows.append((i, 1_000_000 * i, None, "10.0.0.1", str(branch), ",".join(map(str, roles)), barcode, code))
    requests = spark.createDataFrame(rows, SCHEMAS["lookup_requests"])
    got = lookup_batch(cat, requests)
    for i, (_, _, _, _, _, expected) in enumerate(CASES):
        mine = got.where(F.col("request_id") == i).orderBy("role_id", "product_id")
        assert _rows(mine) == [(r, p, b, _rate(x), lvl) for r, p, b, x, lvl in expected]


def test_matrix_repeats_per_role_name_row(spark, cat):
    tables = cat.tables()
    tables["job_roles"] = spark.createDataFrame([(1, 1, "Clerk"), (1, 1, "Clerk"), (1, 1, "CLERK")],
                                                SCHEMAS["job_roles"])
    from ratewise.sources.catalog import Catalog
    doubled = rate_matrix(Catalog(**tables)).where("product_id = 1 and role_id = 1 and branch_id = 1")
    assert sorted(r.role_name for r in doubled.collect()) == ["CLERK", "Clerk", "Clerk"]


def test_cooldown_sequence(spark):
    seconds = [(0.0, True), (3.0, True), (3.995, True), (4.0, True), (4.5, True), (8.0, False), (9.0, True)]
    rows = [(i, int(s * 1_000_000), None, "10.1.1.1", "1", "1", None, "1" if keyed else None)
            for i, (s, keyed) in enumerate(seconds)]
    got = {r.request_id: (r.accepted, r.wait_s) for r in
           cooldown_decisions(spark.createDataFrame(rows, SCHEMAS["lookup_requests"])).collect()}
    assert got == {0: (True, None), 1: (False, 1), 2: (False, 0), 3: (True, None), 4: (False, 4),
                   6: (True, None)}


@pytest.mark.parametrize("scan_limit", [4096, 16], ids=["scan", "pointer-doubling"])
def test_long_bursts(spark, scan_limit):
    # One client firing every 1.5 s for ten minutes: a single long burst whose
    # accepted requests are every third one (0, 4.5, 9, ... seconds).  One-minute
    # buckets make the burst span many buckets.
    rows = [(i, "c", i * 1_500_000) for i in range(400)]
    keyed = spark.createDataFrame(rows, "request_id long, client_key string, ts_us long")
    decided = cooldown(keyed, bucket_us=60_000_000, scan_limit=scan_limit)
    got = {r.request_id: (r.accepted, r.wait_s) for r in decided.collect()}
    for i in range(400):
        assert got[i][0] == (i % 3 == 0)
        if i % 3:
            gap = (i % 3) * 1_500_000
            assert got[i][1] == (4_000_000 - gap + 990_000) // 1_000_000


def test_column_jobs(spark):
    rows = [
        (1, 0, "a , b", "c", "F-02", "1, 5;x-7 2.5", " 789-12.3a", "007"),
        (2, 0, " , b", "c", "0", None, None, "1٢3"),
        (3, 0, "", "c", None, "", "x", None),
        (4, 0, None, None, "", " ", None, None),
        (5, 0, None, "", "x", "abc", None, None),
        (6, 0, None, "d", "99999999999", "99999999999", None, None),
    ]
    req = spark.createDataFrame(rows, SCHEMAS["lookup_requests"])
    keys = {r.request_id: r.client_key for r in client_keys(req).collect()}
    assert keys == {1: "a", 2: "", 3: "c", 4: "unknown", 5: "unknown", 6: "d"}
    branches = {r.request_id: r.branch_id for r in default_branch(req).collect()}
    assert branches == {1: 2, 2: 0, 3: 1, 4: 1, 5: 1, 6: None}
    roles = {r.request_id: (r.roles, r.used_default) for r in extract_roles(req).collect()}
    assert roles[1] == ([1, 5, 7, 2, 5], False)
    assert roles[2] == (list(DEFAULT_ROLES), True)
    assert roles[3] == (list(DEFAULT_ROLES), True)
    assert roles[4] == ([], False) and roles[5] == ([], False)
    assert roles[6] == ([None], False)
    from ratewise.operators.requests import clean_identifiers
    digits = {r.request_id: (r.code_digits, r.barcode_digits) for r in clean_identifiers(req).collect()}
    assert digits[1] == ("007", "789123") and digits[2] == ("13", "") and digits[4] == ("", "")


def test_text_folding(spark):
    from ratewise.functions.text import fold_accents, match_key
    df = spark.createDataFrame([("Ação",), ("Łódź",), ("nº ß ø ﬁ",), (None,), ("\t FAMÍLIA  A ",)], "s string")
    got = [(r.f, r.k) for r in df.select(fold_accents("s").alias("f"), match_key(F.col("s")).alias("k")).collect()]
    assert got == [("Acao", "acao"), ("Łodz", "łodz"), ("nº ß ø ﬁ", "nº ß ø ﬁ"), ("", ""),
                   ("\t FAMILIA  A ", "familia  a")]
    keys = spark.createDataFrame([(k,) for _, k in got], "s string").select(match_key(F.col("s")).alias("k"))
    assert [r.k for r in keys.collect()] == [k for _, k in got]


def test_display_formats(spark):
    df = spark.createDataFrame([(Decimal("2.675"), None, 5), (Decimal("0.125"), "", 5), (Decimal("0"), " ", 5),
                                (None, "Clerk", 1)], "rate decimal(9,4), role_name string, role_id int")
    got = [(r.t, r.l) for r in df.withColumn("rate_value", F.col("rate")).select(
        rate_text(F.col("rate")).alias("t"), role_label(F.col("role_name"), F.col("role_id")).alias("l")).collect()]
    assert got == [("2.67%", "Cargo 5"), ("0.12%", "Cargo 5"), ("0.00%", " "), ("—", "Clerk")]


def test_format_report_dashes(cat):
    row = format_report(rate_matrix(cat)).where("product_id = 5 and role_id = 1").collect()[0]
    assert (row.barcode, row.manufacturer, row.rate_text, row.label) == ("—", "—", "5.00%", "Clerk")
