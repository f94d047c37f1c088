"""Hand-worked answers of the traffic, catalog and barcode reports over a small log and catalog.

The log is made up for these tests.  One client asks six times within half a
minute, another three times over two days.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.functions.identifiers import DEFAULT_ROLES
from ratewise.operators.lookup import lookup_by_barcode, lookup_by_code
from ratewise.plans import catalog_jobs, matrix_jobs, request_jobs
from ratewise.sources.catalog import SCHEMAS, Catalog, table_path
from tests.golden import golden_catalog

DAY, NEXT_DAY = datetime.date(1970, 1, 1), datetime.date(1970, 1, 2)
PEER, NAMED = "10.0.0.1", "b.example"
HEADER = " b.example , 10.9.9.9"

# request_id, second, forwarded_for, remote_addr, branch, roles, barcode, code
LOG = [
    (0, 0, None, PEER, "1", "1", None, "1"),            # answered with product 1
    (1, 1, None, PEER, "1", "1", None, "2"),            # throttled, 3 s to wait
    (1, 1, None, PEER, "1", "1", None, "2"),            # the same request, delivered again
    (2, 5, None, PEER, "1", "1", None, "0099"),         # no such product
    (3, 10, None, PEER, "1", "1,1", " 555", None),      # answered with products 3 and 4
    (4, 20, None, PEER, "1", "1", None, "8"),           # not for sale
    (5, 30, None, PEER, "1", "1", None, "x"),           # no key
    (6, 0, HEADER, PEER, "1", "none", None, "1"),       # no role
    (7, 7_200, HEADER, PEER, None, None, "777", None),  # no such barcode
    (8, 86_400, HEADER, PEER, "2", "", "777", None),    # again, the next day
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("reports"))
    tables = golden_catalog(spark).tables()
    tables["barcodes"] = tables["barcodes"].unionByName(
        spark.createDataFrame([(1, 11, "1111"), (3, 1, "31")], SCHEMAS["barcodes"]))
    tables["lookup_requests"] = spark.createDataFrame(
        [(i, second * 1_000_000, *rest) for i, second, *rest in LOG], SCHEMAS["lookup_requests"])
    for name, table in tables.items():
        table.write.parquet(table_path(path, name))
    return path


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_intake_separates_usable_requests(spark, folder, scratch):
    typed = request_jobs.intake(spark, folder, f"{scratch}/out")
    assert typed.count() == 9
    three = typed.where("request_id = 3").first()
    assert (three["mode"], three["code"], three["barcode"], three["roles"]) == ("barcode", None, "555", [1])
    assert typed.where("request_id = 2").first()["code"] == 99
    clean, quarantine = spark.read.parquet(f"{scratch}/out/clean"), spark.read.parquet(f"{scratch}/out/quarantine")
    assert {r["request_id"] for r in clean.collect()} == {0, 1, 2, 3, 4, 7, 8}
    assert rows(quarantine.select("request_id", "status", "roles_raw", "code_raw")) == {
        (5, "no_key", "1", "x"), (6, "invalid", "none", "1")}


def test_client_activity(spark, folder):
    activity = request_jobs.client_activity(spark, folder)
    seconds = [F.col(c).cast("long").alias(c) for c in ("first_ts", "last_ts")]
    assert rows(activity.select("client_key", "requests", "keyed", "accepted", "throttled", *seconds, "max_wait_s")) == {
        (PEER, 6, 5, 4, 1, 0, 30, 3), (NAMED, 3, 3, 3, 0, 0, 86_400, None)}
    assert rows(request_jobs.throttle_offenders(spark, folder)) == {(1, PEER, 1, 6, 0.2)}


def test_keys_without_an_answer(spark, folder):
    missed = request_jobs.not_found_keys(spark, folder)
    assert rows(missed.select("mode", "search_key", "requests", "clients", "known")) == {
        ("code", "99", 1, 1, False), ("code", "8", 1, 1, True), ("barcode", "777", 2, 1, False)}


def test_popular_products(spark, folder):
    assert rows(request_jobs.top_looked_up_products(spark, folder)) == {(1, 1, 1, 1), (2, 3, 1, 1), (3, 4, 1, 1)}
    assert rows(request_jobs.approx_top_products(spark, folder)) == {(1, 1), (3, 1), (4, 1)}


def test_daily_traffic(spark, folder):
    traffic = request_jobs.request_daily_traffic(spark, folder)
    columns = ["day_utc", "requests", "clients", "no_key", "throttled", "invalid", "not_found", "ok"]
    assert rows(traffic.select(*columns)) == {(DAY, 8, 2, 1, 1, 1, 3, 2), (NEXT_DAY, 1, 1, 0, 0, 0, 1, 0)}
    assert rows(request_jobs.approx_distinct_clients_daily(spark, folder)) == {(DAY, 2), (NEXT_DAY, 1)}


def test_hourly_load_counts_usable_requests(spark, folder):
    load = request_jobs.hourly_load_by_branch(spark, folder)
    hour = (F.col("hour_utc").cast("long") / 3600).cast("int")
    assert rows(load.select("branch_id", hour, "requests", "clients")) == {(1, 0, 5, 1), (1, 2, 1, 1), (2, 24, 1, 1)}


def test_role_lists(spark, folder):
    assert rows(request_jobs.role_list_usage(spark, folder)) == {
        ((1,), 6, 0, 6 / 9), ((), 1, 0, 1 / 9), (DEFAULT_ROLES, 2, 2, 2 / 9)}


def test_cooldown_lengths(spark, folder):
    assert rows(request_jobs.cooldown_sensitivity(spark, folder)) == {
        (1, 8, 8, 0, 0), (2, 8, 7, 1, 1), (4, 8, 7, 1, 1), (8, 8, 6, 2, 1), (16, 8, 5, 3, 1)}


def test_catalog_load_reports_dirt(spark, folder, scratch):
    report = catalog_jobs.load_catalog(spark, folder, f"{scratch}/catalog")
    assert rows(report) == {
        ("products", 12, 0, 0, None), ("assortment", 14, 1, 0, 0), ("product_tree", 8, 0, 0, 0),
        ("product_names", 1, 0, 0, 0), ("barcodes", 7, 0, 0, 1), ("role_plans", 7, 1, 0, None),
        ("job_roles", 2, 0, 0, None), ("commission_rules", 14, 0, 1, 0)}
    assert Catalog.load(spark, f"{scratch}/catalog").products.count() == 12


def test_a_barcode_answers_only_for_the_company_that_carries_it(spark, folder):
    """Companies 1 and 2 both sell a product 11; only company 1's carries the barcode."""
    cat = Catalog.load(spark, folder)
    by_code, by_barcode = lookup_by_code(cat, "11", 1, [1]).first(), lookup_by_barcode(cat, "1111", 1, [1]).first()
    assert (by_code["description"], by_code["level"]) == ("P11-B", "PRODUTO")
    assert (by_barcode["description"], by_barcode["level"], by_barcode["barcode"]) == ("P11", "FILIAL", "1111")
    sheet = matrix_jobs.barcode_rate_sheet(spark, folder).where("barcode = '1111' and role_id = 1")
    assert [(r["branch_id"], r["product_id"], r["level"]) for r in sheet.collect()] == [(1, 11, "FILIAL")]


def test_rate_cards(spark, folder):
    card = matrix_jobs.product_rate_cards(spark, folder).where("branch_id = 1 and product_id = 2").first()
    assert card["roles"] == 2
    assert [tuple(r) for r in card["rates"]] == [(1, Decimal("2.0000"), "FAMILIA"), (5, Decimal("9.0000"), "PRODUTO")]


def test_a_code_lookup_filters_every_scan_of_products(spark, folder):
    plan = lookup_by_code(Catalog.load(spark, folder), "1", 1, [1])._jdf.queryExecution().executedPlan().toString()
    for name in ("products", "assortment", "product_tree", "product_names", "barcodes"):
        scans = [line for line in plan.splitlines() if "FileScan" in line and f"{name}.parquet" in line]
        assert scans and all("EqualTo(product_id,1)" in line for line in scans)
