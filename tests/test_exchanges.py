"""Rates and candidate rules multiply rows by roles only after the last exchange, and logs are parsed once."""

from __future__ import annotations

import re

from ratewise.operators import lookup, outcomes, precedence, reports
from ratewise.plans import request_jobs
from ratewise.session import materialize
from ratewise.sources.catalog import CATALOG_TABLES, SCHEMAS, Catalog


def steps(df) -> list[str]:
    """The plan's exchanges and explosions of arrays, last one first."""
    return re.findall(r"Exchange hashpartitioning|Generate", df._jdf.queryExecution().executedPlan().toString())


def dealt_by(df) -> list[set[str]]:
    """The columns that each exchange of the plan deals rows out by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


def catalog(spark) -> Catalog:
    rows = {"products": [(1, 10, "soap", 5, 0)], "assortment": [(1, 1, 10), (1, 2, 10)], "role_plans": [(1, 1, 7, 3)],
            "commission_rules": [(1, 3, 1, 10, None), (1, 3, 7, 2, None)]}
    return Catalog.from_frames({name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in CATALOG_TABLES})


def test_rates_are_not_exchanged_per_role(spark):
    matrix = precedence.rate_matrix(catalog(spark))
    assert steps(matrix)[0] == "Generate"
    assert sorted((r.branch_id, r.role_id, r.product_id, r.level) for r in matrix.collect()) == [(1, 7, 10, "PRODUTO"), (2, 7, 10, "PRODUTO")]


def test_candidates_are_not_exchanged_per_cell(spark):
    hidden = reports.null_or_zero_winners(precedence.rule_candidates(catalog(spark)))
    assert steps(hidden)[0] == "Generate"


def test_shadowed_rules_find_the_lowest_priority_in_place(spark):
    applied = precedence.candidate_rules(catalog(spark))
    shadowed = reports.shadowed_rules(applied)
    assert steps(shadowed)[:2] == ["Exchange hashpartitioning", "Generate"]
    assert [(r.priority, r.match_id, r.applications) for r in shadowed.collect()] == [(7, 2, 1)]


def test_stored_rows_are_read_from_columnar_files(spark):
    rows = materialize(spark.range(5))
    assert rows.count() == 5 and all(name.endswith(".parquet") for name in rows.inputFiles()) and rows.inputFiles()


def test_cooldown_lengths_share_one_parsed_log(spark, scratch, monkeypatch):
    log = [(k, k * 1_500_000, None, "client", None, None, None, "10") for k in range(3)]
    spark.createDataFrame(log, SCHEMAS["lookup_requests"]).write.parquet(f"{scratch}/lookup_requests.parquet")
    calls, parse = [], outcomes.parsed_requests
    monkeypatch.setattr(outcomes, "parsed_requests", lambda requests: calls.append(1) or parse(requests))
    found = request_jobs.cooldown_sensitivity(spark, scratch, (1, 2))
    assert len(calls) == 1
    assert sorted((r.cooldown_s, r.keyed, r.accepted) for r in found.collect()) == [(1, 3, 3), (2, 3, 2)]


def test_client_activity_parses_the_log_once(spark, monkeypatch):
    # Made-up requests: the second comes within the cooldown of the first, the last has no key.
    log = [(1, 0, None, "a", None, None, None, "10"), (2, 1_000_000, None, "a", None, None, None, "10"), (3, 0, None, "b", None, None, None, None)]
    calls, parse = [], outcomes.parsed_requests
    monkeypatch.setattr(outcomes, "parsed_requests", lambda requests: calls.append(1) or parse(requests))
    found = request_jobs.activity(spark.createDataFrame(log, SCHEMAS["lookup_requests"]))
    assert len(calls) == 1
    counts = found.select("client_key", "requests", "keyed", "accepted", "throttled", "max_wait_s").collect()
    assert sorted(map(tuple, counts)) == [("a", 2, 2, 1, 1, 3), ("b", 1, 0, 0, 0, None)]


def test_rules_meet_products_without_an_exchange_per_role(spark):
    matrix = precedence.rate_cells(catalog(spark))
    assert not [columns for columns in dealt_by(matrix) if {"product_id", "role_id"} <= columns]
    assert sorted((r.branch_id, r.level) for r in matrix.collect()) == [(1, "PRODUTO"), (2, "PRODUTO")]


def test_rate_spread_counts_cells_as_they_are(spark):
    cells = spark.createDataFrame([(b, 7, 10, rate, "LINHA") for b, rate in enumerate([1.0, 1.0, None])], "branch_id int, role_id int, product_id long, rate double, level string")
    spread = reports.cross_branch_rate_spread(cells)
    assert "Expand" not in spread._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in spread.collect()] == [(7, 10, 3, 2, 1.0, 1.0)]


# Made-up requests: one client asks for product 10 twice within the cooldown, another for a product that nobody sells.
LOG = [(1, 0, None, "a", "2", "7", None, "10"), (2, 1_000_000, None, "a", "2", "7", None, "10"), (3, 0, None, "b", None, "7", None, "0099")]


def test_first_answers_are_taken_without_an_exchange_per_answer(spark):
    first = lookup.first_answers(catalog(spark), spark.createDataFrame(LOG, SCHEMAS["lookup_requests"]))
    assert not [columns for columns in dealt_by(first) if "request_id" in columns]
    assert sorted((r.request_id, r.role_id, r.product_id, r.description) for r in first.collect()) == [(1, 7, 10, "soap"), (2, 7, 10, "soap")]


def test_role_cards_are_looked_up_without_texts(spark):
    rows = lookup.lookup_batch(catalog(spark), spark.createDataFrame(LOG, SCHEMAS["lookup_requests"]), texts=())
    assert not [columns for columns in dealt_by(rows) if {"branch_id", "description"} <= columns]
    assert rows.columns == ["request_id", "role_id", "role_name", "product_id", "brand", "rate", "level"]
    assert sorted((r.request_id, r.role_id, r.level) for r in rows.collect()) == [(1, 7, "PRODUTO"), (2, 7, "PRODUTO")]


def stored_log(spark, scratch, monkeypatch) -> list[int]:
    """Stores a catalog and LOG in ``scratch``; the list returned grows each time a job reads the log or parses it."""
    for name, rows in catalog(spark).tables().items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame(LOG, SCHEMAS["lookup_requests"]).write.parquet(f"{scratch}/lookup_requests.parquet")
    calls, read, parse = [], request_jobs.read_requests, outcomes.parsed_requests
    monkeypatch.setattr(request_jobs, "read_requests", lambda *a: calls.append("read") or read(*a))
    monkeypatch.setattr(outcomes, "parsed_requests", lambda *a: calls.append("parsed") or parse(*a))
    return calls


def test_daily_traffic_reads_the_log_once(spark, scratch, monkeypatch):
    calls = stored_log(spark, scratch, monkeypatch)
    days = request_jobs.request_daily_traffic(spark, scratch).collect()
    assert calls == ["read", "parsed"]
    assert [(d.requests, d.clients, d.ok, d.throttled, d.not_found) for d in days] == [(3, 2, 1, 1, 1)]


def test_not_found_keys_parse_the_log_once(spark, scratch, monkeypatch):
    calls = stored_log(spark, scratch, monkeypatch)
    keys = request_jobs.not_found_keys(spark, scratch).collect()
    assert calls == ["read", "parsed"]
    assert [tuple(k) for k in keys] == [("code", "99", 1, 1, False)]


def test_accepted_requests_are_found_once_for_all_lookup_steps(spark, monkeypatch):
    seen, count = [], outcomes.answered_products
    monkeypatch.setattr(outcomes, "answered_products", lambda cat, parsed: seen.append(parsed) or count(cat, parsed))
    outcomes.request_outcomes(catalog(spark), spark.createDataFrame(LOG, SCHEMAS["lookup_requests"]))
    assert "Join" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_products_are_shared_by_as_many_tasks_as_listings_need(spark, monkeypatch):
    monkeypatch.setattr(precedence, "listing_tasks", lambda cat: 13)
    plan = precedence.rate_cells(catalog(spark))._jdf.queryExecution().executedPlan().toString()
    by_product = re.findall(r"Exchange hashpartitioning\(company_id#\d+, product_id#\d+L, (\d+)\)", plan)
    assert by_product and set(by_product) == {"13"}
