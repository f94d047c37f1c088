"""Reports on competing or missing rules drop what cannot matter before branches and roles multiply it."""

from __future__ import annotations

import re

import pytest

from ratewise.operators import audits, precedence, reports
from tests.golden import golden_catalog


@pytest.mark.parametrize("report", [reports.tie_break_cases, reports.company_collisions])
def test_rivals_give_the_same_report_as_all_candidates(spark, report):
    cat = golden_catalog(spark)
    from_all = report(precedence.rule_candidates(cat)).collect()
    assert from_all and sorted(report(precedence.rival_candidates(cat)).collect()) == sorted(from_all)


def test_a_rule_without_rivals_is_left_out(spark):
    rivals = precedence.rival_candidates(golden_catalog(spark))
    assert {(r.branch_id, r.role_id, r.product_id) for r in rivals.collect()} == {(1, 5, 1), (1, 1, 11), (1, 5, 11)}


def test_gaps_are_found_before_roles_multiply_listings(spark):
    gaps = audits.commission_gaps(golden_catalog(spark))
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning|Generate", plan)[0] == "Generate"
    unpaid = {(2, role, 7) for role in (1, 5, 22)} | {(1, 22, product) for product in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11)}
    assert sorted(tuple(r) for r in gaps.collect()) == sorted((*cell, [1]) for cell in unpaid)
