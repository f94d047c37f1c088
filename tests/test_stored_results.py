"""Hand-worked cases for stored outcomes, snapshots, popular products and matrix subsets."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratewise.operators import outcomes
from ratewise.plans import matrix_jobs, request_jobs

REQUEST = ("request_id long, ts_us long, forwarded_for string, remote_addr string, branch_raw string, "
           "roles_raw string, barcode_raw string, code_raw string")


def test_popular_products_answer_one_request_in_a_hundred(spark, small_dir):
    listed = request_jobs.approx_top_products(spark, small_dir).collect()
    answered = request_jobs._answered(spark, small_dir)
    requests = answered.select("request_id").distinct().count()
    exact = {r["product_id"]: r["count"] for r in answered.groupBy("product_id").count().collect()}
    assert all(r["requests_approx"] == exact[r["product_id"]] >= requests / 100 for r in listed)
    often = {p for p, n in exact.items() if n > requests / 50}
    assert often <= {r["product_id"] for r in listed}


def test_matrix_subset_without_lists_is_the_matrix(spark, small_dir):
    whole = matrix_jobs.rate_matrix(spark, small_dir)
    assert matrix_jobs.rate_matrix_subset(spark, small_dir).count() == whole.count()
    some = matrix_jobs.rate_matrix_subset(spark, small_dir, [1, 2, 2], [5, 999_999])
    wanted = whole.where(F.col("branch_id").isin(1, 2) & (F.col("role_id") == 5))
    assert some.exceptAll(wanted).isEmpty() and some.count() == wanted.count()
