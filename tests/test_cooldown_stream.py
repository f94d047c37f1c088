"""Cooldown, lateness and the streaming jobs against plain sequential models."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewise.operators.outcomes import cooldown_decisions, late_requests, parsed_requests, request_bursts
from ratewise.plans.stream_jobs import COOLDOWN_SCHEMA, RAW_SCHEMA, stream_log
from ratewise.sources.catalog import read_requests
from ratewise.streaming.lookup_log import read_output

COOL = 4_000_000
LATE = 3_600_000_000


def _keyed_rows(spark, folder):
    df = parsed_requests(read_requests(spark, folder)).select("request_id", "client_key", "ts_us", "keyed")
    return [tuple(r) for r in df.collect()]


def batch_model(rows):
    """Sequential cooldown in (ts, request_id) order per client."""
    last, out = {}, {}
    for rid, ck, ts, keyed in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if not keyed:
            continue
        la = last.get(ck)
        if la is None or ts - la >= COOL:
            last[ck] = ts
            out[rid] = (True, None)
        else:
            out[rid] = (False, math.floor((COOL - (ts - la) + 990_000) / 1_000_000))
    return out


def stream_model(rows):
    """Arrival-order (request_id) processing: copies dropped, late rows set aside, then cooldown."""
    seen, max_seen, last, out, late = set(), {}, {}, {}, set()
    for rid, ck, ts, keyed in sorted(rows, key=lambda r: r[0]):
        if rid in seen:
            continue
        seen.add(rid)
        m = max_seen.get(ck)
        if m is not None and ts < m - LATE:
            late.add(rid)
            continue
        max_seen[ck] = ts if m is None else max(m, ts)
        if not keyed:
            continue
        la = last.get(ck)
        if la is None or ts - la >= COOL:
            last[ck] = ts
            out[rid] = (True, None)
        else:
            out[rid] = (False, math.floor((COOL - (ts - la) + 990_000) / 1_000_000))
    return out, late


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_cooldown_is_exact(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = _keyed_rows(spark, path)
    got = {r.request_id: (r.accepted, r.wait_s) for r in cooldown_decisions(read_requests(spark, path)).collect()}
    assert got == batch_model(rows)


def test_bursts_add_up(spark, small_dir):
    requests = read_requests(spark, small_dir)
    b = request_bursts(requests).agg(F.sum("requests"), F.sum("accepted")).first()
    d = cooldown_decisions(requests).agg(F.count("*"), F.count(F.when(F.col("accepted"), 1))).first()
    assert (b[0], b[1]) == (d[0], d[1])


def test_late_requests_match_model(spark, odd_dir):
    rows = _keyed_rows(spark, odd_dir)
    _, late = stream_model(rows)
    got = {r.request_id for r in late_requests(read_requests(spark, odd_dir)).collect()}
    assert got == late


def _split_log(source_dir, target_dir, parts):
    """Copies of the log cut into ``parts`` files in arrival order (the stream's input)."""
    table = pq.read_table(os.path.join(source_dir, "lookup_requests.parquet")).sort_by("request_id")
    os.makedirs(target_dir, exist_ok=True)
    step = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_cooldown_survives_restart_and_batch_cuts(spark, odd_dir, scratch):
    rows = _keyed_rows(spark, odd_dir)
    expected, late = stream_model(rows)
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(source)
    parts = _split_log(odd_dir, staging, 5)
    out = os.path.join(scratch, "out")
    # First run sees two files, one per micro-batch; then the stream stops.
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream_log(spark, source, out, {"cooldown", "dedup", "late"}, files_per_batch=1)
    # More files arrive; a restart on the same folder resumes from the checkpoint.
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream_log(spark, source, out, {"cooldown", "dedup", "late"}, files_per_batch=2)
    got = {r.request_id: (r.accepted, r.wait_s) for r in read_output(spark, out, "cooldown", COOLDOWN_SCHEMA).collect()}
    assert got == expected
    dedup = read_output(spark, out, "dedup", RAW_SCHEMA)
    assert dedup.count() == dedup.select("request_id").distinct().count()
    assert {r.request_id for r in read_output(spark, out, "late", RAW_SCHEMA).collect()} == late


def test_stream_answers_outcomes_and_counts(spark, small_dir, scratch):
    from ratewise.operators.lookup import lookup_batch
    from ratewise.operators.outcomes import label_outcomes
    from ratewise.plans.stream_jobs import ANSWER_SCHEMA, OUTCOME_SCHEMA, current_counts
    from ratewise.sources.catalog import Catalog

    cat = Catalog.load(spark, small_dir)
    rows = _keyed_rows(spark, small_dir)
    expected, late = stream_model(rows)
    staging, source = os.path.join(scratch, "staging"), os.path.join(scratch, "source")
    os.makedirs(source)
    parts = _split_log(small_dir, staging, 3)
    out = os.path.join(scratch, "out")
    for p in parts[:1]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream_log(spark, source, out, {"answers", "outcomes", "counts"}, cat=cat, files_per_batch=1)
    for p in parts[1:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream_log(spark, source, out, {"answers", "outcomes", "counts"}, cat=cat, files_per_batch=1)

    requests = read_requests(spark, small_dir)
    accepted = [rid for rid, (ok, _) in expected.items() if ok]
    accepted_df = spark.createDataFrame([(r,) for r in accepted], "request_id long")
    batch_answers = lookup_batch(cat, requests.join(accepted_df, "request_id", "left_semi"))
    streamed = read_output(spark, out, "answers", ANSWER_SCHEMA)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch_answers.select(*streamed.columns).collect()))

    parsed = parsed_requests(requests).join(
        spark.createDataFrame([(r,) for r in late], "request_id long"), "request_id", "left_anti")
    decisions = spark.createDataFrame([(r, ok, w) for r, (ok, w) in expected.items()],
                                      "request_id long, accepted boolean, wait_s int")
    batch_outcomes = label_outcomes(parsed, decisions, batch_answers.withColumn("rows", F.lit(1)))
    streamed_outcomes = read_output(spark, out, "outcomes", OUTCOME_SCHEMA + ", ts_us long").drop("ts_us")
    assert sorted(map(tuple, streamed_outcomes.collect())) == \
        sorted(map(tuple, batch_outcomes.select(*streamed_outcomes.columns).collect()))

    counts = current_counts(spark, out)
    by_hour = (read_output(spark, out, "outcomes", OUTCOME_SCHEMA + ", ts_us long")
               .groupBy(F.date_trunc("hour", F.timestamp_micros("ts_us")).alias("window_start"), "outcome")
               .agg(F.count(F.lit(1)).alias("requests")))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, by_hour.collect()))


def test_burst_numbers_follow_time(spark, odd_dir):
    got = request_bursts(read_requests(spark, odd_dir), bucket_us=60_000_000).collect()
    by_client = {}
    for r in got:
        by_client.setdefault(r.client_key, []).append((r.first_ts_us, r.burst_no))
    for rows in by_client.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))
