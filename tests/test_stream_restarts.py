"""Streamed outcomes keep to one catalog and count a replayed batch once.  The requests are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from ratewise.plans.stream_jobs import OUTCOME_SCHEMA, current_counts, stream_log
from ratewise.sources.catalog import SCHEMAS, Catalog
from ratewise.streaming.lookup_log import read_output
from tests.golden import golden_catalog

SCHEMA = pa.schema([(f.name, pa.int64() if f.name in ("request_id", "ts_us") else pa.string())
                    for f in SCHEMAS["lookup_requests"].fields])


def test_replaced_catalog_and_replayed_batch(spark, scratch):
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)
    cat = golden_catalog(spark)
    emptied = Catalog.from_frames({name: table.limit(0) for name, table in cat.tables().items()})

    def stream(catalog):
        stream_log(spark, source, out, {"outcomes", "counts"}, cat=catalog)
        outcomes = read_output(spark, out, "outcomes", OUTCOME_SCHEMA)
        return (sorted((r["request_id"], r["outcome"]) for r in outcomes.collect()),
                [(r["outcome"], r["requests"]) for r in current_counts(spark, out).collect()])

    def arrive(request_id):
        row = {"request_id": request_id, "ts_us": request_id * 10_000_000, "remote_addr": "10.0.0.1",
               "roles_raw": "1", "code_raw": "1"}
        pq.write_table(pa.Table.from_pylist([row], SCHEMA), os.path.join(source, f"{request_id}.parquet"))

    arrive(0)
    assert stream(cat) == ([(0, "ok")], [("ok", 1)])
    arrive(1)
    both = ([(0, "ok"), (1, "ok")], [("ok", 2)])
    assert stream(emptied) == both

    # Without its commit mark, the second batch runs again at the next start.
    for mark in ("1", ".1.crc"):
        os.remove(os.path.join(out, "_checkpoint", "commits", mark))
    assert stream(emptied) == both
    assert os.path.exists(os.path.join(out, "_checkpoint", "commits", "1"))
