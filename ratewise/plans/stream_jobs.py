"""Streaming jobs over the lookup log: cooldown, clean stream, answers, outcomes, counts.

All of them share one stateful pass (``ratewise.streaming.lookup_log``); each
job routes the decisions it needs to its own outputs.  The catalog is copied
when the stream first starts, and every batch reads that copy.  Called with a session and a
data folder, a job streams the folder's log to completion (available-now
trigger) into a fresh run folder and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.lookup import answered_products, lookup_batch
from ratewise.operators.outcomes import label_outcomes
from ratewise.operators.precedence import RESULT_COLUMNS
from ratewise.operators.requests import parse_requests
from ratewise.session import materialize
from ratewise.sources.catalog import Catalog
from ratewise.sources.store import current_version, publish_version, run_folder
from ratewise.streaming.lookup_log import (
    RAW_COLUMNS, read_log_stream, read_output, run_routed, source_glob,
)

COOLDOWN_SCHEMA = "request_id long, client_key string, ts_us long, accepted boolean, wait_s int"
RAW_SCHEMA = ("request_id long, ts_us long, forwarded_for string, remote_addr string, branch_raw string, "
              "roles_raw string, barcode_raw string, code_raw string")
OUTCOME_SCHEMA = "request_id long, client_key string, outcome string, wait_s int, result_rows long"
COUNTS_SCHEMA = "window_start timestamp, outcome string, requests long"
ANSWER_SCHEMA = ("request_id long, role_id int, role_name string, product_id long, description string, "
                 "barcode string, manufacturer string, brand string, family string, category string, "
                 "line string, rate decimal(9,4), level string")


def cooldown_rows(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("keyed") & ~F.col("late")).select(
        "request_id", "client_key", "ts_us", "accepted", "wait_s")


def answer_rows(cat: Catalog, batch: DataFrame) -> DataFrame:
    return lookup_batch(cat, batch.where(F.col("accepted")).select(*RAW_COLUMNS)) \
        .select("request_id", *RESULT_COLUMNS)


def outcome_rows(cat: Catalog, batch: DataFrame) -> DataFrame:
    current = batch.where(~F.col("late"))
    parsed = parse_requests(current.select(*RAW_COLUMNS))
    decisions = current.where(F.col("keyed")).select("request_id", "accepted", "wait_s")
    answers = answered_products(cat, parsed.join(decisions.where(F.col("accepted")), "request_id", "left_semi"))
    return label_outcomes(parsed, decisions, answers).join(current.select("request_id", "ts_us"), "request_id")


def hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Outcomes per UTC hour of their request."""
    hour = F.date_trunc("hour", F.timestamp_micros("ts_us"))
    return outcomes.groupBy(hour.alias("window_start"), "outcome").agg(F.count(F.lit(1)).alias("requests"))


def catalog_copy(cat: Catalog, root: str) -> Catalog:
    """The copy of the catalog under ``root``, made from ``cat`` if there is none yet.

    A catalog replaced while the stream runs, or between a stop and a
    restart, thus changes no answer.
    """
    copies = {}
    for name, frame in cat.tables().items():
        spark, folder = frame.sparkSession, f"{root}/{name}"
        copies[name] = spark.read.parquet(current_version(spark, folder) or publish_version(frame, folder))
    return Catalog.from_frames(copies)


def stream_log(spark: SparkSession, source: str, out_dir: str, routes: set[str],
               cat: Catalog | None = None, files_per_batch: int | None = None):
    """Stream the log at ``source`` once, writing the requested outputs under ``out_dir``.

    routes: any of 'cooldown', 'dedup', 'late', 'answers', 'outcomes', 'counts'.  The
    checkpoint lives in ``out_dir/_checkpoint``; running again with the same
    ``out_dir`` resumes where the last run stopped.
    """
    if cat is not None:
        cat = catalog_copy(cat, f"{out_dir}/_catalog")

    def route(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        out = {}
        if "cooldown" in routes:
            out["cooldown"] = cooldown_rows(batch)
        if "dedup" in routes:
            out["dedup"] = batch.where(~F.col("late")).select(*RAW_COLUMNS)
        if "late" in routes:
            out["late"] = batch.where(F.col("late")).select(*RAW_COLUMNS)
        if "answers" in routes:
            out["answers"] = answer_rows(cat, batch)
        if routes & {"outcomes", "counts"}:
            outcomes = outcome_rows(cat, batch).transform(materialize)
            named = {"outcomes": outcomes, "counts": hourly_counts(outcomes)}
            out |= {name: named[name] for name in routes & named.keys()}
        return out

    return run_routed(read_log_stream(spark, source, files_per_batch), out_dir, f"{out_dir}/_checkpoint", route)


def request_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "request_cooldown_stream")
    stream_log(spark, source_glob(data_dir), out, {"cooldown"})
    return read_output(spark, out, "cooldown", COOLDOWN_SCHEMA)


def stream_dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_dedup_requests")
    stream_log(spark, source_glob(data_dir), out, {"dedup", "late"})
    return read_output(spark, out, "dedup", RAW_SCHEMA)


def lookup_answer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "lookup_answer_stream")
    stream_log(spark, source_glob(data_dir), out, {"answers"}, cat=Catalog.load(spark, data_dir))
    return read_output(spark, out, "answers", ANSWER_SCHEMA)


def request_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "request_outcomes_stream")
    stream_log(spark, source_glob(data_dir), out, {"outcomes"}, cat=Catalog.load(spark, data_dir))
    return read_output(spark, out, "outcomes", OUTCOME_SCHEMA + ", ts_us long").drop("ts_us")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly outcome counts as of the last batch streamed to ``out_dir``.

    Every batch stores its own counts, which a replay overwrites, so their sum
    counts each outcome once, however late its request arrived.
    """
    return (read_output(spark, out_dir, "counts", COUNTS_SCHEMA)
            .groupBy("window_start", "outcome").agg(F.sum("requests").alias("requests")))


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_outcome_counts")
    stream_log(spark, source_glob(data_dir), out, {"counts"}, cat=Catalog.load(spark, data_dir))
    return current_counts(spark, out)
