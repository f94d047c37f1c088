"""What each logged lookup showed the user, and traffic views built on it.

Outcome of a request, the first that holds: 'no_key' (no code or barcode
digit), 'throttled' (the per-client cooldown stops it), 'invalid' (no usable
role), 'not_found' (the lookup returns no rows), else 'ok'.  Accepted
requests that turn out invalid or not found still start the cooldown.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.identifiers import COOLDOWN_US
from ratewise.operators.cooldown import HOUR_US, bursts, carry_max, cooldown
from ratewise.operators.lookup import answered_products
from ratewise.operators.requests import PARSED_COLUMNS, parse_requests
from ratewise.session import materialize
from ratewise.sources.catalog import Catalog

OUTCOMES = ("no_key", "throttled", "invalid", "not_found", "ok")
LATE_US = 3_600_000_000
OUTCOME_COLUMNS = ["request_id", "client_key", "outcome", "wait_s", "result_rows"]
# What cooldown and lookup need of a request, and what a stored outcome keeps of it for later corrections.
ASKED_COLUMNS = ["request_id", "ts_us", "client_key", "mode", "code", "barcode", "branch_id", "roles", "status", "keyed"]
STORED_FACTS = tuple(c for c in ASKED_COLUMNS if c not in OUTCOME_COLUMNS)


def parsed_requests(requests: DataFrame, columns: Iterable[str] = PARSED_COLUMNS) -> DataFrame:
    """Each request once, with its parsed parameters, client and keyed flag, or only the ``columns`` asked for."""
    return parse_requests(requests, columns)


def keyed_requests(requests: DataFrame) -> DataFrame:
    """request_id, client_key and ts_us of every request with a key, once."""
    return parsed_requests(requests).where(F.col("keyed")).select("request_id", "client_key", "ts_us")


def cooldown_decisions(requests: DataFrame, cooldown_us: int = COOLDOWN_US) -> DataFrame:
    """request_id, client_key, ts_us, accepted, wait_s for every keyed request."""
    return cooldown(keyed_requests(requests), "client_key", cooldown_us).select(
        "request_id", "client_key", "ts_us", "accepted", "wait_s")


def label_outcomes(parsed: DataFrame, decisions: DataFrame, answers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Combine parsed requests, cooldown decisions and lookup answers into outcomes.

    ``decisions`` has (request_id, accepted, wait_s) for keyed requests and
    ``answers`` (request_id, rows) of accepted requests, one row or more each.
    The columns of ``parsed`` named in ``keep`` are returned as well.
    """
    counts = answers.groupBy("request_id").agg(F.sum("rows").alias("_rows"))
    joined = (parsed.select(*dict.fromkeys(["request_id", "client_key", "keyed", "status", *keep]))
              .join(decisions.select("request_id", "accepted", "wait_s"), "request_id", "left")
              .join(counts, "request_id", "left"))
    outcome = (F.when(~F.col("keyed"), F.lit("no_key"))
               .when(~F.col("accepted"), F.lit("throttled"))
               .when(F.col("status") == "invalid", F.lit("invalid"))
               .when(F.col("_rows").isNull(), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    return joined.select(
        "request_id", "client_key", outcome.alias("outcome"),
        F.when(outcome == "throttled", F.col("wait_s")).alias("wait_s"),
        F.when(outcome.isin("ok", "not_found"), F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint"))
        .alias("result_rows"), *keep,
    )


def outcomes_and_answers(cat: Catalog, requests: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Outcomes of every request, and the products the answered ones showed.

    The log is parsed once.  Only requests the cooldown accepts are looked up,
    and their answer rows are counted per product without being built.  They
    are stored first, as several steps of the lookup read them.  The second
    result has (request_id, product_id, rows).
    """
    parsed = parsed_requests(requests, dict.fromkeys([*ASKED_COLUMNS, *keep])).transform(materialize)
    return decided_outcomes(cat, parsed, parsed, keep)


def decided_outcomes(cat: Catalog, parsed: DataFrame, asked: DataFrame, keep: tuple[str, ...] = (),
                     known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Outcomes and answers of ``parsed`` requests; those in ``asked`` are looked up if accepted, ``known`` has other answers."""
    keyed = parsed.where(F.col("keyed")).select("request_id", "client_key", "ts_us")
    decisions = cooldown(keyed, "client_key").select("request_id", "accepted", "wait_s").transform(materialize)
    accepted = (asked.where(F.col("status") == "ok").select("request_id", "mode", "code", "barcode", "branch_id", "roles")
                .join(decisions.where(F.col("accepted")), "request_id", "left_semi").transform(materialize))
    answers = answered_products(cat, accepted).transform(materialize)
    if known is not None:
        answers = answers.unionByName(known, allowMissingColumns=True)
    return label_outcomes(parsed, decisions, answers, keep), answers


def updated_outcomes(cat: Catalog, fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Outcomes of the parsed requests ``fresh``, and of those ``stored`` ones that they may change, with ``ASKED_COLUMNS``.

    A client's cooldown stays as it was up to its last accepted request before
    the first fresh one, and goes on from there.  Only requests without a
    stored answer are looked up.
    """
    first = fresh.where("keyed").groupBy("client_key").agg(F.min("ts_us").alias("_first"))
    theirs = stored.where("keyed").join(first, "client_key")
    since = (theirs.where((F.col("outcome") != "throttled") & (F.col("ts_us") < F.col("_first")))
             .groupBy("client_key").agg(F.max("ts_us").alias("_since")))
    again = theirs.join(since, "client_key", "left").where(F.col("_since").isNull() | (F.col("ts_us") >= F.col("_since")))
    parsed = (fresh.select(*ASKED_COLUMNS, F.lit(None).cast("bigint").alias("result_rows"))
              .unionByName(again.select(*ASKED_COLUMNS, "result_rows")).transform(materialize))
    known = parsed.where("result_rows > 0").select("request_id", F.col("result_rows").alias("rows"))
    return decided_outcomes(cat, parsed, parsed.where("result_rows IS NULL"), STORED_FACTS, known)[0]


def request_outcomes(cat: Catalog, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One outcome per request_id, with the wait shown and the number of answer rows; and ``keep``, parsed columns."""
    return outcomes_and_answers(cat, requests, keep)[0]


def request_bursts(requests: DataFrame, cooldown_us: int = COOLDOWN_US,
                   bucket_us: int = HOUR_US) -> DataFrame:
    """Per client, the bursts of keyed requests separated by pauses of at least the cooldown.

    Bursts are numbered per (client, hour of their start) and offset by the
    number of the client's bursts in earlier hours, taken from a small
    per-hour table, so a client with a huge number of bursts is still
    numbered in many tasks.
    """
    decided = cooldown(parsed_requests(requests).where(F.col("keyed"))
                       .select("request_id", "client_key", "ts_us"), "client_key", cooldown_us)
    per_burst = (decided.groupBy("client_key", "burst_start")
                 .agg(F.max("ts_us").alias("last_ts_us"),
                      F.count(F.lit(1)).alias("requests"),
                      F.count(F.when(F.col("accepted"), 1)).alias("accepted"))
                 .withColumn("_hour", F.floor(F.col("burst_start") / F.lit(bucket_us)).cast("bigint")))
    in_hour = F.row_number().over(Window.partitionBy("client_key", "_hour").orderBy("burst_start"))
    earlier = (per_burst.groupBy("client_key", "_hour").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.partitionBy("client_key").orderBy("_hour")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_n"))
    numbered = (per_burst.withColumn("_in_hour", in_hour)
                .join(earlier, ["client_key", "_hour"], "inner")
                .withColumn("burst_no", (F.col("_before") + F.col("_in_hour")).cast("bigint")))
    return numbered.select("client_key", "burst_no", F.col("burst_start").alias("first_ts_us"),
                           "last_ts_us", "requests", "accepted")


def late_requests(requests: DataFrame, lateness_us: int = LATE_US) -> DataFrame:
    """Requests more than ``lateness_us`` behind their client's already-seen traffic.

    Arrival order is ascending request_id; ``seen_max_us`` is the greatest
    ts_us of the client's earlier-arriving requests.  The running maximum is
    computed per (client, block of request ids) with a carry from earlier
    blocks, so a very active client is spread over many tasks.
    """
    base = parsed_requests(requests).select("request_id", "client_key", "ts_us")
    return flag_late(base, lateness_us).where(F.col("is_late")).select(
        "request_id", "client_key", "ts_us", "seen_max_us",
        (F.col("seen_max_us") - F.col("ts_us")).alias("lateness_us"))


ARRIVAL_BLOCK = 1 << 16


def before_in_arrival(df: DataFrame, value: Column, name: str, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the client's earlier-arriving rows (NULL if none)."""
    return carry_max(df, ["client_key"], value, name, include_current=False, bucket=block, order=["request_id"])


def flag_late(base: DataFrame, lateness_us: int = LATE_US, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Adds ``seen_max_us`` and ``is_late`` to (request_id, client_key, ts_us) rows."""
    return before_in_arrival(base, F.col("ts_us"), "seen_max_us", block).withColumn(
        "is_late", F.coalesce(F.col("ts_us") < F.col("seen_max_us") - F.lit(lateness_us), F.lit(False)))


__all__ = ["OUTCOMES", "parsed_requests", "keyed_requests", "cooldown_decisions", "label_outcomes",
           "outcomes_and_answers", "request_outcomes", "request_bursts", "late_requests", "flag_late",
           "before_in_arrival", "bursts"]
