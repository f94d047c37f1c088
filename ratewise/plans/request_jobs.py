"""Request-log jobs: cleaning, cooldown, outcomes, answers and traffic views.

Every job reads the raw lookup log (and the catalog where answers are
needed) from a data folder and returns a DataFrame.  Jobs that store data
write under the shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators import barcode_matches, outcomes as oc
from ratewise.operators import requests as rq
from ratewise.operators.cooldown import cooldown
from ratewise.operators.lookup import first_answers, lookup_batch
from ratewise.operators.reports import role_label
from ratewise.session import materialize
from ratewise.sources.catalog import Catalog, read_requests, read_table
from ratewise.sources.store import current_version, publish_version, run_folder

COOLDOWN_LENGTHS_S = (1, 2, 4, 8, 16)


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.dedup_requests(read_requests(spark, data_dir))


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.clean_identifiers(read_requests(spark, data_dir))


def default_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.default_branch(read_requests(spark, data_dir))


def extract_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.extract_roles(read_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.validate_requests(read_requests(spark, data_dir))


def client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.client_keys(read_requests(spark, data_dir))


def intake(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean and validate the log; write usable requests to ``out_dir/clean`` and the
    rest, with their raw columns, to ``out_dir/quarantine``.  Returns every typed row.

    The log is de-duplicated and typed once, in one pass that keeps the raw
    columns beside the typed ones; that table is checkpointed and both
    folders and the returned rows are cut from it.
    """
    raw = rq.dedup_requests(read_requests(spark, data_dir))
    typed_columns = rq.intake_rows(raw).columns
    both = rq.intake_rows(raw, keep_raw=True).transform(materialize)
    both.where(F.col("status") == "ok").select(*typed_columns) \
        .write.mode("errorifexists").parquet(f"{out_dir}/clean")
    both.where(F.col("status") != "ok").select("status", *rq.RAW_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return both.select(*typed_columns)


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake(spark, data_dir, run_folder(spark, "request_intake"))


def request_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.cooldown_decisions(read_requests(spark, data_dir))


def rate_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_batch(Catalog.load(spark, data_dir), read_requests(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.request_outcomes(Catalog.load(spark, data_dir), read_requests(spark, data_dir))


def lookup_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product header of each answered lookup: eight texts from its first answer row."""
    first = first_answers(Catalog.load(spark, data_dir), read_requests(spark, data_dir))
    shown = first.withColumn("code", F.col("product_id").cast("string")).withColumn("brand", F.lit(""))
    fields = ["barcode", "code", "description", "manufacturer", "brand", "family", "category", "line"]
    return shown.select("request_id", *[F.coalesce(c, F.lit("")).alias(c) for c in fields])


def role_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role cards of each lookup: label, role, numeric rate and level per answer row."""
    rows = lookup_batch(Catalog.load(spark, data_dir), read_requests(spark, data_dir), texts=())
    level = F.when(F.col("level").isNull() | (F.col("level") == ""), F.lit("—")).otherwise(F.col("level"))
    return rows.select("request_id", "product_id", role_label(F.col("role_name"), F.col("role_id")).alias("label"),
                       "role_id", F.col("rate").cast("double").alias("rate"), level.alias("level"))


def request_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: requests, distinct clients and the count of each outcome."""
    cat, requests = Catalog.load(spark, data_dir), read_requests(spark, data_dir)
    rows = oc.request_outcomes(cat, requests, keep=("ts_us",)).withColumn(
        "day_utc", F.to_date(F.timestamp_micros(F.col("ts_us"))))
    return (rows.groupBy("day_utc")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("client_key").alias("clients"),
                 *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in oc.OUTCOMES]))


def activity(requests: DataFrame) -> DataFrame:
    """Per client: requests, keyed requests, cooldown decisions, active span, longest wait.

    The log is parsed once.  Requests and decisions are counted per client
    before they are joined.
    """
    parsed = oc.parsed_requests(requests).select("request_id", "client_key", "ts_us", "keyed").transform(materialize)
    seen = (parsed.groupBy("client_key")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("keyed"), 1)).alias("keyed"),
                 F.timestamp_micros(F.min("ts_us")).alias("first_ts"),
                 F.timestamp_micros(F.max("ts_us")).alias("last_ts")))
    decided = (cooldown(parsed.where("keyed").drop("keyed"), "client_key").groupBy("client_key")
               .agg(F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                    F.count(F.when(~F.col("accepted"), 1)).alias("throttled"),
                    F.max("wait_s").alias("max_wait_s")))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (seen.join(decided, "client_key", "left")
            .select("client_key", "requests", "keyed", count("accepted"), count("throttled"), "first_ts", "last_ts", "max_wait_s"))


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity(read_requests(spark, data_dir))


def throttle_offenders(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The clients the cooldown throttles most (a top-k report: ``top`` rows at most)."""
    ranked = (activity(read_requests(spark, data_dir)).where(F.col("throttled") > 0)
              .orderBy(F.col("throttled").desc(), F.col("client_key").asc())
              .limit(top))
    place = F.row_number().over(Window.orderBy(F.col("throttled").desc(), F.col("client_key").asc()))
    return ranked.select(place.alias("place"), "client_key", "throttled", "requests",
                         (F.col("throttled") / F.col("keyed")).alias("share"))


def _answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, product_id, client_key) for every product an 'ok' request was answered with.

    Answer rows exist only for accepted requests that found something, that
    is exactly the 'ok' ones.
    """
    cat, requests = Catalog.load(spark, data_dir), read_requests(spark, data_dir)
    outcomes, answers = oc.outcomes_and_answers(cat, requests)
    return (answers.select("request_id", "product_id")
            .join(outcomes.where(F.col("outcome") == "ok").select("request_id", "client_key"),
                  "request_id", "inner"))


def top_looked_up_products(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The products most often answered by lookups (a top-k report)."""
    per_product = (_answered(spark, data_dir).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_key").alias("clients")))
    ranked = per_product.orderBy(F.col("requests").desc(), F.col("product_id").asc()).limit(top)
    place = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("product_id").asc()))
    return ranked.select(place.alias("place"), "product_id", "requests", "clients")


def approx_top_products(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Popular products for answer caching: those that answer at least one in 75 answered requests, ``top`` at most."""
    return frequent_products(_answered(spark, data_dir), top)


def frequent_products(answered: DataFrame, top: int, share: float = 1 / 75, tracked: int = 100_000) -> DataFrame:
    """The products in at least ``share`` of the requests of ``answered`` (request_id, product_id), in one pass.

    Tasks keep mergeable sketches of fixed size: a frequent-items sketch that
    tracks ``tracked`` products, off by less than one in 50,000 rows, and a
    distinct count of requests, off by about 1 %.
    """
    sketches = answered.agg(F.expr(f"approx_top_k(product_id, {int(top)}, {int(tracked)})").alias("found"),
                            F.approx_count_distinct("request_id", 0.01).alias("requests"))
    return (sketches.select(F.explode("found").alias("row"), "requests")
            .where(F.col("row.count") >= share * F.col("requests"))
            .select(F.col("row.item").alias("product_id"), F.col("row.count").alias("requests_approx")))


def not_found_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and barcodes users searched that returned nothing, and whether the key is known."""
    cat, requests = Catalog.load(spark, data_dir), read_requests(spark, data_dir)
    missed = oc.request_outcomes(cat, requests, keep=("mode", "code_digits", "barcode")).where(F.col("outcome") == "not_found")
    code_digits = F.regexp_replace(F.col("code_digits"), "^0+(?=[0-9])", "")
    keyed = missed.select("request_id", "client_key", "mode",
                          F.when(F.col("mode") == "code", code_digits).otherwise(F.col("barcode")).alias("search_key"))
    grouped = (keyed.groupBy("mode", "search_key")
               .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_key").alias("clients")))
    product_keys = (cat.products.where(F.col("product_id").isNotNull())
                    .select(F.lit("code").alias("mode"), F.col("product_id").cast("string").alias("search_key")))
    barcode_keys = (cat.barcodes.where(F.col("barcode").isNotNull())
                    .select(F.lit("barcode").alias("mode"), F.col("barcode").alias("search_key")))
    known = product_keys.unionByName(barcode_keys).distinct().withColumn("known", F.lit(True))
    return (grouped.join(known, ["mode", "search_key"], "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.request_bursts(read_requests(spark, data_dir))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.late_requests(read_requests(spark, data_dir))


def hourly_load_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lookups per branch (NULL kept) and UTC hour, with distinct clients."""
    parsed = oc.parsed_requests(read_requests(spark, data_dir)).where(F.col("status") == "ok")
    return (parsed.withColumn("hour_utc", F.date_trunc("hour", F.timestamp_micros(F.col("ts_us"))))
            .groupBy("branch_id", "hour_utc")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_key").alias("clients")))


def role_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which role lists lookups ask for, defaults included, with their share of all requests."""
    parsed = oc.parsed_requests(read_requests(spark, data_dir))
    lists = parsed.select(
        F.array_sort(F.array_distinct(F.array_compact(F.col("roles")))).alias("roles"),
        "used_default")
    total = parsed.agg(F.count(F.lit(1))).scalar()
    return (lists.groupBy("roles")
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("used_default"), 1)).alias("defaulted"))
            .withColumn("share", F.col("requests") / total))


def cooldown_sensitivity(spark: SparkSession, data_dir: str, lengths_s=COOLDOWN_LENGTHS_S) -> DataFrame:
    """Keyed, accepted and throttled counts, and throttled clients, per cooldown length."""
    keyed = oc.keyed_requests(read_requests(spark, data_dir)).transform(materialize)
    parts = []
    for seconds in lengths_s:
        decided = cooldown(keyed, "client_key", seconds * 1_000_000)
        parts.append(decided.agg(
            F.lit(seconds).alias("cooldown_s"),
            F.count(F.lit(1)).alias("keyed"),
            F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
            F.count(F.when(~F.col("accepted"), 1)).alias("throttled"),
            F.countDistinct(F.when(~F.col("accepted"), F.col("client_key"))).alias("throttled_clients")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day (relative error ``rsd``)."""
    parsed = oc.parsed_requests(read_requests(spark, data_dir))
    return (parsed.withColumn("day_utc", F.to_date(F.timestamp_micros(F.col("ts_us"))))
            .groupBy("day_utc")
            .agg(F.greatest(F.approx_count_distinct("client_key", rsd), F.lit(1)).cast("bigint")
                 .alias("clients_approx")))



def merge_increment(cat: Catalog, requests: DataFrame, low: int, high: int, root: str) -> bool:
    """Merge the log's request ids in [low, high) into the outcome table stored under ``root``.

    Only requests the table lacks are parsed and looked up.  They may change
    the cooldown of stored requests of their clients, which are then upserted
    with them by request_id; what this needs is stored beside the outcomes.
    When all requests are stored already, no new version is written.  Returns
    whether the table changed.
    """
    spark = requests.sparkSession
    path = current_version(spark, root)
    increment = requests.where((F.col("request_id") >= low) & (F.col("request_id") < high))
    if path is None:
        publish_version(oc.request_outcomes(cat, increment, keep=oc.STORED_FACTS), root)
        return True
    stored = spark.read.parquet(path)
    fresh = (oc.parsed_requests(increment, oc.ASKED_COLUMNS)
             .join(stored.select("request_id"), "request_id", "left_anti").transform(materialize))
    if fresh.isEmpty():
        return False
    changed = oc.updated_outcomes(cat, fresh, stored).transform(materialize)
    merged = stored.join(changed.select("request_id"), "request_id", "left_anti").select(*changed.columns).unionByName(changed)
    publish_version(merged, root)
    return True


def upsert_outcome_log(spark: SparkSession, data_dir: str, root: str, increments: int = 4) -> DataFrame:
    """Merge the whole log into the outcome table in consecutive request_id ranges.

    The second increment is merged twice to show that replays change nothing.
    Returns the stored table after the last merge.
    """
    cat, requests = Catalog.load(spark, data_dir), read_requests(spark, data_dir)
    low, high = requests.agg(F.min("request_id"), F.max("request_id")).first()
    if low is None:
        return spark.createDataFrame([], "request_id long, client_key string, outcome string, "
                                         "wait_s int, result_rows long")
    step = max(1, (high - low + increments) // increments)
    edges = [low + i * step for i in range(increments)] + [high + 1]
    plan = list(zip(edges[:-1], edges[1:]))
    for i, (a, b) in enumerate(plan):
        merge_increment(cat, requests, a, b, root)
        if i == 1:
            merge_increment(cat, requests, a, b, root)
    return spark.read.parquet(current_version(spark, root)).select(*oc.OUTCOME_COLUMNS)


def outcome_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_outcome_log(spark, data_dir, run_folder(spark, "outcome_log_upsert"))


def barcode_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return barcode_matches.barcode_match_suggestions(read_requests(spark, data_dir), read_table(spark, data_dir, "barcodes"))
