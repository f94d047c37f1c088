"""The lookup log read as a stream: per-client state, cooldown and routed outputs.

Each micro-batch is decided as a whole with the batch operators, so a client
with a large share of the log is spread over many tasks.  What later batches
need to know is kept as two small tables, written under the batch's id:

* per client, the largest ts_us seen and the last accepted request,
* the request ids of each client's last hour, so that redelivered copies,
  which arrive within minutes, are dropped.

``foreachBatch`` writes every output and both tables to folders named by
batch id.  A replayed batch starts from the tables of the batch before it and
overwrites its own folders, which makes every output exactly-once.  The final
result never depends on how the log is cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.identifiers import COOLDOWN_US, client_key, has_digit, wait_seconds
from ratewise.operators.cooldown import cooldown
from ratewise.operators.outcomes import LATE_US, before_in_arrival
from ratewise.session import materialize
from ratewise.sources.catalog import SCHEMAS

CLIENTS_SCHEMA = "client_key string, max_seen long, last struct<ts_us:bigint,request_id:bigint>"
RECENT_SCHEMA = "client_key string, request_id long, seen_at long"
RAW_COLUMNS = [f.name for f in SCHEMAS["lookup_requests"].fields]


def source_glob(data_dir: str, table: str = "lookup_requests") -> str:
    """A glob naming the table's files, as the streaming file source needs a pattern."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The lookup log as a stream of appended Parquet files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS["lookup_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def accept_in_arrival_order(keyed: DataFrame, cooldown_us: int = COOLDOWN_US) -> DataFrame:
    """Adds ``accepted`` and ``wait_s`` to keyed, punctual rows, decided in order of request_id.

    ``last`` is the client's last accepted request of earlier batches, NULL if
    none.  An accepted request is newer than all its client sent before, so
    only rows that set a new maximum can be accepted.  Among those, arrival
    order is time order, and the batch cooldown decides them.  The last
    accepted request takes part under a negative id (ids are not negative),
    so that it starts the sequence.
    """
    rows = before_in_arrival(keyed, F.col("ts_us"), "_newest")
    leading = rows.where(F.col("ts_us") > F.greatest(
        F.coalesce("_newest", F.col("ts_us") - 1), F.coalesce("last.ts_us", F.col("ts_us") - 1)))
    earlier = (keyed.where(F.col("last").isNotNull())
               .select((-1 - F.col("last.request_id")).alias("request_id"), "client_key",
                       F.col("last.ts_us").alias("ts_us")).distinct())
    accepted = (cooldown(leading.select("request_id", "client_key", "ts_us").unionByName(earlier),
                         cooldown_us=cooldown_us)
                .where(F.col("accepted")).select("request_id", "accepted"))
    decided = (keyed.join(accepted, "request_id", "left")
               .withColumn("accepted", F.coalesce("accepted", F.lit(False))).transform(materialize))
    decided = before_in_arrival(decided, F.when(F.col("accepted"), F.col("ts_us")), "_last_accepted")
    gap = F.col("ts_us") - F.greatest("_last_accepted", "last.ts_us")
    return (decided.withColumn("wait_s", F.when(~F.col("accepted"), wait_seconds(gap, cooldown_us)))
            .drop("_last_accepted"))


def decide(batch: DataFrame, clients: DataFrame, recent: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decisions of one micro-batch, and the two state tables after it.

    Decisions have the raw columns of each request once, with client_key,
    keyed, late, accepted and wait_s; the last two are NULL for late rows and
    rows without a key.
    """
    first = (batch.distinct().join(recent.select("request_id"), "request_id", "left_anti")
             .withColumn("client_key", client_key(F.col("forwarded_for"), F.col("remote_addr")))
             .withColumn("keyed", has_digit(F.col("code_raw")) | has_digit(F.col("barcode_raw")))
             .transform(materialize))
    rows = first.select("request_id", "client_key", "ts_us", "keyed").join(clients, "client_key", "left")
    newest = F.greatest("_seen", "max_seen")
    rows = (before_in_arrival(rows, F.col("ts_us"), "_seen")
            .withColumn("late", F.coalesce(F.col("ts_us") < newest - LATE_US, F.lit(False)))
            .withColumn("seen_at", F.when(F.col("late"), newest).otherwise(F.col("ts_us")))
            .drop("_seen").transform(materialize))
    punctual = rows.where(F.col("keyed") & ~F.col("late")).select("request_id", "client_key", "ts_us", "last")
    decided = accept_in_arrival_order(punctual).select("request_id", "accepted", "wait_s")
    rows = (rows.select("request_id", "client_key", "ts_us", "late", "seen_at")
            .join(decided, "request_id", "left").transform(materialize))

    newest_accepted = F.max(F.when(F.col("accepted"), F.struct("ts_us", "request_id")))
    clients = (rows.groupBy("client_key").agg(F.max("ts_us").alias("max_seen"), newest_accepted.alias("last"))
               .unionByName(clients)
               .groupBy("client_key").agg(F.max("max_seen").alias("max_seen"), F.max("last").alias("last"))
               .transform(materialize))
    recent = (rows.select("client_key", "request_id", "seen_at").unionByName(recent)
              .join(clients.select("client_key", "max_seen"), "client_key")
              .where(F.col("seen_at") >= F.col("max_seen") - LATE_US).drop("max_seen"))
    return first.join(rows.drop("client_key", "ts_us", "seen_at"), "request_id"), clients, recent


Router = Callable[[DataFrame, int], dict[str, DataFrame]]


def run_routed(stream: DataFrame, out_dir: str, checkpoint: str, route: Router, available_now: bool = True):
    """Decide ``stream`` to its end, writing each routed output to ``out_dir/<name>/batch=<id>``.

    The state tables lie in ``out_dir/_clients`` and ``out_dir/_recent``, in
    the same way.
    """
    def folder(name: str, batch_id: int) -> str:
        return f"{out_dir}/{name}/batch={batch_id:012d}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def state(name: str, schema: str) -> DataFrame:
            if batch_id == 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(folder(name, batch_id - 1))

        decided, clients, recent = decide(batch, state("_clients", CLIENTS_SCHEMA), state("_recent", RECENT_SCHEMA))
        decided.persist()
        try:
            outputs = route(decided, batch_id) | {"_clients": clients, "_recent": recent}
            for name, frame in outputs.items():
                frame.write.mode("overwrite").parquet(folder(name, batch_id))
        finally:
            decided.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """All batches written for one routed output (empty with ``schema`` before any batch)."""
    try:
        return spark.read.parquet(f"{out_dir}/{name}").drop("batch")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
