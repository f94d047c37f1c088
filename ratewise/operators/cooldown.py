"""Per-client cooldown over a request log, exact and without per-client hot spots.

Rule: per client, in order of (ts_us, request_id), a request is accepted when
the client has no earlier accepted request or at least ``cooldown_us`` passed
since the last accepted one; otherwise it is throttled and leaves the state
alone.  Each decision depends on the previous accepted request, so neither a
``lag`` nor a session window gives the answer.

How it runs in parallel:

1. *Bursts.*  A request at least ``cooldown_us`` after the previous request of
   its client is always accepted, so the log splits into independent bursts.
   Previous-request times and burst starts are computed with windows bounded
   per (client, time bucket) plus a carry from earlier buckets, so a client
   that makes a large share of all requests is still spread over many tasks.
2. *Short bursts* (every request within ``cooldown_us`` of the burst start)
   accept their first request only; this is plain column arithmetic.
3. *Long bursts of bounded size* (``SCAN_LIMIT`` requests) are scanned in
   order by an ``aggregate`` over the burst's sorted array, in the JVM.
4. *Longer bursts* are solved exactly by pointer doubling: each request points
   to the first request at least ``cooldown_us`` later in its burst, the
   accepted requests are the chain of pointers from the burst start, and the
   chain is enumerated with log2(length) rounds of joins.  Every round is
   checkpointed to the shared checkpoint folder to keep plans small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.identifiers import COOLDOWN_US, wait_seconds
from ratewise.session import checkpoint_dir, materialize

HOUR_US = 3_600_000_000
ORDER = ["ts_us", "request_id"]


def _bucket(c: Column, bucket_us: int) -> Column:
    return F.floor(c / F.lit(bucket_us)).cast("bigint")


def carry_max(df: DataFrame, part: list[str], value: Column, name: str,
              include_current: bool, bucket: int = HOUR_US, order: list[str] = ORDER) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows up to this one within ``part``.

    Rows are sorted by ``order``; ``include_current`` decides whether the row
    itself counts.  Windows are bounded per (part, ``bucket`` units of the
    first order column); the maximum of all earlier buckets is carried in from
    a small per-bucket table, so no single task has to hold a whole partition
    key.
    """
    bucket_col = f"_{name}_bucket"
    df = df.withColumn(bucket_col, _bucket(F.col(order[0]), bucket)).withColumn(f"_{name}_v", value)
    upper = 0 if include_current else -1
    in_bucket = F.max(f"_{name}_v").over(
        Window.partitionBy(*part, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper))
    per_bucket = (df.groupBy(*part, bucket_col).agg(F.max(f"_{name}_v").alias("_m"))
                  .withColumn(f"_{name}_prior", F.max("_m").over(
                      Window.partitionBy(*part).orderBy(bucket_col)
                      .rowsBetween(Window.unboundedPreceding, -1)))
                  .drop("_m"))
    return (df.withColumn(f"_{name}_in", in_bucket)
            .join(per_bucket, [*part, bucket_col], "inner")
            .withColumn(name, F.greatest(F.col(f"_{name}_in"), F.col(f"_{name}_prior")))
            .drop(bucket_col, f"_{name}_v", f"_{name}_in", f"_{name}_prior"))


def bursts(keyed: DataFrame, key: str = "client_key", cooldown_us: int = COOLDOWN_US,
           bucket_us: int = HOUR_US) -> DataFrame:
    """Tag each request with ``burst_start`` (ts_us of its burst's first request) and ``is_start``.

    A burst starts at a client's first request and at every request at least
    ``cooldown_us`` after the client's previous request.  One window pass per
    (client, bucket) finds starts inside a bucket; a small per-bucket table
    decides whether a bucket's first request starts a burst (from the last
    request of the previous non-empty bucket) and carries the latest start
    into later buckets.
    """
    b = "_bucket"
    df = keyed.withColumn(b, _bucket(F.col("ts_us"), bucket_us))
    w = Window.partitionBy(key, b).orderBy(*ORDER)
    prev = F.lag("ts_us").over(w)
    df = df.withColumn("_prev", prev)
    inner_start = F.col("_prev").isNotNull() & (F.col("ts_us") - F.col("_prev") >= cooldown_us)
    df = (df.withColumn("_inner_start", inner_start)
          .withColumn("_inner_burst", F.max(F.when(F.col("_inner_start"), F.col("ts_us"))).over(
              w.rowsBetween(Window.unboundedPreceding, 0))))
    per_bucket = (df.groupBy(key, b)
                  .agg(F.min("ts_us").alias("_first"), F.max("ts_us").alias("_last"),
                       F.max(F.when(F.col("_inner_start"), F.col("ts_us"))).alias("_last_inner")))
    over_buckets = Window.partitionBy(key).orderBy(b)
    per_bucket = (per_bucket
                  .withColumn("_prev_last", F.lag("_last").over(over_buckets))
                  .withColumn("_first_starts", F.col("_prev_last").isNull()
                              | (F.col("_first") - F.col("_prev_last") >= cooldown_us))
                  .withColumn("_bucket_last_start", F.greatest(
                      F.col("_last_inner"), F.when(F.col("_first_starts"), F.col("_first"))))
                  .withColumn("_carried", F.max("_bucket_last_start").over(
                      over_buckets.rowsBetween(Window.unboundedPreceding, -1)))
                  .select(key, b, "_first", "_first_starts", "_carried"))
    first_row = F.col("_prev").isNull()
    return (df.join(per_bucket, [key, b], "inner")
            .withColumn("is_start", F.col("_inner_start") | (first_row & F.col("_first_starts")))
            .withColumn("burst_start", F.greatest(
                F.col("_inner_burst"),
                F.when(F.col("_first_starts"), F.col("_first")),
                F.col("_carried")))
            .drop(b, "_prev", "_inner_start", "_inner_burst", "_first", "_first_starts", "_carried"))


def _next_pointers(rows: DataFrame, key: str, cooldown_us: int, bucket_us: int) -> DataFrame:
    """(request_id, to): the first request of the same burst at least ``cooldown_us`` later.

    An as-of lookup done with one running window: probes (ts + cooldown) and
    requests are sorted together in descending order, and a running minimum
    over requests gives, for each probe, the first request at or after it.
    Probes whose answer lies in a later time bucket take that bucket's first
    request from a small per-bucket table.
    """
    data = rows.select(key, "burst_start", F.col("ts_us").alias("t"), F.lit(1).alias("kind"),
                       "request_id", F.struct(F.col("ts_us").alias("ts"), F.col("request_id").alias("rid"),
                                              F.col("burst_start").alias("bs")).alias("hit"))
    probes = rows.select(key, "burst_start", (F.col("ts_us") + F.lit(cooldown_us)).alias("t"),
                         F.lit(0).alias("kind"), "request_id",
                         F.lit(None).cast(data.schema["hit"].dataType).alias("hit"))
    both = data.unionByName(probes).withColumn("_b", _bucket(F.col("t"), bucket_us))
    running = Window.partitionBy(key, "_b").orderBy(
        F.col("t").desc(), F.col("kind").desc(), F.col("request_id").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_first", F.min("hit").over(running)).where(F.col("kind") == 0)

    later = (both.groupBy(key, "_b").agg(F.min("hit").alias("_bf"))
             .withColumn("_later", F.min("_bf").over(
                 Window.partitionBy(key).orderBy(F.col("_b").desc())
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .drop("_bf"))
    nxt = F.coalesce(F.col("_first"), F.col("_later"))
    return (found.join(later, [key, "_b"], "left")
            .where(nxt.isNotNull() & (nxt.bs == F.col("burst_start")))
            .select("request_id", nxt.rid.alias("to")))


def _chain_members(pointers: DataFrame, starts: DataFrame) -> DataFrame:
    """Request ids on the pointer chains that begin at ``starts`` (pointer doubling).

    ``jumps[k]`` maps a request to the request 2**k pointers ahead.  Tables are
    built until empty; then, from the longest jump down, every chain member
    found so far adds the member 2**k ahead of it.  The result holds exactly
    the chain members: each appears once, since positions along a chain differ.
    """
    spark = pointers.sparkSession
    checkpoint_dir(spark)
    jumps = [pointers.transform(materialize)]
    while True:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        doubled = (a.join(b, F.col("a.to") == F.col("b.request_id"), "inner")
                   .select(F.col("a.request_id").alias("request_id"), F.col("b.to").alias("to"))
                   .transform(materialize))
        if doubled.isEmpty():
            break
        jumps.append(doubled)
    members = starts.select("request_id").transform(materialize)
    for jump in reversed(jumps):
        ahead = members.join(jump, "request_id", "inner").select(F.col("to").alias("request_id"))
        members = members.unionByName(ahead).transform(materialize)
    return members


# Bursts of at most this many requests are scanned in one task; longer ones
# are solved by pointer doubling, so no task ever holds an unbounded burst.
SCAN_LIMIT = 4096

_DECISION = "struct<request_id:bigint,accepted:boolean,wait_s:int>"


def _scan_bursts(rows: DataFrame, key: str, cooldown_us: int) -> DataFrame:
    """Exact decisions for bursts of bounded size, computed in the JVM.

    Each burst's (ts_us, request_id) pairs are gathered and sorted, and the
    recurrence runs as an ``aggregate`` over the array: a sequential scan
    inside the JVM, one burst at a time, with no Python involved.
    """
    seq = F.array_sort(F.collect_list(F.struct("ts_us", "request_id")))
    grouped = rows.groupBy(key, "burst_start").agg(seq.alias("_seq"))
    init = F.struct(F.lit(None).cast("bigint").alias("last"),
                    F.array().cast(f"array<{_DECISION}>").alias("out"))

    def step(acc, x):
        gap = x["ts_us"] - acc["last"]
        accept = acc["last"].isNull() | (gap >= cooldown_us)
        decision = F.struct(x["request_id"].alias("request_id"), accept.alias("accepted"),
                            F.when(~accept, wait_seconds(gap, cooldown_us)).alias("wait_s")).cast(_DECISION)
        return F.struct(F.when(accept, x["ts_us"]).otherwise(acc["last"]).alias("last"),
                        F.array_append(acc["out"], decision).alias("out"))

    scanned = grouped.select(F.explode(F.aggregate("_seq", init, step)["out"]).alias("d"))
    return scanned.select("d.request_id", "d.accepted", "d.wait_s")


def cooldown(keyed: DataFrame, key: str = "client_key", cooldown_us: int = COOLDOWN_US,
             bucket_us: int = HOUR_US, scan_limit: int = SCAN_LIMIT) -> DataFrame:
    """Accept or throttle every keyed request.

    ``keyed`` holds each request once with ``request_id``, ``ts_us`` and the
    ``key`` column.  Returns its columns plus ``burst_start``, ``accepted``
    and ``wait_s`` (INT, NULL when accepted).  Short bursts are decided by
    arithmetic, bursts of up to ``scan_limit`` requests by an in-JVM scan,
    and longer bursts by pointer doubling.  The tagged log is checkpointed
    once, since several paths read it.
    """
    checkpoint_dir(keyed.sparkSession)
    tagged = bursts(keyed, key, cooldown_us, bucket_us)
    facts = (tagged.groupBy(key, "burst_start")
             .agg(F.max("ts_us").alias("_burst_end"), F.count(F.lit(1)).alias("_burst_rows")))
    tagged = tagged.join(facts, [key, "burst_start"], "inner").transform(materialize)
    is_long = F.col("_burst_end") - F.col("burst_start") >= cooldown_us
    columns = [*keyed.columns, "burst_start"]

    # Short bursts: the first request is accepted, the rest wait on it.
    short = (tagged.where(~is_long)
             .withColumn("accepted", F.col("is_start"))
             .withColumn("wait_s", F.when(~F.col("is_start"), wait_seconds(
                 F.col("ts_us") - F.col("burst_start"), cooldown_us)))
             .select(*columns, "accepted", "wait_s"))

    # Long bursts of bounded size: one sequential scan per burst.
    bounded = tagged.where(is_long & (F.col("_burst_rows") <= scan_limit))
    scanned = bounded.select(*columns).join(
        _scan_bursts(bounded.select(key, "burst_start", "ts_us", "request_id"), key, cooldown_us),
        "request_id", "inner")

    # Longer bursts: accepted requests are the pointer chain from the burst start.
    huge = tagged.where(is_long & (F.col("_burst_rows") > scan_limit))
    if huge.isEmpty():
        return short.unionByName(scanned)
    pointers = _next_pointers(huge.select(key, "burst_start", "ts_us", "request_id"), key, cooldown_us, bucket_us)
    starts = huge.where(F.col("is_start")).select("request_id")
    chained = _chain_members(pointers, starts).withColumn("_on_chain", F.lit(True))
    chain_decided = (huge.join(chained, "request_id", "left")
                     .withColumn("accepted", F.coalesce(F.col("_on_chain"), F.lit(False))))
    chain_decided = carry_max(chain_decided, [key], F.when(F.col("accepted"), F.col("ts_us")),
                              "_last_acc", include_current=True, bucket=bucket_us)
    chain_decided = chain_decided.withColumn(
        "wait_s", F.when(~F.col("accepted"), wait_seconds(F.col("ts_us") - F.col("_last_acc"), cooldown_us)))
    return short.unionByName(scanned).unionByName(chain_decided.select(*columns, "accepted", "wait_s"))
