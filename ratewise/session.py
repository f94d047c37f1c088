"""Session settings and small plan helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC for all timestamp arithmetic, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splitting
# and broadcast conversion from measured sizes).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Upper bound, in rows, for a dimension side that may be broadcast.  Larger
# sides are left to the planner's sort-merge join with adaptive skew handling.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(app_name: str = "ratewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write only there.  A
    folder already set on the context wins; otherwise the setting is read
    from the session.  Only a single-machine (``local``) session without the
    setting gets a fresh folder of its own in the system temporary area; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        value = tempfile.mkdtemp(prefix="ratewise-checkpoints-")
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir() or value


_SIZE_CHECKS: dict[tuple[str, int], bool] = {}


def bounded_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it is at most ``limit_rows``.

    The check counts at most ``limit_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large; in that case the frame is returned
    unchanged and the planner picks a shuffle join.  The outcome is kept per
    application and plan (semantic hash), so a dimension used by several
    steps of one job is measured once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), limit_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(limit_rows + 1).count() <= limit_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    What follows starts from the written files, so it neither repeats the work
    before nor depends on the executors that did it.  The files are compressed
    by column, and a reader takes only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
