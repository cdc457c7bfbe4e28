"""Session conventions shared by every job.

All timestamps in the telemetry are instants; jobs compute in UTC and convert to
local time only where a feed asks for it.  Lineage cuts and streaming state go to
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamp arithmetic is zone-free.

    Also keeps generated code below the size that the JVM compiles: the parse of a
    message is just above it when fused with its neighbours, and then runs at half the speed.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, staged tables and stream state.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session may go
    without: a fresh private folder is then created and registered, so later
    calls in the same session reuse it.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set(CHECKPOINT_CONF, current)
        _set_context_checkpoint_dir(spark, current)
    return current.rstrip("/")


def _set_context_checkpoint_dir(spark: SparkSession, path: str) -> None:
    try:
        context = spark.sparkContext
    except Exception:  # a session without a local SparkContext (Spark Connect)
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of one job."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions to Python workers by value.

    Pandas UDFs defined in this package then run on executors that do not have
    the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from that copy.

    Used where a derived table (much smaller than its input) feeds several
    branches of a job: the input is then read and processed once, and a lost
    executor recomputes from the written copy instead of the whole lineage.
    """
    spark = df.sparkSession
    _set_context_checkpoint_dir(spark, shared_dir(spark))
    return df.checkpoint(eager=True)
