"""Writers for the stored tables: idempotent appends keyed by primary key.

Plain Parquet tables have no unique index, so uniqueness is enforced on write:
new rows are anti-joined against the keys already stored in the date partitions
the new rows touch (partition pruning keeps that read small).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def fs_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds data; a folder with nothing but markers doesn't."""
    fs, p = fs_path(spark, path)
    return fs.exists(p) and any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder of a table that has no rows yet, so that a stream can watch it."""
    fs, p = fs_path(spark, path)
    fs.mkdirs(p)
    return path


def first_per_key(df: DataFrame, keys, order: str = "seq") -> DataFrame:
    """The row with the lowest ``order`` per key."""
    from sensorlake.operators.ingest import first_arrival_rank

    return df.withColumn("_rank", first_arrival_rank(list(keys), order)).filter("_rank = 1").drop("_rank")


def insert_if_absent(new: DataFrame, existing: DataFrame | None, keys) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet; the stored row wins."""
    if existing is None:
        return new
    return new.join(existing.select(*keys), list(keys), "left_anti")


def touched_days(df: DataFrame, day_col: str = "date") -> list:
    """Distinct date partitions of a batch (one small list per batch)."""
    return [r[0] for r in df.select(day_col).distinct().collect()]


def stored_keys(spark: SparkSession, target: str, keys, days, day_col: str = "date") -> DataFrame | None:
    """Keys already stored in ``target`` within ``days`` (None when the table is new)."""
    if not path_exists(spark, target) or not days:
        return None
    return spark.read.parquet(target).filter(F.col(day_col).isin(*days)).select(*keys)


def append_unique(df: DataFrame, target: str, keys, ts_col: str, dedupe_order: str | None = "seq", keyed=None,
                  row_key=("seq",), days: list | None = None) -> int:
    """Append rows whose key is new to ``target``, partitioned by UTC date.

    ``keyed`` selects the rows subject to the key rule (default: all); the rest
    (quarantined rows) are appended unless a row with the same ``row_key`` (the
    landing order) is already stored.  What is stored decides, not what ran before:
    a replay after a crash adds exactly the rows that are missing, from a
    half-written batch as well as from a new stream over the same table.
    ``days`` are the dates of the rows, if the caller knows them already.
    Nothing stored is ever removed.  Returns the number of rows written.
    """
    spark = df.sparkSession
    keys = list(keys)
    df = df.withColumn("date", F.to_date(ts_col))
    cond = F.lit(True) if keyed is None else keyed
    keyed_rows = df.filter(cond)
    other = df.filter(~cond)
    if dedupe_order:
        keyed_rows = first_per_key(keyed_rows, keys, dedupe_order)
    days = touched_days(df) if days is None else days
    keyed_rows = insert_if_absent(keyed_rows, stored_keys(spark, target, keys, days), keys)
    if keyed is not None and row_key:
        other = insert_if_absent(other, stored_keys(spark, target, list(row_key), days), list(row_key))
    # rows of a day come together, so that a day gains one file or a few, not one from every task
    written = Observation()
    out = keyed_rows.unionByName(other).hint("rebalance", "date").observe(written, F.count(F.lit(1)).alias("rows"))
    out.write.mode("append").partitionBy("date").parquet(target)
    return written.get["rows"]


def append_rows(df: DataFrame, target: str, ts_col: str, row_key=("seq",), days: list | None = None) -> int:
    """Append rows (rejects, outbox) that aren't stored yet by their landing order."""
    return append_unique(df, target, row_key, ts_col, dedupe_order=None, days=days)


def append_outbox(payloads: DataFrame, target: str) -> None:
    """Add portal payloads that the outbox lacks; only its part with the same range of ``seq`` is read.

    Payloads that the caller has persisted stay so for its next run.
    """
    spark = payloads.sparkSession
    if not path_exists(spark, target):
        payloads.write.mode("append").parquet(target)
        return
    held = payloads.storageLevel.useMemory or payloads.storageLevel.useDisk
    rows = payloads if held else payloads.persist()
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    stored = spark.read.parquet(target).filter(F.col("seq").between(low, high)) if low is not None else None
    insert_if_absent(rows, stored, ["seq", "topic"]).write.mode("append").parquet(target)
    if not held:
        rows.unpersist()


def archive_then_trim(traveltime: DataFrame, plan: DataFrame, archive_root: str, live_root: str) -> tuple:
    """Write the archived rows to their archive table first, then the remaining
    rows as the next version of the live table.

    The archive folder is named after the cutoff (``<archive_root>/<archive>``); a
    rerun adds the rows that it lacks.  The remaining rows go to a new folder
    ``<live_root>/<archive>_remaining_<version>`` each time; the current live table
    is left in place for readers to switch from, so nothing is removed.
    Returns the two folders.
    """
    spark = traveltime.sparkSession
    keys = ["id", "timestmp"]
    marked = traveltime.join(plan.select(*keys, "archived", "archive"), keys)
    name = plan.filter("archived").select("archive").distinct().collect()
    label = name[0][0] if name else "nothing_archived"
    archive_path = f"{archive_root.rstrip('/')}/{label}"
    remaining_path = f"{live_root.rstrip('/')}/{label}_remaining_{uuid4().hex[:12]}"
    archived, remaining = (marked.filter(c).drop("archived", "archive") for c in (F.col("archived"), ~F.col("archived")))
    stored = spark.read.parquet(archive_path) if path_exists(spark, archive_path) else None
    insert_if_absent(archived, stored, keys).write.mode("append").parquet(archive_path)
    remaining.write.mode("errorifexists").parquet(remaining_path)
    return archive_path, remaining_path


def write_ordered_csv(df: DataFrame, path: str, order=("id", "tm")) -> str:
    """CSV with a header line, globally ordered by ``order``.

    The rows are range-partitioned by the sort, so the part files, read in name
    order, hold the rows in order; no single task writes the whole table.
    """
    df.orderBy(*order).write.mode("errorifexists").option("header", True).csv(path)
    return path
