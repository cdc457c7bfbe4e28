"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import fresh_subdir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and continue from the files.

    Cuts the lineage: later stages, retries after a lost executor and every
    branch that reads the table again start from the written copy.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
