"""Readers for the crawler's tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the crawler's tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str | None, schema) -> DataFrame:
    """Open a store table, or an empty one of the same shape on a first run."""
    if path:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as err:  # a missing folder means an empty store
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    return spark.createDataFrame([], schema)


# One row per load of a job store: the name that its content gives it, its folder, how many
# jobs it added and the largest id since.
LOAD_LOG = T.StructType([
    T.StructField("identity", T.StringType()),
    T.StructField("load", T.StringType()),
    T.StructField("added", T.LongType()),
    T.StructField("last_id", T.LongType()),
])


def log_path(path: str) -> str:
    """Where the commit log of the job store at ``path`` lies."""
    return path.rstrip("/") + "-log"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The committed loads of the job store at ``path``; none if it has no log."""
    return read_or_empty(spark, log_path(path), LOAD_LOG)


def read_store(spark: SparkSession, path: str | None) -> DataFrame:
    """A job store: the jobs of its committed loads, or the whole table if it has no log.

    The log names one folder per load, so its names pick the folders and no job is joined with it.
    """
    schema = schemas.STORED_JOBS
    committed = [row["load"] for row in read_log(spark, path).select("load").collect()] if path else []
    if not committed:
        return read_or_empty(spark, path, schema)
    loads = read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("load", T.StringType())]))
    return loads.where(F.col("load").isin(committed)).select(*schema.names)


def scan_store(spark: SparkSession, jobs_path: str | None,
               log_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Open the job store and the visit log, each empty on a first run."""
    return (read_store(spark, jobs_path),
            read_or_empty(spark, log_path, schemas.VISIT_LOG))


def captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captures")


def job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_records")


def stored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_jobs")


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_log")


def frontiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frontiers")


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "robots_rules")


def is_ok(status_col="http_status"):
    """A successful response: status 200 to 299. NULL status is a failure."""
    status = F.col(status_col) if isinstance(status_col, str) else status_col
    return F.coalesce(status.between(200, 299), F.lit(False))


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures with an ``ok`` flag: true for a 2xx response, false otherwise."""
    return (captures(spark, data_dir)
            .select("capture_id", "batch_id", "url", "page_type", is_ok().alias("ok")))


def split_captures(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into successful responses and failed fetches.

    Every row lands in exactly one side; NULL status is a failure.
    """
    ok = is_ok()
    return df.where(ok), df.where(~ok)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer splits than cores.

    A table stored as one small file comes back as one or two splits, which
    would leave heavy row-wise work (the HTML pass, text cleaning) on one or
    two cores. Large inputs already have many splits and pass through
    untouched, and so do streams. With ``keys`` the rows are hash-partitioned on them, so a
    later de-duplication or aggregation on the same keys needs no shuffle.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
