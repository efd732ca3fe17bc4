"""Readers of the corpus tables and the written tables between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.session import ship_package, work_dir
from listingflow.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables ``documents``, ``embeddings``, ``pages`` or ``labels``."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage and survives lost executors: later steps read files
    that every machine can reach instead of computing the rows again. Such
    tables stay until the work folder is emptied, and many hold whole texts,
    so they are compressed with Zstandard: a third smaller than by default.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def id_fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds
