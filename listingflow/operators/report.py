"""The job report: every stored job with its company's job count, newest first.

Company counts are an aggregate with map-side combining, so a company that
holds a large share of the jobs costs one partial row per task. The counts are
joined back with an equality join, so a NULL company gets a NULL count, as an
SQL ``=`` join gives. Adaptive execution broadcasts the counts if their measured
bytes allow it, and otherwise splits a skewed company partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import schemas
from listingflow.operators.store import CSV_OPTIONS

REPORT_COLUMNS = [c for c in schemas.JOB_COLUMNS] + ["company_jobs_in_db"]


def company_counts(stored: DataFrame) -> DataFrame:
    """Stored jobs per exact company value; NULL companies form one group."""
    return stored.groupBy("company").agg(F.count(F.lit(1)).alias("jobs"))


def jobs_with_company_count(stored: DataFrame) -> DataFrame:
    """Each stored job with ``company_jobs_in_db``; NULL company gives NULL."""
    counts = (stored.where(F.col("company").isNotNull())
              .groupBy("company").agg(F.count(F.lit(1)).alias("company_jobs_in_db")))
    return (stored.join(counts, "company", "left")
            .select(*REPORT_COLUMNS))


def report_order() -> list:
    """Newest published first, undated last, then URL in code-point order."""
    return [F.col("published_date").desc_nulls_last(), F.col("url").asc()]


def job_report(stored: DataFrame) -> DataFrame:
    """The final report rows in report order."""
    return jobs_with_company_count(stored).orderBy(*report_order())


REPORT_SCHEMA = T.StructType(
    [f for f in schemas.STORED_JOBS.fields if f.name != "batch_id"]
    + [T.StructField("company_jobs_in_db", T.LongType())])


def export_report(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the report at ``path``. Part files follow the report order.

    ``fmt`` is ``parquet`` or ``csv``; CSV uses options under which every
    value reads back unchanged.
    """
    writer = rows.select(*REPORT_COLUMNS).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written report back in report order."""
    reader = spark.read.schema(REPORT_SCHEMA)
    df = reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)
    return df.select(*REPORT_COLUMNS).orderBy(*report_order())
