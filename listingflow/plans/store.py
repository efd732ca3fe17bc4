"""Jobs over the job store: first record per URL, new ids, loads and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.text import WHITESPACE_SQL
from listingflow.operators import backfill, clean, extract, load, report, store
from listingflow.session import work_dir
from listingflow.sources import tables

AS_OF = clean.DEFAULT_AS_OF
RAW_FIELDS = ["url", *extract.ENTITY_FIELDS, "category", "description"]


def first_job_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest valid record per trimmed URL, with the number of valid copies."""
    winners = load.first_job_per_url(tables.job_records(spark, data_dir), keep=["batch_id"])
    return winners.select("url", "record_id", "batch_id", F.col("copies").cast("long"))


def new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning records whose URL is not yet stored."""
    winners = load.first_job_per_url(tables.job_records(spark, data_dir), keep=["batch_id"])
    return load.new_jobs(winners, tables.stored_jobs(spark, data_dir)).select(
        "url", "record_id", "batch_id")


def assign_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New jobs numbered after the largest stored id, in arrival order."""
    stored = tables.stored_jobs(spark, data_dir)
    winners = load.first_job_per_url(tables.job_records(spark, data_dir))
    fresh = load.new_jobs(winners.select("url", "record_id"), stored)
    return load.assign_job_ids(fresh, load.max_stored_id(stored)).select("url", "record_id", "id")


def company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per company."""
    return report.company_counts(tables.stored_jobs(spark, data_dir))


def jobs_with_company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs with their company's job count."""
    return report.jobs_with_company_count(tables.stored_jobs(spark, data_dir))


def job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows, newest published first."""
    return report.job_report(tables.stored_jobs(spark, data_dir))


def export_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, replacing any earlier one, and read it back in order."""
    path = work_dir(spark, "job_report") + "/report"
    report.export_report(report.job_report(tables.stored_jobs(spark, data_dir)), path)
    return report.read_report(spark, path)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch of records: received, valid, added and the store size after it."""
    return load.run_summary(tables.job_records(spark, data_dir), tables.stored_jobs(spark, data_dir))


def ingest_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all job records into a copy of the store and return the added jobs."""
    out = work_dir(spark, "ingest_job_records")
    added, result = store.load_job_records(tables.job_records(spark, data_dir),
                                           tables.stored_jobs(spark, data_dir), out, AS_OF)
    store.write_load_summary(spark, result, f"{out}/summary")
    return added


def grow_job_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's records into one lasting store, then all runs again; the whole store.

    The second time changes nothing: every load is recognised by its content.
    """
    out = work_dir(spark, "grow_job_store")
    records, stored = tables.job_records(spark, data_dir), tables.stored_jobs(spark, data_dir)
    # Each run's records in a folder of their own, so that a load reads nothing else.
    records.withColumn("run", F.col("batch_id")).write.partitionBy("run").parquet(f"{out}/records")
    runs = [row["batch_id"] for row in records.select("batch_id").distinct().orderBy("batch_id").collect()]
    for run in runs + runs:
        batch = spark.read.schema(records.schema).parquet(f"{out}/records/run={run}")
        store.load_job_records(batch, stored, out, AS_OF)
    return stored.unionByName(store.read_jobs(spark, f"{out}/jobs")).select(*stored.columns)


def backfill_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store with missing descriptions taken from later records of the same URL.

    Writes the corrections and the completed store; returns the columns they touch.
    """
    out = work_dir(spark, "backfill_descriptions")
    stored = tables.stored_jobs(spark, data_dir)
    backfill.description_corrections(stored, tables.job_records(spark, data_dir)).write.parquet(f"{out}/corrections")
    completed = backfill.with_corrections(stored, spark.read.schema(backfill.CORRECTIONS).parquet(f"{out}/corrections"))
    completed.write.parquet(f"{out}/jobs")
    return spark.read.schema(completed.schema).parquet(f"{out}/jobs").select(
        "id", "url", "description", "additional_contacts", "filled_from")


def ingest_captured_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn captured ad pages into new stored jobs and return them."""
    added, _ = extract_and_load_ads(spark, tables.captures(spark, data_dir),
                                    tables.stored_jobs(spark, data_dir),
                                    work_dir(spark, "ingest_captured_ads"))
    return added


def extract_and_load_ads(spark: SparkSession, captures: DataFrame, stored: DataFrame,
                         out_dir: str, parsed: DataFrame | None = None):
    """Ad pages to records, then validate, clean, de-duplicate, number and store.

    Every ad page gets a parse status and every failed fetch a failure label;
    both are written next to the store for inspection. ``parsed`` are the parsed pages of
    ``captures``, if there are any already.
    """
    from listingflow.operators import crawl
    ok, failed = tables.split_captures(captures)
    crawl.classify_failures(failed).write.mode("overwrite").parquet(f"{out_dir}/failures")
    if parsed is None:
        parsed = extract.parsed_pages(ok, ("job_page",))
    # Written, not cached: a cached part of a large file is many times its size and read by one task.
    checked = extract.embedded_json(parsed).select(
        "capture_id", "batch_id", "url", "parse_status", "entity", F.struct("page.description_nodes").alias("page"))
    checked.write.mode("overwrite").parquet(f"{out_dir}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/checked")
    (checked.select("capture_id", "url", "parse_status")
     .write.mode("overwrite").parquet(f"{out_dir}/parse_status"))
    raw = extract.project_job(checked).withColumn("description", extract.description_nodes(checked))
    # Written once: the load looks at URLs first and at whole records later.
    raw.select("capture_id", "batch_id", *RAW_FIELDS).write.mode("overwrite").parquet(f"{out_dir}/raw")
    added, result = store.load_job_records(spark.read.parquet(f"{out_dir}/raw"), stored, out_dir, AS_OF, "capture_id")
    return added, result.store_path


_WS = WHITESPACE_SQL

_WINNERS_SQL = f"""
WITH v AS (
  SELECT DISTINCT record_id, batch_id, trim(url, {_WS}) AS url
  FROM job_records WHERE url <> '' AND title <> ''
)
SELECT url, min(record_id) AS record_id, arg_min(batch_id, record_id) AS batch_id,
       count(*) AS copies
FROM v GROUP BY url
"""

FIRST_JOB_PER_URL_SQL = _WINNERS_SQL

NEW_JOBS_SQL = f"""
WITH w AS ({_WINNERS_SQL})
SELECT url, record_id, batch_id FROM w
WHERE url NOT IN (SELECT url FROM stored_jobs)
"""

ASSIGN_JOB_IDS_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
n AS (SELECT url, record_id FROM w WHERE url NOT IN (SELECT url FROM stored_jobs))
SELECT url, record_id,
       (SELECT coalesce(max(id), 0) FROM stored_jobs) + row_number() OVER (ORDER BY record_id) AS id
FROM n
"""

COMPANY_COUNTS_SQL = """
SELECT company, count(*) AS jobs FROM stored_jobs GROUP BY company
"""

JOBS_WITH_COMPANY_COUNT_SQL = """
SELECT j.id, j.url, j.title, j.company, j.published_date, j.apply_date, j.location,
       j.category, j.job_type, j.description, j.processed_date, j.phone, j.email,
       j.additional_contacts, c.company_jobs_in_db
FROM stored_jobs j
LEFT JOIN (SELECT company, count(*) AS company_jobs_in_db FROM stored_jobs GROUP BY company) c
  ON j.company = c.company
"""

JOB_REPORT_SQL = JOBS_WITH_COMPANY_COUNT_SQL + """
ORDER BY j.published_date DESC NULLS LAST, j.url
"""

RUN_SUMMARY_SQL = f"""
WITH b AS (
  SELECT batch_id, count(*) AS received,
         count(*) FILTER (WHERE url <> '' AND title <> '') AS valid
  FROM job_records GROUP BY batch_id
),
k AS (
  SELECT trim(url, {_WS}) AS url, min(batch_id) AS first_batch
  FROM job_records WHERE url <> '' AND title <> '' GROUP BY 1
),
a AS (
  SELECT first_batch AS batch_id, count(*) AS added FROM k
  WHERE url NOT IN (SELECT url FROM stored_jobs) GROUP BY 1
)
SELECT b.batch_id, b.received, b.valid, coalesce(a.added, 0) AS added,
       (SELECT count(*) FROM stored_jobs)
         + sum(coalesce(a.added, 0)) OVER (ORDER BY b.batch_id) AS stored
FROM b LEFT JOIN a USING (batch_id)
"""
