"""Streaming jobs, each run to completion over what has arrived so far.

Each job starts its stream with an ``availableNow`` trigger in a fresh
folder, waits for it to drain, and returns the stream's result read back from
what it wrote. Started again on the same folder, a stream resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import clean
from listingflow.session import work_dir
from listingflow.sources import tables
from listingflow.streaming import jobs

AS_OF = clean.DEFAULT_AS_OF
# New files that one micro-batch takes, in bytes. A backlog is drained in few micro-batches,
# however many files it came in, and none of them outgrows the cluster.
MICRO_BATCH_BYTES = 1 << 30


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job records streamed into the store; returns every added job."""
    out = work_dir(spark, "ingest_stream")
    jobs.run_ingest_stream(spark, jobs.stream_path(data_dir, "job_records"),
                           tables.stored_jobs(spark, data_dir), out, AS_OF,
                           bytes_per_trigger=MICRO_BATCH_BYTES)
    return jobs.read_stream_additions(spark, out)


def company_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company job counts of the store, kept current as records stream in."""
    out = work_dir(spark, "company_counts_stream")
    stored = tables.stored_jobs(spark, data_dir)
    jobs.run_ingest_stream(spark, jobs.stream_path(data_dir, "job_records"), stored, out, AS_OF,
                           bytes_per_trigger=MICRO_BATCH_BYTES)
    return jobs.live_company_counts(spark, stored, out)


def ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit ledger kept current from streamed status events."""
    out = work_dir(spark, "ledger_stream")
    jobs.run_ledger_stream(spark, jobs.stream_path(data_dir, "visit_log"), out,
                           bytes_per_trigger=MICRO_BATCH_BYTES)
    return jobs.read_stream_ledger(spark, out)


def page_completion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main and listing pages, closed once all their links are answered or known."""
    out = work_dir(spark, "page_completion_stream")
    jobs.run_page_completion(spark, jobs.stream_path(data_dir, "captures"), tables.visit_log(spark, data_dir), out,
                             bytes_per_trigger=MICRO_BATCH_BYTES)
    return jobs.read_page_completion(spark, out)


def job_link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad links of listing pages extracted from streamed captures."""
    out = work_dir(spark, "job_link_stream")
    jobs.run_job_link_stream(spark, jobs.stream_path(data_dir, "captures"), out,
                             bytes_per_trigger=MICRO_BATCH_BYTES)
    return spark.read.parquet(f"{out}/links")


def failure_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches per run and failure kind, counted from streamed captures."""
    out = work_dir(spark, "failure_monitor_stream")
    jobs.run_failure_monitor(spark, jobs.stream_path(data_dir, "captures"), out,
                             bytes_per_trigger=MICRO_BATCH_BYTES)
    return jobs.read_failure_counts(spark, out)
