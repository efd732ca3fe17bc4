"""Structured Streaming versions of the loads, the ledger and the monitors.

Every stream reads its table with the declared schema through the file
source, keeps its progress in a checkpoint folder so a restart resumes where
it stopped, and writes each micro-batch under a folder named by the batch's
epoch. A replayed epoch rewrites its own folder and reads only earlier
epochs, so replaying adds nothing. State never expires: the job store is
probed with each micro-batch's URLs, and the ledger and failure
counts are streaming aggregations without a watermark.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import schemas
from listingflow.functions import text
from listingflow.operators import clean, crawl, extract, ledger, load, store
from listingflow.sources.tables import is_ok, read_or_empty


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern the file source can watch for one table.

    A table may be a single Parquet file or a folder of them; the pattern
    ``<name>.parque[t]`` matches either, and new files in a folder are
    picked up as they arrive.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """Open a table as a stream with its declared schema.

    A micro-batch takes new files up to ``bytes_per_trigger``, or ``files_per_trigger`` files if no
    size is given. Each micro-batch pays for its own commits and for looking at what came
    before, so a backlog of many small files is best taken by size.
    """
    stream = spark.readStream.schema(schemas.TABLES[name])
    if bytes_per_trigger:
        return stream.option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)
    return stream.option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _epochs_before(spark: SparkSession, path: str, epoch: int, schema=None) -> DataFrame | None:
    """Rows written by epochs before ``epoch`` under ``path``, or None if there are none."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.option("basePath", path).parquet(f"{path}/epoch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return None
        raise
    return df.where(F.col("epoch") < epoch)


# ------------------------------------------------------------ job records

def run_ingest_stream(spark: SparkSession, source: str, stored: DataFrame, out_dir: str,
                      as_of: dt.datetime = clean.DEFAULT_AS_OF, files_per_trigger: int = 1,
                      bytes_per_trigger: int | None = None):
    """Stream job records into new store rows and the cumulative export.

    Each micro-batch is validated and cleaned, the first record per URL wins,
    URLs in the store or added by earlier micro-batches are skipped, and ids
    continue after the largest id so far.

    Winners are picked from URLs and record ids alone, and only new jobs are cleaned. The store is
    not shuffled against a small micro-batch: adaptive execution broadcasts the batch's URLs by
    their measured bytes, and the store's URL column is probed with them. Only
    the URLs that clash reach the anti join. The store's largest id is read
    once when the stream starts; later ids come from the stream's own output.
    """
    jobs_path, export_path = f"{out_dir}/jobs", f"{out_dir}/export"
    deltas_path = f"{out_dir}/company_deltas"
    known_base = stored.select("url")
    stored_max = load.max_stored_id(stored)

    def process(batch: DataFrame, epoch: int) -> None:
        prior = _epochs_before(spark, jobs_path, epoch)
        known = known_base if prior is None else known_base.unionByName(prior.select("url"))
        start = stored_max if prior is None else max(stored_max, load.max_stored_id(prior))
        valid = batch.where(clean.is_valid())
        first = (valid.select("record_id", text.clean_text("url").alias("url"))
                 .groupBy("url").agg(F.min("record_id").alias("record_id")).persist())
        clashes = known.join(first.select("url"), "url", "left_semi")
        numbered = load.assign_job_ids(load.new_jobs(first, clashes), start).select("record_id", "id")
        raw = valid.join(numbered, "record_id", "left_semi").dropDuplicates(["record_id"])
        new = clean.clean_jobs(raw, as_of).join(numbered, "record_id").select(*store.STORE_COLUMNS, "record_id")
        new.write.mode("overwrite").partitionBy("batch_id").parquet(f"{jobs_path}/epoch={epoch}")
        first.unpersist()
        added = spark.read.schema(new.schema).parquet(f"{jobs_path}/epoch={epoch}")
        store.export_increment(added, f"{export_path}/epoch={epoch}")
        (added.groupBy("company").agg(F.count(F.lit(1)).alias("jobs"))
         .write.mode("overwrite").parquet(f"{deltas_path}/epoch={epoch}"))

    records = read_stream(spark, source, "job_records", files_per_trigger, bytes_per_trigger)
    return _run(records.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")


def read_stream_additions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All jobs added by an ingest stream so far."""
    cols = store.STORE_COLUMNS
    added = _epochs_before(spark, f"{out_dir}/jobs", 1 << 62)
    if added is None:
        return spark.createDataFrame([], schemas.STORED_JOBS).select(*cols)
    return added.select(*cols)


def live_company_counts(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """Company counts of the store plus every addition so far; zero counts absent."""
    base = stored.groupBy("company").agg(F.count(F.lit(1)).alias("jobs"))
    deltas = _epochs_before(spark, f"{out_dir}/company_deltas", 1 << 62)
    both = base if deltas is None else base.unionByName(deltas.select("company", "jobs"))
    return (both.groupBy("company").agg(F.sum("jobs").cast("long").alias("jobs"))
            .where(F.col("jobs") > 0))


# ----------------------------------------------------------------- ledger

def run_ledger_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1,
                      bytes_per_trigger: int | None = None):
    """Fold visit events into ledger state as they arrive; write the whole ledger per epoch.

    A micro-batch gives the state of each fingerprint it touched. Their rows replace those of
    the ledger before; all others are taken over.
    """
    ledger_path = f"{out_dir}/ledger"

    def process(batch: DataFrame, epoch: int) -> None:
        ledger.ledger_from_state(batch).write.mode("overwrite").parquet(f"{out_dir}/changes/epoch={epoch}")
        changed = read_or_empty(spark, f"{out_dir}/changes/epoch={epoch}", schemas.LEDGER)
        kept = _ledger_at(spark, ledger_path, epoch - 1).join(changed, "fingerprint", "left_anti")
        kept.unionByName(changed).write.mode("overwrite").parquet(f"{ledger_path}/epoch={epoch}")

    events = read_stream(spark, source, "visit_log", files_per_trigger, bytes_per_trigger)
    state = ledger.ledger_state(events)
    return _run(state.writeStream.outputMode("update").foreachBatch(process),
                f"{out_dir}/checkpoint")


def _ledger_at(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    return read_or_empty(spark, f"{path}/epoch={epoch}" if epoch >= 0 else None, schemas.LEDGER)


def read_stream_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger as the last micro-batch left it; empty if nothing has arrived."""
    path = f"{out_dir}/ledger"
    return _ledger_at(spark, path, _last_epoch(spark, path))


def _last_epoch(spark: SparkSession, path: str) -> int:
    """The newest epoch written under ``path``, -1 if there is none. Only folder names are read."""
    written = _epochs_before(spark, path, 1 << 62, T.StructType([T.StructField("epoch", T.LongType())]))
    last = None if written is None else written.agg(F.max("epoch")).first()[0]
    return -1 if last is None else last


# -------------------------------------------------------- page completion

WAITING = "capture_id long, fingerprint string, is_ad boolean, links long"
PROGRESS = "capture_id long, url string, links long, settled long, settled_by long"


def run_page_completion(spark: SparkSession, source: str, events: DataFrame, out_dir: str,
                        files_per_trigger: int = 1, bytes_per_trigger: int | None = None):
    """Close main and listing pages as their links are answered, while captures arrive in order.

    An ad link that is known already, from ``events`` or a page received so far, is settled at once;
    any other link by the next response for its fingerprint. What still waits after a
    micro-batch is written as a table keyed by fingerprint, which the next one
    meets with its responses, so pages of any earlier micro-batch can still close.
    """
    known = crawl.seen_fingerprints(events)

    def process(batch: DataFrame, epoch: int) -> None:
        # The pages are parsed once; all that follows works on narrow rows.
        links = crawl.completion_links(extract.parsed_pages(batch, ("main_page", "category_page")))
        links.write.mode("overwrite").parquet(f"{out_dir}/links/epoch={epoch}")
        links = spark.read.schema(links.schema).parquet(f"{out_dir}/links/epoch={epoch}")
        answers = crawl.responses(batch)
        (answers.where("ok").select("fingerprint").distinct()
         .write.mode("overwrite").parquet(f"{out_dir}/received/epoch={epoch}"))
        received = _epochs_before(spark, f"{out_dir}/received", epoch, T.StructType(
            [T.StructField("fingerprint", T.StringType()), T.StructField("epoch", T.LongType())]))
        seen = known if received is None else known.unionByName(received.select("fingerprint"))
        waiting = read_or_empty(spark, f"{out_dir}/waiting/epoch={epoch - 1}" if epoch else None, WAITING)
        settled = crawl.settle_links(links, waiting, answers, seen).persist()
        (settled.where("settled_by IS NULL").select("capture_id", "fingerprint", "is_ad", "links")
         .write.mode("overwrite").parquet(f"{out_dir}/waiting/epoch={epoch}"))
        crawl.page_progress(links, settled).write.mode("overwrite").parquet(f"{out_dir}/progress/epoch={epoch}")
        settled.unpersist()

    captures = read_stream(spark, source, "captures", files_per_trigger, bytes_per_trigger)
    return _run(captures.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")


def read_page_completion(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each page with links: how many are still outstanding, and what settled the last one so far."""
    progress = read_or_empty(spark, f"{out_dir}/progress", PROGRESS)
    outstanding = F.sum("links") - F.sum("settled")
    return progress.groupBy("capture_id").agg(
        F.max("url").alias("url"), F.sum("links").alias("links"), outstanding.alias("outstanding"),
        F.when(outstanding == 0, "processed").otherwise("in_progress").alias("status"),
        F.max("settled_by").alias("settled_by"))


# --------------------------------------------------------------- captures

def run_job_link_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1,
                        bytes_per_trigger: int | None = None):
    """Extract ad links from listing pages as captures arrive; append per micro-batch."""
    captures = read_stream(spark, source, "captures", files_per_trigger, bytes_per_trigger)
    links = (extract.page_links(extract.parsed_pages(captures, ("category_page",)))
             .where(F.col("kind") == "ad")
             .select("capture_id", F.col("position").alias("link_number"), "href", "url"))
    writer = (links.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/links"))
    return _run(writer, f"{out_dir}/checkpoint")


def run_failure_monitor(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1,
                        bytes_per_trigger: int | None = None):
    """Count failed fetches per run and failure kind as captures arrive."""
    updates_path = f"{out_dir}/failure_updates"

    def process(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/epoch={epoch}")

    captures = read_stream(spark, source, "captures", files_per_trigger, bytes_per_trigger)
    counts = (captures.where(~is_ok())
              .select("batch_id", crawl.failure_label().alias("label"))
              .groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("failures")))
    return _run(counts.writeStream.outputMode("update").foreachBatch(process),
                f"{out_dir}/checkpoint")


def read_failure_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest failure count of every run and label."""
    updates = _epochs_before(spark, f"{out_dir}/failure_updates", 1 << 62)
    if updates is None:
        return spark.createDataFrame([], "batch_id int, label string, failures long")
    return (updates.groupBy("batch_id", "label")
            .agg(F.max_by("failures", "epoch").alias("failures")))
