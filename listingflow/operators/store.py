"""The lasting job store, its commit log and its exports.

Each load writes into a folder of its own and then adds one row to the log. The row
names the load by its content, so the same records loaded again are recognised: nothing
is written and every job keeps its id. Readers only see loads in the log, so a load that
broke off half-way leaves nothing behind that counts, and no load can replace another.

A load picks its winners from URLs and arrival numbers alone. Descriptions are read and
cleaned only for the jobs that are new. One load runs at a time.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow import schemas
from listingflow.functions import text
from listingflow.operators import clean, load
from listingflow.sources.tables import LOAD_LOG, log_path, read_log, read_store

STORE_COLUMNS = schemas.JOB_COLUMNS + ["batch_id"]

log = logging.getLogger(__name__)

# CSV options that give back exactly what was written: no edge trimming,
# "" and NULL kept apart, embedded newlines and quotes escaped.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def quarantine_reason() -> F.Column:
    """Why a raw record is not valid, or NULL for a valid one."""
    return (F.when(~text.non_empty("url"), F.lit("missing_url"))
            .when(~text.non_empty("title"), F.lit("missing_title")))


def pick_new_jobs(cleaned: DataFrame, stored: DataFrame, order: str,
                  extra: list[str] | None = None, start_after: int | None = None) -> DataFrame:
    """First cleaned record per URL, minus stored URLs, numbered after the store.

    ``cleaned`` holds valid records in the stored job shape plus ``order``
    and ``batch_id``. One grouped ``min_by`` picks the winner; its output is
    already partitioned by URL, so the anti join only shuffles stored URLs.
    Ids start after ``start_after``, or after the largest id in ``stored``
    when it is not given (``stored`` then needs an ``id`` column).
    """
    extra = extra or []
    cols = [c for c in schemas.JOB_COLUMNS if c != "id"] + ["batch_id", order] + extra
    winners = (cleaned.groupBy("url")
               .agg(F.min_by(F.struct(*[c for c in cols if c != "url"]), F.col(order)).alias("_w"))
               .select("url", "_w.*"))
    fresh = load.new_jobs(winners, stored)
    start = load.max_stored_id(stored) if start_after is None else start_after
    return load.assign_job_ids(fresh, start, order).select(*STORE_COLUMNS, order, *extra)


# The log's first row stands for the jobs that the store began with.
BASE = "base"


def read_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The jobs of all committed loads, with the declared schema."""
    return read_store(spark, path).select(*STORE_COLUMNS)


@dataclass
class Content:
    """What some records are: a name that the same records always get and others don't, and counts."""

    identity: str
    received: int
    valid: int


def content_of(records: DataFrame, order: str) -> Content:
    """Name and count ``records`` in one pass over three narrow columns."""
    digest = F.sum(F.xxhash64(order, "url", "title").cast("decimal(20,0)"))
    received, valid, total = records.agg(
        F.count(F.lit(1)), F.count_distinct(F.when(clean.is_valid(), F.col(order))), digest).first()
    return Content(f"{received}x{int(total or 0) % (1 << 64):016x}", received, valid)


@dataclass
class StoreState:
    """What the log says: the largest id, the number of jobs, and where given records were loaded."""

    last_id: int
    size: int
    load: str | None


def _look_up(stored: DataFrame, path: str, identity: str) -> StoreState:
    """Read the log once; the first load notes what the store began with."""
    spark = stored.sparkSession
    name = F.max(F.when(F.col("identity") == identity, F.col("load")))
    last, size, found = read_log(spark, path).agg(F.max("last_id"), F.sum("added"), name).first()
    if last is None:
        last, size = stored.agg(F.coalesce(F.max("id"), F.lit(0)), F.count(F.lit(1))).first()
        _commit(spark, path, (BASE, BASE, size, last))
    return StoreState(last, size, found)


def _commit(spark: SparkSession, path: str, row: tuple) -> None:
    values = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, LOAD_LOG, strict=True)]
    spark.range(1).coalesce(1).select(*values).write.mode("append").parquet(log_path(path))


def append_jobs(cleaned: DataFrame, stored: DataFrame, path: str, order: str) -> DataFrame:
    """Store the jobs among ``cleaned`` whose URL is new; return them as stored.

    The first record per URL by ``order`` wins. URLs in ``stored`` (what the store began with) or
    in the store at ``path`` are skipped, and new ids follow the largest of both in order of
    arrival. Records that were loaded before give the rows stored then.
    """
    identity = content_of(cleaned, order).identity
    state = _look_up(stored, path, identity)
    name = state.load or _write_load(cleaned, stored, path, order, identity, state,
                                     lambda numbered: cleaned.join(numbered, order))
    return _read_load(cleaned.sparkSession, path, name, order)


def _write_load(keys: DataFrame, stored: DataFrame, path: str, order: str, identity: str, state: StoreState,
                complete: Callable[[DataFrame], DataFrame], export_path: str | None = None) -> str:
    """Number the new jobs among ``keys (url, order)``, write them whole, and commit.

    ``complete`` turns rows of ``order`` and ``id`` into jobs. Updates ``state``.
    """
    spark = keys.sparkSession
    name = f"{identity}-{uuid.uuid4().hex[:8]}"
    # Both sides of these joins grow with the store or the load. A broadcast would send them through
    # the driver, once per load; merge joins leave them on the executors.
    known = stored.select("url").unionByName(read_jobs(spark, path).select("url")).hint("merge")
    first = keys.groupBy("url").agg(F.min(order).alias(order))
    numbered = load.assign_job_ids(load.new_jobs(first, known), state.last_id, order).select(order, "id").hint("merge")
    added, newest = numbered.agg(F.count(F.lit(1)), F.max("id")).first()
    # Repeated deliveries of a record are identical.
    rows = complete(numbered).dropDuplicates([order]).select(*STORE_COLUMNS, order)
    rows.write.partitionBy("batch_id").parquet(f"{path}/load={name}")
    if export_path:
        export_increment(_read_load(spark, path, name), f"{export_path}/load={name}")
    state.last_id, state.size, state.load = newest or state.last_id, state.size + added, name
    _commit(spark, path, (identity, name, added, state.last_id))
    return name


def _read_load(spark: SparkSession, path: str, name: str, *extra: str) -> DataFrame:
    schema = T.StructType([*schemas.STORED_JOBS.fields, *[T.StructField(c, T.LongType()) for c in extra]])
    return spark.read.schema(schema).parquet(f"{path}/load={name}").select(*STORE_COLUMNS, *extra)


def export_increment(jobs: DataFrame, path: str) -> None:
    """Add jobs to the cumulative CSV export, one folder per batch.

    The export keeps every row: a batch that is written again replaces its
    own folder, so nothing is doubled and nothing is overwritten by another
    batch.
    """
    (jobs.select(*STORE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy("batch_id").csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the cumulative export back with the store's schema."""
    fields = [f for f in schemas.STORED_JOBS.fields if f.name != "batch_id"]
    schema = T.StructType(fields + [T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).select(*STORE_COLUMNS)


@dataclass
class LoadResult:
    """What a load did, plus where its outputs went."""

    received: int
    valid: int
    added: int
    stored: int
    store_path: str
    export_path: str
    quarantine_path: str


def load_job_records(records: DataFrame, stored: DataFrame, out_dir: str,
                     as_of: dt.datetime = clean.DEFAULT_AS_OF,
                     order: str = "record_id") -> tuple[DataFrame, LoadResult]:
    """Validate, clean, de-duplicate, number, store and export raw job records.

    Any number of loads can go to the same ``out_dir``; ``stored`` are the jobs that its store began
    with. Returns the jobs that these records added and the load's counts. The jobs also have the
    column ``order`` if it isn't ``record_id``.
    """
    spark = records.sparkSession
    store_path, export_path = f"{out_dir}/jobs", f"{out_dir}/export"
    quarantine_path = f"{out_dir}/quarantine"
    content = content_of(records, order)
    state = _look_up(stored, store_path, content.identity)
    before, shown = state.size, [order] if order != "record_id" else []
    result = LoadResult(received=content.received, valid=content.valid, added=0, stored=before, store_path=store_path,
                        export_path=export_path, quarantine_path=quarantine_path)
    if state.load:
        return _read_load(spark, store_path, state.load, *shown), result
    (records.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
     .select(order, "batch_id", "url", "title", "reason").dropDuplicates([order])
     .write.mode("append").parquet(quarantine_path))
    valid = records.where(clean.is_valid())

    def complete(numbered: DataFrame) -> DataFrame:
        raw = valid.join(numbered, order, "left_semi").withColumn("record_id", F.col(order))
        return clean.clean_jobs(raw, as_of).withColumnRenamed("record_id", order).join(numbered, order)

    keys = valid.select(order, text.clean_text("url").alias("url"))
    name = _write_load(keys, stored, store_path, order, content.identity, state, complete, export_path)
    result.added, result.stored = state.size - before, state.size
    return _read_load(spark, store_path, name, *shown), result


def write_load_summary(spark: SparkSession, result: LoadResult, path: str) -> None:
    """Write what a load did (records received and valid, jobs added and stored) and log it."""
    row = [(result.received, result.valid, result.added, result.stored)]
    (spark.createDataFrame(row, "received long, valid long, added long, stored long")
     .coalesce(1).write.mode("overwrite").json(path))
    log.info("load: %d received, %d valid, %d added, %d stored",
             result.received, result.valid, result.added, result.stored)
