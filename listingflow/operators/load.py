"""Incremental loading of jobs into an append-only store.

The store is unique on the literal URL and the first record for a URL wins for
good. "First" is the smallest arrival key (``record_id`` for raw records,
``capture_id`` for captured pages). Every step is a set operation: a grouped
``min_by`` for the winner, a left-anti join against stored URLs, and a
distributed consecutive numbering for new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import text
from listingflow.operators.clean import distinct_records, is_valid
from listingflow.operators.ranking import with_global_rank


def url_key() -> F.Column:
    """The job key: the URL with surrounding white space removed."""
    return text.strip_ws("url")


def first_job_per_url(records: DataFrame, order: str = "record_id",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per URL key among valid records: the earliest record wins.

    ``copies`` counts the distinct valid records with the key. ``keep`` names
    extra columns carried from the winner. Partial aggregation combines rows
    map-side, so a URL repeated many times does not overload one task.
    """
    keep = keep or []
    winner_cols = [order] + [c for c in keep if c != order]
    narrow = records.where(is_valid()).select(*dict.fromkeys([order, "url"] + winner_cols))
    valid = distinct_records(narrow, order)
    winners = (valid.withColumn("_key", url_key())
               .groupBy("_key")
               .agg(F.min_by(F.struct(*winner_cols), F.col(order)).alias("_w"),
                    F.count(F.lit(1)).alias("copies")))
    return winners.select(F.col("_key").alias("url"), "_w.*", "copies")


def new_jobs(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners whose URL is not already stored (exact, case-sensitive)."""
    return winners.join(stored.select("url"), "url", "left_anti")


def max_stored_id(stored: DataFrame) -> int:
    """The largest id in the store, 0 for an empty store (one scalar)."""
    row = stored.agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0)


def assign_job_ids(new: DataFrame, start_after: int, order: str = "record_id") -> DataFrame:
    """Consecutive ids after ``start_after``, in arrival order, without gaps."""
    return with_global_rank(new, [F.col(order)], "id", start=start_after + 1)


def run_summary(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch of records, loaded in batch order into a store that starts as ``stored``.

    ``received`` counts rows including repeats; ``valid`` rows with a raw url
    and title; ``added`` URL keys first seen in this batch and not stored;
    ``stored`` the running size of the store.
    """
    per_batch = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(is_valid()).alias("valid"))
    keys = (records.where(is_valid()).select("batch_id", url_key().alias("url"))
            .groupBy("url").agg(F.min("batch_id").alias("first_batch")))
    added = (keys.join(stored.select("url"), "url", "left_anti")
             .groupBy("first_batch").agg(F.count(F.lit(1)).alias("added"))
             .withColumnRenamed("first_batch", "batch_id"))
    base = stored.count()
    out = (per_batch.join(added, "batch_id", "left")
           .withColumn("added", F.coalesce("added", F.lit(0)).cast("long")))
    # One row per batch: the running sum runs over a table of batches, which
    # is small however many records each batch holds.
    running = F.sum("added").over(Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, 0))
    return out.select("batch_id", "received", "valid", "added",
                      (F.lit(base) + running).cast("long").alias("stored"))
