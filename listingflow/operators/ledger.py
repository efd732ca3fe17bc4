"""The visit ledger, folded from an append-only log of status changes.

A visit row is never updated in place. Each status change is appended as an
event, and the ledger is one grouped aggregate over the events:

* the first ``in_progress`` event by ``seq`` gives ``url``, ``parent_url`` and
  ``page_type``; a fingerprint without one has no row;
* the last event by ``seq`` gives ``status``;
* ``last_processed_date`` is the time of the last ``processed`` event when
  that event comes after the first open, else NULL. (If the last close comes
  before the first open, every close does.)

All parts are ``min``/``max``/``min_by``/``max_by``, which combine map-side
and can also be merged across micro-batches, so a page opened in every run
does not overload one task and the fold does not depend on how the log is cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import urls
from listingflow.functions.dates import timestamp_literal
from listingflow.operators.ranking import with_global_rank

LEDGER_COLUMNS = ["fingerprint", "url", "parent_url", "page_type", "status",
                  "last_processed_date"]
RETRY_TYPES = ("category_page", "job_page")
SEED_URL = "https://jobb.annonsplats.test/"



def _is_open() -> F.Column:
    return F.col("status") == "in_progress"


def _is_close() -> F.Column:
    return F.col("status") == "processed"


def ledger_state(events: DataFrame) -> DataFrame:
    """Mergeable per-fingerprint state of a set of events."""
    return events.groupBy("fingerprint").agg(*_state_aggs(
        first_open=F.when(_is_open(), F.col("seq")),
        attrs=F.struct("url", "parent_url", "page_type"),
        last_seq=F.col("seq"),
        status=F.col("status"),
        close_seq=F.when(_is_close(), F.col("seq")),
        close_time=F.col("event_time"),
        opens=F.when(_is_open(), F.lit(1)),
        last_open_seq=F.when(_is_open(), F.col("seq")),
        open_time=F.col("event_time")))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge several partial states of the same fingerprints into one."""
    return states.groupBy("fingerprint").agg(*_state_aggs(
        first_open=F.col("first_open"),
        attrs=F.col("attrs"),
        last_seq=F.col("last_seq"),
        status=F.col("status"),
        close_seq=F.col("close_seq"),
        close_time=F.col("close_time"),
        opens=F.col("opens"),
        last_open_seq=F.col("last_open_seq"),
        open_time=F.col("last_open_time")))


def _state_aggs(first_open, attrs, last_seq, status, close_seq, close_time, opens,
                last_open_seq, open_time):
    return [
        F.min(first_open).alias("first_open"),
        F.min_by(attrs, first_open).alias("attrs"),
        F.max(last_seq).alias("last_seq"),
        F.max_by(status, last_seq).alias("status"),
        F.max(close_seq).alias("close_seq"),
        F.max_by(close_time, close_seq).alias("close_time"),
        F.sum(opens).alias("opens"),
        F.max(last_open_seq).alias("last_open_seq"),
        F.max_by(open_time, last_open_seq).alias("last_open_time"),
    ]


def ledger_from_state(state: DataFrame) -> DataFrame:
    """The ledger rows of a state: fingerprints that have been opened."""
    return (state.where(F.col("first_open").isNotNull())
            .select("fingerprint", "attrs.url", "attrs.parent_url", "attrs.page_type",
                    "status",
                    F.when(F.col("close_seq") > F.col("first_open"), F.col("close_time"))
                    .alias("last_processed_date")))


def ledger_open(pages: DataFrame, base_seq: int) -> DataFrame:
    """Events that mark received pages ``in_progress``.

    ``pages`` has ``capture_id``, ``batch_id``, ``fingerprint``, ``url``,
    ``parent_url``, ``page_type`` and ``fetched_at``. Event numbers continue
    after ``base_seq`` in capture order, a page's open before its close.
    """
    return pages.select(
        (F.lit(base_seq) + F.col("capture_id") * 2).alias("seq"), "batch_id",
        "fingerprint", "url", "parent_url", "page_type",
        F.lit("in_progress").alias("status"), F.col("fetched_at").alias("event_time"))


def ledger_close(pages: DataFrame, base_seq: int) -> DataFrame:
    """Events that mark settled pages ``processed`` at their fetch time.

    A close carries no URL attributes: the fold takes those from the first
    open, and a close for a fingerprint that was never opened adds no row.
    """
    return pages.select(
        (F.lit(base_seq) + F.col("capture_id") * 2 + 1).alias("seq"), "batch_id",
        "fingerprint", "url", F.lit(None).cast("string").alias("parent_url"),
        F.lit(None).cast("string").alias("page_type"),
        F.lit("processed").alias("status"), F.col("fetched_at").alias("event_time"))


def fold_visit_ledger(events: DataFrame) -> DataFrame:
    """One row per opened fingerprint: first attributes, status, last completion."""
    return ledger_from_state(ledger_state(events))


def unfinished_pages(ledger: DataFrame) -> DataFrame:
    """Listing and ad pages still in progress, to be fetched again."""
    return ledger.where((F.col("status") == "in_progress") & F.col("page_type").isin(*RETRY_TYPES))


def resume_order(unfinished: DataFrame) -> DataFrame:
    """Never-completed pages first, then oldest completion; ``rank`` from 1."""
    order = [F.col("last_processed_date").asc_nulls_first(), F.col("url").asc(),
             F.col("fingerprint").asc()]
    ranked = with_global_rank(unfinished, order, "rank", start=1)
    return ranked.orderBy("rank")


def seed_rows(spark, seed_url: str = SEED_URL) -> DataFrame:
    """The seed main page as a one-row frame."""
    return spark.createDataFrame([(seed_url, "main_page")], "url string, page_type string")


def seed_frontier(spark, unfinished: DataFrame, seed_url: str = SEED_URL) -> DataFrame:
    """The seed plus every unfinished page, all exempt from the seen test."""
    return (seed_rows(spark, seed_url)
            .unionByName(unfinished.select("url", "page_type"))
            .withColumn("bypass_seen", F.lit(True)))


def resume_after_stop(spark, unfinished: DataFrame, seed_url: str = SEED_URL) -> DataFrame:
    """What a restarted run begins with: the seed (rank 0), then the resume order."""
    ranked = resume_order(unfinished).select(
        "rank", "fingerprint", "url", "page_type", "last_processed_date")
    seed = (seed_rows(spark, seed_url)
            .select(F.lit(0).cast("long").alias("rank"), urls.fingerprint("url").alias("fingerprint"),
                    "url", "page_type",
                    F.lit(None).cast("timestamp_ntz").alias("last_processed_date")))
    return (seed.unionByName(ranked)
            .withColumn("bypass_seen", F.lit(True))
            .orderBy("rank"))


def stale_in_progress(events: DataFrame, as_of: dt.datetime, stale_days: int = 30) -> DataFrame:
    """Pages whose latest open is older than ``stale_days`` and never closed since."""
    state = ledger_state(events)
    cutoff = timestamp_literal(as_of - dt.timedelta(days=stale_days))
    return (state.where(F.col("first_open").isNotNull() & (F.col("status") == "in_progress")
                        & (F.col("last_open_time") < cutoff))
            .select("fingerprint", "attrs.url", "attrs.page_type",
                    F.col("last_open_time").alias("opened_at"),
                    F.datediff(F.lit(as_of.date()), F.to_date("last_open_time")).alias("days_open"),
                    (F.col("opens") - 1).cast("long").alias("reopens")))
