"""Jobs over the visit log: the folded ledger and what a run resumes with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import clean, ledger
from listingflow.sources import tables

AS_OF = clean.DEFAULT_AS_OF
STALE_DAYS = 30


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.fold_visit_ledger(tables.visit_log(spark, data_dir))


def fold_visit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per opened fingerprint: first attributes, status, last completion."""
    return _ledger(spark, data_dir)


def unfinished_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and ad pages still in progress."""
    return ledger.unfinished_pages(_ledger(spark, data_dir))


def resume_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished pages ranked: never completed first, then oldest completion."""
    ranked = ledger.resume_order(ledger.unfinished_pages(_ledger(spark, data_dir)))
    return ranked.select("rank", "fingerprint", "url", "page_type", "last_processed_date")


def seed_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed plus every unfinished page, all bypassing the seen test."""
    return ledger.seed_frontier(spark, ledger.unfinished_pages(_ledger(spark, data_dir)))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed at rank 0, then unfinished pages in resume order."""
    return ledger.resume_after_stop(spark, ledger.unfinished_pages(_ledger(spark, data_dir)))


def stale_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages stuck in progress for more than 30 days."""
    return ledger.stale_in_progress(tables.visit_log(spark, data_dir), AS_OF, STALE_DAYS)


LEDGER_SQL = """
WITH opens AS (
  SELECT fingerprint, min(seq) AS first_open, count(*) AS opens, max(seq) AS last_open
  FROM visit_log WHERE status = 'in_progress' GROUP BY fingerprint
),
first_open AS (
  SELECT v.fingerprint, v.url, v.parent_url, v.page_type
  FROM visit_log v JOIN opens o ON v.fingerprint = o.fingerprint AND v.seq = o.first_open
),
last_event AS (
  SELECT fingerprint, arg_max(status, seq) AS status FROM visit_log GROUP BY fingerprint
),
closes AS (
  SELECT v.fingerprint, arg_max(v.event_time, v.seq) AS last_processed_date
  FROM visit_log v JOIN opens o ON v.fingerprint = o.fingerprint
  WHERE v.status = 'processed' AND v.seq > o.first_open
  GROUP BY v.fingerprint
)
SELECT f.fingerprint, f.url, f.parent_url, f.page_type, l.status, c.last_processed_date
FROM first_open f JOIN last_event l USING (fingerprint) LEFT JOIN closes c USING (fingerprint)
"""

FOLD_VISIT_LEDGER_SQL = LEDGER_SQL

UNFINISHED_PAGES_SQL = f"""
SELECT * FROM ({LEDGER_SQL}) l
WHERE status = 'in_progress' AND page_type IN ('category_page', 'job_page')
"""

RESUME_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY last_processed_date ASC NULLS FIRST, url, fingerprint) AS rank,
       fingerprint, url, page_type, last_processed_date
FROM ({UNFINISHED_PAGES_SQL}) u
ORDER BY rank
"""

SEED_FRONTIER_SQL = f"""
SELECT '{ledger.SEED_URL}' AS url, 'main_page' AS page_type, true AS bypass_seen
UNION ALL
SELECT url, page_type, true FROM ({UNFINISHED_PAGES_SQL}) u
"""

RESUME_AFTER_STOP_SQL = f"""
SELECT 0::BIGINT AS rank, sha1('{ledger.SEED_URL}') AS fingerprint, '{ledger.SEED_URL}' AS url,
       'main_page' AS page_type, NULL::TIMESTAMP AS last_processed_date, true AS bypass_seen
UNION ALL
SELECT rank, fingerprint, url, page_type, last_processed_date, true FROM ({RESUME_ORDER_SQL}) r
ORDER BY rank
"""

STALE_IN_PROGRESS_SQL = """
WITH opens AS (
  SELECT fingerprint, min(seq) AS first_open, count(*) AS opens,
         arg_max(event_time, seq) AS opened_at
  FROM visit_log WHERE status = 'in_progress' GROUP BY fingerprint
),
first_open AS (
  SELECT v.fingerprint, v.url, v.page_type
  FROM visit_log v JOIN opens o ON v.fingerprint = o.fingerprint AND v.seq = o.first_open
),
last_event AS (
  SELECT fingerprint, arg_max(status, seq) AS status FROM visit_log GROUP BY fingerprint
)
SELECT f.fingerprint, f.url, f.page_type, o.opened_at,
       date_diff('day', o.opened_at::DATE, DATE '2026-12-28')::INTEGER AS days_open,
       o.opens - 1 AS reopens
FROM first_open f JOIN opens o USING (fingerprint) JOIN last_event l USING (fingerprint)
WHERE l.status = 'in_progress' AND o.opened_at < TIMESTAMP '2026-12-28 12:00:00' - INTERVAL 30 DAY
"""
