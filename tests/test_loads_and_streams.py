"""Loads, exports, ranks and streams: replay, restart and round-trip laws."""

from __future__ import annotations

import math
import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listingflow.operators import ranking, report, store
from listingflow.plans import estimates, ledger as ledger_plans, store as store_plans
from listingflow.sources import tables
from listingflow.streaming import jobs as streaming
from oracle_compare import as_bag, spark_rows


def _split_table(src: str, dst_dir: str, order: str, parts: int) -> list[str]:
    """Write a table as several files in arrival order; returns their paths."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dst_dir)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
        time.sleep(0.05)
    return paths


def test_ingest_stream_restarts_and_equals_one_load(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src_all = os.path.join(work, "all")
    paths = _split_table(f"{mid_dir}/job_records.parquet", src_all, "record_id", 4)
    live = os.path.join(work, "live", "job_records.parquet")
    os.makedirs(live)
    stored = tables.stored_jobs(spark, mid_dir)
    out = os.path.join(work, "out")
    for path in paths[:2]:
        os.link(path, os.path.join(live, os.path.basename(path)))
    streaming.run_ingest_stream(spark, streaming.stream_path(os.path.dirname(live), "job_records"),
                                stored, out)
    for path in paths[2:]:
        os.link(path, os.path.join(live, os.path.basename(path)))
    streaming.run_ingest_stream(spark, streaming.stream_path(os.path.dirname(live), "job_records"),
                                stored, out)
    first = spark_rows(streaming.read_stream_additions(spark, out))
    # A restart with nothing new adds nothing.
    streaming.run_ingest_stream(spark, streaming.stream_path(os.path.dirname(live), "job_records"),
                                stored, out)
    again = spark_rows(streaming.read_stream_additions(spark, out))
    batch = spark_rows(store_plans.ingest_job_records(spark, mid_dir))
    assert as_bag(first) == as_bag(batch)
    assert as_bag(again) == as_bag(batch)
    ids = sorted(r[0] for r in batch)
    assert ids == list(range(ids[0], ids[0] + len(ids)))


def test_ledger_stream_does_not_depend_on_cuts(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="ledger-stream-")
    src = os.path.join(work, "src", "visit_log.parquet")
    _split_table(f"{odd_dir}/visit_log.parquet", src, "seq", 5)
    out = os.path.join(work, "out")
    streaming.run_ledger_stream(spark, streaming.stream_path(os.path.dirname(src), "visit_log"), out)
    got = spark_rows(streaming.read_stream_ledger(spark, out))
    want = spark_rows(ledger_plans.fold_visit_ledger(spark, odd_dir))
    assert as_bag(got) == as_bag(want)


def test_replaying_a_load_adds_nothing(spark, small_dir):
    records = tables.job_records(spark, small_dir)
    stored = tables.stored_jobs(spark, small_dir)
    work = tempfile.mkdtemp(prefix="load-test-")
    added, result = store.load_job_records(records, stored, os.path.join(work, "a"))
    grown = stored.unionByName(added.select(*stored.columns))
    again, result2 = store.load_job_records(records, grown, os.path.join(work, "b"))
    assert result.added > 0 and result2.added == 0
    assert result.stored == stored.count() + result.added
    exported = store.read_export(spark, result.export_path)
    assert as_bag(spark_rows(exported)) == as_bag(spark_rows(added))


def test_report_csv_round_trip_keeps_values(spark, odd_dir):
    rows = report.job_report(tables.stored_jobs(spark, odd_dir))
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    report.export_report(rows, path, fmt="csv")
    back = report.read_report(spark, path, fmt="csv")
    assert spark_rows(back) == spark_rows(rows)
    report.export_report(rows.limit(3), path, fmt="csv")
    assert report.read_report(spark, path, fmt="csv").count() == 3


def test_global_rank_is_consecutive(spark):
    # Made-up keys with ties broken by a unique id.
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id"))
    ranked = ranking.with_global_rank(df, [F.col("k"), F.col("id")], "r", start=10)
    got = [(r["k"], r["id"], r["r"]) for r in ranked.orderBy("r").collect()]
    want = sorted(((k, i) for k, i in ((i % 37, i) for i in range(5000))))
    assert [(k, i) for k, i, _ in got] == want
    assert [r for _, _, r in got] == list(range(10, 5010))


def test_distinct_estimates_within_bounds(spark, mid_dir):
    import brute
    caps = pd.read_parquet(f"{mid_dir}/captures.parquet")
    ok = caps[caps["http_status"].between(200, 299)]
    per_day = {}
    for cap in ok[ok["page_type"] == "job_page"].itertuples():
        per_day.setdefault(cap.fetched_at.date(), set()).add(brute.fingerprint(cap.url))
    got = {r["day"]: r["ads_estimate"] for r in estimates.approx_daily_distinct_ads(spark, mid_dir).collect()}
    assert set(got) == set(per_day)
    for day, fps in per_day.items():
        assert abs(got[day] - len(fps)) <= 0.05 * len(fps)
    per_cat = {}
    for cap in ok[ok["page_type"] == "category_page"].itertuples():
        for href in brute.page_record(cap.html)["ads"]:
            if href is not None:
                url = brute.resolve(cap.url, href.strip(brute.WS))
                per_cat.setdefault(brute.listing_category(cap.url), set()).add(brute.fingerprint(url))
    got = {r[0]: r[1] for r in estimates.approx_distinct_ads_per_category(spark, mid_dir).collect()}
    assert set(got) == set(per_cat)
    for cat, fps in per_cat.items():
        assert abs(got[cat] - len(fps)) <= 0.05 * len(fps)


def test_top_companies_within_bounds(spark, mid_dir):
    import brute
    recs = pd.read_parquet(f"{mid_dir}/job_records.parquet").drop_duplicates("record_id")
    valid = recs[(recs["url"].fillna("") != "") & (recs["title"].fillna("") != "")]
    n = len(valid)
    counts = {}
    for company in valid["company"]:
        name = company.strip(brute.WS) if isinstance(company, str) else ""
        if name:
            counts[name] = counts.get(name, 0) + 1
    got = {r[0]: r[1] for r in estimates.approx_top_companies(spark, mid_dir).collect()}
    for name, c in counts.items():
        if c >= 0.02 * n:
            assert name in got
        if c < 0.01 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.05 * counts[name]


def test_window_quantiles_within_rank_error(spark, mid_dir):
    jobs = pd.read_parquet(f"{mid_dir}/stored_jobs.parquet")
    jobs = jobs.dropna(subset=["category", "published_date", "apply_date"])
    got = {r[0]: r for r in estimates.approx_apply_window_quantiles(spark, mid_dir).collect()}
    for cat, grp in jobs.groupby("category"):
        windows = sorted((pd.Timestamp(a) - pd.Timestamp(p)).days
                         for a, p in zip(grp["apply_date"], grp["published_date"]))
        n = len(windows)
        row = got[cat]
        assert row["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(windows) if w == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_bloom_seen_test_never_keeps_a_seen_link(spark, mid_dir):
    from listingflow.plans import crawl
    approx = set(map(tuple, estimates.approx_unseen_links(spark, mid_dir).collect()))
    exact = {(r["capture_id"], r["position"], r["url"], r["fingerprint"])
             for r in crawl.unseen_links(spark, mid_dir).where("kind = 'ad'").collect()}
    assert approx <= exact
    assert len(exact - approx) <= 0.01 * len(exact)


def test_bloom_falls_back_to_exact_beyond_its_bound(spark, small_dir, monkeypatch):
    from listingflow.operators import sketches
    from listingflow.plans import crawl
    monkeypatch.setattr(sketches, "MAX_FILTER_BITS", 64)
    got = set(map(tuple, estimates.approx_unseen_links(spark, small_dir).collect()))
    exact = {(r["capture_id"], r["position"], r["url"], r["fingerprint"])
             for r in crawl.unseen_links(spark, small_dir).where("kind = 'ad'").collect()}
    assert got == exact


def test_first_run_store_is_empty_and_appends_replay_to_nothing(spark, odd_dir):
    from listingflow.operators import clean
    work = tempfile.mkdtemp(prefix="append-test-")
    jobs, log = tables.scan_store(spark, os.path.join(work, "jobs"), os.path.join(work, "log"))
    assert jobs.count() == 0 and log.count() == 0
    assert jobs.schema == tables.schemas.STORED_JOBS and log.schema == tables.schemas.VISIT_LOG

    records = tables.job_records(spark, odd_dir)
    cleaned = clean.clean_jobs(records.where(clean.is_valid()))
    first = store.append_jobs(cleaned, jobs, os.path.join(work, "jobs"), "record_id")
    urls = [r.url for r in first.select("url").collect()]
    assert len(urls) == len(set(urls))
    assert sorted(r.id for r in first.select("id").collect()) == list(range(1, len(urls) + 1))

    stored, _ = tables.scan_store(spark, os.path.join(work, "jobs"), None)
    again = store.append_jobs(cleaned, stored, os.path.join(work, "again"), "record_id")
    assert again.count() == 0
