"""Page outcomes, contact directory, ad loading and streamed counts against
plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from listingflow.operators import classify
from listingflow.plans import crawl, insights, learn, store, streams
from oracle_compare import as_bag, spark_rows
from test_text_rules import EMAIL, py_emails, py_text

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_outcomes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    caps = pd.read_parquet(f"{data_dir}/captures.parquet")
    caps = caps[caps["http_status"].between(200, 299)
                & caps["page_type"].isin(["main_page", "category_page", "job_page"])]
    want = []
    for cap in caps.itertuples():
        rec = brute.page_record(cap.html)
        parent = cap.parent_url if isinstance(cap.parent_url, str) else None
        urls = []
        if cap.page_type == "main_page":
            urls = [brute.with_sort(brute.resolve(cap.url, h.strip(brute.WS)))
                    for h in rec["cats"] if h is not None] + [None for h in rec["cats"] if h is None]
        elif cap.page_type == "category_page":
            urls = [brute.resolve(cap.url, h.strip(brute.WS)) if h is not None else None
                    for h in rec["ads"]]
        links = sum(1 for u in urls if not (parent is not None and u == parent))
        records = 0
        if cap.page_type == "job_page":
            status, _, _, entity = brute.parse_status(rec["data"])
            if status == "ok":
                subject = entity.get("subject")
                records = int(subject is not None and (subject if isinstance(subject, str) else "x") != "")
        outcome = "waiting" if links > 0 else ("processed" if records > 0 else "empty")
        want.append((cap.capture_id, links, records, outcome))
    assert as_bag(spark_rows(crawl.page_outcomes(spark, data_dir))) == as_bag(want)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_company_emails(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs = pd.read_parquet(f"{data_dir}/job_records.parquet").drop_duplicates("record_id")
    pairs = defaultdict(set)
    for r in recs.itertuples():
        company = r.company.strip(brute.WS) if isinstance(r.company, str) else None
        if not company:
            continue
        found = []
        if isinstance(r.email, str) and r.email != "":
            found.append(r.email.strip(brute.WS).lower())
        nodes = None if r.description is None else list(r.description)
        if nodes is not None and any(n is not None for n in nodes):
            found += py_emails(py_text(nodes))
        for address in found:
            pairs[(company, address)].add(r.record_id)
    want = [(c, e, len(ids)) for (c, e), ids in pairs.items()]
    assert as_bag(spark_rows(insights.company_emails(spark, data_dir))) == as_bag(want)


def test_ingest_captured_ads_matches_projected_records(spark, mid_dir):
    caps = pd.read_parquet(f"{mid_dir}/captures.parquet")
    caps = caps[caps["http_status"].between(200, 299) & (caps["page_type"] == "job_page")]
    stored = set(pd.read_parquet(f"{mid_dir}/stored_jobs.parquet")["url"])
    max_id = int(pd.read_parquet(f"{mid_dir}/stored_jobs.parquet")["id"].max())
    winners = {}
    for cap in caps.sort_values("capture_id").itertuples():
        rec = brute.page_record(cap.html)
        status, _, _, entity = brute.parse_status(rec["data"])
        if status != "ok":
            continue
        title = entity.get("subject")
        if cap.url in ("", None) or title is None or title == "":
            continue
        url = cap.url.strip(brute.WS)
        if url not in winners:
            winners[url] = (cap.capture_id, cap.batch_id, title.strip(brute.WS))
    fresh = sorted(((cid, url, b, t) for url, (cid, b, t) in winners.items() if url not in stored))
    want = [(max_id + i + 1, url, t, b, cid) for i, (cid, url, b, t) in enumerate(fresh)]
    got = store.ingest_captured_ads(spark, mid_dir).select("id", "url", "title", "batch_id", "capture_id")
    assert as_bag(spark_rows(got)) == as_bag(want)


def test_count_streams(spark, mid_dir):
    counts = dict(spark_rows(streams.company_counts_stream(spark, mid_dir)))
    stored = pd.read_parquet(f"{mid_dir}/stored_jobs.parquet")
    added = store.ingest_job_records(spark, mid_dir).select("company").toPandas()
    want = Counter(list(stored["company"].where(stored["company"].notna(), None))
                   + list(added["company"].where(added["company"].notna(), None)))
    assert counts == {k: v for k, v in want.items() if v > 0}
    caps = pd.read_parquet(f"{mid_dir}/captures.parquet")
    failures = Counter()
    for cap in caps.itertuples():
        status = None if pd.isna(cap.http_status) else int(cap.http_status)
        if status is not None and 200 <= status <= 299:
            continue
        label = ("not_found" if status == 404 else "blocked" if status in (403, 429)
                 else "http_error" if status is not None
                 else "timeout" if cap.error_kind == "timeout" else "unknown")
        failures[(cap.batch_id, label)] += 1
    got = {(r[0], r[1]): r[2] for r in spark_rows(streams.failure_monitor_stream(spark, mid_dir))}
    assert got == dict(failures)


def test_category_model_meets_held_out_accuracy(spark, mid_dir, monkeypatch):
    seen = {}
    fit = classify.fit

    def recording_fit(train, test):
        model = fit(train, test)
        seen["model"] = model
        return model

    monkeypatch.setattr(classify, "fit", recording_fit)
    out = spark_rows(learn.predict_missing_category(spark, mid_dir))
    assert seen["model"].held_out_accuracy >= 0.8
    recs = pd.read_parquet(f"{mid_dir}/job_records.parquet").drop_duplicates("record_id")

    def unlabelled(cats):
        return cats is None or not any(isinstance(c, str) and c.strip(brute.WS) for c in cats)

    missing = {r.record_id for r in recs.itertuples() if unlabelled(r.category)}
    assert {r[0] for r in out} == missing
    assert all(isinstance(r[1], str) and r[1] for r in out)


def test_email_pattern_is_ascii_only():
    # Made-up addresses: letters outside a-z break a match.
    assert EMAIL.findall("åsa@x.test") == ["sa@x.test"]
    assert EMAIL.findall("a@localhost") == []
    assert re.fullmatch(EMAIL, "first.last+tag@mail.example.se")


def py_posting_trend(jobs: pd.DataFrame, top: int) -> list[tuple]:
    """Weekly jobs of the ``top`` largest employers, every week between the first and last."""
    jobs = jobs[jobs["company"].notna()]
    totals = Counter(jobs["company"])
    leaders = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    want = []
    for rank, (company, total) in enumerate(leaders, 1):
        dates = [d for d in jobs.loc[jobs["company"] == company, "published_date"]
                 if d is not None and not pd.isna(d)]
        per_week = Counter(d - dt.timedelta(days=d.weekday()) for d in dates)
        if not per_week:
            continue
        week, previous = min(per_week), 0
        while week <= max(per_week):
            n = per_week.get(week, 0)
            iso = week.isocalendar()
            want.append((rank, company, total, week, iso[0], iso[1], n, previous, n - previous))
            previous = n
            week += dt.timedelta(days=7)
    return want


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("top", [1, 5])
def test_company_posting_trend(spark, request, folder, top):
    data_dir = request.getfixturevalue(folder)
    jobs = pd.read_parquet(f"{data_dir}/stored_jobs.parquet")
    got = [tuple(r) for r in insights.company_posting_trend(spark, data_dir).where(F.col("rank") <= top).collect()]
    assert got == py_posting_trend(jobs, top)


def test_company_posting_trend_fills_quiet_weeks_and_breaks_ties_by_name(spark, tmp_path):
    from listingflow import schemas
    rows = [
        # Two employers with three jobs each; the tie goes to the smaller name.
        (1, "b", dt.date(2026, 1, 5)), (2, "b", dt.date(2026, 1, 26)), (3, "b", None),
        (4, "a", dt.date(2026, 1, 7)), (5, "a", dt.date(2026, 1, 11)), (6, "a", dt.date(2026, 1, 12)),
        (7, None, dt.date(2026, 1, 5)), (8, None, dt.date(2026, 1, 5)), (9, None, None),
        (10, "c", dt.date(2026, 2, 2)),
    ]
    full = [{f.name: None for f in schemas.STORED_JOBS.fields} | {
        "id": i, "batch_id": 1, "url": f"https://example.test/{i}", "company": c, "published_date": d}
        for i, c, d in rows]
    spark.createDataFrame(full, schemas.STORED_JOBS).write.parquet(str(tmp_path / "stored_jobs.parquet"))
    got = [tuple(r) for r in insights.company_posting_trend(spark, str(tmp_path)).where("rank <= 2").collect()]
    monday = dt.date(2026, 1, 5)
    week = dt.timedelta(days=7)
    assert got == [
        (1, "a", 3, monday, 2026, 2, 2, 0, 2),
        (1, "a", 3, monday + week, 2026, 3, 1, 2, -1),
        (2, "b", 3, monday, 2026, 2, 1, 0, 1),
        (2, "b", 3, monday + week, 2026, 3, 0, 1, -1),
        (2, "b", 3, monday + 2 * week, 2026, 4, 0, 0, 0),
        (2, "b", 3, monday + 3 * week, 2026, 5, 1, 0, 1),
    ]


def test_jobs_per_location_merges_padded_spellings_and_blanks(spark, tmp_path):
    from listingflow import schemas
    rows = [
        # Made-up store rows: a padded spelling of one town, a blank and a
        # missing location, and one employer written three ways.
        (1, "Umeå", "Acme AB", dt.date(2026, 9, 1)), (2, " Umeå\t", " ACME AB ", dt.date(2026, 9, 9)),
        (3, "Umeå", "acme ab", None), (4, "Gävle", "", dt.date(2026, 8, 2)),
        (5, "   ", "Beta", dt.date(2026, 8, 3)), (6, None, None, None),
    ]
    full = [{f.name: None for f in schemas.STORED_JOBS.fields} | {
        "id": i, "batch_id": 1, "url": f"https://example.test/{i}", "location": loc, "company": c,
        "published_date": d} for i, loc, c, d in rows]
    spark.createDataFrame(full, schemas.STORED_JOBS).write.parquet(str(tmp_path / "stored_jobs.parquet"))
    got = sorted((tuple(r) for r in insights.jobs_per_location(spark, str(tmp_path)).collect()),
                 key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [
        ("Gävle", 1, 0, dt.date(2026, 8, 2), dt.date(2026, 8, 2), 1 / 6),
        ("Umeå", 3, 1, dt.date(2026, 9, 1), dt.date(2026, 9, 9), 3 / 6),
        (None, 2, 1, dt.date(2026, 8, 3), dt.date(2026, 8, 3), 2 / 6),
    ]


def test_store_field_coverage_counts_only_filled_values(spark, tmp_path):
    from listingflow import schemas
    # Made-up store rows over two batches: blank, padded and missing values.
    rows = [
        {"id": 1, "batch_id": 1, "title": "Kock", "company": " \t", "phone": "070-1", "apply_date": dt.date(2026, 9, 1)},
        {"id": 2, "batch_id": 1, "title": "", "company": "Acme", "description": " "},
        {"id": 3, "batch_id": 2, "title": " Städare ", "email": "a@b.test", "published_date": dt.date(2026, 8, 1)},
    ]
    full = [{f.name: None for f in schemas.STORED_JOBS.fields}
            | {"url": f"https://example.test/{r['id']}"} | r for r in rows]
    spark.createDataFrame(full, schemas.STORED_JOBS).write.parquet(str(tmp_path / "stored_jobs.parquet"))
    got = {r.batch_id: r.asDict() for r in insights.store_field_coverage(spark, str(tmp_path)).collect()}
    zero = {f"{c}_filled": 0 for c in insights.COVERAGE_TEXT_FIELDS + insights.COVERAGE_DATE_FIELDS}
    assert got[1] == zero | {"batch_id": 1, "jobs": 2, "title_filled": 1, "company_filled": 1,
                             "phone_filled": 1, "apply_date_filled": 1}
    assert got[2] == zero | {"batch_id": 2, "jobs": 1, "title_filled": 1, "email_filled": 1,
                             "published_date_filled": 1}


def test_company_category_mix_splits_categories_and_ranks_ties_by_name(spark, tmp_path):
    from listingflow import schemas
    # Made-up store rows: one employer in three spellings, a job with two
    # categories and a blank piece, and rows without company or category.
    rows = [(1, "Acme AB", "Vård, IT"), (2, " ACME AB", "IT"), (3, "acme ab", "Bygg,  , Vård"),
            (4, "Beta", "IT"), (5, "", "IT"), (6, None, "IT"), (7, "Beta", None)]
    full = [{f.name: None for f in schemas.STORED_JOBS.fields} | {
        "id": i, "batch_id": 1, "url": f"https://example.test/{i}", "company": c, "category": cat}
        for i, c, cat in rows]
    spark.createDataFrame(full, schemas.STORED_JOBS).write.parquet(str(tmp_path / "stored_jobs.parquet"))
    got = sorted(tuple(r) for r in insights.company_category_mix(spark, str(tmp_path)).collect())
    assert got == [("acme ab", "Bygg", 1, 3), ("acme ab", "IT", 2, 1), ("acme ab", "Vård", 2, 2),
                   ("beta", "IT", 1, 1)]
