"""Streams that keep the ledger and the completion of pages current, cut and restarted in different ways."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

import brute
from listingflow.plans import streams
from listingflow.sources import tables
from listingflow.streaming import jobs as streaming
from oracle_compare import as_bag, spark_rows
from test_crawl_links import links_of
from test_loads_and_streams import _split_table


def completion(data_dir: str) -> dict:
    """The rule for each page, looked up link by link."""
    captures = pd.read_parquet(f"{data_dir}/captures.parquet").sort_values("capture_id")
    log = pd.read_parquet(f"{data_dir}/visit_log.parquet")
    seen = set(log[log["status"] == "in_progress"]["fingerprint"])
    answers: dict = {}
    for cap in captures[captures["http_status"].notna()].itertuples():
        answers.setdefault(brute.fingerprint(cap.url), []).append((cap.capture_id, 200 <= cap.http_status < 300))
    pages: dict = {}
    for cap, kind, _, url in links_of(data_dir):
        if kind == "next" or url is None or url == cap.parent_url:
            continue
        mark = brute.fingerprint(url)
        known = mark in seen or any(ok and i <= cap.capture_id for i, ok in answers.get(mark, []))
        later = min((i for i, _ in answers.get(mark, []) if i > cap.capture_id), default=None)
        pages.setdefault((cap.capture_id, cap.url), []).append(cap.capture_id if kind == "ad" and known else later)
    return {page: (len(found), found.count(None), max((i for i in found if i is not None), default=None))
            for page, found in pages.items()}


def found_in(rows) -> dict:
    assert all(r.status == ("in_progress" if r.outstanding else "processed") for r in rows)
    return {(r.capture_id, r.url): (r.links, r.outstanding, r.settled_by) for r in rows}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_page_completion_in_one_go(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert found_in(streams.page_completion_stream(spark, data_dir).collect()) == completion(data_dir)


def test_page_completion_over_restarts(spark, small_dir):
    """Seven micro-batches in two runs give what one gives, and links of the first run are still settled."""
    work = tempfile.mkdtemp(prefix="completion-")
    paths = _split_table(f"{small_dir}/captures.parquet", f"{work}/all", "capture_id", 7)
    live, events = f"{work}/live/captures.parquet", tables.visit_log(spark, small_dir)
    os.makedirs(live)
    left = []
    for part in (paths[:3], paths[3:], []):
        for path in part:
            os.link(path, os.path.join(live, os.path.basename(path)))
        streaming.run_page_completion(spark, streaming.stream_path(f"{work}/live", "captures"), events, f"{work}/out")
        rows = streaming.read_page_completion(spark, f"{work}/out").collect()
        left.append({r.capture_id: r.outstanding for r in rows})
    assert found_in(rows) == completion(small_dir)
    assert any(left[1][page] < links for page, links in left[0].items()) and left[1] == left[2]


def test_the_ledger_lies_on_disk_after_each_micro_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledger-")
    _split_table(f"{small_dir}/visit_log.parquet", f"{work}/visit_log.parquet", "seq", 3)
    assert streaming.read_stream_ledger(spark, f"{work}/out").count() == 0
    streaming.run_ledger_stream(spark, streaming.stream_path(work, "visit_log"), f"{work}/out")
    log = pd.read_parquet(f"{small_dir}/visit_log.parquet").sort_values("seq")
    for epoch in range(3):
        so_far = log.iloc[:(epoch + 1) * len(log) // 3]
        opened = set(so_far[so_far["status"] == "in_progress"]["fingerprint"])
        status = so_far.groupby("fingerprint")["status"].last()
        rows = spark.read.parquet(f"{work}/out/ledger/epoch={epoch}").collect()
        assert {r.fingerprint: r.status for r in rows} == {mark: status[mark] for mark in opened}
        assert len(rows) == len(opened)


@pytest.mark.parametrize("stream, table, order", [
    ("company_counts_stream", "job_records", "record_id"), ("ingest_stream", "job_records", "record_id"),
    ("ledger_stream", "visit_log", "seq"), ("failure_monitor_stream", "captures", "capture_id"),
    ("page_completion_stream", "captures", "capture_id")])
def test_many_small_files_are_drained_in_one_micro_batch(spark, small_dir, monkeypatch, stream, table, order):
    work = tempfile.mkdtemp(prefix="backlog-")
    for name in ("job_records", "stored_jobs", "visit_log", "captures"):
        if name != table:
            os.symlink(f"{small_dir}/{name}.parquet", f"{work}/{name}.parquet")
    _split_table(f"{small_dir}/{table}.parquet", f"{work}/{table}.parquet", order, 4)
    monkeypatch.setattr(streams, "work_dir", lambda *_: f"{work}/out")
    found = spark_rows(getattr(streams, stream)(spark, work))
    assert [name for name in os.listdir(f"{work}/out/checkpoint/commits") if name.isdigit()] == ["0"]
    monkeypatch.setattr(streams, "work_dir", lambda *_: f"{work}/whole")
    assert found and as_bag(found) == as_bag(spark_rows(getattr(streams, stream)(spark, small_dir)))
