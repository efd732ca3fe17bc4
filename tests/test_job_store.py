"""The lasting job store: replays, overlapping loads and broken-off loads. All records are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from brute import WS
from listingflow.operators import store
from listingflow.plans import store as plans
from listingflow.schemas import JOB_RECORDS, STORED_JOBS
from oracle_compare import as_bag, spark_rows


def records(spark, *numbers, batch: int = 7):
    names = [f.name for f in JOB_RECORDS.fields]
    rows = [{"record_id": i, "batch_id": batch, "url": f" u{i} ", "title": "t", "description": [f" text {i} "]}
            for i in numbers]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_RECORDS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], STORED_JOBS)


def test_loads_of_like_range_and_size_keep_all_jobs(spark, empty):
    """Records 1, 2, 4 and then 1, 3, 4 share smallest id, largest id and number."""
    out = tempfile.mkdtemp(prefix="store-")
    for numbers in ((1, 2, 4), (1, 3, 4)):
        store.load_job_records(records(spark, *numbers), empty, out)
    kept = {r.url: r.id for r in store.read_jobs(spark, f"{out}/jobs").collect()}
    assert kept == {"u1": 1, "u2": 2, "u4": 3, "u3": 4}


def test_replays_keep_ids_and_write_nothing(spark, empty):
    out = tempfile.mkdtemp(prefix="store-")
    loads = [records(spark, 1, 2, 2), records(spark, 3), records(spark)]
    first = [store.load_job_records(load, empty, out) for load in loads]
    rows = [spark_rows(added) for added, _ in first]
    files = sorted(os.walk(out))
    again = [store.load_job_records(load, empty, out) for load in loads]
    assert [spark_rows(added) for added, _ in again] == rows
    assert [(r.added, r.stored) for _, r in first] == [(2, 2), (1, 3), (0, 3)]
    assert [(r.added, r.stored) for _, r in again] == [(0, 3)] * 3
    assert sorted(os.walk(out)) == files
    assert as_bag(spark_rows(store.read_export(spark, f"{out}/export"))) == as_bag(
        spark_rows(store.read_jobs(spark, f"{out}/jobs")))


def test_a_load_that_broke_off_does_not_count(spark, empty, monkeypatch):
    """The jobs were written, but the log never heard of them."""
    out = tempfile.mkdtemp(prefix="store-")
    store.load_job_records(records(spark, 1), empty, out)
    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(store, "export_increment", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        store.load_job_records(records(spark, 2, 3), empty, out)
    assert store.read_jobs(spark, f"{out}/jobs").count() == 1
    added, result = store.load_job_records(records(spark, 2, 3), empty, out)
    assert sorted(r.id for r in added.collect()) == [2, 3] and result.stored == 3


def test_captured_ads_share_the_store(spark, small_dir):
    """A second load of other pages into the same folder keeps the jobs of the first."""
    from listingflow.sources import tables
    captures, stored = tables.captures(spark, small_dir), tables.stored_jobs(spark, small_dir)
    out = tempfile.mkdtemp(prefix="store-")
    halves = [plans.extract_and_load_ads(spark, captures.where(f"capture_id % 2 = {half}"), stored, out)[0].count()
              for half in (0, 1)]
    kept = store.read_jobs(spark, f"{out}/jobs")
    assert min(halves) > 0 and kept.count() == sum(halves) == kept.select("url").distinct().count()
    assert kept.join(stored, "id", "left_semi").isEmpty()


def test_growing_store_equals_loading_in_order(spark, odd_dir):
    stored = pd.read_parquet(f"{odd_dir}/stored_jobs.parquet")
    raw = pd.read_parquet(f"{odd_dir}/job_records.parquet").drop_duplicates("record_id").sort_values(["batch_id", "record_id"])
    known, want = set(stored["url"]), []
    for row in raw.itertuples():
        if row.url and row.title and not pd.isna(row.url) and not pd.isna(row.title) and row.url.strip(WS) not in known:
            known.add(row.url.strip(WS))
            want.append((stored["id"].max() + len(want) + 1, row.batch_id, row.url.strip(WS)))
    grown = plans.grow_job_store(spark, odd_dir)
    assert grown.columns == STORED_JOBS.names
    found = sorted((r.id, r.batch_id, r.url) for r in grown.collect())
    assert found == sorted(want + list(stored[["id", "batch_id", "url"]].itertuples(index=False, name=None)))


def test_checked_ad_pages_are_written_and_not_cached(spark, small_dir, monkeypatch):
    from listingflow.sources import tables
    captures, stored = tables.captures(spark, small_dir), tables.stored_jobs(spark, small_dir)
    cached = []
    monkeypatch.setattr(type(captures), "persist", lambda df, *_: cached.append(df.columns) or df)
    out = tempfile.mkdtemp(prefix="ads-")
    plans.extract_and_load_ads(spark, captures, stored, out)
    statuses = spark.read.parquet(f"{out}/parse_status").count()
    assert cached == [] and statuses == spark.read.parquet(f"{out}/checked").count() > 0


def test_loads_send_no_growing_table_through_the_driver(spark, small_dir, monkeypatch):
    """Known URLs, new ids and texts meet in merge joins, however small they are."""
    from listingflow.sources import tables
    records, stored = tables.job_records(spark, small_dir), tables.stored_jobs(spark, small_dir)
    planned = []
    for step in ("checkpoint", "dropDuplicates"):
        def noted(df, *args, _step=getattr(type(records), step), **options):
            planned.append(df._jdf.queryExecution().executedPlan().toString())
            return _step(df, *args, **options)
        monkeypatch.setattr(type(records), step, noted)
    out = tempfile.mkdtemp(prefix="store-")
    for half in (0, 1):
        store.load_job_records(records.where(f"record_id % 2 = {half}"), stored, out)
    joins = [line for plan in planned for line in plan.split("\n") if "Join [" in line]
    on_keys = [line for line in joins if "Join [url#" in line or "Join [record_id#" in line]
    assert len(on_keys) >= 6 and all("SortMergeJoin" in line for line in on_keys)
