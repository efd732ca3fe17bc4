"""Broken pages, odd numbers and repeated loads; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from listingflow.functions.html import parse_page
from listingflow.operators import clean, store
from listingflow.schemas import JOB_RECORDS, STORED_JOBS


def test_broken_pages_parse_like_in_a_browser():
    page = ('<![foo[bar]]><ul><li class="nav category"><a href="/a">x</a><li class="nav"><a href="/b">y</a></ul>'
            '<div class="card ad"><a href="/ad"></a><p class="meta date">3 maj<p>Stockholm</div>')
    fields = parse_page(page)
    assert fields["category_hrefs"] == ["/a"]
    assert fields["date_text"] == "3 maj" and fields["ad_hrefs"] == ["/ad"]


def test_a_batch_in_parts_and_replays_keep_one_row_per_url(spark):
    def part(*numbers):
        names = [f.name for f in JOB_RECORDS.fields]
        rows = [{"record_id": i, "batch_id": 7, "url": f"u{i % 10}", "title": "t"} for i in numbers]
        return clean.clean_jobs(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], JOB_RECORDS))

    path, none = tempfile.mkdtemp(prefix="loads-") + "/jobs", spark.createDataFrame([], STORED_JOBS)
    loads = [part(1, 2), part(11, 12, 13), part(1, 2), part(11, 12, 13), part(21, 24)]
    added = [store.append_jobs(load, none, path, "record_id").count() for load in loads]
    assert added == [2, 1, 2, 1, 1]
    kept = store.read_jobs(spark, path).collect()
    assert sorted(r.url for r in kept) == ["u1", "u2", "u3", "u4"]
    assert len({r.id for r in kept}) == 4


def test_deeply_nested_pages_take_time_in_proportion():
    """Made-up pages of elements that are never closed, with stray end tags."""
    start = time.process_time()
    fields = parse_page('<div>x</b><div class="card ad"><a href="/ad">' + "<div>x</i>" * 20_000)
    assert fields["ad_hrefs"] == ["/ad"]
    assert time.process_time() - start < 2
