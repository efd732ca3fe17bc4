"""One small crawl with known results; its pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from listingflow import schemas
from listingflow.functions import urls
from listingflow.plans import crawl, pages

HOST = "https://jobb.annonsplats.test"
LISTING = f"{HOST}/lediga-jobb?filters=it&sort=PUBLISHED"


def _ad_page(entity) -> str:
    state = {"ROOT_QUERY": {"note": '{"__ref": "Ad:2"}', "ad": {"__ref": "Ad:1"}}, "Ad:1": entity}
    data = json.dumps({"props": {"pageProps": {"initialApolloState": state}}})
    return f'<div class="ad body">text</div><script id="__NEXT_DATA__">{data}</script>'


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 12, 28, hour)


@pytest.fixture(scope="module")
def small_crawl(spark, tmp_path_factory):
    """A main page, a listing of two ads of which one timed out, and an ad whose entity is text."""
    folder = str(tmp_path_factory.mktemp("crawl"))
    main = '<ul><li class="nav category"><a href="/lediga-jobb?filters=it">IT</a><a>no address</a></ul>'
    listing = ('<div class="card ad"><a href="/ad/1">1</a></div><div class="card ad"><a href="/ad/2">2</a></div>'
               '<p class="meta date">27 december 2026</p><a class="pager step" href="/lediga-jobb?filters=it&page=2">next</a>')
    rows = [
        (1, 31, _at(8), f"{HOST}/", "main_page", None, 0, 200, None, main),
        (2, 31, _at(9), LISTING, "category_page", f"{HOST}/", 1, 200, None, listing),
        (3, 31, _at(10), f"{HOST}/ad/1", "job_page", LISTING, 2, 200, None, _ad_page({"subject": "Cook"})),
        (4, 31, _at(11), f"{HOST}/ad/2", "job_page", LISTING, 2, None, "timeout", None),
        (5, 31, _at(12), f"{HOST}/ad/3", "job_page", LISTING, 2, 200, None, _ad_page('{"subject": "Cook"}')),
    ]
    names = ["capture_id", "batch_id", "fetched_at", "url", "page_type", "parent_url", "depth", "http_status",
             "error_kind", "html"]
    captures = [dict(zip(names, row)) for row in rows]
    for table, data in {"captures": captures, "visit_log": [], "robots_rules": []}.items():
        spark.createDataFrame(data, schemas.TABLES[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_text_that_looks_like_an_object_is_no_reference_and_no_entity(spark, small_crawl):
    status = {r.capture_id: r.parse_status for r in pages.embedded_json(spark, small_crawl).collect()}
    assert status == {3: "ok", 5: "bad_shape"}


def test_outstanding_children(spark, small_crawl):
    got = {r.parent_url: (r.links, r.settled, r.closed) for r in crawl.outstanding_children(spark, small_crawl).collect()}
    assert got == {f"{HOST}/": (1, 1, True), LISTING: (2, 1, False)}


def test_updated_ledger_closes_a_page_when_its_last_child_answered(spark, small_crawl):
    got = {r.url: (r.status, r.last_processed_date) for r in crawl.update_visit_ledger(spark, small_crawl).collect()}
    assert got == {f"{HOST}/": ("processed", _at(9)), LISTING: ("in_progress", None),
                   f"{HOST}/ad/1": ("processed", _at(10)), f"{HOST}/ad/3": ("in_progress", None)}


def test_next_crawl_leaves_out_answered_pages(spark, small_crawl):
    got = {(r.url, r.priority) for r in crawl.plan_next_crawl(spark, small_crawl).collect()}
    assert got == {(f"{HOST}/ad/2", 30), (LISTING, 0), (f"{HOST}/", 0), (f"{HOST}/ad/3", 0)}


def test_recent_listing_is_followed_though_its_next_page_is_known(spark, small_crawl):
    from listingflow.operators import extract
    from listingflow.sources import tables
    parsed = extract.parsed_pages(tables.captures(spark, small_crawl))
    known = urls.with_fingerprint(spark.createDataFrame([(f"{HOST}/lediga-jobb?filters=it&page=2",)], "url string"),
                                  "url", "fingerprint").first().fingerprint
    event = {"seq": 1, "batch_id": 1, "fingerprint": known, "url": "u", "status": "in_progress", "event_time": _at(1)}
    full = [{f.name: event.get(f.name) for f in schemas.VISIT_LOG.fields}]
    events = spark.createDataFrame(full, schemas.VISIT_LOG)
    found = crawl.next_frontier(spark, parsed, crawl.discover(parsed, max_page=0), events,
                                tables.robots_rules(spark, small_crawl))
    assert known in {r.fingerprint for r in found.where("priority = 20").collect()}


@pytest.mark.parametrize("query, category, page", [
    ("filters=50%+jobb&page=2", "50% jobb", 2), ("filter%73=a&pa%67e=3", "-", 1),
    ("filters=&filters=+&page=+", " ", None), ("filters=%C3%A5&page=0007", "å", 7)])
def test_listing_parameters(spark, query, category, page):
    url = F.lit(f"{HOST}/lediga-jobb?{query}#filters=z")
    assert tuple(spark.range(1).select(urls.listing_category(url), urls.listing_page(url)).first()) == (category, page)
