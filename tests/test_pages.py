"""Extraction from captured pages against the brute-force page rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest

import brute
from listingflow.operators import extract
from listingflow.plans import pages

FOLDERS = ["small_dir", "mid_dir", "odd_dir"]


def _captures(data_dir, page_type):
    df = pd.read_parquet(f"{data_dir}/captures.parquet")
    ok = df["http_status"].between(200, 299) & (df["page_type"] == page_type)
    return df[ok]


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_absolute_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = []
    for cap in _captures(data_dir, "category_page").itertuples():
        rec = brute.page_record(cap.html)
        for i, href in enumerate(rec["ads"], 1):
            url = brute.resolve(cap.url, href.strip(brute.WS)) if href is not None else None
            want.append((cap.capture_id, i, href, url))
    got = pages.absolute_links(spark, data_dir).collect()
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = []
    for cap in _captures(data_dir, "main_page").itertuples():
        for i, href in enumerate(brute.page_record(cap.html)["cats"], 1):
            href = href.strip(brute.WS) if href is not None else None
            url = brute.with_sort(brute.resolve(cap.url, href)) if href is not None else None
            want.append((cap.capture_id, i, href, url))
    assert _bag(pages.category_links(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_links_and_edges(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want_links, want_edges = [], []
    for cap in _captures(data_dir, "category_page").itertuples():
        for i, href in enumerate(brute.page_record(cap.html)["ads"], 1):
            url = brute.resolve(cap.url, href.strip(brute.WS)) if href is not None else None
            want_links.append((cap.capture_id, i, url, brute.listing_category(cap.url),
                               brute.listing_page(cap.url)))
            want_edges.append((cap.capture_id, i, url, brute.fingerprint(url) if url else None,
                               cap.url, brute.fingerprint(cap.url),
                               cap.parent_url if isinstance(cap.parent_url, str) else None,
                               int(cap.depth) + 1))
    assert _bag(pages.job_links(spark, data_dir).collect()) == _bag(want_links)
    assert _bag(pages.link_edges(spark, data_dir).collect()) == _bag(want_edges)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_navigation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = []
    for cap in _captures(data_dir, "category_page").itertuples():
        rec = brute.page_record(cap.html)
        count = rec["count"].strip(brute.WS) if rec["count"] is not None else None
        count = int(count) if count is not None and count.lstrip("+-").isdigit() \
            and count.isascii() else None
        step = rec["step"]
        nxt = brute.resolve(cap.url, step.strip(brute.WS)) if step is not None else None
        date = rec["date"].strip(brute.WS) if rec["date"] is not None else None
        want.append((cap.capture_id, count, nxt, date))
    assert _bag(pages.listing_navigation(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_embedded_json_and_entity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statuses, entities, jobs = [], [], []
    for cap in _captures(data_dir, "job_page").itertuples():
        rec = brute.page_record(cap.html)
        status, ref, found, entity = brute.parse_status(rec["data"])
        statuses.append((cap.capture_id, cap.url, status))
        if status not in ("no_payload", "bad_json", "bad_shape") and not (
                status == "missing_key" and ref is None) and not (
                status == "no_entity" and ref is None and _empty_doc(rec["data"])):
            entities.append((cap.capture_id, ref, found))
        if status == "ok":
            def text(key):
                v = entity.get(key)
                if v is None:
                    return None
                return v if isinstance(v, str) else json.dumps(v)
            cat = entity.get("categoryName")
            if isinstance(cat, list):
                cat = tuple(c for c in cat if c is not None)
            elif cat is not None:
                cat = (cat,)
            jobs.append((cap.capture_id, cap.url, text("subject"), text("corpName"),
                         text("publishedDate"), text("applyDate"), text("areaName"), cat,
                         text("employmentName"), text("phone"), text("email")))
    assert _bag(pages.embedded_json(spark, data_dir).collect()) == _bag(statuses)
    assert _bag(pages.resolve_entity(spark, data_dir).collect()) == _bag(entities)
    got_jobs = [tuple(tuple(v) if isinstance(v, list) else v for v in r)
                for r in pages.project_job(spark, data_dir).collect()]
    assert _bag(got_jobs) == _bag(jobs)


def _state(root_query, **entities):
    """An embedded document, made up for the tests, with these entities."""
    state = json.dumps({"ROOT_QUERY": root_query} | entities)
    return '{"props": {"pageProps": {"initialApolloState": %s}}}' % state


ODD_DOCUMENTS = {
    None: "no_payload", "": "bad_json", "{": "bad_json", "{}": "no_entity", " null ": "no_entity",
    "[1]": "bad_shape", '"text"': "bad_shape", '{"a": 1}': "missing_key", '{"props": null}': "bad_shape",
    '{"props": {"pageProps": []}}': "bad_shape", '{"props": {"pageProps": {}}}': "missing_key",
    '{"props": {"pageProps": {"initialApolloState": {}}}}': "missing_key",
    _state(None): "bad_shape", _state("x"): "bad_shape", _state({}): "no_entity",
    _state({"__ref": "A"}, A={"subject": "x"}): "no_entity", _state({"q": {"__ref": "A"}}): "missing_key",
    _state({"q": {"__ref": "A"}}, A=None): "no_entity", _state({"q": {"__ref": "A"}}, A={}): "no_entity",
    _state({"q": {"__ref": "A"}}, A=""): "no_entity", _state({"q": {"__ref": "A"}}, A="{}"): "bad_shape",
    _state({"q": {"__ref": "A"}}, A='{"subject": "x"}'): "bad_shape", _state({"q": {"__ref": "A"}}, A=[]): "no_entity",
    _state({"q": {"__ref": "A"}}, A=[{}]): "bad_shape", _state({"q": {"__ref": "A"}}, A=0): "no_entity",
    _state({"q": {"__ref": "A"}}, A=7): "bad_shape",
    _state({"q": {"__ref": "A"}}, A={"subject": None, "phone": 46.50, "email": {"a": [1]}, "categoryName": "[1]"}): "ok",
    _state({"q": {"__ref": "A"}}, A={"subject": "", "corpName": " x ", "categoryName": ["b", None, 2]}): "ok",
}


def test_odd_embedded_documents(spark):
    rows = [(i, "u", "job_page", (text is not None, text)) for i, text in enumerate(ODD_DOCUMENTS)]
    checked = extract.embedded_json(spark.createDataFrame(
        rows, "capture_id long, url string, page_type string, page struct<has_data: boolean, data_text: string>"))
    status = {r.capture_id: r.parse_status for r in checked.collect()}
    assert [status[i] for i in range(len(rows))] == list(ODD_DOCUMENTS.values())
    jobs = extract.project_job(checked).select("title", "company", "phone", "email", "category").orderBy("capture_id")
    assert [tuple(r) for r in jobs.collect()] == [
        (None, None, "46.5", '{"a":[1]}', ["[1]"]), ("", " x ", None, None, ["b", "2"])]


def _empty_doc(payload):
    try:
        return not json.loads(payload)
    except (TypeError, ValueError):
        return False


@pytest.mark.parametrize("folder", FOLDERS)
def test_description_nodes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = []
    for cap in _captures(data_dir, "job_page").itertuples():
        nodes = brute.page_record(cap.html)["nodes"]
        want.append((cap.capture_id, tuple(nodes) if nodes is not None else None))
    got = [(r[0], tuple(r[1]) if r[1] is not None else None)
           for r in pages.description_nodes(spark, data_dir).collect()]
    assert _bag(got) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_log_fingerprints_follow_the_rule(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{data_dir}/visit_log.parquet")
    assert all(brute.fingerprint(u) == f for u, f in zip(log["url"], log["fingerprint"]))
    got = {r["url"]: r["fingerprint"] for r in pages.fingerprint_urls(spark, data_dir).collect()}
    for url, fp in zip(log["url"], log["fingerprint"]):
        assert got[url] == fp


RESOLVE_CASES = [
    # RFC 3986 section 5.4 examples against its base URI.
    ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"),
    ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"),
    (";x", "http://a/b/c/;x"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"),
    ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"),
    ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../g", "http://a/g"),
    ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"),
    ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"), ("g..", "http://a/b/c/g.."),
    ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"),
    ("g/../h", "http://a/b/c/h"), ("g;x=1/./y", "http://a/b/c/g;x=1/y"),
    ("g?y/./x", "http://a/b/c/g?y/./x"), ("http:g", "http:g"),
]


def test_resolution_follows_rfc_examples(spark):
    from pyspark.sql import functions as F
    from listingflow.functions import urls
    df = spark.createDataFrame([(r,) for r, _ in RESOLVE_CASES], "ref string")
    got = [r[0] for r in df.select(urls.resolve(F.lit("http://a/b/c/d;p?q"), F.col("ref"))).collect()]
    assert got == [want for _, want in RESOLVE_CASES]
    assert [brute.resolve("http://a/b/c/d;p?q", r) for r, _ in RESOLVE_CASES] == got


def test_large_batches_of_pages_are_parsed_in_pieces():
    import pyarrow as pa

    from listingflow.functions import html
    pages = [f"<div class='card ad'><a href='/{i}'>x</a></div>" if i % 7 else None for i in range(1000)]
    pieces = list(html.parse_batches(iter([pa.array(pages), pa.array([], pa.string())])))
    assert max(map(len, pieces)) <= html.PAGES_AT_ONCE
    found = [page["ad_hrefs"] for piece in pieces for page in piece.to_pylist()]
    assert found == [[f"/{i}"] if i % 7 else [] for i in range(1000)]
