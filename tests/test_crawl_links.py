"""Link-table jobs against brute-force versions built from the page rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import pandas as pd
import pytest

import brute
from listingflow.plans import crawl, insights

FOLDERS = ["small_dir", "mid_dir", "odd_dir"]
SEED = "https://jobb.annonsplats.test/"
AS_OF = dt.datetime(2026, 12, 28, 12, 0)


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _ok(data_dir):
    df = pd.read_parquet(f"{data_dir}/captures.parquet")
    return df[df["http_status"].between(200, 299)]


def links_of(data_dir):
    """(capture row, kind, position, url) for every link, no cap or filter."""
    out = []
    for cap in _ok(data_dir).itertuples():
        if cap.page_type not in ("main_page", "category_page"):
            continue
        rec = brute.page_record(cap.html)
        if cap.page_type == "main_page":
            for i, href in enumerate(rec["cats"], 1):
                url = brute.with_sort(brute.resolve(cap.url, href.strip(brute.WS))) if href is not None else None
                out.append((cap, "category", i, url))
        else:
            for i, href in enumerate(rec["ads"], 1):
                url = brute.resolve(cap.url, href.strip(brute.WS)) if href is not None else None
                out.append((cap, "ad", i, url))
            if rec["has_step"]:
                step = rec["step"]
                url = brute.resolve(cap.url, step.strip(brute.WS)) if step is not None else None
                out.append((cap, "next", 1, url))
    return out


def _parent(cap):
    return cap.parent_url if isinstance(cap.parent_url, str) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_back_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = [(c.capture_id, k, p, u, not (_parent(c) is not None and u == _parent(c)))
            for c, k, p, u in links_of(data_dir)]
    assert _bag(crawl.drop_back_links(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_allowed_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rules = pd.read_parquet(f"{data_dir}/robots_rules.parquet")
    want = []
    for c, k, p, u in links_of(data_dir):
        if u is None:
            host, target = "", ""
        else:
            m = brute.URI.match(u)
            host = (m.group(4) or "").lower() if m.group(3) else ""
            target = m.group(5) + ("?" + m.group(7) if m.group(6) else "")
        best = None
        for r in rules.itertuples():
            if r.host == host and target.startswith(r.prefix):
                key = (len(r.prefix), bool(r.allow))
                best = key if best is None or key > best else best
        if best is None or best[1]:
            want.append((c.capture_id, k, p, u))
    assert _bag(crawl.allowed_links(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unseen_links(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{data_dir}/visit_log.parquet")
    seen = set(log[log["status"] == "in_progress"]["fingerprint"])
    want = []
    for c, k, p, u in links_of(data_dir):
        if k == "next":
            continue
        fp = brute.fingerprint(u) if u is not None else None
        bypass = k == "category"
        if bypass or fp not in seen:
            want.append((c.capture_id, k, p, u, fp, bypass))
    assert _bag(crawl.unseen_links(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranked_frontier(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prio = {"ad": 30, "next": 20, "category": 0}
    best = {}
    for c, k, p, u in links_of(data_dir):
        if u is None:
            continue
        fp = brute.fingerprint(u)
        key = (prio[k], -c.capture_id, -p)
        row = (fp, u, "job_page" if k == "ad" else "category_page", int(c.depth) + 1, prio[k])
        if fp not in best or key > best[fp][0]:
            best[fp] = (key, row)
    want = sorted((r for _, r in best.values()), key=lambda r: (-r[4], r[1], r[0]))
    got = [tuple(r) for r in crawl.ranked_frontier(spark, data_dir).collect()]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cap_pages_and_refresh(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want_cap, want_refresh = [], []
    for cap in _ok(data_dir).itertuples():
        if cap.page_type != "category_page":
            continue
        rec = brute.page_record(cap.html)
        page = brute.listing_page(cap.url)
        if rec["has_step"]:
            step = rec["step"]
            nxt = brute.resolve(cap.url, step.strip(brute.WS)) if step is not None else None
            want_cap.append((cap.capture_id, page, nxt, page is not None and page < 1))
        text = rec["date"].strip(brute.WS) if rec["date"] is not None else None
        want_refresh.append((cap.capture_id, text))
    assert _bag(crawl.cap_pages(spark, data_dir).collect()) == _bag(want_cap)
    got = crawl.flag_refresh(spark, data_dir).collect()
    assert _bag((r[0], r[1]) for r in got) == _bag(want_refresh)
    cutoff = AS_OF - dt.timedelta(days=14)
    for row in got:
        expected = row["last_date"] is not None and dt.datetime.combine(row["last_date"], dt.time()) >= cutoff
        assert row["bypass_seen"] == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_reachable_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = defaultdict(set)
    names = defaultdict(set)
    for cap in pd.read_parquet(f"{data_dir}/captures.parquet").itertuples():
        names[brute.fingerprint(cap.url)].add(cap.url)
    for c, k, p, u in links_of(data_dir):
        if u is None:
            continue
        edges[brute.fingerprint(c.url)].add(brute.fingerprint(u))
        names[brute.fingerprint(u)].add(u)
    start = brute.fingerprint(SEED)
    depth = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in edges[node]:
            if nxt not in depth and depth[node] + 1 <= 502:
                depth[nxt] = depth[node] + 1
                queue.append(nxt)
    want = [(fp, min(names[fp]) if names[fp] else None, d) for fp, d in depth.items()]
    assert _bag(crawl.reachable_pages(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_coverage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    caps = pd.read_parquet(f"{data_dir}/captures.parquet")
    caps = caps[caps["page_type"] == "category_page"]
    acc = defaultdict(lambda: {"captures": 0, "pages": set(), "counts": [], "ads": set()})
    for cap in caps.itertuples():
        cat = brute.listing_category(cap.url)
        a = acc[cat]
        a["captures"] += 1
        if cap.http_status is None or pd.isna(cap.http_status) or not 200 <= cap.http_status <= 299:
            continue
        page = brute.listing_page(cap.url)
        if page is not None:
            a["pages"].add(page)
        rec = brute.page_record(cap.html)
        count = rec["count"].strip(brute.WS) if rec["count"] is not None else None
        if count is not None and count.lstrip("+-").isdigit() and count.isascii():
            a["counts"].append(int(count))
        for href in rec["ads"]:
            if href is not None:
                a["ads"].add(brute.fingerprint(brute.resolve(cap.url, href.strip(brute.WS))))
    want = [(cat, a["captures"], len(a["pages"]), max(a["pages"]) if a["pages"] else None,
             max(a["counts"]) if a["counts"] else None, len(a["ads"])) for cat, a in acc.items()]
    assert _bag(insights.category_coverage(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_job_context(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first, counts = {}, defaultdict(int)
    for c, k, p, u in links_of(data_dir):
        if k != "ad" or u is None:
            continue
        fp = brute.fingerprint(u)
        counts[fp] += 1
        key = (c.capture_id, p)
        if fp not in first or key < first[fp][0]:
            first[fp] = (key, (fp, u, c.capture_id, p, brute.listing_category(c.url),
                               brute.listing_page(c.url), c.fetched_at.to_pydatetime()))
    want = [row + (counts[fp],) for fp, (_, row) in first.items()]
    assert _bag(insights.listing_job_context(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_blocked_batches(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    caps = pd.read_parquet(f"{data_dir}/captures.parquet")
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for cap in caps.itertuples():
        a = acc[cap.batch_id]
        a[0] += 1
        status = None if pd.isna(cap.http_status) else int(cap.http_status)
        ok = status is not None and 200 <= status <= 299
        a[1] += not ok
        a[2] += status in (403, 429)
        if ok:
            rec = brute.page_record(cap.html)
            a[3] += not (rec["cats"] or rec["ads"] or rec["data"] is not None
                         or _has_data_element(cap.html))
    want = [(b, p, f, bl, e, (bl + e) / p, (bl + e) / p >= 0.05) for b, (p, f, bl, e) in acc.items()]
    assert _bag(insights.blocked_batches(spark, data_dir).collect()) == _bag(want)


def _has_data_element(html):
    if html is None:
        return False
    root = brute.tree(html)
    return any(n.attrs.get("id") == "__NEXT_DATA__" for n in root.walk())


@pytest.mark.parametrize("folder", FOLDERS)
def test_ad_lifetime(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    acc = {}
    for c, k, p, u in links_of(data_dir):
        if k != "ad" or u is None:
            continue
        fp = brute.fingerprint(u)
        t = c.fetched_at.to_pydatetime()
        a = acc.setdefault(fp, {"first": ((c.capture_id, p), u), "times": [], "n": 0, "cats": set()})
        if (c.capture_id, p) < a["first"][0]:
            a["first"] = ((c.capture_id, p), u)
        a["times"].append(t)
        a["n"] += 1
        a["cats"].add(brute.listing_category(c.url))
    want = [(fp, a["first"][1], min(a["times"]), max(a["times"]),
             (max(a["times"]).date() - min(a["times"]).date()).days, a["n"], len(a["cats"]))
            for fp, a in acc.items()]
    assert _bag(insights.ad_lifetime(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_reposted_ads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs = pd.read_parquet(f"{data_dir}/job_records.parquet").drop_duplicates("record_id")
    groups = defaultdict(list)
    for r in recs.sort_values("record_id").itertuples():
        if not (isinstance(r.url, str) and r.url and isinstance(r.title, str) and r.title):
            continue
        title = r.title.strip(brute.WS).lower()
        company = r.company.strip(brute.WS).lower() if isinstance(r.company, str) else None
        if not title or not company:
            continue
        date = r.published_date.strip(brute.WS) if isinstance(r.published_date, str) else None
        groups[(title, company, date)].append((r.record_id, r.url.strip(brute.WS)))
    want = []
    for (title, company, date), rows in groups.items():
        urls = {u for _, u in rows}
        if len(urls) >= 2:
            want.append((title, company, date, len(urls), len(rows), rows[0][1], rows[0][0]))
    assert _bag(insights.reposted_ads(spark, data_dir).collect()) == _bag(want)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_expired_ads(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs = pd.read_parquet(f"{data_dir}/job_records.parquet")
    seen = {r.url.strip(brute.WS) for r in recs.itertuples()
            if isinstance(r.url, str) and r.url and isinstance(r.title, str) and r.title}
    day = AS_OF.date()
    want = []
    for s in pd.read_parquet(f"{data_dir}/stored_jobs.parquet").itertuples():
        if s.apply_date is None or pd.isna(s.apply_date) or s.apply_date >= day or s.url in seen:
            continue
        want.append((s.id, s.url, s.title, s.company, s.apply_date, (day - s.apply_date).days, s.batch_id))
    got = insights.expired_ads(spark, data_dir).collect()
    assert _bag(got) == _bag(want)


def test_expired_ads_hand_made(spark, tmp_path):
    from listingflow import schemas
    # Made-up store and records: a job brought back with a padded URL, one
    # brought back only by an invalid record (blank title), one without an
    # apply date and one whose apply date is the as-of day.
    day = AS_OF.date()
    stored = [(1, "https://h.test/a", dt.date(2026, 11, 1)), (2, "https://h.test/b", dt.date(2026, 11, 2)),
              (3, "https://h.test/c", None), (4, "https://h.test/d", day)]
    records = [(10, " https://h.test/a\t", "A"), (11, "https://h.test/b", ""), (12, None, "Z")]
    spark.createDataFrame(
        [{f.name: None for f in schemas.STORED_JOBS.fields}
         | {"id": i, "batch_id": 1, "url": u, "title": "", "apply_date": d} for i, u, d in stored],
        schemas.STORED_JOBS).write.parquet(str(tmp_path / "stored_jobs.parquet"))
    spark.createDataFrame(
        [{f.name: None for f in schemas.JOB_RECORDS.fields}
         | {"record_id": i, "batch_id": 31, "url": u, "title": t} for i, u, t in records],
        schemas.JOB_RECORDS).write.parquet(str(tmp_path / "job_records.parquet"))
    got = insights.expired_ads(spark, str(tmp_path)).collect()
    assert [(r.id, r.days_expired) for r in got] == [(2, (day - dt.date(2026, 11, 2)).days)]


def test_a_crawl_cycle_parses_each_page_once(spark, small_dir, monkeypatch):
    from listingflow.operators import extract
    from listingflow.plans import crawl
    parse, calls = extract.parsed_pages, []
    monkeypatch.setattr(extract, "parsed_pages", lambda *args: calls.append(args) or parse(*args))
    rows = {row.step: row.rows for row in crawl.crawl_run(spark, small_dir).collect()}
    assert len(calls) == 1 and min(rows.values()) > 0
