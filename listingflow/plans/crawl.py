"""Jobs that keep the crawl's books: link filters, the seen test, robots rules,
page outcomes, the ledger update, the next frontier and a whole crawl cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import urls
from listingflow.operators import clean, crawl, extract, ledger, report, store
from listingflow.session import work_dir
from listingflow.sources import tables

AS_OF = clean.DEFAULT_AS_OF
MAX_PAGE = 1
REFRESH_DAYS = 14
MAX_DEPTH = 502


def _parsed(spark: SparkSession, data_dir: str, *page_types: str) -> DataFrame:
    return extract.parsed_pages(tables.captures(spark, data_dir), page_types)


def _links(spark: SparkSession, data_dir: str, max_page: int | None = None) -> DataFrame:
    parsed = _parsed(spark, data_dir, "main_page", "category_page")
    return extract.with_link_columns(extract.page_links(parsed, max_page=max_page))


def cap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages with a next link and whether the page cap keeps it."""
    return crawl.cap_pages(_parsed(spark, data_dir, "category_page"), MAX_PAGE)


def flag_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing's next page may bypass the seen test."""
    return crawl.flag_refresh(_parsed(spark, data_dir, "category_page"), AS_OF, REFRESH_DAYS)


def drop_back_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with ``kept`` false when it leads back to the page's parent."""
    links = crawl.drop_back_links(_links(spark, data_dir))
    return links.select("capture_id", "kind", "position", "url", "kept")


def allowed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links the robots rules allow."""
    links = crawl.allowed_links(_links(spark, data_dir), tables.robots_rules(spark, data_dir))
    return links.select("capture_id", "kind", "position", "url")


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and ad links that pass the seen test."""
    links = _links(spark, data_dir).where(F.col("kind").isin("category", "ad"))
    out = crawl.unseen_links(links, tables.visit_log(spark, data_dir))
    return out.select("capture_id", "kind", "position", "url", "fingerprint", "bypass_seen")


def ranked_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per linked fingerprint, ads first, then next pages, then categories."""
    return crawl.ranked_frontier(_links(spark, data_dir)).select(
        "fingerprint", "url", "page_type", "depth", "priority")


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table of all main and listing pages, written one folder per batch."""
    links = discover(_parsed(spark, data_dir, "main_page", "category_page"))
    path = work_dir(spark, "discover_links") + "/links"
    links.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return spark.read.parquet(path).select(*LINK_TABLE_COLUMNS)


LINK_TABLE_COLUMNS = ["capture_id", "url", "fingerprint", "page_type", "parent_url",
                      "parent_fingerprint", "grandparent_url", "depth", "category",
                      "page_number", "link_number", "priority", "bypass_seen"]


def discover(parsed: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Followable links: capped next pages, back links dropped, with all link columns."""
    links = crawl.drop_back_links(extract.with_link_columns(
        extract.page_links(parsed, max_page=max_page))).where("kept")
    return links.select(
        "capture_id", "batch_id", "url", "fingerprint", "page_type",
        F.col("page_url").alias("parent_url"), "parent_fingerprint",
        F.col("page_parent_url").alias("grandparent_url"), "depth",
        urls.listing_category("page_url").alias("category"),
        urls.listing_page("page_url").alias("page_number"),
        F.when(F.col("kind") == "ad", F.col("position")).alias("link_number"),
        "priority", "bypass_seen")


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each received page produced: waiting links, a record, or nothing."""
    parsed = _saved_pages(spark, tables.captures(spark, data_dir))
    return crawl.page_outcomes(parsed, discover(parsed))


def outstanding_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent page: links emitted, settled and still outstanding."""
    links = discover(_parsed(spark, data_dir, "main_page", "category_page"))
    links = links.withColumnRenamed("parent_url", "page_url")
    return crawl.outstanding_children(links, tables.captures(spark, data_dir),
                                      tables.visit_log(spark, data_dir))


def update_visit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after the new captures: every received page opened, settled ones closed."""
    captures = tables.captures(spark, data_dir)
    events = tables.visit_log(spark, data_dir)
    parsed = _saved_pages(spark, captures)
    new = new_visit_events(captures, parsed, written(discover(parsed), "links"), events)
    return ledger.fold_visit_ledger(events.unionByName(new))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, for results that several steps use."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _saved_pages(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """The page fields of successful captures, written once so that each page is parsed once."""
    return written(extract.parsed_pages(captures), "page_fields")


def new_visit_events(captures: DataFrame, parsed: DataFrame, links: DataFrame, events: DataFrame) -> DataFrame:
    """The events that new captures add to the visit log ``events``.

    Every received page (any HTTP status; transport failures never enter
    the ledger) is opened. A page is closed when it yielded a record and no
    links, or when all its links are settled, at the time the last of them
    was; an empty page stays open.
    Event numbers continue after the log's largest ``seq`` in capture order.
    """
    received = captures.where(F.col("http_status").isNotNull())
    base = events.agg(F.max("seq").alias("m")).first()["m"] or 0
    outcomes = crawl.page_outcomes(parsed, links)
    children = crawl.outstanding_children(links.withColumnRenamed("parent_url", "page_url"), captures, events)
    received = urls.with_fingerprint(received, "url", "fingerprint")
    opened = ledger.ledger_open(received, base)
    pages = (received.select("capture_id", "batch_id", "url", "fetched_at", "fingerprint")
             .join(outcomes.select("capture_id", "outcome"), "capture_id", "left")
             .join(children.select(F.col("parent_fingerprint").alias("fingerprint"), "closed", "last_answer"),
                   "fingerprint", "left"))
    closes = pages.where((F.col("outcome") == "processed")
                         | ((F.col("outcome") == "waiting") & F.coalesce("closed", F.lit(False))))
    closes = closes.withColumn("fetched_at", F.when(F.col("outcome") == "waiting", F.greatest(
        "fetched_at", "last_answer")).otherwise(F.col("fetched_at")))
    return opened.unionByName(ledger.ledger_close(closes, base))


def plan_next_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next run's frontier, ranked, after the seen test and robots rules.

    Pages that the captures answered count as seen, like those of earlier runs.
    """
    captures, events = tables.captures(spark, data_dir), tables.visit_log(spark, data_dir)
    parsed = _saved_pages(spark, captures)
    links = written(discover(parsed), "links")
    # Links and new events are written once: the seen test and the ledger both read them.
    new = written(new_visit_events(captures, parsed, links, events), "visit_events")
    return next_frontier(spark, parsed, links, events.unionByName(new), tables.robots_rules(spark, data_dir))


def next_frontier(spark: SparkSession, parsed: DataFrame, links: DataFrame, events: DataFrame,
                  rules: DataFrame) -> DataFrame:
    """Unseen or bypassing links, plus the seed and unfinished pages, allowed and ranked.

    Seeds and retries have priority 0 and bypass the seen test, and so does the
    next page of a listing with recent ads. Links below the depth limit are left out.
    """
    recent = (crawl.flag_refresh(parsed, AS_OF, REFRESH_DAYS).where("bypass_seen")
              .select("capture_id", F.lit(True).alias("_recent")))
    is_next = F.col("priority") == extract.PRIORITY["next"]
    links = (links.where(F.col("depth") <= MAX_DEPTH)
             .join(recent, "capture_id", "left")
             .withColumn("bypass_seen", F.col("bypass_seen") | (is_next & F.col("_recent").isNotNull())))
    links = crawl.unseen_links(links, events)
    links = links.select("capture_id", F.col("link_number").alias("position"), "url",
                         "fingerprint", "page_type", "depth", "priority", "bypass_seen")
    unfinished = ledger.unfinished_pages(ledger.fold_visit_ledger(events))
    restart = (ledger.seed_frontier(spark, unfinished)
               .select(F.lit(0).cast("long").alias("capture_id"), F.lit(0).alias("position"),
                       "url", urls.fingerprint("url").alias("fingerprint"), "page_type",
                       F.lit(0).alias("depth"), F.lit(0).alias("priority"), "bypass_seen"))
    candidates = links.unionByName(restart).withColumn("position", F.coalesce("position", F.lit(0)))
    allowed = crawl.allowed_links(candidates, rules)
    return crawl.ranked_frontier(allowed)


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages reachable from the seed through captured links, with the smallest depth."""
    links = _links(spark, data_dir).where(F.col("url").isNotNull())
    edges = links.select(F.col("parent_fingerprint").alias("src"), F.col("fingerprint").alias("dst"))
    reached = crawl.reachable_pages(edges, _seed_fingerprint(spark), MAX_DEPTH)
    captures = tables.captures(spark, data_dir)
    names = (urls.with_fingerprint(captures.select("url").unionByName(links.select("url")),
                                   "url", "fingerprint")
             .groupBy("fingerprint").agg(F.min("url").alias("url")))
    return reached.join(names, "fingerprint", "left").select("fingerprint", "url", "depth")


def _seed_fingerprint(spark: SparkSession) -> str:
    row = spark.range(1).select(urls.fingerprint(F.lit(ledger.SEED_URL)).alias("f")).first()
    return row["f"]


def crawl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole crawl cycle over the new captures; returns what each step wrote.

    Stores new jobs from captured ad pages and from the job-record feed,
    writes the link table, the updated ledger and the next frontier, and
    rewrites the report over the grown store.
    """
    from listingflow.plans.store import extract_and_load_ads
    out = work_dir(spark, "crawl_run")
    captures = tables.captures(spark, data_dir)
    stored, events = tables.scan_store(spark, tables.table_path(data_dir, "stored_jobs"),
                                       tables.table_path(data_dir, "visit_log"))
    rules = tables.robots_rules(spark, data_dir)

    parsed = _saved_pages(spark, captures)
    ads_added, _ = extract_and_load_ads(spark, captures, stored, f"{out}/ads", parsed)
    grown = stored.select(*store.STORE_COLUMNS).unionByName(ads_added.select(*store.STORE_COLUMNS))
    records_added, _ = store.load_job_records(tables.job_records(spark, data_dir), grown,
                                              f"{out}/records", AS_OF)

    links = discover(parsed)
    links.write.mode("overwrite").partitionBy("batch_id").parquet(f"{out}/links")
    links = spark.read.schema(links.schema).parquet(f"{out}/links")
    new_visit_events(captures, parsed, links, events).write.mode("overwrite").parquet(f"{out}/visit_log")
    events = events.unionByName(spark.read.schema(events.schema).parquet(f"{out}/visit_log"))
    ledger.fold_visit_ledger(events).write.mode("overwrite").parquet(f"{out}/ledger")
    next_frontier(spark, parsed, links, events, rules).write.mode("overwrite").parquet(f"{out}/frontier")

    final_store = grown.select(*store.STORE_COLUMNS).unionByName(records_added.select(*store.STORE_COLUMNS))
    report.export_report(report.job_report(final_store), f"{out}/report")

    steps = ["ads/jobs", "records/jobs", "links", "visit_log", "ledger", "frontier", "report"]
    summary = None
    for step in steps:
        counted = (spark.read.parquet(f"{out}/{step}").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(step).alias("step"), "rows", F.lit(f"{out}/{step}").alias("path")))
        summary = counted if summary is None else summary.unionByName(counted)
    return summary
