"""Jobs over captured pages: scanning, routing, links and the embedded record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import urls
from listingflow.functions.text import WHITESPACE_SQL, strip_ws
from listingflow.operators import crawl, extract
from listingflow.session import work_dir
from listingflow.sources import tables

WITH_DESCRIPTION = True


def _parsed(spark: SparkSession, data_dir: str, *page_types: str) -> DataFrame:
    return extract.parsed_pages(tables.captures(spark, data_dir), page_types)


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split captures into successful pages and failed fetches, written apart.

    Returns both outputs read back, with the ``ok`` flag of the side each row
    went to.
    """
    out = work_dir(spark, "scan_captures")
    ok, failed = tables.split_captures(tables.captures(spark, data_dir))
    ok.write.mode("overwrite").partitionBy("batch_id").parquet(f"{out}/ok")
    failed.write.mode("overwrite").partitionBy("batch_id").parquet(f"{out}/failed")
    cols = ["capture_id", "batch_id", "url", "page_type"]
    return (spark.read.parquet(f"{out}/ok").select(*cols, F.lit(True).alias("ok"))
            .unionByName(spark.read.parquet(f"{out}/failed").select(*cols, F.lit(False).alias("ok"))))


def route_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful captures with the parser route of their page type."""
    return extract.route_pages(tables.captures(spark, data_dir)).select("capture_id", "route")


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links of main pages with the newest-first sort parameter."""
    links = extract.page_links(_parsed(spark, data_dir, "main_page"), kinds=("category",))
    return links.select(
        "capture_id", F.col("position").alias("link_number"),
        strip_ws(F.col("href")).alias("href"), "url")


def job_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad links of listing pages with category, page number and position."""
    links = extract.page_links(_parsed(spark, data_dir, "category_page"), kinds=("ad",))
    return links.select(
        "capture_id", F.col("position").alias("link_number"), "url",
        urls.listing_category("page_url").alias("category"),
        F.col("page_number").cast("int").alias("page_number"))


def absolute_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad links of listing pages resolved against the page URL."""
    links = extract.page_links(_parsed(spark, data_dir, "category_page"), kinds=("ad",))
    return links.select(
        "capture_id", F.col("position").alias("link_number"), "href", "url")


def listing_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced page count, next link and last date text of listing pages."""
    return extract.listing_navigation(_parsed(spark, data_dir, "category_page"))


def embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad page with the reason it yields no job, or ``ok``."""
    return extract.embedded_json(_parsed(spark, data_dir, "job_page")).select(
        "capture_id", "url", "parse_status")


def resolve_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity key an ad page's embedded data refers to, and whether it exists."""
    checked = extract.embedded_json(_parsed(spark, data_dir, "job_page"))
    return checked.where("path_ok").select("capture_id", "entity_key", "found")


def project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw job record per parsable ad page, values as stored."""
    checked = extract.embedded_json(_parsed(spark, data_dir, "job_page"))
    return extract.project_job(checked).select(
        "capture_id", "url", "title", "company", "published_date", "apply_date",
        "location", "category", "job_type", "phone", "email")


def description_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description text nodes of every ad page, in document order."""
    parsed = _parsed(spark, data_dir, "job_page")
    return parsed.select("capture_id",
                         extract.description_nodes(parsed, WITH_DESCRIPTION).alias("nodes"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad links stamped with the URL and fingerprint of their page and its parent."""
    links = extract.with_link_columns(
        extract.page_links(_parsed(spark, data_dir, "category_page"), kinds=("ad",)))
    return links.select(
        "capture_id", F.col("position").alias("link_number"), "url", "fingerprint",
        F.col("page_url").alias("parent_url"), "parent_fingerprint",
        F.col("page_parent_url").alias("grandparent_url"), "depth")


def listing_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category filter and page number of every listing capture."""
    return (tables.captures(spark, data_dir).where(F.col("page_type") == "category_page")
            .select("capture_id", urls.listing_category("url").alias("category"),
                    urls.listing_page("url").alias("page_number")))


def fingerprint_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URL of captures and the visit log with its canonical key."""
    caps = tables.captures(spark, data_dir)
    log = tables.visit_log(spark, data_dir)
    all_urls = (caps.select("url").union(caps.select(F.col("parent_url").alias("url")))
                .union(log.select("url")).union(log.select(F.col("parent_url").alias("url")))
                .where(F.col("url").isNotNull()).distinct())
    out = urls.with_fingerprint(all_urls, "url", "fingerprint", canonical_out="canonical")
    return out.select("url", "canonical", "fingerprint")


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed capture with exactly one failure label."""
    _, failed = tables.split_captures(tables.captures(spark, data_dir))
    return crawl.classify_failures(failed)


def canonical_sql(col: str) -> str:
    """The canonical URL rule as a DuckDB expression over column ``col``."""
    nf = f"split_part({col}, '#', 1)"
    head = f"(CASE WHEN strpos({nf}, '?') > 0 THEN substr({nf}, 1, strpos({nf}, '?') - 1) ELSE {nf} END)"
    query = f"(CASE WHEN strpos({nf}, '?') > 0 THEN substr({nf}, strpos({nf}, '?') + 1) ELSE '' END)"
    pieces = f"list_sort(list_filter(string_split({query}, '&'), lambda p: p <> ''))"
    query_part = f"(CASE WHEN len({pieces}) > 0 THEN '?' || array_to_string({pieces}, '&') ELSE '' END)"
    scheme = f"regexp_extract({head}, '^([^:/?#]+)://', 1)"
    after = f"substr({head}, length({scheme}) + 4)"
    host = f"(CASE WHEN strpos({after}, '/') > 0 THEN substr({after}, 1, strpos({after}, '/') - 1) ELSE {after} END)"
    path = f"(CASE WHEN strpos({after}, '/') > 0 THEN substr({after}, strpos({after}, '/')) ELSE '' END)"
    with_auth = (f"lower({scheme}) || '://' || lower({host}) || "
                 f"(CASE WHEN {path} = '' THEN '/' ELSE {path} END) || {query_part}")
    return (f"(CASE WHEN regexp_matches({nf}, '^[^:/?#]+://') THEN {with_auth} "
            f"ELSE {head} || {query_part} END)")


SCAN_CAPTURES_SQL = """
SELECT capture_id, batch_id, url, page_type,
       coalesce(http_status BETWEEN 200 AND 299, false) AS ok
FROM captures
"""

ROUTE_PAGES_SQL = """
SELECT capture_id,
       CASE page_type WHEN 'main_page' THEN 'main' WHEN 'category_page' THEN 'listing' ELSE 'ad' END AS route
FROM captures
WHERE http_status BETWEEN 200 AND 299 AND page_type IN ('main_page', 'category_page', 'job_page')
"""

CLASSIFY_FAILURES_SQL = """
SELECT capture_id, url, page_type,
       CASE WHEN http_status = 404 THEN 'not_found'
            WHEN http_status IN (403, 429) THEN 'blocked'
            WHEN http_status IS NOT NULL THEN 'http_error'
            WHEN error_kind = 'timeout' THEN 'timeout'
            ELSE 'unknown' END AS label
FROM captures
WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
"""

FINGERPRINT_URLS_SQL = f"""
WITH u AS (
  SELECT DISTINCT url FROM (
    SELECT url FROM captures UNION ALL SELECT parent_url FROM captures
    UNION ALL SELECT url FROM visit_log UNION ALL SELECT parent_url FROM visit_log
  ) WHERE url IS NOT NULL
)
SELECT url, {canonical_sql('url')} AS canonical, sha1({canonical_sql('url')}) AS fingerprint FROM u
"""


def _param_sql(name: str) -> str:
    query = "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)"
    named = f"list_filter(string_split({query}, '&'), lambda p: p LIKE '{name}=_%')"
    return f"url_decode(replace(substr({named}[1], {len(name) + 2}), '+', ' '))"


LISTING_PARAMS_SQL = f"""
SELECT capture_id,
       coalesce({_param_sql('filters')}, '-') AS category,
       CASE WHEN {_param_sql('page')} IS NULL THEN 1
            WHEN regexp_matches(trim({_param_sql('page')}, {WHITESPACE_SQL}), '^[+-]?[0-9]+$')
              THEN TRY_CAST(trim({_param_sql('page')}, {WHITESPACE_SQL}) AS INTEGER)
            END AS page_number
FROM captures WHERE page_type = 'category_page'
"""
