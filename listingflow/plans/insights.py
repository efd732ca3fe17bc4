"""Reports about the crawl and the job data: coverage, spelling variants,
contacts, posting trends, category mix per employer, jobs per location, field
coverage of the store, blocking, edited, reposted and expired ads, ad lifetimes
and crawl depth.

Every report is grouped aggregates over the tables or over the link table;
groups keep counts and small distinct sets, never whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.functions import contacts, html, urls
from listingflow.functions.text import WHITESPACE_SQL, strip_ws
from listingflow.operators import clean, extract, load
from listingflow.operators.ranking import with_global_rank
from listingflow.operators.stages import plan_barrier
from listingflow.plans.pages import canonical_sql
from listingflow.sources import tables

BLOCKED_THRESHOLD = 0.05


def _ad_links(parsed: DataFrame) -> DataFrame:
    links = extract.page_links(parsed, kinds=("ad",))
    return plan_barrier(urls.with_fingerprint(links, "url", "fingerprint"))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: listing captures, distinct pages fetched, highest page,
    announced page count and distinct ads linked."""
    captures = tables.captures(spark, data_dir).where(F.col("page_type") == "category_page")
    fetched = (captures.groupBy(urls.listing_category("url").alias("category"))
               .agg(F.count(F.lit(1)).alias("captures")))
    parsed = extract.parsed_pages(captures, ("category_page",))
    count_text = strip_ws(F.col("page.page_count_text"))
    pages = parsed.select(
        urls.listing_category("url").alias("category"),
        urls.listing_page("url").alias("page_number"),
        F.when(count_text.rlike(r"^[+-]?\d+$"), count_text.try_cast("int")).alias("page_count"),
        F.col("url"), F.col("page.ad_hrefs").alias("hrefs"))
    ads = urls.with_resolved(pages.withColumn("href", F.explode_outer("hrefs")),
                             "url", "href", "_ad_url")
    ads = urls.with_fingerprint(ads, "_ad_url", "_fp").withColumn(
        "fingerprint", F.when(F.col("href").isNotNull(), F.col("_fp")))
    ok = (ads.groupBy("category")
          .agg(F.count_distinct("page_number").alias("pages_ok"),
               F.max("page_number").alias("max_page"),
               F.max("page_count").alias("announced"),
               F.count_distinct("fingerprint").alias("ad_links")))
    return (fetched.join(ok, "category", "left")
            .select("category", "captures",
                    F.coalesce("pages_ok", F.lit(0)).cast("long").alias("pages_ok"),
                    F.col("max_page").cast("int"), F.col("announced").cast("int"),
                    F.coalesce("ad_links", F.lit(0)).cast("long").alias("ad_links")))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers written in several ways that differ only in case or edge white space."""
    records = clean.distinct_records(
        tables.job_records(spark, data_dir).select("record_id", "company")).select("company")
    stored = tables.stored_jobs(spark, data_dir).select("company")
    names = (records.unionByName(stored)
             .where(F.length("company") > 0)
             .withColumn("spelling", strip_ws("company"))
             .where(F.col("spelling") != "")
             .withColumn("key", F.lower("spelling")))
    per_raw = names.groupBy("key", "company").agg(F.count(F.lit(1)).alias("n"))
    return (per_raw.groupBy("key")
            .agg(F.array_sort(F.collect_list("company")).alias("spellings"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("spellings") >= 2))


def url_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints fetched under two or more URL spellings."""
    captures = urls.with_fingerprint(tables.captures(spark, data_dir).select("url"),
                                     "url", "fingerprint")
    per_url = captures.groupBy("fingerprint", "url").agg(F.count(F.lit(1)).alias("n"))
    return (per_url.groupBy("fingerprint")
            .agg(F.array_sort(F.collect_list("url")).alias("spellings"),
                 F.sum("n").cast("long").alias("captures"))
            .where(F.size("spellings") >= 2))


def company_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail directory per employer from the e-mail field and the description."""
    records = tables.job_records(spark, data_dir)
    company = strip_ws("company")
    field = F.when(F.length("email") > 0, F.array(F.lower(strip_ws("email"))))
    found = F.when(F.exists("description", lambda n: n.isNotNull()),
                   contacts.find_emails(contacts.description_text("description")))
    addresses = F.array_distinct(F.concat(F.coalesce(field, F.array().cast("array<string>")),
                                          F.coalesce(found, F.array().cast("array<string>"))))
    pairs = (records.where(F.coalesce(F.length(company) > 0, F.lit(False)))
             .select("record_id", company.alias("company"), F.explode(addresses).alias("email"))
             .distinct())
    return pairs.groupBy("company", "email").agg(F.count(F.lit(1)).alias("records"))


def jobs_per_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per category name and publication date."""
    stored = tables.stored_jobs(spark, data_dir).where(F.col("category").isNotNull())
    names = F.array_distinct(F.split(F.col("category"), ", ", -1))
    return (stored.select(F.explode(names).alias("category"), "published_date")
            .groupBy("category", "published_date").agg(F.count(F.lit(1)).alias("jobs")))


def blocked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs where many pages were refused or came back empty."""
    captures = tables.captures(spark, data_dir)
    ok = tables.is_ok()
    page = F.col("page")
    has_content = ((F.size(page["category_hrefs"]) > 0) | (F.size(page["ad_hrefs"]) > 0)
                   | page["has_data"])
    scored = (captures.withColumn("page", html.page_fields("html"))
              .drop("html")
              .select("batch_id", ok.alias("ok"), F.col("http_status"),
                      (ok & ~F.coalesce(has_content, F.lit(False))).alias("empty")))
    counts = scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("http_status").isin(403, 429)).alias("blocked"),
        F.count_if("empty").alias("empty"))
    share = ((F.col("blocked") + F.col("empty")) / F.col("pages")).cast("double")
    return counts.withColumn("share", share).withColumn(
        "flagged", F.col("share") >= BLOCKED_THRESHOLD)


def edited_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads whose title changed after the first capture."""
    records = (tables.job_records(spark, data_dir).where(clean.is_valid())
               .select("record_id", strip_ws("url").alias("url"), strip_ws("title").alias("title")))
    records = clean.distinct_records(records)
    return (records.groupBy("url")
            .agg(F.min_by("title", "record_id").alias("first_title"),
                 F.max_by("title", "record_id").alias("last_title"),
                 F.count_distinct("title").alias("versions"),
                 F.count(F.lit(1)).alias("records"))
            .where(F.col("versions") >= 2))


def listing_job_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each linked ad was first seen, and how often it was listed."""
    links = _ad_links(extract.parsed_pages(tables.captures(spark, data_dir), ("category_page",)))
    first = F.min_by(F.struct(F.col("url"), F.col("capture_id"), F.col("position").alias("link_number"),
                              F.col("page_url"), F.col("page_number"), F.col("fetched_at")),
                     F.struct("capture_id", "position"))
    return (links.where(F.col("url").isNotNull()).groupBy("fingerprint")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("listings"))
            .select("fingerprint", "f.url", "f.capture_id", "f.link_number",
                    urls.listing_category("f.page_url").alias("category"),
                    F.col("f.page_number").cast("int").alias("page_number"),
                    F.col("f.fetched_at").alias("first_seen"), "listings"))


def crawl_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, successes, failures and distinct URLs by link depth and page type."""
    captures = tables.captures(spark, data_dir)
    ok = tables.is_ok()
    return captures.groupBy("depth", "page_type").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if(~ok).alias("failed"),
        F.count_distinct("url").alias("distinct_urls"))




def ad_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ad stayed listed: first and last listing fetch that linked it.

    One row per ad fingerprint linked from a successful listing page, with the
    first URL seen, the first and last fetch times, whole days between them,
    how many link occurrences there were and in how many categories.
    """
    links = _ad_links(extract.parsed_pages(tables.captures(spark, data_dir), ("category_page",)))
    links = links.where(F.col("url").isNotNull()).withColumn(
        "category", urls.listing_category("page_url"))
    return (links.groupBy("fingerprint")
            .agg(F.min_by("url", F.struct("capture_id", "position")).alias("url"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("category").alias("categories"))
            .withColumn("days_listed",
                        F.datediff(F.to_date("last_seen"), F.to_date("first_seen")))
            .select("fingerprint", "url", "first_seen", "last_seen", "days_listed",
                    "listings", "categories"))


def reposted_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads posted again under another address: same title, employer and date text.

    Valid job records (each record id once) are keyed by title and company,
    trimmed and lower-cased, and the trimmed publication date text. One row
    per key found under two or more URLs, with the number of URLs and records
    and the first URL and record by arrival. Groups keep counts only, so a
    key with very many copies costs the same as any other.
    """
    records = (tables.job_records(spark, data_dir).where(clean.is_valid())
               .select("record_id", strip_ws("url").alias("url"),
                       F.lower(strip_ws("title")).alias("title"),
                       F.lower(strip_ws("company")).alias("company"),
                       strip_ws("published_date").alias("published_date")))
    records = clean.distinct_records(records).where(
        (F.col("title") != "") & F.coalesce(F.col("company") != "", F.lit(False)))
    return (records.groupBy("title", "company", "published_date")
            .agg(F.count_distinct("url").alias("urls"),
                 F.count(F.lit(1)).alias("records"),
                 F.min_by("url", "record_id").alias("first_url"),
                 F.min("record_id").alias("first_record_id"))
            .where(F.col("urls") >= 2))

def expired_ads(spark: SparkSession, data_dir: str,
                as_of=clean.DEFAULT_AS_OF) -> DataFrame:
    """Stored ads whose apply date has passed and that no new record brought back.

    A stored job is expired when its apply date lies before the day of
    ``as_of`` and no valid job record of the new runs carries its URL (the
    record URL with surrounding white space removed, matched exactly, as when
    records are loaded). Jobs without an apply date never expire. Each row
    gives the job, its apply date, the days since then and the batch that
    stored it, so a run can retire ads the site no longer lists.

    The only shuffle is the anti join on URL; the record side is one narrow
    column and repeated URLs only repeat probe keys, never rows to carry.
    """
    day = F.to_date(F.lit(as_of))
    stored = (tables.stored_jobs(spark, data_dir)
              .where(F.col("apply_date") < day)
              .select("id", "url", "title", "company", "apply_date", "batch_id"))
    seen = (tables.job_records(spark, data_dir).where(clean.is_valid())
            .select(load.url_key().alias("url")))
    return (stored.join(seen, "url", "left_anti")
            .select("id", "url", "title", "company", "apply_date",
                    F.datediff(day, "apply_date").alias("days_expired"), "batch_id"))


def jobs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per location, to see where the site's ads are.

    The location is trimmed and a blank one counts as missing (NULL), so a
    padded spelling joins its plain one. Each row gives the jobs, the distinct
    employers (company trimmed and lower-cased, blanks left out), the first
    and last publication date and the location's share of all stored jobs.

    The grouping combines map-side, so a location with a third of the store
    costs one partial row per task; the total is a scalar subquery answered
    from the file footers, so no row is joined against it.
    """
    stored = tables.stored_jobs(spark, data_dir)
    total = stored.select(F.count(F.lit(1))).scalar()
    company = F.nullif(F.lower(strip_ws("company")), F.lit(""))
    return (stored.groupBy(F.nullif(strip_ws("location"), F.lit("")).alias("location"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count_distinct(company).alias("companies"),
                 F.min("published_date").alias("first_published"),
                 F.max("published_date").alias("last_published"))
            .withColumn("share", F.col("jobs") / total))


# Stored text fields whose filled share is tracked per batch, and the date fields.
COVERAGE_TEXT_FIELDS = ["title", "company", "location", "category", "job_type", "description",
                        "phone", "email", "additional_contacts"]
COVERAGE_DATE_FIELDS = ["published_date", "apply_date"]


def store_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch, the jobs and how many have each field filled.

    A text field is filled when it holds more than white space; a date when
    it is not NULL. Columns are ``jobs`` and ``<field>_filled`` per field, so
    a run whose extraction lost a field shows up as a drop in its column.
    One grouped aggregate over the batch id, combined map-side; the number
    of groups is the number of runs.
    """
    filled = [F.count_if(F.coalesce(strip_ws(c) != "", F.lit(False))).alias(f"{c}_filled")
              for c in COVERAGE_TEXT_FIELDS]
    filled += [F.count_if(F.col(c).isNotNull()).alias(f"{c}_filled") for c in COVERAGE_DATE_FIELDS]
    return (tables.stored_jobs(spark, data_dir)
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("jobs"), *filled))


def company_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer, the stored jobs in each category, ranked within the employer.

    The employer is the company trimmed and lower-cased (blank or missing
    companies are left out); the stored category text is split on ", " and
    each piece trimmed, blank pieces dropped, so a job with several
    categories counts once in each. ``rank`` orders an employer's categories
    by jobs, ties by category name, to show what each employer hires for.

    The count combines map-side on (employer, category); the rank window
    then runs over those counts, so an employer with a third of the store
    brings only one row per category to its window.
    """
    company = F.lower(strip_ws("company"))
    pieces = (tables.stored_jobs(spark, data_dir)
              .select(company.alias("company"),
                      F.explode(F.split("category", ", ")).alias("category"))
              .select("company", strip_ws("category").alias("category"))
              .where((F.col("company") != "") & (F.col("category") != "")))
    counts = pieces.groupBy("company", "category").agg(F.count(F.lit(1)).alias("jobs"))
    rank = F.row_number().over(Window.partitionBy("company")
                               .orderBy(F.col("jobs").desc(), F.col("category").asc()))
    return counts.withColumn("rank", rank)


def company_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs per week and employer, with the change from the week before.

    Employers are ranked by stored jobs, ties by name. Weeks start on Monday and run without gaps from an employer's
    first to its last dated job, so a week without postings shows zero jobs;
    ``change`` is the week's jobs minus those of the week before (zero before
    the first). Jobs without a company are not ranked; undated jobs count
    towards the rank but fall in no week.

    Both counts are grouped aggregates that combine map-side, so an employer
    holding a third of the store costs one partial row per task. The ranking
    sorts one row per employer by range, and the window runs over one row per
    employer and week.
    """
    stored = tables.stored_jobs(spark, data_dir).where(F.col("company").isNotNull())
    totals = stored.groupBy("company").agg(F.count(F.lit(1)).alias("total_jobs"))
    by_size = [F.col("total_jobs").desc(), F.col("company").asc()]
    ranked = with_global_rank(totals, by_size)
    weekly = (stored.where(F.col("published_date").isNotNull())
              .groupBy("company", F.to_date(F.date_trunc("week", "published_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("jobs")))
    weeks = (weekly.groupBy("company")
             .agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
             .select("company", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS")))
                     .alias("week_start")))
    series = (weeks.join(weekly, ["company", "week_start"], "left")
              .withColumn("jobs", F.coalesce("jobs", F.lit(0)).cast("long")))
    previous = F.coalesce(F.lag("jobs").over(Window.partitionBy("company").orderBy("week_start")),
                          F.lit(0)).cast("long")
    return (series.withColumn("previous_jobs", previous)
            .join(ranked, "company")
            .select("rank", "company", "total_jobs", "week_start",
                    F.expr("extract(YEAROFWEEK FROM week_start)").cast("int").alias("iso_year"),
                    F.weekofyear("week_start").alias("iso_week"),
                    "jobs", "previous_jobs", (F.col("jobs") - F.col("previous_jobs")).alias("change"))
            .orderBy("rank", "week_start"))

CRAWL_DEPTH_PROFILE_SQL = """
SELECT depth, page_type, count(*) AS fetches,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
       count(DISTINCT url) AS distinct_urls
FROM captures GROUP BY depth, page_type
"""

URL_SPELLING_VARIANTS_SQL = f"""
WITH f AS (SELECT url, sha1({canonical_sql('url')}) AS fingerprint FROM captures)
SELECT fingerprint, list_sort(list(DISTINCT url)) AS spellings, count(*) AS captures
FROM f GROUP BY fingerprint HAVING count(DISTINCT url) >= 2
"""

JOBS_PER_CATEGORY_DAY_SQL = """
WITH n AS (
  SELECT unnest(list_distinct(string_split(category, ', '))) AS category, published_date
  FROM stored_jobs WHERE category IS NOT NULL
)
SELECT category, published_date, count(*) AS jobs FROM n GROUP BY category, published_date
"""

EDITED_ADS_SQL = f"""
WITH r AS (
  SELECT DISTINCT record_id, trim(url, {WHITESPACE_SQL}) AS url, trim(title, {WHITESPACE_SQL}) AS title
  FROM job_records WHERE url <> '' AND title <> ''
)
SELECT url, arg_min(title, record_id) AS first_title, arg_max(title, record_id) AS last_title,
       count(DISTINCT title) AS versions, count(*) AS records
FROM r GROUP BY url HAVING count(DISTINCT title) >= 2
"""

COMPANY_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT company FROM (SELECT DISTINCT record_id, company FROM job_records)
  UNION ALL SELECT company FROM stored_jobs
),
k AS (
  SELECT company, lower(trim(company, {WHITESPACE_SQL})) AS key FROM names
  WHERE company <> '' AND trim(company, {WHITESPACE_SQL}) <> ''
)
SELECT key, list_sort(list(DISTINCT company)) AS spellings, count(*) AS rows
FROM k GROUP BY key HAVING count(DISTINCT company) >= 2
"""

EXPIRED_ADS_SQL = f"""
SELECT s.id, s.url, s.title, s.company, s.apply_date,
       date_diff('day', s.apply_date, DATE '{clean.DEFAULT_AS_OF.date().isoformat()}') AS days_expired,
       s.batch_id
FROM stored_jobs s
WHERE s.apply_date < DATE '{clean.DEFAULT_AS_OF.date().isoformat()}'
  AND NOT EXISTS (SELECT 1 FROM job_records r
                  WHERE r.url <> '' AND r.title <> '' AND trim(r.url, {WHITESPACE_SQL}) = s.url)
"""

JOBS_PER_LOCATION_SQL = f"""
SELECT nullif(trim(location, {WHITESPACE_SQL}), '') AS location, count(*) AS jobs,
       count(DISTINCT nullif(lower(trim(company, {WHITESPACE_SQL})), '')) AS companies,
       min(published_date) AS first_published, max(published_date) AS last_published,
       count(*) / (SELECT count(*) FROM stored_jobs) AS share
FROM stored_jobs GROUP BY 1
"""

STORE_FIELD_COVERAGE_SQL = (
    "SELECT batch_id, count(*) AS jobs, "
    + ", ".join(f"count(*) FILTER (WHERE trim({c}, {WHITESPACE_SQL}) <> '') AS {c}_filled"
                for c in COVERAGE_TEXT_FIELDS)
    + ", "
    + ", ".join(f"count({c}) AS {c}_filled" for c in COVERAGE_DATE_FIELDS)
    + " FROM stored_jobs GROUP BY batch_id"
)

COMPANY_CATEGORY_MIX_SQL = f"""
WITH pieces AS (
  SELECT lower(trim(company, {WHITESPACE_SQL})) AS company,
         trim(unnest(string_split(category, ', ')), {WHITESPACE_SQL}) AS category
  FROM stored_jobs
),
counts AS (
  SELECT company, category, count(*) AS jobs FROM pieces
  WHERE company <> '' AND category <> '' GROUP BY company, category
)
SELECT company, category, jobs,
       row_number() OVER (PARTITION BY company ORDER BY jobs DESC, category ASC) AS rank
FROM counts
"""
