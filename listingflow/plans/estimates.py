"""Estimates with stated error bounds, computed from sketches.

* Distinct counts use Spark's HLL sketches (``hll_sketch_agg``), which merge
  across tasks, so no exact distinct set is ever shuffled.
* Quantiles use ``percentile_approx``, whose rank error is at most
  ``n / accuracy``.
* Heavy employers are found with a cheap upper bound (rows including repeated
  deliveries) and then measured with a distinct-record sketch.
* The seen test against a very large ledger uses a Bloom filter, which never
  misses a seen link and wrongly drops a small, bounded share of unseen ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import urls
from listingflow.functions.text import strip_ws
from listingflow.operators import clean, crawl, extract, sketches
from listingflow.operators.stages import plan_barrier
from listingflow.sources import tables

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_SHARE_MUST = 0.02
TOP_SHARE_MAY = 0.01
BLOOM_FPP = 0.005


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def _ad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = extract.parsed_pages(tables.captures(spark, data_dir), ("category_page",))
    links = extract.page_links(parsed, kinds=("ad",)).where(F.col("url").isNotNull())
    return plan_barrier(urls.with_fingerprint(links, "url", "fingerprint"))


def approx_distinct_ads_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ads linked from each category's listing pages."""
    links = _ad_links(spark, data_dir).withColumn("category", urls.listing_category("page_url"))
    return links.groupBy("category").agg(_distinct_estimate("fingerprint").alias("ads_estimate"))


def approx_daily_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ad pages fetched successfully per day."""
    ads = urls.with_fingerprint(
        tables.captures(spark, data_dir)
        .where(tables.is_ok() & (F.col("page_type") == "job_page"))
        .select(F.to_date("fetched_at").alias("day"), "url"), "url", "fingerprint")
    return ads.groupBy("day").agg(_distinct_estimate("fingerprint").alias("ads_estimate"))


def approx_apply_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of days from publication to deadline, per category."""
    stored = tables.stored_jobs(spark, data_dir).where(
        F.col("category").isNotNull() & F.col("published_date").isNotNull()
        & F.col("apply_date").isNotNull())
    window = F.datediff("apply_date", "published_date")
    q = F.percentile_approx(window, [0.5, 0.9], QUANTILE_ACCURACY)
    return (stored.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers with at least 2% of valid records (none under 1%), with estimated counts.

    Rows per company, repeats included, bound the distinct count from above,
    so only companies whose bound reaches the lower share are measured with a
    distinct-record sketch; those number at most a few hundred.
    """
    valid = (tables.job_records(spark, data_dir).where(clean.is_valid())
             .select("record_id", strip_ws("company").alias("company")))
    total = valid.agg(_distinct_estimate("record_id").alias("n")).first()["n"] or 0.0
    named = valid.where(F.length("company") > 0)
    bounds = named.groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    candidates = bounds.where(F.col("rows") >= F.lit(TOP_SHARE_MAY * total * 0.98)).select("company")
    cut = (TOP_SHARE_MUST + TOP_SHARE_MAY) / 2 * total
    measured = (named.join(candidates, "company", "left_semi")
                .groupBy("company").agg(_distinct_estimate("record_id").alias("records_estimate")))
    return measured.where(F.col("records_estimate") >= F.lit(cut))


def approx_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad links that a Bloom filter of the ledger reports as unseen.

    The filter is sized from a sketch of the ledger's key count. A ledger too
    large for a filter within the broadcast bound is checked with an exact
    anti join instead, which wrongly drops nothing.
    """
    seen = crawl.seen_fingerprints(tables.visit_log(spark, data_dir))
    expected = int(seen.agg(_distinct_estimate("fingerprint").alias("n")).first()["n"] or 0)
    bits, hashes = sketches.bloom_size(int(expected * 1.05) + 1, BLOOM_FPP)
    links = _ad_links(spark, data_dir)
    if bits > sketches.MAX_FILTER_BITS:
        kept = links.join(seen, "fingerprint", "left_anti")
    else:
        table = spark.sparkContext.broadcast(sketches.build_bloom(seen, "fingerprint", bits, hashes))
        kept = links.where(~sketches.might_contain(F.col("fingerprint"), table, bits, hashes))
    return kept.select("capture_id", F.col("position").alias("link_number"), "url", "fingerprint")
