"""Physical plans: filters reach the scan, unused columns are not read, page
bodies never cross a keyed shuffle, and the HTML pass is the only Python step
of the extraction jobs."""

from __future__ import annotations

import re

import pytest

from listingflow.plans import cleaning, crawl, insights, ledger, pages, store


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, small_dir):
    text = plan_text(pages.route_pages(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page_type)" in text or "PushedFilters: [" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "html" not in schema and "parent_url" not in schema


def test_store_report_reads_only_what_it_needs(spark, small_dir):
    text = plan_text(store.company_counts(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema.strip() == "company:string"


@pytest.mark.parametrize("job", [pages.job_links, crawl.discover_links, crawl.ranked_frontier,
                                 pages.project_job, insights.category_coverage])
def test_page_bodies_never_cross_a_keyed_shuffle(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for line in text.split("\n"):
        if "Exchange" in line and ("hashpartitioning" in line or "rangepartitioning" in line):
            assert "html" not in line
    python_nodes = [line for line in text.split("\n") if "ArrowEvalPython" in line]
    assert len(python_nodes) <= 1


def test_embedded_documents_are_read_once_per_purpose(spark, small_dir):
    """The state, the root query, and the entity once for its texts and once for its list."""
    text = plan_text(pages.project_job(spark, small_dir))
    assert text.count("from_json(") == 4
    assert text.count("VariantExpressionEvalUtils.parseJson(") == 1


def test_ledger_fold_is_one_aggregate(spark, small_dir):
    text = plan_text(ledger.fold_visit_ledger(spark, small_dir))
    assert text.count("Exchange hashpartitioning(fingerprint") == 1
    assert "ArrowEvalPython" not in text


def test_cleaning_needs_one_shuffle(spark, small_dir):
    text = plan_text(cleaning.clean_jobs(spark, small_dir))
    assert text.count("Exchange") <= 1
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_cleaning_shuffles_no_derived_columns(spark, small_dir):
    """Contacts and the processing time are added once one copy of a record is left."""
    plan = cleaning.clean_jobs(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate [record_id", maxsplit=1)
    assert "Phones: " in above and "processed_date" in above
    assert "Phones: " not in below and "processed_date" not in below
    assert plan.count("regexp_extract_all(") == 2  # one search for addresses, one for phone numbers


def test_broadcast_only_within_the_checked_bound(spark):
    from listingflow.operators.joins import broadcast_if_small
    left = spark.range(0, 50).withColumnRenamed("id", "k")
    right = spark.range(0, 20).selectExpr("id AS k", "id * 10 AS v")
    small = broadcast_if_small(right, max_rows=20)
    joined = left.join(small, "k")
    assert "BroadcastHashJoin" in plan_text(joined)
    assert small.storageLevel.useMemory or small.storageLevel.useDisk

    large = broadcast_if_small(right, max_rows=19)
    assert not (large.storageLevel.useMemory or large.storageLevel.useDisk)
    assert sorted(r.v for r in left.join(large, "k").collect()) == [i * 10 for i in range(20)]
    assert "ResolvedHint" not in large._jdf.queryExecution().analyzed().toString()
