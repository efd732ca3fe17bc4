"""Crawl bookkeeping over the link table: filters, the seen test, robots rules,
page outcomes, parent completion, the frontier and reachability.

Links come from ``extract.page_links``; every step here is a column
expression, a join or a grouped aggregate. Adaptive execution chooses each
join from the measured bytes of its sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import dates, urls
from listingflow.functions.text import strip_ws
from listingflow.operators import extract
from listingflow.session import checkpoint_root
from listingflow.sources.tables import is_ok

FAILURE_LABELS = ("not_found", "blocked", "http_error", "timeout", "unknown")


def failure_label() -> F.Column:
    """Exactly one label per failed fetch."""
    status = F.col("http_status")
    return (F.when(status == 404, F.lit("not_found"))
            .when(status.isin(403, 429), F.lit("blocked"))
            .when(status.isNotNull(), F.lit("http_error"))
            .when(F.col("error_kind") == "timeout", F.lit("timeout"))
            .otherwise(F.lit("unknown")))


def classify_failures(failed: DataFrame) -> DataFrame:
    """Failed captures with their failure label."""
    return failed.select("capture_id", "url", "page_type", failure_label().alias("label"))


def cap_pages(parsed: DataFrame, max_page: int) -> DataFrame:
    """Listing pages with a next link, and whether the page cap lets it be followed."""
    page_number = urls.listing_page("url")
    kept = F.lit(True) if max_page == 0 else F.coalesce(page_number < max_page, F.lit(False))
    pages = (parsed.where((F.col("page_type") == "category_page") & F.col("page.has_step"))
             .withColumns({"page_number": page_number, "_step": F.col("page.step_href")}))
    pages = urls.with_resolved(pages, "url", "_step", "next_url")
    return pages.select("capture_id", "page_number", "next_url", kept.alias("kept"))


def last_date(as_of: dt.datetime) -> F.Column:
    """The last ad date that a listing page shows."""
    return dates.parse_listing_date(strip_ws(F.col("page.date_text")), as_of)


def is_recent(day: str, as_of: dt.datetime, refresh_days: int) -> F.Column:
    """Whether a date column lies within the refresh horizon."""
    cutoff = dates.timestamp_literal(as_of - dt.timedelta(days=refresh_days))
    return F.coalesce(F.col(day).cast("timestamp_ntz") >= cutoff, F.lit(False))


def flag_refresh(parsed: DataFrame, as_of: dt.datetime, refresh_days: int) -> DataFrame:
    """Whether a listing's next page bypasses the seen test, from its last shown date."""
    return (parsed.where(F.col("page_type") == "category_page")
            .select("capture_id", strip_ws(F.col("page.date_text")).alias("last_date_text"),
                    last_date(as_of).alias("last_date"))
            .withColumn("bypass_seen", is_recent("last_date", as_of, refresh_days)))


def drop_back_links(links: DataFrame) -> DataFrame:
    """Adds ``kept``: false when a link leads to the page's own parent."""
    return links.withColumn("kept", ~F.col("url").eqNullSafe(F.col("page_parent_url"))
                            | F.col("page_parent_url").isNull())


def seen_fingerprints(events: DataFrame) -> DataFrame:
    """Fingerprints the ledger knows: those with an ``in_progress`` event."""
    return (events.where(F.col("status") == "in_progress")
            .select("fingerprint").distinct())


def unseen_links(links: DataFrame, events: DataFrame) -> DataFrame:
    """Links not known to the ledger, plus every link flagged to bypass the test."""
    seen = seen_fingerprints(events).withColumn("_seen", F.lit(True))
    return (links.join(seen, "fingerprint", "left")
            .where(F.col("bypass_seen") | F.col("_seen").isNull())
            .drop("_seen"))


def allowed_links(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Links that the robots rules allow.

    Rules are grouped per host into one array and joined by host; the
    longest matching prefix decides, allow wins ties, no match allows. The
    decision is made with array functions, so links are never grouped.
    """
    per_host = (rules.groupBy(F.lower("host").alias("_host"))
                .agg(F.collect_list(F.struct("prefix", "allow")).alias("_rules")))
    target = urls.path_and_query("url")
    with_rules = (links.withColumn("_host", urls.host_of("url"))
                  .withColumn("_target", target)
                  .join(per_host, "_host", "left"))
    matching = F.filter(F.coalesce(F.col("_rules"), F.array().cast("array<struct<prefix:string,allow:boolean>>")),
                        lambda r: F.col("_target").startswith(r["prefix"]))
    best = F.array_max(F.transform(matching, lambda r: F.struct(F.length(r["prefix"]).alias("n"),
                                                                r["allow"].alias("allow"))))
    return (with_rules.where(F.coalesce(best["allow"], F.lit(True)))
            .drop("_host", "_target", "_rules"))


def ranked_frontier(links: DataFrame) -> DataFrame:
    """One row per fingerprint, highest priority first.

    The row comes from the occurrence with the highest priority, then the
    smallest capture id, then the smallest position.
    """
    best = F.max_by(F.struct("url", "page_type", "depth", "priority"),
                    F.struct(F.col("priority"), -F.col("capture_id"), -F.col("position")))
    return (links.where(F.col("url").isNotNull())
            .groupBy("fingerprint").agg(best.alias("_b"))
            .select("fingerprint", "_b.*")
            .orderBy(F.col("priority").desc(), F.col("url").asc(), F.col("fingerprint").asc()))


def record_yield(checked: DataFrame) -> DataFrame:
    """Ad pages whose embedded data yields a job with a title: 1, else 0."""
    subject = F.from_json(F.col("entity"), "struct<subject:string>")["subject"]
    ok = (F.col("parse_status") == "ok") & F.coalesce(F.length(subject) > 0, F.lit(False))
    return checked.select("capture_id", F.when(ok, 1).otherwise(0).alias("records"))


def page_outcomes(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """Per received page: links emitted (after cap and back-link filter), records, outcome."""
    link_counts = links.groupBy("capture_id").agg(F.count(F.lit(1)).cast("int").alias("links"))
    records = record_yield(extract.embedded_json(parsed))
    pages = parsed.select("capture_id")
    out = (pages.join(link_counts, "capture_id", "left")
           .join(records, "capture_id", "left")
           .select("capture_id",
                   F.coalesce("links", F.lit(0)).cast("int").alias("links"),
                   F.coalesce("records", F.lit(0)).cast("int").alias("records")))
    return out.withColumn("outcome", F.when(F.col("links") > 0, "waiting")
                          .when(F.col("records") > 0, "processed").otherwise("empty"))


def outstanding_children(links: DataFrame, captures: DataFrame, events: DataFrame) -> DataFrame:
    """Per parent page: emitted links, how many are settled, and how many are not.

    A child is settled when a response for its fingerprint was received (an
    HTTP error counts, a transport failure does not) or when it was dropped
    as already seen. A parent with nothing outstanding is closed. Completion
    goes one level deep. Anchors without an address count as no link.
    ``last_answer`` is when the last child answered.
    """
    answered = (urls.with_fingerprint(captures.where(F.col("http_status").isNotNull()),
                                      "url", "fingerprint")
                .groupBy("fingerprint").agg(F.min("fetched_at").alias("_answered")))
    seen = seen_fingerprints(events).withColumn("_seen", F.lit(True))
    settled = (links.join(answered, "fingerprint", "left")
               .join(seen, "fingerprint", "left")
               .withColumn("_settled", F.col("_answered").isNotNull()
                           | (F.col("_seen").isNotNull() & ~F.col("bypass_seen"))))
    return (settled.groupBy("parent_fingerprint")
            .agg(F.min("page_url").alias("parent_url"),
                 F.count("url").alias("links"),
                 F.count_if(F.col("_settled") & F.col("url").isNotNull()).alias("settled"),
                 F.max("_answered").alias("last_answer"))
            .withColumn("outstanding", F.col("links") - F.col("settled"))
            .withColumn("closed", F.col("outstanding") == 0))


def completion_links(parsed: DataFrame) -> DataFrame:
    """The category and ad links that main and listing pages wait for, repeats counted.

    Anchors without an address and links back to the page's parent count as no link.
    """
    links = drop_back_links(extract.page_links(parsed, kinds=("category", "ad"))).where("kept AND url IS NOT NULL")
    return (urls.with_fingerprint(links, "url", "fingerprint")
            .groupBy("capture_id", "page_url", "fingerprint", (F.col("kind") == "ad").alias("is_ad"))
            .agg(F.count(F.lit(1)).alias("links")))


def responses(captures: DataFrame) -> DataFrame:
    """Fingerprint, ``capture_id`` and success of every fetch that got a response."""
    answered = captures.where(F.col("http_status").isNotNull()).select("capture_id", "url", is_ok().alias("ok"))
    return urls.with_fingerprint(answered, "url", "fingerprint").select("fingerprint", "capture_id", "ok")


def settle_links(links: DataFrame, waiting: DataFrame, answers: DataFrame, seen: DataFrame) -> DataFrame:
    """New ``links`` and those still ``waiting``, each with the capture that settled it, if any.

    An ad link is settled by its own page if its target is in ``seen`` or was received up to
    then, any other link by the first response after its page. ``answers`` are newer than all that
    waits. Links and answers of a fingerprint are walked through once, the newest first.
    """
    new = links.select("capture_id", "fingerprint", "is_ad", "links")
    known = new.where("is_ad").select("fingerprint").distinct().join(seen, "fingerprint", "left_semi")
    none = F.lit(None)
    rows = (new.withColumn("is_new", F.lit(True)).unionByName(waiting.withColumn("is_new", F.lit(False)))
            .withColumns({"answer": none.cast("long"), "first_ok": none.cast("long")})
            .unionByName(answers.select("fingerprint", "capture_id", F.col("capture_id").alias("answer"),
                                        F.when(F.col("ok"), F.col("capture_id")).alias("first_ok")),
                         allowMissingColumns=True)
            .unionByName(known.select("fingerprint", F.lit(-1).cast("long").alias("first_ok")), allowMissingColumns=True))
    of_link = Window.partitionBy("fingerprint")
    later = of_link.orderBy(F.desc_nulls_last("capture_id")).rangeBetween(Window.unboundedPreceding, -1)
    at_once = F.col("is_new") & F.col("is_ad") & (F.col("_first_ok") <= F.col("capture_id"))
    return (rows.withColumns({"_first_ok": F.min("first_ok").over(of_link), "_next": F.min("answer").over(later)})
            .where(F.col("links").isNotNull())
            .select("capture_id", "fingerprint", "is_ad", "links",
                    F.when(at_once, F.col("capture_id")).otherwise(F.col("_next")).alias("settled_by")))


def page_progress(links: DataFrame, settled: DataFrame) -> DataFrame:
    """Per page that something happened to: links it brought, links settled, and by what."""
    found = links.groupBy("capture_id").agg(F.max("page_url").alias("url"), F.sum("links").alias("links"))
    done = settled.where("settled_by IS NOT NULL").groupBy("capture_id").agg(
        F.sum("links").alias("settled"), F.max("settled_by").alias("settled_by"))
    none = F.lit(0).cast("long")
    return found.join(done, "capture_id", "full").select(
        "capture_id", "url", F.coalesce("links", none).alias("links"), F.coalesce("settled", none).alias("settled"),
        "settled_by")


def reachable_pages(edges: DataFrame, seed_fingerprint: str, max_depth: int,
                    cut_every: int = 4) -> DataFrame:
    """Breadth-first search over fingerprint edges from the seed, up to ``max_depth``.

    Each round joins the newest frontier to the edges and keeps targets not
    reached before. The loop runs once per depth level, never once per row.
    The edges and every round's new frontier are checkpointed, and the
    reached set every ``cut_every`` rounds, so a round's plan stays the same
    size however deep the search goes, and a lost executor recomputes only
    the current round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    reached = spark.createDataFrame([(seed_fingerprint, 0)], "fingerprint string, depth int")
    frontier = reached
    depth = 0
    while depth < max_depth:
        depth += 1
        step = (frontier.select(F.col("fingerprint").alias("src"))
                .join(edges, "src").select(F.col("dst").alias("fingerprint")).distinct()
                .join(reached.select("fingerprint"), "fingerprint", "left_anti")
                .withColumn("depth", F.lit(depth))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        if depth % cut_every == 0:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return reached
