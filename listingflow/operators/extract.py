"""Extraction from captured pages: routing, links and the embedded job record.

Pages go once through the HTML pass (``functions.html``); the page type comes
from the link that led to the page, never from its content. Links of every
kind are laid out as one array per page and exploded once, so a single scan
and a single parse feed the whole link table. The embedded JSON record is read
with Spark's own JSON functions: ``try_parse_json`` validates and checks the
shape, and ``from_json`` into maps keeps the document order of the root
query, which decides the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import html, urls
from listingflow.functions.text import strip_ws
from listingflow.operators.stages import plan_barrier
from listingflow.sources.tables import is_ok, spread

ROUTES = {"main_page": "main", "category_page": "listing", "job_page": "ad"}

# Link priorities of the crawl: ads first, then next listing pages, then the
# first page of each category.
PRIORITY = {"ad": 30, "next": 20, "category": 0}
LINK_PAGE_TYPE = {"ad": "job_page", "next": "category_page", "category": "category_page"}


def route_pages(captures: DataFrame) -> DataFrame:
    """Successful captures with the parser route of their page type."""
    route = F.create_map(*[F.lit(x) for kv in ROUTES.items() for x in kv])
    return (captures.where(is_ok() & F.col("page_type").isin(*ROUTES))
            .withColumn("route", F.element_at(route, F.col("page_type"))))


def parsed_pages(captures: DataFrame, page_types=tuple(ROUTES),
                 profile: html.SiteProfile = html.DEFAULT_PROFILE) -> DataFrame:
    """Successful captures of the given types with their page fields.

    Filters run before the HTML pass so the scan can push them down, and the
    ``html`` column is dropped right after it, so no shuffle carries pages.
    """
    pages = spread(captures.where(is_ok() & F.col("page_type").isin(*page_types)))
    return (pages.withColumn("page", html.page_fields("html", profile))
            .drop("html"))


# ----------------------------------------------------------------- links

def _kind_links(hrefs: Column, kind: str) -> Column:
    return F.transform(hrefs, lambda h, i: F.struct(F.lit(kind).alias("kind"),
                                                    (i + 1).alias("position"),
                                                    h.alias("href")))


def page_links(parsed: DataFrame, max_page: int | None = None,
               kinds: tuple = ("category", "ad", "next")) -> DataFrame:
    """One row per link occurrence on main and listing pages.

    ``kind`` is ``category`` (main pages, with the newest-first sort
    parameter added), ``ad`` or ``next`` (listing pages); ``position`` is the
    1-based index among links of that kind on the page. ``max_page``, when
    given and not 0, keeps a next link only while the page number is below it.
    ``kinds`` limits the kinds produced, before any URL work is done. The
    parent columns describe the page the link was found on.
    """
    is_main = F.col("page_type") == "main_page"
    is_listing = F.col("page_type") == "category_page"
    empty = F.array().cast("array<struct<kind:string,position:int,href:string>>")
    next_link = F.when(is_listing & F.col("page.has_step"),
                       F.array(F.struct(F.lit("next").alias("kind"), F.lit(1).alias("position"),
                                        F.col("page.step_href").alias("href"))))
    links = F.concat(
        F.when(is_main, _kind_links(F.col("page.category_hrefs"), "category")).otherwise(empty),
        F.when(is_listing, _kind_links(F.col("page.ad_hrefs"), "ad")).otherwise(empty),
        F.coalesce(next_link, empty))
    page_number = F.when(is_listing, urls.listing_page("url"))
    out = (parsed.select("capture_id", "batch_id", "fetched_at", "url", "parent_url",
                         "page_type", "depth", page_number.alias("page_number"),
                         F.explode(links).alias("link"))
           .select("*", "link.kind", "link.position", "link.href").drop("link"))
    if set(kinds) != {"category", "ad", "next"}:
        out = out.where(F.col("kind").isin(*kinds))
    out = urls.with_resolved(out, "url", "href", "_resolved")
    resolved = F.col("_resolved")
    out = out.select(
        "capture_id", "batch_id", "fetched_at",
        F.col("url").alias("page_url"), F.col("parent_url").alias("page_parent_url"),
        F.col("page_type").alias("from_page_type"), F.col("depth").alias("page_depth"),
        "page_number", "kind", "position", "href",
        F.when(F.col("kind") == "category", urls.with_sort_param(resolved))
        .otherwise(resolved).alias("url"))
    if max_page:
        out = out.where((F.col("kind") != "next")
                        | F.coalesce(F.col("page_number") < max_page, F.lit(False)))
    return plan_barrier(out)


def with_link_columns(links: DataFrame) -> DataFrame:
    """Adds fingerprints, target page type, priority, depth and bypass flag."""
    page_type = F.create_map(*[F.lit(x) for kv in LINK_PAGE_TYPE.items() for x in kv])
    priority = F.create_map(*[F.lit(x) for kv in PRIORITY.items() for x in kv])
    links = urls.with_fingerprint(links, "url", "fingerprint")
    links = urls.with_fingerprint(links, "page_url", "parent_fingerprint")
    return plan_barrier(links).withColumns({
        "page_type": F.element_at(page_type, F.col("kind")),
        "priority": F.element_at(priority, F.col("kind")),
        "depth": F.col("page_depth") + 1,
        "bypass_seen": F.col("kind") == "category",
    })


def listing_navigation(parsed: DataFrame) -> DataFrame:
    """Per listing page: announced page count, next-page link, last date text."""
    count_text = strip_ws(F.col("page.page_count_text"))
    pages = parsed.where(F.col("page_type") == "category_page").withColumns({
        "_count": count_text, "_step": F.col("page.step_href")})
    pages = urls.with_resolved(pages, "url", "_step", "next_url")
    return pages.select(
        "capture_id",
        F.when(F.col("_count").rlike(r"^[+-]?\d+$"), F.col("_count").try_cast("int"))
        .alias("page_count"),
        "next_url", strip_ws(F.col("page.date_text")).alias("last_date_text"))


# ---------------------------------------------------------- embedded data

_STATE_SCHEMA = "struct<props:struct<pageProps:struct<initialApolloState:map<string,string>>>>"
_STATE_PATH = "$.props.pageProps.initialApolloState"
_PATH = ["props", "pageProps", "initialApolloState", "ROOT_QUERY"]
# Documents that hold nothing, however much white space is in them.
_EMPTY_DOCUMENT = r'''^\s*(\{\s*\}|\[\s*\]|null|-?0(\.0+)?|""|false)\s*$'''

ENTITY_FIELDS = {
    "title": "subject", "company": "corpName", "published_date": "publishedDate",
    "apply_date": "applyDate", "location": "areaName", "job_type": "employmentName",
    "phone": "phone", "email": "email",
}


def _is_object(v: Column, path: str = "$") -> Column:
    """True for a JSON object at ``path``. Reading it as a one-field struct is a key
    lookup, where asking for its schema would walk the whole document."""
    return F.try_variant_get(v, path, "struct<__object_probe:int>").isNotNull()


def _first_ref(root_query_text: Column) -> Column:
    """The first root-query value, in document order, that is an object with a non-empty string ``__ref``."""
    entries = F.map_entries(F.from_json(root_query_text, "map<string,variant>"))

    def ref_of(entry):
        value = entry["value"]  # a variant, so text that looks like an object stays text
        ref = F.try_variant_get(value, "$.__ref", "variant")
        return F.when(_is_object(value) & (F.schema_of_variant(ref) == "STRING"),
                      F.try_variant_get(value, "$.__ref", "string"))

    refs = F.filter(F.transform(entries, ref_of), lambda r: r.isNotNull() & (r != ""))
    return F.get(refs, 0)


def _is_falsy(payload: Column, v: Column) -> Column:
    """JSON null, {}, [], 0, "" or false."""
    return F.is_variant_null(v) | payload.rlike(_EMPTY_DOCUMENT)


def embedded_json(parsed: DataFrame) -> DataFrame:
    """Ad pages with the payload check, the entity key and the entity text.

    ``parse_status`` is ``no_payload``, ``bad_json``, ``no_entity``,
    ``bad_shape``, ``missing_key`` or ``ok``, checked in that order along the
    path; no page ever fails the job. The document is validated once as a
    variant; the state map, whose order decides the entity, is read once
    with ``from_json``.
    """
    payload = F.when(F.col("page.has_data"), F.col("page.data_text"))
    pages = (parsed.where(F.col("page_type") == "job_page")
             .withColumn("_payload", payload)
             .withColumn("_v", F.try_parse_json("_payload")))
    v = F.col("_v")
    # Most pages hold the whole path, which one look-up tells. Reading a node as a
    # variant copies everything below it, so only the other pages are walked key by key.
    chain = (F.when(_is_object(v, ".".join(["$", *_PATH])), F.lit(None))
             .when(~_is_object(v), F.lit("bad_shape")))
    for depth in range(1, len(_PATH) + 1):
        at = ".".join(["$", *_PATH[:depth]])
        chain = (chain.when(F.try_variant_get(v, at, "variant").isNull(), F.lit("missing_key"))
                 .when(~_is_object(v, at), F.lit("bad_shape")))
    early = (F.when(F.col("_payload").isNull(), F.lit("no_payload"))
             .when(v.isNull(), F.lit("bad_json"))
             .when(_is_falsy(F.col("_payload"), v), F.lit("no_entity"))
             .otherwise(chain))
    state = F.from_json(F.col("_payload"), _STATE_SCHEMA)["props"]["pageProps"]["initialApolloState"]
    pages = plan_barrier(pages.withColumn("_early", early))
    pages = plan_barrier(pages.withColumn("_state", F.when(F.col("_early").isNull(), state)))
    pages = plan_barrier(pages.withColumn(
        "entity_key", F.when(F.col("_early").isNull(),
                             _first_ref(F.element_at(F.col("_state"), F.lit("ROOT_QUERY"))))))
    found = F.coalesce(F.map_contains_key(F.col("_state"), F.col("entity_key")), F.lit(False))
    pages = plan_barrier(pages.withColumn("found", found).withColumn(
        "entity", F.when(F.col("found"), F.element_at(F.col("_state"), F.col("entity_key")))).withColumn(
        "_entity_v", F.when(F.col("found"), F.element_at(F.try_variant_get(
            F.col("_v"), _STATE_PATH, "map<string,variant>"), F.col("entity_key")))).drop("_v"))
    entity_v = F.col("_entity_v")  # keeps its type, so text that looks like an object stays text
    is_text = F.schema_of_variant(entity_v) == "STRING"
    is_empty = F.col("entity").isNull() | _is_falsy(F.col("entity"), entity_v)
    entity_status = (F.when(F.col("entity_key").isNull(), F.lit("no_entity"))
                     .when(~F.col("found"), F.lit("missing_key"))
                     .when(_is_object(entity_v), F.when(is_empty, F.lit("no_entity")).otherwise(F.lit("ok")))
                     .when(is_text & (F.col("entity") != ""), F.lit("bad_shape"))
                     .when(is_text | is_empty, F.lit("no_entity"))
                     .otherwise(F.lit("bad_shape")))
    out = (pages.withColumn("parse_status", F.coalesce(F.col("_early"), entity_status))
           .withColumn("path_ok", F.col("_early").isNull())
           .drop("_payload", "_state", "_early", "_entity_v"))
    return plan_barrier(out)


def project_job(checked: DataFrame) -> DataFrame:
    """Raw job fields from the entity of pages whose status is ``ok``; values as stored.

    The entity is read into columns of its own first. Fields taken straight from
    ``from_json`` would each read the entity again.
    """
    fields = ", ".join(f"`{src}`: string" for src in ENTITY_FIELDS.values())
    read = checked.where(F.col("parse_status") == "ok").withColumns({
        "_text": F.from_json("entity", f"struct<{fields}, categoryName: string>"),
        "_categories": F.from_json("entity", "struct<categoryName: array<string>>")["categoryName"]})
    as_text, categories = F.col("_text"), F.col("_categories")
    category = (F.when(categories.isNotNull(), F.filter(categories, lambda c: c.isNotNull()))
                .when(as_text["categoryName"].isNotNull(), F.array(as_text["categoryName"])))
    return read.select(*checked.columns, *[as_text[src].alias(dst) for dst, src in ENTITY_FIELDS.items()],
                       category.alias("category"))


def description_nodes(parsed: DataFrame, with_description: bool = True) -> Column:
    """The description text nodes of an ad page, or a typed NULL when turned off."""
    if with_description:
        return F.col("page.description_nodes")
    return F.lit(None).cast("array<string>")
