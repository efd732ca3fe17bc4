"""URL handling as column expressions: resolution, canonical keys and query values.

Everything here is built from Spark's own string, regex and array functions,
so it runs inside the JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import col_of, strip_ws

# RFC 3986 appendix B: scheme, authority, path, query and fragment, with
# groups that tell an absent part from an empty one.
URI_PATTERN = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, URI_PATTERN, group)


def _present(url: Column, group: int) -> Column:
    return _part(url, group) != ""


def remove_dot_segments(path) -> Column:
    """RFC 3986 section 5.2.4, over path segments.

    ``.`` is dropped and ``..`` drops the segment before it (never the root of
    an absolute path); a trailing ``.`` or ``..`` leaves a trailing slash.
    """
    path = col_of(path)
    segs = F.split(path, "/", -1)
    absolute = path.startswith("/")
    keep_min = F.when(absolute, F.lit(1)).otherwise(F.lit(0))

    def step(acc, seg):
        return (F.when(seg == ".", acc)
                .when(seg == "..", F.when(F.size(acc) > keep_min, F.slice(acc, 1, F.size(acc) - 1))
                      .otherwise(acc))
                .otherwise(F.array_append(acc, seg)))

    folded = F.aggregate(segs, F.array().cast("array<string>"), step)
    last = F.element_at(segs, -1)
    folded = F.when(last.isin(".", ".."), F.array_append(folded, F.lit(""))).otherwise(folded)
    needs_work = path.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(needs_work, F.array_join(folded, "/")).otherwise(path)


def resolve(base, ref) -> Column:
    """Resolve a reference against an absolute base URL (RFC 3986 section 5.2, strict).

    Host spelling, query and fragment are kept as written; nothing is
    percent-encoded or decoded. A NULL reference gives NULL.
    """
    base, ref = col_of(base), col_of(ref)
    r_has_scheme, r_has_auth = _present(ref, 1), _present(ref, 3)
    r_has_query, r_has_frag = _present(ref, 6), _present(ref, 8)
    r_scheme, r_auth, r_path = _part(ref, 2), _part(ref, 4), _part(ref, 5)
    r_query, r_frag = _part(ref, 7), _part(ref, 9)
    b_scheme, b_has_auth, b_auth = _part(base, 2), _present(base, 3), _part(base, 4)
    b_path, b_has_query, b_query = _part(base, 5), _present(base, 6), _part(base, 7)

    merged = F.when(b_has_auth & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_extract(b_path, r"^(.*/)", 1), r_path))
    own_path = ~r_has_scheme & ~r_has_auth
    path = (F.when(~own_path, remove_dot_segments(r_path))
            .when(r_path == "", b_path)
            .when(r_path.startswith("/"), remove_dot_segments(r_path))
            .otherwise(remove_dot_segments(merged)))
    query_present = F.when(own_path & (r_path == "") & ~r_has_query, b_has_query).otherwise(r_has_query)
    query = F.when(own_path & (r_path == "") & ~r_has_query, b_query).otherwise(r_query)
    scheme = F.when(r_has_scheme, r_scheme).otherwise(b_scheme)
    auth_present = F.when(r_has_scheme | r_has_auth, r_has_auth).otherwise(b_has_auth)
    auth = F.when(r_has_scheme | r_has_auth, r_auth).otherwise(b_auth)
    out = F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(auth_present, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(query_present, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(r_has_frag, F.concat(F.lit("#"), r_frag)).otherwise(F.lit("")),
    )
    return F.when(ref.isNotNull(), out)


def resolve_href(base, href) -> Column:
    """Strip the href of surrounding white space and resolve it against the page."""
    return resolve(base, strip_ws(href))


def with_sort_param(url) -> Column:
    """Append the newest-first sort parameter, with ``?`` when there is no query."""
    url = col_of(url)
    has_query = F.instr(F.substring_index(url, "#", 1), "?") > 0
    return F.when(url.isNotNull(), F.concat(
        url, F.when(has_query, F.lit("&sort=PUBLISHED")).otherwise(F.lit("?sort=PUBLISHED"))))


def canonical(url) -> Column:
    """The canonical spelling used as a visit key.

    Fragment dropped; scheme and host lower-cased; an empty path made ``/``;
    query split on ``&``, empty pieces dropped, pieces sorted by code point and
    rejoined, with no ``?`` when none remain.
    """
    url = col_of(url)
    no_frag = F.substring_index(url, "#", 1)
    pattern = r"^([^:/?#]+)://([^/?]*)([^?]*)(\?(.*))?$"
    has_auth = no_frag.rlike(pattern)
    scheme = F.lower(F.regexp_extract(no_frag, pattern, 1))
    host = F.lower(F.regexp_extract(no_frag, pattern, 2))
    path = F.regexp_extract(no_frag, pattern, 3)
    return _canonical_expr(no_frag, has_auth, scheme, host, path)


def _canonical_expr(no_frag, has_auth, scheme, host, path) -> Column:
    rest = F.when(F.instr(no_frag, "?") > 0,
                  F.substring(no_frag, F.instr(no_frag, "?") + 1, 1 << 30))
    pieces = F.array_sort(F.filter(F.split(F.coalesce(rest, F.lit("")), "&", -1),
                                   lambda p: p != ""))
    query = F.when(F.size(pieces) > 0, F.concat(F.lit("?"), F.array_join(pieces, "&"))).otherwise(F.lit(""))
    head_no_query = F.substring_index(no_frag, "?", 1)
    with_auth = F.concat(scheme, F.lit("://"), host, F.when(path == "", F.lit("/")).otherwise(path), query)
    without_auth = F.concat(head_no_query, query)
    return F.when(no_frag.isNotNull(), F.when(has_auth, with_auth).otherwise(without_auth))


def fingerprint(url) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 canonical URL."""
    return F.sha1(F.encode(canonical(url), "UTF-8"))


def query_values(url, name: str) -> Column:
    """All non-empty values of one query parameter, percent-decoded with ``+`` as space.

    The query is the text after the first ``?`` and before any ``#``; pieces
    split on ``&`` and on the first ``=``. Names match exactly as written. A
    percent sign that starts no escape stays as it is.
    """
    query = F.regexp_extract(col_of(url), r"^[^?#]*\?([^#]*)", 1)
    start = f"{name}="
    named = F.filter(F.split(query, "&", -1),
                     lambda p: p.startswith(start) & (F.length(p) > len(start)))

    def decode(piece):
        value = F.substring(piece, len(start) + 1, 1 << 30)
        return F.url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))

    return F.transform(named, decode)


def listing_category(url) -> Column:
    """The ``filters`` value of a listing URL, or ``-`` when there is none."""
    return F.coalesce(F.get(query_values(url, "filters"), 0), F.lit("-"))


def listing_page(url) -> Column:
    """The ``page`` value as a whole number: 1 when absent, NULL when not a number."""
    value = F.get(query_values(url, "page"), 0)
    stripped = strip_ws(value)
    number = F.when(stripped.rlike(r"^[+-]?\d+$"), stripped.try_cast("int"))
    return F.when(value.isNull(), F.lit(1)).otherwise(number)


def host_of(url) -> Column:
    """The lower-cased host of an absolute URL."""
    return F.lower(F.regexp_extract(col_of(url), r"^[^:/?#]+://([^/?#]*)", 1))


def path_and_query(url) -> Column:
    """Path plus ``?`` and query if present; the fragment is left out."""
    url = col_of(url)
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    has_query = _present(url, 6)
    return F.concat(path, F.when(has_query, F.concat(F.lit("?"), _part(url, 7))).otherwise(F.lit("")))


# ---------------------------------------------------------------------------
# Staged forms. Each step reads plain columns written by the step before, so
# the optimizer keeps every regular expression evaluated once per row
# instead of inlining whole sub-expressions into each place that uses them.

_RESOLVE_TEMPS = ["_u_r", "_u_rs", "_u_rsch", "_u_ra", "_u_rauth", "_u_rpath", "_u_rq",
                  "_u_rquery", "_u_rf", "_u_rfrag", "_u_bsch", "_u_ba", "_u_bauth", "_u_bpath",
                  "_u_bq", "_u_bquery", "_u_keep", "_u_raw", "_u_path"]


def with_resolved(df, base: str, href: str, out: str, strip: bool = True):
    """Add ``out``: ``href`` (stripped when ``strip``) resolved against ``base`` by RFC 3986."""
    ref = strip_ws(F.col(href)) if strip else F.col(href)
    df = df.withColumn("_u_r", ref)
    r, b = F.col("_u_r"), F.col(base)
    df = df.withColumns({
        "_u_rs": _present(r, 1), "_u_rsch": _part(r, 2), "_u_ra": _present(r, 3),
        "_u_rauth": _part(r, 4), "_u_rpath": _part(r, 5), "_u_rq": _present(r, 6),
        "_u_rquery": _part(r, 7), "_u_rf": _present(r, 8), "_u_rfrag": _part(r, 9),
        "_u_bsch": _part(b, 2), "_u_ba": _present(b, 3), "_u_bauth": _part(b, 4),
        "_u_bpath": _part(b, 5), "_u_bq": _present(b, 6), "_u_bquery": _part(b, 7),
    })
    c = F.col
    own_path = ~c("_u_rs") & ~c("_u_ra")
    keep_base = own_path & (c("_u_rpath") == "")
    merged = F.when(c("_u_ba") & (c("_u_bpath") == ""), F.concat(F.lit("/"), c("_u_rpath"))).otherwise(
        F.concat(F.regexp_extract(c("_u_bpath"), r"(?s)^(.*/)", 1), c("_u_rpath")))
    raw = (F.when(~own_path | c("_u_rpath").startswith("/"), c("_u_rpath")).otherwise(merged))
    df = df.withColumns({"_u_keep": keep_base, "_u_raw": raw})
    df = df.withColumn("_u_path", F.when(c("_u_keep"), c("_u_bpath"))
                       .otherwise(remove_dot_segments(c("_u_raw"))))
    scheme = F.when(c("_u_rs"), c("_u_rsch")).otherwise(c("_u_bsch"))
    auth_present = F.when(c("_u_rs") | c("_u_ra"), c("_u_ra")).otherwise(c("_u_ba"))
    auth = F.when(c("_u_rs") | c("_u_ra"), c("_u_rauth")).otherwise(c("_u_bauth"))
    query_present = F.when(c("_u_keep") & ~c("_u_rq"), c("_u_bq")).otherwise(c("_u_rq"))
    query = F.when(c("_u_keep") & ~c("_u_rq"), c("_u_bquery")).otherwise(c("_u_rquery"))
    value = F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(auth_present, F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        c("_u_path"),
        F.when(query_present, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(c("_u_rf"), F.concat(F.lit("#"), c("_u_rfrag"))).otherwise(F.lit("")))
    return df.withColumn(out, F.when(c("_u_r").isNotNull(), value)).drop(*_RESOLVE_TEMPS)


_CANON_TEMPS = ["_c_nf", "_c_auth", "_c_scheme", "_c_host", "_c_path", "_c_rest", "_c_pieces",
                "_c_canon"]


def with_fingerprint(df, url: str, out: str, canonical_out: str | None = None):
    """Add ``out``: the SHA-1 of the canonical form of ``url`` (and the form itself)."""
    pattern = r"(?s)^([^:/?#]+)://([^/?]*)([^?]*)"
    c = F.col
    df = df.withColumn("_c_nf", F.substring_index(c(url), "#", 1))
    nf = c("_c_nf")
    df = df.withColumns({
        "_c_auth": nf.rlike(pattern),
        "_c_scheme": F.lower(F.regexp_extract(nf, pattern, 1)),
        "_c_host": F.lower(F.regexp_extract(nf, pattern, 2)),
        "_c_path": F.regexp_extract(nf, pattern, 3),
        "_c_rest": F.when(F.instr(nf, "?") > 0, F.substring(nf, F.instr(nf, "?") + 1, 1 << 30)),
    })
    df = df.withColumn("_c_pieces", F.array_sort(F.filter(
        F.split(F.coalesce(c("_c_rest"), F.lit("")), "&", -1), lambda p: p != "")))
    query = F.when(F.size("_c_pieces") > 0,
                   F.concat(F.lit("?"), F.array_join("_c_pieces", "&"))).otherwise(F.lit(""))
    with_auth = F.concat(c("_c_scheme"), F.lit("://"), c("_c_host"),
                         F.when(c("_c_path") == "", F.lit("/")).otherwise(c("_c_path")), query)
    without_auth = F.concat(F.substring_index(nf, "?", 1), query)
    df = df.withColumn("_c_canon", F.when(nf.isNotNull(),
                                          F.when(c("_c_auth"), with_auth).otherwise(without_auth)))
    df = df.withColumn(out, F.sha1(F.encode(c("_c_canon"), "UTF-8")))
    if canonical_out:
        df = df.withColumn(canonical_out, c("_c_canon"))
    return df.drop(*_CANON_TEMPS)
