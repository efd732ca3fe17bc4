"""Credentials in texts, judged by how widely the corpus repeats them.

A key that many owners publish, or that one owner copies into many repositories,
is a documentation example; one that is found in few places looks live. Candidate strings are hashed, counted over the
distinct repositories and owners that hold them, and the counts go back to
every place a string was found. All work is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import read_corpus, saved

# Kinds in order, each with its pattern and the group that holds the value.
# Matches are found from the left without overlap.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
# A match with a shorter value is taken up like any other, but doesn't count.
LEAST_VALUE = 6
# Mixed-case strings with digits and no key word near them count only if they are live.
LOOSE_KIND = "loose"
LOOSE_PATTERN = r"[A-Za-z0-9_+/-]{24,}"
LOOSE_PARTS = ("[a-z]", "[A-Z]", "[0-9]")
# Strings found with more owners or in more repositories than this are examples.
LIVE_OWNERS = 2
LIVE_REPOSITORIES = 3
REDACTED = "[secret]"

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,hash:bigint>"


def _matches(text: Column, pattern: str, group: int, rank: int, kind: str) -> Column:
    """Spans of all matches, in code points, with the hash and length of the value.

    The text between matches comes from splitting at the same pattern, so the
    running lengths of gaps and matches give every start.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(match["value"]).alias("hash"),
                        match["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    empty = F.struct(F.lit(0).cast("long").alias("at"), F.expr(
        "cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint,hash:bigint,value:string>>)"
    ).alias("spans"))
    return F.filter(F.aggregate(found, empty, add)["spans"], lambda s: s["value"].isNotNull())


def _spans(text: Column, pattern: str, group: int, rank: int, kind: str,
           counts: Callable[[Column], Column]) -> Column:
    """The matches that count. Texts without any match, nearly all, skip the search for places."""
    spans = F.filter(_matches(text, pattern, group, rank, kind), counts)
    fields = ("start", "rank", "kind", "end", "hash")
    return F.when(text.rlike(pattern), F.transform(
        spans, lambda s: F.struct(*[s[c].alias(c) for c in fields]))).otherwise(
            F.expr(f"cast(array() as array<{SPAN}>)"))


def _base(text: Column) -> Column:
    return F.concat(*[_spans(text, pattern, group, rank, kind,
                             lambda s: F.length(s["value"]) >= LEAST_VALUE)
                      for rank, (kind, (pattern, group)) in enumerate(KINDS.items())])


def _loose(text: Column, base: Column) -> Column:
    def counts(span: Column) -> Column:
        lower, upper, digit = [span["value"].rlike(part) for part in LOOSE_PARTS]
        touches = F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return lower & upper & digit & ~touches

    return _spans(text, LOOSE_PATTERN, 0, len(KINDS), LOOSE_KIND, counts)


def find_secrets(documents: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang"),
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents`` and their ``secrets``.

    ``secrets`` is an array of ``start``, ``rank`` (order of the kind), ``kind``,
    ``end``, ``hash`` and ``live``, by start and kind; positions are code
    points, the end exclusive. Base kinds always stay, live or not; loose
    strings are in the result only if they are live.

    A NULL or empty text has an empty array. NULL owners count as one owner.
    Repeated rows each get a row. An existing ``secrets`` column is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in keep if c != "secrets"]
    staged = (documents.withColumn("_base", _base(text)).withColumn("_loose", _loose(text, F.col("_base")))
              .select(*kept, F.xxhash64(F.col(owner)).alias("_owner"),
                      F.xxhash64(*repository).alias("_repository"),
                      F.concat("_base", "_loose").alias("_found"),
                      F.monotonically_increasing_id().alias("_row")))
    staged = saved(staged, "secrets")
    places = (staged.where(F.size("_found") > 0)
              .select("_row", "_owner", "_repository", F.explode("_found").alias("span"))
              .withColumn("hash", F.col("span.hash")))
    # Distinct rows combine before each shuffle, however often a string is copied.
    owners = (places.select("hash", "_owner", "_repository").distinct()
              .groupBy("hash", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = (places.join(owners, "hash").where(live | (F.col("span.kind") != LOOSE_KIND))
              .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("span.*", live.alias("live")))).alias("secrets")))
    empty = F.expr("cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint,hash:bigint,live:boolean>>)")
    clean = staged.where(F.size("_found") == 0).select(*kept, empty.alias("secrets"))
    dirty = staged.where(F.size("_found") > 0).join(judged, "_row", "left").select(
        *kept, F.coalesce("secrets", empty).alias("secrets"))
    return clean.union(dirty)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with each found secret in ``text`` replaced by ``[secret]``.

    Spans that overlap become one mark. All other columns stay as they are,
    but for ``n_chars``, which follows the new text if it is there.
    """
    def add(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), (state["at"] + 1).cast("int"),
                             F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= state["at"], F.concat(before, F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], mark).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    found = find_secrets(documents, keep=tuple(documents.columns))
    done = F.aggregate("secrets", start, add, lambda s: F.concat(
        s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    changed = F.size("secrets") > 0
    result = found.withColumn("_text", F.when(changed, done).otherwise(F.col("text")))
    columns = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(changed, F.length("_text")).otherwise(F.col("n_chars")).cast(
            documents.schema["n_chars"].dataType)
    return result.select(*[columns.get(c, F.col(c)).alias(c) for c in documents.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base spans, and all spans."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))

    def number(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    base = F.filter("secrets", lambda s: s["kind"] != LOOSE_KIND)
    return found.select(
        "doc_id", *[number(of_kind(kind)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"), number(lambda s: ~s["live"]).alias("n_examples"))
