"""The one pass over page HTML.

Spark's ``xpath`` needs well-formed XML, which captured pages are not, so the
pages go once through the standard library's tolerant ``html.parser`` inside
an Arrow UDF, a few pages at a time. Each page yields the handful of fields the site
profile names; everything after this pass is built-in Spark.

Only the ``html`` column crosses into Python; the other columns of a row stay
in the JVM.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.session import ship_package

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


@dataclass(frozen=True)
class SiteProfile:
    """Selectors of one site: element name and the classes it must carry."""

    category_item: tuple = ("li", frozenset({"nav", "category"}))
    ad_card: tuple = ("div", frozenset({"card", "ad"}))
    page_numbers: tuple = ("div", frozenset({"pager", "numbers"}))
    page_step: tuple = ("a", frozenset({"pager", "step"}))
    card_date: tuple = ("p", frozenset({"meta", "date"}))
    ad_body: tuple = ("div", frozenset({"ad", "body"}))
    data_id: str = "__NEXT_DATA__"


DEFAULT_PROFILE = SiteProfile()

PAGE_FIELDS = T.StructType([
    T.StructField("category_hrefs", T.ArrayType(T.StringType())),
    T.StructField("ad_hrefs", T.ArrayType(T.StringType())),
    T.StructField("page_count_text", T.StringType()),
    T.StructField("has_step", T.BooleanType()),
    T.StructField("step_href", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("has_data", T.BooleanType()),
    T.StructField("data_text", T.StringType()),
    T.StructField("description_nodes", T.ArrayType(T.StringType())),
])

_TEXTS = pa.list_(pa.string())
_ARROW_TYPES = {"category_hrefs": _TEXTS, "ad_hrefs": _TEXTS, "description_nodes": _TEXTS,
                "has_step": pa.bool_(), "has_data": pa.bool_()}
PAGE_ARROW = pa.struct([(f.name, _ARROW_TYPES.get(f.name, pa.string())) for f in PAGE_FIELDS.fields])

# Pages whose fields are held as Python objects at the same time.
PAGES_AT_ONCE = 64


def _matches(tag, classes, selector) -> bool:
    name, wanted = selector
    return tag == name and wanted <= classes


LISTS = frozenset({"ul", "ol", "menu"})
PARAGRAPH_SCOPES = frozenset({"button", "table", "td", "th", "caption", "object", "template"})
# Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset({
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "ul",
})


class _PageParser(HTMLParser):
    """Collects the profile's fields while tracking the open-element stack."""

    def __init__(self, profile: SiteProfile):
        super().__init__(convert_charrefs=True)
        self.p = profile
        self.stack = []  # (tag, selector flags, text collectors) per open element
        self.open = Counter()    # open elements by name
        self.listening = []      # text lists of open elements, outermost first
        self.in_category = 0
        self.in_card = 0
        self.in_numbers = 0
        self.body_depth = None   # stack depth of the first ad body, while open
        self.body_done = False
        self.category_hrefs = []
        self.ad_hrefs = []
        self.number_text = None
        self.has_step = False
        self.step_href = None
        self.date_text = None
        self.has_data = False
        self.data_text = None
        self.nodes = None

    def parse_html_declaration(self, i):
        """Read a marked section such as ``<![foo[bar]]>`` as a comment, as browsers do."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _close_implied(self, tag):
        """Close what the new element ends without an end tag: a list item or a paragraph."""
        ended, scope = ("li", LISTS) if tag == "li" else ("p", PARAGRAPH_SCOPES)
        if not self.open[ended] or (tag != "li" and tag not in ENDS_PARAGRAPH):
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == ended:
                while len(self.stack) > i:
                    self._pop()
                return
            if self.stack[i][0] in scope:
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        attrs_d = {}
        for key, value in attrs:
            attrs_d.setdefault(key, value)
        classes = frozenset((attrs_d.get("class") or "").split())
        roles = []
        if tag == "a":
            if self.in_category:
                self.category_hrefs.append(attrs_d.get("href"))
            if self.in_card:
                self.ad_hrefs.append(attrs_d.get("href"))
            if self.in_numbers:
                self.number_text = []
                roles.append(("number", self.number_text))
            if _matches(tag, classes, self.p.page_step):
                self.has_step = True
                self.step_href = attrs_d.get("href")
        if _matches(tag, classes, self.p.card_date):
            self.date_text = []
            roles.append(("date", self.date_text))
        if attrs_d.get("id") == self.p.data_id and not self.has_data:
            self.has_data = True
            self.data_text = []
            roles.append(("data", self.data_text))
        if tag in VOID_ELEMENTS:
            return
        flags = (_matches(tag, classes, self.p.category_item),
                 _matches(tag, classes, self.p.ad_card),
                 _matches(tag, classes, self.p.page_numbers))
        self.in_category += flags[0]
        self.in_card += flags[1]
        self.in_numbers += flags[2]
        self.stack.append((tag, flags, roles))
        self.open[tag] += 1
        self.listening += [pieces for _, pieces in roles]
        if (self.body_depth is None and not self.body_done
                and _matches(tag, classes, self.p.ad_body)):
            self.body_depth = len(self.stack)
            self.nodes = []

    def handle_startendtag(self, tag, attrs):
        saved = len(self.stack)
        self.handle_starttag(tag, attrs)
        while len(self.stack) > saved:
            self._pop()

    def _pop(self):
        tag, flags, roles = self.stack.pop()
        self.open[tag] -= 1
        del self.listening[len(self.listening) - len(roles):]
        self.in_category -= flags[0]
        self.in_card -= flags[1]
        self.in_numbers -= flags[2]
        if self.body_depth is not None and len(self.stack) < self.body_depth:
            self.body_depth = None
            self.body_done = True

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        for pieces in self.listening:
            pieces.append(data)
        if self.body_depth is not None and len(self.stack) > self.body_depth:
            self.nodes.append(data)

    def result(self) -> dict:
        number = "".join(self.number_text) if self.number_text is not None else None
        date = "".join(self.date_text) if self.date_text is not None else None
        data = "".join(self.data_text) if self.data_text is not None else None
        return {
            "category_hrefs": self.category_hrefs,
            "ad_hrefs": self.ad_hrefs,
            "page_count_text": number,
            "has_step": self.has_step,
            "step_href": self.step_href,
            "date_text": date,
            "has_data": self.has_data,
            "data_text": data,
            "description_nodes": self.nodes,
        }


EMPTY_PAGE = {
    "category_hrefs": [], "ad_hrefs": [], "page_count_text": None, "has_step": False,
    "step_href": None, "date_text": None, "has_data": False, "data_text": None,
    "description_nodes": None,
}


def parse_page(html: str | None, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Read the profile's fields from one page; a NULL page gives empty fields."""
    if html is None:
        return dict(EMPTY_PAGE)
    parser = _PageParser(profile)
    parser.feed(html)
    parser.close()
    return parser.result()


def parse_batches(batches: Iterator[pa.Array], profile: SiteProfile = DEFAULT_PROFILE) -> Iterator[pa.Array]:
    """The page fields of each batch of pages, given out in pieces.

    A worker's memory depends on a piece, not on how many pages a batch holds.
    """
    for pages in batches:
        for start in range(0, len(pages), PAGES_AT_ONCE):
            piece = pages.slice(start, PAGES_AT_ONCE)
            yield pa.array([parse_page(page.as_py(), profile) for page in piece], PAGE_ARROW)


def page_fields(html_col, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The struct of page fields for an HTML column, computed in Arrow batches."""

    @F.arrow_udf(PAGE_FIELDS)
    def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_batches(batches, profile)

    # The parse is pure, but declaring it non-deterministic keeps the
    # optimizer from copying the call into filters pushed below it, which
    # would parse every page twice.
    _parse = _parse.asNondeterministic()
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    col = F.col(html_col) if isinstance(html_col, str) else html_col
    return _parse(col)
