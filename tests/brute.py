"""Plain-Python versions of the page rules, written independently of the
Spark code, used as brute-force references in tests."""

from __future__ import annotations

import hashlib
import json
import re
from html.parser import HTMLParser
from urllib.parse import unquote

WS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children = []  # Node or str

    @property
    def classes(self):
        return set((self.attrs.get("class") or "").split())

    def walk(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def text(self):
        out = []
        for child in self.children:
            out.append(child if isinstance(child, str) else child.text())
        return "".join(out)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d.setdefault(k, v)
        node = Node(tag, d, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        d = {}
        for k, v in attrs:
            d.setdefault(k, v)
        self.cur.children.append(Node(tag, d, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def tree(html):
    b = TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def inside(node, tag, classes):
    return any(a.tag == tag and classes <= a.classes for a in node.ancestors())


def select_links(root, outer_tag, outer_classes):
    return [n for n in root.walk() if n.tag == "a" and inside(n, outer_tag, outer_classes)]


def remove_dot_segments(path):
    """RFC 3986 section 5.2.4, transcribed from the RFC's buffer algorithm."""
    inp, out = path, ""
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = "/" + inp[3:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = "/" + inp[4:]
            out = out[:out.rfind("/")] if "/" in out else ""
        elif inp == "/..":
            inp = "/"
            out = out[:out.rfind("/")] if "/" in out else ""
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            nxt = inp.find("/", start)
            seg = inp if nxt < 0 else inp[:nxt]
            out += seg
            inp = "" if nxt < 0 else inp[nxt:]
    return out


URI = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$", re.S)


def split(uri):
    m = URI.match(uri)
    return (m.group(2), m.group(4) if m.group(3) else None, m.group(5),
            m.group(7) if m.group(6) else None, m.group(9) if m.group(8) else None)


def resolve(base, ref):
    """RFC 3986 section 5.2.2 (strict) and 5.3."""
    if ref is None:
        return None
    bs, ba, bp, bq, _ = split(base)
    rs, ra, rp, rq, rf = split(ref)
    if rs is not None:
        ts, ta, tp, tq = rs, ra, remove_dot_segments(rp), rq
    else:
        if ra is not None:
            ta, tp, tq = ra, remove_dot_segments(rp), rq
        else:
            if rp == "":
                tp, tq = bp, (rq if rq is not None else bq)
            else:
                if rp.startswith("/"):
                    tp = remove_dot_segments(rp)
                else:
                    merged = ("/" + rp) if (ba is not None and bp == "") else bp[:bp.rfind("/") + 1] + rp
                    tp = remove_dot_segments(merged)
                tq = rq
            ta = ba
        ts = bs
    out = ""
    if ts is not None:
        out += ts + ":"
    if ta is not None:
        out += "//" + ta
    out += tp
    if tq is not None:
        out += "?" + tq
    if rf is not None:
        out += "#" + rf
    return out


def canonical(url):
    nf = url.split("#", 1)[0]
    head, _, query = nf.partition("?")
    pieces = sorted(p for p in query.split("&") if p) if "?" in nf else []
    q = ("?" + "&".join(pieces)) if pieces else ""
    m = re.match(r"^([^:/?#]+)://(.*)$", head, re.S)
    if not m:
        return head + q
    scheme, rest = m.group(1), m.group(2)
    host, slash, path = rest.partition("/")
    path = slash + path
    return f"{scheme.lower()}://{host.lower()}{path or '/'}{q}"


def fingerprint(url):
    return hashlib.sha1(canonical(url).encode("utf-8")).hexdigest()


def query_first(url, name):
    head = url.split("#", 1)[0]
    for piece in head.split("?", 1)[1].split("&") if "?" in head else []:
        key, _, value = piece.partition("=")
        if key == name and value:
            return unquote(value.replace("+", " "))
    return None


def listing_category(url):
    return query_first(url, "filters") or "-"


def listing_page(url):
    v = query_first(url, "page")
    if v is None:
        return 1
    v = v.strip(WS)
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 else None


def with_sort(url):
    return url + ("&sort=PUBLISHED" if "?" in url.split("#", 1)[0] else "?sort=PUBLISHED")


def page_record(html):
    """Fields of one page by the site profile."""
    root = tree(html) if html is not None else Node("#root", {}, None)
    cats = [a.attrs.get("href") for a in select_links(root, "li", {"nav", "category"})]
    ads = [a.attrs.get("href") for a in select_links(root, "div", {"card", "ad"})]
    steps = [n for n in root.walk() if n.tag == "a" and {"pager", "step"} <= n.classes]
    numbers = select_links(root, "div", {"pager", "numbers"})
    dates = [n for n in root.walk() if n.tag == "p" and {"meta", "date"} <= n.classes]
    data = [n for n in root.walk() if n.attrs.get("id") == "__NEXT_DATA__"]
    bodies = [n for n in root.walk() if n.tag == "div" and {"ad", "body"} <= n.classes]
    nodes = None
    if bodies:
        nodes = []

        def collect(node):
            for child in node.children:
                if isinstance(child, Node):
                    for grand in child.children:
                        if isinstance(grand, str):
                            nodes.append(grand)
                        else:
                            collect_el(grand)

        def collect_el(el):
            for child in el.children:
                if isinstance(child, str):
                    nodes.append(child)
                else:
                    collect_el(child)

        collect(bodies[0])
    return {
        "cats": cats, "ads": ads,
        "step": steps[-1].attrs.get("href") if steps else None, "has_step": bool(steps),
        "count": numbers[-1].text() if numbers else None,
        "date": dates[-1].text() if dates else None,
        "data": data[0].text() if data else None,
        "nodes": nodes,
    }


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _ordered(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return list(pairs)


def parse_status(payload):
    """(status, entity_key, found, entity) of an ad page's embedded data."""
    if payload is None:
        return "no_payload", None, False, None
    try:
        doc = json.loads(payload, object_pairs_hook=_ordered)
    except ValueError:
        return "bad_json", None, False, None
    if not doc:
        return "no_entity", None, False, None
    node = doc
    if not isinstance(node, list) or (node and not isinstance(node[0], tuple)):
        return "bad_shape", None, False, None
    state = None
    for key in ["props", "pageProps", "initialApolloState", "ROOT_QUERY"]:
        d = dict(node)
        if key not in d:
            return "missing_key", None, False, None
        node = d[key]
        if not (isinstance(node, list) and all(isinstance(x, tuple) for x in node)):
            return "bad_shape", None, False, None
        if key == "initialApolloState":
            state = dict(node)
    ref = None
    for _, value in node:
        if isinstance(value, list) and all(isinstance(x, tuple) for x in value):
            r = dict(value).get("__ref")
            if isinstance(r, str) and r:
                ref = r
                break
    if ref is None:
        return "no_entity", None, False, None
    if ref not in state:
        return "missing_key", ref, False, None
    entity = state[ref]
    if not entity:
        return "no_entity", ref, True, None
    if not (isinstance(entity, list) and all(isinstance(x, tuple) for x in entity)):
        return "bad_shape", ref, True, None
    return "ok", ref, True, dict(entity)
