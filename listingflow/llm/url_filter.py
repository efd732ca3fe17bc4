"""URL allow and block lists as a sorted digest array.

A rule names a host and a path prefix and covers the host's subdomains. All
rules lie in one file: their 64-bit digests in ascending order, then the rules'
own texts. Executors map the file into memory, look up a batch of candidate
keys with one binary search each, and compare the stored text before a match
counts, so a digest collision can't block a page.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import read_corpus

BLOCK, ALLOW = "block", "allow"

# (verdict, host and path prefix): the crawl policy of the site list.
POLICY = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def _split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.translate(_LOWER), slash + path


# A-Z to a-z; other letters stay as they are.
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def write_rule_file(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write ``(verdict, rule)`` pairs as one file that ``RuleFile`` maps.

    A rule given twice counts once; if it is both allowed and blocked, it blocks.
    """
    verdicts: dict[str, str] = {}
    for verdict, rule in rules:
        host, prefix = _split_rule(rule)
        if verdicts.get(host + prefix) != BLOCK:
            verdicts[host + prefix] = verdict
    texts = sorted(verdicts, key=lambda rule: xxhash.xxh3_64_intdigest(rule.encode()))
    stored = [rule.encode() for rule in texts]
    digests = np.array([xxhash.xxh3_64_intdigest(rule) for rule in stored], np.uint64)
    ends = np.cumsum([0, *map(len, stored)]).astype(np.uint64)
    allows = np.array([verdicts[rule] == ALLOW for rule in texts], np.uint64)
    # Lengths of path prefixes that occur; only those are worth a look-up.
    lengths = np.unique([len(_split_rule(rule)[1]) for rule in texts]).astype(np.uint64)
    head = np.array([len(texts), len(lengths)], np.uint64)
    with open(path, "wb") as out:
        for part in (head, digests, ends, allows, lengths):
            out.write(part.tobytes())
        out.write(b"".join(stored))


class RuleFile:
    """A mapped rule file with vectorised look-ups."""

    def __init__(self, path: str):
        numbers = np.memmap(path, np.uint64, "r", shape=(os.path.getsize(path) // 8,))
        n, n_lengths = int(numbers[0]), int(numbers[1])
        parts = np.split(numbers[2:3 * n + 3 + n_lengths], [n, 2 * n + 1, 3 * n + 1])
        self.digests, self.ends, self.allows, lengths = parts
        self.lengths = [int(x) for x in lengths]
        self.texts = np.memmap(path, np.uint8, "r", offset=8 * (3 * n + 3 + n_lengths)) if n else None

    def find(self, keys: list[str]) -> np.ndarray:
        """The index of each key's rule, or -1."""
        found = np.full(len(keys), -1)
        if not keys or not len(self.digests):
            return found
        stored = [key.encode() for key in keys]
        wanted = np.fromiter(map(xxhash.xxh3_64_intdigest, stored), np.uint64, len(stored))
        at = np.searchsorted(self.digests, wanted)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            place = int(at[i])
            while place < len(self.digests) and self.digests[place] == wanted[i]:
                if self.text(place).encode() == stored[i]:
                    found[i] = place
                    break
                place += 1
        return found

    def text(self, place: int) -> str:
        return self.texts[int(self.ends[place]):int(self.ends[place + 1])].tobytes().decode()

    def judge(self, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        """The longest fitting rule of each URL and its verdict; no rule allows."""
        keys, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            while host:
                for length in self.lengths:
                    if length <= len(path):
                        keys.append(host + path[:length])
                        owners.append(i)
                host = host.partition(".")[2]
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [ALLOW] * len(hosts)
        places = self.find(keys)
        for k in np.flatnonzero(places >= 0):
            i, rule = owners[k], keys[k]
            if rules[i] is None or len(rule) > len(rules[i]):
                rules[i] = rule
                verdicts[i] = ALLOW if self.allows[places[k]] else BLOCK
        return pd.DataFrame({"rule": rules, "verdict": verdicts})


@lru_cache(maxsize=8)
def _mapped(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    Columns of those names are replaced. The longest fitting rule decides; a
    URL that no rule fits is allowed, with a NULL rule. NULL URLs and those
    without ``://`` have an empty host and path, which no rule fits.

    ``rules`` are a site policy, not crawl data: they pass through the driver,
    and Spark's file distribution copies the mapped file to every executor once.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-rules-")
    path = os.path.join(folder, name)
    write_rule_file(rules, path)
    pages.sparkSession.sparkContext.addFile(path)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return _mapped(name).judge(hosts, paths)

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return split.select("*", judge("host", "path").alias("_found")).select(
        *kept, "host", "path", "_found.rule", "_found.verdict")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy's verdict on the URL of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, POLICY).drop("url")
