"""Cleaning rules against plain-Python references, on the tables and on odd rows."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

import brute
from listingflow.operators import clean as clean_ops
from listingflow.plans import cleaning

WS = brute.WS
EMAIL = re.compile(r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+(?:\.[a-z0-9!#$%&'*+/=?^_`{|}~-]+)*@"
                   r"(?:[a-z0-9](?:[a-z0-9-]*[a-z0-9])?\.)+[a-z0-9](?:[a-z0-9-]*[a-z0-9])?")
PHONE = re.compile(r"\+?\d{1,4}[-.\s]?\(?\d{1,3}\)?[-.\s]?(?:\d[-.\s]?){7,13}\d")
AS_OF = dt.datetime(2026, 12, 28, 12, 0)
MONTHS = {"jan": 1, "januari": 1, "feb": 2, "februari": 2, "mar": 3, "mars": 3, "apr": 4,
          "april": 4, "maj": 5, "jun": 6, "juni": 6, "jul": 7, "juli": 7, "aug": 8,
          "augusti": 8, "sep": 9, "sept": 9, "september": 9, "okt": 10, "oktober": 10,
          "nov": 11, "november": 11, "dec": 12, "december": 12}
WORDS = {"idag": 0, "i dag": 0, "igår": -1, "i går": -1, "förrgår": -2, "i förrgår": -2,
         "imorgon": 1, "i morgon": 1}


def py_text(nodes):
    if nodes is None or len(nodes) == 0:
        return None
    return "\n".join(n.strip(WS) for n in nodes if n is not None).lower()


def py_emails(text):
    out = []
    for token in text.split():
        if len(token) <= 512:
            out += EMAIL.findall(token)
    return out


def py_date(value):
    if value is None:
        return None
    t = re.sub(f"[{re.escape(WS)}]+", " ", value.strip(WS)).lower()
    time = r"(?:[01]?\d|2[0-3]):[0-5]\d"
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[t ]" + time
                     + r"(?::[0-5]\d(?:\.\d+)?)?(?: ?(?:z|[+-]\d{2}(?::?\d{2})?))?)?", t, re.A)
    try:
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"(\d{1,2}) ([a-zåäö]+)\.?(?: (\d{4}))?(?: " + time + ")?", t, re.A)
        if m and m[2] in MONTHS:
            return dt.date(int(m[3]) if m[3] else AS_OF.year, MONTHS[m[2]], int(m[1]))
    except ValueError:
        return None
    m = re.fullmatch(r"(i dag|idag|i går|igår|i förrgår|förrgår|i morgon|imorgon)(?: " + time + ")?", t)
    if m:
        return AS_OF.date() + dt.timedelta(days=WORDS[m[1]])
    m = re.fullmatch(r"(?:för )?(\d{1,5}) (dag|dagar|vecka|veckor) sedan", t, re.A)
    if m:
        n = int(m[1]) * (7 if m[2].startswith("veck") else 1)
        return AS_OF.date() - dt.timedelta(days=n)
    return None


def _records(data_dir):
    return pd.read_parquet(f"{data_dir}/job_records.parquet").drop_duplicates("record_id")


FOLDERS = ["mid_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_emails_and_phones(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    recs = _records(data_dir)
    want_e, want_p = {}, {}
    for r in recs.itertuples():
        nodes = None if r.description is None else list(r.description)
        if nodes is None or not any(n is not None for n in nodes):
            continue
        text = py_text(nodes)
        want_e[r.record_id] = py_emails(text)
        want_p[r.record_id] = PHONE.findall(text)
    got_e = {r[0]: list(r[1]) for r in cleaning.extract_emails(spark, data_dir).collect()}
    got_p = {r[0]: list(r[1]) for r in cleaning.extract_phones(spark, data_dir).collect()}
    assert got_e == want_e
    assert got_p == want_p


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for r in _records(data_dir).itertuples():
        nodes = None if r.description is None else list(r.description)
        text = py_text(nodes)
        summary = None
        if text:
            parts = []
            emails, phones = py_emails(text), PHONE.findall(text)
            if emails:
                parts.append("Email: " + ", ".join(emails))
            if phones:
                parts.append("Phones: " + ", ".join(phones))
            summary = "\n".join(parts) or None
        want[r.record_id] = summary
    got = dict(cleaning.summarize_contacts(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_dates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {r.record_id: (py_date(r.published_date), py_date(r.apply_date))
            for r in _records(data_dir).itertuples()}
    got = {r[0]: (r[1], r[2]) for r in cleaning.normalize_dates(spark, data_dir).collect()}
    assert got == want


DATE_CASES = [
    ("3 maj", dt.date(2026, 5, 3)), ("3 okt.", dt.date(2026, 10, 3)),
    ("3 oktober 2025", dt.date(2025, 10, 3)), ("2026-11-09T23:59:00+01:00", dt.date(2026, 11, 9)),
    ("2026-11-09", dt.date(2026, 11, 9)), ("idag 10:30", dt.date(2026, 12, 28)),
    ("i går", dt.date(2026, 12, 27)), ("förrgår", dt.date(2026, 12, 26)),
    ("i morgon", dt.date(2026, 12, 29)), ("för 5 dagar sedan", dt.date(2026, 12, 23)),
    ("2 veckor sedan", dt.date(2026, 12, 14)), ("Löpande", None), ("Snarast", None),
    ("31 februari", None), ("maj 2026", None), ("3/11", None), ("", None), (None, None),
    ("  3 MAJ ", dt.date(2026, 5, 3)), ("1 dag sedan", dt.date(2026, 12, 27)),
]


def test_date_grammar_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATE_CASES)],
                               "i int, published_date string")
    df = df.withColumn("apply_date", df["published_date"])
    got = dict((r["i"], r["published_date"])
               for r in clean_ops.normalize_dates(df, AS_OF).collect())
    assert [got[i] for i in range(len(DATE_CASES))] == [want for _, want in DATE_CASES]


def test_cleaning_golden_rows(spark):
    # Made-up rows for the test: blank and padded values, NULL list elements.
    rows = [
        (1, 31, "  https://x.test/a ", "  ", "ACME ", None, " 040  12 34 ",
         ["a", "  ", None], [" a ", " ", None, " b"], "Info@X.test"),
        (2, 31, "", "", "", "", "", [], [], ""),
        (3, 31, None, None, None, None, None, None, None, None),
    ]
    schema = ("record_id long, batch_id int, url string, title string, company string, "
              "location string, phone string, category array<string>, "
              "description array<string>, email string")
    df = spark.createDataFrame(rows, schema)
    df = df.selectExpr("*", "cast(null as string) job_type", "cast(null as string) published_date",
                       "cast(null as string) apply_date")
    out = {r["record_id"]: r for r in clean_ops.clean_jobs(df, AS_OF).collect()}
    assert out[1]["url"] == "https://x.test/a"
    assert out[1]["title"] == ""
    assert out[1]["company"] == "ACME"
    assert out[1]["phone"] == "040--12-34"
    assert out[1]["category"] == "a, "
    assert out[1]["description"] == "a\n\nb"
    assert out[1]["email"] == "Info@X.test"
    assert out[1]["processed_date"] == AS_OF
    assert out[2]["url"] is None and out[2]["category"] is None and out[2]["description"] is None
    assert out[3]["additional_contacts"] is None
    valid = {r["record_id"] for r in clean_ops.valid_jobs(df).collect()}
    assert valid == {1}


def test_cleaning_keeps_one_copy_of_a_repeated_record(spark):
    """With and without copies a record is cleaned alike, whatever its description holds."""
    descriptions = [None, [], [None], [""], [" ", " Ring 070-123 45 67 "], ["Mail A@b.se", None, "+46 (8) 123 456 78"]]
    wanted = [None, None, None, None, "Phones: 070-123 45 67", "Email: a@b.se\nPhones: +46 (8) 123 456 78"]
    rows = [(i, None, d) for i, d in enumerate(descriptions)]
    columns = [f"cast(null as string) {c}" for c in (
        "url", "title", "company", "location", "phone", "email", "job_type", "published_date", "apply_date")]
    df = spark.createDataFrame(rows + rows[::2], "record_id long, batch_id int, description array<string>").selectExpr(
        "*", "cast(null as array<string>) category", *columns)
    once = clean_ops.clean_jobs(df, AS_OF, one_per="record_id")
    assert [r.additional_contacts for r in once.orderBy("record_id").collect()] == wanted
    every = clean_ops.clean_jobs(df, AS_OF)
    assert every.columns == once.columns and every.count() == 9
    assert set(every.collect()) == set(once.collect())
