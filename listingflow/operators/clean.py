"""Validation and cleaning of raw job records.

All steps are row-wise column expressions, so cleaning needs no shuffle.
Raw records may be delivered more than once with the same ``record_id``;
``distinct_records`` keeps one copy, and callers project their few output
columns before it so that the shuffle carries narrow rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import contacts, dates, text

TEXT_FIELDS = ["url", "title", "company", "location", "job_type", "email"]

DEFAULT_AS_OF = dt.datetime(2026, 12, 28, 12, 0, 0)


def distinct_records(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id; repeated deliveries are identical copies."""
    return df.dropDuplicates([key])


def is_valid() -> F.Column:
    """A record is valid when url and title are neither NULL nor "", before trimming."""
    return text.non_empty("url") & text.non_empty("title")


def valid_jobs(records: DataFrame) -> DataFrame:
    """Keep records with a raw url and title; blank titles pass."""
    return records.where(is_valid())


def clean_text_fields(records: DataFrame, fields: Iterable[str] = TEXT_FIELDS) -> DataFrame:
    """Empty text becomes NULL; other text loses surrounding white space."""
    return records.withColumns({f: text.clean_text(f) for f in fields})


def flatten_categories(records: DataFrame) -> DataFrame:
    """Categories trimmed and joined with ", "; NULL for a NULL or empty list."""
    return records.withColumn("category", text.join_stripped("category", ", "))


def assemble_description(records: DataFrame) -> DataFrame:
    """Description nodes trimmed and joined with newlines."""
    return records.withColumn("description", text.join_stripped("description", "\n"))


def normalize_phones(records: DataFrame) -> DataFrame:
    """Phone trimmed, then each space turned into a hyphen."""
    return records.withColumn("phone", text.clean_phone("phone"))


def normalize_dates(records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Swedish or ISO publication and application date text into dates."""
    return dates.with_dates(records, {"published_date": "published_date",
                                      "apply_date": "apply_date"}, as_of)


def with_contact_lists(records: DataFrame, nodes: str = "description") -> DataFrame:
    """Adds ``emails`` and ``phones`` found in the description nodes."""
    body = contacts.description_text(nodes)
    return (records.withColumn("_body", body)
            .withColumns({"emails": contacts.find_emails("_body"),
                          "phones": contacts.find_phones("_body")})
            .drop("_body"))


def summarize_contacts(records: DataFrame, nodes: str = "description") -> DataFrame:
    """Adds ``additional_contacts``: labelled e-mail and phone lines, or NULL."""
    return (records.withColumn("_body", contacts.description_text(nodes))
            .withColumn("additional_contacts", contacts.contacts_from_text("_body"))
            .drop("_body"))


def stamp_processed(records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The processing time, to the second, as a zone-less timestamp."""
    return records.withColumn("processed_date",
                              dates.timestamp_literal(as_of))


Stage = Callable[[DataFrame], DataFrame]


def clean_jobs(records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
               stages: Iterable[Stage] = (), one_per: str | None = None) -> DataFrame:
    """The whole cleaning stage, giving the stored job shape.

    With ``one_per`` only one record of each value of that column is kept. What follows
    from other columns is added after that, so that the shuffle doesn't carry it. User
    ``stages`` then run in order; each takes and returns a DataFrame and may
    change or drop rows.
    """
    staged = records.withColumns({
        "_pub": dates.normalized("published_date"),
        "_apply": dates.normalized("apply_date"),
    })
    out = staged.select(
        "record_id", "batch_id",
        text.clean_text("url").alias("url"),
        text.clean_text("title").alias("title"),
        text.clean_text("company").alias("company"),
        dates.parse_swedish_date("_pub", as_of, is_normalized=True).alias("published_date"),
        dates.parse_swedish_date("_apply", as_of, is_normalized=True).alias("apply_date"),
        text.clean_text("location").alias("location"),
        text.join_stripped("category", ", ").alias("category"),
        text.clean_text("job_type").alias("job_type"),
        text.join_stripped("description", "\n").alias("description"),
        text.clean_phone("phone").alias("phone"),
        text.clean_text("email").alias("email"),
    )
    if one_per:
        out = distinct_records(out, one_per)
    searched = (out.withColumn("_body", contacts.description_text("description", is_joined=True))
                .withColumns({"_emails": contacts.find_emails("_body"), "_phones": contacts.find_phones("_body")}))
    out = searched.select(
        *out.drop("phone", "email").columns,
        dates.timestamp_literal(as_of).alias("processed_date"), "phone", "email",
        contacts.contacts_from_text("_body", "_emails", "_phones").alias("additional_contacts"))
    for stage in stages:
        out = out.transform(stage)
    return out
