"""Jobs over raw job records: validation and each cleaning rule.

Each job reads the ``job_records`` table under ``data_dir``, computes its few
output columns row by row, and only then keeps one copy per ``record_id``, so
the de-duplicating shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import contacts, dates, text
from listingflow.operators import clean
from listingflow.sources import tables

AS_OF = clean.DEFAULT_AS_OF


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.job_records(spark, data_dir)


def valid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a raw url and title, one per record id, values unchanged."""
    out = clean.valid_jobs(_records(spark, data_dir)).select("record_id", "batch_id", "url", "title")
    return clean.distinct_records(out)


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six plain text fields with empty made NULL and white space trimmed."""
    out = _records(spark, data_dir).select(
        "record_id", *[text.clean_text(c).alias(c) for c in clean.TEXT_FIELDS])
    return clean.distinct_records(out)


def flatten_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's category list as one ", "-joined value."""
    out = _records(spark, data_dir).select(
        "record_id", text.join_stripped("category", ", ").alias("category"))
    return clean.distinct_records(out)


def assemble_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's description nodes trimmed and joined by newlines."""
    out = _records(spark, data_dir).select(
        "record_id", text.join_stripped("description", "\n").alias("description"))
    return clean.distinct_records(out)


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone trimmed with spaces turned into hyphens."""
    out = _records(spark, data_dir).select("record_id", text.clean_phone("phone").alias("phone"))
    return clean.distinct_records(out)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication and application date text read into dates."""
    out = dates.with_dates(_records(spark, data_dir).select("record_id", "published_date", "apply_date"),
                           {"published_date": "published_date", "apply_date": "apply_date"}, AS_OF)
    return clean.distinct_records(out)


def _with_body(df: DataFrame) -> DataFrame:
    has_node = F.exists(F.col("description"), lambda n: n.isNotNull())
    return (df.where(F.coalesce(has_node, F.lit(False)))
            .withColumn("_body", contacts.description_text("description")))


def extract_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses found in each description, lower-cased, in order."""
    out = _with_body(_records(spark, data_dir)).select(
        "record_id", contacts.find_emails("_body").alias("emails"))
    return clean.distinct_records(out)


def extract_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone-like digit runs found in each description, verbatim, in order."""
    out = _with_body(_records(spark, data_dir)).select(
        "record_id", contacts.find_phones("_body").alias("phones"))
    return clean.distinct_records(out)


def summarize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled contact lines of each description, or NULL."""
    out = (_records(spark, data_dir)
           .withColumn("_body", contacts.description_text("description"))
           .select("record_id", contacts.contacts_from_text("_body").alias("additional_contacts")))
    return clean.distinct_records(out)


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning stage over every record, before de-duplication by URL."""
    return clean.clean_jobs(_records(spark, data_dir), AS_OF, one_per="record_id")


def _clean_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL ELSE trim({col}, {WS}) END"


def _join_sql(col: str, sep: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR len({col}) = 0 THEN NULL ELSE array_to_string("
            f"list_transform(list_filter({col}, lambda x: x IS NOT NULL), lambda x: trim(x, {WS})), {sep}) END")


WS = text.WHITESPACE_SQL

VALID_JOBS_SQL = """
SELECT DISTINCT record_id, batch_id, url, title
FROM job_records
WHERE url <> '' AND title <> ''
"""

CLEAN_TEXT_FIELDS_SQL = f"""
SELECT DISTINCT record_id, {_clean_sql('url')} AS url, {_clean_sql('title')} AS title,
       {_clean_sql('company')} AS company, {_clean_sql('location')} AS location,
       {_clean_sql('job_type')} AS job_type, {_clean_sql('email')} AS email
FROM job_records
"""

FLATTEN_CATEGORIES_SQL = f"""
SELECT DISTINCT record_id, {_join_sql('category', "', '")} AS category FROM job_records
"""

ASSEMBLE_DESCRIPTION_SQL = f"""
SELECT DISTINCT record_id, {_join_sql('description', 'chr(10)')} AS description FROM job_records
"""

NORMALIZE_PHONES_SQL = f"""
SELECT DISTINCT record_id, replace({_clean_sql('phone')}, ' ', '-') AS phone FROM job_records
"""
