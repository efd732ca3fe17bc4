"""Declared schemas of the crawler's tables. Tables are never read with inference."""

from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("parent_url", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("html", T.StringType()),
])

JOB_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("published_date", T.StringType()),
    T.StructField("apply_date", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("job_type", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
])

STORED_JOBS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("apply_date", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("processed_date", T.TimestampNTZType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("additional_contacts", T.StringType()),
])

VISIT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("parent_url", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

LEDGER = T.StructType([
    T.StructField("fingerprint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("parent_url", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_processed_date", T.TimestampNTZType()),
])

ROBOTS_RULES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("allow", T.BooleanType()),
])

# Column order of a stored job, as the store and the exports hold it.
JOB_COLUMNS = [
    "id", "url", "title", "company", "published_date", "apply_date", "location",
    "category", "job_type", "description", "processed_date", "phone", "email",
    "additional_contacts",
]

FRONTIERS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("bypass_seen", T.BooleanType()),
])

TABLES = {
    "captures": CAPTURES,
    "job_records": JOB_RECORDS,
    "stored_jobs": STORED_JOBS,
    "visit_log": VISIT_LOG,
    "robots_rules": ROBOTS_RULES,
    "frontiers": FRONTIERS,
}
