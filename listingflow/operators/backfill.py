"""Corrections to stored jobs that some runs saved without a description.

The store never changes a job, so what is missing goes to a small table of corrections,
keyed by URL, that is merged whenever the store is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import contacts, text

CORRECTIONS = "url string, filled_from long, new_description string, new_contacts string"


def description_corrections(stored: DataFrame, records: DataFrame) -> DataFrame:
    """For each stored URL without a description, that of its first record which has one.

    A description needs a node that isn't blank. Records are chosen by URL and number alone; texts
    are only read for the chosen ones.
    """
    missing = stored.where(F.col("description").isNull()).select("url").distinct()
    useful = F.exists("description", lambda node: text.strip_ws(node) != "")
    chosen = (records.where(useful).select(text.strip_ws("url").alias("url"), "record_id")
              .join(missing, "url", "left_semi").groupBy("url").agg(F.min("record_id").alias("record_id")))
    # Repeated deliveries of a record are identical.
    whole = (records.select("record_id", "description").join(chosen, "record_id").dropDuplicates(["record_id"])
             .withColumn("_body", contacts.description_text("description")))
    return whole.select("url", F.col("record_id").alias("filled_from"),
                        text.join_stripped("description", "\n").alias("new_description"),
                        contacts.contacts_from_text("_body").alias("new_contacts"))


def with_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """``stored`` with missing descriptions filled in, and ``filled_from`` (NULL where nothing was)."""
    fills = F.col("description").isNull() & F.col("filled_from").isNotNull()
    columns = {"description": F.when(fills, F.col("new_description")).otherwise(F.col("description")),
               "additional_contacts": F.when(fills, F.col("new_contacts")).otherwise(F.col("additional_contacts"))}
    return stored.join(corrections, "url", "left").select(
        *[columns.get(name, F.col(name)).alias(name) for name in stored.columns],
        F.when(fills, F.col("filled_from")).alias("filled_from"))
