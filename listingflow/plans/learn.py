"""Predict missing job categories from titles and descriptions."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.text import join_stripped
from listingflow.operators import classify, clean
from listingflow.session import work_dir
from listingflow.sources import tables

HOLD_OUT_MODULUS = 5

log = logging.getLogger(__name__)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for every job record that lacks one.

    Labelled examples are job records with a non-blank category and stored
    jobs with a category (its first name). Records whose id is a multiple of
    5 are held out, and the model's accuracy on them is written beside the
    predictions and logged.
    """
    records = clean.distinct_records(tables.job_records(spark, data_dir).select(
        "record_id", "title", "category",
        join_stripped("description", "\n").alias("description")))
    records = records.withColumn("label", classify.category_label("category")) \
                     .withColumn("doc", classify.document())
    stored = (tables.stored_jobs(spark, data_dir).where(F.col("category").isNotNull())
              .select(F.substring_index("category", ", ", 1).alias("label"),
                      classify.document().alias("doc")))
    labelled = records.where(F.col("label").isNotNull())
    held = (F.col("record_id") % HOLD_OUT_MODULUS) == 0
    train = labelled.where(~held).select("doc", "label").unionByName(stored.where(F.col("label") != ""))
    test = labelled.where(held).select("doc", "label")
    model = classify.fit(train, test)
    out = work_dir(spark, "predict_missing_category")
    metrics = {"held_out": model.held_out, "accuracy": model.held_out_accuracy}
    spark.createDataFrame([json.dumps(metrics)], "string").write.text(f"{out}/metrics")
    log.info("category model held-out accuracy %.4f on %d records",
             model.held_out_accuracy, model.held_out)
    missing = records.where(F.col("label").isNull()).select("record_id", "doc")
    return model.predict(missing).select("record_id", "predicted_category")
