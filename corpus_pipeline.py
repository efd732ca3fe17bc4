"""From crawled documents to packed training sequences, in five stages.

``run`` applies the stages in order. Each one works on all that the one before
kept; its result is written as Parquet and read again, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.language import UNKNOWN, identify_language, learn_profiles
from listingflow.llm.mixing import mix_domains, train_domains
from listingflow.llm.near_duplicates import without_near_duplicates
from listingflow.llm.packing import TOKENIZER_FILE, pack_documents
from listingflow.llm.secret_scan import redact_secrets
from listingflow.llm.tables import read_corpus, saved


def _packed(docs: DataFrame) -> DataFrame:
    """All columns in one, so that no step's own columns can clash with them."""
    return docs.select(F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; profiles come from those with a ``lang``."""
    found = identify_language(_packed(docs).withColumn("text", F.col("document.text")), learn_profiles(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return redact_secrets(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use each document as often as the target shares of the domains ask for."""
    domains = train_domains(docs, read_corpus(spark, data_dir, "labels"))
    mixed = mix_domains(_packed(docs), domains, text="document.text")
    return mixed.where("copies > 0").select(F.explode(F.array_repeat("document", F.col("copies")))).select("col.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences, token ids included."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
