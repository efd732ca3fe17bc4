"""Learn a job's category from its title and description.

A Spark ML pipeline: words of the title (weighted by repeating it) and the
description are hashed into a fixed-width term vector, weighted by inverse
document frequency, and fed to a multinomial naive Bayes model. Training is a
single aggregation over the examples, and prediction is row-wise, so both
scale with the cluster. Records whose id is a multiple of the hold-out modulus
are kept out of training and used to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import strip_ws

FEATURE_BITS = 18
TITLE_WEIGHT = 3


def category_label(categories) -> F.Column:
    """The first non-blank category of a list, stripped; NULL when there is none."""
    stripped = F.filter(F.transform(categories, strip_ws), lambda c: c != "")
    return F.get(stripped, 0)


def document(title: str = "title", description: str = "description") -> F.Column:
    """Training text: the title repeated, then the description."""
    title_col = F.coalesce(F.col(title), F.lit(""))
    return F.lower(F.concat_ws(" ", *([title_col] * TITLE_WEIGHT),
                               F.coalesce(F.col(description), F.lit(""))))


@dataclass
class CategoryModel:
    """A fitted model plus its accuracy on held-out records."""

    model: object
    held_out_accuracy: float
    held_out: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Adds ``predicted_category`` to rows with a ``doc`` column."""
        return self.model.transform(docs).withColumnRenamed("predicted_label", "predicted_category")


def fit(train: DataFrame, test: DataFrame) -> CategoryModel:
    """Fit on ``train`` (``doc``, ``label``) and measure accuracy on ``test``."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip")
    tokens = RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << FEATURE_BITS)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    nb = NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial",
                    smoothing=0.1)
    pipeline = Pipeline(stages=[indexer, tokens, tf, idf, nb])
    fitted = pipeline.fit(train)
    labels = fitted.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    model = PipelineModel(stages=fitted.stages[1:] + [to_label])
    scored = model.transform(test)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("predicted_label") == F.col("label")).alias("hit")).first()
    n = stats["n"] or 0
    return CategoryModel(model=model, held_out_accuracy=(stats["hit"] / n) if n else float("nan"),
                         held_out=n)
