"""Checkout propensity: how likely a visitor is to complete a checkout.

A visitor is a device.  Its features are counts of its browsing events by
type up to its first completed checkout, so that nothing that follows from the
outcome predicts it, the distinct products it
viewed and the days it was active; its label is whether it completed a
checkout.  A logistic regression (Spark ML, trained distributedly) turns the
features into a probability.  Counts enter as log(1 + n), so heavy visitors
do not dominate the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.functions.text import utrim
from facetflow.session import cut_lineage

COMPLETED = "checkout_success"
# Browsing event types counted as features (compared trimmed and lower-cased).
BROWSING_TYPES = [
    "product_view", "option_select", "quality_select", "cart_add", "cart_view", "checkout",
    "listing_view", "search", "wishlist_add", "recommendation_shown", "recommendation_clicked",
]


def visitor_features(events: DataFrame) -> DataFrame:
    """One row per device: browsing counts, distinct products and days, and the label."""
    kind = F.lower(utrim("collection"))
    completed = F.coalesce(kind == F.lit(COMPLETED), F.lit(False))
    first = events.where(completed & F.col("device_id").isNotNull()).groupBy("device_id").agg(F.min("time_stamp").alias("completed_at"))
    events = events.join(first, "device_id", "left")
    browsing = ~completed & (F.col("completed_at").isNull() | (F.col("time_stamp") < F.col("completed_at")))
    aggs = [F.count_if(browsing & (kind == F.lit(t))).alias(f"n_{t}") for t in BROWSING_TYPES]
    aggs += [
        F.count_if(browsing).alias("browsing_events"),
        F.countDistinct(F.when(browsing, F.col("product_id"))).alias("products_viewed"),
        F.countDistinct(F.when(browsing, F.to_date("time_stamp"))).alias("active_days"),
        F.bool_or(completed).alias("converted"),
    ]
    return events.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(*aggs)


FEATURES = [f"n_{t}" for t in BROWSING_TYPES] + ["browsing_events", "products_viewed", "active_days"]


def _design(features: DataFrame) -> DataFrame:
    return features.select(
        "*",
        *[F.log1p(F.col(c).cast("double")).alias(f"x_{c}") for c in FEATURES],
        F.col("converted").cast("double").alias("label"),
    )


def fit_propensity(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(inputCols=[f"x_{c}" for c in FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    return Pipeline(stages=[assembler, model]).fit(_design(features))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(_design(features))
    return scored.select(
        "device_id",
        F.col("browsing_events").cast("bigint"),
        F.col("n_product_view").cast("bigint").alias("product_views"),
        F.col("n_cart_add").cast("bigint").alias("cart_adds"),
        F.col("n_checkout").cast("bigint").alias("checkout_starts"),
        "converted",
        vector_to_array("probability")[1].alias("propensity"),
    )


def checkout_propensity(events: DataFrame) -> DataFrame:
    """Score every visitor with a model fitted on all visitors."""
    features = cut_lineage(visitor_features(events))
    return score(fit_propensity(features), features)


def held_out_auc(events: DataFrame, test_share: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve on visitors held out of training (split by device hash)."""
    features = cut_lineage(visitor_features(events))
    bucket = (F.abs(F.xxhash64("device_id", F.lit(seed))) % 1000) < int(test_share * 1000)
    train, test = features.where(~bucket), features.where(bucket)
    scored = fit_propensity(train).transform(_design(test))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
