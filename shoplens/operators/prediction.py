"""Return prediction: learn from delivered items which ones come back, score later items.

A Spark ML pipeline (index and one-hot encode the categorical attributes,
assemble them with price, cost, margin, age and order-time features, fit a
regularised logistic regression) trains on delivered items ordered before a
cut-off date and scores the delivered items ordered from that date on.
Training and scoring are distributed; the fitted model is a small vector of
coefficients. Status and return timestamps are never used as features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir

# Categorical inputs: the product's category and department. Wider one-hot sets (brand,
# country, centre) overfit small training sets and lowered held-out AUC.
CATEGORICAL_FEATURES = ["product_category", "product_department"]

DEFAULT_CUTOFF = dt.date(2024, 7, 1)


def return_features(sales: DataFrame) -> DataFrame:
    """Delivered items with the label and model inputs; no status or return columns."""
    price = F.col("unit_price").cast("double")
    cost = F.col("unit_cost").cast("double")
    delivered = sales.where(F.col("is_delivered") == 1)
    return delivered.select(
        "order_item_id", "order_created_at",
        F.col("is_returned").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES],
        F.log1p(F.greatest(F.coalesce(price, F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.coalesce(cost / F.when(price > 0, price), F.lit(0.0)).alias("cost_share"),
        F.coalesce(F.col("user_age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("user_age").isNull().cast("double").alias("age_missing"),
        F.month("order_created_at").cast("double").alias("order_month_of_year"),
        F.dayofweek("order_created_at").cast("double").alias("order_weekday"),
    )


def return_model(reg_param: float = 0.1, elastic_net: float = 0.0) -> Pipeline:
    """The unfitted feature pipeline and logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(
            inputCols=encoded + ["log_price", "cost_share", "age", "age_missing",
                                 "order_month_of_year", "order_weekday"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           elasticNetParam=elastic_net, maxIter=100),
    ]
    return Pipeline(stages=stages)


def _cutoff_instant(cutoff: dt.date) -> F.Column:
    """Midnight UTC at the start of `cutoff`, whatever the session time zone."""
    return F.lit(dt.datetime.combine(cutoff, dt.time(), tzinfo=dt.timezone.utc)).cast("timestamp")


def predict_returns(sales: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Return probability for each delivered item ordered on or after `cutoff`,
    from a model trained on delivered items ordered before it."""
    work_dir(sales.sparkSession)
    # Fitting passes over the features many times: build them once.
    features = return_features(sales).checkpoint()
    boundary = _cutoff_instant(cutoff)
    train = features.where(F.col("order_created_at") < boundary)
    held_out = features.where(F.col("order_created_at") >= boundary)
    if train.isEmpty():
        # Nothing to learn from: no item can be scored.
        return sales.sparkSession.createDataFrame([], "order_item_id bigint, return_probability double")
    fitted = return_model().fit(train)
    scored = fitted.transform(held_out).select(
        "order_item_id", vector_to_array("probability")[1].alias("p")
    )
    return scored.groupBy("order_item_id").agg(F.avg("p").alias("return_probability"))


def held_out_auc(sales: DataFrame, predictions: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> float:
    """Area under the ROC curve of the predictions against the held-out labels."""
    labels = return_features(sales).where(
        F.col("order_created_at") >= _cutoff_instant(cutoff)
    ).groupBy("order_item_id").agg(F.max("label").alias("label"))
    joined = predictions.join(labels, "order_item_id", "inner")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label")
    return evaluator.evaluate(joined)
