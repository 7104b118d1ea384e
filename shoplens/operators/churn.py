"""Customer churn: learn who stops ordering, and score every customer.

A customer has churned at some moment when no order follows within the horizon. The model learns
from the state of all customers one horizon before the scoring moment, because by then it is
known who came back. Only order times up to a moment and the customer's own attributes count:
statuses, shipments and returns are changed later and would reveal the future.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MICROS_PER_DAY

HORIZON_DAYS = 180
LABELS = ["gender", "traffic_source"]
MEASURES = ["recency", "orders", "tenure", "pace", "since_signup", "age", "age_missing"]


def customer_orders(sales: DataFrame) -> DataFrame:
    """One row per order with its time in microseconds and the attributes of its customer."""
    return sales.where("order_created_at is not null").groupBy("user_id", "order_id").agg(
        F.min(F.unix_micros("order_created_at")).alias("at"),
        F.min(F.unix_micros("user_created_at")).alias("signup"), F.max("user_age").alias("user_age"),
        F.max("user_gender").alias("gender"), F.max("user_traffic_source").alias("traffic_source"),
    )


def churn_features(orders: DataFrame, moment: int) -> DataFrame:
    """Per customer with an order before `moment`: model inputs as of then, and whether no order follows."""
    before = F.col("at") < moment
    days = lambda since: F.greatest((F.lit(moment) - since) / MICROS_PER_DAY, F.lit(0.0))
    last, first, count = (f(F.when(before, F.col("at"))) for f in (F.max, F.min, F.count))
    state = orders.groupBy("user_id").agg(
        last.alias("last"), first.alias("first"), count.alias("n"), F.min("signup").alias("signup"),
        F.max("user_age").cast("double").alias("user_age"),
        *(F.coalesce(F.max(c), F.lit("(missing)")).alias(c) for c in LABELS),
        F.min(F.when(~before, F.col("at"))).alias("next"),
    ).where("last is not null")
    log = F.log1p(days(F.col("last")))
    return state.select(
        "user_id", *LABELS, F.col("next").isNull().cast("int").alias("churned"),
        log.alias("recency"), F.log1p("n").alias("orders"), F.log1p(days(F.col("first"))).alias("tenure"),
        (log - F.log1p(days(F.col("first")) / F.col("n"))).alias("pace"),
        F.log1p(days(F.coalesce("signup", "first"))).alias("since_signup"),
        F.coalesce("user_age", F.lit(0.0)).alias("age"), F.col("user_age").isNull().cast("double").alias("age_missing"),
    )


def churn_model(training: DataFrame) -> PipelineModel:
    """Logistic regression over the features; with one outcome only, it predicts that outcome."""
    indexed, encoded = [f"{c}_index" for c in LABELS], [f"{c}_flags" for c in LABELS]
    return Pipeline(stages=[
        StringIndexer(inputCols=LABELS, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=MEASURES + encoded, outputCol="features"),
        LogisticRegression(labelCol="churned", regParam=0.02, family="multinomial"),
    ]).fit(training)


def churn_risk(orders: DataFrame, moment: int, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Churn probability at `moment` per customer with an earlier order, and whether no order followed.

    Learns from orders before `moment` alone. Where no order is older than one horizon there is
    nothing to learn from, and every customer gets 0.5.
    """
    training = churn_features(orders.where(F.col("at") < moment), moment - horizon_days * MICROS_PER_DAY).persist()
    try:
        outcomes = {row.churned for row in training.select("churned").distinct().collect()}
        customers = churn_features(orders, moment)
        if len(outcomes) < 2:
            return customers.select("user_id", F.lit(float(outcomes.pop()) if outcomes else 0.5).alias("churn_probability"), "churned")
        scored = churn_model(training).transform(customers)
        return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
    finally:
        training.unpersist()
