"""Web-event analytics: traffic by user type, sessions, funnels, heavy accounts.

Event copies are exact duplicates of one id, so "each id once" is expressed as
distinct counts over ids inside the aggregation rather than a separate
de-duplication shuffle. Anonymous traffic (NULL user) never enters a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, utc_date, utc_month
from shoplens.operators.model import classify_events

# Size of the HLL distinct-count sketches (DataSketches, log2 of the register count): 14 gives
# a relative standard error of about 0.8% once a group is large, so 5% is six standard
# errors away. Small groups stay in the sketch's exact coupon-list mode, which is why
# this sketch is used rather than approx_count_distinct, whose dense registers collide
# at small counts (two values in one register already miss 1 of 5).
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of `col` in a group, as double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def _classified_counts(events: DataFrame, users: DataFrame, group: F.Column) -> DataFrame:
    """Events per (user_type, group). They are counted per user first, so only the needed
    columns are read and a very active account is a few rows in the join."""
    counted = events.groupBy("user_id", group.alias("group")).agg(F.count(F.lit(1)).alias("events"))
    return classify_events(counted, users).groupBy("user_type", "group").agg(F.sum("events").alias("events"))


def event_type_counts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Rows per (user_type, event_type), NULL event types a group of their own."""
    return _classified_counts(events, users, F.col("event_type")).withColumnRenamed("group", "event_type")


def anonymous_share_by_month(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per UTC month of the event: events, anonymous events and their share."""
    anonymous = F.when(F.col("user_type") == "anonymous", F.col("events")).otherwise(0)
    return (
        _classified_counts(events, users, utc_month(F.col("created_at")))
        .groupBy(F.col("group").alias("event_month"))
        .agg(F.sum("events").alias("events"), F.sum(anonymous).alias("anonymous_events"))
        .withColumn("anonymous_share", ratio(F.col("anonymous_events"), F.col("events")))
        .orderBy("event_month")
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: smallest user id, distinct events, first/last time, duration,
    and whether any event is a purchase."""
    return events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count_distinct("id").alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.coalesce(F.max(F.col("event_type") == "purchase"), F.lit(False)).alias("has_purchase"),
    ).withColumn(
        "duration_seconds",
        ((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)),
    ).select("session_id", "user_id", "events", "first_at", "last_at", "duration_seconds", "has_purchase")


def session_funnel(events: DataFrame) -> DataFrame:
    """Per entry traffic source: sessions and sessions reaching product, cart and purchase.

    A session's source is that of its event with the smallest sequence number
    (ties to the smallest id).
    """
    def reached(kind: str):
        return F.coalesce(F.max(F.col("event_type") == kind), F.lit(False))

    sessions = events.groupBy("session_id").agg(
        F.min_by("traffic_source", F.struct("sequence_number", "id")).alias("traffic_source"),
        reached("product").alias("_product"),
        reached("cart").alias("_cart"),
        reached("purchase").alias("_purchase"),
    )
    return sessions.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_product").alias("product_sessions"),
        F.count_if("_cart").alias("cart_sessions"),
        F.count_if("_purchase").alias("purchase_sessions"),
    )


def session_conversion_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day of a session's first event: sessions, sessions with a purchase, and the
    conversion share."""
    sessions = session_summary(events)
    return (
        sessions.groupBy(utc_date(F.col("first_at")).alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("has_purchase").alias("purchase_sessions"))
        .withColumn("conversion_rate", ratio(F.col("purchase_sessions"), F.col("sessions")))
        .orderBy("session_date")
    )


def top_event_users(events: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with most distinct events (ties by user id), with sessions,
    addresses and their share of all distinct event ids."""
    all_ids = events.agg(F.count_distinct("id")).scalar()
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("ip_address").alias("ips"),
    )
    return (
        per_user.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
        .withColumn("share", ratio(F.col("events"), all_ids))
    )


def approx_visitors_by_day(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC day: sketch estimates of distinct sessions, addresses and users."""
    return events.groupBy(utc_date(F.col("created_at")).alias("event_date")).agg(
        approx_distinct("session_id", lg_k).alias("sessions_estimate"),
        approx_distinct("ip_address", lg_k).alias("ips_estimate"),
        approx_distinct("user_id", lg_k).alias("users_estimate"),
    )


def events_per_day(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct events, distinct anonymous events and distinct sessions."""
    return events.groupBy(utc_date(F.col("created_at")).alias("event_date")).agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct(F.when(F.col("user_id").isNull(), F.col("id"))).alias("anonymous_events"),
        F.count_distinct("session_id").alias("sessions"),
    )
