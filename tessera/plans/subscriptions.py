"""Streaming-service subscriptions.

Inputs: ``users(user_id, name, email, city, plan)`` and
``subscriptions(user_id, start_date, end_date, amount)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.nested import lookup_nest
from tessera.operators.ranking import top_k


def plan_means(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    joined = subscriptions.join(users.select("user_id", "plan"), "user_id", "inner")
    return joined.groupBy("plan").agg(F.avg("amount").alias("avg_amount"), F.count(F.lit(1)).alias("subscriptions"))


def top_premium_city(users: DataFrame, plan: str = "Premium") -> DataFrame:
    counts = users.filter(F.col("plan") == plan).groupBy("city").agg(F.count(F.lit(1)).alias("premium_users"))
    return top_k(counts, [F.desc("premium_users"), F.asc("city")], 1)


def total_revenue(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.agg(F.sum("amount").alias("total_revenue"))


def subscription_report(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each user with nested subscriptions (empty when none), their total, and plan and city context.

    Adds the plan's mean amount, whether the user's city has the most
    premium users, and the share of all subscription revenue.
    """
    nested = lookup_nest(
        users.select("user_id", "name", "city", "plan"), subscriptions, "user_id", "user_id", "subscriptions",
        fields=["start_date", "end_date", "amount"], sort_by=["start_date", "end_date", "amount"],
    )
    totals = subscriptions.groupBy("user_id").agg(F.sum("amount").alias("user_total"))
    means = plan_means(users, subscriptions).select("plan", "avg_amount")
    best_city = top_premium_city(users).select("city", F.lit(True).alias("_top"))
    grand = total_revenue(subscriptions).scalar()
    out = nested.join(totals, "user_id", "left").join(means, "plan", "left").join(best_city, "city", "left")
    return out.select(
        "user_id", "name", "city", "plan", "subscriptions",
        F.coalesce("user_total", F.lit(0)).alias("user_total"),
        F.col("avg_amount").alias("plan_avg_amount"),
        F.coalesce("_top", F.lit(False)).alias("in_top_premium_city"),
        F.round(F.try_divide(F.coalesce("user_total", F.lit(0)).cast("double") * 100, grand.cast("double")), 2).alias(
            "revenue_share_pct"
        ),
    )


def expiring_subscriptions(subscriptions: DataFrame, users: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Subscriptions ending between ``as_of`` and ``as_of + days`` inclusive, with the user and a notice line."""
    end = F.to_date("end_date")
    window = (end >= F.lit(as_of)) & (end <= F.date_add(F.lit(as_of), days))
    soon = subscriptions.filter(window).join(users.select("user_id", "name", "email"), "user_id", "inner")
    notice = F.format_string("Dear %s, your subscription ends on %s.", F.col("name"), F.date_format(end, "yyyy-MM-dd"))
    return soon.select("user_id", "name", "email", "start_date", "end_date", "amount", notice.alias("notice"))
