"""Ride-share analytics: rides enriched with driver and feedback, and a per-city report.

Inputs: ``rides(ride_id, driver_id, price, distance_km)``,
``drivers(driver_id, name, city, rating)`` and ``feedback(ride_id, feedback)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rows import best_per_group


def enrich_rides(rides: DataFrame, drivers: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every ride with its driver and feedback (left joins) and the fare per kilometre (2 decimals).

    A zero or missing distance gives a null fare per kilometre instead of an error.
    """
    fb = feedback.groupBy("ride_id").agg(F.max("feedback").alias("feedback"))
    out = rides.join(drivers.withColumnRenamed("name", "driver_name"), "driver_id", "left").join(fb, "ride_id", "left")
    per_km = F.round(F.try_divide(F.col("price").cast("double"), F.col("distance_km").cast("double")), 2)
    return out.withColumn("fare_per_km", per_km).withColumn("driver_known", F.col("driver_name").isNotNull())


def rides_without_driver(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    return rides.join(drivers.select("driver_id"), "driver_id", "left_anti")


def drivers_without_rides(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    return drivers.join(rides.select("driver_id"), "driver_id", "left_anti")


def feedback_counts(feedback: DataFrame) -> DataFrame:
    """Rides per feedback value; a missing value is its own group."""
    return feedback.groupBy("feedback").agg(F.count(F.lit(1)).alias("rides"))


def ride_city_report(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver city: revenue, mean fare, mean rating over the city's drivers and the top-earning driver.

    Rides without a known driver form the null city.
    """
    by_driver = rides.groupBy("driver_id").agg(
        F.sum("price").alias("_rev"), F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_fare_sum"),
        F.count("price").alias("_fares"),
    )
    placed = by_driver.join(drivers.select("driver_id", "city"), "driver_id", "left")
    per_city = placed.groupBy("city").agg(
        F.sum("_rev").alias("revenue"),
        F.sum("_n").alias("rides"),
        F.round(F.sum("_fare_sum") / F.sum("_fares"), 2).alias("mean_fare"),
    )
    ratings = drivers.groupBy(F.col("city").alias("_rc")).agg(F.round(F.avg("rating"), 2).alias("mean_driver_rating"))
    top = best_per_group(placed.filter(F.col("city").isNotNull()), ["city"], "_rev", "driver_id", ["driver_id", "_rev"], "top_")
    top = top.withColumnRenamed("city", "_tc")
    out = per_city.join(ratings, F.col("city").eqNullSafe(F.col("_rc")), "left").drop("_rc")
    out = out.join(top, F.col("city").eqNullSafe(F.col("_tc")), "left").drop("_tc")
    return out.select(
        "city", "rides", "revenue", "mean_fare", "mean_driver_rating",
        F.col("top_driver_id").alias("top_driver_id"), F.col("top__rev").alias("top_driver_revenue"),
    )


def city_ranked_drivers(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers ranked by revenue within their city (one row per driver)."""
    by_driver = rides.groupBy("driver_id").agg(F.sum("price").alias("revenue"))
    placed = by_driver.join(drivers.select("driver_id", "city"), "driver_id", "inner")
    w = Window.partitionBy("city").orderBy(F.desc("revenue"), "driver_id")
    return placed.withColumn("city_rank", F.row_number().over(w))
