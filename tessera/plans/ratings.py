"""Movie-rating analytics.

Inputs: ``ratings(user_id, movie_id, rating)``, ``movies(movie_id, title, genre, year)``
and ``users(user_id, name, age, city)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k, top_n_per_group


def movie_means(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def rating_leaders(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per rated movie, whether it is the best in its genre, and whether its genre is the most rated.

    Best in genre: highest mean, then more ratings, then smaller id. Most
    rated genre: most ratings, ties to the smaller genre name.
    """
    means = movie_means(ratings).join(movies.select("movie_id", "title", "genre"), "movie_id", "inner")
    best = top_n_per_group(means, ["genre"], [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")], 1)
    best = best.select("movie_id", F.lit(True).alias("best_in_genre"))
    genre_counts = means.groupBy("genre").agg(F.sum("n_ratings").alias("_g"))
    top_genre = top_k(genre_counts, [F.desc("_g"), F.asc("genre")], 1).select(
        F.col("genre").alias("_tg"), F.lit(True).alias("top_genre")
    )
    out = means.join(best, "movie_id", "left").join(top_genre, F.col("genre").eqNullSafe(F.col("_tg")), "left")
    return out.select(
        "movie_id", "title", "genre", F.round("avg_rating", 2).alias("avg_rating"), "n_ratings",
        F.coalesce("best_in_genre", F.lit(False)).alias("best_in_genre"),
        F.coalesce("top_genre", F.lit(False)).alias("most_rated_genre"),
    )


def rating_detail(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with the user's name and city and the movie's title and genre (inner joins)."""
    return ratings.join(users.select("user_id", "name", "city", "age"), "user_id", "inner").join(
        movies.select("movie_id", "title", "genre"), "movie_id", "inner"
    )


def users_without_ratings(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return users.join(ratings.select("user_id"), "user_id", "left_anti")


def movies_without_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return movies.join(ratings.select("movie_id"), "movie_id", "left_anti")


def top_rating_cities(ratings: DataFrame, users: DataFrame, k: int = 2) -> DataFrame:
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_city = per_user.join(users.select("user_id", "city"), "user_id", "inner").groupBy("city").agg(
        F.sum("_n").alias("ratings")
    )
    return top_k(per_city, [F.desc("ratings"), F.asc("city")], k, "city_rank")


def users_who_gave(ratings: DataFrame, users: DataFrame, value: int = 5) -> DataFrame:
    return users.join(ratings.filter(F.col("rating") == value).select("user_id"), "user_id", "left_semi")


def rating_audience(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user: ratings given, whether they gave a 5, their city's rank by ratings and the city's mean user age."""
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings_given"), F.bool_or(F.col("rating") == 5).alias("gave_top_rating")
    )
    out = users.select("user_id", "name", "city", "age").join(per_user, "user_id", "left")
    city_age = users.groupBy("city").agg(F.round(F.avg("age"), 2).alias("city_mean_age"))
    ranks = top_rating_cities(ratings, users, 2).select("city", "city_rank")
    out = out.join(city_age, "city", "left").join(ranks, "city", "left")
    return out.select(
        "user_id", "name", "city", "age",
        F.coalesce("ratings_given", F.lit(0)).alias("ratings_given"),
        F.coalesce("gave_top_rating", F.lit(False)).alias("gave_top_rating"),
        "city_mean_age", "city_rank",
    )


def rating_profiles(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Long form ``(dimension, key, value)``: mean rating by genre and by user age, rating count by release year."""
    detail = ratings.join(movies.select("movie_id", "genre", "year"), "movie_id", "inner")
    by_genre = detail.groupBy("genre").agg(F.avg("rating").alias("value")).select(
        F.lit("mean_rating_by_genre").alias("dimension"), F.col("genre").cast("string").alias("key"), "value"
    )
    with_age = ratings.join(users.select("user_id", "age"), "user_id", "inner")
    by_age = with_age.groupBy("age").agg(F.avg("rating").alias("value")).select(
        F.lit("mean_rating_by_age").alias("dimension"), F.col("age").cast("string").alias("key"), "value"
    )
    by_year = detail.groupBy("year").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("ratings_by_release_year").alias("dimension"), F.col("year").cast("string").alias("key"), "value"
    )
    return by_genre.unionByName(by_age).unionByName(by_year)
