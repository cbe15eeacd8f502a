"""Viewing-history analytics for a streaming catalog.

Inputs: ``history(user_id, movie_id, watch_date)``, ``movies(movie_id, title, genre, year, rating)``
and ``users(user_id, name, city)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k


def views_per_movie(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Views per catalog movie (views of unknown movies are ignored)."""
    views = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))
    return views.join(movies.select("movie_id", "title", "genre", "rating"), "movie_id", "inner")


def top_rated_titles(movies: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` best-rated titles of the catalog, watched or not (ties to the smaller id)."""
    rated = movies.filter(F.col("rating").isNotNull()).select("movie_id", "title", "genre", "rating")
    return top_k(rated, [F.desc("rating"), F.asc("movie_id")], k)


def watch_popularity(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Per watched movie: views, rank by views, its genre's views and titles, and flags for the headline answers.

    Flags: most watched movie; most and least watched genre (among watched
    genres); one of the two best-rated titles of the catalog.
    """
    per_movie = views_per_movie(history, movies)
    per_genre = per_movie.groupBy("genre").agg(F.sum("views").alias("genre_views"))
    titles = movies.groupBy(F.col("genre").alias("_tg")).agg(F.count(F.lit(1)).alias("genre_titles"))
    figures = per_genre.withColumnRenamed("genre", "_vg")
    top_movie = top_k(per_movie, [F.desc("views"), F.asc("movie_id")], 1).select("movie_id", F.lit(True).alias("_tm"))
    most = top_k(per_genre, [F.desc("genre_views"), F.asc("genre")], 1).select(F.col("genre").alias("_mg"))
    least = top_k(per_genre, [F.asc("genre_views"), F.asc("genre")], 1).select(F.col("genre").alias("_lg"))
    best_rated = top_rated_titles(movies).select("movie_id", F.lit(True).alias("_br"))
    out = (
        per_movie.join(figures, F.col("genre").eqNullSafe(F.col("_vg")), "left")
        .join(titles, F.col("genre").eqNullSafe(F.col("_tg")), "left")
        .join(top_movie, "movie_id", "left")
        .join(best_rated, "movie_id", "left")
        .join(most, F.col("genre").eqNullSafe(F.col("_mg")), "left")
        .join(least, F.col("genre").eqNullSafe(F.col("_lg")), "left")
    )
    return out.select(
        "movie_id", "title", "genre", "views", "genre_views", "genre_titles",
        F.coalesce("_tm", F.lit(False)).alias("most_watched_movie"),
        F.col("_mg").isNotNull().alias("most_watched_genre"),
        F.col("_lg").isNotNull().alias("least_watched_genre"),
        F.coalesce("_br", F.lit(False)).alias("top_rated_title"),
    )


def viewing_log(history: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Each view with the user's name and the movie's title (inner lookups)."""
    return history.join(users.select("user_id", "name"), "user_id", "inner").join(
        movies.select("movie_id", "title", "year"), "movie_id", "inner"
    )


def viewers_per_title(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Sorted distinct viewer ids per watched title."""
    viewers = history.groupBy("movie_id").agg(F.array_sort(F.collect_set("user_id")).alias("viewers"))
    return viewers.join(movies.select("movie_id", "title"), "movie_id", "inner")


def watch_audience(history: DataFrame, users: DataFrame, movies: DataFrame, min_views: int = 2) -> DataFrame:
    """Per user: views (repeats counted), distinct titles, first and last view, and whether views exceed ``min_views``."""
    log = viewing_log(history, users, movies)
    per_user = log.groupBy("user_id", "name").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("movie_id").alias("distinct_titles"),
        F.min("watch_date").alias("first_view"),
        F.max("watch_date").alias("last_view"),
    )
    return per_user.withColumn("frequent_viewer", F.col("views") > min_views)
