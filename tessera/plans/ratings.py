"""Jobs over the ratings and movies files (``user::movie::rating::seconds``, ``movie::title::genres``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import code_points, is_blank
from tessera.operators.aggregate import cogroup, sorted_values
from tessera.operators.keyed import key_by, values
from tessera.operators.ranking import global_rank
from tessera.operators.recommend import recommend
from tessera.session import work_dir
from tessera.sources.files import read_lines, render_fields, write_text
from tessera.sources.records import counted_ratings, movie_records, rating_fields, valid_rating
from tessera.sources.tables import table_path
from tessera.plans import duckdb_text as sqlx
from tessera.plans.duckdb_text import COUNTED_MOVIES, COUNTED_RATINGS, VALID_RATINGS

sql_split, sql_long, sql_decimal, sql_blank = sqlx.jvm_split, sqlx.parse_long, sqlx.parse_decimal, sqlx.is_blank


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "rating_lines"))


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "movie_lines"))


# ------------------------------------------------------------ clean records

def write_rating_records(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines once and write typed records and rejected lines.

    One pass over the input writes a table partitioned by ``status``:
    ``status=record`` holds ``user_id, movie_id, rating, ts`` and
    ``status=quarantine`` the rejected lines unchanged.  Returns both parts
    read back from the written table.
    """
    spark = lines.sparkSession
    fields = rating_fields(lines).withColumn("_ok", F.coalesce(valid_rating(), F.lit(False)))
    out = fields.select(
        F.when(F.col("_ok"), F.lit("record")).otherwise(F.lit("quarantine")).alias("status"),
        F.when(~F.col("_ok"), F.col("line")).alias("line"),
        F.when(F.col("_ok"), F.col("user_id")).alias("user_id"),
        F.when(F.col("_ok"), F.col("movie_id")).alias("movie_id"),
        F.when(F.col("_ok"), F.col("rating")).alias("rating"),
        F.when(F.col("_ok"), F.timestamp_seconds("epoch")).alias("ts"))
    out.write.partitionBy("status").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    records = written.filter(F.col("status") == "record").select("user_id", "movie_id", "rating", "ts")
    rejected = written.filter(F.col("status") == "quarantine").select("line")
    return records, rejected


def rating_records_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating records; rejected lines are kept in a quarantine table beside them."""
    records, _ = write_rating_records(_ratings(spark, tables_dir), work_dir(spark, "rating-records"))
    return records


def rating_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per quality reason, the first that applies.

    ``blank`` (only characters up to U+0020), ``field_count`` (fewer than
    four ``::`` fields), ``bad_user``, ``bad_movie``, ``bad_rating`` (not a
    finite decimal), ``bad_time`` (epoch seconds not an integer), else
    ``ok``.  The ``ok`` lines are exactly the typed rating records.
    """
    fields = rating_fields(_ratings(spark, tables_dir))
    reason = (F.when(is_blank("line"), "blank")
              .when(F.col("n_fields") < 4, "field_count")
              .when(F.col("user_id").isNull(), "bad_user")
              .when(F.col("movie_id").isNull(), "bad_movie")
              .when(F.col("rating").isNull(), "bad_rating")
              .when(F.col("epoch").isNull(), "bad_time")
              .otherwise("ok"))
    return fields.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating records computed on the fly (no table written)."""
    fields = rating_fields(_ratings(spark, tables_dir))
    return (fields.filter(valid_rating())
            .select("user_id", "movie_id", "rating", F.timestamp_seconds("epoch").alias("ts")))


# ------------------------------------------------------------- per movie

def movie_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ratings and their mean for every rated movie."""
    return (valid_ratings(spark, tables_dir).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))


def top_rated(ratings: DataFrame, movies: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Movies whose mean rating is strictly above ``threshold``, with each title line.

    The ratings are reduced to one row per movie (partial aggregation on the
    map side absorbs hot movies) before the join, so the join sees one row
    per movie on the ratings side.
    """
    means = (ratings.groupBy("movie_id").agg(F.avg("rating").alias("mean_rating"))
             .filter(F.col("mean_rating") > F.lit(threshold)))
    return means.join(movies.select("movie_id", "title"), "movie_id").select("movie_id", "mean_rating", "title")


def top_rated_movies_job(spark: SparkSession, ratings_path: str, movies_path: str,
                         output_dir: str, threshold: float = 4.0) -> DataFrame:
    """Write ``movie_id,mean_rating,title`` lines for movies rated above ``threshold``.

    Inputs are text files (or Parquet tables with a ``line`` column); the
    output folder must not exist yet.  Returns the rows read back from it.
    """
    ratings = counted_ratings(read_lines(spark, ratings_path))
    movies = movie_records(read_lines(spark, movies_path))
    result = top_rated(ratings, movies, threshold)
    result.write.parquet(output_dir + "/rows")
    rows = spark.read.parquet(output_dir + "/rows")
    write_text(rows, render_fields(F.col("movie_id"), F.col("mean_rating"), F.col("title")),
               output_dir + "/text")
    return rows


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_movies_job(spark, table_path(tables_dir, "rating_lines"),
                                table_path(tables_dir, "movie_lines"),
                                work_dir(spark, "top-rated-movies"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` pairs from the ``|``-separated genre field."""
    genre = F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre")
    return (movies.filter(F.col("genres").isNotNull()).select("movie_id", genre)
            .filter((F.col("genre") != "") & (F.col("genre") != "(no genres listed)"))
            .distinct())


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, mean rating and rated movies per genre.

    Ratings are summed per movie first, then joined to the movie's genres:
    the join carries one row per movie instead of one per rating, so a
    movie with a large share of the ratings costs no more than any other.
    """
    per_movie = (valid_ratings(spark, tables_dir).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    genres = movie_genres(movie_records(_movies(spark, tables_dir)))
    return (per_movie.join(genres, "movie_id").groupBy("genre")
            .agg(F.sum("n").alias("ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating"),
                 F.count(F.lit(1)).alias("movies")))


# Rating bands and their report order.  A rating below 0.5 or above 5.0 is
# 'invalid'; otherwise it is 'loved' from 4.5, 'liked' from 3.5, 'mixed'
# from 2.5 and 'disliked' below that.
RATING_BANDS = [("loved", 1), ("liked", 2), ("mixed", 3), ("disliked", 4), ("invalid", 5)]


def rating_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and distinct movies per rating band, with the band's order."""
    r = F.col("rating")
    band = (F.when((r < 0.5) | (r > 5.0), "invalid").when(r >= 4.5, "loved")
            .when(r >= 3.5, "liked").when(r >= 2.5, "mixed").otherwise("disliked"))
    counts = (valid_ratings(spark, tables_dir).select(band.alias("band"), "movie_id")
              .groupBy("band").agg(F.count(F.lit(1)).alias("ratings"),
                                   F.countDistinct("movie_id").alias("movies")))
    bands = spark.createDataFrame(RATING_BANDS, "band string, band_order int")
    # The band table is five literal rows.
    return counts.join(F.broadcast(bands), "band").select("band", "band_order", "ratings", "movies")


def user_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie id each user rated, duplicates kept, ascending."""
    return sorted_values(valid_ratings(spark, tables_dir), ["user_id"], "movie_id", "movie_ids")


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each movie: the newest record, the higher rating of equally new ones."""
    records = key_by(valid_ratings(spark, tables_dir), F.struct("user_id", "movie_id"))
    newest = records.groupBy("key").agg(F.max_by("value", F.struct("value.ts", "value.rating")).alias("value"))
    return values(newest)


def movie_recommendations(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """The movies that each user has not rated and would probably rate highest, learned from all ratings."""
    return recommend(valid_ratings(spark, tables_dir), "user_id", "movie_id", "rating", count)


def movie_rating_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie id on either side: all its titles and all its ratings, sorted."""
    movies = movie_records(_movies(spark, tables_dir)).select("movie_id", "title")
    ratings = counted_ratings(_ratings(spark, tables_dir))
    return cogroup(movies, ratings, "movie_id", "title", "rating", "titles", "ratings")


def title_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct code points of the upper-cased titles, numbered in code point order."""
    chars = (movie_records(_movies(spark, tables_dir))
             .select(F.explode(code_points(F.upper("title"))).alias("character")).distinct())
    ranked = global_rank(chars, [F.col("character").asc()], "position", job="title-characters")
    return ranked.select(F.col("position").cast("int").alias("position"), "character")


# ------------------------- the same results in DuckDB SQL, for tests


RATING_RECORDS_CLEAN_SQL = f"""WITH {VALID_RATINGS}
SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts FROM valid_ratings"""

MOVIE_MEAN_RATING_SQL = f"""WITH {VALID_RATINGS}
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM valid_ratings GROUP BY movie_id"""

TOP_RATED_MOVIES_SQL = f"""WITH {COUNTED_RATINGS}, {COUNTED_MOVIES},
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM counted_ratings GROUP BY movie_id HAVING avg(rating) > 4.0)
SELECT m.movie_id, m.mean_rating, c.title FROM means m JOIN counted_movies c USING (movie_id)"""

GENRE_MEAN_RATINGS_SQL = f"""WITH {VALID_RATINGS}, {COUNTED_MOVIES},
genres AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM counted_movies WHERE genres IS NOT NULL)
  WHERE genre <> '' AND genre <> '(no genres listed)')
SELECT g.genre, count(*) AS ratings, avg(r.rating) AS mean_rating, count(DISTINCT r.movie_id) AS movies
FROM valid_ratings r JOIN genres g USING (movie_id) GROUP BY g.genre"""

RATING_BAND_COUNTS_SQL = f"""WITH {VALID_RATINGS},
banded AS (
  SELECT movie_id, CASE WHEN rating < 0.5 OR rating > 5.0 THEN 'invalid' WHEN rating >= 4.5 THEN 'loved'
                        WHEN rating >= 3.5 THEN 'liked' WHEN rating >= 2.5 THEN 'mixed' ELSE 'disliked' END AS band
  FROM valid_ratings),
bands(band, band_order) AS (VALUES ('loved', 1), ('liked', 2), ('mixed', 3), ('disliked', 4), ('invalid', 5))
SELECT band, band_order, count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM banded JOIN bands USING (band) GROUP BY band, band_order"""

USER_RATED_MOVIES_SQL = f"""WITH {VALID_RATINGS}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids FROM valid_ratings GROUP BY user_id"""

LATEST_USER_RATINGS_SQL = f"""WITH {VALID_RATINGS}
SELECT user_id, movie_id, rating, make_timestamp(epoch * 1000000) AS ts FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch DESC, rating DESC) = 1"""

MOVIE_RATING_COGROUP_SQL = f"""WITH {COUNTED_RATINGS}, {COUNTED_MOVIES},
t AS (SELECT movie_id, list(title ORDER BY title) AS titles FROM counted_movies GROUP BY movie_id),
r AS (SELECT movie_id, list(rating ORDER BY rating) AS ratings FROM counted_ratings GROUP BY movie_id)
SELECT coalesce(t.movie_id, r.movie_id) AS movie_id, coalesce(t.titles, []::VARCHAR[]) AS titles,
       coalesce(r.ratings, []::DOUBLE[]) AS ratings
FROM t FULL OUTER JOIN r ON t.movie_id = r.movie_id"""

RATING_LINE_QUALITY_SQL = f"""WITH f AS (
  SELECT line, len(p) AS n, {sql_long('p[1]')} AS user_id, {sql_long('p[2]')} AS movie_id,
         {sql_decimal('p[3]')} AS rating, {sql_long('p[4]')} AS epoch
  FROM (SELECT line, {sql_split('line', '::')} AS p FROM rating_lines))
SELECT CASE WHEN {sql_blank('line')} THEN 'blank' WHEN n < 4 THEN 'field_count' WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie' WHEN rating IS NULL THEN 'bad_rating'
            WHEN epoch IS NULL THEN 'bad_time' ELSE 'ok' END AS reason,
       count(*) AS lines
FROM f GROUP BY 1"""
