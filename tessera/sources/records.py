"""Typed records parsed from the raw text tables.

Each parser takes a DataFrame with a ``line`` column and returns columns
derived with JVM expressions only.  Lines are never dropped silently by a
parser; callers decide what counts (a ``valid`` flag or nullable fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    field, is_blank, jvm_split, parse_decimal, parse_int, parse_long, parse_once,
)


# ---------------------------------------------------------------- ratings

def rating_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``user::movie::rating::epoch_seconds`` split into typed, nullable fields.

    Adds ``n_fields``, ``user_id``, ``movie_id``, ``rating`` and ``epoch``;
    a field that does not parse (or is missing) is null.
    """
    def fields(p):
        return [F.size(p).alias("n_fields"), parse_long(field(p, 0)).alias("user_id"),
                parse_long(field(p, 1)).alias("movie_id"), parse_decimal(field(p, 2)).alias("rating"),
                parse_long(field(p, 3)).alias("epoch")]
    return parse_once(lines, jvm_split(F.col(line_col), "::"), fields, keep=tuple(lines.columns))


def valid_rating() -> Column:
    """A complete rating record: four or more fields, every one of them typed."""
    return ((F.col("n_fields") >= 4) & F.col("user_id").isNotNull()
            & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
            & F.col("epoch").isNotNull())


def split_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rating records and the quarantined lines, unchanged.

    Records: ``user_id bigint, movie_id bigint, rating double, ts timestamp``.
    """
    fields = rating_fields(lines).withColumn("_valid", F.coalesce(valid_rating(), F.lit(False)))
    records = (fields.filter("_valid")
               .select("user_id", "movie_id", "rating",
                       F.timestamp_seconds("epoch").alias("ts")))
    rejected = fields.filter(~F.col("_valid")).select("line")
    return records, rejected


def rating_records(lines: DataFrame) -> DataFrame:
    return split_ratings(lines)[0]


def counted_ratings(lines: DataFrame) -> DataFrame:
    """Lines with an integer movie id (field 2) and a finite rating (field 3).

    The looser rule of the movie-rating jobs: the user and time fields are not
    looked at.  Columns: ``movie_id bigint, rating double``.
    """
    def fields(p):
        return [parse_long(field(p, 1)).alias("movie_id"), parse_decimal(field(p, 2)).alias("rating")]
    return (parse_once(lines, jvm_split(F.col("line"), "::"), fields)
            .filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()))


# ----------------------------------------------------------------- movies

def movie_records(lines: DataFrame) -> DataFrame:
    """``movie::title::genres`` lines with an integer id and a title field.

    Columns: ``movie_id bigint, title string, genres string`` (genres null
    when the third field is missing).  The title is field 2 exactly as
    written, even when the title itself holds ``::``.
    """
    def fields(p):
        return [parse_long(field(p, 0)).alias("movie_id"), field(p, 1).alias("title"),
                field(p, 2).alias("genres")]
    return (parse_once(lines, jvm_split(F.col("line"), "::"), fields)
            .filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull()))


# --------------------------------------------------------------- payments

PAYMENT_REASONS = ("blank", "field_count", "bad_number", "ok")


def payment_fields(lines: DataFrame) -> DataFrame:
    """``order_id,user_id,payment,product_id`` with a quality ``reason``.

    ``reason`` is the first that applies: ``blank``, ``field_count`` (not
    exactly four fields after dropping trailing empty ones), ``bad_number``
    (an id is not a 64-bit integer or the payment not a 32-bit one), else
    ``ok``.
    """
    def fields(p):
        return [F.size(p).alias("n_fields"), parse_long(field(p, 0)).alias("order_id"),
                parse_long(field(p, 1)).alias("user_id"), parse_int(field(p, 2)).alias("payment"),
                parse_long(field(p, 3)).alias("product_id")]
    typed = parse_once(lines, jvm_split(F.col("line"), ","), fields, keep=("line",))
    reason = (F.when(is_blank("line"), "blank")
              .when(F.col("n_fields") != 4, "field_count")
              .when(F.col("order_id").isNull() | F.col("user_id").isNull()
                    | F.col("payment").isNull() | F.col("product_id").isNull(), "bad_number")
              .otherwise("ok"))
    return typed.withColumn("reason", reason)


def payment_records(lines: DataFrame) -> DataFrame:
    """Valid payment records: ``order_id, user_id bigint, payment int, product_id bigint``."""
    return (payment_fields(lines).filter(F.col("reason") == "ok")
            .select("order_id", "user_id", "payment", "product_id"))


# ---------------------------------------------------------------- numbers

def counted_numbers(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that hold one signed 32-bit integer (blanks trimmed) as ``value``."""
    return (parse_once(lines, F.col("line"), lambda p: [parse_int(p).alias("value")], keep=keep)
            .filter(F.col("value").isNotNull()))


# ---------------------------------------------------------------- members

def member_fields(lines: DataFrame) -> DataFrame:
    """``id:name:gender:age`` split with ``n_fields``, typed ``id`` and ``age``."""
    def fields(p):
        return [F.size(p).alias("n_fields"), parse_long(field(p, 0)).alias("id"), field(p, 1).alias("name"),
                field(p, 2).alias("gender"), field(p, 3).alias("age_text"), parse_int(field(p, 3)).alias("age")]
    return parse_once(lines, jvm_split(F.col("line"), ":"), fields, keep=("line",))


def member_records(lines: DataFrame) -> DataFrame:
    """Counted member records: exactly four fields, integer id and age.

    Columns ``id bigint, name string, gender string, age int``; name and
    gender exactly as written.
    """
    return (member_fields(lines)
            .filter((F.col("n_fields") == 4) & F.col("id").isNotNull() & F.col("age").isNotNull())
            .select("id", "name", "gender", "age"))


# ---------------------------------------------------------------- flowers

FLOWER_FEATURES = ("f1", "f2", "f3", "f4")


def flower_records(lines: DataFrame) -> DataFrame:
    """``f1 f2 f3 f4 species`` lines with four finite decimals and a species.

    Columns: ``line, f1..f4 double, species string``.  Lines with another
    field count, an unparsable number or an empty species are left out.
    """
    def fields(p):
        nums = [parse_decimal(field(p, i)).alias(name) for i, name in enumerate(FLOWER_FEATURES)]
        return [F.size(p).alias("_n"), *nums, field(p, 4).alias("species")]
    return (parse_once(lines, jvm_split(F.col("line"), " "), fields, keep=("line",))
            .filter((F.col("_n") == 5) & (F.col("species") != "")
                    & F.col("f1").isNotNull() & F.col("f2").isNotNull()
                    & F.col("f3").isNotNull() & F.col("f4").isNotNull())
            .drop("_n"))
