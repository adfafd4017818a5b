"""DuckDB SQL fragments with the text semantics of :mod:`tessera.functions.text`.

Used to write DuckDB SQL giving the jobs' results, so they can be checked
by a second, independent engine.
"""

from __future__ import annotations

# chr(0) || ... || chr(32): the characters JVM trim removes.
BLANK_CHARS = " || ".join(f"chr({i})" for i in range(33))


def trim_blanks(expr: str) -> str:
    return f"trim({expr}, {BLANK_CHARS})"


def jvm_split(expr: str, sep: str) -> str:
    """``expr`` split on ``sep`` with trailing empty fields dropped ('' gives [''])."""
    parts = f"string_split({expr}, '{sep}')"
    last = (f"(len({parts}) - coalesce(list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true), "
            f"len({parts}) + 1) + 1)")
    return f"(CASE WHEN {expr} = '' THEN [''] ELSE {parts}[1:{last}] END)"


def parse_long(expr: str) -> str:
    t = trim_blanks(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def parse_int(expr: str) -> str:
    t = trim_blanks(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def parse_decimal(expr: str) -> str:
    t = trim_blanks(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def is_blank(expr: str) -> str:
    return f"({trim_blanks(expr)} = '')"


def utc(expr: str) -> str:
    """A time-zone-aware timestamp as a naive UTC timestamp."""
    return f"timezone('UTC', {expr})"


def window_start(ts: str, seconds: int, back: int | str = 0) -> str:
    """Start of the epoch-aligned ``seconds`` bucket holding ``ts``, minus ``back`` buckets."""
    step = seconds * 1_000_000
    return f"make_timestamp((floor(epoch_us({ts}) / {step}) - {back})::BIGINT * {step})"


# Valid rating records: four or more '::' fields, all typed.
VALID_RATINGS = f"""valid_ratings AS (
  SELECT user_id, movie_id, rating, epoch FROM (
    SELECT len(p) AS n, {parse_long('p[1]')} AS user_id, {parse_long('p[2]')} AS movie_id,
           {parse_decimal('p[3]')} AS rating, {parse_long('p[4]')} AS epoch
    FROM (SELECT {jvm_split('line', '::')} AS p FROM rating_lines))
  WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND epoch IS NOT NULL)"""

# Rating lines with an integer movie id (field 2) and a finite rating (field 3).
COUNTED_RATINGS = f"""counted_ratings AS (
  SELECT movie_id, rating FROM (
    SELECT {parse_long('p[2]')} AS movie_id, {parse_decimal('p[3]')} AS rating
    FROM (SELECT {jvm_split('line', '::')} AS p FROM rating_lines))
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL)"""

# Movie lines with an integer id and a title field.
COUNTED_MOVIES = f"""counted_movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT {parse_long('p[1]')} AS movie_id, p[2] AS title, p[3] AS genres
    FROM (SELECT {jvm_split('line', '::')} AS p FROM movie_lines))
  WHERE movie_id IS NOT NULL AND title IS NOT NULL)"""

# Payment lines with their quality reason.
PAYMENT_FIELDS = f"""payment_fields AS (
  SELECT line, n, order_id, user_id, payment, product_id,
         CASE WHEN {is_blank('line')} THEN 'blank'
              WHEN n <> 4 THEN 'field_count'
              WHEN order_id IS NULL OR user_id IS NULL OR payment IS NULL OR product_id IS NULL THEN 'bad_number'
              ELSE 'ok' END AS reason
  FROM (SELECT line, len(p) AS n, {parse_long('p[1]')} AS order_id, {parse_long('p[2]')} AS user_id,
               {parse_int('p[3]')} AS payment, {parse_long('p[4]')} AS product_id
        FROM (SELECT line, {jvm_split('line', ',')} AS p FROM payment_lines))),
valid_payments AS (SELECT order_id, user_id, payment, product_id FROM payment_fields WHERE reason = 'ok')"""

# Member records: exactly four ':' fields, integer id and age.
MEMBER_RECORDS = f"""member_records AS (
  SELECT id, name, gender, age FROM (
    SELECT len(p) AS n, {parse_long('p[1]')} AS id, p[2] AS name, p[3] AS gender, {parse_int('p[4]')} AS age
    FROM (SELECT {jvm_split('line', ':')} AS p FROM member_lines))
  WHERE n = 4 AND id IS NOT NULL AND age IS NOT NULL)"""

# Integers of the number files.
COUNTED_NUMBERS = f"""counted_numbers AS (
  SELECT file, value FROM (SELECT file, {parse_int('line')} AS value FROM number_lines) WHERE value IS NOT NULL)"""

# Newest info:name, info:gender and info:age per student row key.
STUDENT_ROWS = f"""student_rows AS (
  SELECT row_key,
         decode(arg_max(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'name')) AS name,
         decode(arg_max(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'gender')) AS gender,
         {parse_int("decode(arg_max(value, ts) FILTER (WHERE family = 'info' AND qualifier = 'age'))")} AS age
  FROM student_cells GROUP BY row_key)"""

# Words of the log lines and of the log topics' messages.
LOG_WORDS = f"log_words AS (SELECT file, unnest({jvm_split('line', ' ')}) AS word FROM log_lines)"
MESSAGE_WORDS = f"""message_words AS (
  SELECT {utc('timestamp')} AS ts, unnest({jvm_split('value', ' ')}) AS word
  FROM messages WHERE topic IN ('app-log', 'web-log'))"""


def whitespace_tokens(expr: str) -> str:
    """Lower-cased tokens split at each space, tab, LF, CR, FF or VT; trailing empties dropped."""
    low = f"lower({expr})"
    parts = f"regexp_split_to_array({low}, '[ \\t\\n\\r\\f\\v]')"
    last = (f"(len({parts}) - coalesce(list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true), "
            f"len({parts}) + 1) + 1)")
    return f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {low} = '' THEN [''] ELSE {parts}[1:{last}] END)"
