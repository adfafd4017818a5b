"""Jobs over the wide-column student table (cells of family ``info``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.arrays import map_values_where
from tessera.functions.text import is_blank, parse_int
from tessera.operators.materialize import materialize
from tessera.sources.cells import cell_text, cells_to_rows, row_maps
from tessera.sources.files import read_lines
from tessera.sources.records import member_fields, member_records
from tessera.sources.tables import read_table, table_path
from tessera.plans.duckdb_text import MEMBER_RECORDS, STUDENT_ROWS, parse_int as sql_int

log = logging.getLogger(__name__)

STUDENT_QUALIFIERS = ["name", "gender", "age"]


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_cells")


def student_rows(cells: DataFrame) -> DataFrame:
    """One typed row per row key: newest ``info:name``, ``info:gender``, ``info:age``."""
    rows = cells_to_rows(cells, "info", STUDENT_QUALIFIERS)
    return rows.select("row_key", "name", "gender", parse_int(F.col("age")).alias("age"))


def read_students(cells: DataFrame, job: str = "students") -> tuple[int, DataFrame]:
    """Count the students, then list them, reading the cells only once.

    The typed rows are written to the checkpoint folder; the count and the
    listing both read that table.
    """
    rows = materialize(student_rows(cells), job)
    return rows.count(), rows


def student_cells_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    count, rows = read_students(_cells(spark, tables_dir))
    log.info("students read: %d", count)
    return rows


def student_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct row keys."""
    return _cells(spark, tables_dir).agg(F.countDistinct("row_key").alias("students"))


def student_versions(cells: DataFrame) -> DataFrame:
    """How each student's record read over time: one row per write of a name, gender or age.

    ``valid_from`` is the time of the write, ``valid_to`` that of the next one
    (null for the last).  Every field shows its newest text up to then; an age
    that is no integer reads as null.
    """
    written = cells.where((F.col("family") == "info") & F.col("qualifier").isin(STUDENT_QUALIFIERS))
    # A struct keeps a written value apart from a field that was not written.
    newest = [F.max(F.when(F.col("qualifier") == q, F.struct("value"))).alias(q) for q in STUDENT_QUALIFIERS]
    writes = written.groupBy("row_key", "ts").agg(*newest)
    student = Window.partitionBy("row_key").orderBy("ts")
    so_far = {q: cell_text(F.last(q, ignorenulls=True).over(student)["value"]) for q in STUDENT_QUALIFIERS}
    periods = writes.select("row_key", F.col("ts").alias("valid_from"), F.lead("ts").over(student).alias("valid_to"),
                            *[text.alias(q) for q, text in so_far.items()])
    return periods.withColumn("age", parse_int(F.col("age")))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every student's record with the period it was valid."""
    return student_versions(_cells(spark, tables_dir))


def reconcile(members: DataFrame, students: DataFrame, fields: list[str]) -> DataFrame:
    """Compare member records with students, row key by row key.

    ``status`` is ``member_only``, ``student_only``, ``equal`` or ``different``,
    and ``differing`` lists the fields whose value no record of the member has.
    A null on the student's side never agrees.
    """
    sides = members.groupBy(F.col("id").cast("string").alias("row_key")).agg(
        F.lit(True).alias("member"), *[F.collect_set(f).alias(f"all_{f}") for f in fields])
    both = students.withColumn("student", F.lit(True)).join(sides, "row_key", "full")
    differs = [F.when(~F.coalesce(F.array_contains(f"all_{f}", F.col(f)), F.lit(False)), F.lit(f)) for f in fields]
    differing = F.when(F.col("member") & F.col("student"), F.array_compact(F.array(*differs)))
    status = (F.when(F.col("student").isNull(), "member_only").when(F.col("member").isNull(), "student_only")
              .when(F.size("differing") == 0, "equal").otherwise("different"))
    return both.withColumn("differing", differing).select("row_key", status.alias("status"), "differing")


def member_student_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is missing among members or students, and which fields of the others disagree."""
    members = member_records(read_lines(spark, table_path(tables_dir, "member_lines")))
    return reconcile(members, student_rows(_cells(spark, tables_dir)), STUDENT_QUALIFIERS)


def member_attribute_maps(spark: SparkSession, tables_dir: str, min_age: int = 18) -> DataFrame:
    """Per row key: qualifier -> newest text of the info family, with two tests on it."""
    maps = row_maps(_cells(spark, tables_dir), "info")
    age = parse_int(F.col("attributes")["age"])
    return maps.select("row_key", "attributes",
                       F.map_contains_key("attributes", "nickname").alias("has_nickname"),
                       F.when(age >= min_age, age).alias("adult_age"))


def latest_attributes(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Per member id the newest value of every attribute, from member lines and then ``info`` cells.

    ``members`` holds ``line, id, name, gender, age_text``.  Lines are written
    in their text order, cells after them by time; a later write replaces an
    earlier one.  ``filled`` leaves out values that are empty or blank.
    """
    fields = F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("text"))
                       for k, c in (("name", "name"), ("gender", "gender"), ("age", "age_text"))])
    first = members.select(F.col("id").cast("string").alias("row_key"), F.explode(fields).alias("w"), "line").select(
        "row_key", "w.*", F.struct(F.lit(0).alias("turn"), F.lit(0).cast("bigint").alias("ts"), "line").alias("place"))
    later = cells.where("family = 'info'").select(
        "row_key", F.col("qualifier").alias("key"), cell_text(F.col("value")).alias("text"),
        F.struct(F.lit(1).alias("turn"), "ts", F.lit("").alias("line")).alias("place"))
    newest = first.unionByName(later).where("key IS NOT NULL").groupBy("row_key", "key").agg(
        F.max_by("text", "place").alias("text"), F.min("place.turn").alias("turn"))
    maps = newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "text"))).alias("attributes"), F.min("turn").alias("turn"))
    return maps.where("turn = 0").select(
        F.col("row_key").cast("bigint").alias("id"), "attributes",
        map_values_where(F.col("attributes"), lambda v: ~is_blank(v)).alias("filled"))


def member_map_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes of every member, student cells overruling the member lines."""
    members = member_fields(read_lines(spark, table_path(tables_dir, "member_lines")))
    counted = members.where((F.col("n_fields") == 4) & F.col("id").isNotNull())
    return latest_attributes(counted, _cells(spark, tables_dir))


def report_line(row_key, name, gender, age):
    """``Row id: K, Student name: N, gender: G and age: A``; nulls print as ``null``."""
    def text(c):
        return F.coalesce(c.cast("string"), F.lit("null"))
    return F.concat(F.lit("Row id: "), text(row_key), F.lit(", Student name: "), text(name),
                    F.lit(", gender: "), text(gender), F.lit(" and age: "), text(age))


def _print_lines(rows) -> None:
    for r in rows:
        print(r["line"])


def student_report_lines(spark: SparkSession, tables_dir: str, emit: bool = True) -> DataFrame:
    """One formatted line per student; the lines are also printed by the executors."""
    _, rows = read_students(_cells(spark, tables_dir), job="student-report")
    lines = rows.select("row_key", report_line(F.col("row_key"), F.col("name"), F.col("gender"),
                                               F.col("age")).alias("line"))
    if emit:
        lines.foreachPartition(_print_lines)
    return lines


# ------------------------- the same results in DuckDB SQL, for tests


STUDENT_CELLS_READ_SQL = f"""WITH {STUDENT_ROWS} SELECT row_key, name, gender, age FROM student_rows"""

STUDENT_ROW_COUNT_SQL = "SELECT count(DISTINCT row_key) AS students FROM student_cells"

STUDENT_REPORT_LINES_SQL = f"""WITH {STUDENT_ROWS}
SELECT row_key, 'Row id: ' || row_key || ', Student name: ' || coalesce(name, 'null') || ', gender: '
       || coalesce(gender, 'null') || ' and age: ' || coalesce(age::VARCHAR, 'null') AS line
FROM student_rows"""

STUDENT_HISTORY_SQL = f"""WITH cells AS (
  SELECT * FROM student_cells WHERE family = 'info' AND qualifier IN ('name', 'gender', 'age')),
times AS (SELECT DISTINCT row_key, ts FROM cells),
texts AS (
  SELECT t.row_key, t.ts,
         decode(arg_max(value, c.ts) FILTER (WHERE qualifier = 'name')) AS name,
         decode(arg_max(value, c.ts) FILTER (WHERE qualifier = 'gender')) AS gender,
         decode(arg_max(value, c.ts) FILTER (WHERE qualifier = 'age')) AS age
  FROM times t JOIN cells c ON c.row_key = t.row_key AND c.ts <= t.ts GROUP BY t.row_key, t.ts)
SELECT row_key, ts AS valid_from, lead(ts) OVER (PARTITION BY row_key ORDER BY ts) AS valid_to,
       name, gender, {sql_int('age')} AS age
FROM texts"""

MEMBER_STUDENT_RECONCILIATION_SQL = f"""WITH {MEMBER_RECORDS}, {STUDENT_ROWS},
m AS (SELECT id::VARCHAR AS row_key, list(name) AS names, list(gender) AS genders, list(age) AS ages
      FROM member_records GROUP BY id),
both_sides AS (
  SELECT coalesce(m.row_key, s.row_key) AS row_key, m.row_key IS NULL AS no_member, s.row_key IS NULL AS no_student,
         list_filter([CASE WHEN NOT coalesce(list_contains(names, s.name), false) THEN 'name' END,
                      CASE WHEN NOT coalesce(list_contains(genders, s.gender), false) THEN 'gender' END,
                      CASE WHEN NOT coalesce(list_contains(ages, s.age), false) THEN 'age' END],
                     lambda x: x IS NOT NULL) AS d
  FROM m FULL JOIN student_rows s ON s.row_key = m.row_key)
SELECT row_key, CASE WHEN no_student THEN 'member_only' WHEN no_member THEN 'student_only'
                     WHEN len(d) = 0 THEN 'equal' ELSE 'different' END AS status,
       CASE WHEN NOT no_student AND NOT no_member THEN d END AS differing
FROM both_sides"""
