"""Round trips through files, JDBC, the keyed table and the cell table."""

import os

from pyspark.sql import functions as F
from tessera.sources.cells import cells_to_rows, rows_to_cells


def test_cells_round_trip_newest_version_wins(spark):
    rows = spark.createDataFrame([(1, "Ann", "F", "30"), (2, "Bo", None, " 21")], "id long, name string, gender string, age string")
    old = rows_to_cells(rows, F.col("id"), "info", ["name", "gender", "age"], ts=F.lit(100))
    newer = rows_to_cells(rows.filter("id = 1").withColumn("age", F.lit("31")), F.col("id"), "info", ["age"],
                          ts=F.lit(200))
    other = spark.createDataFrame([("3", "score", "math", 5, bytearray(b"90"))],
                                  "row_key string, family string, qualifier string, ts bigint, value binary")
    cells = old.unionByName(newer).unionByName(other)
    got = sorted(map(repr, (tuple(r) for r in cells_to_rows(cells, "info", ["name", "gender", "age"]).collect())))
    assert got == sorted(map(repr, [("1", "Ann", "F", "31"), ("2", "Bo", None, " 21"), ("3", None, None, None)]))


def test_read_json_lines_with_declared_schema(spark, scratch):
    from tessera.sources.files import read_json_lines
    path = os.path.join(scratch, "people.json")
    # Made-up people for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"name": "Ann", "age": 30, "hobby": "chess"}\n{"name": "Bo", "city": "x"}\n')
    got = sorted(map(repr, (tuple(r) for r in read_json_lines(spark, path, "name string, age int, hobby string").collect())))
    assert got == sorted(map(repr, [("Ann", 30, "chess"), ("Bo", None, None)]))
