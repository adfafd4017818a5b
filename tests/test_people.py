"""Jobs on people, titles and features against plain Python over the same lines."""

import os
from collections import Counter

import pytest
from tessera.plans import flowers, ratings, students
from tessera.sources.records import FLOWER_FEATURES


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_characters_of_titles(spark, odd):
    from tessera.sources.files import read_lines
    from tessera.sources.records import movie_records
    from tessera.sources.tables import table_path

    titles = [r.title for r in movie_records(read_lines(spark, table_path(odd, "movie_lines"))).collect()]
    expected = sorted({c for t in titles for c in t.upper()})
    got = sorted(map(tuple, ratings.title_characters(spark, odd).collect()))
    assert got == list(enumerate(expected, 1))


def test_newest_attributes_of_students(spark, odd):
    newest = {}
    for c in spark.read.parquet(os.path.join(odd, "student_cells.parquet")).where("family = 'info'").collect():
        newest[c.row_key, c.qualifier] = max(newest.get((c.row_key, c.qualifier), (-1, b"")), (c.ts, bytes(c.value)))
    expected = {}
    for (key, qualifier), (_, value) in newest.items():
        expected.setdefault(key, {})[qualifier] = value.decode()
    got = students.member_attribute_maps(spark, odd).collect()
    assert {r.row_key: r.attributes for r in got} == expected and len(got) == len(expected)
    assert all(r.has_nickname == ("nickname" in r.attributes) for r in got)
    assert all(r.adult_age is None or r.adult_age >= 18 for r in got)


def test_features_with_few_values_are_categories(spark, odd):
    counted = flowers.counted_flowers(spark, odd).collect()
    for row in flowers.flower_feature_categories(spark, odd).collect():
        kept = [r for r in counted if row.setting == "all" or r.species != "amber-lily"]
        assert row.distinct_values == len({r[FLOWER_FEATURES[row.feature]] for r in kept})
        assert row.is_categorical == (row.distinct_values <= row.max_categories)
