"""Record parsers on small hand-made lines, odd ones included."""

from tessera.plans.payments import secondary_sort_keys, top_payment_values
from tessera.sources.records import (
    counted_ratings, flower_records, member_records, movie_records, payment_fields, rating_records,
)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_payment_reasons(spark):
    # Made-up payment lines for the test, deliberately malformed ones included.
    lines = ["1,2,3,4", " 5,6,7,8 ", "", " \t ", "1,2,3", "1,2,3,4,gift", "1,2,3,", "1,2,12.5,4",
             "1,2,1,000,4", "1,2,abc,4", "1,2, 77,4", "1,2,,4", "1,2,99999999999,4", "1,2,3,4,"]
    got = [(r.line, r.reason) for r in payment_fields(_lines(spark, lines)).collect()]
    want = dict(zip(lines, ["ok", "ok", "blank", "blank", "field_count", "field_count", "field_count",
                            "bad_number", "field_count", "bad_number", "ok", "bad_number", "bad_number", "ok"]))
    assert dict(got) == want


def test_top_payment_lines_split_the_original_line(spark):
    lines = ["1,1,40,9", "2,1,90,9", "3,2,90,8", "4,2,99,", "", "5,3,10,7,", "6,1,x,1"]
    assert sorted(r.payment for r in top_payment_values(_lines(spark, lines)).collect()) == [10, 40, 90, 90]


def test_secondary_sort_keys(spark):
    lines = ["1,9", "10,2,x", " 2 , 5", "a,1", "7", "   "]
    got = sorted((r.k1, r.k2) for r in secondary_sort_keys(_lines(spark, lines)).collect())
    assert got == [(1, 9), (2, 5), (10, 2)]


def test_rating_records_and_counted_ratings(spark):
    # Made-up rating lines for the test, deliberately malformed ones included.
    lines = ["1::2::4.5::1500000000", "1::2::4.5::1500000000", "", "   ", "2::3", "3::4::5.0::1600000000::",
             "4::5::4.0::1600000000\r", "5::x::3.0::1", "6::7::4,5::1", "7::8::five::1", "8::9::NaN::1",
             "9::10::7.5::1", "10::11:: 3.0 ::1", "11::12::-1::1", "12::13::3.0"]
    records = sorted((r.user_id, r.movie_id, r.rating) for r in rating_records(_lines(spark, lines)).collect())
    assert records == [(1, 2, 4.5), (1, 2, 4.5), (3, 4, 5.0), (4, 5, 4.0), (9, 10, 7.5), (10, 11, 3.0), (11, 12, -1.0)]
    counted = sorted((r.movie_id, r.rating) for r in counted_ratings(_lines(spark, lines)).collect())
    assert (13, 3.0) in counted and len(counted) == 8


def test_movie_titles_may_hold_the_separator(spark):
    # Made-up movie lines for the test.
    lines = ["1::Alpha (1999)::Drama|Comedy", "2::Beta::Gamma (2001)::Horror", "x::Bad::Drama", "3", "",
             "4::Solo (2000)"]
    got = sorted((r.movie_id, r.title, r.genres) for r in movie_records(_lines(spark, lines)).collect())
    assert got == [(1, "Alpha (1999)", "Drama|Comedy"), (2, "Beta", "Gamma (2001)"), (4, "Solo (2000)", None)]


def test_member_records(spark):
    # Made-up member lines for the test.
    lines = ["1:Ann:Female:30", "2:Bo::22", "3:Cy:Male:", "4:Di:F: 24", "5:Ed:M:abc", "6:Fa:M:-3",
             "7:Gu:M:1:", "8:Ha:M", "", "9:Io:Other:41:extra"]
    got = sorted(tuple(r) for r in member_records(_lines(spark, lines)).collect())
    assert got == [(1, "Ann", "Female", 30), (2, "Bo", "", 22), (4, "Di", "F", 24), (6, "Fa", "M", -3),
                   (7, "Gu", "M", 1)]


def test_flower_records(spark):
    # Made-up measurement lines for the test, deliberately malformed ones included.
    lines = ["5.1 3.5 1.4 0.2 amber-lily", "6.2 2.5  4.2 1.4 cobalt-lily", "6,2 2.5 5.1 1.6 cobalt-lily",
             "5.8 2.7 4.7 1.6 cobalt-lily ", "6.2 NaN 4 1.4 cobalt-lily", "6.4 2.5 4.6 1.2", "",
             "6.2 2.9 6 1.8 JADE-LILY"]
    got = sorted(r.species for r in flower_records(_lines(spark, lines)).collect())
    assert got == ["JADE-LILY", "amber-lily", "cobalt-lily"]
