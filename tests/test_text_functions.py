"""JVM string semantics of the text expressions.

The strings are made up for the tests, malformed numbers included.
"""

from pyspark.sql import functions as F

from tessera.functions.text import (
    code_points, jvm_split, parse_decimal, parse_int, parse_long, space_words, strip_blanks,
    whitespace_tokens,
)


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


def test_split_drops_trailing_empty_fields_only(spark):
    cases = {
        ("a:::", "::"): ["a", ":"],
        ("a  b  ", " "): ["a", "", "b"],
        ("", " "): [""],
        (" ", " "): [],
        (" a", " "): ["", "a"],
        ("1,2,3,", ","): ["1", "2", "3"],
        (",,", ","): [],
        ("a|b||", "|"): ["a", "b"],
        ("x.y.", "."): ["x", "y"],
    }
    for (text, sep), want in cases.items():
        assert _one(spark, lambda c: jvm_split(c, sep), text) == want, (text, sep)


def test_space_words_keep_tabs_and_carriage_returns(spark):
    assert _one(spark, space_words, "a\tb  c\r ") == ["a\tb", "", "c\r"]


def test_strip_blanks_removes_control_characters(spark):
    assert _one(spark, strip_blanks, "\t\r\n\x00 x y \x1f") == "x y"
    assert _one(spark, strip_blanks, " x") == " x"


def test_integer_parsing(spark):
    longs = {" +12 ": 12, "7\r": 7, "-0": 0, "99999999999": 99999999999, "1e3": None, "12.0": None,
             "1,000": None, "": None, "n/a": None, "٣": None, "9223372036854775808": None}
    for text, want in longs.items():
        assert _one(spark, parse_long, text) == want, text
    assert _one(spark, parse_int, "99999999999") is None
    assert _one(spark, parse_int, "-2147483648") == -2147483648


def test_decimal_parsing(spark):
    cases = {" 3.0 ": 3.0, "4.": 4.0, ".5": 0.5, "-1": -1.0, "NaN": None, "Infinity": None, "4,5": None,
             "five": None, "1e3": None, "5d": None, "": None, "1" + "0" * 400: None}
    for text, want in cases.items():
        assert _one(spark, parse_decimal, text) == want, text


def test_whitespace_tokens(spark):
    assert _one(spark, whitespace_tokens, "Hi  There\tYOU\n") == ["hi", "", "there", "you"]
    assert _one(spark, whitespace_tokens, "") == [""]
    assert _one(spark, whitespace_tokens, None) is None
    assert _one(spark, whitespace_tokens, "a,b\u000bc\fd") == ["a,b", "c", "d"]


def test_upper_case_and_code_points(spark):
    up = _one(spark, lambda c: code_points(F.upper(c)), "straße ﬁ😀")
    assert up == list("STRASSE FI😀")
