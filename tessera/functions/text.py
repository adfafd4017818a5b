"""Text expressions with the semantics of JVM string handling.

Text files are parsed the way JVM programs commonly parse them:

* ``String.split(sep)`` drops *trailing* empty fields but keeps leading and
  inner ones, and an empty string splits to one empty field.  Spark's
  ``split`` keeps every field, so :func:`jvm_split` trims the tail itself.
* ``String.trim()`` removes every character up to U+0020 (tabs, carriage
  returns, NUL, ...), while Spark's ``trim`` removes spaces only.  The same
  set is used by :func:`strip_blanks`.

Everything here is a plain Column expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what JVM String.trim() strips from both ends.
BLANKS = "".join(chr(c) for c in range(0x21))

# Java regular-expression metacharacters that must be escaped in a separator.
_REGEX_META = set(".$|()[]{}^?*+\\")

_SIGNED_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_regex_literal(sep: str) -> str:
    """A Java regex matching ``sep`` literally (escapes metacharacters only)."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in sep)


def strip_blanks(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends, like JVM ``trim``."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only characters up to U+0020."""
    return strip_blanks(c) == ""


def _split_literal(col: Column, sep: str) -> Column:
    """``split(col, sep, -1)`` for a literal separator, on the JVM's fast path.

    ``String.split`` only skips compiling a regular expression for one
    (possibly escaped) character.  A longer separator is first replaced by
    NUL and the NUL split instead; rows that already hold a NUL use the
    regular-expression split, so the result is exact for every input.
    """
    if len(sep) == 1:
        return F.split(col, java_regex_literal(sep), -1)
    fast = F.split(F.replace(col, F.lit(sep), F.lit("\u0000")), "\u0000", -1)
    exact = F.split(col, java_regex_literal(sep), -1)
    return F.when(F.instr(col, "\u0000") > 0, exact).otherwise(fast)


def jvm_split(c: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` and drop trailing empty fields.

    ``"a,b,,"`` gives ``[a, b]``, ``",a"`` gives ``["", a]``, ``""`` gives
    ``[""]`` and ``",,"`` gives ``[]``.

    Separators made of one repeated character (``,``, ``:``, ``::``, a
    space) are handled without higher-order functions or regular
    expressions, so the expression stays in generated code: matches are
    taken left to right, so a trailing run of ``L`` separator characters is
    ``L / len(sep)`` trailing empty fields when ``len(sep)`` divides ``L``;
    otherwise the run ends in a non-empty field (``"a:::"`` on ``"::"`` is
    ``[a, :]``) and nothing is dropped.  Other separators use an array scan
    for the last non-empty field.
    """
    col = _col(c)
    empty = F.array().cast("array<string>")
    if len(set(sep)) == 1:
        m = len(sep)
        run = F.length(col) - F.length(F.rtrim(col, F.lit(sep[0])))
        # Field count of the full split, from the number of (non-overlapping,
        # left to right) separator matches, so the split array is used once.
        matches = F.floor((F.length(col) - F.length(F.replace(col, F.lit(sep), F.lit("")))) / m).cast("int")
        whole = F.length(col) == run
        drop = F.when(run % m == 0, F.floor(run / m).cast("int")).otherwise(F.lit(0))
        return (F.when(col == "", F.array(F.lit("")))
                .when(whole & (run % m == 0), empty)
                .otherwise(F.slice(_split_literal(col, sep), 1, matches + 1 - drop)))
    parts = _split_literal(col, sep)
    last_filled = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(F.lit(0))))
    return F.when(col == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, last_filled))


def space_words(c: Column | str) -> Column:
    """Words of a line split on single spaces, trailing empty words dropped."""
    return jvm_split(c, " ")


def whitespace_tokens(c: Column | str) -> Column:
    """Lower-case, then split at every single space, tab, LF, CR, FF or VT.

    Trailing empty tokens are dropped; leading and inner ones stay.  This is
    the tokenisation of ``pyspark.ml.feature.Tokenizer``, written as an
    expression so it can be used without a pipeline.  Each white-space
    character is mapped to a space first, which keeps every boundary and
    lets the split take the single-character fast path.
    """
    spaced = F.translate(F.lower(_col(c)), "\t\n\r\f\u000b", "     ")
    return jvm_split(spaced, " ")


def parse_long(c: Column | str) -> Column:
    """Blanks trimmed, an optional sign and ASCII digits that fit 64 bits; else null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_SIGNED_INTEGER), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Like :func:`parse_long`, within the signed 32-bit range; else null."""
    t = strip_blanks(c)
    return F.when(t.rlike(_SIGNED_INTEGER), t.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """A finite number in plain decimal notation (``4``, ``-1``, ``3.5``); else null.

    Blanks are trimmed.  Exponents, ``NaN``, ``Infinity``, a comma as decimal
    mark and type suffixes are rejected.
    """
    t = strip_blanks(c)
    value = t.try_cast("double")
    return F.when(t.rlike(_PLAIN_DECIMAL) & (F.abs(value) < F.lit(float("inf"))), value)


def field(parts: Column, index: int) -> Column:
    """Zero-based array access that gives null past the end."""
    return F.get(parts, index)


def code_points(c: Column | str) -> Column:
    """The Unicode code points of a string as one-character strings."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def parse_once(df, parts: Column, fields, keep: tuple[str, ...] = ()):
    """Split each row once and derive typed ``fields`` from the parts.

    ``fields(parts)`` returns aliased Column expressions of the split array.
    The split is projected first and the fields are produced by ``inline``
    of a one-element array: filters on the parsed fields then stay above
    the generator instead of being pushed down into the scan with the whole
    split expression copied into every predicate.
    """
    staged = df.select(*keep, parts.alias("_parts"))
    return staged.select(*keep, F.inline(F.array(F.struct(*fields(F.col("_parts"))))))
