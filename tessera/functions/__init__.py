"""Column expressions shared by the jobs; all run inside the JVM."""

from tessera.functions.arrays import (
    exclusive_range, fold_left, fold_right, head, inclusive_range, map_upsert, map_values_where, range_sum, tail,
)
from tessera.functions.text import (
    BLANKS, code_points, jvm_split, parse_decimal, parse_int, parse_long, space_words, strip_blanks,
    whitespace_tokens,
)

__all__ = [
    "BLANKS", "strip_blanks", "jvm_split", "space_words", "whitespace_tokens",
    "parse_long", "parse_int", "parse_decimal", "code_points",
    "fold_left", "fold_right", "range_sum", "inclusive_range", "exclusive_range", "head", "tail",
    "map_upsert", "map_values_where",
]
