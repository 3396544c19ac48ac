"""Column-level building blocks: distances, hash sampling and number parsing.

Everything here returns ``pyspark.sql.Column`` expressions built from
built-in functions, so they compile inside whole-stage codegen.
"""

from clumps.functions.distance import distance, squared_distance, squared_distance_to_literal
from clumps.functions.hashing import hash_value, sample_predicate, HASH_RANGE
from clumps.functions.numbers import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    strip_one_cr,
    is_blank,
    trim_spaces_tabs,
    parse_number,
)

__all__ = [
    "distance",
    "squared_distance",
    "squared_distance_to_literal",
    "hash_value",
    "sample_predicate",
    "HASH_RANGE",
    "NUMBER_PATTERN",
    "INTEGER_PATTERN",
    "strip_one_cr",
    "is_blank",
    "trim_spaces_tabs",
    "parse_number",
]
