"""Strict parsing of text fields into numbers.

A number field, once trimmed of spaces and tabs, must match
``[+-]?(D+(\\.D*)?|\\.D+)([eE][+-]?D+)?`` with D an ASCII digit and must
give a finite double. Anything else (byte-order marks, Unicode minus
signs, no-break spaces, ``NaN``, ``Infinity``, junk) makes the field bad.
All checks are built-in string, regular-expression and cast expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number accepted in point files: optional sign, digits with an
# optional fraction or a bare fraction, optional exponent. \A and \z anchor
# at the absolute ends so a stray carriage return never matches.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer label accepted in labelled-point files.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Spelled-out non-finite values, any case, optional sign.
NON_FINITE_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity)\z"


def strip_one_cr(value: Column) -> Column:
    """Drop exactly one trailing carriage return, if there is one."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def is_blank(line: Column) -> Column:
    """True for an empty line or one of spaces and tabs only."""
    return trim_spaces_tabs(line) == ""


def trim_spaces_tabs(field: Column) -> Column:
    """Trim spaces and tabs (only) from both ends of a field."""
    return F.btrim(field, F.lit(" \t"))


def decimal_value(field: Column) -> Column:
    """The double a trimmed field denotes, an infinity if it is too large for one, or null when the field is no number."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def parse_number(field: Column) -> Column:
    """The finite double a trimmed field denotes, or null when the field is bad."""
    value = decimal_value(field)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def is_not_finite(field: Column) -> Column:
    """True when a trimmed field spells NaN, an infinity, or a number too large for a finite double."""
    too_large = field.rlike(NUMBER_PATTERN) & (F.abs(field.try_cast("double")) == F.lit(float("inf")))
    return field.rlike(NON_FINITE_PATTERN) | F.coalesce(too_large, F.lit(False))


def parse_integer(field: Column) -> Column:
    """The bigint a trimmed field denotes, or null when it is not an integer in range."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
