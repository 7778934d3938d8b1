"""Expressions for dirty text. None of them fails on malformed input, in ANSI mode or outside it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"


def null_string() -> Column:
    """A null that can be stored: file formats reject nulls without a type."""
    return F.lit(None).cast("string")


def extract_integer(text: Column, pattern: str, kind: str) -> Column:
    """The first group of ``pattern`` as an integer of type ``kind``; null if absent or out of range."""
    # A failed cast throws internally, which is slow, so the common non-match is made null beforehand.
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(kind)


def try_parse_int(text: Column) -> Column:
    """Read ids such as ``' 012 '``, ``'+12'`` or ``'12.7'`` as 32-bit integers; anything else is null."""
    return extract_integer(text, _DECIMAL_NUMBER, "int")


def normalise_text(text: Column | str) -> Column:
    """Text in lower case and without outer spaces: the form in which spellings are compared."""
    return F.lower(F.trim(text))


def lookup_value(text: Column, table: dict[str, str]) -> Column:
    """The entry of a small fixed table for ``text``; null if it has none."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in table.items() for part in entry)), text
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in the given order, joined by commas."""
    return F.concat_ws(
        ",", *(F.when(holds, name) for name, holds in conditions.items())
    )


def weighted_mode(text: str, uses: str) -> Column:
    """Aggregate: the ``text`` with the most ``uses``; ties take the least by code point."""
    return F.min(F.struct(F.negative(uses), F.col(text).alias("text")))["text"]
