"""Column expressions for splitting and normalizing text.

Whitespace means the space and the control characters from tab to carriage return, matching ``\\s`` in Spark regexes
and ``bytes.split`` in Python. A word is a run of non-whitespace characters.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    text = null_to_empty(text)
    return F.array_remove(
        _split_on_white_space(text, F.replace(text, F.lit("\n"), F.lit(" "))), ""
    )


def split_line(line: Column) -> Column:
    """Split a line with no newlines into words, keeping empty strings from leading, trailing or repeated whitespace."""
    return _split_on_white_space(line, line)


def _split_on_white_space(text: Column, single_line_text: Column) -> Column:
    # Splitting on a single character is twice as fast as a regex split and is sufficient for most texts.
    needs_regex = reduce(or_, map(text.contains, "\t\v\f\r"))
    return F.when(needs_regex, F.split(text, r"\s")).otherwise(
        F.split(single_line_text, " ")
    )


def split_lines(text: Column | str) -> Column:
    """Split text on newlines. Null yields a single empty line."""
    return F.split(null_to_empty(text), "\n")


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains non-whitespace. Checking the first character usually avoids the regex."""
    return (text >= "!") | text.rlike(r"\S")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with one space. The regex skips single spaces, which need no replacement."""
    return F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]\s*| \s+", " ")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
