"""Document-level counts and ratios used to assess text quality."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.llm.text import (
    evaluate_once,
    is_not_blank,
    split_lines,
    null_to_empty,
    words,
)
from touchloom.sources.scratch import materialize

REPEAT_NGRAM_SIZE = 3

# Characters that are common in markup, menus and spam, but rare in prose.
_SYMBOLS = "#*$%&|<>"


def compute_text_counts(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Materialize ``passthrough_columns`` with the following counts over each full ``text``. Null text yields zeros.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words).
    - ``n_repeat_words``: words covered by any trigram that occurs more than once.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line).
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_signs`` (anything but letters, digits and whitespace).
    """
    # Each projection references the previous one's arrays several times, so Spark does not inline and recompute them.
    tokenized = docs.select(
        F.struct(*passthrough_columns).alias("carried"),
        words("text").alias("words"),
        F.filter(split_lines("text"), is_not_blank).alias("lines"),
        F.regexp_replace(null_to_empty("text"), "[a-z ]+", "").alias("unusual"),
    )
    with_ngrams = tokenized.withColumn("windows", _hash_ngrams(F.col("words")))
    counts = (
        count.cast("long").alias(name) for name, count in _count_columns().items()
    )
    return materialize(with_ngrams.select("carried.*", *counts))


def text_ratio_columns() -> dict[str, Column]:
    """Return length-normalized ratios of the ``compute_text_counts`` columns. They are null for texts with no words."""
    ratios = {
        "word_length": ("word_chars", "n_words"),
        "line_length": ("n_words", "n_lines"),
        "distinct_words": ("n_distinct_words", "n_words"),
        "repeated_words": ("n_repeat_words", "n_words"),
        "repeated_lines": ("n_dup_lines", "n_lines"),
        "symbols": ("n_symbols", "word_chars"),
        "capitals": ("n_capitals", "word_chars"),
        "digits": ("n_digits", "word_chars"),
        "signs": ("n_signs", "word_chars"),
    }
    return {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in ratios.items()
    }


def _count_columns() -> dict[str, Column]:
    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"{char_class}+", ""))

    return {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("windows")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_symbols": count_chars_excluding(f"[^{_SYMBOLS}]"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_digits": count_chars_excluding(r"\P{N}"),
        "n_signs": count_chars_excluding(r"[\p{L}\p{M}\p{N}\s]"),
    }


def _hash_ngrams(word_array: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start index (low bits) into a long, sorted to group equal hashes."""

    def pack_ngram(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*_get_ngram(word_array, start)).cast("long"), 32) + start
        )

    last_start = F.greatest(F.size(word_array) - REPEAT_NGRAM_SIZE, F.lit(0))
    return F.sort_array(F.transform(F.sequence(F.lit(0), last_start), pack_ngram))


def _count_repeated_words(word_array: Column, hashed_ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Only the few n-grams that share a hash are compared as strings."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_ngram(word_array, start)).alias("phrase"),
            start.alias("start"),
        )

    candidates = F.sort_array(
        F.transform(
            _filter_to_duplicates(
                hashed_ngrams, lambda packed: F.shiftright(packed, 32)
            ),
            unpack_ngram,
        )
    )
    starts = evaluate_once(
        candidates,
        lambda ngrams: _filter_to_duplicates(ngrams, lambda ngram: ngram["phrase"]),
    )["start"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_to_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(sorted_array, index - 1))) | (
            key(item) == key(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _get_ngram(word_array: Column, start: Column) -> list[Column]:
    return [
        F.get(word_array, start + offset if offset else start)
        for offset in range(REPEAT_NGRAM_SIZE)
    ]
