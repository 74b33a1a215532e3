"""Words and shingles as Column expressions, computed inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: white space only, or every ASCII character but digits and letters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even if the body uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all else as written; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def white_space_words(text: Column) -> Column:
    """The stretches between white space, as written; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def alphanumeric_words(text: Column) -> Column:
    """Runs of digits, letters (A-Z in lower case) and all characters above ASCII."""
    return F.array_remove(F.split(ascii_lower(text), NOT_ALPHANUMERIC), "")


def positions(n: Column) -> Column:
    """The array 0 .. n-1, empty if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(words: Column, length: int) -> Column:
    """64-bit hash of each run of ``length`` words, in order.

    A text with fewer words has one shingle, all of its words; without words, none.
    """
    def hashes(w: Column) -> Column:
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
        return F.when(
            F.size(w) >= length,
            F.transform(positions(F.size(w) - (length - 1)),
                        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)])),
        ).otherwise(whole)

    return bind(words, hashes)
