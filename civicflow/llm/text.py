"""Word and shingle columns built from Spark's own functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything below U+0080 that is not a digit or a lower-case letter parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, lower: Callable[[Column], Column] = F.lower) -> Column:
    """Words of ``text`` after ``lower``; null and blank texts have none."""
    return F.array_remove(F.split(lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingles(word_array: str, k: int) -> Column:
    """Hashes of every ``k`` consecutive words of the array column ``word_array``, in order.

    Name an existing column, so that the words are split once per row.
    """
    w = F.col(word_array)

    def at(i: Column) -> Column:
        return F.xxhash64(*[F.get(w, i + j) for j in range(k)])

    return F.when(F.size(w) >= k, F.transform(F.sequence(F.lit(0), F.size(w) - k), at)).otherwise(
        F.array().cast("array<bigint>")
    )
